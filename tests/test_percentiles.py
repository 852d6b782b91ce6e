"""Exact percentiles against numpy, over groups with ties, negative values, single rows and NULLs."""

from __future__ import annotations

import numpy as np
import pytest

from deskflow.functions.percentiles import exact_percentiles


def test_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(7)
    groups = {
        "wide": rng.lognormal(8, 3, 500).round(3),
        "ties": rng.integers(0, 4, 301).astype(float),
        "signed": rng.normal(0, 50, 200),
        "one": np.array([3.5]),
        "two": np.array([1.0, 1e9]),
    }
    rows = [(g, float(v), int(n)) for g, values in groups.items() for v, n in zip(*np.unique(values, return_counts=True))]
    counts = spark.createDataFrame([*rows, ("one", None, 9), ("none", None, 1)], "g string, value double, n long")
    got = {r.g: (r.p50, r.p75) for r in exact_percentiles(counts, ["g"], {"p50": 0.5, "p75": 0.75}).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g] == pytest.approx(np.percentile(values, [50, 75]))
