"""The forecast against what came in, and against repeating the last week."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest

from deskflow.operators.forecast import ticket_forecast
from deskflow.sources.tables import Tables

HOUR = dt.timedelta(hours=1)


def errors(versions, cutoff: str, days: int = 14) -> tuple[float, float]:
    """Sums over all hours of the absolute error: of the forecast, and of the last seven days repeated."""
    start = dt.datetime.fromisoformat(cutoff)
    counts = {}
    for (created,) in versions.groupBy("ticket_id").agg({"created_at": "min"}).select("min(created_at)").collect():
        hour = math.floor((created - start) / HOUR)
        counts[hour] = counts.get(hour, 0) + 1
    rows = ticket_forecast(versions, cutoff, days).orderBy("hour").collect()
    assert [r.hour for r in rows] == [start + i * HOUR for i in range(days * 24)]
    assert all(r.expected >= 0 for r in rows)
    ours = sum(abs(r.expected - counts.get(i, 0)) for i, r in enumerate(rows))
    return ours, sum(abs(counts.get(i % 168 - 168, 0) - counts.get(i, 0)) for i in range(days * 24))


@pytest.mark.parametrize("cutoff", ["2025-11-03 05:00:00", "2025-11-20 00:00:00", "2025-12-14 18:30:00"])
def test_forecast_beats_repeating_the_last_week(spark, data_root, cutoff):
    ours, naive = errors(Tables(spark, os.path.join(data_root, "sf0.1")).ticket_versions, cutoff)
    assert ours <= 0.8 * naive


def test_weekdays_that_differ_are_told_apart(spark):
    """Made-up tickets: many on the first five days of a week, few on the others."""
    random.seed(3)
    start = dt.datetime(2025, 10, 6)
    rows = []
    for hour in range(8 * 168):
        n = random.gauss(40, 6) if hour % 168 < 120 else random.gauss(5, 2)
        rows += [(f"{hour}-{i}", start + hour * HOUR) for i in range(max(round(n), 0))]
    versions = spark.createDataFrame(rows, "ticket_id string, created_at timestamp")
    ours, naive = errors(versions, "2025-11-17 00:00:00")
    assert ours <= 0.9 * naive
    again = ticket_forecast(versions.union(versions).orderBy("ticket_id"), "2025-11-17 00:00:00", 7).orderBy("hour").collect()
    assert again == ticket_forecast(versions, "2025-11-17 00:00:00", 7).orderBy("hour").collect()


def test_no_history_means_no_tickets(spark):
    versions = spark.createDataFrame([("later", dt.datetime(2025, 12, 20))], "ticket_id string, created_at timestamp")
    assert [r.expected for r in ticket_forecast(versions, "2025-12-15 00:00:00", 1).collect()] == [0.0] * 24
