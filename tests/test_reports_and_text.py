"""Round trips and brute-force checks for jobs whose output no reference SQL states."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import re
import tempfile

import pytest

from deskflow.functions.columns import EMAIL_PATTERN
from deskflow.operators import kpis as K
from deskflow.operators import text as TX
from deskflow.plans import reports


def _collapse(s: str) -> str:
    return " ".join(s.split())


def expected_sections(text, keys):
    """Plain-Python parse: the first JSON value of the span from the first '{' to the last '}', string values
    collapsed, else ''."""
    m = re.search(r"(\{.*\})", text or "", re.S)
    try:
        obj = json.JSONDecoder().raw_decode(m.group(1))[0] if m else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return False, None
    return True, {k: _collapse(obj[k]) if isinstance(obj.get(k), str) else ("" if obj.get(k) is None else None) for k in keys}


def test_parse_narratives_matches_plain_json_parsing(spark, sf_small):
    keys = TX.NARRATIVE_KEYS
    # Made-up responses: prose around the object, nested braces, invalid and truncated JSON, no braces.
    made = [
        'Here you go: {"summary": "Line one\\n  line two", "impact": "high"} hope it helps',
        '{"summary": {"nested": 1}, "timeline": "t", "root_cause": "  spaced  out  "}',
        '{"summary": "cut off here',
        "no json at all",
        "",
        '{"summary": "a"} trailing {"impact": "b"}',
    ]
    rows = [(i, t) for i, t in enumerate(made)]
    real = spark.read.parquet(os.path.join(sf_small, "analyses.parquet")).select("analysis_id", "payload").collect()
    rows += [(1000 + r["analysis_id"], r["payload"]) for r in real]
    df = spark.createDataFrame(rows, "id long, response string")
    got = {r["id"]: r for r in TX.parse_narratives(df, "response", keys).collect()}
    checked = 0
    for i, text in rows:
        ok, sections = expected_sections(text, keys)
        assert got[i]["parsed"] == ok, (i, text[:80])
        if not ok:
            assert all(got[i][k] == "" for k in keys)
            continue
        for k, v in sections.items():
            if v is not None:  # non-string JSON values are kept as JSON text; not compared here
                assert got[i][k] == v, (i, k)
                checked += 1
    assert checked > 0


def test_scrub_reports_follows_the_line_rules(spark):
    # Made-up review reports, including a line that names a user address.
    reports_ = [
        "- first finding\n  - nested point\nUser: someone@example.com wrote this\nplain line",
        "User: no address here\n-dash without space",
        "",
    ]
    df = spark.createDataFrame(list(enumerate(reports_)), "id long, report string")
    got = {r["id"]: r["scrubbed"] for r in TX.scrub_reports(df).collect()}
    for i, text in enumerate(reports_):
        lines = [ln for ln in text.split("\n") if not ("User:" in ln and re.search(EMAIL_PATTERN, ln))]
        want = "\n".join("> " + re.sub(r"^(\s*)-\s*", "\\1• ", ln, count=1, flags=re.A) for ln in lines)
        assert got[i] == want


def test_trend_matrix_is_the_dense_kpi_grid(spark, sf_small):
    kpis = reports._kpis(spark, sf_small, reports.AS_OF, reports.TZ)
    cells = {}
    for r in kpis.collect():
        for m in K.METRICS:
            cells[(r["cohort"], r["tier"], m, r["wk"])] = None if r[m] is None else float(r[m])
    grid = reports.trend_matrix(spark, sf_small).collect()
    assert len(grid) == len(K.COHORTS) * len(K.TIERS) * len(K.METRICS) * K.WEEKS
    assert len({(r["cohort"], r["tier"], r["metric"], r["week_index"]) for r in grid}) == len(grid)
    last = dt.date(2025, 12, 22)
    for r in grid:
        assert r["wk"] == last - dt.timedelta(days=7 * (r["week_index"] - 1))
        want = cells.get((r["cohort"], r["tier"], r["metric"], r["wk"]))
        assert (r["value"] is None and want is None) or abs(r["value"] - want) < 1e-9
        assert r["headline"] == (r["metric"] in K.HEADLINE)
        if r["value"] is None:
            assert r["display"] == "–"
        elif r["metric"] in K.MINUTE_METRICS:
            m = int(dt.timedelta(minutes=r["value"]).total_seconds() // 60 + (1 if r["value"] % 1 >= 0.5 else 0))
            assert r["display"] == (f"{m // 60}h {m % 60}m" if m >= 60 else f"{m}m")


def test_published_report_holds_the_grid_once_per_cohort(spark, sf_small):
    root = tempfile.mkdtemp(prefix="report-")
    got = reports.publish_weekly_report(spark, sf_small, report_dir=root)
    grid = reports.trend_matrix(spark, sf_small).select("cohort", "tier", "metric", "week_index", "value")
    assert got.select("stamp").distinct().collect()[0]["stamp"] == dt.date(2025, 12, 22)
    body = got.drop("stamp")
    assert body.count() == grid.count()
    assert body.exceptAll(grid.select(*body.columns)).count() == 0
    version = spark.read.json(os.path.join(root, "CURRENT")).first()["version"]
    parts = sorted(os.path.basename(p) for p in glob.glob(os.path.join(root, version, "cohort=*")))
    assert parts == sorted(f"cohort={c}" for c in K.COHORTS)


def test_readers_find_a_whole_report_at_any_moment(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="report-")
    first = reports.publish_weekly_report(spark, sf_tiny, as_of="2025-12-24 00:00:00", report_dir=root)
    pointers = set(glob.glob(os.path.join(root, "CURRENT", "*.json")))
    second = reports.publish_weekly_report(spark, sf_tiny, report_dir=root)
    assert pointers < set(glob.glob(os.path.join(root, "CURRENT", "*.json")))  # the old pointer was there until the new one was
    current = reports.current_report(spark, root)
    assert current.first()["stamp"] == second.first()["stamp"] == dt.date(2025, 12, 22) != first.first()["stamp"]


def test_an_empty_report_period_fails_and_keeps_the_current_copy(spark, sf_small):
    root = tempfile.mkdtemp(prefix="report-")
    reports.publish_weekly_report(spark, sf_small, report_dir=root)
    before = spark.read.json(os.path.join(root, "CURRENT")).first()["version"]
    with pytest.raises(ValueError):
        reports.publish_weekly_report(spark, sf_small, as_of="2020-01-01 00:00:00", report_dir=root)
    assert spark.read.json(os.path.join(root, "CURRENT")).first()["version"] == before
