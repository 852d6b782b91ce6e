"""SOS alerts and their daily threads over small made-up tables with edge cases the test tables lack."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from deskflow.plans import alerts
from deskflow.sources import schemas as S

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def version(tid, num, status, assignee, tags, live=True, at="2025-12-31 20:00:00", created="2025-12-30 10:00:00"):
    return (tid, num, f"{tid}@example.com", f"Subject {tid}", status, "L2", tags, "tm_01", "-", assignee, live, 100,
            False, ts(created), ts(at))


def tag_event(eid, tid, at, value='"prod-sos"'):
    return (eid, tid, "tag_added", None, value, "staff@team.example.com", ts(at))


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up tickets and events; each covers one rule of the SOS qualification.
    sos = ["prod-sos"]
    versions = [
        version("t_in", 1, "OPEN", None, sos),                      # tagged 30 min before as_of
        version("t_edge_old", 2, " pending ", "-", sos),           # tagged exactly 60 min before: kept
        version("t_edge_now", 3, "open", " ", sos),                 # tagged exactly at as_of: kept
        version("t_late", 4, "OPEN", None, sos),                    # tagged 60 min and 1 s before: out
        version("t_assigned", 5, "OPEN", "ag_1", sos),              # has an assignee: out
        version("t_closed", 6, "CLOSED", None, sos),                # closed: out
        version("t_not_live", 7, "OPEN", None, sos, live=False),    # not live: out
        version("t_no_tag", 8, "OPEN", None, ["other"]),            # tag not on the ticket: out
        version("t_null_tags", 9, "OPEN", None, None),              # no tags at all: out
        version("t_newer", 10, "OPEN", None, sos, at="2025-12-31 20:00:00"),
        version("t_newer", 10, "OPEN", "ag_2", sos, at="2025-12-31 21:00:00"),  # newest version is assigned: out
        version("t_dup", 11, "OPEN", None, sos),
        version("t_dup", 11, "OPEN", None, sos),                   # repeated row
        version("t_day1", 12, "OPEN", None, sos),                   # tagged one second before local midnight
        version("t_day2", 13, "OPEN", None, sos),                   # tagged at local midnight
    ]
    events = [
        tag_event(1, "t_in", "2025-12-31 23:30:00"),
        tag_event(2, "t_edge_old", "2025-12-31 23:00:00"),
        tag_event(3, "t_edge_now", "2026-01-01 00:00:00"),
        tag_event(4, "t_late", "2025-12-31 22:59:59"),
        tag_event(5, "t_assigned", "2025-12-31 23:30:00"),
        tag_event(6, "t_closed", "2025-12-31 23:30:00"),
        tag_event(7, "t_not_live", "2025-12-31 23:30:00"),
        tag_event(8, "t_no_tag", "2025-12-31 23:30:00"),
        tag_event(9, "t_null_tags", "2025-12-31 23:30:00"),
        tag_event(10, "t_newer", "2025-12-31 23:30:00"),
        tag_event(11, "t_dup", "2025-12-31 23:10:00"),
        tag_event(11, "t_dup", "2025-12-31 23:10:00"),             # redelivered event
        tag_event(12, "t_in", "2025-12-31 12:00:00", '"l3-review"'),  # another tag: ignored
        tag_event(13, "t_day1", "2025-12-31 18:29:59"),
        tag_event(14, "t_day2", "2025-12-31 18:30:00"),
    ]
    d = tempfile.mkdtemp(prefix="sos-tables-")
    spark.createDataFrame(versions, S.TICKET_VERSIONS).write.parquet(os.path.join(d, "ticket_versions.parquet"))
    spark.createDataFrame(events, S.TICKET_EVENTS).write.parquet(os.path.join(d, "ticket_events.parquet"))
    return d


def test_sos_alerts_apply_every_rule_and_the_inclusive_window(spark, tables):
    rows = {r["ticket_id"]: r for r in alerts.production_sos_alerts(spark, tables).collect()}
    assert set(rows) == {"t_in", "t_edge_old", "t_edge_now", "t_dup"}
    assert rows["t_edge_old"]["status"] == "PENDING"
    assert rows["t_in"]["mins_since_tagged"] == 30 and rows["t_edge_old"]["mins_since_tagged"] == 60
    assert rows["t_edge_now"]["mins_since_tagged"] == 0
    # 23:30 UTC is 05:00 the next day in India.
    assert rows["t_in"]["tagged_date"] == dt.date(2026, 1, 1)


def test_a_ledger_suppresses_tickets_already_alerted(spark, tables):
    ledger = os.path.join(tempfile.mkdtemp(prefix="sos-ledger-"), "ledger")
    spark.createDataFrame([("t_in", 1, "L2", "OPEN", dt.datetime(2025, 12, 31, 23, 31))], S.SOS_LEDGER).write.parquet(ledger)
    got = {r["ticket_id"] for r in alerts.production_sos_alerts(spark, tables, ledger_path=ledger).collect()}
    assert got == {"t_edge_old", "t_edge_now", "t_dup"}


def test_threads_split_at_local_midnight_and_the_first_alert_opens_each(spark, tables):
    rows = {r["ticket_id"]: r for r in alerts.attach_threads(spark, tables).collect()}
    # Without a lookback every qualifying tagged ticket gets a thread, grouped by local tagged day.
    assert set(rows) == {"t_in", "t_edge_old", "t_edge_now", "t_dup", "t_late", "t_day1", "t_day2"}
    by_day = {}
    for r in rows.values():
        by_day.setdefault(r["day"], []).append(r)
    # 18:29:59 UTC is 23:59:59 on 31 December in India; 18:30:00 UTC is midnight of 1 January.
    assert {d: sorted(r["ticket_id"] for r in rs) for d, rs in by_day.items()} == {
        dt.date(2025, 12, 31): ["t_day1"],
        dt.date(2026, 1, 1): sorted(["t_day2", "t_late", "t_dup", "t_edge_old", "t_in", "t_edge_now"]),
    }
    for d, opener in ((dt.date(2025, 12, 31), "t_day1"), (dt.date(2026, 1, 1), "t_day2")):
        assert [r["ticket_id"] for r in by_day[d] if r["opens_thread"]] == [opener]
        assert {r["thread_key"] for r in by_day[d]} == {opener}
