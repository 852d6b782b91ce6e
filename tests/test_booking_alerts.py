"""Booking alerts at a time with due calls: plain-Python candidates, and first-run seeding of the delivered state."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from deskflow.operators import bookings as BK
from deskflow.plans import bookings
from deskflow.sources.tables import Tables

EVENT = "launch-partner-call"


def _as_of(spark, sf):
    cur = BK.current_bookings(Tables(spark, sf).bookings)
    starts = sorted(r["start_time"] for r in cur.filter((F.col("status") == "active") & (F.col("event_type") == EVENT))
                    .select("start_time").collect())
    assert starts, "the tables are expected to hold active launch-partner calls"
    return cur, starts[len(starts) // 2] - dt.timedelta(minutes=30)


def test_alerts_are_the_upcoming_active_calls_with_reminders_when_due(spark, sf_small):
    cur, as_of = _as_of(spark, sf_small)
    got = {(r["uri"], r["kind"]) for r in
           bookings.booking_alerts(spark, sf_small, as_of=as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).collect()}
    want = set()
    for r in cur.collect():
        if r["status"] != "active" or r["event_type"] != EVENT or r["start_time"] <= as_of:
            continue
        want.add((r["uri"], "booked"))
        mins = math.floor((r["start_time"] - as_of).total_seconds() / 60)
        if 0 <= mins <= 60:
            want.add((r["uri"], "reminder"))
    assert got == want
    assert any(k == "reminder" for _, k in got)


def test_first_run_sends_nothing_and_seeds_every_candidate(spark, sf_small):
    _, as_of = _as_of(spark, sf_small)
    when = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    d = tempfile.mkdtemp(prefix="bookings-")
    first = bookings.booking_alerts(spark, sf_small, as_of=when, delivered_path=os.path.join(d, "none-yet"),
                                    out_dir=os.path.join(d, "run1"))
    assert first.count() > 0
    assert spark.read.parquet(os.path.join(d, "run1", "outbox")).count() == 0
    second = bookings.booking_alerts(spark, sf_small, as_of=when, delivered_path=os.path.join(d, "run1", "delivered"),
                                     out_dir=os.path.join(d, "run2"))
    assert second.count() == 0


def test_delivered_state_forgets_calls_six_hours_after_they_start(spark):
    schema = "uri string, start_time timestamp, kind string"
    # Made-up delivered entries around the six-hour mark before 2026-01-01 12:00 UTC.
    old = spark.createDataFrame([("gone", dt.datetime(2026, 1, 1, 6, 0), "booked"),
                                 ("kept", dt.datetime(2026, 1, 1, 6, 0, 1), "booked")], schema)
    sent = spark.createDataFrame([("new", dt.datetime(2026, 1, 2, 9, 0), "reminder"),
                                  ("kept", dt.datetime(2026, 1, 1, 6, 0, 1), "booked")], schema)
    state = BK.next_delivered_state(old, sent, "2026-01-01 12:00:00", first_run=False)
    assert sorted((r["uri"], r["kind"]) for r in state.collect()) == [("kept", "booked"), ("new", "reminder")]
