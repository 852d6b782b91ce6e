"""The distributed cooldown replay sends exactly what a sequential replay sends."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from deskflow.operators.cooldown import cooldown_replay
from deskflow.plans import alerts

T0 = dt.datetime(2025, 9, 1, 0, 7, 0)


def brute_force(rows, hours):
    """Sequential replay per key: send when nothing was sent or whole hours since the last send >= hours."""
    out = set()
    last = {}
    for key, ts in sorted(set(r for r in rows if r[0] is not None and r[1] is not None)):
        prev = last.get(key)
        if prev is None or hours <= 0 or (ts - prev) // dt.timedelta(hours=1) >= hours:
            out.add((key, ts))
            last[key] = ts
    return out


def replay(spark, rows, hours):
    df = spark.createDataFrame(rows, "email string, ts timestamp")
    return {(r["email"], r["ts"]) for r in cooldown_replay(df, "email", "ts", hours).collect()}


def test_documented_example(spark):
    rows = [("a@example.com", T0 + dt.timedelta(minutes=m)) for m in (0, 90, 120, 210, 240)]
    got = replay(spark, rows, 2)
    assert got == {("a@example.com", T0 + dt.timedelta(minutes=m)) for m in (0, 120, 240)}


def test_random_rows_match_sequential_replay(spark):
    rng = random.Random(7)
    rows = []
    # Made-up candidates: one dense key, a few sparse ones, repeats, NULLs and
    # times exactly one cooldown apart.
    for i in range(1500):
        rows.append(("hot@example.com", T0 + dt.timedelta(seconds=rng.randrange(0, 30 * 86400))))
    for k in range(6):
        for i in range(rng.randrange(1, 40)):
            rows.append((f"u{k}@example.com", T0 + dt.timedelta(minutes=rng.randrange(0, 20 * 24 * 60))))
    rows += [("edge@example.com", T0), ("edge@example.com", T0 + dt.timedelta(hours=2)),
             ("edge@example.com", T0 + dt.timedelta(hours=4, microseconds=-1)), ("edge@example.com", T0)]
    rows += [(None, T0), ("nul@example.com", None)]
    for hours in (2, 1, 5):
        assert replay(spark, rows, hours) == brute_force(rows, hours)


def test_no_cooldown_sends_every_distinct_candidate(spark):
    rows = [("a@example.com", T0), ("a@example.com", T0), ("a@example.com", T0 + dt.timedelta(minutes=1))]
    assert replay(spark, rows, 0) == {("a@example.com", T0), ("a@example.com", T0 + dt.timedelta(minutes=1))}


def test_silence_cooldown_job_matches_sequential_replay(spark, sf_small):
    got = {(r["email"], r["sent_at"]) for r in alerts.silence_cooldown(spark, sf_small).collect()}
    cur = alerts.L.latest_tickets(alerts.Tables(spark, sf_small).ticket_versions, columns=["email", "status"])
    open_t = cur.filter(F.upper(F.trim("status")) == "OPEN").select(
        "ticket_id", F.lower(F.trim("email")).alias("email"))
    msgs = alerts.Tables(spark, sf_small).ticket_messages.filter(F.col("direction") == "in")
    cands = [(r["email"], r["ts"]) for r in msgs.join(open_t, "ticket_id").select("email", "ts").collect()
             if r["email"]]
    assert got == brute_force(cands, 2)
    assert got
