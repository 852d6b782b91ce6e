"""A run, its delivery and the next run: what arrived is not sent again, what failed is, and a day keeps its thread.

All tickets, bookings and vendors here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from deskflow.operators import bookings as BK
from deskflow.operators import vendors as V
from deskflow.operators.lifecycle import latest_tickets
from deskflow.operators.text import human_transcripts
from deskflow.plans import bookings
from deskflow.sources import schemas as S


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def version(ticket, when="2025-12-31 20:00:00", **values):
    row = dict(ticket_id=ticket, num=int(ticket[1:]), status="open", tags=["prod-sos"], live_production=True, created_at=at(when), source_timestamp=at(when))
    return tuple({**row, **values}.get(name) for name in S.TICKET_VERSIONS.names)


def tag(event_id, ticket, when):
    row = dict(event_id=event_id, ticket_id=ticket, action="tag_added", new_value='"prod-sos"', created_at=at(when))
    return tuple(row.get(name) for name in S.TICKET_EVENTS.names)


def write(spark, folder, **tables):
    for name, schema in S.TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def receipts(spark, run, failed=()):
    return spark.read.parquet(f"{run}/outbox").select("message_key", (~F.col("message_key").isin(*failed, "")).alias("ok"))


def booking(uri, created, start, **values):
    row = dict(uri=uri, event_type="launch-partner-call", status="active", created_at=at(created), start_time=at(start), end_time=at(start), event_memberships=[], invitees=[])
    return tuple({**row, **values}.get(name) for name in S.BOOKINGS.names)


def test_current_booking_takes_the_latest_start_on_a_tie(spark):
    rows = [booking("u", "2025-12-01 00:00:00", "2026-01-02 00:00:00", status="canceled"), booking("u", "2025-12-01 00:00:00", "2026-01-03 00:00:00")]
    assert BK.current_bookings(spark.createDataFrame(rows, S.BOOKINGS)).first().status == "active"


def test_vendor_with_one_paid_account_of_two_has_no_empty_row(spark):
    vendors = spark.createDataFrame([("v@x.example.com", "V"), ("w@x.example.com", "W")], "account_email string, vendor string")
    accounts = spark.createDataFrame([(1, "v@x.example.com"), (2, "V@x.example.com"), (3, "w@x.example.com")], "user_id long, email string")
    paid = dict(payment_id=9, user_id=1, created_at=at("2025-12-10 00:00:00"), direction="in", status="succeeded", currency="USD")
    payments = spark.createDataFrame([tuple(paid.get(n) for n in S.PAYMENTS.names)], S.PAYMENTS)
    totals = V.payment_totals(V.vendor_payments(vendors, accounts, payments, "2026-01-01 00:00:00", "Asia/Kolkata"))
    assert sorted((r.vendor, r.n_payments) for r in totals.collect()) == [("V", 1), ("W", 0)]


def test_tied_versions_are_picked_alike_everywhere(spark):
    rows = [version("t1", email=f"{c}@x.example.com", subject=c) for c in "abcdefgh"]
    df = spark.createDataFrame(rows, S.TICKET_VERSIONS)
    picks = {latest_tickets(df.orderBy(F.rand(i)), columns=columns).first().email for i in range(3) for columns in (None, ["email"])}
    assert len(picks) == 1


def test_long_reports_stay_whole(spark):
    rows = [(1, "t", at("2025-12-01 00:00:00"), "human", "x" * 9000), (2, "t", at("2025-12-02 00:00:00"), "human", "end"), (2, "t", at("2025-12-02 00:00:00"), "human", "end")]
    text = human_transcripts(spark.createDataFrame(rows, "message_id long, ticket_id string, ts timestamp, kind string, text string")).first().human_text
    assert text == "x" * 9000 + "\nend"
