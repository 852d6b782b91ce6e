"""Jobs that carry state: a second run over what the first one wrote sends nothing twice. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F
from deskflow.plans import alerts, escalations
from deskflow.sources import schemas as S
from deskflow.sources.tables import Tables

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def linked_tables(source: str, folder, without: str) -> str:
    for path in glob.glob(os.path.join(source, "*.parquet")):
        if os.path.basename(path) != f"{without}.parquet":
            os.symlink(path, folder / os.path.basename(path))
    return str(folder)


def test_a_run_after_full_acknowledgement_sends_nothing(spark, sf_small, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    pending = alerts.pending_alert_deliveries(spark, sf_small, out_dir=first)
    assert not pending.isEmpty()
    folder = tmp_path / "tables"
    folder.mkdir()
    tables = linked_tables(sf_small, folder, "send_receipts")
    receipts = pending.select(
        (F.monotonically_increasing_id() + 10**15).alias("receipt_id"), "message_key", "channel", F.col("day").alias("thread_day"),
        F.lit(Decimal("1.5")).cast("decimal(16,6)").alias("thread_ts"), F.lit(NOW).alias("attempted_at"), F.lit(True).alias("ok"),
        F.lit(None).cast("string").alias("error"),
    )
    Tables(spark, sf_small).send_receipts.unionByName(receipts).write.parquet(f"{tables}/send_receipts.parquet")
    ledgers = {f"{kind}_ledger": f"{first}/{kind}_ledger" for kind in ("sos", "hygiene")}
    assert alerts.pending_alert_deliveries(spark, tables, out_dir=second, **ledgers).isEmpty()
    recorded = [spark.read.parquet(path).select("ticket_id") for path in ledgers.values()]
    assert [ledger.count() for ledger in recorded] == [ledger.distinct().count() for ledger in recorded]
    assert sum(ledger.count() for ledger in recorded) >= pending.count() > 0


def test_an_accepted_alert_is_recorded_when_its_ticket_no_longer_qualifies(spark, sf_tiny, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    tables = linked_tables(sf_tiny, folder, "send_receipts")
    ticket = Tables(spark, sf_tiny).ticket_versions.filter("upper(trim(status)) = 'CLOSED'").first().ticket_id
    keys = [(1, f"sos:{ticket}", True), (2, "hygiene:gone", True), (3, "sos:refused", False), (4, "sos:silent", None)]
    rows = spark.createDataFrame(keys, "receipt_id long, message_key string, ok boolean").withColumn("attempted_at", F.lit(NOW))
    for field in S.SEND_RECEIPTS:
        if field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    rows.select(*S.SEND_RECEIPTS.names).write.parquet(f"{tables}/send_receipts.parquet")
    ledgers = {f"{kind}_ledger": str(tmp_path / kind) for kind in ("sos", "hygiene")}
    for run in "ab":  # a second run adds nothing
        alerts.pending_alert_deliveries(spark, tables, out_dir=str(tmp_path / run), **ledgers)
    assert [(r.ticket_id, r.num is not None) for r in spark.read.parquet(ledgers["sos_ledger"]).collect()] == [(ticket, True)]
    assert [r.ticket_id for r in spark.read.parquet(ledgers["hygiene_ledger"]).collect()] == ["gone"]


def test_an_override_routes_every_alert(spark, sf_tiny):
    pending = alerts.pending_alert_deliveries(spark, sf_tiny, override="C0TEST")
    assert [r[0] for r in pending.select("channel").distinct().collect()] == ["C0TEST"]


def test_a_second_tracking_run_finds_no_changes(spark, sf_tiny, tmp_path):
    first = escalations.tracked_customer_run(spark, sf_tiny, out_dir=str(tmp_path))
    changes = first.select(F.sum(F.size("new_tickets") + F.size("reopened_tickets"))).first()[0]
    assert spark.read.parquet(f"{tmp_path}/outbox").count() == changes > 0
    tracker = spark.read.schema(S.TRACKED_CUSTOMERS).parquet(f"{tmp_path}/tracker")
    again = escalations.tracked_customer_run(spark, sf_tiny, tracker=tracker)
    assert again.filter("size(new_tickets) + size(reopened_tickets) > 0").isEmpty()
    assert again.select("tracker_id", "known_count").exceptAll(first.select("tracker_id", "known_count")).isEmpty()
