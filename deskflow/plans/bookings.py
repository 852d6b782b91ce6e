"""Booking alert jobs over the scheduling export: ``fn(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators import alerts as A
from deskflow.operators import bookings as BK
from deskflow.operators import delivery as D
from deskflow.operators import messages as M
from deskflow.sources import schemas as S
from deskflow.sources.tables import Tables, exists, read_state, run_dir

EVENT_TYPE = "launch-partner-call"
INTERNAL_DOMAIN = "team.example.com"


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return BK.current_bookings(Tables(spark, base_dir).bookings)


def _message_key():
    """A rescheduled call gets messages of its own."""
    return F.concat_ws(":", F.lit("booking"), "kind", "uri", F.unix_seconds("start_time"))


def due_bookings(spark: SparkSession, base_dir: str, event_type: str = EVENT_TYPE, as_of: str = "2025-12-01 00:00:00",
                 lead_min: int = 60) -> DataFrame:
    return BK.due_bookings(_current(spark, base_dir), event_type, as_of, lead_min).select("uri", "start_time", "mins_to_start")


def booking_details(spark: SparkSession, base_dir: str, internal_domain: str = INTERNAL_DOMAIN) -> DataFrame:
    return BK.booking_details(_current(spark, base_dir), internal_domain).select(
        "uri", "host_email", "host_name", "invitee_email", "invitee_name", "join_url", "duration_min", "internal"
    )


def extract_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return BK.extract_answers(_current(spark, base_dir))


def booking_alerts(spark: SparkSession, base_dir: str, event_type: str = EVENT_TYPE, as_of: str = "2026-01-01 00:00:00",
                   lead_min: int = 60, internal_domain: str = INTERNAL_DOMAIN, delivered_path: str | None = None,
                   channel: str = "launch-partners", out_dir: str | None = None) -> DataFrame:
    """Booked and reminder alerts not yet delivered; internal bookings are returned marked and not sent.

    With a ``delivered_path`` that does not exist yet (a first run), every current
    candidate is recorded as delivered and nothing is sent. The delivered state
    written by a run is the input of the next, after ``record_deliveries`` has added
    the alerts that arrived; entries end 6 h after the start.
    """
    cur = _current(spark, base_dir)
    delivered = read_state(spark, delivered_path, S.DELIVERED_BOOKINGS)
    alerts = BK.booking_alerts(cur, delivered, event_type, as_of, lead_min, internal_domain)
    out = out_dir or run_dir(spark, "booking_alerts")
    alerts.write.mode("overwrite").parquet(os.path.join(out, "alerts"))
    written = spark.read.parquet(os.path.join(out, "alerts"))
    first_run = delivered_path is not None and not exists(spark, delivered_path)
    to_send = written.filter(~F.col("internal")) if not first_run else written.limit(0)
    hosts = A.resolve_mentions(to_send.select(F.col("host_email").alias("actor_email")), Tables(spark, base_dir).agents)
    texts = M.booking_alert_text(
        to_send.join(hosts.withColumnRenamed("actor_email", "host_email").withColumnRenamed("mention", "host_mention"),
                     "host_email", "left")
    ).withColumn("channel", F.lit(channel))
    D.outbox_rows(
        texts, _message_key(), "channel",
        F.concat_ws(":", F.col("kind"), F.col("uri")), F.lit(True),
    ).write.mode("overwrite").parquet(os.path.join(out, "outbox"))
    D.write_run_state(out, to_send.select(_message_key().alias("message_key"), *S.DELIVERED_BOOKINGS.names))
    silent = written.filter(F.col("internal")) if not first_run else written
    BK.next_delivered_state(delivered, silent, as_of, first_run=False).write.mode("overwrite").parquet(
        os.path.join(out, "delivered")
    )
    return written
