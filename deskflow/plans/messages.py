"""Message-rendering jobs: every alert kind, every digest kind and customer briefings: ``fn(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.operators import alerts as A
from deskflow.operators import bookings as BK
from deskflow.operators import customers as CU
from deskflow.operators import lifecycle as L
from deskflow.operators import messages as M
from deskflow.operators import vendors as V
from deskflow.plans import backlog as PB
from deskflow.sources.tables import Tables

AS_OF = "2026-01-01 00:00:00"
BASELINE_AT = "2025-12-01 00:00:00"
TZ = "Asia/Kolkata"


def alert_messages(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """``(kind, key, text)``: one message per SOS, hygiene, booking, submission and ticket-change alert."""
    t = Tables(spark, base_dir)
    cur = L.latest_tickets(t.ticket_versions)
    sos = M.sos_alert_text(A.urgent_tickets(cur, t.ticket_events, as_of)).select(
        F.lit("sos").alias("kind"), F.col("ticket_id").alias("key"), "text"
    )
    v = A.hygiene_violations(cur, t.ticket_events, t.ticket_messages, t.agents, as_of)
    mention = F.coalesce(F.when(~C.is_blank("chat_user_id"), F.concat(F.lit("<@"), F.col("chat_user_id"), F.lit(">"))),
                         F.col("first_name"), F.col("escalator_email"), F.lit("someone"))
    hygiene = M.hygiene_alert_text(v.withColumn("mention", mention)).select(
        F.lit("hygiene").alias("kind"), F.col("ticket_id").alias("key"), "text"
    )
    bcur = BK.current_bookings(t.bookings)
    cand = BK.booking_candidates(bcur, "launch-partner-call", as_of)
    booking = M.booking_alert_text(cand.withColumn("host_mention", F.lit(None).cast("string"))).select(
        F.lit("booking").alias("kind"), F.concat_ws(":", "kind", "uri").alias("key"), "text"
    )
    keyed = V.first_per_key(V.keyed_submissions(V.form_as_strings(t.vendor_forms)))
    submission = M.submission_alert_text(keyed.withColumn("ts_raw", F.col("submitted_at"))).select(
        F.lit("submission").alias("kind"), F.col("row_key").alias("key"), "text"
    )
    base, now = L.baseline_and_current(t.ticket_versions, C.ts_lit(BASELINE_AT))
    change = M.change_alert_text(L.ticket_changes(base, now)).select(
        F.lit("change").alias("kind"), F.concat_ws(":", "email", "ticket_id").alias("key"), "text"
    )
    return sos.unionByName(hygiene).unionByName(booking).unionByName(submission).unionByName(change)


def digest_messages(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """``(kind, channel, status, page, text)``: backlog, needs-review, silence and saved-view digests."""
    backlog = PB.team_backlog_messages(spark, base_dir, as_of=as_of).select(
        F.lit("backlog").alias("kind"), "channel", "status", "page", "text"
    )
    review = PB.needs_review_message(spark, base_dir, as_of=as_of).select(
        F.lit("review").alias("kind"), "channel", F.lit(None).cast("string").alias("status"), "page", "text"
    )
    t = Tables(spark, base_dir)
    cur = L.latest_tickets(t.ticket_versions)
    silent = A.silent_customers(cur, t.ticket_messages, t.accounts, as_of)
    silence = M.silence_digest(A.customer_ticket_lists(silent), silent).select(
        F.lit("silence").alias("kind"), F.col("email").alias("channel"), F.lit(None).cast("string").alias("status"),
        F.lit(0).alias("page"), "text",
    )
    buckets = PB.start_of_day_message(spark, base_dir).select(
        F.lit("buckets").alias("kind"), F.lit("start-of-day").alias("channel"), F.lit(None).cast("string").alias("status"),
        F.lit(0).alias("page"), "text",
    )
    return backlog.unionByName(review).unionByName(silence).unionByName(buckets)


def briefing_messages(spark: SparkSession, base_dir: str, narratives: DataFrame | None = None) -> DataFrame:
    """``(email, text)``: the customer briefing built from computed facts, plus narrative sections if given."""
    t = Tables(spark, base_dir)
    cur = L.latest_tickets(t.ticket_versions)
    facts = CU.customer_facts(cur, t.ticket_events, t.accounts, t.signups, t.analyses)
    return M.briefing_text(facts, narratives)
