"""Jobs that watch the support service itself, over a folder of raw tables: ``fn(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.operators import agent_weeks as AW
from deskflow.operators import backlog as B
from deskflow.operators import feeds as FD
from deskflow.operators import forecast as FC
from deskflow.operators import lifecycle as L
from deskflow.operators import rising_words as RW
from deskflow.operators import risk as R
from deskflow.operators import service as SV
from deskflow.operators import similar
from deskflow.sources.tables import Tables, run_dir

AS_OF = "2026-01-01 00:00:00"
TZ = "Asia/Kolkata"


def agent_workload(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Tagged L3 backlog per assignee and team, to balance it beyond team totals."""
    t = Tables(spark, base_dir)
    return SV.agent_workload(B.tagged_backlog(L.latest_tickets(t.ticket_versions)), t.agents, t.ticket_messages, as_of)


def escalation_outcomes(spark: SparkSession, base_dir: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """How long each escalated ticket took to close, and whether it came back."""
    return SV.escalation_outcomes(Tables(spark, base_dir).ticket_events, as_of, days)


def first_reply_breaches(spark: SparkSession, base_dir: str, sla: dict[str, int] | None = None, as_of: str = AS_OF,
                         tz: str = TZ, out_dir: str | None = None) -> DataFrame:
    """Late first replies per local day and tier; the late tickets themselves are written to ``late_tickets``."""
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "first_reply_breaches")
    replies = SV.first_replies(L.latest_tickets(t.ticket_versions), t.ticket_messages, t.accounts, as_of, tz, sla)
    replies.write.mode("overwrite").parquet(os.path.join(out, "replies"))
    replies = spark.read.parquet(os.path.join(out, "replies"))
    late = replies.filter("late").select("ticket_id", "day", "tier", "reply_minutes")
    late.write.mode("overwrite").parquet(os.path.join(out, "late_tickets"))
    return SV.reply_breaches(replies)


def ticket_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validity periods of each ticket's status, level, team and assignee, written as a table.

    The backlog at an instant is the rows with ``valid_from <= instant`` and a ``valid_to`` after it or none.
    """
    path = os.path.join(out_dir or run_dir(spark, "ticket_history"), "history")
    L.ticket_history(Tables(spark, base_dir).ticket_versions).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_checks(spark: SparkSession, base_dir: str, as_of: str = AS_OF, max_age_hours: int = 24) -> DataFrame:
    """Rows, repeats, orphans and newest time per feed; a feed that cannot be read raises."""
    t = Tables(spark, base_dir)
    return FD.feed_checks({name: getattr(t, name) for name in FD.FEEDS}, t.accounts, as_of, max_age_hours)


def daily_support_report(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ, out_dir: str | None = None) -> DataFrame:
    """Tickets in, closed and reopened, replies and backlog per local day, kept as one partition a day.

    A later run over the same ``out_dir`` replaces the days that it reports and leaves the others.
    """
    t = Tables(spark, base_dir)
    path = os.path.join(out_dir or run_dir(spark, "daily_support_report"), "report")
    report = SV.daily_report(L.latest_tickets(t.ticket_versions, columns=["created_at"]), t.ticket_events, t.ticket_messages, as_of, tz)
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def shift_handover(spark: SparkSession, base_dir: str, shifts: tuple[int, ...] = SV.SHIFTS, as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    """Messages and replies per shift, and the tickets handed over with a customer waiting."""
    t = Tables(spark, base_dir)
    current = L.latest_tickets(t.ticket_versions, columns=["created_at"])
    return SV.shift_report(current, t.ticket_events, t.ticket_messages, as_of, tz, shifts)


def escalation_risk(spark: SparkSession, base_dir: str, cutoff: str = "2025-12-01 00:00:00", model_path: str | None = None) -> DataFrame:
    """How likely each ticket opened from the cutoff on is to be escalated, learned from those before it.

    A model saved under ``model_path`` by an earlier run is used again; otherwise one is trained and saved there, with its
    quality on held-out tickets.
    """
    t = Tables(spark, base_dir)
    tickets = R.arrival_features(t.ticket_versions, t.ticket_events, t.ticket_messages, t.accounts, cutoff)
    folder = run_dir(spark, "escalation_risk")
    path = model_path or folder
    model = R.saved_model(spark, path)
    if model is None:
        tickets.write.parquet(f"{folder}/tickets")  # worked out once, to learn from and to score
        tickets = spark.read.parquet(f"{folder}/tickets")
        model = R.train(tickets.filter(F.col("opened_at") < C.ts_lit(cutoff)), path)
    return R.risk(tickets.filter(F.col("opened_at") >= C.ts_lit(cutoff)), model)


def agent_week_kpis(spark: SparkSession, base_dir: str, tz: str = TZ) -> DataFrame:
    """Replies, first-reply times and the ratings that followed, per agent and local week."""
    t = Tables(spark, base_dir)
    current = L.latest_tickets(t.ticket_versions, columns=["created_at"])
    return AW.agent_week_kpis(current, t.ticket_events, t.ticket_messages, t.agents, tz)


def rising_words(spark: SparkSession, base_dir: str, k: int = 20, as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    """The words that each week's new tickets use much more than those of the four weeks before."""
    t = Tables(spark, base_dir)
    current = L.latest_tickets(t.ticket_versions, columns=["created_at", "subject"])
    words = similar.ticket_words(current, t.ticket_messages, references=False)
    return RW.rising_words(current.select("ticket_id", "created_at").join(words, "ticket_id"), as_of, tz, k)


def ticket_forecast(spark: SparkSession, base_dir: str, cutoff: str = "2025-12-15T00:00:00+05:30", days: int = 14) -> DataFrame:
    """How many tickets to expect in each hour after the cutoff, to staff the shifts."""
    return FC.ticket_forecast(Tables(spark, base_dir).ticket_versions, cutoff, days)
