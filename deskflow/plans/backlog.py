"""Backlog and saved-view report jobs: ``fn(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators import backlog as B
from deskflow.operators import lifecycle as L
from deskflow.operators import messages as M
from deskflow.operators import similar
from deskflow.sources.tables import Tables, run_dir

AS_OF = "2026-01-01 00:00:00"
TZ = "Asia/Kolkata"
DEFAULT_SUM_MEMBERS = "Open – Billing, Open – Mobile, L3 queue, Unknown view"


def _t(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return t, L.latest_tickets(t.ticket_versions)


def start_of_day_counts(spark: SparkSession, base_dir: str, groups: dict[str, list[str]] | None = None) -> DataFrame:
    """Open tickets per saved view and distinct open tickets per group of views (a report even when all zero)."""
    t, cur = _t(spark, base_dir)
    return B.start_of_day_counts(cur, t.bucket_members, groups)


def start_of_day_message(spark: SparkSession, base_dir: str, groups: dict[str, list[str]] | None = None) -> DataFrame:
    return M.bucket_digest(start_of_day_counts(spark, base_dir, groups))


def bucket_counts(spark: SparkSession, base_dir: str, statuses: list[str] | None = None) -> DataFrame:
    t, cur = _t(spark, base_dir)
    return B.bucket_counts(cur, t.bucket_members, statuses)


def bucket_union_counts(spark: SparkSession, base_dir: str, sum_members: str = DEFAULT_SUM_MEMBERS) -> DataFrame:
    t, cur = _t(spark, base_dir)
    return B.bucket_union_counts(cur, t.bucket_members, sum_members)


def clean_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _t(spark, base_dir)
    return B.clean_backlog(cur, t.agents).drop("num")


def tagged_backlog(spark: SparkSession, base_dir: str, level: str = "L3", tag: str = "l3-review") -> DataFrame:
    _, cur = _t(spark, base_dir)
    return B.tagged_backlog(cur, level, tag).select("ticket_id", "num", "status", "level", "created_at")


def ticket_ageing(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    t, cur = _t(spark, base_dir)
    return B.ticket_ageing(cur, t.ticket_messages, as_of, tz)


def enrich_backlog(spark: SparkSession, base_dir: str, level: str = "L3", tag: str = "l3-review") -> DataFrame:
    t, cur = _t(spark, base_dir)
    return B.enrich_backlog(B.tagged_backlog(cur, level, tag), t.agents, t.ticket_messages)


def backlog_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _t(spark, base_dir)
    return B.backlog_counts(B.clean_backlog(cur, t.agents))


def oldest_first(spark: SparkSession, base_dir: str, tz: str = TZ) -> DataFrame:
    _, cur = _t(spark, base_dir)
    return B.oldest_first(B.tagged_backlog(cur), tz)


def stalest_by_team(spark: SparkSession, base_dir: str, team_order: list[str] | None = None, as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    team_order = ["Core L3", "Platform"] if team_order is None else team_order
    t, cur = _t(spark, base_dir)
    backlog = B.clean_backlog(cur, t.agents)
    ageing = B.ticket_ageing(cur, t.ticket_messages, as_of, tz).select("ticket_id", "idle_days")
    ranked = B.stalest_rank(backlog.join(ageing, "ticket_id", "left"), team_order)
    return ranked.select("ticket_id", "status", "team", "idle_days", "team_rank", "rank")


def needs_review_list(spark: SparkSession, base_dir: str, level: str = "L3", tag: str = "l3-review", as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    """Tagged open and pending backlog, oldest first, with age and idle days."""
    t, cur = _t(spark, base_dir)
    tagged = B.tagged_backlog(cur, level, tag).select(
        "ticket_id", "num", B.backlog_status().alias("status"), "created_at"
    )
    aged = B.ageing_columns(tagged.join(B.last_outbound(t.ticket_messages, tagged), "ticket_id", "left"), as_of, tz)
    from deskflow.functions.ranking import global_row_number

    ranked = global_row_number(aged, [F.col("created_at").asc_nulls_last(), F.col("num").asc_nulls_last(), F.col("ticket_id")])
    return ranked.select("ticket_id", "num", "status", "created_date", "age_days", "last_outbound", "idle_days", "rank")


def needs_review_message(spark: SparkSession, base_dir: str, channel: str = "l3-review", **kw) -> DataFrame:
    return M.review_digest(needs_review_list(spark, base_dir, **kw), channel)


def team_backlog_report(spark: SparkSession, base_dir: str, team_order: list[str] | None = None, level: str = "L3",
                        tag: str = "l3-review", as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    """Tagged backlog per status and team, stalest first, with team and status counts."""
    team_order = team_order or []
    t, cur = _t(spark, base_dir)
    tagged = B.tagged_backlog(cur, level, tag)
    cleaned = B.clean_backlog(tagged, t.agents).select("ticket_id", "num", "status", "team", "assignee", "created_at")
    aged = B.ageing_columns(cleaned.join(B.last_outbound(t.ticket_messages, cleaned), "ticket_id", "left"), as_of, tz)
    ranked = B.stalest_rank(aged, team_order)
    team_counts = ranked.groupBy("status", "team").agg(F.count(F.lit(1)).alias("team_count"))
    status_counts = ranked.groupBy("status").agg(F.count(F.lit(1)).alias("status_count"))
    return (
        ranked.join(team_counts, ["status", "team"]).join(status_counts, "status")
        .select("ticket_id", "num", "status", "team", "assignee", "age_days", "idle_days", "rank", "team_rank",
                "team_count", "status_count")
    )


def team_backlog_messages(spark: SparkSession, base_dir: str, channel: str = "l3-backlog",
                          untagged_channel: str = "l3-untagged", **kw) -> DataFrame:
    """Digest messages: OPEN parent and PENDING reply per channel; untagged teams go to their own channel."""
    return M.backlog_digest(team_backlog_report(spark, base_dir, **kw), channel, untagged_channel)


def similar_resolved_tickets(spark: SparkSession, base_dir: str, k: int = 5, min_similarity: float = 0.5) -> DataFrame:
    """For each ticket in the L3 backlog, the closed tickets most like it, so that agents can reuse how those were resolved."""
    t, folder = Tables(spark, base_dir), run_dir(spark, "similar_resolved_tickets")

    def stored(table, name):
        """Kept for the steps that share it, so that the large tables are shuffled once."""
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    cur = stored(L.latest_tickets(t.ticket_versions, columns=["subject", "status", "email", "level", "tags"]), "current")
    words = stored(similar.ticket_words(cur, t.ticket_messages), "words")
    closed = L.normalize_tickets(cur).filter(F.col("status_norm") == "closed").select("ticket_id")
    asking = words.join(B.tagged_backlog(cur).select("ticket_id"), "ticket_id", "left_semi")
    return similar.most_similar(asking, words.join(closed, "ticket_id", "left_semi"), k, min_similarity)
