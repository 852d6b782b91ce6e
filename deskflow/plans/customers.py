"""Customer fact and review-selection jobs: ``fn(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from deskflow.functions import columns as C
from deskflow.operators import customers as CU
from deskflow.operators import lifecycle as L
from deskflow.operators import text as TX
from deskflow.sources import schemas as S
from deskflow.sources.tables import Tables, read_state, run_dir, shared_dir


def _t(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return t, L.latest_tickets(t.ticket_versions)


def latest_signup(spark: SparkSession, base_dir: str) -> DataFrame:
    return CU.latest_signup(Tables(spark, base_dir).signups).select("email", "country", "region", "city", "created_at")


def ltv_from_analyses(spark: SparkSession, base_dir: str) -> DataFrame:
    return CU.ltv_from_analyses(Tables(spark, base_dir).analyses)


def infer_gateway(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return CU.infer_gateway(t.accounts, t.analyses)


def customer_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _t(spark, base_dir)
    return CU.customer_facts(cur, t.ticket_events, t.accounts, t.signups, t.analyses).drop("user_id")


def customer_profiles(spark: SparkSession, base_dir: str, profiles_dir: str | None = None) -> DataFrame:
    """Full refresh of the profile table, written as a new snapshot; readers follow the ``CURRENT`` pointer.

    The snapshot folder is complete before the pointer file names it, so a reader
    never sees a half-written table; older snapshots are left for the caller to expire.
    """
    t, cur = _t(spark, base_dir)
    facts = CU.customer_facts(cur, t.ticket_events, t.accounts, t.signups, t.analyses)
    profiles = CU.customer_profiles(facts, t.accounts, t.payments)
    root = profiles_dir or os.path.join(shared_dir(spark), "customer_profiles")
    version = run_dir(spark, "profiles").rsplit("/", 1)[-1]
    snap = os.path.join(root, version)
    profiles.write.mode("overwrite").parquet(snap)
    _write_pointer(spark, root, version)
    return spark.read.parquet(os.path.join(root, read_pointer(spark, root)))


def _write_pointer(spark: SparkSession, root: str, version: str) -> None:
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").json(os.path.join(root, "CURRENT"))


def read_pointer(spark: SparkSession, root: str) -> str:
    """The snapshot folder that readers of a snapshotted table should use."""
    return spark.read.json(os.path.join(root, "CURRENT")).first()["version"]


def ticket_details(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _t(spark, base_dir)
    picked = cur.filter(C.upper_trim("status") == "OPEN")
    return CU.ticket_details(picked, cur, t.accounts, t.signups)


def review_selection(spark: SparkSession, base_dir: str, n: int = 1, reviewed_path: str | None = None,
                     tag: str = "l3-review", out_dir: str | None = None) -> DataFrame:
    """Next high-value tickets for review; the picks are added to the reviewed set (all kept)."""
    t, cur = _t(spark, base_dir)
    reviewed = read_state(spark, reviewed_path, S.REVIEWED)
    picks = CU.review_selection(cur, t.accounts, reviewed, n, tag)
    out = out_dir or run_dir(spark, "review_selection")
    picks.write.mode("overwrite").parquet(os.path.join(out, "picks"))
    written = spark.read.parquet(os.path.join(out, "picks"))
    reviewed.unionByName(written.select("ticket_id")).distinct().write.mode("overwrite").parquet(os.path.join(out, "reviewed"))
    return written


def recent_valuable_review(spark: SparkSession, base_dir: str, n: int = 1, reviewed_path: str | None = None) -> DataFrame:
    t, cur = _t(spark, base_dir)
    reviewed = read_state(spark, reviewed_path, S.REVIEWED)
    return CU.recent_valuable_review(cur, t.accounts, reviewed, n)


def classify_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.classify_messages(Tables(spark, base_dir).ticket_messages)


def reply_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.reply_summary(TX.classify_messages(Tables(spark, base_dir).ticket_messages, dedupe=False))


def briefing_context(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cur = _t(spark, base_dir)
    return TX.briefing_context(cur, t.ticket_messages, t.analyses)
