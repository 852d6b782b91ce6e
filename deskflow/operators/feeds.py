"""Health of the received feeds: rows, repeats, orphans and age, to be checked before reports are built on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.operators.escalations import chat_time

#: Per feed: the column that tells its newest time, and the id that must exist in a parent table.
FEEDS = {
    "ticket_versions": ("source_timestamp", None),
    "ticket_events": ("created_at", "ticket_id"),
    "ticket_messages": ("ts", "ticket_id"),
    "analyses": ("created_at", "ticket_id"),
    "payments": ("created_at", "user_id"),
    "bookings": ("created_at", None),
    "chat_messages": ("ts", None),
}


def feed_checks(feeds: dict[str, DataFrame], accounts: DataFrame, as_of: str, max_age_hours: int = 24) -> DataFrame:
    """One row per feed, empty ones included: rows, exact repeats, orphans, newest time, and whether that is recent.

    Rows are compared by a digest of all their columns, so long texts are not shuffled.
    """
    def digests(name):
        time = chat_time("ts") if name == "chat_messages" else F.col(FEEDS[name][0])
        options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        row = F.unhex(F.sha2(F.to_json(F.struct("*"), options), 256))
        return feeds[name].select(F.lit(name).alias("feed"), row.alias("row"), time.alias("newest"))

    def ids(rows, parent):
        return rows.select(F.lit(parent).alias("parent"), F.col(parent).cast("string").alias("id")).filter("id is not null")

    union = lambda parts: reduce(DataFrame.unionByName, parts)
    counts = (
        union([digests(name) for name in FEEDS])
        .groupBy("feed", "row").agg(F.count("*").alias("n"), F.max("newest").alias("newest"))
        .groupBy("feed").agg(F.sum("n").alias("n_rows"), (F.sum("n") - F.count("*")).alias("repeats"), F.max("newest").alias("newest"))
    )
    parents = union([ids(feeds["ticket_versions"], "ticket_id"), ids(accounts, "user_id")]).distinct()
    children = union([ids(feeds[name], parent).withColumn("feed", F.lit(name)) for name, (_, parent) in FEEDS.items() if parent])
    per_id = children.groupBy("feed", "parent", "id").agg(F.count("*").alias("n"))
    orphans = per_id.join(parents, ["parent", "id"], "left_anti").groupBy("feed").agg(F.sum("n").alias("orphans"))
    names = counts.sparkSession.createDataFrame([(n, p is not None) for n, (_, p) in FEEDS.items()], "feed string, has_parent boolean")
    fresh = F.col("newest") >= C.ts_lit(as_of) - F.make_interval(hours=F.lit(max_age_hours))
    return names.join(counts, "feed", "left").join(orphans, "feed", "left").select(
        "feed",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("repeats", F.lit(0)).cast("long").alias("repeats"),
        F.when(F.col("has_parent"), F.coalesce("orphans", F.lit(0))).cast("long").alias("orphans"),
        "newest",
        F.coalesce(fresh, F.lit(False)).alias("fresh"),
    )
