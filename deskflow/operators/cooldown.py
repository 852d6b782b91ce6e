"""Cooldown replay: which alert candidates are sent when each send silences a key for a while.

Candidates of one key are processed in time order: a candidate is sent when
nothing was sent before, or when at least ``cooldown`` has passed since the
last *sent* one; suppressed candidates do not restart the clock.

The rule is sequential per key, and one key (a reseller, say) may hold a large
share of all candidates, so the replay is not run as one group per key.
Instead:

* Time is cut into buckets one cooldown wide. Two sends are at least one
  cooldown apart, so a bucket holds at most one send.
* Every candidate ``x`` gets its successor ``f(x)``: the first candidate at or
  after ``x + cooldown``, the next send if ``x`` is sent. It lies in the next
  bucket (found by a running minimum inside one key-bucket, a group bounded by
  one cooldown of one key's candidates) or it is the first candidate of a later
  bucket (found from one summary row per non-empty key-bucket).
* The sends are the chain ``x0, f(x0), f(f(x0)), ...`` from each key's first
  candidate. It is walked by pointer doubling: tables of ``f``, ``f^2``,
  ``f^4``, ... are built by joins on ``(key, time)``, then the chain is
  unfolded from ``x0`` level by level. Each level is checkpointed so the plan
  does not double with every level.

Every step is a join or window on keys that include time, so no task receives
all candidates of one key. The number of levels grows with the log of the
longest chain, which is bounded by the time span over the cooldown.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.sources.tables import shared_dir

MICROS_PER_HOUR = 3_600_000_000


def _successors(c: DataFrame, width: int) -> DataFrame:
    """``(k, t, n)``: for each candidate time ``t`` the first candidate ``n >= t + width`` of its key."""
    c = c.withColumn("b", F.floor(F.col("t") / F.lit(width)))
    # Near successor: the query t + width falls in bucket b + 1; look it up among
    # that bucket's candidates with a running minimum over descending time
    # (targets before queries on equal times, so a target at exactly t + width counts).
    queries = c.select("k", (F.col("b") + 1).alias("b"), (F.col("t") + F.lit(width)).alias("q"), F.col("t").alias("src"))
    targets = c.select("k", "b", F.col("t").alias("q"), F.lit(None).cast("long").alias("src"))
    w = Window.partitionBy("k", "b").orderBy(F.col("q").desc(), F.col("src").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    near = (
        queries.unionByName(targets)
        .withColumn("n", F.min(F.when(F.col("src").isNull(), F.col("q"))).over(w))
        .filter(F.col("src").isNotNull())
        .select("k", F.col("src").alias("t"), "n")
    )
    # Far successor: the first candidate of the first non-empty bucket >= b + 2.
    # One row per non-empty key-bucket, so this window is bounded by the time span.
    firsts = c.groupBy("k", "b").agg(F.min("t").alias("first_t"))
    wb = Window.partitionBy("k").orderBy("b")
    far = firsts.select(
        "k",
        "b",
        F.when(F.lead("b", 1).over(wb) >= F.col("b") + 2, F.lead("first_t", 1).over(wb))
        .otherwise(F.lead("first_t", 2).over(wb))
        .alias("far"),
    )
    return (
        c.join(near, ["k", "t"], "left")
        .join(far, ["k", "b"], "left")
        .select("k", "t", F.coalesce("n", "far").alias("n"))
    )


def cooldown_replay(candidates: DataFrame, key: str, ts: str, cooldown_hours: float) -> DataFrame:
    """Sent candidates ``(key, ts)`` under a cooldown of ``cooldown_hours`` whole hours.

    A candidate is sent when no earlier one was sent or when the whole hours since
    the last sent one are at least ``cooldown_hours``. ``cooldown_hours <= 0``
    sends every distinct candidate. Levels are checkpointed under ``spark.checkpoint.dir``.
    """
    c = candidates.select(F.col(key).alias("k"), F.unix_micros(F.col(ts)).alias("t")).filter(
        F.col("k").isNotNull() & F.col("t").isNotNull()
    ).distinct()
    if cooldown_hours <= 0:
        return c.select(F.col("k").alias(key), F.timestamp_micros("t").alias(ts))
    # Whole hours >= h  <=>  elapsed >= ceil(h) hours (timestamp_diff truncates).
    width = int(math.ceil(cooldown_hours)) * MICROS_PER_HOUR
    shared_dir(c.sparkSession)
    succ = _successors(c, width).checkpoint()
    # The chain has at most one send per bucket: its length is bounded by the
    # number of non-empty buckets of the key.
    longest = (
        succ.groupBy("k")
        .agg(F.count_distinct(F.floor(F.col("t") / F.lit(width))).alias("n"))
        .agg(F.max("n"))
        .first()[0]
        or 0
    )
    levels = [succ.select("k", "t", F.col("n").alias("n0"))]
    step = 1
    while 2 * step < longest:
        prev = levels[-1]
        nxt = (
            prev.alias("a")
            .join(prev.alias("b"), (F.col("a.k") == F.col("b.k")) & (F.col("a.n0") == F.col("b.t")), "left")
            .select(F.col("a.k").alias("k"), F.col("a.t").alias("t"), F.col("b.n0").alias("n0"))
            .checkpoint()
        )
        levels.append(nxt)
        step *= 2
    # Unfold the chain from each key's first candidate, longest jumps first. After
    # the level of jump 2^i, ``sent`` holds f^j(x0) for every multiple j of 2^i
    # below twice the longest jump; after the last level, every j up to the
    # chain's end.
    sent = c.groupBy("k").agg(F.min("t").alias("t"))
    for table in reversed(levels):
        jumped = sent.join(table, ["k", "t"]).filter(F.col("n0").isNotNull()).select("k", F.col("n0").alias("t"))
        sent = sent.unionByName(jumped).distinct().checkpoint()
    return sent.select(F.col("k").alias(key), F.timestamp_micros("t").alias(ts))
