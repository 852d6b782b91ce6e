"""Words that a week's new tickets use much more than those of the weeks before: the first sign of a new problem."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.operators import kpis as K

#: A week is compared with so many weeks before it.
BASE_WEEKS = 4


def rising_words(tickets: DataFrame, as_of: str, tz: str, k: int = 20) -> DataFrame:
    """Per complete local week, the ``k`` words whose share of tickets rose most, by the z-score of two proportions.

    ``tickets`` holds ``ticket_id, created_at, words`` (distinct words, or none). Weeks without a full base, or whose base has no ticket, are left out.
    Words are counted per week before anything else, so the windows see one row a week and word.
    """
    week = K.week_start("created_at", tz)
    ended = tickets.withColumn("wk", week).filter(F.col("wk") < K.week_start(C.ts_lit(as_of), tz))
    number = F.datediff("wk", F.lit("1970-01-05").cast("date")) / 7
    totals = ended.groupBy("wk").agg(F.count("*").alias("n")).withColumn("number", number.cast("int"))  # one row a week
    base = Window.orderBy("number").rangeBetween(-BASE_WEEKS, -1)
    totals = totals.select(
        "wk", "number", "n", F.sum("n").over(base).alias("m"),
        (F.col("number") - F.min("number").over(Window.partitionBy())).alias("age"),
    )
    counts = ended.select("wk", F.explode("words").alias("word")).groupBy("wk", "word").agg(F.count("*").alias("tickets"))
    before = F.sum("tickets").over(Window.partitionBy("word").orderBy("number").rangeBetween(-BASE_WEEKS, -1))
    both = F.col("n") + F.col("m")
    p = (F.col("tickets") + F.col("before")) / both
    spread = F.sqrt(p * (1 - p) * (1 / F.col("n") + 1 / F.col("m")))
    best = Window.partitionBy("wk").orderBy(F.desc("score"), "word")
    return (
        counts.join(totals, "wk")
        .withColumn("before", F.coalesce(before, F.lit(0)))
        .filter((F.col("m") > 0) & (F.col("age") >= BASE_WEEKS))
        .withColumn("share", F.col("tickets") / F.col("n"))
        .withColumn("base_share", F.col("before") / F.col("m"))
        .withColumn("score", F.try_divide(F.col("share") - F.col("base_share"), spread))
        .filter(F.col("score") > 0)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("wk", "rank", "word", "tickets", "share", "base_share", "score")
    )
