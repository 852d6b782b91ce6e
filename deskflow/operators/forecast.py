"""How many tickets to expect in each coming hour, from the hours before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions import columns as C

DAY, WEEK = 24, 7 * 24
#: The daily and weekly pattern comes from so many weeks, each counting less than the one after it, and the level from the newest ones.
WEEKS = 12
FADE = 0.8
LEVEL_WEEKS = 2


def hourly_tickets(versions: DataFrame, cutoff: str) -> DataFrame:
    """``hour, tickets`` for each hour with a ticket created before the cutoff; hour -1 is the last one before it."""
    created = versions.groupBy("ticket_id").agg(F.min("created_at").alias("created_at"))
    before = created.filter(F.col("created_at") < C.ts_lit(cutoff))
    hour = F.floor(C.exact_minutes(C.ts_lit(cutoff), "created_at") / 60).cast("int")
    return before.groupBy(hour.alias("hour")).agg(F.count("*").alias("tickets"))


def expected_by_slot(hourly: DataFrame) -> DataFrame:
    """``slot, expected`` for the 168 hours of a week, counted from the cutoff.

    Earlier weeks are scaled to the newest ones' number of tickets, so that growth does not lag behind. What a weekday's hour saw is
    mixed with the mean of that hour over all weekdays: the more the weekdays differ beyond what chance explains for
    counts, the more the weekday's own figure counts.
    """
    first = F.min("hour")
    whole_weeks = F.when(first <= -WEEK, F.ceil(first / WEEK) * WEEK).otherwise(first)
    start = hourly.agg(F.greatest(whole_weeks, F.lit(-WEEKS * WEEK)).cast("int").alias("start")).filter("start is not null")
    seen = (
        start.select(F.explode(F.sequence("start", F.lit(-1))).alias("hour"))
        .join(hourly, "hour", "left")
        .select("hour", F.floor((-F.col("hour") - 1) / WEEK).alias("age"), F.coalesce("tickets", F.lit(0)).alias("n"))
    )
    level = F.avg(F.when(F.col("age") < LEVEL_WEEKS, F.col("n"))).over(Window.partitionBy())  # at most WEEKS * WEEK rows
    scale = F.coalesce(F.try_divide(level, F.avg("n").over(Window.partitionBy("age"))), F.lit(0.0))
    slots = (
        seen.select(F.pmod("hour", F.lit(WEEK)).alias("slot"), F.pow(F.lit(FADE), "age").alias("w"), (F.col("n") * scale).alias("n"))
        .groupBy("slot")
        .agg((F.sum(F.col("w") * F.col("n")) / F.sum("w")).alias("own"), (F.sum(F.col("w") ** 2) / F.sum("w") ** 2).alias("noise"))
        .withColumn("of_day", F.col("slot") % DAY)
    )
    same_hour = Window.partitionBy("of_day")
    mean = F.avg("own").over(same_hour)
    by_chance = mean * F.avg("noise").over(same_hour)  # variance of a mean of Poisson counts
    spread = F.var_samp("own").over(same_hour)
    trust = F.greatest(F.coalesce(F.try_divide(spread - by_chance, spread), F.lit(0.0)), F.lit(0.0))
    return slots.select("slot", (trust * F.col("own") + (1 - trust) * mean).alias("expected"))


def ticket_forecast(versions: DataFrame, cutoff: str, days: int = 14) -> DataFrame:
    """``hour, expected`` for every hour of the ``days`` from the cutoff on; only tickets created before it are used."""
    hours = versions.sparkSession.range(days * DAY).select(F.col("id").alias("number"), (F.col("id") % WEEK).cast("int").alias("slot"))
    slots = expected_by_slot(hourly_tickets(versions, cutoff))
    start = C.ts_lit(cutoff) + F.make_interval(hours=F.col("number").cast("int"))
    return hours.join(slots, "slot", "left").select(start.alias("hour"), F.coalesce("expected", F.lit(0.0)).alias("expected"))
