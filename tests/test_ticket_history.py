"""Validity periods of tickets with tied, repeated and returning versions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from deskflow.operators import lifecycle as L
from deskflow.sources.tables import Tables


def test_periods_join_up_and_end_with_the_current_version(spark, odd_dir):
    versions = Tables(spark, odd_dir).ticket_versions
    history = L.ticket_history(versions).cache()
    following = F.lead("valid_from").over(Window.partitionBy("ticket_id").orderBy("valid_from"))
    assert history.withColumn("next", following).filter(~F.col("next").eqNullSafe(F.col("valid_to"))).isEmpty()

    current = L.latest_tickets(versions).select("ticket_id", F.upper(F.trim("status")).alias("now"))
    newest = history.filter("valid_to is null").join(current, "ticket_id", "full")
    assert newest.count() == current.count()
    assert newest.filter("coalesce(status, '') <> coalesce(now, '') and now not in ('', '-')").isEmpty()


def test_a_returning_value_starts_a_period_and_other_changes_do_not(spark):
    rows = [(1, "open", "a"), (2, " OPEN ", "b"), (3, "closed", "b"), (3, "closed", "b"), (4, "Open", "c"), (5, "-", "c"), (6, None, "c")]
    versions = spark.createDataFrame(rows, "at int, status string, subject string").select(
        F.lit("t").alias("ticket_id"), "status", "subject", F.timestamp_seconds("at").alias("source_timestamp")
    )
    for name in L.VERSION_COLUMNS:
        if name not in versions.columns:
            versions = versions.withColumn(name, F.lit(None).cast("string"))
    got = L.ticket_history(versions).orderBy("valid_from").select(F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "status")
    assert [tuple(r) for r in got.collect()] == [(1, 3, "OPEN"), (3, 4, "CLOSED"), (4, 5, "OPEN"), (5, None, None)]
