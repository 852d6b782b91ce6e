"""Group numbering by buckets equals a plain per-group row_number; paged statements keep every proof line."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from deskflow.functions.ranking import global_row_number, group_row_number
from deskflow.plans import reports


def test_group_row_number_matches_plain_row_number(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2025, 11, 1)
    # Made-up rows: one hot group, small groups, a NULL group key.
    rows = [("hot", i, t0 + dt.timedelta(minutes=rng.randrange(0, 30 * 1440))) for i in range(3000)]
    rows += [(f"g{i % 7}", 10000 + i, t0 + dt.timedelta(hours=rng.randrange(0, 700))) for i in range(200)]
    rows += [(None, 20000 + i, t0 + dt.timedelta(days=i)) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, id long, ts timestamp")
    got = group_row_number(df, ["g"], [F.col("ts"), F.col("id")], F.to_date("ts"), "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("ts", "id")))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())


def test_statement_pages_hold_every_payment_once(spark, sf_small):
    msgs = reports.vendor_statement_messages(spark, sf_small)
    totals = reports.vendor_statements(spark, sf_small)
    expected = {(r["account_email"], r["vendor"]): r["n"] for r in
                totals.groupBy("account_email", "vendor").agg(F.sum("n_payments").alias("n")).collect()}
    lines = {}
    for r in msgs.collect():
        key = (r["account_email"], r["vendor"])
        nums = [int(m.group(1)) for m in re.finditer(r"^(\d+)\. ", r["text"], re.M)]
        lines.setdefault(key, []).extend(nums)
    assert expected
    for key, n in expected.items():
        assert sorted(lines.get(key, [])) == list(range(1, n + 1)), key


def test_global_ranks_stay_complete_on_a_large_table(spark):
    df = spark.range(1_000_000).select(F.xxhash64("id").alias("key"), "id")
    ranked = global_row_number(df, [F.col("key"), F.col("id")], "n", partitions=40)
    previous = F.lag("key").over(Window.partitionBy(F.floor(F.col("n") / 50_000)).orderBy("n"))
    steps = ranked.withColumn("before", previous)
    got = steps.agg(F.countDistinct("n"), F.min("n"), F.max("n"), F.count_if(F.col("before") > F.col("key"))).first()
    assert tuple(got) == (1_000_000, 1, 1_000_000, 0)
