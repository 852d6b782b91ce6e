"""Global row numbering without funnelling the whole table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.sources.tables import shared_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None, dtype: str = "int") -> DataFrame:
    """Number rows 1.. in ``order`` across the whole DataFrame.

    A plain ``row_number()`` over an unpartitioned window moves every row into a
    single task. Here the rows are range-partitioned on the order, numbered within
    each range, and shifted by the sizes of the ranges before them. The numbered
    ranges are checkpointed: Spark samples range boundaries anew each time it
    evaluates them, and sizes must belong to the same ranges as the rows.
    ``order`` must make rows unique for a stable result.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    numbered = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*order))).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("_range").agg(F.max("_pos").alias("_n"))  # one row per range
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, "_range")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast(dtype))
        .drop("_range", "_pos", "_offset")
    )


def group_row_number(df: DataFrame, group: list[str], order: list[Column], bucket: Column, name: str = "rank") -> DataFrame:
    """Number rows 1.. within each ``group`` in ``order``, without one task per group.

    ``bucket`` is a coarse value that never decreases along ``order`` (the day of
    the leading timestamp, say). Rows are numbered and counted inside each
    (group, bucket) in one windowed pass, then shifted by the sizes of the
    group's earlier buckets, taken from one row per (group, bucket); a group
    holding a large share of the rows is spread over its buckets. The join back
    is on the window's own partitioning, so the input is shuffled once.
    ``order`` must make rows unique for a stable result.
    """
    keyed = df.withColumn("_g", F.struct(*[F.col(g) for g in group])).withColumn("_b", bucket)
    part = Window.partitionBy("_g", "_b")
    numbered = keyed.withColumn("_pos", F.row_number().over(part.orderBy(*order))).withColumn(
        "_n", F.count(F.lit(1)).over(part)
    )
    earlier = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.filter(F.col("_pos") == 1)
        .select("_g", "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    )
    return (
        numbered.join(offsets, ["_g", "_b"])
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("int"))
        .drop("_g", "_b", "_pos", "_n", "_offset")
    )
