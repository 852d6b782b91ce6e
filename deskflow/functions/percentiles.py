"""Exact percentiles without holding a group's values in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Value ranges per doubling: a range spans about 1 % of its values.
RANGES = 64


def value_range(value: Column) -> Column:
    """A coarse number that never decreases with the value."""
    return F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * RANGES)


def exact_percentiles(counts: DataFrame, group: list[str], fractions: dict[str, float], value: str = "value", n: str = "n") -> DataFrame:
    """Per group (non-null keys), one linearly interpolated percentile per name in ``fractions``.

    ``counts`` says how often each value occurs in a group; NULL values are left out. Only value ranges that hold a
    wanted rank are sorted, each on its own. The input is read twice, so a caller with a costly one should store it first.
    """
    rows = counts.filter(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("_v"), F.col(n).alias("_n"))
    rows = rows.withColumn("_range", value_range(F.col("_v")))
    along = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        rows.groupBy(*group, "_range").agg(F.sum("_n").alias("_size"))
        .withColumn("_before", F.coalesce(F.sum("_size").over(along), F.lit(0)))
        .withColumn("_total", F.sum("_size").over(Window.partitionBy(*group)))
    )
    position = {name: F.lit(float(f)) * (F.col("_total") - 1) for name, f in fractions.items()}
    ranks = [rank for p in position.values() for rank in (F.floor(p), F.ceil(p))]
    wanted = F.exists(F.array(*ranks), lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_size")))
    inside = Window.partitionBy(*group, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(ranges.filter(wanted), [*group, "_range"]).withColumn("_end", F.col("_before") + F.sum("_n").over(inside))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("_v")))

    def interpolated(p: Column) -> Column:
        low, high = at(F.floor(p)), at(F.ceil(p))
        return low + (high - low) * F.max(p - F.floor(p))

    return placed.groupBy(*group).agg(*[interpolated(p).alias(name) for name, p in position.items()])
