"""Fixity audit of archive replicas with Merkle trees.

An archive is a table of records (file, offset, record). Records are hashed once per replica. Records whose offsets
fall into the same range make a leaf, `FANOUT` neighbouring nodes make a parent, up to one root per file; files are
hashed with their names into buckets under one root of the archive. Two replicas are compared from the top: only below nodes that
differ are the next hashes read, down to the records that are changed, missing or extra.

Ranges are fixed by offset, so a lost record changes its own branch alone. Null files and offsets are compared like
values; null records hash differently from empty ones; repeated rows count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.sources.tables import shared_dir

RANGE_BYTES = 1 << 20
FANOUT = 64
LEVELS = 4
FILE_BUCKETS = 256


def combined(order: list[str], hash: str) -> Column:
    """One hash over the ordered child hashes of a node."""
    children = F.array_sort(F.collect_list(F.struct(*order, hash)))
    return F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", *(F.coalesce(c[x].cast("string"), F.lit("?")) for x in (*order, hash)))), ","), 256)


def record_hashes(archive: DataFrame) -> DataFrame:
    """file, offset and the record's hash, with its range at every level."""
    ranges = [F.floor(F.coalesce("offset", F.lit(-1)) / (RANGE_BYTES * FANOUT**k)).alias(f"range_{k}") for k in range(LEVELS)]
    bucket = F.pmod(F.xxhash64("file"), F.lit(FILE_BUCKETS)).alias("bucket")
    return archive.select(bucket, "file", "offset", F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("null")).alias("hash"), *ranges)


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """Node tables from the root down: the archive, buckets of files, files, and ranges from coarse to fine.

    Every level is stored, and the next one is built from it alone.
    """
    keys = ["bucket", "file"]
    level = records.groupBy(*keys, *(f"range_{k}" for k in range(LEVELS))).agg(combined(["offset"], "hash").alias("hash")).checkpoint()
    nodes = [level]
    for k in range(1, LEVELS + 1):
        parents = level.groupBy(*keys, *(f"range_{j}" for j in range(k, LEVELS)))
        level = parents.agg(combined([f"range_{k - 1}"], "hash").alias("hash")).checkpoint()
        nodes.append(level)
    # The files of a bucket are many in a large archive: hashes of their names and contents are added up instead of listed.
    named = F.sha2(F.concat_ws(":", F.coalesce(F.sha2(F.col("file").cast("string").cast("binary"), 256), F.lit("null")), "hash"), 256)
    total = F.sha2(F.sum(F.conv(F.substring(named, 1, 15), 16, 10).cast("decimal(38,0)")).cast("string"), 256)
    level = level.groupBy("bucket").agg(total.alias("hash")).checkpoint()
    return [level.agg(combined(["bucket"], "hash").alias("hash")), level, *reversed(nodes)]


def differing(left: DataFrame, right: DataFrame, within: DataFrame | None) -> DataFrame:
    """Keys of the nodes that the two replicas do not have in common, below the given nodes."""
    keys = [c for c in left.columns if c != "hash"]
    sides = [left, right]
    if within is not None:
        shared = [c for c in within.columns if c in keys]
        sides = [null_safe(side, within, shared, "left_semi") for side in sides]
    both = sides[0].withColumn("side", F.lit(1)).union(sides[1].select(*left.columns).withColumn("side", F.lit(2)))
    return both.groupBy(*keys, "hash").agg(F.min("side").alias("a"), F.max("side").alias("b")).where("a = b").select(*keys).distinct()


def null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    l, r = left.alias("l"), right.alias("r")
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    return l.join(r, condition, how)


def audit(archive: DataFrame, replica: DataFrame) -> DataFrame:
    """file, offset, status (changed, missing or extra in the replica) and both hashes of every record that differs."""
    shared_dir(archive.sparkSession)
    hashes = [record_hashes(side).checkpoint() for side in (archive, replica)]
    trees = [merkle_tree(side) for side in hashes]
    roots = [tree[0].first() for tree in trees]
    found = None
    if roots[0] == roots[1]:
        hashes = [side.limit(0) for side in hashes]
    else:
        for left, right in zip(trees[0][1:], trees[1][1:]):
            found = differing(left, right, found).checkpoint()
        hashes = [null_safe(side, found, found.columns, "left_semi") for side in hashes]
    sides = [
        side.groupBy("file", "offset").agg(F.array_join(F.array_sort(F.collect_list("hash")), ",").alias(name))
        for side, name in zip(hashes, ("archive_hash", "replica_hash"))
    ]
    a, b = sides[0].alias("a"), sides[1].alias("b")
    both = a.join(b, F.col("a.file").eqNullSafe(F.col("b.file")) & F.col("a.offset").eqNullSafe(F.col("b.offset")), "full")
    status = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("archive_hash").isNull(), "extra").otherwise("changed")
    chosen = lambda c: F.when(F.col("archive_hash").isNotNull(), F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c)
    return both.where(~F.col("archive_hash").eqNullSafe(F.col("replica_hash"))).select(
        chosen("file"), chosen("offset"), status.alias("status"), "archive_hash", "replica_hash"
    )
