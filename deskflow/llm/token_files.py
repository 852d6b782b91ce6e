"""Count documents and their tokens in flat token files that have no index.

A file is a row of 16- or 32-bit token ids in which a separator id ends every document. Files are read in blocks; each
task searches its blocks for the separator with one comparison over the whole array and reports complete documents and
the loose ends. How many separators lie before each block follows from a prefix scan over the blocks' counts, in two
levels so that no task sees all blocks of a file. It numbers the documents and joins those that blocks cut.

Tokens after the last separator are a document of their own; an empty file has none. Files must lie in a file system
that pyarrow can open (a mounted folder, HDFS, S3 or GCS).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.sources.tables import shared_dir

BLOCK_TOKENS = 1 << 21
#: Blocks that one task of the prefix scan handles together.
GROUP_BLOCKS = 1024


def token_blocks(spark: SparkSession, folder: str, token_bytes: int, block_tokens: int) -> DataFrame:
    """path, block and size (tokens) of every block of the folder's files; only their lengths are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length").where("length > 0")
    tokens = F.floor(F.col("length") / token_bytes)
    last = F.floor((tokens - 1) / block_tokens)
    blocks = files.select("path", tokens.alias("tokens"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    return blocks.select("path", "block", F.least(F.lit(block_tokens), F.col("tokens") - F.col("block") * block_tokens).cast("long").alias("size"))


def scan_blocks(blocks: DataFrame, separator: int, token_bytes: int, block_tokens: int) -> DataFrame:
    """Per block: the offsets of its separators in the file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, size in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    data = file.read_at(size * token_bytes, block * block_tokens * token_bytes)
                found = np.flatnonzero(np.frombuffer(data, f"<u{token_bytes}") == separator) + block * block_tokens
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([block]), pa.array([size]), pa.array([found])], ["path", "block", "size", "ends"])

    return blocks.mapInArrow(run, "path string, block long, size long, ends array<long>")


def document_lengths(
    spark: SparkSession, folder: str, separator: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """path, document (from 0 in each file), start (token offset) and n_tokens without the separator, of every document."""
    shared_dir(spark)
    blocks = token_blocks(spark, folder, token_bytes, block_tokens)
    spread = blocks.repartition(max(1, spark.sparkContext.defaultParallelism), "path", "block")
    scanned = scan_blocks(spread, separator, token_bytes, block_tokens).checkpoint()

    # Prefix scan: within groups of blocks, then over the groups. The end before a block is the start of its first document.
    counts = scanned.select(
        "path", "block", F.floor(F.col("block") / GROUP_BLOCKS).alias("group"), F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")
    )
    earlier = Window.partitionBy("path", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_groups = Window.partitionBy("path").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = counts.groupBy("path", "group").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    groups = groups.select("path", "group", F.sum("n").over(earlier_groups).alias("n_groups"), F.max("last").over(earlier_groups).alias("last_group"))
    before = (
        counts.withColumns({"n_before": F.sum("n").over(earlier), "last_before": F.max("last").over(earlier)})
        .join(groups, ["path", "group"])
        .select(
            "path",
            "block",
            (F.coalesce("n_before", F.lit(0)) + F.coalesce("n_groups", F.lit(0))).alias("documents"),
            (F.coalesce("last_before", "last_group", F.lit(-1)) + 1).alias("begins"),
        )
    )
    stitched = scanned.join(before, ["path", "block"])
    starts = F.concat(F.array("begins"), F.transform("ends", lambda end: end + 1))
    complete = stitched.select("path", "documents", F.posexplode(F.arrays_zip(F.slice(starts, F.lit(1), F.size("ends")).alias("start"), F.col("ends").alias("end"))))
    complete = complete.select("path", (F.col("documents") + F.col("pos")).alias("document"), "col.start", (F.col("col.end") - F.col("col.start")).alias("n_tokens"))
    last = scanned.groupBy("path").agg(F.sum("size").alias("tokens"), F.sum(F.size("ends")).alias("document"), (F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))), F.lit(-1)) + 1).alias("start"))
    open_end = last.where("start < tokens").select("path", "document", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"))
    return complete.union(open_end)
