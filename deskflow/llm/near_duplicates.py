"""Near-duplicate documents by word shingles, with sequential Bayesian verification.

1. Every text becomes its set of distinct word shingles. Documents with equal sets form a class at once;
   only the class's smallest id goes on.
2. MinHash values in bands of `ROWS` give candidates: documents that agree on a band share a bucket. There are
   as many bands as it takes for a pair at the threshold to be missed with probability `MISS` at most.
3. A bucket's smallest id is its hub, and a hub's buckets form one group, so a document goes to a few groups
   instead of into pairs with every bucket mate. Groups of many shingles are cut into blocks. Each block is compared
   with the hub first; then only members that this did not link are compared with all others, two blocks a task. A
   group of near copies thus costs in proportion to its size.
4. Within a task, a pair's signatures are compared a batch at a time. A pair is dropped as soon as the
   posterior probability that it reaches the threshold (uniform prior) falls below `MISS`. Survivors are
   verified on their full sets, unless earlier links already join them. A task returns a spanning forest.
5. Connected components of these links are the groups of near-duplicates.

Null and blank texts have no shingles and are linked with nothing. Rows without an id are linked with nothing
and kept. Repeated rows share an id and therefore a component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskflow.functions.components import components
from deskflow.llm.words import LOWER, NOT_SPACES, Words, blocks, mixed, window_hashes
from deskflow.sources.tables import shared_dir

ROWS = 6
BATCH = 24
MISS = 1e-6
BLOCK_SHINGLES = 1 << 18
#: So many ids, a few megabytes, are sent to every task.
BROADCAST_ROWS = 200_000


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))


def least_matches(percent: int, hashes: int) -> list[int]:
    """For each number of compared hashes, BATCH at a time, the fewest matches with which a pair may go on.

    With a uniform prior, P(similarity >= t | m of n match) is the chance of at most m successes in n + 1 draws at t.
    """
    t, out = percent / 100, []
    for n in range(BATCH, hashes + 1, BATCH):
        total, m = 0.0, -1
        while total < MISS:
            m += 1
            total += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Per block of texts: its first row and each text's sorted distinct shingle hashes."""
    for block in blocks(column):
        words = Words(block, NOT_SPACES, LOWER[block.data])
        hashes = words.hashes()
        windows = window_hashes(hashes, size)
        sets = []
        for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if end - start >= size:
                sets.append(np.unique(windows[start : end - size + 1]))
            elif end > start:  # fewer words than a shingle: the whole sequence is one
                sets.append(window_hashes(hashes[start:end], end - start) + np.uint64(end - start))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield block.first, sets


def signatures(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """MinHash values, a row for each non-empty set."""
    sets = [s for s in sets if len(s)]
    if not sets:
        return np.zeros((0, hashes), np.uint32)
    seeds = mixed(np.arange(1, 2 * hashes + 1, dtype=np.uint64)).astype(np.uint32)
    out = np.empty((len(sets), hashes), np.uint32)
    values = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    for k in range(hashes):
        out[:, k] = np.minimum.reduceat(values * (seeds[k] | np.uint32(1)) + seeds[hashes + k], starts)
    return out


def sketches(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """id, n_shingles, a fingerprint of the set, and a hash for each band (none for an empty set)."""
    bands = band_count(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), size):
                rows = np.zeros((len(sets), bands), np.uint64)
                full = np.array([len(s) > 0 for s in sets])
                hashes = signatures(sets, bands * ROWS).reshape(-1, bands, ROWS)
                mix = np.zeros(hashes.shape[:2], np.uint64)
                for k in range(ROWS):
                    mix = mixed(mix * np.uint64(0x9E3779B97F4A7C15) + hashes[:, :, k])
                rows[full] = mix
                counts = np.where(full, bands, 0)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                prints = [[s.sum(dtype=np.uint64), mixed(s ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)] for s in sets]
                prints = np.array(prints, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(prints[:, 0]),
                        pa.array(prints[:, 1]),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows[full].ravel().view(np.int64))),
                    ],
                    ["id", "n_shingles", "print_a", "print_b", "bands"],
                )

    schema = T.StructType([documents.schema["id"]])
    for name, kind in (("n_shingles", T.LongType()), ("print_a", T.LongType()), ("print_b", T.LongType()), ("bands", T.ArrayType(T.LongType()))):
        schema = schema.add(name, kind)
    return documents.select("id", "text").mapInArrow(run, schema)


def sets_with_signatures(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """id with its shingle set and the low byte of each MinHash value, both binary. (The high byte of a large set's minimum is 0.)"""
    hashes = band_count(percent) * ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), size):
                full = pa.array([len(s) > 0 for s in sets])
                ids = batch.column(0).slice(first, len(sets)).filter(full)
                marks = signatures(sets, hashes).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([s.tobytes() for s in sets if len(s)], pa.binary()), pa.array([m.tobytes() for m in marks], pa.binary())],
                    ["id", "shingles", "signature"],
                )

    schema = T.StructType([documents.schema["id"]]).add("shingles", T.BinaryType()).add("signature", T.BinaryType())
    return documents.select("id", "text").mapInArrow(run, schema)


def forest(sets: list[np.ndarray], marks: np.ndarray, side: np.ndarray | None, percent: int, least: list[int]) -> list[tuple[int, int]]:
    """Links that join all sets reaching the threshold; with a `side` (flags), only sets on it are compared, with those off it."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    inside = np.zeros(codes.max() + 1, np.int32)
    label, links = np.arange(len(sets)), []
    off = None if side is None else np.flatnonzero(~side)
    for a in range(len(sets) - 1) if side is None else np.flatnonzero(side).tolist():
        others = np.arange(a + 1, len(sets)) if side is None else off
        wanted = (label[others] != label[a]) & (100 * np.minimum(sizes[others], sizes[a]) >= percent * np.maximum(sizes[others], sizes[a]))
        others = others[wanted]
        matches = np.zeros(len(others), np.int64)
        for k, fewest in enumerate(least):
            if not len(others):
                break
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches = matches + (marks[others, part] == marks[a, part]).sum(1)
            others, matches = others[matches >= fewest], matches[matches >= fewest]
        if not len(others):
            continue
        own = codes[starts[a] : starts[a] + sizes[a]]
        inside[own] = 1
        lengths = sizes[others]
        first = np.cumsum(lengths) - lengths
        flat = np.arange(lengths.sum()) + np.repeat(starts[others] - first, lengths)
        common = np.add.reduceat(inside[codes[flat]], first)
        inside[own] = 0
        for b in others[100 * common >= percent * (sizes[a] + lengths - common)]:
            if label[b] != label[a]:
                links.append((a, int(b)))
                label[label == label[b]] = label[a]
    return links


def first_tasks(members: DataFrame) -> DataFrame:
    """Rows (hub, low, high, part, id): a task for each group of one block, and one for each block of a larger group with the hub's document."""
    high = F.lit(-1).cast("long")
    small = members.where("parts = 1").select("hub", F.col("part").alias("low"), F.col("part").alias("high"), "part", "id")
    large = members.where("parts > 1 and id <> hub").select("hub", F.col("part").alias("low"), high.alias("high"), "part", "id")
    return small.union(large).union(large.select("hub", "low", "high").distinct().select("hub", "low", "high", high, "hub"))


def block_tasks(members: DataFrame, links: DataFrame) -> DataFrame:
    """What is left in groups of several blocks (hub, low, high, part, id): members without a link to their hub, with every member.

    Members with such a link are joined already and not compared with each other. Their blocks are numbered after the others'.
    """
    linked = links.select("hub", F.when(F.col("a") == F.col("hub"), F.col("b")).otherwise(F.col("a")).alias("id")).distinct()
    large = members.where("parts > 1").join(linked.withColumn("linked", F.lit(True)), ["hub", "id"], "left")
    marked = large.withColumn("linked", F.coalesce("linked", F.col("id") == F.col("hub")))
    blocks_of = lambda rows: F.ceil(F.coalesce(F.sum(F.when(rows, F.col("n_shingles"))), F.lit(0)) / BLOCK_SHINGLES)
    counts = marked.groupBy("hub").agg(blocks_of(~F.col("linked")).alias("free"), blocks_of(F.col("linked")).alias("joined")).where("free > 0")
    block = F.pmod(F.xxhash64("id"), F.greatest(F.when(F.col("linked"), F.col("joined")).otherwise(F.col("free")), F.lit(1)))
    return (
        marked.join(counts, "hub")
        .withColumn("part", F.when(F.col("linked"), F.col("free")).otherwise(0) + block)
        .withColumn("others", F.col("free") + F.when(F.col("linked"), 0).otherwise(F.col("joined")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
        .select("hub", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id")
    )


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its id, n_shingles, component_id (smallest id reachable over links) and kept (it is that id).

    Two documents are linked if their sets of `size`-word shingles have a Jaccard similarity of `percent` or more.
    """
    shared_dir(documents.sparkSession)
    documents = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    all_sketches = sketches(documents, size, percent).checkpoint()
    kind = ["n_shingles", "print_a", "print_b"]
    classes = all_sketches.where("n_shingles > 0 and id is not null").groupBy(*kind).agg(F.min("id").alias("first_id"))
    firsts = all_sketches.where("id is not null").join(classes.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")

    members = firsts.select("id", "n_shingles", F.posexplode("bands").alias("band", "hash"))
    hubs = members.groupBy("band", "hash").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub <> last").drop("last")
    groups = members.join(hubs, ["band", "hash"]).groupBy("hub", "id").agg(F.first("n_shingles").alias("n_shingles")).checkpoint()
    sized = groups.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    numbered = groups.join(sized, "hub").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    least = least_matches(percent, band_count(percent) * ROWS)

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        marks = np.stack([np.frombuffer(x.as_buffer(), np.uint8) for x in table["signature"]])
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        links = forest(sets, marks, None if low == high else table["part"].to_numpy() == high, percent, least)
        ids = table["id"].combine_chunks()
        ends = [ids.take(pa.array([pair[k] for pair in links], pa.int64())) for k in (0, 1)]
        return pa.table({"hub": table["hub"].combine_chunks().slice(0, len(links)), "a": ends[0], "b": ends[1]})

    id_type = documents.schema["id"].dataType
    edge_type = T.StructType().add("hub", id_type).add("a", id_type).add("b", id_type)

    def compared(tasks: DataFrame, ids: DataFrame) -> DataFrame:
        """The links (hub, a, b) found in tasks (hub, low, high, part, id) over the documents with these ids."""
        sets = sets_with_signatures(documents.join(ids, "id", "left_semi"), size, percent)
        return tasks.join(sets, "id").groupBy("hub", "low", "high").applyInArrow(link, edge_type)

    links = compared(first_tasks(numbered), groups.select("id").distinct()).checkpoint()
    left = block_tasks(numbered, links).checkpoint()
    ids = left.select("id").distinct()
    few = left.count() <= BROADCAST_ROWS  # then the texts need not be shuffled to find theirs
    edges = links.union(compared(left, F.broadcast(ids) if few else ids)).select("a", "b")
    found = components(edges)
    return (
        all_sketches.drop("bands")
        .join(classes, kind, "left")
        .join(found, F.col("first_id") == F.col("node"), "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "first_id", "id")))
        .select(F.col("id").alias(id), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def document_components(spark, tables_dir: str) -> DataFrame:
    """Near-duplicates among all documents: three-word shingles, similarity of 85 % or more."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=3, percent=85)
