"""Target-distribution importance resampling: draw documents that read like a target set.

A text's features are its runs of one to three words, hashed by CRC-32 into `BUCKETS`. A bucket's gain is the logarithm of
its share of the target's features over its share of the source's, so a document's summed gains say how much more likely
the target is to have produced it. Gumbel noise fixed by the document's id turns the best scores into a weighted draw
without replacement.

CRCs are computed for the distinct features of a block of texts: those of equal length form a matrix of bytes, and one
table lookup a column updates all their CRCs at once.

Null texts, and texts without a word, have no features: weight 0, never drawn. Repeated rows are scored each on their own.
A null id counts as an empty one and loses ties. Memory follows the longest text, as a text is scored as a whole.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions.ranking import global_row_number
from deskflow.llm.vectors import summed
from deskflow.llm.words import ALPHANUMERIC, LOWER, Block, Words, add_columns, blocks, span_hashes
from deskflow.sources.tables import run_dir

BUCKETS = 10_000
LONGEST_RUN = 3
#: Fewer features of one length than this are not worth a matrix.
SMALL_GROUP = 8


def crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


CRC_TABLE = crc_table()


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of bytes."""
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    out = np.empty(len(starts), np.uint32)
    for a, b in zip(edges[:-1], edges[1:]):
        group = order[a:b]
        if len(group) < SMALL_GROUP:
            out[group] = [zlib.crc32(data[starts[i] : ends[i]]) for i in group]
            continue
        columns = data[np.arange(lengths[group[0]])[:, None] + starts[group]]
        crcs = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in columns:
            crcs = CRC_TABLE[(crcs & np.uint32(0xFF)) ^ column] ^ (crcs >> np.uint32(8))
        out[group] = ~crcs
    return out


def spaced_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words joined by single spaces, and where each begins and ends there."""
    sizes = words.ends - words.starts + 1
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = np.append(words.data, np.uint8(0))[np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts - starts, sizes)]
    data[ends - 1] = ord(" ")
    return data, starts, ends - 1


def feature_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every feature in a block."""
    words = Words(block, ALPHANUMERIC, LOWER[block.data])
    data, starts, ends = spaced_words(words)
    texts = words.texts()
    runs = [np.flatnonzero(texts[: len(texts) - n] == texts[n:]) for n in range(min(LONGEST_RUN, len(texts)))]
    if not runs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.concatenate(runs)
    last = np.concatenate([run + n for n, run in enumerate(runs)])
    _, example, feature = np.unique(span_hashes(data, starts[first], ends[last]), return_index=True, return_inverse=True)
    buckets = span_crcs(data, starts[first[example]], ends[last[example]]) % BUCKETS
    return texts[first], buckets[feature].astype(np.int64)


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        return sum((np.bincount(feature_buckets(block)[1], minlength=BUCKETS) for block in blocks(batch.column(0))), np.zeros(BUCKETS))

    return summed(texts.select(text), BUCKETS, count).astype(np.int64)


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share of the target over that of the source, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    shares = ((t + 1) * all_source / ((s + 1) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(share)) for share in shares], np.int64)


def add_weights(documents: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """All columns, and the text's n_words, n_features and weight (the sum of its features' gains)."""
    sent = documents.sparkSession.sparkContext.broadcast(gains)

    def compute(block: Block) -> list[pa.Array]:
        texts, buckets = feature_buckets(block)
        words = Words(block, ALPHANUMERIC, LOWER[block.data]).counts
        weights = np.bincount(texts, sent.value[buckets], len(block))  # whole numbers, exact in doubles
        return [pa.array(words, pa.int64()), pa.array(np.bincount(texts, minlength=len(block))), pa.array(weights.astype(np.int64))]

    return add_columns(documents, text, "n_words long, n_features long, weight long", lambda: compute)


def gumbel_noise(id: str, seed: int) -> Column:
    """A thousandfold draw from the standard Gumbel distribution, fixed by the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: id, n_features, weight, score and rank, null for those not drawn.

    `percent` of the documents with at least `min_words` words are drawn. Scores are written once, as ranking reads them twice.
    """
    spark = documents.sparkSession
    gains = bucket_gains(bucket_counts(documents, text), bucket_counts(target, text))
    weighted = add_weights(documents.select(id, text), gains, text)
    path = run_dir(spark, "scores")
    weighted.select(
        id, "n_features", "weight", (F.col("weight") + gumbel_noise(id, seed)).alias("score"), (F.col("n_words") >= min_words).alias("eligible")
    ).write.parquet(path)
    scores = spark.read.parquet(path)
    drawn = scores.where("eligible").count() * percent // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last(id), F.asc("n_features"), F.asc("weight")]
    ranked = global_row_number(scores, order, "rank", dtype="long")
    return ranked.select(id, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resampled_documents(spark, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's texts, its score, and its place in a draw of five percent."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
