"""Quality classifier: random-indexing word vectors, pooled per document, under a small two-layer network.

Words are runs of letters and digits (case kept) or runs of other marks, hashed into `BUCKETS`. Every bucket has a
fixed sparse random index vector; a word's own vector sums the index vectors of its neighbours over the training
texts. A document is the mean of its words' vectors. The network is trained on a bounded sample of labelled rows
with numpy; a temperature fitted on rows that the training did not see makes its probabilities honest.

Scores depend on the text alone. Null and blank texts pool to a zero vector and get the network's score for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.words import ALPHANUMERIC, SPACES, Block, Words, add_columns, blocks, byte_class
from deskflow.sources.tables import shared_dir

BUCKETS = 1 << 15
DIMENSIONS = 64
MARKS_PER_VECTOR = 4
HIDDEN = 32
#: How many labelled rows the model is fitted on at most: those with the lowest hash of their id.
TRAINING_ROWS = 12_000
SEED = 7

#: 0 for white space, 1 for letters and digits, 2 for all other marks.
KINDS = np.where(SPACES, 0, np.where(ALPHANUMERIC | byte_class((0x41, 0x5A)), 1, 2)).astype(np.uint8)


def index_vectors() -> np.ndarray:
    """A sparse vector of +1 and -1 for each bucket."""
    random = np.random.default_rng(SEED)
    out = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    places = random.integers(0, DIMENSIONS, (BUCKETS, MARKS_PER_VECTOR))
    out[np.arange(BUCKETS)[:, None], places] = random.choice([-1, 1], (BUCKETS, MARKS_PER_VECTOR))
    return out


def word_buckets(block: Block) -> tuple[Words, np.ndarray]:
    words = Words(block, KINDS)
    return words, (words.hashes() >> np.uint64(49)).astype(np.int64)


def context_sums(documents: DataFrame, text: str) -> np.ndarray:
    """Per bucket, the sum of the index vectors of the words beside it. Each task returns one small matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, total = index_vectors(), np.zeros((BUCKETS, DIMENSIONS), np.float32)
        for batch in batches:
            for block in blocks(batch.column(0)):
                words, buckets = word_buckets(block)
                texts = words.texts()
                beside = np.flatnonzero(texts[1:] == texts[:-1])
                centre = np.concatenate([buckets[beside], buckets[beside + 1]])
                other = np.concatenate([buckets[beside + 1], buckets[beside]])
                order = np.argsort(centre, kind="stable")
                centre, other = centre[order], other[order]
                if len(centre):
                    first = np.flatnonzero(np.append(True, centre[1:] != centre[:-1]))
                    total[centre[first]] += np.add.reduceat(vectors[other], first)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = documents.select(text).coalesce(8).mapInArrow(run, "sums binary").toLocalIterator()
    return sum((np.frombuffer(p.sums, np.float32).reshape(BUCKETS, DIMENSIONS) for p in parts), np.zeros((BUCKETS, DIMENSIONS), np.float32))


def pooled(block: Block, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text."""
    words, buckets = word_buckets(block)
    out = np.zeros((len(block), DIMENSIONS), np.float32)
    full = np.flatnonzero(words.counts)
    if len(full):
        out[full] = np.add.reduceat(vectors[buckets], words.first[full]) / words.counts[full, None]
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two layers over standardised inputs: tanh units, then a logit divided by the temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, epochs: int = 60, rate: float = 0.01, batch: int = 128):
        random = np.random.default_rng(SEED)
        self.mean, self.scale = inputs.mean(0), inputs.std(0) + 1e-3
        self.weights = [random.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        order = random.permutation(len(labels))
        held, train = order[: len(order) // 5], order[len(order) // 5 :]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        step = 0
        for _ in range(epochs):
            random.shuffle(train)
            for start in range(0, len(train), batch):
                rows = train[start : start + batch]
                step += 1
                for w, (m, v), g in zip(self.weights, moments, self.gradients(inputs[rows], labels[rows])):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(held):
            logits = self.logits(inputs[held])
            loss = lambda t: -np.mean(np.log(np.where(labels[held] == 1, sigmoid(logits / t), sigmoid(-logits / t))))
            self.temperature = float(min(np.geomspace(0.25, 16, 61), key=loss))

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((inputs - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.weights
        x = (inputs - self.mean) / self.scale
        hidden = np.tanh(x @ w1 + b1)
        error = (sigmoid(hidden @ w2 + b2[0]) - labels) / len(labels)
        back = np.outer(error, w2) * (1 - hidden**2)
        decay = 1e-3
        return [x.T @ back + decay * w1, back.sum(0), hidden.T @ error + decay * w2, np.array([error.sum()])]

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)


def fit(examples: DataFrame, text: str = "text", label: str = "label") -> tuple[np.ndarray, Network]:
    """Word vectors and network from labelled texts (0 or 1); the caller bounds their number."""
    shared_dir(examples.sparkSession)
    examples = examples.select(text, label).checkpoint()
    sums = context_sums(examples, text)
    vectors = sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1)
    sent = examples.sparkSession.sparkContext.broadcast(vectors)
    features = add_columns(
        examples, text, "pooled binary", lambda: lambda block: [pa.array([row.tobytes() for row in pooled(block, sent.value)])]
    )
    rows = features.select("pooled", label).collect()
    if not rows:
        return vectors, Network(np.zeros((1, DIMENSIONS)), np.zeros(1), epochs=0)
    inputs = np.stack([np.frombuffer(r[0], np.float32) for r in rows]).astype(np.float64)
    labels = np.array([r[1] for r in rows], np.float64)
    order = np.lexsort((labels, *inputs.T[:8]))  # the fit does not depend on the order in which rows arrive
    return vectors, Network(inputs[order], labels[order])


def score(documents: DataFrame, model: tuple[np.ndarray, Network], text: str = "text") -> DataFrame:
    """All columns and `score`, from 0 to 1."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def compute(block: Block) -> list[pa.Array]:
        vectors, network = sent.value
        return [pa.array(network.scores(pooled(block, vectors)))]

    return add_columns(documents, text, "score double", lambda: compute)


def is_held_out(id: str):
    """A fixed fifth of all ids, from which no label is learned."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 5 == 0, F.lit(False))


def training_examples(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """text and label of labelled documents outside the held-out part: the `rows` with the lowest hash of their id."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out("doc_id"))
    chosen = known.groupBy("doc_id").agg(F.max("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def score_documents(spark, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Per document: its quality score, whether it counts as good, and whether its label was held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit(training_examples(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return score(documents, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
