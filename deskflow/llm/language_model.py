"""A hierarchical Pitman-Yor language model of words, for the log probability of whole texts.

A token's context is the ending of the word before it: its last two letters, below them its last letter, below that
nothing. Each context is a restaurant of a Chinese restaurant process, whose tables are customers of its parent: endings
with one last letter share a parent, and all of those share the root. Under the root, every known word and one unknown
word are equally likely.

Seating is sampled by Gibbs: all customers of a word in one restaurant are reseated at once, by drawing the number of
their tables given everyone else's. That number is all that a prediction needs. Its distribution is exact up to
`EXACT_CUSTOMERS` (generalised Stirling numbers); beyond, the rest of the customers' tables follow its Poisson limit.
All restaurants of a word lie in one row of the counts table, at most 2^16 of them, so a word is reseated inside a task;
tasks share only the restaurants' numbers of tables, brought up to date after each pass. Predictions are averaged over samples.

Texts are lower-cased (A-Z) and split at white space; the end of a text is a token too. A null or blank text is just its end.
Words are known by 64-bit hashes. A context keeps the low byte of each letter, so some letters of large alphabets share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.vectors import summed
from deskflow.llm.words import BASE, LOWER, NOT_SPACES, Block, Words, add_columns, blocks, code_points, mixed
from deskflow.sources.tables import run_dir

LEAVES, PARENTS = 1 << 16, 1 << 8
#: Places of the restaurants' numbers in one vector: two-letter endings, last letters, the root.
RESTAURANTS = LEAVES + PARENTS + 1
STRENGTH = 1.0
BURN_IN, SAMPLES = 3, 4
EXACT_CUSTOMERS = 64
END = 0
#: Tokens whose counts a task merges before it hands them on.
MERGED_TOKENS = 1 << 21
#: The most frequent words are looked up in memory: at most so many, with at most so many entries in all.
FREQUENT_WORDS, FREQUENT_ENTRIES = 1 << 18, 3 << 20


def endings(words: Words) -> np.ndarray:
    """The context that each word gives to the token after it: its last letter's low byte, then that of the letter before (or a space)."""
    data = words.data
    before = np.append(np.uint8(0), data)[: len(data)]
    low = np.where(data < 0x80, data, (before & 3) << 6 | data & 0x3F).astype(np.int32)  # of the character ending here
    letters = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(words.ends) or not len(letters):
        return np.full(len(words.ends), 0x2020, np.int32)
    last = letters[np.maximum(code_points(data)[words.ends] - 1, 0)]
    return low[words.ends - 1] << 8 | np.where(last > words.starts, low[last - 1], 0x20)


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, the word and the context of every token in a block."""
    words = Words(block, NOT_SPACES, LOWER[block.data])
    texts = np.repeat(np.arange(len(block)), words.counts + 1)
    places = np.arange(len(words.starts)) + words.texts()
    word, context = np.full(len(texts), END, np.int64), np.zeros(len(texts), np.int32)
    word[places] = words.hashes().view(np.int64)
    context[places + 1] = endings(words)
    return texts, word, context


def pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return mixed(words.view(np.uint64) + (contexts.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))


def places(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted table, if it is there. Sorted keys are found much faster, as neighbours share cached memory."""
    order = np.argsort(keys)
    out = np.empty(len(keys), np.int64)
    out[order] = np.minimum(np.searchsorted(table, keys[order]), len(table) - 1)
    return out


def count_pairs(texts: DataFrame, text: str) -> DataFrame:
    """One row a word: how often it stands in each context."""

    def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        word, context = (np.concatenate(part) for part in zip(*found))
        _, first, n = np.unique(pair_keys(word, context), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word[first]), pa.array(context[first]), pa.array(n)], ["word", "context", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                found.append(tokens(block)[1:])
                size += len(found[-1][0])
                if size >= MERGED_TOKENS:
                    yield merged(found)
                    found, size = [], 0
        if found:
            yield merged(found)

    pairs = texts.select(text).mapInArrow(run, "word long, context int, n long").groupBy("word", "context").agg(F.sum("n").alias("n"))
    return pairs.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("context", "n"))).alias("pairs"))


@lru_cache(8)
def log_stirling(discount: float) -> np.ndarray:
    """log_stirling(d)[c, t]: the logarithm of the summed weights of all seatings of c customers at t tables."""
    out = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
    out[0, 0] = 0
    for c in range(EXACT_CUSTOMERS):
        t = np.arange(1, c + 2)
        with np.errstate(divide="ignore"):
            out[c + 1, t] = np.logaddexp(out[c, t - 1], np.log(np.maximum(c - discount * t, 0)) + out[c, t])
    return out


def uniforms(keys: np.ndarray, draw: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the keys and the draw alone, so that a repeated task draws the same."""
    return ((mixed(keys + np.uint64(draw * BASE % (1 << 64))) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def poisson(mean: np.ndarray, keys: np.ndarray, draw: int) -> np.ndarray:
    """Draws by the cumulative distribution; means from 30 on by the normal one."""
    u, v = uniforms(keys, draw), uniforms(keys, draw + 1)
    out = np.maximum(np.rint(mean + np.sqrt(-2 * np.log(u) * mean) * np.cos(2 * np.pi * v)), 0)
    small = mean < 30
    chance, k, rest = np.exp(-mean[small]), np.zeros(small.sum()), u[small]
    for step in range(1, 120):
        rest = rest - chance
        k += rest > 0
        chance = chance * mean[small] / step
    out[small] = k
    return out


@dataclass
class Level:
    """The dishes of one level of restaurants: who eats them, and what it takes to open a table for them."""

    customers: np.ndarray
    tables: np.ndarray
    discount: float
    stirling: np.ndarray
    keys: np.ndarray

    def reseat(self, restaurant: np.ndarray, room: np.ndarray, parent: "Level | None", dish: np.ndarray, mass: np.ndarray, total: np.ndarray, draw: int) -> None:
        """Draw each dish's number of tables given all others.

        `restaurant` is each dish's place in `room`, the restaurants' numbers of tables, and `dish` its place in the parent
        level; `mass` is what the parent restaurant's own parent adds to that dish, and `total` what that restaurant divides by.
        Dishes with one customer have one table.
        """
        shared = np.flatnonzero(self.customers > 1)
        if not len(shared):
            return
        dish, own = dish[shared], self.tables[shared]
        served = parent.customers[dish] - own if parent else np.zeros(len(shared))
        cost = parent.discount * np.clip(parent.tables[dish], 1, np.maximum(served, 1)) if parent else served
        room = STRENGTH + self.discount * np.maximum(room[restaurant[shared]] - own, 0)
        mass, total = mass[dish], total[shared]
        customers, keys = self.customers[shared], self.keys[shared]

        def log_chance(i: np.ndarray, k: np.ndarray) -> np.ndarray:
            """Of a table for dish i beside k that it has."""
            others = served[i] + k if parent else served[i]
            return np.log((room[i] + self.discount * k) * (np.where(others > 0, np.maximum(others - cost[i], 0), 0) + mass[i]) / total[i])

        few, many = np.flatnonzero(customers <= EXACT_CUSTOMERS), np.flatnonzero(customers > EXACT_CUSTOMERS)
        if len(few):
            sizes = customers[few].astype(np.int64)
            first = np.cumsum(sizes) - sizes
            each = np.repeat(np.arange(len(few)), sizes)
            k = np.arange(len(each)) - first[each]
            steps = np.cumsum(np.where(k > 0, log_chance(few[each], k), 0))
            weights = steps - steps[first][each] + self.stirling[sizes[each], k + 1]
            weights = np.cumsum(np.exp(weights - np.maximum.reduceat(weights, first)[each]))
            start = np.append(0, weights)[first]
            goal = start + uniforms(keys[few], draw) * (weights[first + sizes - 1] - start)
            own[few] = np.minimum(1 + np.add.reduceat(weights < goal[each], first, dtype=np.int64), sizes)
        if len(many):
            ease = np.exp(log_chance(many, own[many]))
            low, high = np.zeros(len(many)), np.ones(len(many))
            for _ in range(50):
                x = (low + high) / 2
                above = ease * (1 - x) > customers[many] * x ** (1 - self.discount)
                low, high = np.where(above, x, low), np.where(above, high, x)
            mean = ease * (1 - high**self.discount) / self.discount
            own[many] = np.minimum(1 + poisson(mean, keys[many], draw), customers[many])
        self.tables[shared] = own


class Seating:
    """The restaurants of a batch of words. Level 0 is the root, with one dish a word; level 2 has the endings of two letters."""

    def __init__(self, batch: pa.RecordBatch, discounts: np.ndarray):
        self.words = batch.column(0).to_numpy()
        pairs = batch.column(1)
        lengths = np.diff(pairs.offsets.to_numpy())
        flat = pairs.flatten()
        self.leaf = flat.field("context").to_numpy().astype(np.int64)
        self.leaf_word = np.repeat(np.arange(len(self.words)), lengths)
        group = self.leaf_word * PARENTS + (self.leaf >> 8)
        parents, self.leaf_parent = np.unique(group, return_inverse=True)
        self.parent, self.parent_word = parents % PARENTS, parents // PARENTS
        self.counts = flat.field("n").to_numpy().astype(np.float64)
        self.keys = self.words.view(np.uint64)
        inner = self.keys[self.parent_word] ^ mixed(self.parent.astype(np.uint64) + np.uint64(LEAVES))
        self.levels = [
            Level(customers, np.ones(len(customers)), d, log_stirling(d), keys)
            for customers, d, keys in zip(
                (np.zeros(len(self.words)), np.zeros(len(parents)), self.counts),
                discounts,
                (mixed(self.keys), mixed(inner), pair_keys(self.words[self.leaf_word], self.leaf)),
            )
        ]
        self.pass_on()

    def pass_on(self) -> None:
        """Tables are customers of the parents."""
        root, middle, leaves = self.levels
        middle.customers = np.bincount(self.leaf_parent, leaves.tables, len(self.parent))
        middle.tables = np.minimum(middle.tables, middle.customers)
        root.customers = np.bincount(self.parent_word, middle.tables, len(self.words))
        root.tables = np.minimum(root.tables, root.customers)

    def tables(self) -> np.ndarray:
        """How many tables each restaurant has for these words."""
        root, middle, leaves = self.levels
        return np.concatenate([np.bincount(self.leaf, leaves.tables, LEAVES), np.bincount(self.parent, middle.tables, PARENTS), [root.tables.sum()]])

    def predictions(self, totals: "Totals") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The probability of each word at the root, in each context of one letter and in each of two."""
        root, middle, leaves = self.levels
        p0 = (root.customers - root.discount * root.tables + totals.mass(0) / totals.choices) / totals.divisor(0)
        p1 = (middle.customers - middle.discount * middle.tables + totals.mass(1)[self.parent] * p0[self.parent_word]) / totals.divisor(1)[self.parent]
        p2 = (leaves.customers - leaves.discount * leaves.tables + totals.mass(2)[self.leaf] * p1[self.leaf_parent]) / totals.divisor(2)[self.leaf]
        return p0, p1, p2

    def sweep(self, totals: "Totals", number: int) -> None:
        root, middle, leaves = self.levels
        base = np.full(len(self.words), totals.mass(0) / totals.choices)
        p0 = (root.customers - root.discount * root.tables + base) / totals.divisor(0)
        above = totals.mass(1)[self.parent] * p0[self.parent_word]
        leaves.reseat(self.leaf, totals.tables(2), middle, self.leaf_parent, above, totals.divisor(1)[self.leaf >> 8], 8 * number)
        self.pass_on()
        middle.reseat(self.parent, totals.tables(1), root, self.parent_word, base, np.full(len(self.parent), totals.divisor(0)), 8 * number + 2)
        self.pass_on()
        every, one = np.arange(len(self.words)), np.ones(len(self.words))
        root.reseat(np.zeros(len(every), np.int64), np.array([totals.tables(0)]), None, every, one / totals.choices, one, 8 * number + 4)


@dataclass
class Totals:
    """Over all words: how many tokens follow each context, how many tables each restaurant has, and how many words there are."""

    followers: np.ndarray
    room: np.ndarray
    discounts: np.ndarray
    choices: int

    def tables(self, level: int):
        return (self.room[-1], self.room[LEAVES:-1], self.room[:LEAVES])[level]

    def mass(self, level: int):
        """What a restaurant leaves to its parent."""
        return STRENGTH + self.discounts[level] * self.tables(level)

    def divisor(self, level: int):
        customers = (self.room[LEAVES:-1].sum(), self.room[:LEAVES].reshape(PARENTS, -1).sum(1), self.followers)[level]
        return STRENGTH + customers

    def after(self, room: np.ndarray) -> "Totals":
        return Totals(self.followers, room, self.discounts, self.choices)


def samples(batch: pa.RecordBatch, totals: Totals) -> Iterator[Seating]:
    """The seating after each sweep that counts."""
    seating = Seating(batch, totals.discounts)
    for number in range(BURN_IN + SAMPLES):
        seating.sweep(totals, number)
        if number >= BURN_IN:
            yield seating


def first_totals(counts: DataFrame) -> tuple[Totals, int]:
    """One table a dish everywhere, discounts from how many dishes have one and two customers, and the number of tokens."""

    def compute(batch: pa.RecordBatch) -> np.ndarray:
        seating = Seating(batch, np.full(3, 0.5))
        rare = [(level.customers == n).sum() for level in seating.levels for n in (1, 2)]
        return np.concatenate([np.bincount(seating.leaf, seating.counts, LEAVES), seating.tables(), rare, [len(seating.words)]])

    sums = summed(counts, LEAVES + RESTAURANTS + 7, compute)
    rare = sums[-7:-1].reshape(3, 2)
    discounts = np.clip((rare[:, 0] + 1) / (rare[:, 0] + 2 * rare[:, 1] + 2), 0.05, 0.95)
    return Totals(sums[:LEAVES], sums[LEAVES:-7], discounts, int(sums[-1]) + 1), int(sums[:LEAVES].sum())


@dataclass
class Model:
    """`words`: word, n, p (at the root) and contexts (its probability in each it was seen in; last letters from 2^16 on).

    `left` is what each restaurant leaves to its parent, as a share; `unknown` the root's probability of an unknown word.
    """

    words: DataFrame
    left: np.ndarray
    unknown: float
    tokens: int
    choices: int


def fit(texts: DataFrame, text: str = "text") -> Model:
    """Count the texts' words by context, seat them, and write their averaged predictions. All grows with the texts but the totals."""
    spark = texts.sparkSession
    folder = run_dir(spark, "language-model")
    count_pairs(texts, text).write.option("compression", "zstd").parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals, n_tokens = first_totals(counts)

    def rooms(totals: Totals) -> list[Totals]:
        """The totals of each sample, when seats are taken under the given ones."""
        sent = spark.sparkContext.broadcast(totals)
        compute = lambda batch: np.concatenate([seating.tables() for seating in samples(batch, sent.value)])
        return [totals.after(room) for room in summed(counts, SAMPLES * RESTAURANTS, compute).reshape(SAMPLES, -1)]

    totals = rooms(totals)[-1]
    of_samples = rooms(totals)
    sent = spark.sparkContext.broadcast((totals, of_samples))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, of_samples = sent.value
        for batch in batches:
            if not len(batch):
                continue
            # The same seats as before, as draws depend on the words alone, now with the totals that belong to them.
            sums = None
            for seating, own in zip(samples(batch, totals), of_samples):
                found = seating.predictions(own)
                sums = found if sums is None else [a + b for a, b in zip(sums, found)]
            p0, p1, p2 = (s / SAMPLES for s in sums)
            word = np.concatenate([seating.leaf_word, seating.parent_word])
            order = np.argsort(word, kind="stable")
            offsets = np.searchsorted(word[order], np.arange(len(seating.words) + 1)).astype(np.int32)
            contexts = np.concatenate([seating.leaf, seating.parent + LEAVES])[order].astype(np.int32)
            chances = np.concatenate([p2, p1])[order].astype(np.float32)
            n = np.bincount(seating.leaf_word, seating.counts, len(seating.words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(p0), pa.MapArray.from_arrays(offsets, pa.array(contexts), pa.array(chances))],
                ["word", "n", "p", "contexts"],
            )

    counts.mapInArrow(predict, "word long, n long, p double, contexts map<int, float>").write.option("compression", "zstd").parquet(f"{folder}/words")
    left = np.mean([np.concatenate([own.mass(2) / own.divisor(2), own.mass(1) / own.divisor(1)]) for own in of_samples], 0)
    unknown = float(np.mean([own.mass(0) / own.divisor(0) / own.choices for own in of_samples]))
    return Model(spark.read.parquet(f"{folder}/words"), left, unknown, n_tokens, totals.choices)


@dataclass
class FrequentWords:
    """The most frequent words' counts and predictions as sorted arrays, small enough for every task."""

    words: np.ndarray
    counts: np.ndarray
    chances: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(words: DataFrame) -> "FrequentWords":
        sizes = words.select("n", "word", F.size("contexts").alias("size")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
        fit = int(np.searchsorted(np.cumsum(sizes["size"].to_numpy()), FREQUENT_ENTRIES, "right"))
        if fit:
            n, word = sizes["n"][fit - 1].as_py(), sizes["word"][fit - 1].as_py()
            words = words.where((F.col("n") > n) | ((F.col("n") == n) & (F.col("word") <= word)))
        table = (words if fit else words.limit(0)).orderBy("word").toArrow().combine_chunks()
        word = table["word"].to_numpy()
        entries = table["contexts"].combine_chunks() if len(table) else pa.array([], pa.map_(pa.int32(), pa.float32()))
        if isinstance(entries, pa.ChunkedArray):
            entries = entries.chunk(0)
        keys = pair_keys(np.repeat(word, np.diff(entries.offsets.to_numpy())) if len(word) else word, entries.keys.to_numpy())
        order = np.argsort(keys)
        return FrequentWords(word, table["n"].to_numpy(), table["p"].to_numpy(), keys[order], entries.items.to_numpy()[order])

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are frequent, and their places."""
        if not len(self.words):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        at = places(self.words, words)
        return self.words[at] == words, at

    def lookup(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """A word's probability in a context, or -1 where it was not seen there."""
        keys = pair_keys(words, contexts)
        at = places(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], np.float32(-1)).astype(np.float64)


def score(documents: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, n_tokens, n_known, base_score (words on their own, add-one smoothed) and score, as log10 probabilities.

    Frequent words are scored where the text is read; all others meet the model's words in a join.
    """
    spark = documents.sparkSession
    divisor = model.tokens + model.choices
    sent = spark.sparkContext.broadcast((FrequentWords.of(model.words), model.left))

    def compute(block: Block) -> list[pa.Array]:
        frequent, left = sent.value
        texts, words, contexts = tokens(block)
        common, at = frequent.find(words)
        rare = ~common
        at, word, context = at[common], words[common], contexts[common]
        chance = frequent.lookup(word, context) if len(word) else np.zeros(0)
        new = np.flatnonzero(chance < 0)
        if len(new):
            parent = LEAVES + (context[new] >> 8)
            seen = frequent.lookup(word[new], parent)
            chance[new] = left[context[new]] * np.where(seen < 0, left[parent] * frequent.chances[at[new]], seen)
        sums = lambda values: np.bincount(texts[common], values, len(block)).astype(np.float64)
        offsets = np.searchsorted(texts[rare], np.arange(len(block) + 1)).astype(np.int32)
        rest = pa.StructArray.from_arrays([pa.array(words[rare]), pa.array(contexts[rare])], ["word", "context"])
        return [
            pa.array(np.bincount(texts, minlength=len(block))),
            pa.array(np.bincount(texts[common], minlength=len(block))),
            pa.array(sums(np.log10((frequent.counts[at] + 1) / divisor))),
            pa.array(sums(np.log10(chance))),
            pa.ListArray.from_arrays(offsets, rest),
        ]

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(text).alias("text"))
    fields = "n_tokens long, n_known long, base_score double, score double, rest array<struct<word: long, context: int>>"
    read = add_columns(numbered, "text", fields, lambda: compute).drop("text")
    # A document's own columns stay on the first of its rows, so that sums and maxima bring them back.
    own = ["id", "n_tokens", "n_known", "base_score", "score"]
    rows = read.select("row", *own, F.posexplode_outer("rest").alias("at", "token"))
    rows = rows.select(
        "row",
        *(F.when(F.coalesce("at", F.lit(0)) == 0, F.col(c)).alias(c) for c in own),
        F.coalesce("token.word", F.xxhash64("row")).alias("word"),  # rows without a rare word spread out too
        F.col("token.context").alias("context"),
    )
    contexts = spark.createDataFrame(
        pa.table({"context": np.arange(LEAVES, dtype=np.int32), "left": model.left[:LEAVES], "parent_left": np.repeat(model.left[LEAVES:], PARENTS)})
    )
    met = rows.join(model.words, "word", "left").join(F.broadcast(contexts), "context", "left")
    parent = F.shiftright("context", 8) + LEAVES
    root = F.coalesce("p", F.lit(model.unknown))
    chance = F.coalesce(
        F.try_element_at("contexts", "context").cast("double"),
        F.col("left") * F.coalesce(F.try_element_at("contexts", parent).cast("double"), F.col("parent_left") * root),
    )
    is_token = F.col("context").isNotNull()
    total = lambda known, rare: F.coalesce(F.sum(known), F.lit(0)) + F.coalesce(F.sum(F.when(is_token, rare)), F.lit(0))
    return (
        met.groupBy("row")
        .agg(
            F.max("id").alias(id),
            F.sum("n_tokens").alias("n_tokens"),
            total("n_known", F.col("n").isNotNull().cast("long")).alias("n_known"),
            total("base_score", F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(divisor)))).alias("base_score"),
            total("score", F.log10(chance)).alias("score"),
        )
        .drop("row")
    )


def is_held_out(id: str):
    """A fixed seventh of all ids, from which the model does not learn."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 7 == 2, F.lit(False))


def scored_documents(spark, tables_dir: str) -> DataFrame:
    """Every document's log probability under a model of six sevenths of them, beside that of its words alone."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit(documents.where(~is_held_out("doc_id")))
    return score(documents, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
