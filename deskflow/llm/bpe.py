"""Byte-pair encoding and decoding of whole corpora with a lexicon of frequent words.

`word_counts` counts the pre-tokens ("words") of all documents. The most frequent ones are encoded
once and compiled into a minimal acyclic automaton: words share prefixes and suffixes, and the numbers
on a word's transitions add up to its place in a table of id sequences. The automaton is a flat file
that Spark sends to every executor once and that all Python workers there map into memory. Tasks walk
it for all distinct words of a block at once and merge the words it lacks exactly, by rank.

The vocabulary is a byte-level `tokenizers` JSON file (BPE without normaliser); ids equal that
library's. A null text counts as empty; an empty text has no ids. Added tokens that occur in a text
become their single id, as the library does by default.
"""

from __future__ import annotations

import heapq
import json
import os
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from deskflow.llm.words import Block, add_columns, blocks, span_hashes
from deskflow.sources.tables import run_dir

LETTER, NUMBER, SPACE, OTHER = range(4)
NO_RANK = np.int64(1 << 60)
LONG_WORD = 512
DECODE_ROWS = 256


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """A tokenizer file as arrays: the merges sorted by pair, and the bytes of every id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        alphabet = byte_alphabet()
        self.added = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *self.added.values()])
        tokens = [b""] * self.size
        for token, i in vocab.items():
            tokens[i] = bytes(alphabet[c] for c in token)
        for token, i in self.added.items():
            tokens[i] = token
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in alphabet.items():
            self.byte_ids[byte] = vocab[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.ranks = dict(zip(keys.tolist(), range(len(keys))))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, NO_RANK for pairs that never merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point, as the tokenizers library sees it.

    Characters younger than Python's own Unicode tables are looked up in that library.
    """
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, text):
            start, end = (x + 0x800 * (x >= 0xD800) for x in (match.start(), match.end() - 1))
            table[start : end + 1] = kind
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for point in np.flatnonzero(table != OTHER).tolist():
        if unicodedata.category(chr(point)) == "Cn" and len(split("a1"[table[point]] + chr(point))) > 1:
            table[point] = OTHER
    return table


def split_words(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Byte offsets at which the words of a block begin; no word crosses an offset in `edges`.

    A word is a run of letters, of numbers or of other characters with one space before it if there
    is one, an English contraction ('s, 't, 're, 've, 'm, 'll, 'd), or white space that is left over.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = character_classes()[points]
    n = len(points)
    first = np.zeros(n + 1, bool)
    first[np.searchsorted(at, edges)] = True
    first[0] = first[n] = True
    change = first[:n].copy()
    change[1:] |= kind[1:] != kind[:-1]
    begins = change.copy()
    run_end = np.append(change[1:], True)
    # The last of several white-space characters before a word stands apart; a plain space joins the word.
    last_space = (kind == SPACE) & run_end & ~first[1:]
    begins[last_space] = True
    joins = np.flatnonzero(last_space & (points == 0x20))
    begins[joins + 1] = False
    quotes = np.flatnonzero((points == 0x27) & begins & run_end & ~first[1:])
    if len(quotes):
        letter = lambda k: np.where(quotes + k < n, points[np.minimum(quotes + k, n - 1)], 0)
        inside = ~first[np.minimum(quotes + 2, n)]
        one, two = letter(1), np.where(inside, letter(2), 0)
        pair = one * 256 + np.minimum(two, 255)
        short = np.isin(one, [ord(c) for c in "stmd"])
        double = np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 255)
        for found, size in ((short, 2), (double & ~short, 3)):
            start = quotes[found]
            begins[start + 1] = False
            after = start + size
            begins[after[after < n]] = True
    return at[begins]


def merge_long(word: bytes, vocab: Vocabulary) -> list[int]:
    """Exact merges of one long word: a queue of pairs by rank and place over a linked list."""
    ids = vocab.byte_ids[np.frombuffer(word, np.uint8)].tolist()
    n = len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    ranks, size, merged = vocab.ranks, vocab.size, vocab.merged
    queue = [(r, i) for i in range(n - 1) if (r := ranks.get(ids[i] * size + ids[i + 1])) is not None]
    heapq.heapify(queue)
    while queue:
        rank, i = heapq.heappop(queue)
        j = after[i]
        if ids[i] < 0 or j >= n or ranks.get(ids[i] * size + ids[j]) != rank:
            continue
        ids[i], ids[j], after[i] = int(merged[rank]), -1, after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (r := ranks.get(ids[a] * size + ids[b])) is not None:
                heapq.heappush(queue, (r, a))
    return [i for i in ids if i >= 0]


def merge_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Exact ids of many words: all ids in a row, and how many each word has.

    Every round merges the lowest-ranked pair of every word that still has one.
    """
    lengths = ends - starts
    counts = np.zeros(len(starts), np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for k in np.flatnonzero(lengths > LONG_WORD):
        ids = np.array(merge_long(data[starts[k] : ends[k]].tobytes(), vocab), np.int64)
        found.append((np.full(len(ids), k), ids))
    short = np.flatnonzero(lengths <= LONG_WORD)
    word = np.repeat(short, lengths[short])
    place = np.arange(len(word)) - np.repeat(np.cumsum(lengths[short]) - lengths[short], lengths[short])
    ids = vocab.byte_ids[data[starts[word] + place]]
    rank = np.full(len(word), NO_RANK)  # of each id with the next one of its word
    stale = np.arange(len(word) - 1)
    while len(word):
        stale = stale[word[stale] == word[stale + 1]]
        rank[stale] = vocab.rank(ids[stale], ids[stale + 1])
        heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(heads, len(word)))
        lowest = np.repeat(np.minimum.reduceat(rank, heads), sizes)
        done = lowest == NO_RANK
        if done.any():
            found.append((word[done], ids[done]))
            word, ids, rank, lowest = word[~done], ids[~done], rank[~done], lowest[~done]
        merge_at = np.flatnonzero(rank == lowest)
        if len(merge_at) > 1 and (np.diff(merge_at) == 1).any():
            # In a run such as "aaa" every other pair merges, from the left.
            run = np.append(True, np.diff(merge_at) != 1)
            run_start = np.repeat(merge_at[run], np.diff(np.append(np.flatnonzero(run), len(merge_at))))
            merge_at = merge_at[(merge_at - run_start) % 2 == 0]
        ids[merge_at] = vocab.merged[rank[merge_at]]
        rank[merge_at] = NO_RANK
        keep = np.ones(len(word), bool)
        keep[merge_at + 1] = False
        word, ids, rank = word[keep], ids[keep], rank[keep]
        merged_at = merge_at - np.arange(len(merge_at))
        before = merged_at[merged_at > 0] - 1
        rank[before[word[before] == word[before + 1]]] = NO_RANK
        stale = np.concatenate([before, merged_at[merged_at < len(word) - 1]])
    if not found:
        return np.zeros(0, np.int64), counts
    word, ids = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(word, kind="stable")
    np.add.at(counts, word, 1)
    return ids[order], counts


class Lexicon:
    """Frequent words as a minimal acyclic automaton over bytes, in flat arrays that can be mapped from a file.

    A transition is found by its key, state * 256 + byte. `skipped` counts the words that sort before those
    behind the transition, so that the numbers along a word sum to its place among all words; `offsets` and
    `ids` hold the id sequence of each place.
    """

    NAMES = ("keys", "targets", "skipped", "final", "offsets", "ids")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.__dict__.update(arrays)

    @classmethod
    def build(cls, words: list[bytes], vocab: Vocabulary) -> Lexicon:
        """Add the words in order; as soon as no later word can extend a state, replace it by an equal one."""
        words = sorted(set(words))
        known: dict[tuple, int] = {}
        states: list[tuple] = []  # (final, ((byte, target), ...)), words accepted from there

        def settle(node: list) -> int:
            state = (node[0], tuple(node[1]))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            return known[state]

        path: list[list] = [[False, []]]
        previous = b""
        for word in words:
            common = len(os.path.commonprefix([previous, word]))
            while len(path) > common + 1:
                target = settle(path.pop())
                path[-1][1].append((previous[len(path) - 1], target))
            path += [[False, []] for _ in word[common:]]
            path[-1][0] = True
            previous = word
        while len(path) > 1:
            target = settle(path.pop())
            path[-1][1].append((previous[len(path) - 1], target))
        root = len(states)
        states.append((path[0][0], tuple(path[0][1])))
        below = [0] * len(states)
        rows = []
        for number, (final, edges) in enumerate(states):  # targets come before the states that lead to them
            count = int(final)
            for byte, target in edges:
                rows.append((number * 256 + byte, target, count))
                count += below[target]
            below[number] = count
        rows = np.array(sorted(rows), np.int64).reshape(-1, 3)
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.array([len(w) for w in words], np.int64)
        ids, counts = merge_words(data, np.cumsum(lengths) - lengths, np.cumsum(lengths), vocab)
        final = np.array([s[0] for s in states])
        offsets = np.concatenate([[0], np.cumsum(counts)])
        return cls({"keys": rows[:, 0].copy(), "targets": rows[:, 1].copy(), "skipped": rows[:, 2].copy(), "final": np.append(final, [root]).astype(np.int64), "offsets": offsets, "ids": ids})

    def save(self, path: str) -> None:
        arrays = [np.ascontiguousarray(getattr(self, n), np.int64) for n in self.NAMES]
        np.concatenate([np.array([len(a) for a in arrays], np.int64), *arrays]).tofile(path)

    @classmethod
    def load(cls, path: str) -> Lexicon:
        """Map the file; all processes of a machine share its pages."""
        whole = np.memmap(path, np.int64, "r")
        ends = len(cls.NAMES) + np.cumsum(whole[: len(cls.NAMES)])
        return cls({n: whole[e - s : e] for n, s, e in zip(cls.NAMES, whole, ends)})

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word, -1 for words that the lexicon lacks: all words take a step at a time."""
        out = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return out
        word, at = np.arange(len(starts)), starts.copy()
        state, total = np.full(len(starts), self.final[-1]), np.zeros(len(starts), np.int64)
        while len(word):
            ended = at == ends[word]
            accepted = ended & (self.final[state] == 1)
            out[word[accepted]] = total[accepted]
            word, at, state, total = (x[~ended] for x in (word, at, state, total))
            keys = state * 256 + data[at]
            edge = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            real = self.keys[edge] == keys
            word, at, edge, total = word[real], at[real] + 1, edge[real], total[real]
            state, total = self.targets[edge], total + self.skipped[edge]
        return out


@lru_cache(2)
def lexicon(path: str) -> Lexicon:
    return Lexicon.load(path)


def flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def segments(block: Block, vocab: Vocabulary) -> tuple[np.ndarray, dict[int, int]]:
    """Offsets no word may cross (ends of texts and of added tokens), and the ids of added tokens by offset."""
    added: dict[int, int] = {}
    whole = block.data.tobytes()
    for token, i in vocab.added.items():
        at = whole.find(token)
        while at >= 0:
            text = np.searchsorted(block.offsets, at, "right")
            inside = at + len(token) <= block.offsets[text]
            if inside:
                added[at] = i
            at = whole.find(token, at + (len(token) if inside else 1))
    ends = [at + int(vocab.lengths[i]) for at, i in added.items()]
    return np.unique(np.concatenate([block.offsets, np.array([*added, *ends], np.int64)])), added


def encode_block(block: Block, vocab: Vocabulary, words: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a block in a row, and how many each text has."""
    edges, added = segments(block, vocab)
    starts = split_words(block.data, edges[edges < len(block.data)])
    if added:
        bounds = np.array(sorted(added))
        sizes = vocab.lengths[[added[a] for a in bounds]]
        token = np.searchsorted(bounds, starts, "right") - 1
        within = (token >= 0) & (starts > bounds[token]) & (starts < bounds[token] + sizes[token])
        starts = starts[~within]
    ends = np.append(starts[1:], len(block.data))
    hashes = span_hashes(block.data, starts, ends)
    _, sample, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    place = words.places(block.data, starts[sample], ends[sample])
    special = np.isin(starts[sample], [*added]) if added else np.zeros(len(sample), bool)
    place[special] = -1
    unseen = np.flatnonzero((place < 0) & ~special)
    merged, merged_counts = merge_words(block.data, starts[sample[unseen]], ends[sample[unseen]], vocab)
    special_ids = np.array([added[int(s)] for s in starts[sample[special]]], np.int64)
    pool = np.concatenate([words.ids, merged, special_ids]).astype("<u4")
    first, count = np.zeros(len(sample), np.int64), np.ones(len(sample), np.int64)
    seen = place >= 0
    first[seen] = words.offsets[place[seen]]
    count[seen] = words.offsets[place[seen] + 1] - first[seen]
    first[unseen], count[unseen] = len(words.ids) + np.cumsum(merged_counts) - merged_counts, merged_counts
    first[special] = len(words.ids) + len(merged) + np.arange(len(special_ids))
    counts = count[inverse]
    ids = pool[flat_ranges(first[inverse], counts)]
    sums = np.concatenate([[0], np.cumsum(counts)])
    return ids, np.diff(sums[np.searchsorted(starts, block.offsets)])


def binary_column(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column whose values lie in `data` one after another."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each word (bytes) occurs in all texts; tasks count theirs before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                starts = split_words(block.data, block.offsets[block.offsets < len(block.data)])
                ends = np.append(starts[1:], len(block.data))
                _, sample, counts = np.unique(span_hashes(block.data, starts, ends), return_index=True, return_counts=True)
                first, sizes = starts[sample], ends[sample] - starts[sample]
                yield pa.RecordBatch.from_arrays([binary_column(block.data[flat_ranges(first, sizes)], sizes), pa.array(counts)], ["word", "n"])

    return documents.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(documents: DataFrame, text: str = "text", rarity: int = 500_000) -> list[bytes]:
    """The words that make up one in `rarity` of all words or more. There can be no more than `rarity` of them."""
    spark = documents.sparkSession
    path = run_dir(spark, "word-counts")
    word_counts(documents, text).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [bytes(row.word) for row in counts.where(F.col("n") * rarity >= total).select("word").toLocalIterator()]


def publish_lexicon(documents: DataFrame, tokenizer_path: str, text: str = "text") -> str:
    """Compile the documents' frequent words and send the file to all executors; returns its name there."""
    frequent = frequent_words(documents, text)
    spark = documents.sparkSession
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), name)
    Lexicon.build(frequent, vocabulary(tokenizer_path)).save(path)
    spark.sparkContext.addFile(path)
    return name


def encode(documents: DataFrame, tokenizer_path: str, lexicon_name: str, text: str = "text") -> DataFrame:
    """All columns, `ids` (binary: little-endian unsigned 32-bit integers) and `n_tokens`."""

    def prepare():
        vocab, words = vocabulary(tokenizer_path), lexicon(SparkFiles.get(lexicon_name))

        def compute(block: Block) -> list[pa.Array]:
            ids, counts = encode_block(block, vocab, words)
            return [binary_column(ids, counts * 4), pa.array(counts)]

        return compute

    return add_columns(documents, text, "ids binary, n_tokens long", prepare)


def decode(tokens: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """All columns, with `text`: the text of `ids`. Bytes that are no UTF-8 become U+FFFD; ids beyond the vocabulary add nothing."""
    kept = [c for c in tokens.columns if c != text]
    at = kept.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(tokenizer_path)
        for batch in (b.slice(start, DECODE_ROWS) for b in batches for start in range(0, b.num_rows, DECODE_ROWS)):
            texts = []
            for value in batch.column(at):
                ids = np.frombuffer(value.as_buffer(), "<u4") if value.is_valid else np.zeros(0, "<u4")
                ids = ids[ids < vocab.size]
                data = vocab.data[flat_ranges(vocab.starts[ids], vocab.lengths[ids])]
                texts.append(data.tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*kept, text])

    return tokens.select(*kept).mapInArrow(run, T.StructType([tokens.schema[c] for c in kept]).add(text, T.StringType()))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document: its token count, a digest of its ids and a digest of the text they decode to."""
    path = tokenizer_path or default_tokenizer()
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tokens = encode(documents, path, publish_lexicon(documents, path)).drop("text")
    return decode(tokens, path).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
