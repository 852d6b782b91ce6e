"""Benchmark decontamination: find passages of test items in training documents.

Words are runs of letters and digits (every character beyond ASCII counts as one), with A-Z lower-cased.
A passage is `window` consecutive words of an item, or all words of a shorter item.

One Aho-Corasick automaton over all items scans a text once. It does not hold every passage, which would take many times the
items' own size, but their pieces: every item is cut into pieces of half a window, so each of its passages has a whole piece
inside. Where a piece is found, the passages around it are looked up by hash in a sorted array. Hits are mapped back to
offsets in the original text. Items and documents without words match nothing, null texts have none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.words import ALPHANUMERIC, BASE, LOWER, Block, Words, add_columns, blocks, code_points, mixed

#: What may be sent to the tasks: a Python worker takes about 40 bytes for each character, half of them only while it builds.
MAX_CHARACTERS = 25_000_000
#: A word is three characters for the automaton, so that no state has more than this many followers to search.
FOLLOWERS = 256


class Passages:
    """All passages of some items: an automaton of their pieces, and their sorted hashes with the items that have them."""

    def __init__(self, items: list[tuple[str, str]], window: int, short_items: bool):
        self.names, self.window, self.piece = [name for name, _ in items], window, (window + 1) // 2
        hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for block in blocks(pa.array([text for _, text in items], pa.string())):
            words = Words(block, ALPHANUMERIC, LOWER[block.data])
            hashes.append(words.hashes())
            sizes.append(words.counts)
        sequence, sizes = np.concatenate(hashes), np.concatenate(sizes)
        item, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        starts = np.flatnonzero(np.arange(len(item)) + window <= (first + sizes)[item])
        passages = passage_hashes(sequence, starts, window)
        order = np.argsort(passages, kind="stable")
        self.passages, self.owners = passages[order], item[starts][order]

        self.words = np.unique(sequence)
        text = self.text(np.searchsorted(self.words, sequence))
        place = np.arange(len(item)) - first[item]
        pieces = np.flatnonzero((sizes[item] >= window) & (place % self.piece == 0) & (place + self.piece <= sizes[item]))
        patterns: dict[str, tuple[int, list[int]]] = {text[3 * i : 3 * (i + self.piece)]: (self.piece, []) for i in pieces.tolist()}
        for i in np.flatnonzero((sizes > 0) & (sizes < window)).tolist() if short_items else ():
            patterns.setdefault(text[3 * first[i] : 3 * (first[i] + sizes[i])], (int(sizes[i]), []))[1].append(i)
        self.whole_pieces = len(pieces) > 0
        self.shortest = min((length for length, _ in patterns.values()), default=window)
        self.automaton = ahocorasick.Automaton()
        for pattern, value in patterns.items():
            self.automaton.add_word(pattern, value)
        self.automaton.make_automaton()

    @staticmethod
    def text(numbers: np.ndarray) -> str:
        """Three characters for each word number, from ranges of their own; -1 becomes characters that no pattern has."""
        digits = np.stack([numbers // FOLLOWERS**2, numbers // FOLLOWERS % FOLLOWERS + FOLLOWERS**2, numbers % FOLLOWERS + FOLLOWERS**2 + FOLLOWERS], 1)
        return np.where(numbers[:, None] < 0, 1, digits + 0x10000).astype("<u4").tobytes().decode("utf-32-le")

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """First and last place and the items of every passage in a sequence of word hashes, in which 0 matches nothing.

        Only runs of item words as long as the shortest pattern are read.
        """
        if not len(self.words) or not len(hashes) or not len(self.automaton):
            return
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = (self.words[at] == hashes) & (hashes != 0)
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        steps = np.zeros(len(hashes) + 2, np.int64)
        steps[starts[long]] += 1
        steps[ends[long] + 1] -= 1  # the word after a run keeps it apart from the next
        places = np.flatnonzero(np.cumsum(steps)[: len(hashes)] > 0)
        near = np.zeros(len(hashes) + 1, bool)  # where a passage with a piece inside may start
        for end, (length, items) in self.automaton.iter(self.text(np.where(known[places], at[places], -1))):
            last = int(places[end // 3])
            if items:
                yield last - length + 1, last, {self.names[i] for i in items}
            if length == self.piece and self.whole_pieces:
                near[max(last + 1 - self.window, 0) : last + 2 - length] = True
        starts = np.flatnonzero(near[: max(len(hashes) - self.window + 1, 0)])
        found = passage_hashes(hashes, starts, self.window)
        low, high = np.searchsorted(self.passages, found), np.searchsorted(self.passages, found, "right")
        for i in np.flatnonzero(high > low).tolist():
            yield int(starts[i]), int(starts[i]) + self.window - 1, {self.names[k] for k in self.owners[low[i] : high[i]].tolist()}


def passage_hashes(hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A hash of the `window` word hashes from each start on."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(window):
        out = mixed(out * np.uint64(BASE) + hashes[starts + k])
    return out


#: The passages that this process scanned for last, by the name of their search.
loaded: dict[str, Passages] = {}


def passages(search: str, items: list[tuple[str, str]], window: int, short_items: bool) -> Passages:
    if search not in loaded:
        loaded.clear()
        loaded[search] = Passages(items, window, short_items)
    return loaded[search]


def find_passages(block: Block, patterns: Passages) -> list[pa.Array]:
    words = Words(block, ALPHANUMERIC, LOWER[block.data])
    hashes, texts = words.hashes(), words.texts()
    # A gap between texts keeps patterns from matching across them.
    spaced = np.zeros(len(hashes) + len(block), np.uint64)
    spaced[np.arange(len(hashes)) + texts] = hashes
    text_of = np.repeat(np.arange(len(block)), words.counts + 1)
    steps = np.zeros(len(hashes) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for first, last, names in patterns.matches(spaced):
        text = int(text_of[last])
        steps[first - text] += 1
        steps[last - text + 1] -= 1
        items.setdefault(text, set()).update(names)
    hit = np.cumsum(steps[:-1]) > 0
    n_hit = words.sums(hit)
    spans: list[list[dict]] = [[] for _ in range(len(block))]
    if items:
        points = code_points(block.data)
        first = hit.copy()
        first[1:] &= ~hit[:-1] | (texts[1:] != texts[:-1])
        last = hit.copy()
        last[:-1] &= ~hit[1:] | (texts[1:] != texts[:-1])
        for a, b in zip(np.flatnonzero(first), np.flatnonzero(last)):
            offset = points[block.offsets[texts[a]]]
            spans[texts[a]].append({"start": int(points[words.starts[a]] - offset), "end": int(points[words.ends[b]] - offset)})
    return [
        pa.array(words.counts, pa.int64()),
        pa.array(n_hit),
        pa.array([sorted(items.get(t, ())) for t in range(len(block))], pa.list_(pa.string())),
        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]


def scan_for_items(documents: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", short_items: bool = True) -> DataFrame:
    """All columns of the documents and n_words, n_hit (words inside a pattern), items (sorted ids) and spans (code points).

    The benchmark (item_id, text) is sent to all tasks, after a check of its size. Null item ids count as "".
    Without `short_items`, items of fewer words than the window match nothing.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_CHARACTERS:
        raise ValueError(f"the benchmark has {size} characters, more than {MAX_CHARACTERS}: scan for its items in several calls")
    rows = [(row.item_id, row.text) for row in items.distinct().orderBy("item_id", "text").collect()]
    sent, search = documents.sparkSession.sparkContext.broadcast(rows), uuid.uuid4().hex

    def prepare() -> Callable[[Block], list[pa.Array]]:
        patterns = passages(search, sent.value, window, short_items)
        return lambda block: find_passages(block, patterns)

    return add_columns(
        documents,
        text,
        "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>",
        prepare,
    )


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """Per document: how many words lie in passages of benchmark items, and which items those are."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return scan_for_items(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
