"""Personal data by patterns and a skip-chain conditional random field over each document's mentions.

Complete e-mail addresses, IP addresses, card numbers and phone numbers are found by pattern; those spans are certain.
The same identifier often returns in another form that no pattern admits: a phone number without its country code, a
card number with a mistyped digit, an address's name part alone. Such mentions are the open nodes of a graph. Mentions
in a row form a chain; mentions that share their last seven digits or their name part are joined by skip edges
however far apart they are, and these want both ends to have the same label, or none. Loopy belief propagation settles all
labels of a document together:

- an open mention takes the label of the certain ones it resembles, but a name part that is an ordinary word (support@...)
  needs more than that;
- the word before a mention counts too. Where it nearly always announces one kind ("call"), the mention is marked even if
  nothing resembles it, and so are its look-alikes elsewhere in the text.

The potentials come from counts over the mentions of all documents: digits per kind, kinds in a row, the word before, and how
often mentions that look alike are of one kind; all are shares, so they do not grow with the table. Offsets are code points,
ends exclusive. Null and blank texts have no spans.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.llm.vectors import summed
from deskflow.llm.words import Block, add_columns, blocks, byte_class

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
LABELS = NONE + 1
MAX_DIGITS = 20
KEY_DIGITS = 7
ROUNDS = 12
#: The chance that an open mention is personal data if nothing in its document resembles it.
OPEN_PRIOR = 0.1
#: The same for a name part without digits or marks, which may be any word.
WORD_PRIOR = 0.000001
#: Words before mentions are counted in so many buckets. One can make a kind so much likelier, in logarithms, or less likely.
CONTEXTS = 4096
FOR_KIND, AGAINST_KIND = 6.5, 2.0
#: The potential of look-alikes that always prove to be of one kind: one certain mention outweighs the prior (6.0) and both neighbours (1 each).
ALIKE_LIMIT = 8.0

NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
OPEN_NUMBER = re.compile(r"(?<![0-9A-Za-z+])\(?[0-9](?:[\x20().-]{0,2}[0-9])+(?![0-9A-Za-z])")
WORD_BEFORE = re.compile(r"([^\W\d_]+)[\W\d_]*\Z")
NOT_DIGITS = re.compile(r"[^0-9]+")
HINTS = byte_class((0x30, 0x39), (0x40, 0x40))
#: str.lower() can change the length of a text, and with it all offsets.
LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass
class Mention:
    start: int
    end: int
    kind: int  # NONE while open
    digits: int
    keys: list[str] = field(default_factory=list)
    failed_card: bool = False  # as many digits as a card number, but a wrong sum
    follows: bool = False  # repeats an open mention, which already answers for both


def word_before(text: str, start: int) -> int:
    """The bucket of the last word in the 24 characters before a mention; 0 if there is none."""
    match = WORD_BEFORE.search(text[max(start - 24, 0) : start])
    return 1 + crc32(match[1].lower().encode()) % (CONTEXTS - 1) if match else 0


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def certain_mentions(text: str) -> list[Mention]:
    """Matches of the patterns by kind and then start."""
    found, done = [], 0
    for match in HOST.finditer(text) if "@" in text else ():
        start = match.start()
        while start > done and text[start - 1] in NAME_CHARS:
            start -= 1
        if start < match.start():
            done = match.end()
            found.append(Mention(start, done, 0, 0, [text[start : match.start()].lower()]))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.groups()):
            found.append(number(match, 1))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = NOT_DIGITS.sub("", match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(number(match, 2))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(NOT_DIGITS.sub("", match[0])) <= 15:
            found.append(number(match, 3))
    return found


def number(match: re.Match, kind: int) -> Mention:
    digits = NOT_DIGITS.sub("", match[0])
    return Mention(match.start(), match.end(), kind, min(len(digits), MAX_DIGITS), [digits[-KEY_DIGITS:]], kind == NONE and 16 <= len(digits) <= 19)


def open_mentions(text: str, certain: list[Mention]) -> list[Mention]:
    """Numbers of seven digits or more, and name parts of the text's addresses, outside the certain mentions."""
    found = [number(m, NONE) for m in OPEN_NUMBER.finditer(text) if m.end() - m.start() >= KEY_DIGITS]
    found = [m for m in found if m.digits >= KEY_DIGITS]
    names = {m.keys[0] for m in certain if m.kind == 0 and len(m.keys[0]) >= 5}
    if names:
        lower = text.translate(LOWER_CASE)
        for name in sorted(names):
            whole = re.compile(rf"(?<![a-z0-9._%+-]){re.escape(name)}(?![a-z0-9_%+@-]|\.[a-z0-9])")
            found += [Mention(m.start(), m.end(), NONE, 0, [name]) for m in whole.finditer(lower)]
    taken = np.zeros(len(text) + 1, bool) if found else None
    for m in certain if found else ():
        taken[m.start : m.end] = True
    return [m for m in found if not taken[m.start : m.end].any()]


def edges(mentions: list[Mention]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbours in the text, and mentions that share a key: each open one with a certain one, or else with the open one before it.

    Certain ones are joined in a row. Both lists grow with the mentions only.
    """
    order = sorted(range(len(mentions)), key=lambda i: (mentions[i].start, mentions[i].end))
    last: dict[tuple[str, bool], int] = {}
    skips = []
    for is_open in (False, True):
        for i in (i for i in order if (mentions[i].kind == NONE) == is_open):
            for key in mentions[i].keys:
                like = last.get((key, False), last.get((key, is_open)))
                if like is not None:
                    skips.append((like, i))
                    mentions[i].follows = mentions[like].kind == NONE
                last[key, is_open] = i
    return list(zip(order, order[1:])), skips


def texts_with_hints(block: Block) -> Iterator[tuple[int, str]]:
    """The texts that have a digit or an @ sign."""
    hints = np.append(0, np.cumsum(HINTS[block.data]))[block.offsets]
    for i in np.flatnonzero(np.diff(hints)):
        yield int(i), block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode("utf-8")


class Potentials:
    """Log potentials of single mentions, of neighbours and of mentions that look alike, from counts."""

    def __init__(self, digits: np.ndarray, chain: np.ndarray, skip: np.ndarray, words: np.ndarray):
        share = (digits + 0.1) / (digits + 0.1).sum(1, keepdims=True)
        kind = 0.5 * share.T / share.sum(0)[:, None] + 0.5 / NONE  # an incomplete mention may have any number of digits
        self.open = np.empty((MAX_DIGITS + 1, LABELS))
        self.open[:, :NONE] = np.log(OPEN_PRIOR * kind)
        self.open[:, NONE] = np.log(1 - OPEN_PRIOR)
        self.chain = np.zeros((LABELS, LABELS))
        joint = (chain + chain.T + 1) / (chain + chain.T + 1).sum()
        self.chain[:NONE, :NONE] = np.clip(np.log(joint / np.outer(joint.sum(0), joint.sum(1))), -1, 1)
        alike = (skip[0] + 100) / (skip.sum() + 101)
        self.skip = np.full((LABELS, LABELS), -(ALIKE_LIMIT + np.log(alike)))
        self.skip[np.diag_indices(LABELS)] = 0
        before = np.log((words + 0.5) / (words + 0.5).sum(1, keepdims=True))
        self.words = np.zeros((CONTEXTS, LABELS))
        self.words[1:, :NONE] = np.clip(before[:NONE] - before[NONE], -AGAINST_KIND, FOR_KIND).T[1:]

    def node(self, mention: Mention, text: str) -> np.ndarray:
        """What a mention is by itself."""
        if mention.kind != NONE:
            return np.where(np.arange(LABELS) == mention.kind, 0.0, -50.0)
        if not mention.digits:  # a name part can only stand for its address
            prior = WORD_PRIOR if mention.keys[0].isalpha() else OPEN_PRIOR
            return np.where(np.arange(LABELS) == 0, np.log(prior), np.where(np.arange(LABELS) == NONE, 0.0, -50.0))
        alone = np.zeros(LABELS) if mention.follows else self.open[mention.digits]
        before = self.words[word_before(text, mention.start)]
        # Only a right card number in the text can show that this one is mistyped, so no word makes up for its sum.
        out = alone + (np.minimum(before, 0) if mention.failed_card else before)
        out[0] = -50.0
        return out


def learn(documents: DataFrame, text: str) -> Potentials:
    """Count over all documents."""
    shapes = [(NONE, MAX_DIGITS + 1), (NONE, NONE), (2,), (LABELS, CONTEXTS)]
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])

    def count(batch: pa.RecordBatch) -> np.ndarray:
        digits, chain, skip, words = counts = [np.zeros(shape) for shape in shapes]
        for block in blocks(batch.column(0)):
            for _, value in texts_with_hints(block):
                found = certain_mentions(value)
                known = {key for m in found for key in m.keys}
                for m in found:
                    digits[m.kind, m.digits] += 1
                for m in found + [m for m in open_mentions(value, found) if known.isdisjoint(m.keys)]:
                    words[m.kind, word_before(value, m.start)] += 1
                neighbours, alike = edges(found)
                for a, b in neighbours:
                    chain[found[a].kind, found[b].kind] += 1
                for a, b in alike:
                    skip[int(found[a].kind != found[b].kind)] += 1
        return np.concatenate([c.ravel() for c in counts])

    parts = np.split(summed(documents.select(text), int(ends[-1]), count), ends[:-1])
    return Potentials(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


def settle(nodes: np.ndarray, pairs: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Loopy belief propagation: nodes (n, labels) and tables (pairs, labels, labels) are log potentials; returns log beliefs."""
    if not len(pairs):
        return nodes
    source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(pairs))
    messages = np.zeros((len(source), LABELS))
    for _ in range(ROUNDS):
        beliefs = nodes.copy()
        np.add.at(beliefs, target, messages)
        new = np.logaddexp.reduce((beliefs[source] - messages[back])[:, :, None] + tables, 1)
        messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
    beliefs = nodes.copy()
    np.add.at(beliefs, target, messages)
    return beliefs


def find_spans(block: Block, potentials: Potentials) -> list[pa.Array]:
    """Certain spans of each text, and those that the field adds: all open documents of the block are settled at once."""
    spans: dict[int, list[tuple]] = defaultdict(list)
    nodes, pairs, tables, opened = [], [], [], []
    for i, text in texts_with_hints(block):
        certain = certain_mentions(text)
        spans[i] += [(m.kind, m.start, m.end, True) for m in certain]
        unsure = open_mentions(text, certain)
        if not unsure:
            continue
        mentions, first = certain + unsure, len(nodes)
        opened += [(first + len(certain) + k, i, m) for k, m in enumerate(unsure)]
        links_of = edges(mentions)
        nodes += [potentials.node(m, text) for m in mentions]
        for links, table in zip(links_of, (potentials.chain, potentials.skip)):
            pairs += [(first + a, first + b) for a, b in links]
            tables += [table] * len(links)
    if opened:
        labels = settle(np.array(nodes), np.array(pairs, np.int64).reshape(-1, 2), np.array(tables).reshape(-1, LABELS, LABELS)).argmax(1)
        for node, i, m in opened:
            if labels[node] != NONE:
                spans[i].append((int(labels[node]), m.start, m.end, False))
    rows = [[{"kind": KINDS[k], "start": s, "end": e, "certain": c} for k, s, e, c in sorted(spans.get(i, ()))] for i in range(len(block))]
    return [pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())])))]


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """All columns and `personal`: kind, start, end and certain (found by pattern) of each span, by kind and then start."""
    sent = documents.sparkSession.sparkContext.broadcast(learn(documents, text))
    fields = "personal array<struct<kind: string, start: long, end: long, certain: boolean>>"
    return add_columns(documents, text, fields, lambda: lambda block: find_spans(block, sent.value))


def joined(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_spans(spark, tables_dir: str) -> DataFrame:
    """Per document: how many identifiers of each kind the patterns find, and where all personal data is."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    certain = F.filter("personal", lambda s: s["certain"])

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(certain), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans"))
