"""Line-first cleaning: judge every line, remove those that fail, and reject documents that lose too much.

A line fails if it
- is navigation: at least three separators (| > • ») and one for every four words or more;
- is noise: a third of its words or more carry a symbol (# * $ % & | < >) or end in a doubled mark such as "!!";
- lacks an end: eight words or more without any sentence mark, of whatever script, at the end of the line or within it (lines
  in Thai, Lao or Khmer, which are written without such marks, are exempt);
- is boilerplate: a known phrase (licences, cookies, log-ins), as whole words, in a line of at most 25 words.
Lines without a word are neither judged nor counted.

A document also fails on its own figures: fewer than 20 words, or more than 30 % of its words in eight-word passages
that it has twice or more. Null and blank texts have no words and fail.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.words import ALPHANUMERIC, LOWER, NOT_SPACES, Block, Words, add_columns, byte_class, code_points, mixed, span_hashes, window_hashes

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST_PERCENT = 50
BOILERPLATE_WORDS = 25
REPEAT_WINDOW = 8

SYMBOLS = byte_class(*((ord(c), ord(c)) for c in "#*$%&|<>"))
SENTENCE_MARKS = byte_class(*((ord(c), ord(c)) for c in ".!?"))
#: Full stops, question and exclamation marks of Armenian, Arabic, Urdu, Indic, Ethiopic, Burmese, Khmer and East Asian scripts.
OTHER_MARKS = tuple(c.encode() for c in "…։؟۔।॥።፧။៕。！？．｡")
#: The first two bytes of Thai, Lao and Khmer letters.
WITHOUT_MARKS = (b"\xe0\xb8", b"\xe0\xb9", b"\xe0\xba", b"\xe0\xbb", b"\xe1\x9e")
BOILERPLATE = (
    b"all rights reserved", b"licensed under", b"released under", b"cookie", b"cookies", b"javascript", b"terms of use", b"terms of service",
    b"privacy policy", b"sign in", b"log in", b"subscribe", b"lorem ipsum", b"share this", b"click here", b"skip to content",
)
SEPARATORS = (b"|", b">", "•".encode(), "»".encode())


def occurrences(data: bytes, phrases: tuple[bytes, ...], whole_words: bool = False) -> np.ndarray:
    """True at the first byte of every phrase."""
    found = np.zeros(len(data), bool)
    inside = lambda i: 0 <= i < len(data) and ALPHANUMERIC[data[i]]
    for phrase in phrases:
        at = data.find(phrase)
        while at >= 0:
            found[at] = not (whole_words and (inside(at - 1) or inside(at + len(phrase))))
            at = data.find(phrase, at + 1)
    return found


def counter(data: np.ndarray, marked: np.ndarray):
    """A function of spans: how many marked bytes each has."""
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(marked, out=total[1:])
    return lambda starts, ends: total[ends] - total[starts]


def first_of_each(keys: np.ndarray) -> np.ndarray:
    """True for the first occurrence of every key."""
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def repeated_words(words: Words, hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Per text: words in windows that the text has twice or more."""
    windows = window_hashes(hashes, REPEAT_WINDOW)
    if not len(windows):
        return np.zeros(len(words.counts), np.int64)
    inside = np.flatnonzero(texts[: len(windows)] == texts[REPEAT_WINDOW - 1 :])
    _, key, count = np.unique(windows[inside] ^ mixed(texts[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = inside[count[key] > 1]
    steps = np.zeros(len(hashes) + 1, np.int64)
    steps[again] += 1
    steps[again + REPEAT_WINDOW] -= 1
    return words.sums(np.cumsum(steps[:-1]) > 0)


def clean_block(block: Block) -> list[pa.Array]:
    data, offsets, n = block.data, block.offsets, len(block)
    words = Words(block, NOT_SPACES)
    hashes, texts = words.hashes(), words.texts()
    points = code_points(data)
    word_chars = points[words.ends] - points[words.starts]
    symbols = counter(data, SYMBOLS[data])

    breaks = np.flatnonzero(data == 0x0A)
    line_text = np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, "right") - 1])
    line_start = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((line_start, line_text))
    line_text, line_start = line_text[order], line_start[order]
    last_line = np.append(line_text[1:] != line_text[:-1], True)
    line_end = np.where(last_line, offsets[line_text + 1], np.append(line_start[1:], 0) - 1)

    first, after = np.searchsorted(words.starts, line_start), np.searchsorted(words.starts, line_end)
    n_words = after - first
    judged = n_words > 0
    keys = span_hashes(data, line_start, line_end) ^ mixed(line_text.astype(np.uint64))
    repeated = np.zeros(len(keys), bool)
    repeated[judged] = ~first_of_each(keys[judged])

    separators = counter(data, occurrences(data.tobytes(), SEPARATORS))(line_start, line_end)
    navigation = (separators >= 3) & (4 * separators >= n_words)
    doubled = np.zeros(len(words.starts), bool)
    long = words.ends - words.starts > 1
    ends = words.ends[long]
    doubled[long] = SENTENCE_MARKS[data[ends - 1]] & (data[ends - 1] == data[ends - 2]) & (data[ends - 1] != ord("."))
    noisy = np.append(0, np.cumsum((symbols(words.starts, words.ends) > 0) | doubled))
    noise = 3 * (noisy[after] - noisy[first]) >= n_words
    text = LOWER[data].tobytes()
    marks = SENTENCE_MARKS[data]
    if len(data) and data.max() > 0x7F:
        marks = marks | occurrences(text, OTHER_MARKS) | occurrences(text, WITHOUT_MARKS)
    endless = (n_words >= 8) & (counter(data, marks)(line_start, line_end) == 0)
    phrases = counter(data, occurrences(text, BOILERPLATE, whole_words=True))(line_start, line_end)
    boilerplate = (phrases > 0) & (n_words <= BOILERPLATE_WORDS)
    failed = judged & (navigation | noise | endless | boilerplate)

    chars = np.append(0, np.cumsum(word_chars))
    per_text = lambda values: np.bincount(line_text, values, n).astype(np.int64)
    lost = per_text(np.where(failed, chars[after] - chars[first], 0))

    # Kept lines keep the break before them, unless no line of the text is kept before.
    keep = ~failed
    before = np.append(0, np.cumsum(keep)[:-1])
    leading = before == before[np.searchsorted(line_text, line_text)]
    start = np.where(leading, line_start, line_start - 1)[keep]
    steps = np.zeros(len(data) + 1, np.int8)
    np.add.at(steps, start, 1)
    np.add.at(steps, line_end[keep], -1)
    kept_bytes = np.cumsum(steps[:-1], dtype=np.int8) > 0
    sizes = counter(data, kept_bytes)(offsets[:-1], offsets[1:])
    new_offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    cleaned = pa.Array.from_buffers(pa.string(), n, [None, pa.py_buffer(new_offsets), pa.py_buffer(data[kept_bytes])])

    return [
        pa.array(words.counts, pa.int64()),
        pa.array(words.sums(word_chars)),
        pa.array(symbols(offsets[:-1], offsets[1:])),
        pa.array(per_text(repeated)),
        pa.array(repeated_words(words, hashes, texts)),
        pa.array(per_text(judged)),
        pa.array(per_text(failed)),
        pa.array(lost),
        cleaned,
    ]


def clean_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """All columns, the documents' figures, base_failed, kept, and cleaned (the text without its failed lines)."""
    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_failed_lines long, lost_chars long, cleaned string"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    kept = ~failed & (100 * F.col("lost_chars") <= MAX_LOST_PERCENT * F.col("word_chars"))
    return add_columns(documents, text, fields, lambda: clean_block).withColumn("base_failed", failed).withColumn("kept", kept)


def document_rules(spark, tables_dir: str) -> DataFrame:
    """Per document: the figures of its text and lines, and whether it is kept."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return clean_lines(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_failed_lines", "lost_chars"
    )
