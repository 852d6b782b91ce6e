"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Tasks receive Arrow batches. Their text column is one run of bytes with offsets, so words, word
hashes and word windows of a few hundred texts come from a handful of numpy calls, without a
Python object per word. Blocks are half a megabyte, so memory does not follow the batch size;
a longer text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
BASE_INVERSE = pow(BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for bytes in any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


SPACES = byte_class((0x20, 0x20), (0x09, 0x0D))
NOT_SPACES = ~SPACES
#: ASCII digits, lower-case letters and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


class Block:
    """Some texts of a batch: `data` are their bytes, text i is data[offsets[i]:offsets[i + 1]], from row `first` on."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array) -> Iterator[Block]:
    """The texts of a string column in blocks; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(data[offsets[first] : offsets[last]], (offsets[first : last + 1] - offsets[first]).astype(np.int64), first)
        first = last


def add_columns(documents: DataFrame, text: str, fields: str, prepare: Callable[[], Callable[[Block], list[pa.Array]]]) -> DataFrame:
    """All columns and those in `fields` (DDL), which replace columns of the same name.

    `prepare` runs in each task and returns the function that computes the new columns of a block of texts.
    """
    added = T._parse_datatype_string(fields)
    kept = [c for c in documents.columns if c.lower() not in {n.lower() for n in added.names}]
    at, names = kept.index(text), [*kept, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for block in blocks(batch.column(at)):
                yield pa.RecordBatch.from_arrays([*batch.slice(block.first, len(block)).columns, *compute(block)], names)

    return documents.select(*kept).mapInArrow(run, T.StructType([*(documents.schema[c] for c in kept), *added.fields]))


class Words:
    """Maximal runs of bytes of one class in a block, bytes of class 0 (or False) being outside.

    Word i is data[starts[i]:ends[i]]; text t has the words from first[t] to first[t + 1].
    """

    def __init__(self, block: Block, classes: np.ndarray, data: np.ndarray | None = None):
        data = block.data if data is None else data
        kind = classes[data]
        begins, finishes = kind > 0, kind > 0
        change = kind[1:] != kind[:-1]
        begins[1:] &= change
        finishes[:-1] &= change
        edges = block.offsets[(block.offsets > 0) & (block.offsets < len(data))]
        begins[edges] = kind[edges] > 0
        finishes[edges - 1] = kind[edges - 1] > 0
        self.data = data
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, block.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def texts(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the words' values in each text."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.first])


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(
            np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)), dtype=np.uint64)
            for base in (BASE, BASE_INVERSE)
        )


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans that depend on the bytes alone, from one running sum over the data."""
    size = 1 << max(BLOCK_BYTES.bit_length() - 1, int(len(data)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each `size` consecutive word hashes, in order; the caller drops those that cross texts."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(BASE) + hashes[k : k + count])
    return out


def code_points(data: np.ndarray) -> np.ndarray:
    """code_points(data)[i]: how many characters begin in the first i bytes."""
    out = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out
