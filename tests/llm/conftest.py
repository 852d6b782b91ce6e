"""Small made-up document tables, odd rows included."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, source string"

#: Odd texts: none, blank, one word, marks alone, characters beyond ASCII, one very long line, added-token text.
ODD = [None, "", " \n\t", "word", "|||", "Été 日本 😀 naïve\n\nünï", "long " * 40_000, "a<|endoftext|>b", "x\ny\nx\n"]


@pytest.fixture
def make(spark):
    """Documents from texts; ids count from 0, sites from a to e."""

    def build(texts):
        return spark.createDataFrame([(i, t, "abcde"[i % 5]) for i, t in enumerate(texts)], COLUMNS)

    return build
