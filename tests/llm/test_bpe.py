"""Encoding must equal the tokenizers library, and decoding must give every text back."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from deskflow.llm import bpe
from deskflow.llm.words import blocks
from tests.llm.conftest import ODD

PIECES = [*" \n\t'’stredvmlA1½²日é!?.<|>", " ", "\u0085", "\x1c", "​", "😀", "'s", "'ll", " '", "<|endoftext|>", "  "]


def expected(texts):
    return [e.ids for e in Tokenizer.from_file(bpe.default_tokenizer()).encode_batch(texts, add_special_tokens=False)]


def test_random_texts_encode_as_in_the_library():
    random.seed(1)
    texts = ["".join(random.choices(PIECES, k=random.randint(0, 40))) for _ in range(5000)]
    texts += ["a" * 5000, "-" * 700, "".join(random.choices("abcdefgh", k=3000)), "don't we'll 'tis I'd've"]
    vocab = bpe.vocabulary(bpe.default_tokenizer())
    for words in ([], [b" we", b"'ll", b"'s", " é".encode(), b" ", b"1"]):
        lexicon, got = bpe.Lexicon.build(words, vocab), []
        for block in blocks(pa.array(texts)):
            ids, counts = bpe.encode_block(block, vocab, lexicon)
            got += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert got == expected(texts)


def test_lexicon_finds_its_words_and_no_others(tmp_path):
    words = [b"tap", b"taps", b"top", b"tops", b"", b"s"]
    vocab = bpe.vocabulary(bpe.default_tokenizer())
    bpe.Lexicon.build(words, vocab).save(str(tmp_path / "lexicon"))
    lexicon = bpe.Lexicon.load(str(tmp_path / "lexicon"))
    assert len(lexicon.final) - 1 < 1 + sum(map(len, words))  # endings are shared
    probes = [*words, b"ta", b"tapss", b"x"]
    ends = np.cumsum([len(w) for w in probes])
    places = lexicon.places(np.frombuffer(b"".join(probes), np.uint8), ends - [len(w) for w in probes], ends)
    assert places.tolist() == [sorted(words).index(w) for w in words] + [-1, -1, -1]


def test_documents_round_trip(make):
    documents = make(ODD).withColumnRenamed("source", "ids")
    path = bpe.default_tokenizer()
    tokens = bpe.encode(documents, path, bpe.publish_lexicon(documents, path)).drop("text")
    rows = bpe.decode(tokens, path).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [t or "" for t in ODD]
    assert [r.n_tokens for r in rows] == [len(ids) for ids in expected([t or "" for t in ODD])]


def test_an_empty_table_has_no_tokens(make):
    documents = make([])
    assert bpe.encode(documents, bpe.default_tokenizer(), bpe.publish_lexicon(documents, bpe.default_tokenizer())).count() == 0
