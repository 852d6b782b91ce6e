"""The language model: seating against enumeration, counts against plain Python, and whole distributions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from deskflow.llm import language_model as L
from deskflow.llm.words import blocks

ODD_TEXTS = [None, "", " \t\n", "Ärger\x00 नदी", "A a a", "x" * 100_000, "the end. " * 3000]


def plain_tokens(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + [None]


def seatings(customers):
    """Every way to seat the customers, as sorted table sizes with repetition."""
    if customers == 0:
        yield []
        return
    for tables in seatings(customers - 1):
        yield [*tables, 1]
        for i in range(len(tables)):
            yield [*tables[:i], tables[i] + 1, *tables[i + 1 :]]


def test_stirling_numbers_sum_over_all_seatings():
    d, weights = 0.3, Counter()
    for tables in seatings(6):
        weights[len(tables)] += math.prod(math.prod(k - d for k in range(1, size)) for size in tables)
    assert all(math.isclose(L.log_stirling(d)[6, t], math.log(w), rel_tol=1e-9) for t, w in weights.items())


def test_many_customers_follow_the_exact_distribution(monkeypatch):
    n, mean = 4000, {}
    for exact in (64, 10):
        monkeypatch.setattr(L, "EXACT_CUSTOMERS", exact)
        stirling = L.log_stirling(0.6)
        for ease in (0.05, 2.0):
            level = L.Level(np.full(n, 60.0), np.ones(n), 0.6, stirling, L.mixed(np.arange(n, dtype=np.uint64)))
            # So many customers in the parent that a table more changes nothing.
            parent = L.Level(np.full(n, 1e9), np.ones(n), 0.0, stirling, level.keys)
            every = np.arange(n)
            level.reseat(every, np.full(n, 1e6), parent, every, np.zeros(n), np.full(n, 0.6e6 * 1e9 / ease), 1)
            mean[exact, ease] = level.tables.mean()
    assert all(abs(mean[64, ease] - mean[10, ease]) < 0.06 * mean[64, ease] for ease in (0.05, 2.0)), mean


def test_contexts_are_the_last_letters():
    block = next(blocks(pa.array(["Ab é the"])))
    _, _, contexts = L.tokens(block)
    assert contexts.tolist() == [0, ord("b") << 8 | ord("a"), 0xE9 << 8 | 0x20, ord("e") << 8 | ord("h")]


def corpus(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_counts_and_base_scores_equal_plain_python(spark):
    random.seed(1)
    train = [" ".join(random.choices(["a", "the", "River", "of.", "söhne"], k=random.randint(1, 60))) for _ in range(60)] + ODD_TEXTS
    scored = [*train, "unknown words here", "the unknown"]
    counts = Counter(t for text in train for t in plain_tokens(text))
    n, v = sum(counts.values()), len(counts)
    model = L.fit(corpus(spark, list(enumerate(train))))
    assert model.tokens == n
    got = L.score(corpus(spark, list(enumerate(scored))), model).orderBy("doc_id").collect()
    for text, row in zip(scored, got, strict=True):
        words = plain_tokens(text)
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert -50 * len(words) < row.score < 0


def test_predictions_sum_to_one_and_do_not_depend_on_the_lookup(spark, monkeypatch):
    random.seed(2)
    words = [a + b for a in "stum" for b in "aeiou"]
    texts = [" ".join(random.choices(words, range(1, 21), k=80)) for _ in range(50)]
    model = L.fit(corpus(spark, list(enumerate(texts))))
    tries = corpus(spark, [(i, f"sa {w}") for i, w in enumerate(["", *words, "zzz"])])

    chances = lambda: {r.doc_id: r.score for r in L.score(tries, model).collect()}
    rows = chances()
    # All words and the end after "sa", and one unknown word.
    unseen = lambda context, r: model.left[context] * (r.contexts.get(L.LEAVES + (context >> 8)) or model.left[L.LEAVES + (context >> 8)] * r.p)
    at = ord("a") << 8 | ord("s")
    known = sum(r.contexts.get(at) or unseen(at, r) for r in model.words.collect())
    parent = L.LEAVES + (at >> 8)
    total = known + model.left[at] * model.left[parent] * model.unknown
    assert abs(total - 1) < 0.002
    monkeypatch.setattr(L, "FREQUENT_WORDS", 5)
    few = chances()
    monkeypatch.setattr(L, "FREQUENT_ENTRIES", 0)
    none = chances()
    assert all(math.isclose(rows[k], few[k], rel_tol=1e-6) and math.isclose(rows[k], none[k], rel_tol=1e-6) for k in rows)


def test_unseen_texts_are_likelier_than_by_words_alone(spark, sf_small):
    rows = L.scored_documents(spark, sf_small).groupBy("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).collect()
    assert len(rows) == 2 and all(r.score > r.base for r in rows)


def test_empty_tables_and_repeated_ids(spark):
    model = L.fit(corpus(spark, []))
    rows = L.score(corpus(spark, [(1, "a"), (1, "a"), (None, None)]), model).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in rows) == [(0, 1, 0), (1, 2, 0), (1, 2, 0)]
    assert L.score(corpus(spark, []), model).count() == 0
