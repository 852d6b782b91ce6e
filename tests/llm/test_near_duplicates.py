"""Groups of near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from deskflow.functions.components import components
from deskflow.llm import near_duplicates as nd
from tests.llm.conftest import ODD


def by_all_pairs(texts, size, percent):
    sets = []
    for text in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 1 << 18), (5, 80, 300)])
def test_groups_match_a_comparison_of_all_pairs(make, monkeypatch, size, percent, block):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)  # small blocks: one group spreads over several tasks
    random.seed(4)
    words = [f"w{i}" for i in range(400)]
    texts = [*ODD, "one two", "One TWO", "one two three"]
    for _ in range(12):
        base = random.choices(words, k=random.randint(5, 120))
        for _ in range(random.randint(1, 12)):
            copy = list(base)
            for _ in range(random.randint(0, 5)):
                copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
    rows = nd.near_duplicates(make(texts).withColumnRenamed("source", "n_shingles"), size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_all_pairs(texts, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_a_group_of_near_copies_is_costs_in_proportion_to_its_size(make, monkeypatch):
    """Near copies of one text, in some fifty blocks: after the hub's links few are left, where all blocks in pairs take 25,000 rows."""
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 1000)
    left = []
    monkeypatch.setattr(nd, "block_tasks", lambda *args, real=nd.block_tasks: left.append(real(*args)) or left[0])
    texts = [" ".join(f"w{i}" for i in range(100) if i != n % 100) + f" x{n}" for n in range(500)]
    rows = nd.near_duplicates(make(texts)).collect()
    assert {r.component_id for r in rows} == {0} and sum(r.kept for r in rows) == 1
    assert left[0].count() < 500


def test_signatures_of_unrelated_long_texts_differ(make):
    texts = [" ".join(f"{side}{i}" for i in range(2000)) for side in "ab"]
    a, b = (r.signature for r in nd.sets_with_signatures(make(texts).withColumnRenamed("doc_id", "id"), 5, 80).collect())
    assert sum(x == y for x, y in zip(a[: nd.BATCH], b)) < nd.least_matches(80, nd.BATCH)[0]


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d")]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_an_empty_table(make):
    assert nd.near_duplicates(make([])).count() == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 150)}}
