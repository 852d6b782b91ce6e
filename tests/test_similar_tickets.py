"""Similar resolved tickets against a comparison of every pair."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from deskflow.operators import lifecycle as L
from deskflow.operators import similar
from deskflow.sources.tables import Tables


def exact_matches(asking, candidates, k=5, at_least=0.5):
    """Per asking ticket, the sorted similarities of its k best candidates."""
    out = {}
    for id, words in asking.items():
        scores = [len(words & other) / len(words | other) for other in candidates.values() if words or other]
        out[id] = sorted((s for s in scores if s >= at_least), reverse=True)[:k]
    return out


def test_equal_and_empty_tickets(spark):
    schema = "ticket_id string, words array<string>"
    asking = spark.createDataFrame([("a", ["x", "y"]), ("b", ["x", "y"]), ("none", [])], schema)
    closed = spark.createDataFrame([(f"c{i}", ["x", "y"]) for i in range(1000)] + [("half", ["x"]), ("empty", [])], schema)
    rows = similar.most_similar(asking, closed, k=3).collect()
    assert sorted((r.ticket_id, r.similarity) for r in rows) == [("a", 1.0)] * 3 + [("b", 1.0)] * 3
    few = similar.most_similar(asking, closed.filter("ticket_id in ('c1', 'half', 'empty')"), k=3).collect()
    assert sorted((r.ticket_id, r.match_id, r.similarity) for r in few) == [(i, *m) for i in "ab" for m in (("c1", 1.0), ("half", 0.5))]
    assert similar.most_similar(asking, closed.limit(0)).count() == 0


def test_only_the_best_pairs_are_shuffled_and_asking_sets_go_in_parts(spark, monkeypatch):
    tickets = spark.createDataFrame([(str(i), [f"w{i % 2}", "x"]) for i in range(20)], "ticket_id string, words array<string>").coalesce(2)
    asking, closed = tickets.filter("ticket_id < 2"), tickets.filter("ticket_id >= 2")
    monkeypatch.setattr(similar, "SENT_SETS", 1)
    rows = similar.most_similar(asking, closed, k=2).collect()
    assert sorted((r.ticket_id, int(r.match_id) % 2, r.similarity) for r in rows) == [("0", 0, 1.0)] * 2 + [("1", 1, 1.0)] * 2
    sets = tickets.select(F.col("ticket_id").alias("set"), "words", F.array("ticket_id").alias("tickets"), similar.min_hashes(F.col("words")).alias("hashes"))
    best = similar.best_matches(sets, sets, rows=3, k=2, at_least=0.5)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "WindowGroupLimit" in plan.partition("Exchange hashpartitioning")[2]
