"""Caller-supplied text functions: bounded input, fallback on failure, one result per row."""

from __future__ import annotations

from deskflow.functions.enrich import enrich_text, first_sentence
from deskflow.plans import text


def measure(ctx: str) -> str:
    """Made-up text function: fails on a marker word, returns nothing on another, else the input length."""
    if "boom" in ctx:
        raise RuntimeError("made-up failure")
    if "blank" in ctx:
        return "   "
    return str(len(ctx))


def test_fallback_on_failure_or_empty_result_and_bounded_input(spark):
    rows = [(1, "short text", "fb1"), (2, "x" * 50, "fb2"), (3, "please boom", "fb3"), (4, "blank", "fb4"),
            (5, None, "fb5")]
    df = spark.createDataFrame(rows, "id long, body string, fallback string")
    got = {r["id"]: (r["enriched"], r["used_fallback"]) for r in enrich_text(df, measure, "body", "fallback", max_chars=20).collect()}
    assert got == {1: ("10", False), 2: ("20", False), 3: ("fb3", True), 4: ("fb4", True), 5: ("fb5", True)}


def test_enrich_text_job_gives_every_current_ticket_a_text(spark, sf_small):
    out = text.enrich_text(spark, sf_small).collect()
    assert out and all(r["enriched"] for r in out)
    assert len({r["ticket_id"] for r in out}) == len(out)
    assert any(not r["used_fallback"] for r in out) and any(r["used_fallback"] for r in out)


def test_first_sentence_is_deterministic():
    assert first_sentence("  Hello there.  More text! ") == "Hello there."
    assert first_sentence("no end mark") == "no end mark"
