"""Rendered texts: one non-empty message per alert, ticket or customer; none lost to a missing value."""

from __future__ import annotations

import re

from deskflow.plans import alerts, backlog, customers, messages


def test_backlog_digest_lists_every_backlog_ticket_once(spark, sf_small):
    report = backlog.team_backlog_report(spark, sf_small).collect()
    digest = backlog.team_backlog_messages(spark, sf_small).collect()
    assert all(r["text"] for r in digest)
    nums = [int(n) for r in digest for n in re.findall(r"#(\d+)\b", r["text"])]
    assert sorted(nums) == sorted(r["num"] for r in report)


def test_silence_digest_has_one_message_per_silent_customer(spark, sf_small):
    texts = messages.digest_messages(spark, sf_small).filter("kind = 'silence'").collect()
    silent = {r["email"] for r in alerts.silent_customers(spark, sf_small).collect()}
    assert sorted(r["channel"] for r in texts) == sorted(silent)
    assert all(r["text"] for r in texts)


def test_one_briefing_per_customer_with_gaps_marked(spark, sf_small):
    facts = customers.customer_facts(spark, sf_small).collect()
    texts = {r["email"]: r["text"] for r in messages.briefing_messages(spark, sf_small).collect()}
    assert set(texts) == {r["email"] for r in facts}
    for r in facts:
        text = texts[r["email"]]
        assert text and f"• Email: {r['email']}" in text
        if r["reopen_events"] is None:
            assert "• Reopens: Not available" in text
