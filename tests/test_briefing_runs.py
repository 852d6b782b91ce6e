"""Briefing jobs run after run: commands are answered once, baselines carry over, narratives reach the text."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from deskflow.plans import escalations
from deskflow.sources import schemas as S


def test_second_run_answers_only_new_commands(spark, sf_small, tmp_path):
    first = escalations.briefing_commands(spark, sf_small, out_dir=str(tmp_path / "first"))
    assert first.count() > 0
    second = escalations.briefing_commands(spark, sf_small, str(tmp_path / "first" / "cursors"), str(tmp_path / "second"))
    assert second.count() == 0


def test_second_tracking_run_has_nothing_left_to_report(spark, sf_small, tmp_path):
    assert escalations.escalation_change_tracking(spark, sf_small, out_dir=str(tmp_path / "first")).count() > 0
    stored = os.path.join(tmp_path, "first", "baseline")
    assert escalations.escalation_change_tracking(spark, sf_small, baseline_path=stored, out_dir=str(tmp_path / "second")).count() == 0


def test_changes_go_to_their_customers_thread(spark, sf_small, tmp_path):
    changes = escalations.escalation_change_tracking(spark, sf_small, out_dir=str(tmp_path / "none")).cache()
    known, other = [r.email for r in changes.select("email").distinct().orderBy("email").limit(2).collect()]
    tracker = spark.createDataFrame(
        [(1, known.upper(), "old", 1, "2025-01-01"), (2, known, "C0NEW", 2, "2025-02-01"), (3, known, "later", None, "2025-03-01")],
        "tracker_id long, email string, channel string, thread_ts int, registered_at string",
    ).withColumn("thread_ts", F.col("thread_ts").cast("decimal(16,6)"))
    escalations.escalation_change_tracking(spark, sf_small, tracker=tracker, out_dir=str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out" / "outbox")).collect()
    assert len({r.message_key for r in rows}) == len(rows) == changes.count()
    assert {(r.channel, r.thread_key, r.seq) for r in rows if f" for {known} " in r.text} == {("C0NEW", "2.000000", 1)}
    fresh = [r for r in rows if f" for {other} " in r.text]
    assert {r.thread_key for r in fresh} == {f"changes:{other}"} and sum(r.seq == 0 for r in fresh) == 1


def narrate(context: str) -> str:
    return json.dumps({"summary": f"Read {len(context.splitlines())} messages.", "timeline": "", "impact": "Low", "root_cause": "", "next_steps": ""})


def test_briefings_carry_narrative_sections(spark, sf_small, tmp_path):
    rows = escalations.escalation_briefings(spark, sf_small, narrate=narrate, out_dir=str(tmp_path)).collect()
    briefings = [r.text for r in rows if "*1. Executive Summary*" in r.text]
    assert briefings and any("messages." in text and "\nLow\n" in text for text in briefings)
