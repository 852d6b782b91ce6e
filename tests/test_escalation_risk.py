"""Escalation risk: quality on tickets that the model never saw, saved models, and what a score may depend on."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from deskflow.plans import service
from deskflow.sources.tables import Tables

CUTOFF = "2025-12-01 00:00:00"


def ranking(rows):
    """The chance that an escalated ticket has the higher risk, ties counting half."""
    yes, no = ([r.risk for r in rows if r.escalated is e] for e in (True, False))
    return sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))


def test_scores_rank_escalated_tickets_first_and_the_model_is_kept(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.1")
    scores = service.escalation_risk(spark, folder, model_path=str(tmp_path / "model")).cache()
    events = Tables(spark, folder).ticket_events.filter("action = 'escalated'").select("ticket_id", F.lit(True).alias("escalated")).distinct()
    rows = scores.join(events, "ticket_id", "left").fillna(False).collect()
    assert len(rows) > 1000 and all(0 <= r.risk <= 1 for r in rows)
    assert len({r.ticket_id for r in rows}) == len(rows)
    assert ranking(rows) >= 0.75
    quality = spark.read.parquet(str(tmp_path / "model" / "quality")).first()
    assert quality.held_out > 1000 and quality.ranking >= 0.75
    again = service.escalation_risk(spark, folder, model_path=str(tmp_path / "model"))
    assert again.exceptAll(scores).count() == 0
    fresh = service.escalation_risk(spark, folder)
    assert fresh.exceptAll(scores).count() == 0


@pytest.mark.parametrize("cutoff", [CUTOFF, "2020-01-01 00:00:00", "2030-01-01 00:00:00"])
def test_odd_tables_and_no_examples(spark, odd_dir, cutoff):
    rows = service.escalation_risk(spark, odd_dir, cutoff).collect()
    assert all(r.risk is not None for r in rows) and (len(rows) > 0) == (cutoff < "2030")
