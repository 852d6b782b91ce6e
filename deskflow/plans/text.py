"""Text jobs: narrative parsing, report scrubbing and per-row text enrichment: ``fn(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions import enrich as EN
from deskflow.operators import lifecycle as L
from deskflow.operators import text as TX
from deskflow.sources.tables import Tables

# Sections read from each analysis report.
REPORT_KEYS = ["summary", "severity", "findings", "root_cause", "next_steps"]
FALLBACK_SENTENCE = "No summary available."


def parse_narratives(spark: SparkSession, base_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Analysis reports parsed into keyed sections; truncated reports keep their row with empty sections."""
    a = Tables(spark, base_dir).analyses.select("analysis_id", "email", F.col("payload").alias("response"))
    return TX.parse_narratives(a, "response", keys or REPORT_KEYS).drop("response")


def scrub_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Human reply transcripts per ticket cleaned for quoting: bullets, no lines naming a user address."""
    transcripts = TX.human_transcripts(TX.classify_messages(Tables(spark, base_dir).ticket_messages, dedupe=False))
    reports = transcripts.select("ticket_id", F.col("human_text").alias("report"))
    return TX.scrub_reports(reports).select("ticket_id", "scrubbed")


def enrich_text(spark: SparkSession, base_dir: str, fn=None) -> DataFrame:
    """Per current ticket, ``fn`` over its human replies (bounded); the subject is the fallback.

    ``fn`` defaults to a deterministic first-sentence summary.
    """
    t = Tables(spark, base_dir)
    cur = L.latest_tickets(t.ticket_versions).select("ticket_id", "subject")
    messages = TX.classify_messages(t.ticket_messages, dedupe=False)
    summary = TX.reply_summary(messages, EN.MAX_CONTEXT_CHARS).select("ticket_id", "human_text")
    rows = cur.join(summary, "ticket_id", "left").withColumn(
        "fallback", F.coalesce(F.col("subject"), F.lit(FALLBACK_SENTENCE))
    )
    return EN.enrich_text(rows, fn or EN.first_sentence, "human_text", "fallback").select(
        "ticket_id", "enriched", "used_fallback"
    )
