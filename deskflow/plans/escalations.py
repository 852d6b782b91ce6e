"""Escalation intake jobs over the chat export: mails, commands, cursors, triage, tracking.

``fn(spark, tables_dir)`` jobs. Cursors, trackers and baselines are state
tables passed by path; when omitted a job starts from empty state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.functions import enrich as EN
from deskflow.operators import customers as CU
from deskflow.operators import delivery as D
from deskflow.operators import escalations as E
from deskflow.operators import lifecycle as L
from deskflow.operators import messages as M
from deskflow.operators import text as TX
from deskflow.operators import tracking as TR
from deskflow.sources import schemas as S
from deskflow.sources.tables import Tables, read_state, run_dir

AS_OF = "2026-01-01 00:00:00"
BASELINE_AT = "2025-12-01 00:00:00"
#: Where changes are posted for customers without a thread of their own.
DEFAULT_CHANNEL = "C0L3TEAM01"
NARRATIVE_KEYS = ["summary", "timeline", "impact", "root_cause", "next_steps"]


def _chat(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).chat_messages


def _cursors(spark: SparkSession, path: str | None) -> DataFrame | None:
    return read_state(spark, path, S.CURSORS) if path else None


def attribute_mails(spark: SparkSession, base_dir: str, own_domains: list[str] | None = None) -> DataFrame:
    return TX.attribute_mails(E.mails(_chat(spark, base_dir)), own_domains or E.OWN_DOMAINS)


def next_mails(spark: SparkSession, base_dir: str, cursors_path: str | None = None, cap: int = 5) -> DataFrame:
    return E.next_mails(_chat(spark, base_dir), _cursors(spark, cursors_path), cap).select("channel", "ts", "rank")


def unanswered_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.unanswered_threads(_chat(spark, base_dir)).select("channel", "ts")


def detect_commands(spark: SparkSession, base_dir: str, allow: list[str] | None = None) -> DataFrame:
    return E.detect_commands(_chat(spark, base_dir), allow=allow).select("channel", "ts", "reply_to")


def command_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    cmds = E.detect_commands(_chat(spark, base_dir))
    return TX.command_targets(cmds, E.OWN_DOMAINS).select("channel", "ts", "target", "internal")


def briefing_command_targets(spark: SparkSession, base_dir: str, cursors_path: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """New briefing commands with reply thread and target; stores advanced cursors beside the output."""
    chat = _chat(spark, base_dir)
    cursors = _cursors(spark, cursors_path)
    found = E.briefing_command_targets(chat, cursors).select("channel", "ts", "reply_to", "target")
    out = out_dir or run_dir(spark, "briefing_command_targets")
    found.write.mode("overwrite").parquet(os.path.join(out, "commands"))
    written = spark.read.parquet(os.path.join(out, "commands"))
    base = cursors if cursors is not None else spark.createDataFrame([], S.CURSORS)
    E.advanced_cursors(written, base).write.mode("overwrite").parquet(os.path.join(out, "cursors"))
    return written


def pending_commands(spark: SparkSession, base_dir: str, cursors: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Unanswered briefing commands since the saved cursors, each with its channel's next cursor.

    Every channel's next cursor (its newest message) is saved to ``cursors`` once the commands are written.
    """
    chat = _chat(spark, base_dir)
    out = out_dir or run_dir(spark, "pending_commands")
    following = E.advanced_cursors(chat, cursors)
    found = E.pending_commands(chat, cursors).join(following.withColumnRenamed("last_ts", "next_cursor"), "channel")
    found.write.mode("overwrite").parquet(os.path.join(out, "commands"))
    following.write.mode("overwrite").parquet(os.path.join(out, "cursors"))
    return spark.read.parquet(os.path.join(out, "commands"))


def newest_chat_ts(chat: DataFrame):
    """The newest message ts as a literal (one aggregated value; the default 'now' of chat jobs)."""
    return F.lit(chat.agg(F.max("ts")).first()[0]).cast("decimal(16,6)")


def new_replies(spark: SparkSession, base_dir: str, cursors_path: str | None = None, lookback_hours: int = 48) -> DataFrame:
    chat = _chat(spark, base_dir)
    return E.new_replies(chat, newest_chat_ts(chat), _cursors(spark, cursors_path), lookback_hours).select(
        "channel", "ts", "thread_ts"
    )


def advance_cursors(spark: SparkSession, base_dir: str, cursors: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Messages after each cursor and the moved cursors; the new cursors are written with the batch output."""
    chat = _chat(spark, base_dir)
    result = E.advance_cursors(chat, cursors, newest_chat_ts(chat))
    out = out_dir or run_dir(spark, "advance_cursors")
    result.write.mode("overwrite").parquet(os.path.join(out, "batch"))
    written = spark.read.parquet(os.path.join(out, "batch"))
    written.select("channel", F.col("new_cursor").alias("last_ts")).write.mode("overwrite").parquet(os.path.join(out, "cursors"))
    return written


def escalation_triage(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tracker_path: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    cur = L.latest_tickets(t.ticket_versions)
    tracker = read_state(spark, tracker_path, S.TRACKER) if tracker_path else None
    return E.escalation_triage(t.chat_messages, cur, t.analyses, tracker, as_of)


def update_tracker(spark: SparkSession, base_dir: str, tracker_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Register briefed and repeat customers; ``active`` as of the newest mail. Written as a new snapshot."""
    t = Tables(spark, base_dir)
    cur = L.latest_tickets(t.ticket_versions)
    tracker = read_state(spark, tracker_path, S.TRACKER) if tracker_path else None
    triaged = E.escalation_triage(t.chat_messages, cur, t.analyses, tracker, AS_OF)
    newest = E.mails(t.chat_messages).agg(E.chat_time(F.max("ts")).alias("as_of"))
    snap = E.update_tracker(tracker, triaged, None, E.TRACK_DAYS).crossJoin(F.broadcast(newest)).withColumn(
        "active", F.coalesce(F.col("expires_at") > F.col("as_of"), F.lit(False))
    ).drop("as_of")
    out = out_dir or run_dir(spark, "update_tracker")
    snap.write.mode("overwrite").parquet(os.path.join(out, "tracker"))
    return spark.read.parquet(os.path.join(out, "tracker")).select("email", "thread_ts", "registered_at", "expires_at", "active")


def escalation_change_tracking(spark: SparkSession, base_dir: str, baseline_at: str = BASELINE_AT, as_of: str = AS_OF,
                               baseline_path: str | None = None, tracker: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Changes for tracked customers against the stored baseline; writes the folded baseline and an ``outbox``.

    Each change is a message in the thread where its customer was registered (``tracker``: email, channel, thread_ts,
    registered_at; the newest counts). For a customer without one, the first message opens a thread in the default channel.

    ``baseline_path`` is the ``baseline`` folder that the previous run wrote; without
    one, the baseline is the state of all tickets at ``baseline_at``.
    """
    versions = Tables(spark, base_dir).ticket_versions
    base, cur = L.baseline_and_current(versions, C.ts_lit(baseline_at), C.ts_lit(as_of))
    if baseline_path:
        base = spark.read.parquet(baseline_path).select("email", "ticket_id", "status_norm")
    tracked = base.select("email").distinct()
    changes = L.ticket_changes(base, cur, tracked)
    out = out_dir or run_dir(spark, "escalation_change_tracking")
    changes.write.mode("overwrite").parquet(os.path.join(out, "changes"))
    written = spark.read.parquet(os.path.join(out, "changes"))
    L.fold_baseline(base, cur, tracked).write.mode("overwrite").parquet(os.path.join(out, "baseline"))
    registered = Tables(spark, base_dir).tracked_customers if tracker is None else tracker
    messages = TR.in_customer_threads(M.change_alert_text(written), registered, DEFAULT_CHANNEL)
    key = F.concat_ws(":", F.lit("change"), "ticket_id", "change", F.date_format(C.ts_lit(as_of), "yyyyMMddHHmmss"))
    D.outbox_rows(messages, key, "channel", "thread_key", "opens_thread").write.mode("overwrite").parquet(os.path.join(out, "outbox"))
    return written.select("email", "ticket_id", "change", "status")


def tracked_customer_run(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tracker: DataFrame | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """One run over the stored tracker: what changed for each active customer since its last check.

    Writes the tracker's next snapshot (``tracker``, the next run's input) and a message per change (``outbox``).
    """
    t = Tables(spark, base_dir)
    current = L.latest_tickets(t.ticket_versions, columns=["email", "status"])
    out = out_dir or run_dir(spark, "tracked_customer_run")
    TR.check_tracked(t.tracked_customers if tracker is None else tracker, current, C.ts_lit(as_of)).write.mode("overwrite").parquet(
        os.path.join(out, "checked")
    )
    checked = spark.read.parquet(os.path.join(out, "checked"))
    changes = M.change_alert_text(TR.changes(checked))
    key = F.concat_ws(":", F.lit("change"), "tracker_id", "ticket_id", "change", F.date_format(C.ts_lit(as_of), "yyyyMMddHHmmss"))
    D.outbox_rows(changes, key, "channel", "thread_ts", F.col("thread_ts").isNull()).write.mode("overwrite").parquet(os.path.join(out, "outbox"))
    checked.select(*S.TRACKED_CUSTOMERS.names).write.mode("overwrite").parquet(os.path.join(out, "tracker"))
    return checked.select("tracker_id", "email", "active", "new_tickets", "reopened_tickets", "known_count")


def escalation_briefings(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tracker_path: str | None = None,
                         narrate=None, out_dir: str | None = None) -> DataFrame:
    """Triage new mails, brief each new customer in the mail's thread and register trackers.

    ``narrate`` optionally adds narrative sections: a text function that gets the
    customer's recent messages and returns a JSON object with ``NARRATIVE_KEYS``.
    Where it fails, the sections say so and the facts still stand.
    """
    t = Tables(spark, base_dir)
    cur = L.latest_tickets(t.ticket_versions)
    tracker = read_state(spark, tracker_path, S.TRACKER) if tracker_path else None
    out = out_dir or run_dir(spark, "escalation_briefings")
    # The triage feeds the facts, the messages and the tracker: written once, read back by each.
    E.escalation_triage(t.chat_messages, cur, t.analyses, tracker, as_of).write.mode("overwrite").parquet(
        os.path.join(out, "triage")
    )
    triaged = spark.read.parquet(os.path.join(out, "triage"))
    briefed = triaged.filter(F.col("outcome") == "brief")
    facts = CU.customer_facts(cur, t.ticket_events, t.accounts, t.signups, t.analyses, emails=briefed)
    narratives = None
    if narrate:
        names = briefed.select(F.col("email").alias("_briefed")).distinct()
        mine = cur.join(names, C.norm_email("email") == F.col("_briefed"), "left_semi")
        context = TX.briefing_context(mine, t.ticket_messages, t.analyses)
        prompts = TX.briefing_prompts(context, TX.classify_messages(t.ticket_messages, dedupe=False)).withColumn("fallback", F.lit("{}"))
        responses = EN.enrich_text(prompts, narrate, "context", "fallback", "response").select("email", "response")
        narratives = TX.parse_narratives(responses, "response", NARRATIVE_KEYS).select("email", *NARRATIVE_KEYS)
    texts = M.briefing_text(facts, narratives)
    notices = triaged.filter(F.col("outcome").isin("no_email", "no_account")).select(
        "channel", "ts", "email",
        F.when(F.col("outcome") == "no_email", F.lit("customer email not found in this mail"))
        .otherwise(F.lit("no matching account or tickets found")).alias("text"),
    )
    msgs = briefed.join(texts, "email").select("channel", "ts", "email", "text").unionByName(notices)
    msgs.write.mode("overwrite").parquet(os.path.join(out, "messages"))
    E.update_tracker(tracker, triaged, C.ts_lit(as_of)).write.mode("overwrite").parquet(os.path.join(out, "tracker"))
    return spark.read.parquet(os.path.join(out, "messages"))


def briefing_commands(spark: SparkSession, base_dir: str, cursors_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Answer each new briefing command with the named customer's briefing in the command's thread.

    The ``cursors`` folder that a run writes is the next run's ``cursors_path``.
    """
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "briefing_commands")
    # The commands feed both the facts and the replies: written once, read back by each.
    E.briefing_command_targets(t.chat_messages, _cursors(spark, cursors_path)).write.mode("overwrite").parquet(
        os.path.join(out, "commands")
    )
    cmds = spark.read.parquet(os.path.join(out, "commands"))
    cur = L.latest_tickets(t.ticket_versions)
    targets = cmds.filter(F.col("target").isNotNull()).select("channel", "ts", "reply_to", "target")
    facts = CU.customer_facts(cur, t.ticket_events, t.accounts, t.signups, t.analyses,
                              emails=targets.select(F.col("target").alias("email")))
    texts = M.briefing_text(facts)
    replies = targets.join(texts, targets.target == texts.email, "left").select(
        "channel", "ts", "reply_to", "target",
        F.coalesce("text", F.lit("no matching account or tickets found")).alias("text"),
    )
    replies.write.mode("overwrite").parquet(os.path.join(out, "replies"))
    E.advanced_cursors(cmds, read_state(spark, cursors_path, S.CURSORS)).write.mode("overwrite").parquet(os.path.join(out, "cursors"))
    return spark.read.parquet(os.path.join(out, "replies"))
