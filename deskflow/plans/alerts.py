"""Alerting jobs: SOS, escalation hygiene, radio silence, delivery bookkeeping: ``fn(spark, tables_dir)``.

A job that alerts runs ``qualify → drop what the ledger already holds → attach
threads → write outbox``; the ledger and the day's threads only grow when receipts confirm
delivery (``record_deliveries`` over the run's folder). State folders (ledgers, threads, cooldowns) are parameters;
when omitted the job starts from empty state in a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.operators import alerts as A
from deskflow.operators import cooldown as CD
from deskflow.operators import delivery as D
from deskflow.operators import lifecycle as L
from deskflow.operators import messages as M
from deskflow.sources import schemas as S
from deskflow.sources.tables import Tables, read_state, run_dir

AS_OF = "2026-01-01 00:00:00"
TZ = "Asia/Kolkata"
SOS_TAG = "prod-sos"
ROUTES = {"sos": "C0SOSALERT"}
DEFAULT_CHANNEL = "C0L3TEAM01"


def _cur(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return t, L.latest_tickets(t.ticket_versions)


def urgent_tickets(spark: SparkSession, base_dir: str, as_of: str = AS_OF, lookback_min: int | None = 60,
                   tag: str = SOS_TAG, tz: str = TZ) -> DataFrame:
    t, cur = _cur(spark, base_dir)
    return A.urgent_tickets(cur, t.ticket_events, as_of, lookback_min, tag, tz).select(
        "ticket_id", "num", "tagged_at", "tagged_local", "mins_since_tagged"
    )


def all_urgent_tickets(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every current ticket meeting the SOS conditions, whenever it was tagged."""
    return urgent_tickets(spark, base_dir, as_of, None)


def production_sos_alerts(spark: SparkSession, base_dir: str, as_of: str = AS_OF, lookback_min: int = 60,
                          tag: str = SOS_TAG, tz: str = TZ, ledger_path: str | None = None,
                          threads_path: str | None = None, channel: str = "sos", out_dir: str | None = None) -> DataFrame:
    """SOS alerts not yet in the ledger, threaded per local tagged date and written to the outbox.

    ``record_deliveries`` appends the ledger and the threads once receipts confirm the posts.
    """
    t, cur = _cur(spark, base_dir)
    alerts = A.urgent_tickets(cur, t.ticket_events, as_of, lookback_min, tag, tz)
    ledger = read_state(spark, ledger_path, S.SOS_LEDGER)
    fresh = A.not_yet_sent(alerts, ledger, ["ticket_id"]).withColumn("channel", F.lit(channel))
    threads = read_state(spark, threads_path, S.THREADS)
    threaded = A.attach_threads(fresh.withColumn("day", F.col("tagged_date")), threads)
    out = out_dir or run_dir(spark, "production_sos_alerts")
    threaded.write.mode("overwrite").parquet(os.path.join(out, "alerts"))
    written = spark.read.parquet(os.path.join(out, "alerts"))
    outbox = D.outbox_rows(
        M.sos_alert_text(written), F.concat(F.lit("sos:"), F.col("ticket_id")), "channel", "thread_key", "opens_thread"
    )
    outbox.write.mode("overwrite").parquet(os.path.join(out, "outbox"))
    keyed = written.withColumn("message_key", F.concat(F.lit("sos:"), F.col("ticket_id"))).withColumn("pinged_at", C.ts_lit(as_of))
    D.write_run_state(out, keyed.select("message_key", *S.SOS_LEDGER.names), _new_threads(keyed))
    return written.select(
        "ticket_id", "num", "subject", "level", "status", "weekly_visitors", "tagged_at", "tagged_date", "mins_since_tagged"
    )


def _new_threads(keyed: DataFrame) -> DataFrame:
    return keyed.filter("opens_thread").select("message_key", "day", "channel", "thread_key", F.col("pinged_at").alias("created_at"))


def attach_threads(spark: SparkSession, base_dir: str, as_of: str = AS_OF, channel: str = "sos",
                   threads_path: str | None = None, tz: str = TZ) -> DataFrame:
    """Thread per local tagged day for every qualifying SOS ticket; the first alert of a day opens it."""
    t, cur = _cur(spark, base_dir)
    alerts = A.urgent_tickets(cur, t.ticket_events, as_of, None, SOS_TAG, tz).filter(F.col("tagged_at").isNotNull())
    alerts = alerts.withColumn("channel", F.lit(channel)).withColumn("day", F.col("tagged_date"))
    threaded = A.attach_threads(alerts, read_state(spark, threads_path, S.THREADS))
    return threaded.select("ticket_id", "day", "channel", "thread_key", "opens_thread")


def sos_outbox(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Outbox rows for every qualifying SOS ticket (key ``sos:<ticket_id>``)."""
    t, cur = _cur(spark, base_dir)
    alerts = A.urgent_tickets(cur, t.ticket_events, as_of, None, SOS_TAG, TZ).withColumn("channel", F.lit("sos"))
    return D.outbox_rows(
        M.sos_alert_text(alerts.fillna({"mins_since_tagged": 0})), F.concat(F.lit("sos:"), F.col("ticket_id")),
        "channel", F.col("ticket_id"), F.lit(True),
    )


def deliver(spark: SparkSession, outbox: DataFrame, receipts: DataFrame, ledger_path: str, out_dir: str | None = None,
            as_of: str = AS_OF) -> DataFrame:
    """Move acknowledged outbox messages into the ledger; failed and unanswered ones stay in the outbox."""
    out = out_dir or run_dir(spark, "deliveries")
    return D.commit_deliveries(outbox, receipts, ledger_path, os.path.join(out, "outbox"), C.ts_lit(as_of))


def hygiene_violations(spark: SparkSession, base_dir: str, as_of: str = AS_OF, sla_min: int = 60,
                       window_hours: int = 24) -> DataFrame:
    t, cur = _cur(spark, base_dir)
    return A.hygiene_violations(cur, t.ticket_events, t.ticket_messages, t.agents, as_of, sla_min, window_hours).select(
        "ticket_id", "escalator_email", "escalated_at", "missing"
    )


def _mention():
    """How to address an escalator: chat id, else first name, else email."""
    return F.coalesce(
        F.when(~C.is_blank("chat_user_id"), F.concat(F.lit("<@"), F.col("chat_user_id"), F.lit(">"))),
        F.col("first_name"), F.col("escalator_email"), F.lit("someone"),
    )


def escalation_hygiene_alerts(spark: SparkSession, base_dir: str, as_of: str = AS_OF, sla_min: int = 60,
                              window_hours: int = 24, tz: str = TZ, ledger_path: str | None = None,
                              threads_path: str | None = None, channel: str = "l3-hygiene",
                              out_dir: str | None = None) -> DataFrame:
    """Hygiene violations not yet pinged, threaded per local escalation date, mentioning the escalator."""
    t, cur = _cur(spark, base_dir)
    v = A.hygiene_violations(cur, t.ticket_events, t.ticket_messages, t.agents, as_of, sla_min, window_hours, tz)
    fresh = A.not_yet_sent(v, read_state(spark, ledger_path, S.HYGIENE_LEDGER), ["ticket_id"])
    fresh = fresh.withColumn("channel", F.lit(channel)).withColumn("day", F.col("esc_date"))
    threaded = A.attach_threads(fresh, read_state(spark, threads_path, S.THREADS), order_cols=["escalated_at", "ticket_id"])
    out = out_dir or run_dir(spark, "escalation_hygiene_alerts")
    threaded.withColumn("mention", _mention()).write.mode("overwrite").parquet(os.path.join(out, "alerts"))
    written = spark.read.parquet(os.path.join(out, "alerts"))
    D.outbox_rows(
        M.hygiene_alert_text(written), F.concat(F.lit("hygiene:"), F.col("ticket_id")), "channel", "thread_key", "opens_thread"
    ).write.mode("overwrite").parquet(os.path.join(out, "outbox"))
    keyed = written.withColumn("message_key", F.concat(F.lit("hygiene:"), F.col("ticket_id"))).withColumn("pinged_at", C.ts_lit(as_of))
    D.write_run_state(out, keyed.select("message_key", *S.HYGIENE_LEDGER.names), _new_threads(keyed))
    return written.select(
        "ticket_id", "num", "escalator_email", "escalated_at", "esc_date", "team_done", "link_done", "reply_done", "missing"
    )


def pending_alert_deliveries(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ, override: str | None = None,
                             routes: dict[str, str] | None = None, default_channel: str = DEFAULT_CHANNEL,
                             sos_ledger: str | None = None, hygiene_ledger: str | None = None, out_dir: str | None = None) -> DataFrame:
    """SOS and hygiene alerts of any age that no receipt acknowledges, routed to their channel and day's thread.

    Appends acknowledged alerts to each job's ledger (under the run's folder unless given), and writes the kept
    ``threads`` and the ``outbox``.
    """
    t, cur = _cur(spark, base_dir)
    out = out_dir or run_dir(spark, "pending_alert_deliveries")
    sos = A.urgent_tickets(cur, t.ticket_events, as_of, None, SOS_TAG, tz).filter(F.col("tagged_at").isNotNull())
    hygiene = A.hygiene_violations(cur, t.ticket_events, t.ticket_messages, t.agents, as_of, window_hours=None, tz=tz)
    sos = M.sos_alert_text(sos).withColumn("kind", F.lit("sos")).withColumn("alert_at", F.col("tagged_at"))
    hygiene = M.hygiene_alert_text(hygiene.withColumn("mention", _mention())).withColumn("kind", F.lit("hygiene"))
    columns = ["kind", "ticket_id", "num", "alert_at", "text", "level", "status", "escalator_email", "missing"]
    alerts = sos.unionByName(hygiene.withColumn("alert_at", F.col("escalated_at")), allowMissingColumns=True).select(*columns)
    alerts.write.mode("overwrite").parquet(os.path.join(out, "alerts"))
    alerts = (
        spark.read.parquet(os.path.join(out, "alerts"))
        .withColumn("message_key", F.concat_ws(":", "kind", "ticket_id"))
        .withColumn("channel", D.route("kind", ROUTES if routes is None else routes, default_channel, override))
        .withColumn("day", C.local_date("alert_at", tz))
    )
    # Receipts decide what goes into the ledgers: a ticket that has been assigned or closed since its alert belongs there too.
    details = cur.select("ticket_id", *[F.col(c).alias(f"current_{c}") for c in ("num", "level", "status")])
    sent = (
        D.acknowledged_keys(t.send_receipts)
        .filter("sent_at is not null")
        .select("message_key", F.substring_index("message_key", ":", 1).alias("kind"), F.expr("substring(message_key, instr(message_key, ':') + 1)").alias("ticket_id"), F.col("sent_at").alias("pinged_at"))
        .join(alerts.drop("kind", "ticket_id"), "message_key", "left")
        .join(details, "ticket_id", "left")
        .withColumns({c: F.coalesce(c, f"current_{c}") for c in ("num", "level", "status")})
    )
    for kind, schema, path in (("sos", S.SOS_LEDGER, sos_ledger), ("hygiene", S.HYGIENE_LEDGER, hygiene_ledger)):
        path = path or os.path.join(out, f"{kind}_ledger")
        new = A.not_yet_sent(sent.filter(F.col("kind") == kind), read_state(spark, path, schema), ["ticket_id"])
        new.select(*schema.names).write.mode("append").parquet(path)
    D.kept_threads(t.send_receipts).write.mode("overwrite").parquet(os.path.join(out, "threads"))
    D.pending_deliveries(alerts, t.send_receipts).write.mode("overwrite").parquet(os.path.join(out, "pending"))
    pending = spark.read.parquet(os.path.join(out, "pending"))
    D.outbox_rows(pending, "message_key", "channel", "thread_key", "opens_thread").write.mode("overwrite").parquet(os.path.join(out, "outbox"))
    return pending.select("message_key", "ticket_id", "channel", "day", "thread_ts", "opens_thread", "failed_attempts")


def resolve_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    esc = t.ticket_events.filter(F.col("action") == "escalated").select("actor_email")
    return A.resolve_mentions(esc, t.agents)


def daily_threads(spark: SparkSession, base_dir: str, tag: str = SOS_TAG, tz: str = TZ) -> DataFrame:
    return A.daily_threads(Tables(spark, base_dir).ticket_events, tag, tz)


def silent_customers(spark: SparkSession, base_dir: str, as_of: str = AS_OF, hours: int = 24, min_open: int = 3) -> DataFrame:
    t, cur = _cur(spark, base_dir)
    return A.silent_customers(cur, t.ticket_messages, t.accounts, as_of, hours, min_open).select(
        "email", "ticket_id", "hours_silent", "is_silent", "open_count"
    )


def radio_silence_alerts(spark: SparkSession, base_dir: str, as_of: str = AS_OF, hours: int = 24, min_open: int = 3,
                         cooldown_hours: int = 2, cooldown_path: str | None = None, threads_path: str | None = None,
                         channel: str = "radio-silence", out_dir: str | None = None) -> DataFrame:
    """Silent customers outside their cooldown; writes the digests to the day's thread and the next cooldown state."""
    t, cur = _cur(spark, base_dir)
    silent = A.silent_customers(cur, t.ticket_messages, t.accounts, as_of, hours, min_open)
    cooldown = read_state(spark, cooldown_path, S.COOLDOWN)
    alerted = A.apply_cooldown(silent, cooldown, as_of, cooldown_hours)
    out = out_dir or run_dir(spark, "radio_silence_alerts")
    alerted.write.mode("overwrite").parquet(os.path.join(out, "alerts"))
    written = spark.read.parquet(os.path.join(out, "alerts"))
    lists = A.customer_ticket_lists(written, min_open=min_open)
    digests = M.silence_digest(lists, written).withColumn("day", C.local_date(C.ts_lit(as_of), TZ)).withColumn("channel", F.lit(channel))
    threaded = A.attach_threads(digests, read_state(spark, threads_path, S.THREADS), order_cols=["email"], key_col="email")
    keyed = threaded.withColumn("pinged_at", C.ts_lit(as_of)).withColumn(
        "message_key", F.concat_ws(":", F.lit("silence"), "email", F.unix_seconds("pinged_at"))
    )
    keyed.write.mode("overwrite").parquet(os.path.join(out, "messages"))
    sent = spark.read.parquet(os.path.join(out, "messages"))
    D.outbox_rows(sent, "message_key", "channel", "thread_key", "opens_thread").write.mode("overwrite").parquet(os.path.join(out, "outbox"))
    D.write_run_state(out, sent.select("message_key", "email", F.col("pinged_at").alias("last_alert")), _new_threads(sent))
    A.next_cooldown_state(cooldown, written, as_of, cooldown_hours).write.mode("overwrite").parquet(os.path.join(out, "cooldown"))
    return written.select(
        "email", "ticket_id", "num", "level", "hours_silent", "is_silent", "open_count", "user_multi_open", "ltv"
    )


def silence_cooldown(spark: SparkSession, base_dir: str, cooldown_hours: float = 2) -> DataFrame:
    """Replay of silence alerts per customer: each inbound message on an open ticket is a
    candidate, and a sent alert silences the customer for ``cooldown_hours``.

    Shows when a customer would have been alerted over the whole history, which
    is what tuning the cooldown needs. Output: ``email, sent_at``.
    """
    t = Tables(spark, base_dir)
    cur = L.latest_tickets(t.ticket_versions, columns=["email", "status"])
    open_tickets = cur.filter(C.upper_trim("status") == "OPEN").select(
        "ticket_id", C.norm_email("email").alias("email")
    ).filter(F.col("email").isNotNull())
    inbound = t.ticket_messages.filter(F.col("direction") == "in").select("ticket_id", F.col("ts").alias("sent_at"))
    candidates = inbound.join(open_tickets, "ticket_id")
    return CD.cooldown_replay(candidates, "email", "sent_at", cooldown_hours)


def customer_ticket_lists(spark: SparkSession, base_dir: str, as_of: str = AS_OF, cap: int = 12) -> DataFrame:
    t, cur = _cur(spark, base_dir)
    silent = A.silent_customers(cur, t.ticket_messages, t.accounts, as_of)
    return A.customer_ticket_lists(silent, cap)


def escalation_step_times(spark: SparkSession, base_dir: str, sla_min: int = 60, as_of: str = AS_OF) -> DataFrame:
    """For every escalation, how long it took until the ticket had a team, a chat link and the escalator's reply."""
    t = Tables(spark, base_dir)
    return A.escalation_step_times(t.ticket_versions, t.ticket_events, t.ticket_messages, t.agents, as_of, sla_min)
