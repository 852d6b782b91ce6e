"""Service quality of the support team: workload, late replies, escalation outcomes, and daily and shift reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.functions.percentiles import exact_percentiles
from deskflow.operators import backlog as B
from deskflow.operators import kpis as K
from deskflow.operators import lifecycle as L
from deskflow.operators import text as TX

#: Minutes within which a tier's tickets should get their first human reply.
REPLY_SLA = {"L1": 240, "L2": 480, "Expo": 480}
SHIFTS = (0, 8, 16)


def agent_workload(tagged: DataFrame, agents: DataFrame, messages: DataFrame, as_of: str) -> DataFrame:
    """Backlog tickets per assignee and team, how many were never replied to, and the longest idle time of the others.

    Assignees that ``agents`` does not list count as unassigned. Only the backlog's own messages are aggregated.
    """
    replies = B.last_outbound(messages, tagged)
    names = B.agent_names(agents).withColumnRenamed("agent_id", "assigned_agent_id")
    idle = F.greatest(F.floor(C.exact_minutes("last_outbound", C.ts_lit(as_of)) / 1440), F.lit(0))
    return (
        tagged.select("ticket_id", B.backlog_status().alias("status"), "assigned_agent_id", "team_id")
        .join(names, "assigned_agent_id", "left")
        .join(B.team_names(agents), "team_id", "left")
        .join(replies, "ticket_id", "left")
        .groupBy(
            F.when(F.col("agent_name").isNotNull(), F.col("assigned_agent_id")).alias("agent_id"),
            F.coalesce("team_name", F.lit(B.UNTAGGED_TEAM)).alias("team"),
            F.coalesce("agent_name", F.lit(B.UNASSIGNED)).alias("assignee"),
        )
        .agg(
            F.count_if(F.col("status") == "OPEN").alias("open_tickets"),
            F.count_if(F.col("status") == "PENDING").alias("pending_tickets"),
            F.count_if(F.col("last_outbound").isNull()).alias("never_replied"),
            F.max(F.when(F.col("last_outbound").isNotNull(), idle)).cast("long").alias("max_idle_days"),
        )
    )


def escalation_outcomes(events: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Per escalated ticket: its first escalation, the first close after it, and whether it reopened within ``days``.

    ``reopened`` is NULL while the answer is open. Minimums and existence ignore redelivered events, and one
    shuffle on ``ticket_id`` serves every step.
    """
    ticket = Window.partitionBy("ticket_id")
    change, new = F.col("action") == "status_changed", C.json_string("new_value")
    escalation = F.when(F.col("action") == "escalated", F.struct("created_at", "event_id", "actor_email"))
    closes = change & (F.upper(new) == "CLOSED") & (F.col("created_at") >= F.col("first.created_at"))
    reopens = change & (F.col("old_value") == '"CLOSED"') & (new != "CLOSED")
    limit = F.col("closed_at") + F.make_interval(days=F.lit(days))
    return (
        events.filter(F.col("action").isin("escalated", "status_changed"))
        .withColumn("first", F.min(escalation).over(ticket))
        .filter(F.col("first").isNotNull())
        .withColumn("closed_at", F.min(F.when(closes, F.col("created_at"))).over(ticket))
        .groupBy("ticket_id")
        .agg(
            F.first("first").alias("first"),
            F.first("closed_at").alias("closed_at"),
            F.bool_or(F.coalesce(reopens & (F.col("created_at") > F.col("closed_at")) & (F.col("created_at") <= limit), F.lit(False))).alias("again"),
        )
        .select(
            "ticket_id",
            F.col("first.actor_email").alias("escalator"),
            F.col("first.created_at").alias("escalated_at"),
            "closed_at",
            (C.exact_minutes("first.created_at", "closed_at") / 60).alias("hours_to_close"),
            F.when(F.col("again"), True).when(limit <= C.ts_lit(as_of), False).alias("reopened"),
        )
    )


def first_replies(current: DataFrame, messages: DataFrame, accounts: DataFrame, as_of: str, tz: str,
                  sla: dict[str, int] | None = None) -> DataFrame:
    """Per ticket with a tier: local creation day, minutes to the first human reply, and whether that was late or is overdue."""
    limit = F.create_map(*[F.lit(x) for pair in (sla or REPLY_SLA).items() for x in pair])[F.col("tier")]
    human = messages.filter((F.col("type") == "message") & (TX.message_kind() == "human"))
    return (
        K.assign_segments(current, accounts)
        .select("ticket_id", "tier", "created_at")
        .join(human.groupBy("ticket_id").agg(F.min("ts").alias("replied_at")), "ticket_id", "left")
        .withColumn("reply_minutes", C.exact_minutes("created_at", "replied_at"))
        .select(
            "ticket_id",
            C.local_date("created_at", tz).alias("day"),
            "tier",
            "reply_minutes",
            F.coalesce(F.col("reply_minutes") > limit, F.lit(False)).alias("late"),
            (F.col("replied_at").isNull() & (C.exact_minutes("created_at", C.ts_lit(as_of)) > limit)).alias("unanswered"),
        )
    )


def reply_breaches(replies: DataFrame) -> DataFrame:
    """Per local day and tier: tickets, late and unanswered ones, and the exact p75 of the reply times."""
    totals = replies.groupBy("day", "tier").agg(
        F.count("*").alias("tickets"),
        F.count_if("late").alias("late"),
        F.count_if("unanswered").alias("unanswered"),
        (100.0 * F.count_if("late") / F.count("*")).alias("late_pct"),
    )
    counts = replies.groupBy("day", "tier", "reply_minutes").agg(F.count("*").alias("n"))
    return totals.join(exact_percentiles(counts, ["day", "tier"], {"frt_p75": 0.75}, "reply_minutes"), ["day", "tier"], "left")


def running(name: str, slot: str) -> Column:
    """Running total along the report's own rows, one per day or shift."""
    return F.sum(name).over(Window.orderBy(slot).rowsBetween(Window.unboundedPreceding, 0)).alias(name)


def daily_report(current: DataFrame, events: DataFrame, messages: DataFrame, as_of: str, tz: str) -> DataFrame:
    """Per local day: tickets in, closed and reopened, human replies, and open and pending tickets at its end.

    A ticket's last status of a day holds until its next day with a change, so it adds one to the running backlog on
    the first day and takes it away on the next.
    """
    day = C.local_date("ts", tz)
    per_day = (
        L.status_timeline(current.select("ticket_id", "created_at"), events)
        .groupBy("ticket_id", day.alias("day"))
        .agg(F.max((F.col("status") == "CLOSED").cast("int")).alias("closed"), F.max_by("status", "seq").alias("status"))
        .withColumn("next", F.lead("day").over(Window.partitionBy("ticket_id").orderBy("day")))
    )

    def change(day, closed, sign):
        held = [F.coalesce((F.col("status") == s).cast("int"), F.lit(0)) * sign for s in ("OPEN", "PENDING")]
        return F.struct(F.col(day).alias("day"), closed.alias("closed"), held[0].alias("open_end"), held[1].alias("pending_end"))

    backlog = per_day.select(F.inline(F.array(change("day", F.coalesce("closed", F.lit(0)), 1), change("next", F.lit(0), -1))))
    incoming = current.select(C.local_date("created_at", tz).alias("day"), F.lit(1).alias("incoming"))
    reopened = L.reopen_events(events).join(current.select("ticket_id"), "ticket_id", "left_semi")
    reopened = reopened.select(C.local_date("created_at", tz).alias("day"), F.lit(1).alias("reopened"))
    human = messages.filter((F.col("type") == "message") & (TX.message_kind() == "human"))
    replies = human.select("message_id", "ts").dropDuplicates(["message_id"]).select(day.alias("day"), F.lit(1).alias("human_replies"))

    last = F.date_sub(C.local_date(C.ts_lit(as_of), tz), 1)
    first = current.agg(C.local_date(F.min("created_at"), tz).alias("first"))
    days = first.filter(F.col("first") <= last).select("first", F.explode(F.sequence("first", last)).alias("day"))
    counts = ["incoming", "closed", "reopened", "human_replies"]
    held = ["open_end", "pending_end"]
    facts = incoming
    for part in (backlog, reopened, replies):
        facts = facts.unionByName(part, allowMissingColumns=True)
    totals = facts.filter("day is not null").groupBy("day").agg(*[F.sum(c).alias(c) for c in counts + held])
    return (  # changes before the first day still count towards the backlog
        totals.join(days, "day", "full")
        .select("day", "first", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts + held])
        .select("day", "first", *counts, *[running(c, "day") for c in held])
        .filter("first is not null")
        .select("day", *[F.col(c).cast("long").alias(c) for c in ("incoming", "closed", "reopened", "human_replies", *held)])
    )


def shift_start(c, tz: str, shifts: tuple[int, ...]) -> Column:
    """Local wall-clock start of the shift that holds an instant; before a day's first shift, the last one of the day before."""
    local = C.local_ts(c, tz)
    midnight = F.date_trunc("day", local)
    start = midnight + F.make_interval(hours=F.lit(max(shifts) - 24))
    for hour in sorted(shifts):
        start = F.when(F.hour(local) >= hour, midnight + F.make_interval(hours=F.lit(hour))).otherwise(start)
    return start


def shift_report(current: DataFrame, events: DataFrame, messages: DataFrame, as_of: str, tz: str, shifts: tuple[int, ...] = SHIFTS) -> DataFrame:
    """Per shift: customer messages, human replies, who replied, and tickets handed over while the customer waits.

    A ticket waits if its newest customer message has no later human one and it is not closed. What a ticket's
    last changes of a shift decide holds until its next shift with a change, as in the daily report.
    """
    chat = (
        messages.filter(F.col("type") == "message")
        .select("message_id", "ticket_id", "ts", "author", TX.message_kind().alias("kind"))
        .dropDuplicates(["message_id"])
        .join(current.select("ticket_id"), "ticket_id", "left_semi")
        .withColumn("start", shift_start("ts", tz, shifts))
    )
    customer, human = F.col("kind") == "customer", F.col("kind") == "human"
    counts = chat.groupBy("start").agg(
        F.count_if(customer).alias("customer_messages"),
        F.count_if(human).alias("human_replies"),
        F.count_distinct(F.when(human, F.col("author"))).alias("repliers"),
    )
    statuses = L.status_timeline(current.select("ticket_id", "created_at"), events).select(
        "ticket_id", shift_start("ts", tz, shifts).alias("start"), "seq", F.coalesce(F.col("status") == "CLOSED", F.lit(False)).alias("closed")
    )
    asked = chat.filter(customer | human).select(
        "ticket_id", "start", F.when(customer, F.col("ts")).alias("asked"), F.when(human, F.col("ts")).alias("answered")
    )
    ticket = Window.partitionBy("ticket_id").orderBy("start")
    waits = F.col("asked").isNotNull() & (F.col("answered").isNull() | (F.col("answered") < F.col("asked"))) & ~F.coalesce("closed", F.lit(False))
    waiting = (
        asked.unionByName(statuses, allowMissingColumns=True)
        .groupBy("ticket_id", "start")
        .agg(F.max("asked").alias("asked"), F.max("answered").alias("answered"), F.max_by("closed", "seq").alias("closed"))
        .select(
            "start", F.lead("start").over(ticket).alias("next"), F.max("asked").over(ticket).alias("asked"),
            F.max("answered").over(ticket).alias("answered"), F.last("closed", ignorenulls=True).over(ticket).alias("closed"),
        )
        .filter(waits)
        .select(F.inline(F.array(F.struct("start", F.lit(1).alias("waiting")), F.struct(F.col("next").alias("start"), F.lit(-1).alias("waiting")))))
        .groupBy("start").agg(F.sum("waiting").alias("waiting"))
    )
    begin = chat.agg(F.min("start").alias("begin"))
    end = shift_start(C.ts_lit(as_of), tz, shifts)  # the shift under way is left out
    slots = (
        begin.select("begin", F.explode(F.sequence(F.to_date("begin"), F.to_date(end))).alias("day"))
        .select("begin", "day", F.explode(F.array(*map(F.lit, sorted(shifts)))).alias("shift"))
        .withColumn("start", F.to_timestamp("day") + F.make_interval(hours=F.col("shift")))
        .filter((F.col("start") >= F.col("begin")) & (F.col("start") < end))
    )
    return slots.join(counts, "start", "left").join(waiting, "start", "left").select(
        "day", "shift",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("customer_messages", "human_replies", "repliers")],
        F.coalesce(running("waiting", "start"), F.lit(0)).cast("long").alias("waiting"),
    )
