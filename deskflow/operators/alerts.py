"""Alert qualification: urgent SOS tickets, escalation hygiene, radio silence and de-duplication.

Every operator takes ``as_of`` instead of reading the clock, so a rerun over the
same data and state produces the same rows. De-duplication against what was
already sent is an anti join with a ledger table; delivery bookkeeping is in
:mod:`deskflow.operators.delivery`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.operators import customers as CU
from deskflow.operators import lifecycle as L


def unassigned(c: str = "assigned_agent_id"):
    """No assignee: NULL, blank after trimming, or a dash."""
    t = C.utrim(c)
    return t.isNull() | (t == "") | (t == "-")


def latest_tag_events(events: DataFrame, tag: str) -> DataFrame:
    """``(ticket_id, tagged_at)``: the newest ``tag_added`` event whose value is the JSON string ``tag``."""
    return (
        events.filter((F.col("action") == "tag_added") & (C.json_string("new_value") == tag))
        .groupBy("ticket_id")
        .agg(F.max("created_at").alias("tagged_at"))
    )


def urgent_tickets(current: DataFrame, events: DataFrame, as_of: str, lookback_min: int | None = 60,
                   tag: str = "prod-sos", tz: str = "Asia/Kolkata") -> DataFrame:
    """Current SOS-tagged, live, unassigned OPEN/PENDING tickets tagged within the lookback (inclusive).

    With ``lookback_min=None`` every current ticket meeting the other conditions
    is returned, tagged or not (``tagged_at`` is then NULL for untagged ones).
    """
    now = C.ts_lit(as_of)
    status = C.upper_trim("status")
    t = current.filter(
        F.coalesce(F.array_contains("tags", tag), F.lit(False))
        & F.coalesce(F.col("live_production"), F.lit(False))
        & unassigned()
        & status.isin("OPEN", "PENDING")
    ).withColumn("status", status)
    if lookback_min is None:
        t = t.join(latest_tag_events(events, tag), "ticket_id", "left")
    else:
        # Events before the window cannot be the latest one in it, so the scan skips them.
        recent = events.filter(F.col("created_at") >= now - F.make_interval(mins=F.lit(lookback_min)))
        t = t.join(latest_tag_events(recent, tag).filter(F.col("tagged_at") <= now), "ticket_id")
    return (
        t.withColumn("tagged_date", C.local_date("tagged_at", tz))
        .withColumn("tagged_local", F.date_format(C.local_ts("tagged_at", tz), "yyyy-MM-dd HH:mm"))
        .withColumn("mins_since_tagged", C.whole_minutes("tagged_at", now))
    )


def not_yet_sent(rows: DataFrame, ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is not in the ledger; NULL keys match NULL ledger keys (null-safe anti join)."""
    led = ledger.select(*[F.col(k).alias("_l_" + k) for k in keys]).distinct()
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(led["_l_" + k])
        cond = c if cond is None else cond & c
    return rows.join(led, cond, "left_anti")


def escalations(events: DataFrame) -> DataFrame:
    """Each ticket's latest ``escalated`` event: ``(ticket_id, escalated_at, escalator_email)``.

    Redelivered copies of an event are identical, so the grouped max needs no de-duplication first.
    """
    e = events.filter(F.col("action") == "escalated")
    last = F.max(F.struct("created_at", "event_id", F.lower(C.utrim("actor_email")).alias("who"))).alias("e")
    return e.groupBy("ticket_id").agg(last).select(
        "ticket_id", F.col("e.created_at").alias("escalated_at"), F.col("e.who").alias("escalator_email")
    )


def agent_directory(agents: DataFrame) -> DataFrame:
    """Agents keyed by normalized email with display name and chat id (adaptive execution broadcasts it once measured)."""
    return agents.select(
        C.norm_email("email").alias("agent_email"),
        C.agent_name("first_name", "last_name").alias("agent_name"),
        "first_name",
        "chat_user_id",
    ).dropDuplicates(["agent_email"])


def hygiene_violations(current: DataFrame, events: DataFrame, messages: DataFrame, agents: DataFrame, as_of: str,
                       sla_min: int = 60, window_hours: int | None = 24, tz: str = "Asia/Kolkata") -> DataFrame:
    """Escalations between ``window`` and ``sla`` ago lacking a team, a chat link or an escalator reply.

    With ``window_hours=None`` escalations of any age past the SLA are checked.
    ``missing`` lists the failed checks in the order team, link, reply.
    """
    now = C.ts_lit(as_of)
    if window_hours is not None:  # neither events nor replies before the window can matter
        window_start = now - F.make_interval(hours=F.lit(window_hours))
        events, messages = events.filter(F.col("created_at") >= window_start), messages.filter(F.col("ts") >= window_start)
    esc = escalations(events).filter(
        F.col("escalated_at") <= now - F.make_interval(mins=F.lit(sla_min))
    )
    esc = esc.join(agent_directory(agents), esc.escalator_email == F.col("agent_email"), "left").drop("agent_email")
    t = current.select("ticket_id", "num", "team_id", "chat_link").join(esc, "ticket_id")
    link = F.lower(C.utrim("chat_link"))
    replies = (F.col("type") == "message") & (F.col("direction") == "out")
    out_msgs = messages.filter(replies).select(
        F.col("ticket_id").alias("m_ticket"), F.col("ts").alias("m_ts"), F.col("author").alias("m_author")
    )
    replied = t.join(
        out_msgs,
        (t.ticket_id == out_msgs.m_ticket) & (out_msgs.m_ts >= t.escalated_at) & (out_msgs.m_author == t.agent_name),
        "left_semi",
    ).select("ticket_id", F.lit(True).alias("reply_done"))
    checked = (
        t.join(replied, "ticket_id", "left")
        .withColumn("team_done", ~C.is_blank("team_id"))
        .withColumn("link_done", ~C.is_blank("chat_link") & ~F.coalesce(link.isin("none", "null", "-"), F.lit(False)))
        .withColumn("reply_done", F.coalesce("reply_done", F.lit(False)))
        .withColumn(
            "missing",
            F.concat_ws(
                ", ",
                F.when(~F.col("team_done"), F.lit("team")),
                F.when(~F.col("link_done"), F.lit("link")),
                F.when(~F.col("reply_done"), F.lit("reply")),
            ),
        )
        .filter(F.col("missing") != "")
        .withColumn("esc_date", C.local_date("escalated_at", tz))
    )
    return checked.select(
        "ticket_id", "num", "escalator_email", "escalated_at", "esc_date", "team_done", "link_done", "reply_done",
        "missing", "agent_name", "first_name", "chat_user_id",
    )


def silent_customers(current: DataFrame, messages: DataFrame, accounts: DataFrame, as_of: str,
                     hours: int = 24, min_open: int = 3) -> DataFrame:
    """Open tickets of customers with a ticket silent over ``hours`` or with ``min_open`` open tickets.

    A ticket's last activity is its newest message, else its creation; ``hours_silent``
    is whole hours from it to ``as_of``. The per-customer count is a grouped
    aggregate joined back (partial aggregation before the shuffle), not a window
    over every ticket of a customer.
    """
    now = C.ts_lit(as_of)
    opened = current.filter(C.upper_trim("status") == "OPEN").select(
        "ticket_id", "num", "level", "created_at", C.norm_email("email").alias("email")
    ).filter(F.col("email").isNotNull())
    theirs = messages.select("ticket_id", "ts").join(opened.select("ticket_id"), "ticket_id", "left_semi")
    last_msg = theirs.groupBy("ticket_id").agg(F.max("ts").alias("last_msg"))
    t = (
        opened.join(last_msg, "ticket_id", "left")
        .withColumn("hours_silent", C.whole_hours(F.coalesce("last_msg", "created_at"), now))
        .withColumn("is_silent", F.col("hours_silent") > hours)
    )
    per_customer = t.groupBy("email").agg(
        F.count(F.lit(1)).alias("open_count"), F.bool_or("is_silent").alias("any_silent"), F.max("hours_silent").alias("longest")
    )
    qualifying = per_customer.filter(F.col("any_silent") | (F.col("open_count") >= min_open))
    ltv = CU.account_by_email(accounts.filter(F.col("ltv_usd").isNotNull()), prefer="ltv_usd").select(
        "email", F.col("ltv_usd").alias("ltv")
    )
    return (
        t.join(qualifying, "email")
        .join(ltv, "email", "left")
        .withColumn("user_multi_open", F.col("open_count") >= min_open)
        .select("email", "ticket_id", "num", "level", "hours_silent", "is_silent", "open_count", "user_multi_open",
                "ltv", "longest")
    )


def apply_cooldown(silent: DataFrame, cooldown: DataFrame, as_of: str, cooldown_hours: int = 2) -> DataFrame:
    """Drop customers whose last sent alert is fewer than ``cooldown_hours`` whole hours before ``as_of``."""
    if cooldown_hours <= 0:
        return silent
    now = C.ts_lit(as_of)
    cooling = cooldown.filter(C.whole_hours("last_alert", now) < cooldown_hours).select(
        C.norm_email("email").alias("email")
    )
    return silent.join(cooling, "email", "left_anti")


def next_cooldown_state(cooldown: DataFrame, alerted: DataFrame, as_of: str, cooldown_hours: int = 2) -> DataFrame:
    """New cooldown state: alerted customers stamped ``as_of``; entries older than the cooldown pruned."""
    now = C.ts_lit(as_of)
    stamped = alerted.select("email").distinct().withColumn("last_alert", now)
    kept = cooldown.select(C.norm_email("email").alias("email"), "last_alert").join(stamped, "email", "left_anti")
    kept = kept.filter(C.whole_hours("last_alert", now) < cooldown_hours)
    return kept.unionByName(stamped)


def customer_ticket_lists(silent: DataFrame, cap: int = 12, min_open: int = 3) -> DataFrame:
    """Per customer, the 'silent' and 'other' ticket sections capped at ``cap`` rows with an overflow count.

    The rank filter sits right on its window, which Spark plans as a per-partition
    group limit before the shuffle, so a customer with thousands of tickets still
    moves only ``cap`` rows per section.
    """
    rows = silent.withColumn("section", F.when(F.col("is_silent"), F.lit("silent")).otherwise(F.lit("other"))).filter(
        (F.col("section") == "silent") | (F.col("open_count") >= min_open)
    )
    order = F.when(F.col("section") == "silent", F.col("hours_silent")).otherwise(F.lit(0))
    w = Window.partitionBy("email", "section").orderBy(order.desc(), F.col("num").asc_nulls_last(), "ticket_id")
    sizes = rows.groupBy("email", "section").agg(F.count(F.lit(1)).alias("n"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= cap)
    return ranked.join(sizes, ["email", "section"]).select(
        "email", "section", "ticket_id", "rank",
        F.greatest(F.col("n") - cap, F.lit(0)).cast("long").alias("overflow"),
        F.col("longest").cast("long").alias("longest"),
    )


def attach_threads(alerts: DataFrame, threads: DataFrame, day_col: str = "day",
                   order_cols: list[str] | None = None, key_col: str = "ticket_id") -> DataFrame:
    """Thread per ``(day, channel)``: the stored one, else the group's first alert opens it.

    ``order_cols`` sort alerts inside a group, ascending with NULLs last
    (default: ``tagged_at`` then the key). The first alert is a grouped ``min``
    of a struct, so no group is ever sorted as a whole.
    """
    order_cols = order_cols or ["tagged_at", key_col]
    key = F.struct(
        *[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"_o{i}") for i, c in enumerate(order_cols)],
        F.col(key_col).alias("_k"),
    )
    firsts = alerts.groupBy(day_col, "channel").agg(F.min(key).getField("_k").alias("first_key"))
    stored = threads.groupBy(F.col("day").alias(day_col), "channel").agg(F.min_by("thread_key", "created_at").alias("stored_key"))
    return (
        alerts.join(firsts, [day_col, "channel"])
        .join(stored, [day_col, "channel"], "left")
        .withColumn("thread_key", F.coalesce("stored_key", "first_key"))
        .withColumn("opens_thread", F.col("stored_key").isNull() & (F.col(key_col) == F.col("first_key")))
        .drop("stored_key", "first_key")
    )


def daily_threads(events: DataFrame, tag: str = "prod-sos", tz: str = "Asia/Kolkata") -> DataFrame:
    """One thread per local day of tag events: alert count and the event that opens the thread."""
    rows = L.distinct_events(events.filter((F.col("action") == "tag_added") & (C.json_string("new_value") == tag)))
    return (
        rows.withColumn("day", C.local_date("created_at", tz))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.min(F.struct("created_at", "event_id")).getField("event_id").alias("first_event_id"),
        )
    )


def resolve_mentions(emails: DataFrame, agents: DataFrame, col: str = "actor_email", placeholder: str = "someone") -> DataFrame:
    """Chat mention for each address: the agent's chat id, else first name, else the address, else a placeholder."""
    d = agent_directory(agents)
    e = emails.select(col).distinct()
    j = e.join(d, C.norm_email(F.col(col)) == F.col("agent_email"), "left")
    mention = F.coalesce(
        F.when(~C.is_blank("chat_user_id"), F.concat(F.lit("<@"), F.col("chat_user_id"), F.lit(">"))),
        F.col("first_name"),
        F.col(col),
        F.lit(placeholder),
    )
    return j.select(col, mention.alias("mention"))


def has_team() -> Column:
    return ~C.is_blank("team_id")


def has_link() -> Column:
    link = F.lower(C.utrim("chat_link"))
    return ~C.is_blank("chat_link") & ~F.coalesce(link.isin("none", "null", "-"), F.lit(False))


def escalation_step_times(versions: DataFrame, events: DataFrame, messages: DataFrame, agents: DataFrame, as_of: str, sla_min: int = 60) -> DataFrame:
    """Per escalation, the minutes until the ticket had a team, a chat link and the escalator's reply, and whether all came in time.

    Team and link count from the moment a version shows them, or at once if the version current at the escalation did.
    Versions and messages are cut to escalated tickets by the joins.
    """
    now = C.ts_lit(as_of)
    esc = (
        events.filter((F.col("action") == "escalated") & (F.col("created_at") <= now))
        .dropDuplicates(["event_id"])
        .select("event_id", "ticket_id", F.lower("actor_email").alias("escalator_email"), F.col("created_at").alias("escalated_at"))
    )
    people = agent_directory(agents).select("agent_email", "agent_name")
    esc = esc.join(people, C.norm_email("escalator_email") == F.col("agent_email"), "left").drop("agent_email")
    seen = versions.filter(F.col("source_timestamp") <= now).select("ticket_id", F.col("source_timestamp").alias("at"), has_team().alias("team"), has_link().alias("link"))
    before = F.col("at") <= F.col("escalated_at")

    def first_moment(step: str) -> Column:
        current = F.max_by(F.when(before, F.col(step)), F.when(before, F.struct("at", step)))
        return F.when(current, F.first("escalated_at")).otherwise(F.min(F.when(~before & F.col(step), F.col("at")))).alias(f"{step}_at")

    steps = esc.join(seen, "ticket_id").groupBy("event_id").agg(first_moment("team"), first_moment("link"))
    answers = messages.filter((F.col("type") == "message") & (F.col("direction") == "out") & (F.col("ts") <= now)).select("ticket_id", "ts", "author")
    replies = (
        esc.join(answers, "ticket_id")
        .filter((F.col("author") == F.col("agent_name")) & (F.col("ts") >= F.col("escalated_at")))
        .groupBy("event_id")
        .agg(F.min("ts").alias("reply_at"))
    )
    minutes = {s: C.exact_minutes("escalated_at", f"{s}_at") for s in ("team", "link", "reply")}
    done = F.coalesce(F.greatest(*minutes.values()) <= sla_min, F.lit(False))
    for m in minutes.values():
        done = done & m.isNotNull()
    over = F.col("escalated_at") + F.make_interval(mins=F.lit(sla_min)) <= now
    return esc.join(steps, "event_id", "left").join(replies, "event_id", "left").select(
        "event_id", "ticket_id", "escalator_email", "escalated_at",
        *[m.alias(f"{s}_min") for s, m in minutes.items()],
        F.when(done, True).when(over, False).alias("in_time"),
    )
