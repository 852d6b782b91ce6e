"""Ticket lifecycle: current versions, status history, active open time and reopens.

The ticket service delivers full snapshots of a ticket every time it changes,
so the current ticket is the newest snapshot. Status history is rebuilt from
the status-change events plus one synthetic OPEN row at creation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.functions.percentiles import exact_percentiles
from deskflow.sources.tables import shared_dir

VERSION_COLUMNS = [
    "ticket_id", "num", "email", "subject", "status", "level", "tags", "team_id", "chat_link",
    "assigned_agent_id", "live_production", "weekly_visitors", "is_mobile", "created_at", "source_timestamp",
]


def version_tie_break():
    """Orders distinct versions that share a ``source_timestamp``, by all columns but the long subject."""
    return F.xxhash64(*[c for c in VERSION_COLUMNS if c not in ("ticket_id", "source_timestamp", "subject")])


def latest_tickets(versions: DataFrame, as_of_col=None, columns: list[str] | None = None) -> DataFrame:
    """Newest version of each ticket (greatest ``source_timestamp``).

    A ``row_number() = 1`` per ticket, which Spark runs as a top-1 per ticket on
    the map side before the shuffle and again after it, and through which the
    optimizer prunes columns: callers that use a few columns read only those.
    Distinct versions tied on the newest ``source_timestamp`` are equally
    current. The short columns decide between them, so that every branch of a plan
    and every run picks the same one; the long subject only decides where it is read. ``as_of_col`` optionally limits the
    versions to those at or before an instant (a Column); ``columns`` narrows the
    output (``ticket_id`` and ``source_timestamp`` are always kept).
    """
    keep = [c for c in VERSION_COLUMNS if columns is None or c in columns or c in ("ticket_id", "source_timestamp")]
    if as_of_col is not None:
        versions = versions.filter(F.col("source_timestamp") <= as_of_col)
    order = [F.col("source_timestamp").desc(), version_tie_break(), *(["subject"] if "subject" in keep else [])]
    w = Window.partitionBy("ticket_id").orderBy(*order)
    return (
        versions.filter(F.col("ticket_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*keep)
    )


def ticket_history(versions: DataFrame) -> DataFrame:
    """Periods in which a ticket's status, level, team and assignee stayed the same; the open one has no ``valid_to``.

    Status and level are upper-cased, and blanks and dashes are NULL. Of versions that share a
    ``source_timestamp``, the one that ``latest_tickets`` would pick counts. All windows share one sort per ticket.
    """
    def value(name, case=lambda c: c):
        t = C.utrim(name)
        return F.when(~t.isin("", "-"), case(t)).alias(name)

    rows = versions.filter(F.col("ticket_id").isNotNull()).select(
        "ticket_id", F.col("source_timestamp").alias("valid_from"), value("status", F.upper), value("level", F.upper),
        value("team_id"), value("assigned_agent_id"), version_tie_break().alias("_tie"),
    )
    w = Window.partitionBy("ticket_id").orderBy("valid_from", "_tie")
    values = F.struct("status", "level", "team_id", "assigned_agent_id")
    return (
        rows.withColumn("_before", F.lag("valid_from").over(w))
        .filter(~F.col("valid_from").eqNullSafe(F.col("_before")))
        .withColumn("_old", F.lag(values).over(w))
        .filter(~F.col("_old").eqNullSafe(values))
        .withColumn("valid_to", F.lead("valid_from").over(w))
        .select("ticket_id", "valid_from", "valid_to", "status", "level", "team_id", "assigned_agent_id")
    )


def sync_actions(items: DataFrame, versions: DataFrame) -> DataFrame:
    """Adds ``action`` to fetched tickets: insert if unknown, update if newer than every stored version, else none."""
    stored = versions.groupBy("ticket_id").agg(F.max("source_timestamp").alias("_stored"))
    action = F.when(F.col("_stored").isNull(), F.lit("insert")).when(F.col("updated_at") > F.col("_stored"), F.lit("update"))
    return items.join(stored, "ticket_id", "left").withColumn("action", F.coalesce(action, F.lit("none"))).drop("_stored")


def merge_tickets(current: DataFrame, synced: DataFrame) -> DataFrame:
    """Current tickets with the number, status and time of inserted and updated ones taken over."""
    new = synced.filter(F.col("action") != "none").select(
        "ticket_id", F.col("num").alias("_num"), F.col("status").alias("_status"), F.col("updated_at").alias("_at")
    )
    taken = {"num": F.coalesce("_num", "num"), "status": F.coalesce("_status", "status"), "source_timestamp": F.coalesce("_at", "source_timestamp")}
    return current.join(new, "ticket_id", "full").select(*[taken.get(c, F.col(c)).alias(c) for c in current.columns])


def normalize_tickets(current: DataFrame) -> DataFrame:
    """Adds ``status_norm`` (closed / open / unknown / other), ``is_open`` and ``email_norm``."""
    return current.withColumn("status_norm", C.status_norm("status")).withColumn(
        "is_open", F.col("status_norm") != "closed"
    ).withColumn("email_norm", C.norm_email("email"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``; redelivered events are identical copies."""
    return events.dropDuplicates(["event_id"])


def status_timeline(current: DataFrame, events: DataFrame) -> DataFrame:
    """Creation row plus status-change rows per ticket, numbered by time.

    Ties on time put the creation row first, then order by ``event_id``. Rows are
    sorted once per ticket (one shuffle of the events on ``ticket_id``); copies
    of a redelivered event are adjacent in that order and dropped with ``lag``,
    and events of tickets without a current version are dropped with a
    per-ticket flag, so neither needs a shuffle or join of its own.
    """
    created = current.select(
        "ticket_id",
        F.lit("created").alias("source"),
        F.lit(None).cast("long").alias("event_id"),
        F.col("created_at").alias("ts"),
        F.lit("OPEN").alias("status"),
        F.lit(0).alias("_o"),
    )
    changes = events.filter(F.col("action") == "status_changed").select(
        "ticket_id",
        F.lit("event").alias("source"),
        "event_id",
        F.col("created_at").alias("ts"),
        F.upper(C.json_string("new_value")).alias("status"),
        F.lit(1).alias("_o"),
    )
    w = Window.partitionBy("ticket_id").orderBy("ts", "_o", "event_id")
    whole = Window.partitionBy("ticket_id")
    return (
        created.unionByName(changes)
        .withColumn("_prev", F.lag("event_id").over(w))
        .withColumn("_current", F.max(F.col("_o") == 0).over(whole))
        .filter(
            F.col("_current")
            & (F.col("event_id").isNull() | F.col("_prev").isNull() | (F.col("event_id") != F.col("_prev")))
        )
        .withColumn("seq", F.row_number().over(w))
        .select("ticket_id", "seq", "source", "event_id", "ts", "status")
    )


def status_spans(timeline: DataFrame) -> DataFrame:
    """Each timeline row with the start of the next row as its end, and whole seconds between."""
    w = Window.partitionBy("ticket_id").orderBy("seq")
    return (
        timeline.withColumn("end_ts", F.lead("ts").over(w))
        .withColumn("secs", C.whole_seconds("ts", "end_ts"))
        .select("ticket_id", "seq", "status", "ts", "end_ts", "secs")
    )


def active_time(spans: DataFrame) -> DataFrame:
    """Per ticket: seconds in finished OPEN spans and the status of the last row."""
    return spans.groupBy("ticket_id").agg(
        F.sum(F.when((F.col("status") == "OPEN") & F.col("end_ts").isNotNull(), F.col("secs")).otherwise(F.lit(0)))
        .cast("long")
        .alias("open_secs"),
        F.max_by(F.col("status"), F.col("seq")).alias("final_status"),
    )


def ticket_customers(current: DataFrame) -> DataFrame:
    """``(ticket_id, email)`` with the normalized customer email; tickets without one are left out."""
    return current.select("ticket_id", C.norm_email("email").alias("email")).filter(F.col("email").isNotNull())


def reopen_events(events: DataFrame) -> DataFrame:
    """Status changes from exactly ``"CLOSED"`` to a JSON string other than CLOSED (case-sensitive)."""
    new = C.json_string("new_value")
    return distinct_events(events.filter(F.col("action") == "status_changed")).filter(
        (F.col("old_value") == '"CLOSED"') & new.isNotNull() & (new != "CLOSED")
    )


def reopen_counts(current: DataFrame, events: DataFrame) -> DataFrame:
    """Per customer with at least one ticket: number of reopen events (0 when none)."""
    return (
        ticket_lifecycle(current, events)
        .filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.sum("reopen_events").cast("long").alias("reopen_events"))
    )


def active_time_per_ticket(current: DataFrame, events: DataFrame) -> DataFrame:
    """``ticket_id, open_secs, final_status`` for every current ticket, in one pass."""
    return ticket_lifecycle(current, events).select("ticket_id", "open_secs", "final_status")


def resolution_percentiles(current: DataFrame, events: DataFrame) -> DataFrame:
    """Per customer with a finally closed ticket: p50 and p75 of active open seconds, and labels."""
    return customer_resolution_stats(current, events).filter(F.col("closed_tickets") > 0).drop("tickets", "reopen_events")


def ticket_lifecycle(current: DataFrame, events: DataFrame) -> DataFrame:
    """Per current ticket, in one pass: customer, open seconds, final status and reopen events.

    Creation rows (which carry the customer) and status-change events are put
    together and sorted once per ticket, so the events are shuffled once, on
    ``ticket_id``. Redelivered copies of an event share its time and id and so
    sit next to each other in that order; ``lag`` drops them without a second
    shuffle on ``event_id``. Events of tickets without a current version have no
    creation row and are dropped after the per-ticket aggregation.
    Output: ``ticket_id, email, open_secs, final_status, reopen_events``.
    """
    created = current.select(
        "ticket_id",
        C.norm_email("email").alias("email"),
        F.lit(None).cast("long").alias("event_id"),
        F.col("created_at").alias("ts"),
        F.lit("OPEN").alias("status"),
        F.lit(False).alias("reopen"),
        F.lit(0).alias("_o"),
    )
    new = C.json_string("new_value")
    changes = events.filter(F.col("action") == "status_changed").select(
        "ticket_id",
        F.lit(None).cast("string").alias("email"),
        "event_id",
        F.col("created_at").alias("ts"),
        F.upper(new).alias("status"),
        F.coalesce((F.col("old_value") == '"CLOSED"') & new.isNotNull() & (new != "CLOSED"), F.lit(False)).alias(
            "reopen"
        ),
        F.lit(1).alias("_o"),
    )
    w = Window.partitionBy("ticket_id").orderBy("ts", "_o", "event_id")
    rows = (
        created.unionByName(changes)
        .withColumn("_prev", F.lag("event_id").over(w))
        .filter(F.col("event_id").isNull() | F.col("_prev").isNull() | (F.col("event_id") != F.col("_prev")))
        .withColumn("end_ts", F.lead("ts").over(w))
    )
    open_span = (F.col("status") == "OPEN") & F.col("end_ts").isNotNull()
    return (
        rows.groupBy("ticket_id")
        .agg(
            F.max(F.col("_o") == 0).alias("_current"),
            F.max("email").alias("email"),
            F.sum(F.when(open_span, C.whole_seconds("ts", "end_ts")).otherwise(F.lit(0))).cast("long").alias("open_secs"),
            F.max_by(F.col("status"), F.struct("ts", "_o", "event_id")).alias("final_status"),
            F.count_if("reopen").alias("reopen_events"),
        )
        .filter("_current")
        .drop("_current")
    )


def customer_resolution_stats(current: DataFrame, events: DataFrame) -> DataFrame:
    """Per customer: tickets, closed tickets, p50/p75 active open time with labels, reopen events.

    Tickets are first counted per customer and open time (NULL unless finally closed). These counts are stored, and
    both the totals and the exact percentiles come from them, so no task holds a large customer's tickets.
    """
    shared_dir(current.sparkSession)
    counts = (
        ticket_lifecycle(current, events)
        .filter(F.col("email").isNotNull())
        .groupBy("email", F.when(F.col("final_status") == "CLOSED", F.col("open_secs")).alias("value"))
        .agg(F.count("*").alias("n"), F.sum("reopen_events").alias("reopen_events"))
        .checkpoint()
    )
    totals = counts.groupBy("email").agg(
        F.sum("n").alias("tickets"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("closed_tickets"),
        F.sum("reopen_events").cast("long").alias("reopen_events"),
    )
    percentiles = exact_percentiles(counts, ["email"], {"p50_open_secs": 0.5, "p75_open_secs": 0.75})
    return totals.join(percentiles, "email", "left").select(
        "email", "tickets", "closed_tickets", "p50_open_secs", "p75_open_secs",
        C.duration_label("p50_open_secs").alias("p50_label"), C.duration_label("p75_open_secs").alias("p75_label"), "reopen_events",
    )


def customer_ticket_summary(current: DataFrame) -> DataFrame:
    """Per customer: open and total tickets, open ticket numbers, and the primary ticket's level.

    The primary ticket is the newest open one, else the newest ticket (ties by ticket_id).
    """
    t = normalize_tickets(current).withColumn("email", F.col("email_norm")).filter(F.col("email").isNotNull())
    agg = t.groupBy("email").agg(
        F.count_if("is_open").alias("open_tickets"),
        F.count(F.lit(1)).alias("total_tickets"),
        F.array_sort(F.collect_list(F.when(F.col("is_open"), F.col("num")))).alias("open_nums"),
        F.min(
            F.struct(
                (~F.col("is_open")).alias("closed_first"),
                (F.lit(0) - F.unix_micros("created_at")).alias("neg_created"),
                F.col("ticket_id"),
                F.col("level"),
            )
        ).alias("p"),
    )
    return agg.select(
        "email",
        "open_tickets",
        "total_tickets",
        "open_nums",
        F.col("p.ticket_id").alias("primary_ticket_id"),
        F.col("p.level").alias("primary_level"),
    )


def baseline_and_current(versions: DataFrame, baseline_at, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Normalized ``(email, ticket_id, status_norm)`` as of ``baseline_at`` and as of ``as_of`` (or now)."""

    def snap(df: DataFrame) -> DataFrame:
        return normalize_tickets(df).select(
            F.col("email_norm").alias("email"), "ticket_id", "status_norm"
        ).filter(F.col("email").isNotNull() & F.col("ticket_id").isNotNull())

    base = snap(latest_tickets(versions, baseline_at, columns=["email", "status"]))
    cur = snap(latest_tickets(versions, as_of, columns=["email", "status"]))
    return base, cur


def ticket_changes(baseline: DataFrame, current: DataFrame, tracked: DataFrame | None = None) -> DataFrame:
    """Tickets of tracked customers that are new, or reopened (closed → open), against a baseline.

    ``baseline`` and ``current`` are ``(email, ticket_id, status_norm)``; tracked
    customers default to every email present in the baseline.
    """
    if tracked is None:
        tracked = baseline.select("email").distinct()
    cur = current.join(tracked.select("email"), "email", "left_semi")
    b = baseline.select("email", "ticket_id", F.col("status_norm").alias("baseline_status"))
    return (
        cur.join(b, ["email", "ticket_id"], "left")
        .withColumn(
            "change",
            F.when(F.col("baseline_status").isNull(), F.lit("new")).when(
                (F.col("baseline_status") == "closed") & (F.col("status_norm") == "open"), F.lit("reopened")
            ),
        )
        .filter(F.col("change").isNotNull())
        .select("email", "ticket_id", "change", "baseline_status", F.col("status_norm").alias("status"))
    )


def fold_baseline(baseline: DataFrame, current: DataFrame, tracked: DataFrame | None = None) -> DataFrame:
    """Keyed union of baseline and current rows of tracked customers; the current status wins."""
    if tracked is None:
        tracked = baseline.select("email").distinct()
    cur = current.join(tracked.select("email"), "email", "left_semi").select(
        "email", "ticket_id", F.col("status_norm").alias("cur_status")
    )
    base = baseline.join(tracked.select("email"), "email", "left_semi").select(
        "email", "ticket_id", F.col("status_norm").alias("base_status")
    )
    return cur.join(base, ["email", "ticket_id"], "full_outer").select(
        "email",
        "ticket_id",
        F.coalesce("cur_status", "base_status").alias("status_norm"),
        F.col("cur_status").isNotNull().alias("from_current"),
    )
