"""Scheduled calls: current booking per uri, due bookings, details, invitee answers and alert state.

A booking appears again under the same ``uri`` when it is rescheduled or
cancelled; the current row is the newest ``created_at``, then the latest start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions import columns as C

BOOKING_COLUMNS = ["start_time", "end_time", "event_type", "status", "location", "event_memberships", "invitees"]


def current_bookings(bookings: DataFrame) -> DataFrame:
    """One row per ``uri``: the newest ``created_at``, then the latest ``start_time`` (a grouped max)."""
    best = F.max(F.struct("created_at", *BOOKING_COLUMNS)).alias("b")
    return bookings.groupBy("uri").agg(best).select(
        "uri", F.col("b.created_at").alias("created_at"), *[F.col("b." + c).alias(c) for c in BOOKING_COLUMNS]
    )


def due_bookings(current: DataFrame, event_type: str, as_of: str, lead_min: int = 60) -> DataFrame:
    """Active bookings of a type starting after ``as_of``; with ``lead_min > 0`` only those due within it."""
    now = C.ts_lit(as_of)
    mins = F.floor(C.exact_minutes(now, "start_time")).cast("long")
    out = current.filter(
        (F.col("status") == "active") & (F.col("event_type") == event_type) & (F.col("start_time") > now)
    ).withColumn("mins_to_start", mins)
    if lead_min > 0:
        out = out.filter((F.col("mins_to_start") >= 0) & (F.col("mins_to_start") <= lead_min))
    return out


def first_answer(qas, keywords: list[str]):
    """First trimmed, non-blank answer whose lower-cased question contains one of the keywords."""
    def matches(qa):
        q = F.lower(F.coalesce(qa["question"], F.lit("")))
        cond = F.lit(False)
        for k in keywords:
            cond = cond | q.contains(k)
        return cond & ~C.is_blank(qa["answer"])

    hit = F.filter(F.coalesce(qas, F.array().cast("array<struct<question:string,answer:string>>")), matches)
    return C.utrim(F.try_element_at(hit, F.lit(1))["answer"])


def booking_details(current: DataFrame, internal_domain: str = "team.example.com") -> DataFrame:
    """First host, first invitee, join link, rounded duration and whether the invitee is internal."""
    host = F.try_element_at("event_memberships", F.lit(1))
    inv = F.try_element_at("invitees", F.lit(1))
    dur = F.round(C.exact_minutes("start_time", "end_time")).cast("long")
    return current.select(
        "uri",
        host["user_email"].alias("host_email"),
        host["user_name"].alias("host_name"),
        inv["email"].alias("invitee_email"),
        inv["name"].alias("invitee_name"),
        F.col("location.join_url").alias("join_url"),
        dur.alias("duration_min"),
        F.coalesce(F.lower(inv["email"]).endswith("@" + internal_domain.lower()), F.lit(False)).alias("internal"),
        first_answer(inv["questions_and_answers"], ["job"]).alias("job_id"),
        first_answer(inv["questions_and_answers"], ["issue", "describe"]).alias("issue"),
        "start_time",
        "event_type",
        "status",
    )


def extract_answers(current: DataFrame) -> DataFrame:
    """Job id and issue text from the first invitee's answers."""
    qas = F.try_element_at("invitees", F.lit(1))["questions_and_answers"]
    return current.select(
        "uri", first_answer(qas, ["job"]).alias("job_id"), first_answer(qas, ["issue", "describe"]).alias("issue")
    )


def booking_candidates(current: DataFrame, event_type: str, as_of: str, lead_min: int = 60,
                       internal_domain: str = "team.example.com") -> DataFrame:
    """Alert candidates: a 'booked' row per upcoming booking and a 'reminder' row when it is due."""
    upcoming = due_bookings(current, event_type, as_of, 0)
    details = booking_details(upcoming, internal_domain).join(upcoming.select("uri", "mins_to_start"), "uri")
    kinds = F.array(
        F.lit("booked"),
        F.when((F.col("mins_to_start") >= 0) & (F.col("mins_to_start") <= lead_min), F.lit("reminder")),
    )
    return details.withColumn("kind", F.explode(F.filter(kinds, lambda k: k.isNotNull())))


def booking_alerts(current: DataFrame, delivered: DataFrame, event_type: str, as_of: str, lead_min: int = 60,
                   internal_domain: str = "team.example.com") -> DataFrame:
    """Candidates not yet delivered (by ``uri``, ``start_time``, ``kind``); internal rows are marked, not sent."""
    cand = booking_candidates(current, event_type, as_of, lead_min, internal_domain)
    d = delivered.select("uri", "start_time", "kind")
    return cand.join(d, ["uri", "start_time", "kind"], "left_anti").select(
        "uri", "kind", "start_time", "duration_min", "host_email", "invitee_email", "invitee_name", "job_id", "issue",
        "join_url", "internal",
    )


def next_delivered_state(delivered: DataFrame, sent: DataFrame, as_of: str, first_run: bool,
                         candidates: DataFrame | None = None, keep_hours: int = 6) -> DataFrame:
    """Delivered-state update: seeded from every candidate on the first run, else extended by what was sent.

    Entries are dropped ``keep_hours`` after their booking starts, which bounds the state.
    """
    now = C.ts_lit(as_of)
    added = (candidates if first_run else sent).select("uri", "start_time", "kind")
    state = delivered.select("uri", "start_time", "kind").unionByName(added).distinct()
    return state.filter(F.col("start_time") + F.make_interval(hours=F.lit(keep_hours)) > now)
