"""Chat message text for alerts, digests, statements and briefings.

Only this module produces display text. Digests are folded with an ordered
``collect_list`` per message page: rows are ranked first, cut into pages of
``PAGE_LINES`` lines, and each page is one message, so no message (and no
aggregation buffer) grows with the size of a backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.functions.ranking import group_row_number

SUBJECT_CHARS = 90
PAGE_LINES = 40
NOT_AVAILABLE = "Not available"
# Display symbols of the currencies that statements show; others print their code.
CURRENCY_SYMBOLS = {"USD": "$", "INR": "₹", "EUR": "€"}


def cut(c, width: int = SUBJECT_CHARS):
    """Text cut to ``width`` characters with '...' appended when it was longer."""
    c = C.col(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def pad(c, width):
    """Right-pad to ``width`` without ever cutting a longer value (``rpad`` alone would)."""
    c = F.coalesce(C.col(c).cast("string"), F.lit(""))
    return F.rpad(c, F.greatest(F.length(c), width.cast("int") if not isinstance(width, int) else F.lit(width)), " ")


def plural(n, word: str):
    return F.concat(C.col(n).cast("string"), F.lit(" " + word), F.when(C.col(n) == 1, F.lit("")).otherwise(F.lit("s")))


def fold_lines(rows: DataFrame, group: list[str], order: list[str], line: str = "line", page_lines: int = PAGE_LINES) -> DataFrame:
    """Fold ranked lines into one text per ``group`` and page, in ``order``.

    ``order`` must include a rank column numbered 1.. within the group (named first).
    """
    rank = order[0]
    paged = rows.withColumn("page", F.floor((F.col(rank) - 1) / page_lines).cast("int"))
    folded = paged.groupBy(*group, "page").agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(line).alias("_line")))).alias("_l")
    )
    return folded.withColumn("text", F.array_join(F.transform("_l", lambda s: s["_line"]), "\n")).drop("_l")


def sos_alert_text(alerts: DataFrame) -> DataFrame:
    """One message per urgent ticket: number, subject, level, status, visitors and time since tagging."""
    visitors = F.when(F.coalesce(F.col("weekly_visitors"), F.lit(0)) > 0,
                      F.concat(F.lit(" | visitors/week: "), F.col("weekly_visitors").cast("string")))
    text = F.concat(
        F.lit(":rotating_light: SOS #"), F.col("num").cast("string"), F.lit(" "), F.coalesce(cut("subject"), F.lit("")),
        F.lit(" | level: "), F.coalesce(F.col("level"), F.lit("-")), F.lit(" | status: "), F.col("status"),
        F.coalesce(visitors, F.lit("")),
        F.lit(" | tagged "), F.col("mins_since_tagged").cast("string"), F.lit(" min ago"),
    )
    return alerts.withColumn("text", text)


def hygiene_alert_text(rows: DataFrame) -> DataFrame:
    """One message per escalation missing steps, mentioning the escalator."""
    text = F.concat(
        F.col("mention"), F.lit(" ticket #"), F.col("num").cast("string"), F.lit(" escalated at "),
        F.date_format("escalated_at", "yyyy-MM-dd HH:mm"), F.lit(" UTC is missing: "), F.col("missing"),
    )
    return rows.withColumn("text", text)


def booking_alert_text(rows: DataFrame, tz: str = "Asia/Kolkata") -> DataFrame:
    """Booked or reminder message per booking; the label shows the call's start time."""
    head = F.when(F.col("kind") == "reminder", F.lit(":alarm_clock: Call starting soon")).otherwise(F.lit(":calendar: New booking"))
    text = F.concat_ws(
        "\n",
        head,
        F.concat(F.lit("Starts at: "), F.date_format(C.local_ts("start_time", tz), "yyyy-MM-dd HH:mm"), F.lit(" IST")),
        F.concat(F.lit("Duration: "), F.col("duration_min").cast("string"), F.lit(" min")),
        F.concat(F.lit("Host: "), F.coalesce("host_mention", "host_email", F.lit("someone"))),
        F.concat(F.lit("Invitee: "), F.coalesce("invitee_name", F.lit("-")), F.lit(" <"), F.coalesce("invitee_email", F.lit("-")), F.lit(">")),
        F.when(F.col("job_id").isNotNull(), F.concat(F.lit("Job id: "), F.col("job_id"))),
        F.when(F.col("issue").isNotNull(), F.concat(F.lit("Issue: "), F.col("issue"))),
        F.when(F.col("join_url").isNotNull(), F.concat(F.lit("Link: "), F.col("join_url"))),
    )
    return rows.withColumn("text", text)


def submission_alert_text(rows: DataFrame) -> DataFrame:
    """One message per new vendor form submission."""
    text = F.concat(
        F.lit(":memo: New vendor submission: "), F.coalesce(C.nullif_blank("vendor"), F.lit("-")),
        F.lit(" | submitted "), F.coalesce(F.col("ts_raw"), F.lit("-")),
        F.lit(" | form: "), F.coalesce(C.nullif_blank("form_email"), F.lit("-")),
        F.lit(" | account: "), F.coalesce(C.nullif_blank("account_email"), F.lit("-")),
    )
    return rows.withColumn("text", text)


def change_alert_text(rows: DataFrame) -> DataFrame:
    """One message per new or reopened ticket of a tracked customer."""
    head = F.when(F.col("change") == "new", F.lit(":new: New ticket ")).otherwise(F.lit(":repeat: Reopened ticket "))
    return rows.withColumn("text", F.concat(head, F.col("ticket_id"), F.lit(" for "), F.col("email"),
                                            F.lit(" (status: "), F.coalesce("status", F.lit("unknown")), F.lit(")")))


def review_digest(ranked: DataFrame, channel: str) -> DataFrame:
    """Needs-review list as padded lines, oldest first; an empty list gives one all-clear message."""
    spark = ranked.sparkSession
    widths = ranked.agg(F.max(F.length(F.col("num").cast("string"))).alias("w"))
    lines = ranked.crossJoin(F.broadcast(widths)).withColumn(
        "line",
        F.concat(
            pad(F.concat(F.lit("#"), F.col("num").cast("string")), F.col("w") + 3), F.col("status"), F.lit("  "),
            plural("age_days", "day"), F.lit(" old, "),
            F.when(F.col("idle_days").isNull(), F.lit("no reply yet")).otherwise(F.concat(plural("idle_days", "day"), F.lit(" idle"))),
        ),
    ).withColumn("channel", F.lit(channel))
    folded = fold_lines(lines, ["channel"], ["rank"])
    clear = spark.createDataFrame([(channel, 0, "All clear: nothing needs review.")], "channel string, page int, text string")
    return folded.unionByName(clear.join(folded.select("channel").distinct(), "channel", "left_anti"))


def backlog_digest(report: DataFrame, channel: str, untagged_channel: str, untagged: str = "Team Untagged") -> DataFrame:
    """OPEN digest as the parent and PENDING as its reply per channel; untagged teams get their own channel.

    Widths are each section's longest value plus two. An empty channel gets an
    all-clear, except the untagged channel, which stays silent.
    """
    spark = report.sparkSession
    rows = report.withColumn("channel", F.when(F.col("team") == untagged, F.lit(untagged_channel)).otherwise(F.lit(channel)))
    widths = rows.groupBy("channel", "status").agg(
        F.max(F.length("team")).alias("w_team"), F.max(F.length("assignee")).alias("w_assignee")
    )
    lines = rows.join(widths, ["channel", "status"]).withColumn(
        "line",
        F.concat(
            pad("team", F.col("w_team") + 2), pad("assignee", F.col("w_assignee") + 2),
            F.lit("#"), F.col("num").cast("string"), F.lit("  "), plural("age_days", "day"),
            F.when(F.col("idle_days").isNull(), F.lit("  no reply yet")).otherwise(F.concat(F.lit("  idle "), plural("idle_days", "day"))),
        ),
    )
    # Position in the digest: rows of the earlier teams of the channel and status, plus the rank in
    # the team. Team sizes are one row per team, so no team's rows are renumbered in one task.
    sizes = lines.groupBy("channel", "status", "team_rank").agg(F.count(F.lit(1)).alias("_n"))
    earlier = _w(["channel", "status"], ["team_rank"]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("channel", "status", "team_rank", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    positioned = lines.join(offsets, ["channel", "status", "team_rank"]).withColumn("pos", F.col("_off") + F.col("rank"))
    folded = fold_lines(positioned, ["channel", "status"], ["pos"])
    folded = folded.withColumn("seq", F.when(F.col("status") == "OPEN", F.lit(0)).otherwise(F.lit(1)))
    clear = spark.createDataFrame([(channel, "OPEN", 0, "All clear: no L3 backlog.", 0)],
                                  "channel string, status string, page int, text string, seq int")
    return folded.unionByName(clear.join(folded.select("channel").distinct(), "channel", "left_anti"))


def _w(part: list[str], order: list[str]):
    from pyspark.sql import Window
    return Window.partitionBy(*part).orderBy(*order)


def silence_digest(lists: DataFrame, silent: DataFrame) -> DataFrame:
    """One message per silent customer: heading with the longest silence, then its capped sections."""
    t = lists.join(silent.select("ticket_id", "num", "hours_silent"), "ticket_id")
    line = F.concat(F.lit("  #"), F.col("num").cast("string"), F.lit(" silent "), F.col("hours_silent").cast("string"), F.lit(" h"))
    t = t.withColumn("line", line).withColumn("sec", F.when(F.col("section") == "silent", 0).otherwise(1))
    folded = t.groupBy("email", "longest").agg(
        F.array_sort(F.collect_list(F.struct("sec", "rank", "line"))).alias("_l"),
        F.max(F.when(F.col("section") == "silent", F.col("overflow"))).alias("o_silent"),
        F.max(F.when(F.col("section") == "other", F.col("overflow"))).alias("o_other"),
    )
    return folded.select(
        "email",
        F.concat_ws(
            "\n",
            F.concat(F.lit(":mute: "), F.col("email"), F.lit(" — longest silence "), F.col("longest").cast("string"), F.lit(" h")),
            F.array_join(F.transform("_l", lambda s: s["line"]), "\n"),
            F.when(F.col("o_silent") > 0, F.concat(F.lit("  …and "), F.col("o_silent").cast("string"), F.lit(" more silent"))),
            F.when(F.col("o_other") > 0, F.concat(F.lit("  …and "), F.col("o_other").cast("string"), F.lit(" more open"))),
        ).alias("text"),
    )


def bucket_digest(counts: DataFrame) -> DataFrame:
    """Start-of-day counts as one message: indented bucket lines first, unindented group totals last."""
    width = counts.agg(F.max(F.length("label")).alias("w"))
    lines = counts.crossJoin(F.broadcast(width)).withColumn(
        "line",
        F.when(F.col("kind") == "bucket", F.concat(F.lit("  "), pad("label", F.col("w") + 2), F.col("open_tickets").cast("string")))
        .otherwise(F.concat(pad("label", F.col("w") + 4), F.col("open_tickets").cast("string"))),
    ).withColumn("k", F.when(F.col("kind") == "bucket", 0).otherwise(1))
    return lines.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("k", "label", "line"))), lambda s: s["line"]), "\n"
        ).alias("text")
    ).select(F.concat(F.lit("Start of day — open tickets\n"), F.col("text")).alias("text"))


def money(amount, currency):
    """Whole units with thousands separators and the currency symbol (code when unknown)."""
    sym = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in CURRENCY_SYMBOLS.items() for x in (F.lit(k), F.lit(v))]), F.upper(C.utrim(currency))),
        F.concat(F.coalesce(C.utrim(currency), F.lit("?")), F.lit(" ")),
    )
    return F.concat(sym, F.format_number(F.bround(C.col(amount), 0), 0))


def vendor_statement_text(payments: DataFrame, totals: DataFrame, period_col: str = "period",
                          page_lines: int = PAGE_LINES) -> DataFrame:
    """Statement per vendor: totals per currency, numbered proof lines, or a no-payments line.

    Proof lines are numbered per vendor by day buckets (no vendor is numbered in
    one task) and folded into pages of ``page_lines``; page 0 carries the header
    and totals, later pages continue the numbered list. Every payment keeps its line.
    """
    keys = ["account_email", "vendor"]
    proofs = group_row_number(
        payments.filter(F.col("payment_id").isNotNull()), keys, [F.col("created_at"), F.col("payment_id")],
        F.to_date("created_at"), "n",
    ).withColumn(
        "line",
        F.concat(F.col("n").cast("string"), F.lit(". "), F.coalesce(money("amount", "currency"), F.lit("amount not given")),
                 F.lit(" — ref "),
                 F.coalesce("reference_id", F.lit("-")), F.lit(" on "), F.date_format("created_at", "yyyy-MM-dd")),
    )
    proof_pages = fold_lines(proofs, keys, ["n"], page_lines=page_lines).withColumnRenamed("text", "proofs")
    total_text = totals.filter(F.col("n_payments") > 0).groupBy(*keys).agg(
        F.array_join(F.array_sort(F.collect_list(money("total", "currency"))), " + ").alias("totals")
    )
    vendors = totals.select(*keys, period_col).distinct()
    with_totals = vendors.join(total_text, keys, "left")
    pages = with_totals.join(proof_pages, keys, "left").withColumn("page", F.coalesce("page", F.lit(0)))
    header = F.concat(F.lit("Statement for "), F.col("vendor"), F.lit(" — "), F.col(period_col))
    return pages.select(
        *keys, period_col, "page",
        F.when(
            F.col("totals").isNull(),
            F.concat(F.lit("No payments received for "), F.col("vendor"), F.lit(" in "), F.col(period_col), F.lit(".")),
        ).when(
            F.col("page") == 0, F.concat(header, F.lit("\nTotal: "), F.col("totals"), F.lit("\n"), F.coalesce("proofs", F.lit("")))
        ).otherwise(F.concat(header, F.lit(" (continued)\n"), F.col("proofs"))).alias("text"),
    )


def briefing_text(facts: DataFrame, narratives: DataFrame | None = None) -> DataFrame:
    """Customer briefing: computed facts in fixed sections, gaps as 'Not available', then narrative sections.

    Numbers come only from ``facts``; narratives contribute prose keyed by email.
    """
    def fact(label: str, c):
        return F.concat(F.lit(f"• {label}: "), F.coalesce(C.col(c).cast("string"), F.lit(NOT_AVAILABLE)))

    df = facts
    sections = [F.lit("*1. Executive Summary*")]
    if narratives is not None:
        df = df.join(narratives, "email", "left")
        sections.append(F.coalesce(F.nullif(F.col("summary"), F.lit("")), F.lit(NOT_AVAILABLE)))
    sections += [
        F.lit("*2. Customer*"),
        fact("Email", "email"), fact("Region", "region"), fact("Location", "geography"),
        fact("LTV", "ltv_text"), fact("Gateway", "gateway"),
        F.lit("*3. Tickets*"),
        fact("Open", "open_tickets"), fact("Total", "total_tickets"), fact("Reopens", "reopen_events"),
        fact("Median time open", "p50_label"), fact("p75 time open", "p75_label"),
    ]
    if narratives is not None:
        for i, (k, title) in enumerate([("timeline", "Timeline"), ("impact", "Impact"), ("root_cause", "Root cause"),
                                        ("next_steps", "Next steps")], start=4):
            sections += [F.lit(f"*{i}. {title}*"), F.coalesce(F.nullif(F.col(k), F.lit("")), F.lit(NOT_AVAILABLE))]
    return df.select("email", F.concat_ws("\n", *sections).alias("text"))
