"""Weekly support KPIs by LTV cohort and support tier, and the dense trend report built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.functions.percentiles import exact_percentiles
from deskflow.operators import customers as CU
from deskflow.operators import lifecycle as L
from deskflow.operators import text as TX
from deskflow.sources.tables import shared_dir

# LTV cohort lower bounds (inclusive), highest first.
COHORT_BOUNDS = [("A", 10000), ("B", 5000), ("C", 1000), ("D", 300)]
COHORTS = ["ALL", "A", "B", "C", "D"]
TIERS = ["TOTAL", "L1", "L2", "Expo"]
METRICS = ["incoming", "closed", "frt_p75", "ow_p75", "hufrt_p75", "csat_pos_hu", "csat_n_hu", "reopen_n", "reopen_rate"]
HEADLINE = ["incoming", "frt_p75", "csat_pos_hu", "reopen_rate"]
MINUTE_METRICS = ["frt_p75", "ow_p75", "hufrt_p75"]
RATE_METRICS = ["csat_pos_hu", "reopen_rate"]
# Which way is better for each metric: 'high', 'low' or 'neutral'.
DIRECTIONS = {
    "incoming": "neutral", "csat_n_hu": "neutral",
    "closed": "high", "csat_pos_hu": "high",
    "frt_p75": "low", "ow_p75": "low", "hufrt_p75": "low", "reopen_n": "low", "reopen_rate": "low",
}
WEEKS = 8


def assign_segments(current: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per current ticket: the customer's LTV cohort and the ticket's support tier (others excluded)."""
    acc = CU.account_by_email(accounts.filter(F.col("ltv_usd").isNotNull()), prefer="ltv_usd").select(
        "email", F.col("ltv_usd").alias("ltv")
    )
    cohort = F.lit(None).cast("string")
    for name, bound in reversed(COHORT_BOUNDS):
        cohort = F.when(F.col("ltv") >= bound, F.lit(name)).otherwise(cohort)
    level = C.upper_trim("level")
    tier = (
        F.when(level == "L1", F.lit("L1"))
        .when((level == "L2") & F.coalesce(F.col("is_mobile"), F.lit(False)), F.lit("Expo"))
        .when(level == "L2", F.lit("L2"))
    )
    t = current.select("ticket_id", C.norm_email("email").alias("email"), "level", "is_mobile", "created_at")
    return (
        t.join(acc, "email")
        .select("ticket_id", "email", "ltv", cohort.alias("cohort"), tier.alias("tier"), "created_at")
        .filter(F.col("cohort").isNotNull() & F.col("tier").isNotNull())
    )


def week_start(c, tz: str):
    """Local Monday (as a date) of the week holding the instant."""
    return F.to_date(F.date_trunc("week", C.local_ts(c, tz)))


def last_full_week(as_of: str, tz: str):
    """Monday of the newest complete local week before ``as_of``."""
    return F.date_sub(week_start(C.ts_lit(as_of), tz), 7)


def _dated_rows(seg: DataFrame, events: DataFrame, since, tz: str) -> DataFrame:
    """What counts in a week, one row each: created tickets, tickets closed, reopen events and ratings.

    ``since`` (a timestamp Column) bounds the tickets and events from below, so that the scans skip older history.
    """
    value = C.json_string("new_value")
    recent = events.filter((F.col("created_at") >= since) & F.col("action").isin("status_changed", "csat_rated"))
    status = F.col("action") == "status_changed"
    kinds = F.array(
        F.when(status & (value == "CLOSED"), F.lit("closed")),
        F.when(status & (F.col("old_value") == '"CLOSED"') & value.isNotNull() & (value != "CLOSED"), F.lit("reopen")),
        F.when(F.col("action") == "csat_rated", F.lit("csat")),
    )
    happened = L.distinct_events(recent).select(
        "ticket_id", week_start("created_at", tz).alias("wk"), (value == "good").alias("good"), F.explode(F.array_compact(kinds)).alias("kind")
    )
    closed = happened.filter(F.col("kind") == "closed").dropDuplicates(["ticket_id", "wk"])
    created = seg.filter(F.col("created_at") >= since).withColumn("wk", week_start("created_at", tz)).withColumn("kind", F.lit("created"))
    rest = happened.filter(F.col("kind") != "closed").unionByName(closed).join(seg, "ticket_id")
    return created.unionByName(rest, allowMissingColumns=True)


def _reply_times(asked: DataFrame, events: DataFrame, messages: DataFrame) -> DataFrame:
    """Per asked ticket with chat messages: first human and automated message, first escalation, first human message after it."""
    # Only minimums are taken, so redelivered copies need no de-duplication.
    escalated = events.filter(F.col("action") == "escalated").join(asked, "ticket_id", "left_semi")
    escalated = escalated.groupBy("ticket_id").agg(F.min("created_at").alias("esc_at"))
    chat = messages.filter(F.col("type") == "message").select("ticket_id", "ts", TX.message_kind().alias("who"))
    human = F.when(F.col("who") == "human", F.col("ts"))
    return (
        chat.join(asked, "ticket_id", "left_semi")
        .join(escalated, "ticket_id", "left")
        .groupBy("ticket_id")
        .agg(
            F.min(human).alias("first_human"),
            F.min(F.when(F.col("who") == "automated", F.col("ts"))).alias("first_auto"),
            F.min("esc_at").alias("esc_at"),
            F.min(F.when(F.col("ts") >= F.col("esc_at"), human)).alias("hu_after"),
        )
    )


def weekly_kpis(current: DataFrame, events: DataFrame, messages: DataFrame, accounts: DataFrame,
                as_of: str, tz: str, weeks: int = WEEKS, approx: bool = False) -> DataFrame:
    """Nine KPIs per (cohort + ALL, tier + TOTAL, week) for the last ``weeks`` complete local weeks.

    Messages are read once, for the tickets of these weeks only. Every roll-up comes from ticket-level values, counted
    per group in one grouping-sets pass; percentiles are exact and no task holds a whole group. ``approx`` takes
    ``percentile_approx`` (rank error well under 1%) instead.
    """
    shared_dir(current.sparkSession)
    last = last_full_week(as_of, tz)
    first = F.date_sub(last, 7 * (weeks - 1))
    # A day before the first reported local Monday covers every time zone offset.
    since = F.to_utc_timestamp(first.cast("timestamp"), tz) - F.expr("INTERVAL 1 DAY")
    seg = assign_segments(current, accounts).select("ticket_id", "cohort", "tier", "created_at")
    rows = _dated_rows(seg, events, since, tz).filter((F.col("wk") >= first) & (F.col("wk") <= last)).checkpoint()
    asked = rows.filter(F.col("kind").isin("created", "csat")).select("ticket_id").distinct()

    def fact(metric, value):
        return F.struct(F.lit(metric).alias("metric"), value.cast("double").alias("value"))

    times = [fact("frt_p75", C.exact_minutes("created_at", "first_human")), fact("ow_p75", C.exact_minutes("created_at", "first_auto")),
             fact("hufrt_p75", C.exact_minutes("esc_at", "hu_after"))]
    good = F.coalesce("good", F.lit(False)).cast("int")
    kind = F.col("kind")
    facts = (
        rows.join(_reply_times(asked, events, messages), "ticket_id", "left")
        .filter((kind != "csat") | F.col("first_human").isNotNull())
        .select("cohort", "tier", "wk", F.inline(
            F.when(kind == "created", F.array(*times)).when(kind == "csat", F.array(fact("csat", good)))
            .when(kind == "closed", F.array(fact("closed", F.lit(0)))).otherwise(F.array(fact("reopen", F.lit(0))))
        ))
    )

    def rolled_up(columns, *aggregates):
        sets = [[*g, "wk", *columns] for g in (["cohort", "tier"], ["cohort"], ["tier"], [])]
        rolled = facts.groupingSets(sets, "cohort", "tier", "wk", *columns).agg(
            *aggregates, F.grouping("cohort").alias("_c"), F.grouping("tier").alias("_t")
        )
        return rolled.withColumn("cohort", F.when(F.col("_c") == 1, "ALL").otherwise(F.col("cohort"))).withColumn(
            "tier", F.when(F.col("_t") == 1, "TOTAL").otherwise(F.col("tier"))
        ).drop("_c", "_t")

    group = ["cohort", "tier", "wk"]
    counts = rolled_up(["metric", "value"], F.count("*").alias("n")).checkpoint()
    if approx:
        p75 = rolled_up(["metric"], F.percentile_approx("value", F.lit(0.75), 10000).alias("p75"))
    else:
        p75 = exact_percentiles(counts.filter(F.col("metric").isin(MINUTE_METRICS)), [*group, "metric"], {"p75": 0.75})
    p75 = p75.groupBy(*group).agg(*[F.max(F.when(F.col("metric") == m, F.col("p75"))).alias(m) for m in MINUTE_METRICS])

    def total(metric, n=F.col("n")):
        return F.sum(F.when(F.col("metric") == metric, n).otherwise(0)).cast("long")

    totals = counts.groupBy(*group).agg(
        total("frt_p75").alias("incoming"), total("closed").alias("closed"), total("csat").alias("csat_n_hu"),
        total("csat", F.col("n") * F.col("value")).alias("csat_good"), total("reopen").alias("reopen_n"),
    )
    return totals.join(p75, group, "left").select(
        *group, "incoming", "closed", *MINUTE_METRICS,
        F.when(F.col("csat_n_hu") > 0, 100.0 * F.col("csat_good") / F.col("csat_n_hu")).alias("csat_pos_hu"),
        "csat_n_hu", "reopen_n",
        F.when(F.col("closed") > 0, 100.0 * F.col("reopen_n") / F.col("closed")).alias("reopen_rate"),
    )


def report_grid(spark, as_of: str, tz: str, weeks: int = WEEKS) -> DataFrame:
    """Every (cohort, tier, metric, week) cell of the report: a fixed 5 × 4 × 9 × weeks dimension."""
    rows = [(c, t, m, i) for c in COHORTS for t in TIERS for m in METRICS for i in range(1, weeks + 1)]
    grid = spark.createDataFrame(rows, "cohort string, tier string, metric string, week_index int")
    return grid.withColumn("wk", F.date_sub(last_full_week(as_of, tz), (F.col("week_index") - 1) * 7))


def _display(metric, value):
    text = (
        F.when(metric.isin(MINUTE_METRICS), C.minutes_label(value))
        .when(metric.isin(RATE_METRICS), F.concat(C.fmt_decimal(value, 1), F.lit("%")))
        .otherwise(F.col("value").cast("long").cast("string"))
    )
    return F.when(value.isNull(), F.lit("–")).otherwise(text)


def trend_matrix(kpis: DataFrame, as_of: str, tz: str, weeks: int = WEEKS) -> DataFrame:
    """Dense report: one row per cell, newest week first, with a headline flag and display text.

    Duplicate keys in the input cannot arise here (one row per group and week).
    """
    long = kpis.unpivot(
        ["cohort", "tier", "wk"], [F.col(m).cast("double").alias(m) for m in METRICS], "metric", "value"
    )
    grid = report_grid(kpis.sparkSession, as_of, tz, weeks)
    return (
        grid.join(long, ["cohort", "tier", "metric", "wk"], "left")
        .select(
            "cohort", "tier", "metric", "week_index", "wk", F.col("value").cast("double").alias("value"),
            F.col("metric").isin(HEADLINE).alias("headline"),
        )
        .withColumn("display", _display(F.col("metric"), F.col("value")))
    )


def week_over_week(matrix: DataFrame, directions: dict[str, str] | None = None) -> DataFrame:
    """Relative change of each cell against the week before, marked good, bad or neutral."""
    directions = directions or DIRECTIONS
    dmap = F.create_map(*[x for k, v in directions.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy("cohort", "tier", "metric").orderBy("week_index")
    prev = F.lead("value").over(w)
    change = F.when(prev.isNotNull() & F.col("value").isNotNull() & (prev != 0), F.bround((F.col("value") - prev) / prev, 3))
    out = matrix.withColumn("change", change).filter(F.col("week_index") < F.lit(WEEKS))
    direction = F.element_at(dmap, F.col("metric"))
    mark = (
        F.when(F.col("change").isNull(), F.lit(None))
        .when((direction == "neutral") | (F.bround(F.col("change") * 100, 0) == 0), F.lit("neutral"))
        .when(((direction == "high") & (F.col("change") > 0)) | ((direction == "low") & (F.col("change") < 0)), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    return out.select("cohort", "tier", "metric", "week_index", "change", mark.alias("mark"))


def report_sheet(matrix: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """The report as a sheet: one row per (cohort, tier, metric), one display column per week, newest first."""
    return (
        matrix.groupBy("cohort", "tier", "metric", "headline")
        .pivot("week_index", list(range(1, weeks + 1)))
        .agg(F.first("display"))
        .select("cohort", "tier", "metric", "headline", *[F.col(str(i)).alias(f"w{i}") for i in range(1, weeks + 1)])
    )
