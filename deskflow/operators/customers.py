"""Customer facts: signups, LTV, payment gateway, per-customer briefing facts and review picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.operators import lifecycle as L

# LTV mentions in analysis text, tried in this order (case-insensitive):
# 'LTV' then up to 14 non-digit, non-'$' characters and an optional '$' / 'USD';
# 'USD' then a two-decimal amount; '$', a two-decimal amount, then 'USD'.
LTV_PATTERNS = [
    r"(?i)LTV[^0-9$]{0,14}\$?\s*(?:USD\s*)?\$?\s*([0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?)",
    r"(?i)USD\s*\$?\s*([0-9,]*[0-9][0-9,]*\.[0-9]{2})",
    r"(?i)\$\s*([0-9,]*[0-9][0-9,]*\.[0-9]{2})\s*USD",
]

# Payment gateways in priority order, searched as lower-case substrings.
GATEWAYS = ["razorpay", "stripe", "paddle"]
# Region values that imply the first gateway when no text names one.
GATEWAY_REGIONS = ["india", "in"]


def latest_signup(signups: DataFrame, key: str = "email") -> DataFrame:
    """Newest signup per email as stored (``key``), with its country, region and city."""
    best = F.max(F.struct("created_at", "country", "region", "city")).alias("s")
    return signups.filter(F.col(key).isNotNull()).groupBy(key).agg(best).select(
        key, "s.country", "s.region", "s.city", "s.created_at"
    )


def latest_signup_by_customer(signups: DataFrame) -> DataFrame:
    """Newest signup per customer email (trimmed, lower-cased)."""
    return latest_signup(signups.withColumn("email", C.norm_email("email")))


def ltv_from_analyses(analyses: DataFrame) -> DataFrame:
    """Fallback LTV per customer from the newest analysis whose text mentions an amount."""
    amount = F.coalesce(*[F.nullif(F.regexp_extract("payload", p, 1), F.lit("")) for p in LTV_PATTERNS])
    found = analyses.select(
        C.norm_email("email").alias("email"),
        "analysis_id",
        "created_at",
        F.regexp_replace(amount, ",", "").try_cast("decimal(18,2)").alias("ltv"),
    ).filter(F.col("email").isNotNull() & F.col("ltv").isNotNull())
    # Newest first, then smallest analysis_id: the minimum of (-created, id).
    first = F.min(F.struct((F.lit(0) - F.unix_micros("created_at")).alias("k"), "analysis_id", "ltv")).alias("f")
    return found.groupBy("email").agg(first).select("email", "f.ltv", "f.analysis_id")


def infer_gateway(accounts: DataFrame, analyses: DataFrame) -> DataFrame:
    """Gateway per account email: named in profile or analysis text, else inferred from region."""
    acc = accounts.select(
        C.norm_email("email").alias("email"),
        F.lower(F.col("custom_fields.subscription_gateway")).alias("text"),
        F.lower(C.utrim("region")).isin(GATEWAY_REGIONS).alias("gw_region"),
    )
    ana = analyses.select(
        C.norm_email("email").alias("email"), F.lower("payload").alias("text"), F.lit(False).alias("gw_region")
    ).join(acc.select("email").distinct(), "email", "left_semi")
    texts = acc.unionByName(ana).filter(F.col("email").isNotNull())
    flags = texts.groupBy("email").agg(
        *[F.bool_or(F.coalesce(F.col("text").contains(g), F.lit(False))).alias(g) for g in GATEWAYS],
        F.bool_or(F.coalesce(F.col("gw_region"), F.lit(False))).alias("gw_region"),
    )
    named = F.coalesce(*[F.when(F.col(g), F.lit(g)) for g in GATEWAYS])
    return flags.select(
        "email",
        F.coalesce(named, F.when(F.col("gw_region"), F.lit(GATEWAYS[0]))).alias("gateway"),
        F.when(named.isNotNull(), F.lit(False)).when(F.col("gw_region"), F.lit(True)).alias("inferred"),
    )


def account_by_email(accounts: DataFrame, prefer: str = "user_id") -> DataFrame:
    """One account per customer email: the one with the largest ``prefer`` column (ltv_usd or user_id)."""
    cols = ["user_id", "region", "country", "ltv_usd", "genuine", "custom_fields"]
    order = [prefer] + [c for c in ("user_id",) if c != prefer]
    key = F.struct(*[F.col(c) for c in order], *[F.col(c).alias("_" + c) for c in cols])
    return (
        accounts.withColumn("email", C.norm_email("email"))
        .filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.max(key).alias("a"))
        .select("email", *[F.col("a._" + c).alias(c) for c in cols])
    )


def _not_blank(c):
    return F.when(~C.is_blank(c), c)


def customer_facts(current: DataFrame, events: DataFrame, accounts: DataFrame, signups: DataFrame, analyses: DataFrame,
                   emails: DataFrame | None = None) -> DataFrame:
    """One row of briefing facts per customer (account or ticket email).

    ``emails`` (a frame with an ``email`` column, trimmed and lower-cased) limits
    the facts to those customers: every input is cut to them before any
    aggregation, and events to their tickets, so briefing a few customers does
    not aggregate the whole history of everyone else.
    """
    if emails is not None:
        wanted = emails.select("email").filter(F.col("email").isNotNull()).distinct()

        def only(df: DataFrame) -> DataFrame:
            return df.join(wanted.withColumnRenamed("email", "_want"), C.norm_email("email") == F.col("_want"), "left_semi")

        current, accounts, signups, analyses = only(current), only(accounts), only(signups), only(analyses)
        events = events.join(current.select("ticket_id"), "ticket_id", "left_semi")
    people = (
        accounts.select(C.norm_email("email").alias("email"))
        .unionByName(L.ticket_customers(current).select("email"))
        .filter(F.col("email").isNotNull())
        .distinct()
    )
    summary = L.customer_ticket_summary(current).select("email", "open_tickets", "total_tickets")
    # Reopens and resolution labels come from one pass over each ticket's events.
    stats = L.customer_resolution_stats(current, events).select("email", "reopen_events", "p50_label", "p75_label")
    signup = latest_signup_by_customer(signups).select(
        "email", F.col("country").alias("s_country"), F.col("region").alias("s_region"), F.col("city").alias("s_city")
    )
    acc = account_by_email(accounts)
    ltv = ltv_from_analyses(analyses).select("email", F.col("ltv").alias("a_ltv"))
    gw = infer_gateway(accounts, analyses).select("email", F.col("gateway").alias("i_gateway"))
    j = (
        people.join(summary, "email", "left")
        .join(stats, "email", "left")
        .join(signup, "email", "left")
        .join(acc, "email", "left")
        .join(ltv, "email", "left")
        .join(gw, "email", "left")
    )
    region = F.coalesce(_not_blank(F.col("s_country")), _not_blank(F.col("region")), _not_blank(F.col("country")))
    return j.select(
        "email",
        "open_tickets",
        "total_tickets",
        "reopen_events",
        "p50_label",
        "p75_label",
        region.alias("region"),
        F.when(~C.is_blank("s_city"), F.concat_ws(", ", F.col("s_city"), F.coalesce(F.col("s_region"), F.lit(""))))
        .otherwise(region)
        .alias("geography"),
        F.coalesce(
            _not_blank(F.col("custom_fields.user_revenue")),
            F.col("ltv_usd").cast("string"),
            F.col("a_ltv").cast("string"),
        ).alias("ltv_text"),
        F.coalesce(_not_blank(F.col("custom_fields.subscription_gateway")), F.col("i_gateway")).alias("gateway"),
        "user_id",
    )


def customer_profiles(facts: DataFrame, accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Customer facts plus all account ids of the email and their successful incoming USD payments."""
    ids = accounts.select(C.norm_email("email").alias("email"), "user_id").filter(F.col("email").isNotNull())
    paid_per_user = (
        payments.filter(
            (F.col("direction") == "in") & (F.col("status") == "succeeded") & (C.upper_trim("currency") == "USD")
        )
        .groupBy("user_id")
        .agg(F.sum("amount").alias("paid"))
    )
    per_email = (
        ids.join(paid_per_user, "user_id", "left")
        .groupBy("email")
        .agg(
            F.array_sort(F.collect_set("user_id")).alias("user_ids"),
            F.sum("paid").alias("paid"),
        )
    )
    return facts.join(per_email, "email", "left").select(
        "email",
        F.coalesce("user_ids", F.array().cast("array<bigint>")).alias("user_ids"),
        "open_tickets",
        "total_tickets",
        "reopen_events",
        "p50_label",
        "region",
        "ltv_text",
        "gateway",
        F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(28,2)").alias("paid_usd"),
    )


def ticket_details(picked: DataFrame, current: DataFrame, accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Per picked ticket: profile LTV, plan, gateway, signup location and the customer's open-ticket count."""
    acc = account_by_email(accounts).select("email", "custom_fields")
    signup = latest_signup(signups).select(
        F.col("email").alias("stored_email"),
        F.concat(
            F.coalesce("country", F.lit("")), F.lit(" / "), F.coalesce("city", F.lit("")), F.lit(", "),
            F.coalesce("region", F.lit("")),
        ).alias("location"),
    )
    open_counts = (
        current.filter(F.lower(C.utrim("status")) == "open")
        .select(C.norm_email("email").alias("email"))
        .filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("open_count"))
    )
    p = picked.select("ticket_id", F.col("email").alias("stored_email"), C.norm_email("email").alias("email"))
    return (
        p.join(acc, "email", "left")
        .join(signup, "stored_email", "left")
        .join(open_counts, "email", "left")
        .select(
            "ticket_id",
            "email",
            F.col("custom_fields.user_revenue").alias("ltv"),
            F.col("custom_fields.current_subscription").alias("plan"),
            F.col("custom_fields.subscription_gateway").alias("gateway"),
            "location",
            F.coalesce("open_count", F.lit(0)).cast("long").alias("open_count"),
        )
    )


def review_selection(current: DataFrame, accounts: DataFrame, reviewed: DataFrame | None, n: int = 1,
                     tag: str = "l3-review", vip: float = 25000, floor: float = 1000) -> DataFrame:
    """Next tickets for root-cause review: VIP, then tagged, then by value; genuine high-LTV customers only."""
    acc = (
        account_by_email(accounts.filter(F.col("genuine") & (F.col("ltv_usd") >= floor)), prefer="ltv_usd")
        .select("email", F.col("ltv_usd").alias("ltv"))
    )
    cand = current.filter(C.upper_trim("status").isin("OPEN", "PENDING")).select(
        "ticket_id", "num", "tags", C.norm_email("email").alias("email")
    ).join(acc, "email")
    if reviewed is not None:
        cand = cand.join(reviewed.select("ticket_id"), "ticket_id", "left_anti")
    tier = (
        F.when(F.col("ltv") >= vip, F.lit("vip"))
        .when(F.coalesce(F.array_contains("tags", tag), F.lit(False)), F.lit("l3"))
        .otherwise(F.lit("value"))
    )
    tier_order = F.when(F.col("tier") == "vip", 0).when(F.col("tier") == "l3", 1).otherwise(2)
    top = (
        cand.withColumn("tier", tier)
        .orderBy(tier_order, F.col("ltv").desc(), F.col("ticket_id"))
        .limit(n)
    )
    w = Window.orderBy(tier_order, F.col("ltv").desc(), F.col("ticket_id"))
    return top.withColumn("rank", F.row_number().over(w)).select("ticket_id", "num", "tier", "ltv", "rank")


def recent_valuable_review(current: DataFrame, accounts: DataFrame, reviewed: DataFrame | None, n: int = 1,
                           recent: int = 40, floor: float = 1000) -> DataFrame:
    """Of the ``recent`` newest open tickets, the first ``n`` unreviewed ones of customers with LTV ≥ floor."""
    opened = L.normalize_tickets(current).filter(F.col("is_open"))
    newest = opened.orderBy(F.col("created_at").desc(), F.col("ticket_id")).limit(recent)
    acc = account_by_email(accounts, prefer="ltv_usd").select("email", F.col("ltv_usd").alias("ltv"))
    cand = newest.select("ticket_id", "num", "created_at", C.norm_email("email").alias("email")).join(acc, "email")
    cand = cand.filter(F.col("ltv") >= floor)
    if reviewed is not None:
        cand = cand.join(reviewed.select("ticket_id"), "ticket_id", "left_anti")
    w = Window.orderBy(F.col("created_at").desc(), F.col("ticket_id"))
    return (
        cand.orderBy(F.col("created_at").desc(), F.col("ticket_id")).limit(n)
        .withColumn("rank", F.row_number().over(w))
        .select("ticket_id", "num", "ltv", "created_at", "rank")
    )
