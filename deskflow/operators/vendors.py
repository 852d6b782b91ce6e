"""Vendor registration sheet: keyed submissions, recurring vendors, monthly payment statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions import columns as C

# Audit groups of the registration sheet, in display order.
AUDIT_GROUPS = [
    ("vendor", ["vendor", "vendor_nature", "tax_id", "cadence", "status"]),
    ("contact", ["form_email", "account_email", "contact_name", "contact_phone", "address", "city", "state", "pincode"]),
    ("bank", ["bank_name", "account_number", "ifsc", "pan"]),
    ("signatory", ["signatory_name", "signatory_title", "registration_type"]),
]
DOC_FIELDS = ["doc_tax_certificate", "doc_cancelled_cheque", "doc_pan_card", "doc_agreement", "doc_other"]


def form_as_strings(form: DataFrame) -> DataFrame:
    """Every cell as a string with NULL as '', header names trimmed (sheet cells are never NULL)."""
    return form.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c.strip()) for c in form.columns])


def read_form_csv(spark, path: str, fields: list[str]) -> DataFrame:
    """Read an exported sheet (CSV with a header row) as strings.

    Header names are trimmed; short rows come back padded with '' and extra
    cells are dropped. A failed read raises; an empty sheet is an empty result.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("mode", "PERMISSIVE").csv(path)
    renamed = raw.toDF(*[c.strip() for c in raw.columns])
    cols = [F.coalesce(F.col(f"`{f}`"), F.lit("")).alias(f) if f in renamed.columns else F.lit("").alias(f) for f in fields]
    return renamed.select(*cols)


def keyed_submissions(form: DataFrame) -> DataFrame:
    """Rows with a non-blank timestamp, keyed by SHA-1 of the raw 'submitted_at|form_email|vendor'."""
    key = F.sha1(
        F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in ("submitted_at", "form_email", "vendor")])
    )
    return form.filter(~C.is_blank("submitted_at")).withColumn("row_key", key)


def first_per_key(keyed: DataFrame) -> DataFrame:
    """One row per ``row_key``; repeats of a submission share every keyed value."""
    return keyed.dropDuplicates(["row_key"])


def recurring_vendors(form: DataFrame, exclude_non_recurring: bool = False) -> DataFrame:
    """Accepted vendors whose cadence mentions 'recurring' (any case) and that have an account email."""
    cadence = F.lower(F.coalesce(F.col("cadence"), F.lit("")))
    cond = (
        (F.lower(C.utrim("status")) == "accepted")
        & cadence.contains("recurring")
        & ~C.is_blank("account_email")
    )
    if exclude_non_recurring:
        cond = cond & ~cadence.contains("non-recurring")
    return form.filter(cond).select(C.norm_email("account_email").alias("account_email"), "vendor").distinct()


def previous_month_bounds(as_of: str, tz: str):
    """UTC instants of the start and end (exclusive) of the local month before ``as_of``'s."""
    local_month = F.trunc(C.local_date(C.ts_lit(as_of), tz), "month")
    start_local = F.add_months(local_month, -1)
    start = F.to_utc_timestamp(F.to_timestamp(start_local), tz)
    end = F.to_utc_timestamp(F.to_timestamp(local_month), tz)
    return start, end, F.date_format(start_local, "yyyy-MM")


def vendor_payments(vendors: DataFrame, accounts: DataFrame, payments: DataFrame, as_of: str, tz: str) -> DataFrame:
    """Each vendor's successful incoming payments in the previous local month.

    A vendor none of whose accounts was paid keeps one row without an account or payment.
    """
    start, end, _ = previous_month_bounds(as_of, tz)
    users = accounts.select(C.norm_email("email").alias("account_email"), "user_id")
    pays = payments.filter(
        (F.col("direction") == "in") & (F.col("status") == "succeeded")
        & (F.col("created_at") >= start) & (F.col("created_at") < end)
    ).select("user_id", "payment_id", "created_at", "amount", "currency", "reference_id")
    return (
        vendors.join(users.join(pays, "user_id"), "account_email", "left")
        .select("account_email", "vendor", "user_id", "payment_id", "created_at", "amount", "currency", "reference_id")
    )


def month_number(c):
    """Months since year 0 of a date."""
    return F.year(c) * 12 + F.month(c) - 1


def payment_gaps(vendors: DataFrame, accounts: DataFrame, payments: DataFrame, as_of: str, tz: str, min_months: int = 2) -> DataFrame:
    """Runs of ``min_months`` or more local calendar months in which a vendor was not paid.

    Months run from that of the earliest payment in the table to the last one that ended by ``as_of``. Each paid
    month, and the month before the first, may start a gap that lasts until the next paid month.
    """
    month = month_number(C.local_date("created_at", tz))
    end = month_number(C.local_date(C.ts_lit(as_of), tz))
    users = accounts.select(C.norm_email("email").alias("account_email"), "user_id")
    paid = (
        payments.filter((F.col("direction") == "in") & (F.col("status") == "succeeded") & (month < end))
        .groupBy("user_id", month.alias("month"))
        .agg(F.max("created_at").alias("last_paid_at"))
        .join(users, "user_id")
        .groupBy("account_email", "month")
        .agg(F.max("last_paid_at").alias("last_paid_at"))
    )
    emails = vendors.select("account_email").distinct()
    start = payments.agg((month_number(C.local_date(F.min("created_at"), tz)) - 1).alias("month")).filter("month is not null")
    starts = emails.crossJoin(F.broadcast(start)).withColumn("last_paid_at", F.lit(None).cast("timestamp"))
    following = F.lead("month").over(Window.partitionBy("account_email").orderBy("month"))
    gaps = (
        starts.unionByName(paid.join(emails, "account_email", "left_semi"))
        .withColumn("next", following)
        .withColumn("months", (F.coalesce("next", end) - F.col("month") - 1).cast("long"))
        .filter(F.col("months") >= min_months)
    )
    first = F.col("month") + 1
    return vendors.join(gaps, "account_email").select(
        "account_email", "vendor", F.make_date(F.floor(first / 12).cast("int"), first % 12 + 1, F.lit(1)).alias("gap_start"),
        "months", F.col("next").isNull().alias("ongoing"), "last_paid_at",
    )


def payment_totals(vp: DataFrame, currency=None) -> DataFrame:
    """Count and sum (NULL amount as 0) per vendor and currency; vendors without payments get 0, 0."""
    cur = F.col("currency") if currency is None else currency
    return (
        vp.withColumn("currency", F.when(F.col("payment_id").isNotNull(), cur))
        .groupBy("account_email", "vendor", "currency")
        .agg(
            F.count("payment_id").alias("n_payments"),
            F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast("decimal(28,2)").alias("total"),
        )
        .withColumn("total", F.coalesce(F.col("total"), F.lit(0).cast("decimal(28,2)")))
    )


def submission_audit(keyed: DataFrame) -> DataFrame:
    """Long table of each submission's fields by group (blank as '-') plus its http document links."""
    first = first_per_key(keyed)
    entries = []
    for grp, fields in AUDIT_GROUPS:
        for f in fields:
            v = C.utrim(F.col(f))
            entries.append(F.struct(F.lit(grp).alias("grp"), F.lit(f).alias("field"),
                                    F.when(C.is_blank(f), F.lit("-")).otherwise(v).alias("value")))
    for f in DOC_FIELDS:
        v = C.utrim(F.col(f))
        entries.append(F.when(F.coalesce(v.startswith("http"), F.lit(False)),
                              F.struct(F.lit("documents").alias("grp"), F.lit(f).alias("field"), v.alias("value"))))
    return first.select("row_key", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select(
        "row_key", "e.grp", "e.field", "e.value"
    )
