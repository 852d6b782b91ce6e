"""Weekly cohort KPI report jobs and the vendor statement / onboarding jobs: ``fn(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.operators import delivery as D
from deskflow.operators import identities as ID
from deskflow.operators import kpis as K
from deskflow.operators import lifecycle as L
from deskflow.operators import messages as M
from deskflow.operators import vendors as V
from deskflow.sources import schemas as S
from deskflow.sources.tables import Tables, read_state, run_dir, shared_dir

AS_OF = "2026-01-01 00:00:00"
TZ = "Asia/Kolkata"


def _kpis(spark: SparkSession, base_dir: str, as_of: str, tz: str, approx: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    cur = L.latest_tickets(t.ticket_versions)
    return K.weekly_kpis(cur, t.ticket_events, t.ticket_messages, t.accounts, as_of, tz, approx=approx)


def assign_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return K.assign_segments(L.latest_tickets(t.ticket_versions), t.accounts)


def weekly_kpis(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    return _kpis(spark, base_dir, as_of, tz)


def weekly_kpis_approx(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    return _kpis(spark, base_dir, as_of, tz, approx=True)


def trend_matrix(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    return K.trend_matrix(_kpis(spark, base_dir, as_of, tz), as_of, tz)


def week_over_week(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    return K.week_over_week(trend_matrix(spark, base_dir, as_of, tz))


def publish_weekly_report(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ,
                          report_dir: str | None = None) -> DataFrame:
    """Write the report grid as a new copy (one part per cohort), then point readers at it.

    The new copy is complete before readers are pointed at it, so a failed run
    leaves the previous report in place. Pointers are added, never rewritten, and the
    newest counts, so a reader finds one whole report at any moment. Older copies are no longer
    read; whoever owns the folder may remove them. An empty KPI input is an error: the grid
    is dense, so it shows as a written copy without a single value, and no
    pointer is then added (the KPIs are computed once, by the write).
    """
    kpis = _kpis(spark, base_dir, as_of, tz)
    grid = K.trend_matrix(kpis, as_of, tz).withColumn("stamp", K.last_full_week(as_of, tz))
    rows = grid.select("stamp", "cohort", "tier", "metric", "week_index", "value")
    root = report_dir or os.path.join(shared_dir(spark), "weekly_report")
    version = run_dir(spark, "report").rsplit("/", 1)[-1]
    rows.repartition("cohort").write.mode("overwrite").partitionBy("cohort").parquet(os.path.join(root, version))
    if spark.read.parquet(os.path.join(root, version)).filter(F.col("value").isNotNull()).isEmpty():
        raise ValueError("no KPI rows for the report period")
    pointer = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    pointer.coalesce(1).write.mode("append").json(os.path.join(root, "CURRENT"))
    return current_report(spark, root)


def current_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The report that was published last."""
    pointers = spark.read.schema("version string, published_at timestamp").json(os.path.join(report_dir, "CURRENT"))
    version = pointers.orderBy(F.desc("published_at"), F.desc("version")).first()["version"]
    return spark.read.parquet(os.path.join(report_dir, version)).select("stamp", "cohort", "tier", "metric", "week_index", "value")


def cohort_kpi_report(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    """The report as a sheet: one row per cohort, tier and metric with a display column per week (newest first)."""
    return K.report_sheet(trend_matrix(spark, base_dir, as_of, tz))


def read_form_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vendor sheet with every cell as a string, header names trimmed, NULL cells as ''."""
    form = Tables(spark, base_dir).vendor_forms
    return V.form_as_strings(form).select("submitted_at", "form_email", "account_email", "vendor", "cadence", "status")


def keyed_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    form = Tables(spark, base_dir).vendor_forms
    return V.keyed_submissions(form).select("row_key", "submitted_at", "form_email", "vendor")


def recurring_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.recurring_vendors(Tables(spark, base_dir).vendor_forms)


def vendor_payment_gaps(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ, min_months: int = 2) -> DataFrame:
    """Months in a row in which a recurring vendor, of the current or the archived sheet, was not paid."""
    t = Tables(spark, base_dir)
    fields = ["account_email", "vendor", "cadence", "status"]
    forms = t.vendor_forms.select(*fields).unionByName(t.vendor_archive.select(*fields))
    return V.payment_gaps(V.recurring_vendors(forms), t.accounts, t.payments, as_of, tz, min_months)


def vendor_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registration of the current and the archived sheet with its vendor, to find those registered more than once."""
    t = Tables(spark, base_dir)
    return ID.vendor_identities(ID.registrations(t.vendor_forms, t.vendor_archive))


def vendor_payments(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    t = Tables(spark, base_dir)
    return V.vendor_payments(V.recurring_vendors(t.vendor_forms), t.accounts, t.payments, as_of, tz)


def payment_totals(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    return V.payment_totals(vendor_payments(spark, base_dir, as_of, tz))


def vendor_statements(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ,
                      ledger_path: str | None = None, channel: str = "vendor-statements", out_dir: str | None = None) -> DataFrame:
    """Last month's totals per recurring vendor and currency, skipping (email, period) already in the ledger."""
    t = Tables(spark, base_dir)
    vp = V.vendor_payments(V.recurring_vendors(t.vendor_forms), t.accounts, t.payments, as_of, tz)
    _, _, period = V.previous_month_bounds(as_of, tz)
    totals = V.payment_totals(vp, F.upper(C.utrim("currency"))).withColumn("period", period)
    ledger = read_state(spark, ledger_path, S.STATEMENT_LEDGER)
    fresh = totals.join(
        ledger.select(F.col("email").alias("account_email"), "period").distinct(), ["account_email", "period"], "left_anti"
    )
    out = out_dir or run_dir(spark, "vendor_statements")
    fresh.write.mode("overwrite").parquet(os.path.join(out, "statements"))
    written = spark.read.parquet(os.path.join(out, "statements"))
    msgs = M.vendor_statement_text(vp.join(written.select("account_email", "vendor").distinct(), ["account_email", "vendor"], "left_semi"),
                                   written)
    key = F.concat_ws(":", F.lit("statement"), "period", "account_email", "vendor", "page")
    msgs.withColumn("message_key", key).withColumn("channel", F.lit(channel)).write.mode("overwrite").parquet(os.path.join(out, "messages"))
    sent = spark.read.parquet(os.path.join(out, "messages"))
    thread = F.concat_ws(":", "period", "account_email", "vendor")
    D.outbox_rows(sent, "message_key", "channel", thread, F.col("page") == 0).write.mode("overwrite").parquet(os.path.join(out, "outbox"))
    counts = written.groupBy("account_email", "vendor").agg(F.sum("n_payments").alias("n_payments"))
    keyed = sent.join(counts, ["account_email", "vendor"]).withColumn("email", F.col("account_email")).withColumn("pinged_at", C.ts_lit(as_of))
    D.write_run_state(out, keyed.select("message_key", *S.STATEMENT_LEDGER.names))
    return written.select("account_email", "vendor", "period", "currency", "n_payments", "total")


def vendor_statement_messages(spark: SparkSession, base_dir: str, as_of: str = AS_OF, tz: str = TZ) -> DataFrame:
    t = Tables(spark, base_dir)
    vp = V.vendor_payments(V.recurring_vendors(t.vendor_forms), t.accounts, t.payments, as_of, tz)
    _, _, period = V.previous_month_bounds(as_of, tz)
    totals = V.payment_totals(vp, F.upper(C.utrim("currency"))).withColumn("period", period)
    return M.vendor_statement_text(vp, totals)


def vendor_onboarding_alerts(spark: SparkSession, base_dir: str, as_of: str = AS_OF, ledger_path: str | None = None,
                             channel: str = "vendor-onboarding", out_dir: str | None = None) -> DataFrame:
    """One alert per new submission key; writes outbox messages and the ledger rows to append on delivery."""
    form = V.form_as_strings(Tables(spark, base_dir).vendor_forms)
    keyed = V.first_per_key(V.keyed_submissions(form))
    ledger = read_state(spark, ledger_path, S.SUBMISSION_LEDGER)
    fresh = keyed.join(ledger.select("row_key"), "row_key", "left_anti").select(
        "row_key", F.col("submitted_at").alias("ts_raw"), "vendor", "form_email", "account_email"
    )
    out = out_dir or run_dir(spark, "vendor_onboarding_alerts")
    fresh.write.mode("overwrite").parquet(os.path.join(out, "alerts"))
    written = spark.read.parquet(os.path.join(out, "alerts"))
    D.outbox_rows(M.submission_alert_text(written).withColumn("channel", F.lit(channel)),
                  F.concat(F.lit("vendor:"), F.col("row_key")), "channel", F.col("row_key"), F.lit(True)).write.mode(
        "overwrite").parquet(os.path.join(out, "outbox"))
    keyed = written.withColumn("message_key", F.concat(F.lit("vendor:"), F.col("row_key"))).withColumn("pinged_at", C.ts_lit(as_of))
    D.write_run_state(out, keyed.select("message_key", *S.SUBMISSION_LEDGER.names))
    return written


def submission_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    form = V.form_as_strings(Tables(spark, base_dir).vendor_forms)
    return V.submission_audit(V.keyed_submissions(form))

