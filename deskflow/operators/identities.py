"""Vendors that registered more than once, found by the identifiers that their registrations share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions import columns as C
from deskflow.functions.components import components
from deskflow.operators import vendors as V

#: Fields of which one shared value makes two registrations the same vendor, and values that identify nobody.
IDENTIFIERS = ["account_email", "tax_id", "account_number"]
PLACEHOLDERS = ["-", "n/a"]


def registrations(form: DataFrame, archive: DataFrame) -> DataFrame:
    """``registration`` and the identifiers of every row of the current sheet and of the archived one."""
    current = V.keyed_submissions(form).select(F.concat(F.lit("form:"), "row_key").alias("registration"), *IDENTIFIERS)
    known = [c for c in IDENTIFIERS if c in archive.columns]
    old = archive.select(F.concat(F.lit("archive:"), F.col("archive_id").cast("string")).alias("registration"), *known)
    return current.unionByName(old, allowMissingColumns=True)


def vendor_identities(rows: DataFrame) -> DataFrame:
    """``registration, vendor_id, registrations``: the smallest registration reachable through shared identifiers, and how many share it.

    Every registration is linked to the smallest one with the same value, never to all others, so a value that very many
    share costs one link each.
    """
    value = lambda c: F.lower(C.nullif_blank(c))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), value(c).alias("value")) for c in IDENTIFIERS])
    keyed = (
        rows.select("registration", F.inline(fields))
        .filter(F.col("value").isNotNull() & ~F.col("value").isin(PLACEHOLDERS))
        .distinct()
    )
    smallest = keyed.groupBy("field", "value").agg(F.min("registration").alias("b"))
    linked = components(keyed.join(smallest, ["field", "value"]).select(F.col("registration").alias("a"), "b"))
    vendors = (
        rows.select("registration").distinct()
        .join(linked.withColumnRenamed("node", "registration"), "registration", "left")
        .select("registration", F.coalesce("component", "registration").alias("vendor_id"))
    )
    sizes = vendors.groupBy("vendor_id").agg(F.count("*").alias("registrations"))
    return vendors.join(sizes, "vendor_id").select("registration", "vendor_id", "registrations")
