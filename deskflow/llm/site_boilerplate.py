"""Cross-site boilerplate: remove lines that occur on many distinct sites.

Every line (trimmed, with a letter or digit) is known by two hashes. A HyperLogLog sketch per line gathers its sites;
sketches merge in the map-side and final aggregation, so a line on every page costs one small sketch per task. Estimates
clearly above or below `min_sites` decide at once; lines near it get an exact distinct count.

A line always stays in the document with the smallest id that has it. Copies of a whole document on other sites are no
boilerplate: if more than `max_removed_percent` of a text would go, and most of the lines to go are two or more that
stay in one and the same document, those lines stay here too. Any other text may lose all its lines. Null texts stay null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Registers of a sketch as a power of two; the relative error is about 1.04 / sqrt(2 ** LOG_REGISTERS).
LOG_REGISTERS = 10
NEAR_PERCENT = 15


def line_key(line: Column) -> Column:
    """A 96-bit key, null for lines without a letter or digit."""
    trimmed = F.trim(line)
    return F.when(trimmed.rlike(r"[\p{L}\p{N}]"), F.struct(F.xxhash64(trimmed).alias("a"), F.hash(trimmed).alias("b")))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """key and first_id of the lines (key, site, id) that occur on `min_sites` distinct sites or more."""
    spread = lines.groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("sites"), F.min("id").alias("first_id")
    )
    margin = max(1, min_sites * NEAR_PERCENT // 100)
    spread = spread.where(F.col("sites") >= min_sites - margin)
    near = spread.where(F.col("sites") <= min_sites + margin)
    exact = (
        lines.join(near.select("key"), "key", "left_semi")
        .groupBy("key")
        .agg(F.countDistinct("site").alias("exact_sites"))
        .where(F.col("exact_sites") >= min_sites)
    )
    sure = spread.where(F.col("sites") > min_sites + margin).select("key", "first_id")
    return sure.union(near.join(exact, "key").select("key", "first_id"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once even where `use` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def uncopied_keys(found: Column) -> Column:
    """For a copy, the keys of its widespread lines (first_id, key) that are not from the copied document; null for other texts."""
    firsts = F.array_sort(F.transform(found, lambda line: line["first_id"]))
    copied = F.get(firsts, F.floor(F.size(found) / 2).cast("int"))  # an id that more than half of the lines have is in the middle
    others = once(copied, lambda id: F.filter(found, lambda line: line["first_id"] != id))
    n_copied = F.size(found) - F.size(others)
    return F.when((n_copied >= 2) & (2 * n_copied > F.size(found)), F.transform(others, lambda line: line["key"]))


def bucketed(keys: Column) -> Column:
    """The keys dealt into about as many arrays as each then holds, so that a text of many shared lines is searched quickly."""

    def deal(keys: Column) -> Column:
        n = F.greatest(F.ceil(F.sqrt(F.size(keys))), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.filter(keys, lambda key: F.pmod(key["b"], n) == i))

    return once(keys, deal)


def lines_without(text: str, buckets: str) -> Column:
    """The text's lines whose keys are not in the buckets."""
    known = lambda key: F.array_contains(F.get(F.col(buckets), F.pmod(key["b"], F.size(buckets))), key)
    return F.filter(F.split(text, "\n"), lambda line: ~F.coalesce(F.exists(F.array(line_key(line)), known), F.lit(False)))


def remove_boilerplate(
    documents: DataFrame, min_sites: int = 5, max_removed_percent: int = 70, id: str = "doc_id", text: str = "text", site: str = "source"
) -> DataFrame:
    """All columns with the text cleaned, and n_lines and n_removed_lines.

    A null site counts as no site. Rows with the same id are treated alike.
    """
    lines = documents.select(
        F.col(id).alias("id"), F.col(site).cast("string").alias("site"), F.explode(F.split(text, "\n")).alias("line")
    ).select("id", "site", line_key(F.col("line")).alias("key"))
    lines = lines.where("key is not null")
    spread = widespread_lines(lines, min_sites)
    found = (
        lines.select("id", "key")
        .join(spread, "key")
        .where(~F.col("id").eqNullSafe(F.col("first_id")))
        .groupBy("id")
        .agg(F.collect_set(F.struct("first_id", "key")).alias("found"))
        .select(F.col("id").alias("found_id"), bucketed(F.col("found.key")).alias("shared"), uncopied_keys(F.col("found")).alias("uncopied"))
        .withColumn("uncopied", F.when(F.col("uncopied").isNotNull(), bucketed(F.col("uncopied"))))
    )
    own = [c for c in documents.columns if c not in (text, "n_lines", "n_removed_lines")]
    rows = documents.select(F.struct(*own).alias("row"), F.col(id).alias("id"), F.col(text).alias("text"))
    little = 100 * F.length(F.array_join("kept", "\n")) < (100 - max_removed_percent) * F.length("text")
    cleaned = (
        rows.join(found, F.col("id").eqNullSafe(F.col("found_id")), "left")
        .withColumn("kept", F.when(F.col("shared").isNotNull(), lines_without("text", "shared")))
        .withColumn("kept", F.when(little & F.col("uncopied").isNotNull(), lines_without("text", "uncopied")).otherwise(F.col("kept")))
        .withColumn("n_lines", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long"))
        .withColumn("n_removed_lines", F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).cast("long"))
        .withColumn("text", F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")))
    )
    columns = [F.col("text").alias(text) if c == text else F.col("row")[c].alias(c) for c in documents.columns if c in (*own, text)]
    return cleaned.select(*columns, "n_lines", "n_removed_lines")


def documents_without_boilerplate(spark, tables_dir: str) -> DataFrame:
    """All documents, without the lines that five or more sites share."""
    return remove_boilerplate(spark.read.parquet(f"{tables_dir}/documents.parquet"))
