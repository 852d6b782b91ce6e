"""A training corpus from raw documents: good documents, without boilerplate, near-duplicates and benchmark passages, as tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm import bpe, decontamination, near_duplicates, quality_classifier, site_boilerplate
from deskflow.sources.tables import run_dir

MIN_QUALITY = 0.3


def packed(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as `row`, where no operator's own columns can take their place."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs`, as they were."""
    return rows.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, accepts."""
    model = quality_classifier.fit(quality_classifier.training_examples(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return unpacked(quality_classifier.score(packed(docs), model).where(F.col("score") >= MIN_QUALITY), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that many sites share; n_chars, if there is one, follows the text. Null texts stay null."""
    cleaned = site_boilerplate.remove_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, or any if none has an id.

    Ids may repeat or be null, so groups are found on row numbers. They are written with the rows, as a second run could number them anew.
    """
    path = run_dir(spark, "rows")
    packed(docs).withColumn("number", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates.near_duplicates(rows.select("number", "text"), id="number").select("number", "component_id")
    id = F.col("row.doc_id")
    first = F.min(F.struct(id.isNull().alias("no_id"), id.alias("doc_id"), "number"))["number"]
    kept = rows.select("number", "row").join(groups, "number").groupBy("component_id").agg(first.alias("number"))
    return unpacked(rows.join(kept, "number", "left_semi"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten words in a row of a benchmark item. Shorter items, such as an answer of one word, prove nothing."""
    scanned = decontamination.scan_for_items(packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), short_items=False)
    return unpacked(scanned.where("n_hit = 0"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document (little-endian unsigned 32-bit integers) and their number."""
    path = bpe.default_tokenizer()
    return bpe.encode(docs, path, bpe.publish_lexicon(docs, path)).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result but the last is written and read back by the next stage."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
