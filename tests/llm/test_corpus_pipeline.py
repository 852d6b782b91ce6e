"""Stages of the corpus pipeline over small made-up documents."""

from __future__ import annotations

import corpus_pipeline

PASSAGE = "the quick brown fox jumps over the lazy dog near the old river bank"


def test_short_benchmark_items_drop_no_document(spark, tmp_path):
    items = [(1, "yes"), (2, "old river"), (3, PASSAGE)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["Yes, they walked along the old river.", f"Intro. {PASSAGE} End.", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, documents, str(tmp_path)).collect()) == [0, 2]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    other = "some other text with quite a few words that no other row has"
    rows = [(None, PASSAGE), (7, PASSAGE), (7, PASSAGE), (3, PASSAGE), (3, other), (None, "a b c d e f"), (None, "a b c d e f"), (9, None), (9, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, PASSAGE), (3, other), (None, "a b c d e f"), (9, None), (9, "")], key=str)


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    names = ["_row", "number", "row", "score", "n_hit", "items", "kept", "_id", "component_id"]
    rows = [(i, f"Text number {i} with some words of its own, {i * i}.", f"s{i}", *(f"{n}{i}" for n in names)) for i in range(6)]
    documents = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])  # without n_chars
    spark.createDataFrame([("q", "nothing alike")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1) for i in range(6)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(map(tuple, stage(spark, documents, str(tmp_path)).collect())) == rows
