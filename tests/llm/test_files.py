"""The fixity audit and the scan of flat token files, over small made-up archives and files."""

from __future__ import annotations

import random

import numpy as np

from deskflow.llm import fixity, token_files


def test_audit_locates_every_difference(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 100)
    monkeypatch.setattr(fixity, "FANOUT", 4)
    rows = [(f"f{i % 3}", i * 37, f"record {i}") for i in range(300)] + [(None, None, None), ("f0", None, "x"), ("f1", 5, None)]
    replica = list(rows)
    replica[10] = (*rows[10][:2], "damaged")  # made-up damage
    replica[-1] = ("f1", 5, "")
    lost = replica.pop(200)
    replica.append(("new", 0, "extra"))
    schema = "file string, offset long, record string"
    archive = spark.createDataFrame(rows, schema)
    got = {(r.file, r.offset): r.status for r in fixity.audit(archive, spark.createDataFrame(replica, schema)).collect()}
    assert got == {rows[10][:2]: "changed", ("f1", 5): "changed", lost[:2]: "missing", ("new", 0): "extra"}
    assert fixity.audit(archive, archive.orderBy("record")).count() == 0
    assert fixity.audit(archive.limit(0), archive.limit(0)).count() == 0


def test_audit_sees_swapped_and_renamed_files(spark, monkeypatch):
    monkeypatch.setattr(fixity, "FILE_BUCKETS", 1)  # all files share a bucket
    schema = "file string, offset long, record string"
    archive = spark.createDataFrame([("a", 0, "one"), ("b", 0, "two")], schema)
    swapped = spark.createDataFrame([("a", 0, "two"), ("b", 0, "one")], schema)
    renamed = spark.createDataFrame([("a", 0, "one"), (None, 0, "two")], schema)
    assert {(r.file, r.status) for r in fixity.audit(archive, swapped).collect()} == {("a", "changed"), ("b", "changed")}
    assert {(r.file, r.status) for r in fixity.audit(archive, renamed).collect()} == {("b", "missing"), (None, "extra")}


def test_documents_are_stitched_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "GROUP_BLOCKS", 3)
    random.seed(5)
    expected = []
    for number, size in enumerate([0, 1, 50, 333]):
        # 0x50C4 next to others holds the separator's bytes at an odd place.
        tokens = np.array(random.choices([1, 2, 0xC450, 0x50C4], k=size), "<u2")
        tokens.tofile(tmp_path / f"part-{number}.bin")
        start = 0
        for end in [*np.flatnonzero(tokens == 0xC450), size]:
            if end < size or start < size:
                expected.append((start, int(end) - start))
            start = int(end) + 1
    rows = token_files.document_lengths(spark, str(tmp_path), 0xC450, block_tokens=7).orderBy("path", "document").collect()
    assert [(r.start, r.n_tokens) for r in rows] == expected
