"""The weighted draw of documents, against a plain computation over made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

from deskflow.llm import importance_resampling as R


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(documents, target):
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10000
    source_counts, target_counts = [0] * 10000, [0] * 10000
    for counts, texts in ((source_counts, [t for _, t in documents]), (target_counts, target)):
        for text in texts:
            for feature in features(text)[1]:
                counts[bucket(feature)] += 1
    s_all, t_all = sum(source_counts), sum(target_counts)
    gain = [math.floor(1000 * math.log((t + 1) * (s_all + 10000) / ((s + 1) * (t_all + 10000)))) for s, t in zip(source_counts, target_counts)]
    rows = []
    for id, text in documents:
        n_words, found = features(text)
        weight = sum(gain[bucket(f)] for f in found)
        h = int(hashlib.sha256(f"42:{id}".encode()).hexdigest()[:8], 16)
        rows.append([id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    eligible = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[: len(eligible) * 5 // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def test_draw_equals_the_plain_computation(spark):
    random.seed(3)
    words = ["River", "été", "the", "of", "x" * 300, "7", "don't", "नदी", "Ünder", "a-b", "\x00nul", "İ"]
    documents = [(i, " ".join(random.choices(words, k=random.choice([1, 2, 19, 20, 21, 200])))) for i in range(300)]
    documents += [(300, None), (301, ""), (302, " .,;"), (303, "the " * 5000), (304, "y" * 200_000)]
    target = ["the river of the été", None, "", "of"]
    got = R.resample(
        spark.createDataFrame([(*d, "kept out") for d in documents], "doc_id long, text string, rank string"),
        spark.createDataFrame([(t,) for t in target], "text string"),
    )
    assert sorted((tuple(r) for r in got.collect())) == plain_draw(documents, target)


def test_repeated_and_null_ids_and_empty_tables(spark):
    target = spark.createDataFrame([("one two",)], "text string")
    rows = spark.createDataFrame([(None, "one two " * 20)] * 20 + [(1, "one two " * 20)] * 20, "doc_id long, text string")
    got = R.resample(rows, target).collect()
    assert len(got) == 40 and sorted(r.rank for r in got if r.rank) == [1, 2]
    assert R.resample(rows.limit(0), target).count() == 0
    assert all(r.rank is None for r in R.resample(rows.limit(3), target.limit(0)).collect())
