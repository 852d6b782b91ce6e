"""Closed tickets that read like an open one, found by the words they share.

A ticket's words are those of its subject and its customer's first message. Similarity is the share of common words among
all words of both. Support tickets are written from few common words, so no single word narrows a search: tickets are
compared only where several MinHash values in a row agree, which takes many words alike. The search starts with long rows,
which only very similar tickets share, and goes on with shorter ones just for tickets that still lack close matches. The few
asking tickets are sent to the many candidates, so pairs are compared where the candidate is and only the best ones move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.operators import text as T
from deskflow.sources.tables import run_dir

WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: A character reference of HTML, such as `&nbsp;`.
REFERENCE = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"
HASHES = 96
#: Values in a row that must agree, and the similarity from which 99 % of all pairs agree in one of the HASHES / rows bands.
#: The last round finds all that is wanted.
ROUNDS = [(16, 0.97), (12, 0.94), (8, 0.87), (6, 0.8), (4, 0.66), (3, 0.5)]
#: So many asking sets are sent to the candidates at a time.
SENT_SETS = 20_000


def ticket_words(current: DataFrame, messages: DataFrame, references: bool = True) -> DataFrame:
    """``ticket_id, words``: the distinct lower-case words of each ticket's subject and first customer message, sorted.

    Without ``references``, character references count as spaces instead of words.
    """
    first = (
        T.classify_messages(messages, dedupe=False)
        .filter(F.col("kind") == "customer")
        .groupBy("ticket_id")
        .agg(F.min_by("text", F.struct("ts", "message_id")).alias("text"))
    )
    both = F.concat_ws(" ", "subject", "text")
    both = F.lower(both if references else F.regexp_replace(both, REFERENCE, " "))
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(both, F.lit(WORD), 0)))
    return current.select("ticket_id", "subject").join(first, "ticket_id", "left").select("ticket_id", words.alias("words"))


def min_hashes(words: Column) -> Column:
    """``HASHES`` values; two sets agree in each with a chance equal to their similarity."""
    one = lambda i: F.array_min(F.transform(words, lambda w: F.xxhash64(w, i)))
    return F.transform(F.sequence(F.lit(1), F.lit(HASHES)), one)


def word_sets(tickets: DataFrame, members: int) -> DataFrame:
    """Each distinct set of words once, with up to ``members`` of its tickets, as equal sets are equally similar to any other."""
    keyed = tickets.filter(F.size("words") > 0).withColumn("set", F.md5(F.array_join("words", " ")))
    few = keyed.withColumn("n", F.row_number().over(Window.partitionBy("set").orderBy("ticket_id"))).filter(F.col("n") <= members)
    return few.groupBy("set").agg(F.first("words").alias("words"), F.collect_list("ticket_id").alias("tickets"))


def bands(rows: int) -> Column:
    """One value for each band of ``rows`` hashes of a set."""
    starts = F.sequence(F.lit(1), F.lit(HASHES - rows + 1), F.lit(rows))
    return F.transform(starts, lambda i: F.xxhash64(i, F.slice("hashes", i, rows)))


def best_matches(asking: DataFrame, known: DataFrame, rows: int, k: int, at_least: float) -> DataFrame:
    """``set, match, similarity, n``: the ``k`` best of the known sets that share a band with an asking one."""
    asked = asking.select("set", "words", bands(rows).alias("bands"))
    others = known.select(F.col("set").alias("match"), F.col("words").alias("others"), F.size("tickets").alias("n"), bands(rows).alias("theirs"))
    pairs = (
        others.withColumn("band", F.explode("theirs"))
        .join(F.broadcast(asked.select("set", F.explode("bands").alias("band"))), "band")
        .join(F.broadcast(asked), "set")
        .filter(F.array_intersect("bands", "theirs")[0] == F.col("band"))  # each pair once, however many bands it shares
    )
    common = F.size(F.array_intersect("words", "others"))
    compared = pairs.select("set", "match", (common / (F.size("words") + F.size("others") - common)).alias("similarity"), "n")
    best = Window.partitionBy("set").orderBy(F.desc("similarity"), "match")
    return compared.filter(F.col("similarity") >= at_least).withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k).drop("place")


def most_similar(asking: DataFrame, candidates: DataFrame, k: int = 5, at_least: float = 0.5) -> DataFrame:
    """``ticket_id, match_id, similarity``: for each asking ticket up to ``k`` of the most similar candidates.

    Both inputs hold ``ticket_id, words``. Similarities are exact; about one in a hundred matches just above ``at_least``
    (0.5 or more) is missed. Tickets without words match nothing, and no ticket is expected on both sides.
    """
    spark = asking.sparkSession
    folder = run_dir(spark, "similar_tickets")
    for name, sets in (("asking", word_sets(asking, 1)), ("candidates", word_sets(candidates, k))):
        sets.withColumn("hashes", min_hashes(F.col("words"))).write.parquet(f"{folder}/{name}")
    open_sets, known = spark.read.parquet(f"{folder}/asking"), spark.read.parquet(f"{folder}/candidates")
    left = open_sets
    for number, (rows, reached) in enumerate(ROUNDS):
        parts = -(-left.count() // SENT_SETS)
        if number and not parts:
            break
        found = f"{folder}/matches/round={number}"
        for part in range(max(parts, 1)):
            some = left.filter(F.pmod(F.xxhash64("set"), F.lit(max(parts, 1))) == part)
            best_matches(some, known, rows, k, at_least).write.mode("append").parquet(found)
        close = spark.read.parquet(found).filter(F.col("similarity") >= reached)
        left = left.join(close.groupBy("set").agg(F.sum("n").alias("n")).filter(F.col("n") >= k), "set", "left_anti")
    matches = spark.read.parquet(f"{folder}/matches")
    last = matches.groupBy("set").agg(F.max("round").alias("round"))
    found = (
        matches.join(last, ["set", "round"])
        .join(known.select(F.col("set").alias("match"), "tickets"), "match")
        .select("set", "similarity", F.explode("tickets").alias("match_id"))
        .withColumn("place", F.row_number().over(Window.partitionBy("set").orderBy(F.desc("similarity"), "match_id")))
        .filter(F.col("place") <= k)
    )
    return (
        asking.select("ticket_id", F.md5(F.array_join("words", " ")).alias("set"))
        .join(found, "set")
        .select("ticket_id", "match_id", "similarity")
    )
