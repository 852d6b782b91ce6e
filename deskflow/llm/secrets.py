"""Secret scan: known credential patterns, and strings that look random.

Known patterns are assignments to a password, secret, token or API key (values of six characters or more), access
key ids (AKIA...), and long lower-case hexadecimal strings.

Any other run of 20 or more letters, digits and + / _ = - is a candidate if it has a digit or both letter cases. A window slides over it, one
character in and one out; the counts of its characters and the sum that Shannon's entropy needs change by just those
two. The highest entropy decides, against a limit for the candidate's character class. Strings on the allow-list
(UUIDs, placeholders, words and identifiers with or without a number behind them, long numbers) are no secrets.

Everything runs as DataFrame functions. Offsets are code points, ends exclusive; null texts have no spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}+", "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+"}
DIGIT, BOTH_CASES = "(?=[A-Za-z+/_=-]*+[0-9])", "(?=[A-Z+/_=-]*+[a-z])(?=[a-z+/_=-]*+[A-Z])"
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])(?:{DIGIT}|{BOTH_CASES})[A-Za-z0-9+/_=-]{{20,}}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
#: The entropy in bits a character that a window must reach, by class: hexadecimal, one letter case, both cases.
HEX_BITS, ONE_CASE_BITS, MIXED_BITS = 3.0, 3.5, 3.7
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"  # UUID
    r"|(?i:example|sample|dummy|placeholder|changeme|xxxx|your[_-])"
    r"|^[0-9+/_=-]+$"
    r"|^([a-z/_=-]+|[A-Z/_=-]+)[0-9]{1,4}$"
    r"|^([+/_=-]|[A-Z]{2,4}(?![a-z])|[AEIOU][a-z]++|[A-Z]?(?=[a-z]*[aeiouy])[a-z]++)++[0-9]{0,4}$"  # words with a vowel, and abbreviations in capitals
)


def spans_of(text: Column, pattern: str) -> Column:
    """start, end and value of every leftmost match: the lengths of matches and of the gaps between them add up to offsets."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    empty = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        spans = F.when(piece["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, empty, add, lambda state: state["spans"])).otherwise(none)


def highest_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits a character, of any WINDOW consecutive characters.

    The value is split once; each step then sees the entering and the leaving character as places in the alphabet, from 1.
    """
    log_sum = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))
    places = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))
    steps = F.arrays_zip(places.alias("entering"), F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), places), F.lit(1), F.size(places)).alias("leaving"))
    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), F.lit(0).alias("read")
    )

    def slide(state: Column, step: Column) -> Column:
        entering, leaving = step["entering"], step["leaving"]
        n_in, n_out = F.get(state["counts"], entering), F.get(state["counts"], leaving)
        changed = entering != leaving
        total = state["total"] + F.when(changed, log_sum(n_in + 1) - log_sum(n_in)).otherwise(0.0)
        total = total + F.when(changed & (leaving > 0), log_sum(n_out - 1) - log_sum(n_out)).otherwise(0.0)
        counts = F.transform(state["counts"], lambda n, k: n + (k == entering).cast("int") - ((k == leaving) & (k > 0)).cast("int"))
        bits = F.when(state["read"] >= WINDOW - 1, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["best"], bits).alias("best"), (state["read"] + 1).alias("read"))

    return F.aggregate(steps, start, slide, lambda state: state["best"])


def looks_random(value: Column) -> Column:
    limit = (
        F.when(value.rlike("^([0-9a-f-]+|[0-9A-F-]+)$"), HEX_BITS)
        .when(value.rlike("[A-Z]") & value.rlike("[a-z]"), MIXED_BITS)
        .otherwise(ONE_CASE_BITS)
    )
    return ~value.rlike(ALLOWED) & (highest_entropy(value) >= limit)


def labelled(spans: Column, rank: int, kind: str) -> Column:
    """Spans with their kind, in the order in which they sort."""
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """All columns and `secrets`: kind, start, end of each span, by start and then kind; kind `random` for strings no pattern knows."""
    own = [c for c in documents.columns if c != "secrets"]
    found = documents.select(F.struct(*own).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    found = found.withColumn("random", spans_of(F.col("text"), CANDIDATE))
    known = []
    for rank, (kind, pattern) in enumerate(KNOWN.items()):
        found = found.withColumn(kind, spans_of(F.col("text"), pattern))
        real = F.filter(kind, lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6) if kind == "assign" else F.col(kind)
        known.append(labelled(real, rank, kind))
    found = found.withColumn("known", F.concat(*known))
    other = F.filter("random", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & looks_random(s["value"]))
    merged = F.array_sort(F.concat("known", labelled(other, len(KNOWN), "random")))
    secrets = F.transform(merged, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select(*[F.col("row")[c].alias(c) for c in own], secrets.alias("secrets"))


def joined(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each known kind it has, and where all of them are."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    counts = [F.size(of_kind("secrets", k)).cast("long").alias(f"n_{k}") for k in KNOWN]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
