"""Text work on messages, mails and reports, expressed as native column functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskflow.functions import columns as C
from deskflow.operators import lifecycle as L

PREVIEW_CHARS = 220
HUMAN_TEXT_CHARS = 2000


def message_kind():
    """Who wrote a chat-type message: automated, customer or human (agent)."""
    return (
        F.when((F.col("author") == "System") | F.col("metadata.origin").isNotNull(), F.lit("automated"))
        .when(F.col("direction") == "in", F.lit("customer"))
        .otherwise(F.lit("human"))
    )


def classify_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Chat-type messages labelled automated / customer / human, with tag-free text and a preview.

    ``dedupe=False`` keeps redelivered copies, for callers that only take minimums
    or that drop the copies in their own per-ticket sort (saving a shuffle).
    """
    text = C.collapse_ws(F.regexp_replace("body", r"<[^>]*>", " "))
    rows = messages.filter(F.col("type") == "message")
    if dedupe:
        rows = rows.dropDuplicates(["message_id"])
    return rows.select("message_id", "ticket_id", "ts", message_kind().alias("kind"), text.alias("text")).withColumn(
        "preview", F.substring("text", 1, PREVIEW_CHARS)
    )


def human_transcripts(classified: DataFrame) -> DataFrame:
    """``ticket_id, human_text``: every human reply of a ticket in order, whole, one per line."""
    replies = classified.filter(F.col("kind") == "human").dropDuplicates(["ticket_id", "ts", "message_id"])
    ordered = F.array_sort(F.collect_list(F.struct("ts", "message_id", "text")))
    return replies.groupBy("ticket_id").agg(F.array_join(F.transform(ordered, lambda r: r["text"]), "\n").alias("human_text"))


def reply_summary(classified: DataFrame, cap: int = HUMAN_TEXT_CHARS) -> DataFrame:
    """Per ticket: message count, whether a human replied, and human replies in order, cut to ``cap``.

    Messages are sorted once per ticket (by time, then id). Copies of a message
    sit next to each other in that order and are dropped there, so the input may
    still hold redelivered copies. Only the replies that start within the first
    ``cap`` characters of the joined text are collected, each cut to ``cap``
    characters, so what is gathered per ticket stays bounded however long its
    history or its pasted logs.
    """
    w = Window.partitionBy("ticket_id").orderBy("ts", "message_id")
    is_human = F.col("kind") == "human"
    # Characters of the joined text before this reply (each earlier reply plus its newline).
    before = F.sum(F.when(is_human, F.length("text") + 1).otherwise(F.lit(0))).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = (
        classified.withColumn("_prev", F.lag("message_id").over(w))
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("message_id")))
        .withColumn("_keep", is_human & (F.coalesce(before, F.lit(0)) <= cap))
    )
    human = F.when(F.col("_keep"), F.struct("ts", "message_id", F.substring("text", 1, cap).alias("text")))
    agg = rows.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.bool_or(is_human).alias("human_replied"),
        F.array_sort(F.collect_list(human)).alias("h"),
    )
    joined = F.array_join(F.transform("h", lambda s: s["text"]), "\n")
    return agg.select(
        "ticket_id",
        "n_messages",
        "human_replied",
        F.when(F.size("h") > 0, F.substring(joined, 1, cap)).alias("human_text"),
    )


def briefing_context(current: DataFrame, messages: DataFrame, analyses: DataFrame,
                     closed_cap: int = 8, analyses_cap: int = 10, open_msgs: int = 4, msgs_cap: int = 40) -> DataFrame:
    """Per customer: ids of all open tickets, a few closed ones, recent analyses and recent messages.

    Every cap is applied with a window rank before collecting, so no list grows
    with the customer's history except the open-ticket list itself.
    """
    from pyspark.sql import Window

    t = L.normalize_tickets(current).select(
        F.col("email_norm").alias("email"), "ticket_id", "created_at", "is_open"
    ).filter(F.col("email").isNotNull())
    # Each capped list is a rank filter right after its window, which Spark plans
    # as a partial per-partition limit before the shuffle (hot customers stay cheap).
    w_new = Window.partitionBy("email").orderBy(F.col("created_at").desc(), "ticket_id")
    open_t = t.filter(F.col("is_open"))
    closed_t = t.filter(~F.col("is_open")).withColumn("r", F.row_number().over(w_new)).filter(F.col("r") <= closed_cap)
    open_ids = _newest_first_ids(open_t, "open_ids")
    closed_ids = _newest_first_ids(closed_t, "closed_ids")
    tickets = t.select("email").distinct().join(open_ids, "email", "left").join(closed_ids, "email", "left").select(
        "email",
        F.coalesce("open_ids", F.array().cast("array<string>")).alias("open_ids"),
        F.coalesce("closed_ids", F.array().cast("array<string>")).alias("closed_ids"),
    )
    a = analyses.select(C.norm_email("email").alias("email"), "analysis_id", "created_at").filter(F.col("email").isNotNull())
    a = a.join(tickets.select("email"), "email", "left_semi")
    wa = Window.partitionBy("email").orderBy(F.col("created_at").desc(), "analysis_id")
    ana = (
        a.withColumn("r", F.row_number().over(wa)).filter(F.col("r") <= analyses_cap)
        .groupBy("email")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("r", "analysis_id"))), lambda s: s["analysis_id"]).alias("analysis_ids"))
    )
    first_open = (
        open_t.withColumn("tr", F.row_number().over(w_new)).filter(F.col("tr") <= open_msgs).select("email", "ticket_id", "tr")
    )
    # Redelivered copies of a message share its time and id, so they share a dense rank: the cap
    # counts distinct messages, and the copies are dropped in the capped list, not by a shuffle.
    m = messages.select("message_id", "ticket_id", "ts").join(first_open, "ticket_id")
    wm = Window.partitionBy("ticket_id").orderBy(F.col("ts").desc(), F.col("message_id").desc())
    msgs = (
        m.withColumn("r", F.dense_rank().over(wm)).filter(F.col("r") <= msgs_cap)
        .groupBy("email")
        .agg(F.transform(F.array_sort(F.array_distinct(F.collect_list(F.struct("tr", "ts", "message_id")))),
                         lambda s: s["message_id"]).alias("message_ids"))
    )
    empty_long = F.array().cast("array<bigint>")
    return tickets.join(ana, "email", "left").join(msgs, "email", "left").select(
        "email",
        "open_ids",
        "closed_ids",
        F.coalesce("analysis_ids", empty_long).alias("analysis_ids"),
        F.coalesce("message_ids", empty_long).alias("message_ids"),
    )


def briefing_prompts(context: DataFrame, classified: DataFrame) -> DataFrame:
    """``email, context``: the previews of the messages that a customer's context lists, oldest first, one per line."""
    listed = context.select("email", F.explode("message_ids").alias("message_id"))
    lines = classified.select("message_id", "ts", F.concat_ws(": ", "kind", "preview").alias("line"))
    rows = listed.join(lines, "message_id").groupBy("email").agg(F.array_sort(F.collect_set(F.struct("ts", "message_id", "line"))).alias("l"))
    return rows.select("email", F.array_join(F.transform("l", lambda r: r["line"]), "\n").alias("context"))


def _newest_first_ids(tickets: DataFrame, name: str) -> DataFrame:
    key = F.struct((F.lit(0) - F.unix_micros("created_at")).alias("k"), F.col("ticket_id"))
    return tickets.groupBy("email").agg(
        F.transform(F.array_sort(F.collect_list(key)), lambda s: s["ticket_id"]).alias(name)
    )


def external_addresses(addresses, own_domains: list[str]):
    return F.filter(addresses, lambda e: ~C.is_own_domain(e, own_domains))


def attribute_mails(mails: DataFrame, own_domains: list[str]) -> DataFrame:
    """Customer address of each forwarded mail: first external ``From:`` address, else first external one.

    ``ambiguous`` is set when no ``From:`` address is external and several distinct
    external addresses appear.
    """
    from_lines = F.regexp_extract_all(F.col("text"), F.lit(r"(?im)From:[^\n]*"), 0)
    from_addrs = F.flatten(F.transform(from_lines, lambda line: C.emails_in(line)))
    ext_from = external_addresses(from_addrs, own_domains)
    ext_all = F.array_distinct(external_addresses(C.emails_in("text"), own_domains))
    return mails.select(
        "channel",
        "ts",
        F.coalesce(F.try_element_at(ext_from, F.lit(1)), F.try_element_at(ext_all, F.lit(1))).alias("customer"),
        ((F.size(ext_from) == 0) & (F.size(ext_all) > 1)).alias("ambiguous"),
    )


def command_targets(commands: DataFrame, own_domains: list[str]) -> DataFrame:
    """Address named in a command: first external one, else the first even if internal."""
    addrs = C.emails_in("text")
    target = F.coalesce(F.try_element_at(external_addresses(addrs, own_domains), F.lit(1)), F.try_element_at(addrs, F.lit(1)))
    return commands.withColumn("target", target).withColumn(
        "internal", F.when(F.col("target").isNotNull(), C.is_own_domain(F.col("target"), own_domains))
    )


NARRATIVE_KEYS = ["summary", "timeline", "impact", "root_cause", "next_steps"]


def parse_narratives(responses: DataFrame, text_col: str = "response", keys: list[str] | None = None) -> DataFrame:
    """Parse model responses: the text from the first '{' to the last '}' as JSON, one column per key.

    Missing keys read '', white space is collapsed, and an unparseable response
    keeps its row with ``parsed`` false and every section ''. When the span holds
    a JSON object followed by other text, the first object is read.
    """
    keys = keys or NARRATIVE_KEYS
    body = F.regexp_extract(F.col(text_col), r"(?s)(\{.*\})", 1)
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    parsed = F.from_json(F.nullif(body, F.lit("")), schema, {"mode": "PERMISSIVE"})
    valid = F.try_parse_json(F.nullif(body, F.lit(""))).isNotNull()
    out = responses.withColumn("_p", F.when(valid, parsed)).withColumn("parsed", valid)
    for k in keys:
        out = out.withColumn(k, F.coalesce(C.collapse_ws(F.col("_p." + k)), F.lit("")))
    return out.drop("_p")


def scrub_reports(reports: DataFrame, text_col: str = "report") -> DataFrame:
    """Per line: a leading dash becomes a bullet, lines naming a user address are dropped, the rest quoted."""
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(lines, lambda ln: ~(ln.contains("User:") & ln.rlike(C.EMAIL_PATTERN)))
    bulleted = F.transform(kept, lambda ln: F.concat(F.lit("> "), F.regexp_replace(ln, r"^(\s*)-\s*", "$1• ")))
    return reports.withColumn("scrubbed", F.array_join(bulleted, "\n"))
