"""Landed service response pages → item rows.

A fetcher lands raw response bodies, one row per page. A body is JSON, or an
event stream whose first parseable ``data:`` line holds the JSON. The items are
the top-level array, else the first array found under one of ``ITEM_KEYS``.
Pages are parsed in parallel with native JSON functions; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys under which services return their item arrays, tried in this order.
ITEM_KEYS = ["items", "tickets", "analyses", "results", "data", "rows", "collection"]


def page_json(body_col: str = "body"):
    """The JSON text of a page: the body itself if it parses, else its first parseable ``data:`` line."""
    body = F.col(body_col)
    lines = F.regexp_extract_all(body, F.lit(r"(?m)^data:\s*(.*)$"), 1)
    first_ok = F.try_element_at(F.filter(lines, lambda s: F.try_parse_json(s).isNotNull()), F.lit(1))
    return F.when(F.try_parse_json(body).isNotNull(), body).otherwise(first_ok)


def unwrap_pages(pages: DataFrame, item_schema: T.StructType, body_col: str = "body", keys: list[str] | None = None) -> DataFrame:
    """One row per item across all pages, typed by ``item_schema``, with the page id and item position."""
    keys = keys or ITEM_KEYS
    js = page_json(body_col)
    top = F.when(F.substring(F.ltrim(js), 1, 1) == "[", js)
    under = [F.get_json_object(js, f"$.{k}") for k in keys]
    arrays = [F.when(F.substring(F.ltrim(u), 1, 1) == "[", u) for u in under]
    items_json = F.coalesce(top, *arrays)
    parsed = F.from_json(items_json, T.ArrayType(item_schema))
    return pages.select(
        *[c for c in pages.columns if c != body_col], F.posexplode(parsed).alias("position", "item")
    ).select(*[c for c in pages.columns if c != body_col], "position", "item.*")


TICKET_ITEM = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "_id", "ticket_id", "status", "updated_at")]).add("num", T.LongType())
TICKET_KEYS = ["items", "tickets", "analyses", "results", "data", "rows"]


def ticket_items(pages: DataFrame) -> DataFrame:
    """``ticket_id, num, status, updated_at``: the newest item of each ticket on the pages; items without an id are skipped."""
    ids = F.filter(F.array("id", "_id", "ticket_id"), lambda i: F.coalesce(F.trim(i) != "", F.lit(False)))
    items = unwrap_pages(pages.select("body"), TICKET_ITEM, keys=TICKET_KEYS)
    newest = F.max(F.struct(F.try_to_timestamp("updated_at").alias("updated_at"), "num", "status")).alias("newest")
    return (
        items.select(F.get(ids, F.lit(0)).alias("ticket_id"), "num", "status", "updated_at")
        .filter(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id").agg(newest)
        .select("ticket_id", "newest.num", "newest.status", "newest.updated_at")
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body holds no JSON, with a reason."""
    reason = F.when(F.trim(F.coalesce("body", F.lit(""))) == "", F.lit("empty body")).otherwise(F.lit("no valid JSON"))
    return pages.filter(page_json().isNull()).withColumn("reason", reason)


def cut_off_fetches(pages: DataFrame) -> DataFrame:
    """``fetch_id, page_no, next_cursor`` of fetches whose last page says that more pages follow."""
    following = F.get_json_object(page_json(), "$.next_cursor")
    last = F.max(F.struct("page_no", following.alias("next_cursor"))).alias("last")
    return pages.groupBy("fetch_id").agg(last).select("fetch_id", "last.*").filter(F.col("next_cursor").isNotNull())
