"""Caller-supplied text functions applied per row, with bounded input and a fallback.

This is the one place where Python runs per row: a text function (for example a
summarizer or a model client) cannot be expressed as a column expression. Rows
travel to Python in Arrow batches through ``mapInPandas``; the input is cut to
``max_chars`` first, and a row whose call raises or returns nothing takes its
fallback, so one bad row never fails the task.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_CONTEXT_CHARS = 6000


def enrich_text(df: DataFrame, fn: Callable[[str], str], input_col: str, fallback_col: str,
                output_col: str = "enriched", max_chars: int = MAX_CONTEXT_CHARS) -> DataFrame:
    """Adds ``output_col`` = ``fn(input[:max_chars])``, or the fallback when ``fn`` fails; ``used_fallback`` says which."""
    bounded = df.withColumn("_ctx", F.substring(F.col(input_col), 1, max_chars))
    schema = T.StructType(
        bounded.schema.fields
        + [T.StructField(output_col, T.StringType()), T.StructField("used_fallback", T.BooleanType())]
    )

    def run(batches):
        for pdf in batches:
            outs, flags = [], []
            for ctx, fb in zip(pdf["_ctx"], pdf[fallback_col]):
                try:
                    value = fn(ctx) if ctx is not None else None
                except Exception:
                    value = None
                ok = isinstance(value, str) and value.strip() != ""
                outs.append(value if ok else fb)
                flags.append(not ok)
            pdf[output_col] = outs
            pdf["used_fallback"] = flags
            yield pdf

    return bounded.mapInPandas(run, schema).drop("_ctx")


_SENTENCE = re.compile(r"(.+?[.!?])(\s|$)", re.S)


def first_sentence(text: str, limit: int = 200) -> str:
    """A deterministic extractive summary: the first sentence, at most ``limit`` characters.

    Raises on empty text, which exercises the fallback path.
    """
    text = " ".join(text.split())
    if not text:
        raise ValueError("empty context")
    m = _SENTENCE.match(text)
    return (m.group(1) if m else text)[:limit]
