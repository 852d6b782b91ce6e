"""Column expressions shared by the operators.

Every helper returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the Unicode
# White_Space property plus the four ASCII information separators.
_WS = r"[\s\x{1C}-\x{1F}]"
_TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"
_COLLAPSE_PATTERN = rf"(?U){_WS}+"

# Status words folded by ``status_norm`` (lower-case, after trimming).
CLOSED_WORDS = ["closed", "solved", "resolved", "done"]
OPEN_WORDS = ["open", "pending", "active", "in_progress", "reopened", "needs_review"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Trim Unicode white space (tabs, newlines, no-break spaces) from both ends."""
    return F.regexp_replace(col(c), _TRIM_PATTERN, "")


def collapse_ws(c: str | Column) -> Column:
    """Collapse every run of white space to one space and trim the ends."""
    return utrim(F.regexp_replace(col(c), _COLLAPSE_PATTERN, " "))


def is_blank(c: str | Column) -> Column:
    """True for NULL or a value that is empty after trimming."""
    return F.coalesce(utrim(c) == "", F.lit(True))


def nullif_blank(c: str | Column) -> Column:
    """The trimmed value, or NULL when it is blank."""
    t = utrim(c)
    return F.when(t != "", t)


def norm_email(c: str | Column) -> Column:
    """Customer key: trimmed, lower-cased, blank as NULL."""
    return F.lower(nullif_blank(c))


def upper_trim(c: str | Column) -> Column:
    return F.upper(utrim(c))


def json_string(c: str | Column) -> Column:
    """The value of a JSON string literal; NULL for JSON null, other types, bad JSON or NULL."""
    v = F.try_parse_json(col(c))
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def status_norm(c: str | Column) -> Column:
    """Fold a raw ticket status to closed / open / unknown, leaving others lower-cased."""
    s = F.lower(utrim(c))
    return (
        F.when(s.isNull() | (s == ""), F.lit("unknown"))
        .when(s.isin(CLOSED_WORDS), F.lit("closed"))
        .when(s.isin(OPEN_WORDS), F.lit("open"))
        .otherwise(s)
    )


def local_ts(c: str | Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant (session time zone is UTC)."""
    return F.from_utc_timestamp(col(c), tz)


def local_date(c: str | Column, tz: str) -> Column:
    return F.to_date(local_ts(c, tz))


def ts_lit(value: str) -> Column:
    """A timestamp literal; strings without an offset are read as UTC."""
    return F.to_timestamp(F.lit(value))


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MINUTE", col(start), col(end))


def whole_hours(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("HOUR", col(start), col(end))


def exact_minutes(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes between two instants, at microsecond precision."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(60_000_000.0)


def agent_name(first: str | Column, last: str | Column) -> Column:
    """'first last', or the first name alone when the last name is NULL."""
    return F.when(col(last).isNull(), col(first)).otherwise(F.concat_ws(" ", col(first), col(last)))


def fmt_decimal(c: str | Column, digits: int) -> Column:
    """A number with ``digits`` decimals and no thousands separators."""
    return F.regexp_replace(F.format_number(col(c), digits), ",", "")


def duration_label(secs: str | Column) -> Column:
    """Hours to one decimal below 48 h, else days to one decimal."""
    s = col(secs)
    return F.when(s.isNull(), F.lit(None)).when(
        s < 172800, F.concat(fmt_decimal(s / 3600.0, 1), F.lit(" h"))
    ).otherwise(F.concat(fmt_decimal(s / 86400.0, 1), F.lit(" d")))


def minutes_label(minutes: str | Column, missing: str = "–") -> Column:
    """Minutes as 'Xh Ym' or 'Ym' after rounding half up; NULL as the missing mark."""
    m = F.round(col(minutes)).cast("long")
    return (
        F.when(m.isNull(), F.lit(missing))
        .when(m >= 60, F.format_string("%dh %dm", F.floor(m / 60), F.pmod(m, F.lit(60))))
        .otherwise(F.format_string("%dm", m))
    )


# An address is a maximal run of local-part characters, '@', and a dotted domain.
EMAIL_PATTERN = r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+"


def emails_in(text: str | Column) -> Column:
    """All addresses in a text, lower-cased, in order of appearance."""
    return F.transform(F.regexp_extract_all(col(text), F.lit(EMAIL_PATTERN), 0), lambda e: F.lower(e))


def domain_of(email: Column) -> Column:
    return F.substring_index(email, "@", -1)


def is_own_domain(email: Column, own_domains: list[str]) -> Column:
    """True when the address is at one of the own domains or any of their subdomains."""
    d = F.lower(domain_of(email))
    cond = F.lit(False)
    for own in own_domains:
        own = own.lower()
        cond = cond | (d == own) | d.endswith("." + own)
    return cond
