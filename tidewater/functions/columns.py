"""Scalar column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date and time ending in ``Z``, ``+00:00`` or no zone (read as UTC).

    Anything else gives null, a time without a date too.  The session zone is UTC.
    """
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), F.try_to_timestamp(text))


def is_one_json_value(text: Column) -> Column:
    """Whether a text holds one JSON value and nothing after it.

    Spark's parsers stop at the end of the first value.  In an array, text that trails the
    value shows in the array's length, unless it closes the array itself.  No text can do
    that both where the array ends and where another value follows.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & (~F.contains(text, F.lit("]")) | followed), F.lit(False))


def strict_json(text: Column) -> Column:
    """The text as a variant, or null if it isn't exactly one JSON value."""
    return F.when(is_one_json_value(text), F.try_parse_json(text))


def window_bounds(ts: Column | str, seconds: int) -> Column:
    """Epoch-aligned, half-open tumbling window of ``seconds`` as a struct(start, end).

    Built on ``window()`` so the same expression works on a watermarked stream.
    """
    return F.window(ts, f"{int(seconds)} seconds")


def div_or_null(a: Column, b: Column) -> Column:
    """a / b as a double, null when b is 0 or null."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def amount_words(amount: Column) -> Column:
    """Thousands separators and no decimals, rounded half to even: 250000.5 -> '250,000'."""
    return F.format_number(amount, 0)


# Severity markers shown in the alert feed.
SEVERITY_MARKERS = {"HIGH": "🔴", "MEDIUM": "🟠", "LOW": "🟡"}
DEFAULT_MARKER = "⚪"


def severity_label(severity: Column) -> Column:
    marker = F.lit(DEFAULT_MARKER)
    for level, mark in reversed(list(SEVERITY_MARKERS.items())):
        marker = F.when(severity == level, F.lit(mark)).otherwise(marker)
    return F.concat_ws(" ", marker, F.coalesce(severity, F.lit("None")))


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space of any script (no-break spaces too)."""
    return F.regexp_replace(text, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def title_status(text: Column) -> Column:
    """Trim, then upper-case the first letter of each space-separated word and lower-case the rest."""
    return F.initcap(F.trim(text))


def surrogate_key(*cols: Column) -> Column:
    """Lower-case md5 hex of the values as text joined by '-' (null spelled '_null_')."""
    parts = [F.coalesce(c.cast("string"), F.lit("_null_")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
