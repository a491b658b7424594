"""Column expressions shared by the operators.  Every helper returns a ``Column`` built
from built-in Spark functions, so it stays inside whole-stage code generation."""

from tidewater.functions.columns import (
    amount_words,
    div_or_null,
    iso_timestamp,
    severity_label,
    strip_ws,
    surrogate_key,
    title_status,
    window_bounds,
)

__all__ = [
    "amount_words",
    "div_or_null",
    "iso_timestamp",
    "severity_label",
    "strip_ws",
    "surrogate_key",
    "title_status",
    "window_bounds",
]
