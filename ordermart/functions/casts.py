"""Strict casts from raw text.

Raw tables hold text. Staging types it, and a value that does not parse must
fail the job rather than become NULL. The casts below fail loudly whatever the
session's ANSI setting is: they try the cast and raise when a non-NULL input
gave a NULL result. All of it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strict(raw: Column, typed: Column, label: str, kind: str) -> Column:
    message = F.concat(F.lit(f"cannot read {label} as {kind}: '"), raw, F.lit("'"))
    return F.when(raw.isNull() | typed.isNotNull(), typed).otherwise(F.raise_error(message))


def to_long(raw: Column | str, label: str | None = None) -> Column:
    """Integer text to long, rounding half away from zero ('41.0' -> 41, '3.5' -> 4)."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    typed = raw.try_cast("decimal(38,0)").try_cast("long")
    return _strict(raw, typed, label or "value", "an integer")


def to_double(raw: Column | str, label: str | None = None) -> Column:
    """Decimal text to a 64-bit float."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return _strict(raw, raw.try_cast("double"), label or "value", "a number")


def to_timestamp(raw: Column | str, label: str | None = None) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to a zoneless timestamp."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return _strict(raw, raw.try_cast("timestamp_ntz"), label or "value", "a timestamp")
