"""Spans of pattern matches in a text, in code points, by built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.llm.lists import let, long_sums

SPAN = "struct<start:bigint,end:bigint,kind:string,hit:string>"


def find(text: Column, kind: str, pattern: str) -> Column:
    """array of (start, end exclusive, kind, hit) of a pattern's leftmost non-overlapping matches, in order.

    The text between matches comes from a split and the matches from an extraction, so the running
    sum of their lengths gives every position.
    """
    nothing = F.array().cast(f"array<{SPAN}>")
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))

    def place(parts: Column) -> Column:
        ends = long_sums(F.transform(parts, lambda part: part["gap"] + F.length(part["hit"])))
        span = lambda part, end: F.struct((end - F.length(part["hit"])).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["hit"].alias("hit"))
        return F.zip_with(parts, ends, span)

    found = let(F.filter(parts, lambda part: part["hit"].isNotNull()), place)
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Spans sorted by start, then kind in the given order."""
    key = lambda span: F.struct(span["start"].alias("start"), F.array_position(F.lit(kinds), span["kind"]).alias("rank"), span["end"].alias("end"), span["kind"].alias("kind"))
    return F.array_sort(F.transform(spans, key))


def told(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlaps_any(span: Column, spans: Column) -> Column:
    return F.exists(spans, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
