"""Long arrays in columns, handled in blocks by built-in functions, so that time grows with their length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items handled together.
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def block_starts(items: Column) -> Column:
    """Where each block of a list begins, counted from 1."""
    return F.filter(F.sequence(F.lit(1), F.size(items) + 1, F.lit(BLOCK)), lambda start: start <= F.size(items))


def sums(numbers: Column) -> Column:
    """The sum of each number and all before it. Every step copies the list so far, so lists should be short."""
    state = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<bigint>").alias("sums"))

    def step(done: Column, number: Column) -> Column:
        total = done["total"] + number
        return F.struct(total.alias("total"), F.array_append(done["sums"], total).alias("sums"))

    return F.aggregate(numbers, state, step, lambda done: done["sums"])


def long_sums(numbers: Column) -> Column:
    """As sums, for lists of any length: blocks are summed up apart and moved on by the totals before them."""

    def move(blocks: Column) -> Column:
        totals = sums(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return let(totals, lambda before: F.flatten(F.transform(blocks, lambda block, i: F.transform(block, lambda x: x + F.coalesce(F.get(before, i - 1), F.lit(0))))))

    def cut(numbers: Column) -> Column:
        return let(F.transform(block_starts(numbers), lambda start: sums(F.slice(numbers, start, BLOCK))), move)

    return let(numbers, cut)
