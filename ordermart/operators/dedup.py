"""Keep the top row of each group.

Both operators are a row_number window filtered to the first rows. Catalyst
plans that as a WindowGroupLimit on each side of the shuffle, so every map task
keeps only its own top rows per key before anything moves: a key holding a
large share of the rows costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_number"


def _ordering(order_by: Sequence[Column], tiebreak: Sequence[str]) -> list[Column]:
    return list(order_by) + [F.col(c).asc_nulls_last() for c in tiebreak]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the first by order_by, then by tiebreak columns ascending.

    The tiebreak makes the choice among rows tied on order_by reproducible, so
    every job that deduplicates the same input keeps the same rows.
    """
    w = Window.partitionBy(*keys).orderBy(*_ordering(order_by, tiebreak))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    n: int,
    order_by: Sequence[Column],
    tiebreak: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The first n rows of each group, numbered 1..n in rank_col."""
    w = Window.partitionBy(*group).orderBy(*_ordering(order_by, tiebreak))
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= n)
