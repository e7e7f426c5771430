"""Exact ranks over a global order without funnelling all rows into one task.

A window with an ORDER BY and no PARTITION BY runs in a single task. Instead,
the values are reduced to distinct values with their counts, cut into value
ranges at approximate quantiles (so ranges hold similar numbers of distinct
values), ranked within each range by a partitioned window, and offset by the
rows of all lower ranges. Several measures are ranked together by stacking
them, so the whole ranking costs two small driver round trips: the range cuts
(one array per measure) and the range totals (one row per measure and range).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64
MEASURE, VALUE, ROWS, BELOW = "_measure", "_value", "rows", "below"


def count_below_many(
    df: DataFrame, columns: Sequence[str], ranges: int = DEFAULT_RANGES
) -> tuple[DataFrame, dict[int, int]]:
    """For each numeric column i, its distinct non-NULL values with row counts and rows strictly below.

    Returns a frame of (_measure = i, _value, rows, below) and the counted rows per measure.
    """
    spark = df.sparkSession
    stacked = None
    for i, c in enumerate(columns):
        part = df.where(F.col(c).isNotNull()).select(F.lit(i).alias(MEASURE), F.col(c).cast("double").alias(VALUE))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy(MEASURE, VALUE).agg(F.count(F.lit(1)).alias(ROWS))

    probs = [k / ranges for k in range(1, ranges)]
    cut_rows = counts.groupBy(MEASURE).agg(F.percentile_approx(VALUE, probs, 4 * ranges).alias("_cuts")).collect()
    cuts = {int(r[MEASURE]): sorted(set(r["_cuts"])) for r in cut_rows}
    bucket = F.lit(0)
    for m, values in cuts.items():
        in_range = F.size(F.filter(F.array(*[F.lit(float(v)) for v in values]), lambda v: v <= F.col(VALUE)))
        bucket = F.when(F.col(MEASURE) == m, in_range).otherwise(bucket)
    bucketed = counts.withColumn("_range", bucket)

    totals = sorted(
        (int(r[MEASURE]), int(r["_range"]), int(r["_rows"]))
        for r in bucketed.groupBy(MEASURE, "_range").agg(F.sum(ROWS).alias("_rows")).collect()
    )
    offsets, running = [], {}
    for m, rng, n in totals:
        offsets.append((m, rng, running.get(m, 0)))
        running[m] = running.get(m, 0) + n
    offset_df = spark.createDataFrame(offsets or [(0, 0, 0)], f"{MEASURE} int, _range int, _offset long")
    within = Window.partitionBy(MEASURE, "_range").orderBy(VALUE).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        bucketed.join(F.broadcast(offset_df), [MEASURE, "_range"], "left")
        .withColumn(BELOW, (F.col("_offset") + F.coalesce(F.sum(ROWS).over(within), F.lit(0))).cast("long"))
        .select(MEASURE, VALUE, ROWS, BELOW)
    )
    return ranked, running


def count_below(df: DataFrame, value: str, ranges: int = DEFAULT_RANGES) -> tuple[DataFrame, int]:
    """Distinct non-NULL values of one numeric column with their row count and rows strictly below."""
    ranked, totals = count_below_many(df, [value], ranges)
    return ranked.select(F.col(VALUE).alias(value), ROWS, BELOW), totals.get(0, 0)
