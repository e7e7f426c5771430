"""Raw-layer monitoring: repeats, load volume, column profiles.

Every report is one row per table (or per table and column, or per load), so
results are unions of small aggregates; nothing but those rows is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.tables import LOADED_AT, RAW_KEYS, RAW_TABLES

Reader = Callable[[str], DataFrame]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_summary(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """rows, distinct_rows, null_keys, repeated_keys and multi_load_keys of one raw table.

    Whole rows are grouped once (repeats collapse in the map-side partial
    aggregation), then by key, then into one row that holds all five figures.
    """
    any_null = reduce(or_, (F.col(k).isNull() for k in keys))
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        (F.min(LOADED_AT) < F.max(LOADED_AT)).alias("_loads_differ"),
    )
    repeated = ~any_null & (F.col("_rows") > 1)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return per_key.agg(
        F.lit(table).alias("table_name"),
        total("_rows").alias("rows"),
        total("_distinct").alias("distinct_rows"),
        total(F.when(any_null, F.col("_rows"))).alias("null_keys"),
        F.count_if(repeated).alias("repeated_keys"),
        F.count_if(repeated & F.col("_loads_differ")).alias("multi_load_keys"),
    )


def raw_duplicate_report(read: Reader, tables: Sequence[str] | None = None) -> DataFrame:
    """Per raw table: rows, exact repeated rows, NULL keys and keys present more than once."""
    names = list(tables or RAW_TABLES)
    return _union([duplicate_summary(read(t), t, RAW_KEYS[t]) for t in names])


def load_volume_by_day(read: Reader, tables: Sequence[str] | None = None) -> DataFrame:
    """Rows and distinct source files per raw table and load time."""
    names = list(tables or RAW_TABLES)
    return _union(
        [
            read(t)
            .groupBy(F.col("_loaded_at").alias("loaded_at"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_source_file").alias("source_files"))
            .select(F.lit(t).alias("table_name"), "loaded_at", "rows", "source_files")
            for t in names
        ]
    )


LG_K = 14


def distinct_sketch(c: str, lg_k: int = LG_K):
    """Estimated distinct non-NULL values of a column: a DataSketches HLL sketch.

    Its buffer is one compact binary value, so many columns can share one
    aggregation; relative standard error is about 1.04 / sqrt(2^lg_k), and
    small cardinalities are counted almost exactly.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_k))


def column_profile(df: DataFrame, table: str, lg_k: int = LG_K) -> DataFrame:
    """Per column: rows, exact NULL count, and distinct non-NULL values (HLL sketch estimate), in one pass over the table."""
    profile = lambda c: F.struct(
        F.lit(c).alias("column_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(c).isNull()).alias("nulls"),
        F.coalesce(distinct_sketch(c, lg_k), F.lit(0).cast("bigint")).alias("distinct_estimate"),
    )
    return df.agg(F.array(*map(profile, df.columns)).alias("_columns")).select(F.lit(table).alias("table_name"), F.inline("_columns"))


def approx_column_profile(read: Reader, tables: Sequence[str] | None = None, lg_k: int = LG_K) -> DataFrame:
    """Column profiles of every raw table, lineage columns included."""
    names = list(tables or RAW_TABLES)
    return _union([column_profile(read(t), t, lg_k) for t in names])
