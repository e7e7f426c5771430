"""Models under lasting names: any later session reads them by name from the warehouse folder.

The register is an append-only table in the warehouse. A view is registered by the
staging model that defines it and is computed from the raw tables as they are when it is
read. A table is registered by its folder and keeps what was last built. Publishing a
name again replaces it. No metastore or database is needed.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.dedup import latest_per_key
from ordermart.plans import marts, pipeline, staging
from ordermart.runtime import path_exists
from ordermart.sources import loader, store

VIEW, TABLE = "view", "table"
REGISTER_SCHEMA = "layer string, model string, kind string, published_ns bigint"


def _register(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/_published"


def register(spark: SparkSession, warehouse: str, layer: str, models: Sequence[str], kind: str) -> None:
    rows = [(layer, model, kind, time.time_ns()) for model in models]
    spark.createDataFrame(rows, REGISTER_SCHEMA).coalesce(1).write.mode("append").parquet(_register(warehouse))


def published(spark: SparkSession, warehouse: str) -> DataFrame:
    """The published names: layer, model, kind."""
    if not path_exists(spark, _register(warehouse)):
        return spark.createDataFrame([], REGISTER_SCHEMA).drop("published_ns")
    entries = spark.read.schema(REGISTER_SCHEMA).parquet(_register(warehouse))
    return latest_per_key(entries, ["model"], [entries["published_ns"].desc()]).drop("published_ns")


def publish(spark: SparkSession, warehouse: str) -> None:
    """Check the staging models and build the marts over the warehouse's raw tables, then publish both."""
    raw = loader.raw_catalog(spark, warehouse)
    pipeline.build_staging(spark, raw)
    register(spark, warehouse, pipeline.STAGING, list(staging.MODELS), VIEW)
    pipeline.build_marts(spark, staging.build_all(raw), warehouse)
    register(spark, warehouse, pipeline.MARTS, marts.MART_NAMES, TABLE)


def read(spark: SparkSession, warehouse: str, model: str) -> DataFrame:
    """A published model by name. Raises LookupError if nothing is published under it."""
    entry = published(spark, warehouse).where(f"model = '{model}'").first() if model.isidentifier() else None
    if entry is None:
        raise LookupError(f"no model {model!r} is published in {warehouse}")
    if entry["kind"] == TABLE:
        return store.read_table(spark, pipeline.mart_path(warehouse, model))
    return staging.build_all(loader.raw_catalog(spark, warehouse))[model]


def attach(spark: SparkSession, warehouse: str) -> list[str]:
    """Make every published model a view of this session, for SQL; returns their names."""
    names = sorted(r["model"] for r in published(spark, warehouse).collect())
    for name in names:
        store.publish_view(read(spark, warehouse, name), name)
    return names
