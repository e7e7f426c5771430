"""Raw tables read as streams, and micro-batch sinks that apply each batch exactly once.

A raw table's Parquet files are read with the file stream source; each new
file becomes part of a micro-batch. Sinks are foreachBatch functions that
write versioned tables (ordermart.sources.store) and record the batch id with
each commit, so a batch replayed after a restart is recognised and skipped.
Progress lives in the query's checkpoint location, which must be on shared
storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.runtime import is_file
from ordermart.sources import store
from ordermart.sources.tables import RAW_TABLES

BatchFn = Callable[[DataFrame, int], None]


def raw_stream(spark: SparkSession, table_path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream. table_path is a folder of Parquet files or one Parquet file."""
    reader = spark.readStream.schema(RAW_TABLES[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, table_path):  # a stream reads folders only
        folder, name = table_path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(table_path)


def run_available(stream: DataFrame, apply: BatchFn, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now through apply, then stop; a rerun resumes from the checkpoint."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or ''} failed: {query.exception()}")


def last_batch(spark: SparkSession, path: str) -> int:
    """Batch id recorded with the latest commit of the table at path, or -1."""
    commit = store.current_commit(spark, path)
    if commit is None or commit[1] is None:
        return -1
    return int(commit[1].split(":", 1)[0])


def before_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The table at path as the batches before this one left it, or None.

    A sink that stores several tables starts from these versions, so a batch
    replayed after a stop between two of its commits gives the same tables.
    """
    commit = store.current_commit(spark, path, F.substring_index("note", ":", 1).cast("long") < batch_id)
    return spark.read.parquet(commit[0]) if commit else None


def batch_note(batch_id: int, detail: str = "") -> str:
    return f"{batch_id}:{detail}"
