"""Loading landing CSV files into raw tables, once per file.

Layout under a warehouse folder:

    <warehouse>/_load_ledger/<table>/  append-only log of the table's load and reset events
    <warehouse>/<table>/<batch>/       Parquet rows written by one load of a table

A file is identified by its path, length and modification time. A load lists
the table's landing files, drops those the ledger already records (a left
anti-join), parses the rest in one Spark read, stamps lineage, writes the
accepted rows into a new batch folder and only then appends the files to the
ledger. Raw tables are read through the ledger, so a batch whose load stopped
before its ledger entry is never visible: a retried load writes a fresh batch
and the table ends as if each file had been loaded exactly once. Emptying a
table appends a reset event; batches recorded before it stop counting. No data
file is deleted.

Rows can also be appended without a file, and taken out again: a rewrite stores the
affected batches anew and marks the old ones as replaced. The files stay recorded as
loaded, so a later load does not bring the rows back.

The row path has no shuffle: parse, filter, stamp and write run in the scan's
tasks, split across files (and within files unless the table holds quoted
multi-line text). Tables load concurrently; each has its own ledger folder, so
no two writers ever append to the same folder.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.runtime import made_folder, path_exists, remove_own_folder
from ordermart.sources.csv import VALID, read_csv, stamp
from ordermart.sources.tables import RAW_TABLES, TableSpec

LEDGER = "_load_ledger"
LOADED, SKIPPED, EMPTY, ERROR = "loaded", "skipped", "empty", "error"
APPENDED, REWRITTEN, REPLACED = "append", "rewrite", "replaced"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified_ns", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("loaded_at", T.StringType()),
        T.StructField("recorded_ns", T.LongType()),
    ]
)

RESULT_SCHEMA = "table_name string, rows_loaded bigint, rows_rejected bigint, status string, error string"


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    rows_loaded: int
    rows_rejected: int
    status: str
    error: str | None = None


class UnknownTable(ValueError):
    pass


def _ledger_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{LEDGER}/{table}"


def ledger(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """The table's ledger events (empty when nothing was loaded yet)."""
    path = _ledger_path(warehouse, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _append_ledger(spark: SparkSession, warehouse: str, table: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(_ledger_path(warehouse, table))


def active_events(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Events of a table recorded after its latest reset."""
    events = ledger(spark, warehouse, table).where(F.col("event") != "reset")
    last_reset = ledger(spark, warehouse, table).where(F.col("event") == "reset").agg(F.max("recorded_ns")).collect()[0][0]
    return events if last_reset is None else events.where(F.col("recorded_ns") > F.lit(last_reset))


def active_loads(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Load events of a table recorded after its latest reset."""
    return active_events(spark, warehouse, table).where(F.col("event") == "load")


def active_batches(spark: SparkSession, warehouse: str, table: str) -> list[str]:
    """The batches that make up a table now: loaded, appended or rewritten, and not replaced since."""
    events = active_events(spark, warehouse, table).where(F.col("batch").isNotNull()).select("event", "batch").distinct().collect()
    return sorted({r["batch"] for r in events} - {r["batch"] for r in events if r["event"] == REPLACED})


def create_missing_tables(spark: SparkSession, warehouse: str, tables: Sequence[str] | None = None) -> list[str]:
    """Create an empty table folder, with its schema, for each raw table that has none."""
    created = []
    for name in tables or RAW_TABLES:
        folder = f"{warehouse.rstrip('/')}/{name}/empty"
        if not path_exists(spark, f"{warehouse.rstrip('/')}/{name}"):
            spark.createDataFrame([], RAW_TABLES[name].schema).write.parquet(folder)
            created.append(name)
    return created


def raw_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A raw table as recorded by the ledger: the union of its active batches."""
    spec = RAW_TABLES[table]
    batches = active_batches(spark, warehouse, table)
    if not batches:
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(*[f"{warehouse.rstrip('/')}/{table}/{b}" for b in batches])


def raw_catalog(spark: SparkSession, warehouse: str):
    """Reader of ledger-backed raw tables, usable wherever a raw reader is expected."""

    def read(name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(f"unknown raw table {name!r}")
        return raw_table(spark, warehouse, name)

    return read


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Landing files under source: path, length, modified_ns.

    source is a .csv file, a folder named like one that holds its parts, or a folder of .csv files.

    Only file metadata is read; the binary content column is pruned.
    """
    reader = spark.read.format("binaryFile")
    if not source.endswith(".csv"):
        reader = reader.option("pathGlobFilter", "*.csv")
    return reader.load(source).select(
        "path",
        "length",
        (F.unix_micros(F.col("modificationTime")) * 1000).alias("modified_ns"),
    )


def _batch_id(table: str, files: list[tuple[str, int, int]]) -> str:
    digest = hashlib.sha1(repr((table, sorted(files))).encode()).hexdigest()[:16]
    return f"batch-{digest}-{uuid.uuid4().hex[:8]}"


def load_table(
    spark: SparkSession,
    spec: TableSpec,
    source: str,
    warehouse: str,
    loaded_at: str,
) -> LoadResult:
    """Load the files under source that the ledger does not record yet into the table's new batch."""
    if not path_exists(spark, source):
        return LoadResult(spec.name, 0, 0, ERROR, "file not found")
    files = list_files(spark, source)
    seen = active_loads(spark, warehouse, spec.name).select("path", "length", "modified_ns")
    new_files = [(r["path"], int(r["length"]), int(r["modified_ns"])) for r in files.join(seen, ["path", "length", "modified_ns"], "left_anti").collect()]
    if not new_files:
        return LoadResult(spec.name, 0, 0, SKIPPED)

    batch = _batch_id(spec.name, new_files)
    parsed = read_csv(spark, [p for p, _, _ in new_files], spec)
    counts = Observation(f"load-{batch}")
    observed = parsed.observe(
        counts,
        F.count_if(F.col(VALID)).alias("accepted"),
        F.count_if(~F.col(VALID)).alias("rejected"),
    )
    accepted = stamp(observed.where(F.col(VALID)), loaded_at).drop(VALID)
    accepted.write.mode("errorifexists").parquet(made_folder(f"{warehouse.rstrip('/')}/{spec.name}/{batch}"))
    rows, rejected = int(counts.get["accepted"]), int(counts.get["rejected"])

    now = time.time_ns()
    _append_ledger(
        spark,
        warehouse,
        spec.name,
        [(spec.name, "load", p, n, m, batch, rows, rejected, loaded_at, now) for p, n, m in new_files],
    )
    return LoadResult(spec.name, rows, rejected, LOADED if rows + rejected > 0 else EMPTY)


def append_rows(spark: SparkSession, warehouse: str, table: str, rows: DataFrame) -> None:
    """Add stamped rows to a raw table as a batch of their own."""
    batch = f"append-{uuid.uuid4().hex}"
    rows.select(*RAW_TABLES[table].schema.names).write.parquet(made_folder(f"{warehouse.rstrip('/')}/{table}/{batch}"))
    _append_ledger(spark, warehouse, table, [(table, APPENDED, None, None, None, batch, None, None, None, time.time_ns())])


def remove_rows(spark: SparkSession, warehouse: str, table: str, keep: Callable[[DataFrame], DataFrame]) -> tuple[int, int, list[str]]:
    """Store a table without the rows that keep drops; batches without such rows stay as they are.

    keep is a filter over the table's rows. Returns the rows before and after, and the folders
    of replaced batches that other runs wrote: nothing reads them any more, and the caller
    should delete them. Those of this run are deleted.
    """
    batch = F.element_at(F.split("_metadata.file_path", "/"), -2)
    rows = raw_table(spark, warehouse, table)
    batches = active_batches(spark, warehouse, table)
    if not batches:
        return 0, 0, []
    tagged = rows.withColumn("_batch", batch)
    count = lambda df: {r["_batch"]: r["count"] for r in df.groupBy("_batch").count().collect()}  # one row per batch
    before, after = count(tagged), count(keep(tagged))
    hit = sorted(b for b, n in before.items() if after.get(b, 0) < n)
    if hit:
        folder = f"{warehouse.rstrip('/')}/{table}"
        fresh = f"rewrite-{uuid.uuid4().hex}"
        kept = keep(spark.read.schema(rows.schema).parquet(*[f"{folder}/{b}" for b in hit]))
        kept.write.parquet(made_folder(f"{folder}/{fresh}"))
        now = time.time_ns()
        events = [(REPLACED, b) for b in hit] + [(REWRITTEN, fresh)]
        _append_ledger(spark, warehouse, table, [(table, event, None, None, None, b, None, None, None, now) for event, b in events])
        left = [f"{folder}/{b}" for b in hit if not remove_own_folder(spark, f"{folder}/{b}")]
    return sum(before.values()), sum(after.values()), left if hit else []


def _resolve(tables: Sequence[str] | None) -> list[str]:
    names = list(tables) if tables else list(RAW_TABLES)
    unknown = [t for t in names if t not in RAW_TABLES]
    if unknown:
        raise UnknownTable(f"unknown raw tables: {', '.join(unknown)}")
    return names


def default_sources(landing: str) -> dict[str, str]:
    """Each table's landing file: <landing>/<file name of the table>."""
    return {name: f"{landing.rstrip('/')}/{spec.file_name}" for name, spec in RAW_TABLES.items()}


def load_all(
    spark: SparkSession,
    sources: Mapping[str, str],
    warehouse: str,
    loaded_at: str,
    tables: Sequence[str] | None = None,
    parallelism: int = 4,
) -> list[LoadResult]:
    """Load the chosen tables (all by default), up to parallelism at a time.

    One table's failure does not stop the others. Results keep the order of tables.
    """
    names = _resolve(tables)
    create_missing_tables(spark, warehouse, names)

    def one(name: str) -> LoadResult:
        try:
            return load_table(spark, RAW_TABLES[name], sources[name], warehouse, loaded_at)
        except Exception as exc:
            return LoadResult(name, 0, 0, ERROR, f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(names)))) as pool:
        return list(pool.map(one, names))


def reset_tables(spark: SparkSession, warehouse: str, tables: Sequence[str]) -> None:
    """Empty tables by recording a reset: their earlier batches and load history stop counting."""
    now = time.time_ns()
    for t in tables:
        _append_ledger(spark, warehouse, t, [(t, "reset", None, None, None, None, None, None, None, now)])


def reload_tables(
    spark: SparkSession,
    sources: Mapping[str, str],
    warehouse: str,
    loaded_at: str,
    tables: Sequence[str],
) -> list[LoadResult]:
    """Empty each chosen table and load its files in full, whatever the history.

    A table whose reset fails reports an error and loads nothing.
    """
    names = _resolve(tables)
    results = []
    for name in names:
        try:
            reset_tables(spark, warehouse, [name])
        except Exception as exc:
            results.append(LoadResult(name, 0, 0, ERROR, f"reset failed: {type(exc).__name__}: {exc}"))
            continue
        results.extend(load_all(spark, sources, warehouse, loaded_at, [name]))
    return results


def results_frame(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.rows_loaded, r.rows_rejected, r.status, r.error) for r in results], RESULT_SCHEMA
    )


def load_summary(results: DataFrame) -> DataFrame:
    """Totals over load results and a run outcome that fails on any error."""
    return results.agg(
        F.count(F.lit(1)).alias("tables"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.count_if(F.col("status") == LOADED).alias("tables_loaded"),
        F.count_if(F.col("status") == SKIPPED).alias("tables_skipped"),
        F.count_if(F.col("status") == EMPTY).alias("tables_empty"),
        F.count_if(F.col("status") == ERROR).alias("tables_error"),
    ).withColumn("success", F.col("tables_error") == 0)


class LoadFailed(RuntimeError):
    pass


def enforce(results: Sequence[LoadResult]) -> None:
    """Raise LoadFailed naming the tables whose load errored."""
    failed = [r.table_name for r in results if r.status == ERROR]
    if failed:
        raise LoadFailed("load failed for tables: " + ", ".join(failed))
