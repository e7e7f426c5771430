"""The daily pipeline: load, gate, build, test; and the build of each layer.

A failed step stops the steps after it. The gate stores its rule results
before it stops the run, and marts are only replaced by a successful build, so
a failed gate leaves the published marts as they were.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import quality, source_tests
from ordermart.plans import marts, staging
from ordermart.sources import loader, store
from ordermart.sources.tables import RawReader

STAGING, MARTS, BOTH = "staging", "marts", "both"
STEPS = ("load", "gate", "build", "test")
SUCCEEDED, FAILED, NOT_RUN = "succeeded", "failed", "not_run"


def verify_typed(df: DataFrame) -> int:
    """Count the rows of a model while evaluating every column, so a bad cast fails here.

    A plain count would let the optimizer prune the casts away; a hash needs every value.
    """
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*df.columns)).alias("_all")).collect()[0]
    return int(row["rows"])


def build_staging(spark: SparkSession, raw: RawReader) -> DataFrame:
    """Build and check all seven staging models, then publish them as views by name.

    Nothing is published unless every model typed cleanly. Returns model, row_count.
    """
    models = staging.build_all(raw)
    counts = [(name, verify_typed(models[name])) for name in models]
    for name in models:
        store.publish_view(models[name], name)
    return spark.createDataFrame(counts, "model string, row_count bigint")


def mart_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/marts/{name}"


def build_marts(spark: SparkSession, stg: Mapping[str, DataFrame], warehouse: str) -> DataFrame:
    """Rebuild the four marts in full as new committed table versions. Returns mart, row_count."""
    built = marts.build_all(stg)
    counts = [(name, store.publish_table(built[name], mart_path(warehouse, name))) for name in marts.MART_NAMES]
    return spark.createDataFrame(counts, "mart string, row_count bigint")


def read_mart(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return store.read_table(spark, mart_path(warehouse, name))


def build_layer(spark: SparkSession, raw: RawReader, warehouse: str, layer: str = BOTH) -> DataFrame:
    """Build staging, marts or both. Returns model or mart names with their row counts, as layer, name, row_count."""
    if layer not in (STAGING, MARTS, BOTH):
        raise ValueError(f"layer must be staging, marts or both, not {layer!r}")
    out = []
    if layer in (STAGING, BOTH):
        out.append(build_staging(spark, raw).select(F.lit(STAGING).alias("layer"), F.col("model").alias("name"), "row_count"))
    if layer in (MARTS, BOTH):
        stg = staging.build_all(raw)
        out.append(build_marts(spark, stg, warehouse).select(F.lit(MARTS).alias("layer"), F.col("mart").alias("name"), "row_count"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def history_path(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/check_history"


def validate_checkpoint(
    raw: RawReader,
    warehouse: str,
    run_name: str,
    row_bounds: Mapping[str, tuple[int | None, int | None]] | None = None,
    enforce: bool = True,
) -> DataFrame:
    """Run the five raw suites, append the results to the check history, then gate.

    Returns this run's stored rule results; with enforce, raises GateFailed
    naming every failed suite after the results are stored.
    """
    results = quality.run_checkpoint(raw, quality.raw_suites(row_bounds), run_name)
    history = quality.store_results(results, history_path(warehouse))
    stored = history.where(F.col("run_name") == run_name)
    if enforce:
        quality.enforce(stored)
    return stored


@dataclass
class RunReport:
    outcomes: dict[str, str] = field(default_factory=lambda: {s: NOT_RUN for s in STEPS})
    error: Exception | None = None

    @property
    def failed_step(self) -> str | None:
        return next((s for s in STEPS if self.outcomes[s] == FAILED), None)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(s, self.outcomes[s]) for s in STEPS], "step string, outcome string")


class RunFailed(RuntimeError):
    def __init__(self, report: RunReport):
        self.report = report
        super().__init__(f"daily run failed at step {report.failed_step}: {report.error}")


def daily_run(
    spark: SparkSession,
    sources: Mapping[str, str],
    warehouse: str,
    loaded_at: str,
    run_name: str,
    row_bounds: Mapping[str, tuple[int | None, int | None]] | None = None,
    tables: Sequence[str] | None = None,
    raise_on_failure: bool = True,
) -> RunReport:
    """Load the landing files once, gate the raw tables, build staging and marts, run source tests."""
    report = RunReport()
    raw = loader.raw_catalog(spark, warehouse)

    def step(name, fn):
        try:
            fn()
        except Exception as exc:
            report.outcomes[name] = FAILED
            report.error = exc
            return False
        report.outcomes[name] = SUCCEEDED
        return True

    ok = step("load", lambda: loader.enforce(loader.load_all(spark, sources, warehouse, loaded_at, tables)))
    ok = ok and step("gate", lambda: validate_checkpoint(raw, warehouse, run_name, row_bounds, enforce=True))
    ok = ok and step("build", lambda: build_layer(spark, raw, warehouse, BOTH).collect())
    ok = ok and step("test", lambda: source_tests.enforce(source_tests.run_source_tests(raw)))
    if not ok and raise_on_failure:
        raise RunFailed(report)
    return report
