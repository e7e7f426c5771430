"""Publishing models: staging as session views, marts as versioned tables.

A mart is rebuilt in full into a new version folder; only after the write has
succeeded is the version recorded in the table's commit log. Readers take the
latest committed version, so a failed rebuild leaves the previous content
readable, and a mart is never the union of two builds. Superseded versions stay
readable until they are removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermart.runtime import made_folder, path_exists, remove_own_folder

COMMITS = "_commits"


def publish_view(df: DataFrame, name: str) -> None:
    """Publish a lazy model under name for later jobs of the session."""
    df.createOrReplaceTempView(name)


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    """Commits of the readable versions: those after the latest removal, which has no version of its own."""
    log = f"{path}/{COMMITS}"
    if not path_exists(spark, log):
        return None
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(log)
    removed = commits.where("version is null").agg(F.max("committed_ns")).scalar()
    return commits.where(F.col("version").isNotNull() & (F.col("committed_ns") > F.coalesce(removed, F.lit(-1))))


COMMIT_SCHEMA = "version string, committed_ns bigint, rows bigint, note string"


def current_commit(spark: SparkSession, path: str, among: Column | None = None) -> tuple[str, str | None] | None:
    """(folder, note) of the latest committed version of the table at path, or None.

    among is a condition on the commits' columns that limits the choice.
    """
    commits = _commits(spark, path)
    if commits is None:
        return None
    if among is not None:
        commits = commits.where(among)
    latest = commits.orderBy(F.col("committed_ns").desc()).select("version", "note").limit(1).collect()
    return (f"{path}/{latest[0]['version']}", latest[0]["note"]) if latest else None


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest committed version of the table at path, or None."""
    commit = current_commit(spark, path)
    return commit[0] if commit else None


def publish_table(df: DataFrame, path: str, note: str | None = None) -> int:
    """Write df as a new version of the table at path, commit it, and return its row count.

    note is stored with the commit, for callers that track progress (for
    example the last load applied to an incrementally maintained table).
    """
    spark = df.sparkSession
    version = f"v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    observed = Observation(f"publish-{uuid.uuid4().hex}")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(made_folder(f"{path}/{version}"))
    rows = int(observed.get["rows"])
    spark.createDataFrame([(version, time.time_ns(), rows, note)], COMMIT_SCHEMA).write.mode("append").parquet(
        f"{path}/{COMMITS}"
    )
    return rows


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed version of the table at path."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed version of {path}")
    return spark.read.parquet(folder)


def remove_old_versions(spark: SparkSession, path: str) -> list[str]:
    """Leave only the latest version of the table at path readable.

    Deletes the folders of old versions that this run wrote; returns those of earlier runs, which
    the caller should delete.
    """
    commits = _commits(spark, path)
    versions = commits.orderBy("committed_ns").collect() if commits is not None else []
    if len(versions) < 2:
        return []
    removal = (None, versions[-2]["committed_ns"], None, "removed")
    spark.createDataFrame([removal], COMMIT_SCHEMA).write.mode("append").parquet(f"{path}/{COMMITS}")
    folders = [f"{path}/{r['version']}" for r in versions[:-1]]
    return [folder for folder in folders if not remove_own_folder(spark, folder)]
