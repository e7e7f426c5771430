"""Keyed tables that grow by layers, so that a merge touches only what changed.

A table is a base, stored in partitions, and the layers merged into it since. A layer
holds the rows that one load inserts or replaces; writing it leaves every existing file
alone. Readers take the newest layer's row of each key, and the base's row where no layer
has one. Compacting folds the layers into a new base: it rewrites the partitions that hold
changed rows and carries the files of all others over.

    <path>/_versions/                    append-only log, one row per version
    <path>/base-<id>/_part=<value>/      partitions written by one build or compaction
    <path>/layers-<id>/_layer=<label>/   layers written together, one folder each

A version's row in the log names its partitions (the manifest) or its layer. Rows are
logged only after their data are stored, so an interrupted merge is invisible and is simply
run again. Labels order the layers; a label that is not newer than the last merged one is
skipped, so merging a load again changes nothing. Every version stays readable until it is
removed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.dedup import latest_per_key
from ordermart.runtime import made_folder, path_exists, remove_own_folder

LAYER, PART = "_layer", "_part"
BASE, MERGED, REMOVED = "base", "layer", "removed"
LOG_SCHEMA = "version bigint, kind string, label string, folder string, manifest array<struct<part:string,folder:string>>, logged_ns bigint"


class VersionRemoved(LookupError):
    """Raised when a version is read that was removed or never existed."""


@dataclass(frozen=True)
class LayeredTable:
    """A keyed table at path. part is the SQL expression over its columns that names a row's partition."""

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    part: str

    # ---------------------------------------------------------------- versions

    def log(self) -> list:
        """The log's rows by version (a short row for each merge since the table began)."""
        folder = f"{self.path}/_versions"
        if not path_exists(self.spark, folder):
            return []
        return self.spark.read.schema(LOG_SCHEMA).parquet(folder).orderBy("version").collect()

    def _record(self, rows: list[tuple]) -> None:
        now = time.time_ns()
        self.spark.createDataFrame([(*row, now) for row in rows], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/_versions")

    def versions(self) -> list[tuple[int, str]]:
        """(version, label) of every readable version, oldest first."""
        log = self.log()
        removed = max((r["version"] for r in log if r["kind"] == REMOVED), default=-1)
        return [(r["version"], r["label"]) for r in log if r["kind"] != REMOVED and r["version"] > removed]

    def last_label(self) -> str | None:
        versions = self.versions()
        return versions[-1][1] if versions else None

    # ---------------------------------------------------------------- writing

    def _fresh(self, kind: str) -> str:
        return made_folder(f"{self.path}/{kind}-{time.time_ns()}-{uuid.uuid4().hex[:8]}")

    def _part(self) -> Column:
        """A row's partition as text that can name a folder."""
        return F.regexp_replace(F.coalesce(F.expr(self.part).cast("string"), F.lit("none")), r"[^\w.-]", "_")

    def _write_parts(self, rows: DataFrame) -> dict[str, str]:
        """Write rows as new partitions; returns the folder of each."""
        folder = self._fresh(BASE)
        rows.withColumn(PART, self._part()).hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
        parts = self.spark.read.schema(T.StructType([T.StructField(PART, T.StringType())])).parquet(folder).distinct().collect()
        return {r[PART]: f"{folder}/{PART}={r[PART]}" for r in parts}

    def build(self, rows: DataFrame, label: str) -> None:
        """Store rows, one per key, as the table's whole content."""
        manifest = self._write_parts(rows)
        version = max((r["version"] for r in self.log()), default=-1) + 1
        self._record([(version, BASE, label, None, list(manifest.items()))])

    def merge(self, rows: DataFrame, label: str, labels: Sequence[str]) -> None:
        """Merge loads in the order of labels, each as a layer and a version of its own.

        The column named label says which load a row belongs to; a load has at most one row per
        key. The layers of a backlog are written in one pass.
        """
        log = self.log()
        last = self.last_label()
        pending = sorted(x for x in set(labels) if last is None or x > last)
        if not pending:
            return
        folder = self._fresh("layers")
        newer = rows if last is None else rows.where(F.col(label) > last)
        newer.select(*self.schema.names, F.col(label).alias(LAYER)).hint("rebalance", LAYER).write.partitionBy(LAYER).parquet(folder)
        version = max((r["version"] for r in log), default=-1) + 1
        self._record([(version + i, MERGED, x, folder, None) for i, x in enumerate(pending)])

    # ---------------------------------------------------------------- reading

    def _read(self, folders: Sequence[str], layer: bool = False) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(LAYER, T.StringType())]) if layer else self.schema
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _state(self, version: int | None) -> tuple[dict[str, str], DataFrame | None, int]:
        """The manifest of a version's base, the newest merged row of each key since, and the version."""
        log = [r for r in self.log() if r["kind"] != REMOVED]
        readable = {v for v, _ in self.versions()}
        version = max(readable, default=-1) if version is None else version
        if version not in readable:
            raise VersionRemoved(f"no version {version} of {self.path}")
        base = max((r["version"] for r in log if r["kind"] == BASE and r["version"] <= version), default=-1)
        manifest = {part: folder for r in log if r["version"] == base and r["kind"] == BASE for part, folder in r["manifest"]}
        spans: dict[str, list[str]] = {}
        for r in log:
            if base < r["version"] <= version:
                spans.setdefault(r["folder"], []).append(r["label"])
        merged = None
        for folder, labels in spans.items():
            layers = self._read([folder], layer=True).where(F.col(LAYER).between(min(labels), max(labels)))
            merged = layers if merged is None else merged.unionByName(layers)
        newest = None if merged is None else latest_per_key(merged, self.keys, [F.col(LAYER).desc()]).drop(LAYER)
        return manifest, newest, version

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of a version (default: the latest)."""
        manifest, newest, _ = self._state(version)
        base = self._read(list(manifest.values()))
        return base if newest is None else base.join(newest.select(*self.keys), list(self.keys), "left_anti").select(*self.schema.names).unionByName(newest)

    # ---------------------------------------------------------------- upkeep

    def compact(self) -> list[str]:
        """Fold all layers into a new base and return the partitions that were rewritten."""
        manifest, newest, version = self._state(None)
        if newest is None:
            return []
        part = self._part()
        before = self._read(list(manifest.values())).join(newest.select(*self.keys), list(self.keys), "left_semi")
        touched = sorted(r[0] for r in before.select(part).union(newest.select(part)).distinct().collect())
        kept = {p: folder for p, folder in manifest.items() if p not in touched}
        rewritten = self._write_parts(self.read(version).where(part.isin(touched)))
        self._record([(version + 1, BASE, self.last_label(), None, list((kept | rewritten).items()))])
        return touched

    def remove_versions(self, before: int) -> list[str]:
        """Make all versions before the given one unreadable; returns folders that no version needs any more.

        The version must be a base. Folders written by this run are deleted; those of
        earlier runs are left for the caller to delete and returned.
        """
        log = self.log()
        if not any(r["version"] == before and r["kind"] == BASE for r in log):
            raise ValueError(f"version {before} has no base of its own; compact the table first")
        used = {folder for r in log if r["version"] >= before for folder in [r["folder"], *(x["folder"] for x in r["manifest"] or [])] if folder}
        old = {folder for r in log if r["version"] < before for folder in [r["folder"], *(x["folder"] for x in r["manifest"] or [])] if folder}
        self._record([(before - 1, REMOVED, None, None, None)])
        return sorted(folder for folder in old - used if not remove_own_folder(self.spark, folder))
