"""Arrow functions over the rows of a DataFrame, run by Python workers that may not have this package installed."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PACKAGE = Path(__file__).resolve().parents[1]
shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the executors, once per application."""
    app = spark.sparkContext.applicationId
    if app in shipped:
        return
    archive = Path(tempfile.mkdtemp(prefix=f"{PACKAGE.name}-")) / f"{PACKAGE.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in PACKAGE.rglob("*.py"):
            out.write(module, module.relative_to(PACKAGE.parent))
    spark.sparkContext.addPyFile(str(archive))
    shipped.add(app)


def map_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)
