"""Working tables of multi-step jobs, and the place of a row in its file."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.runtime import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written as Parquet to the cluster's shared folder and read back.

    Later steps then neither recompute them nor depend on the executors that made them.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def from_files(df: DataFrame, purpose: str) -> DataFrame:
    """df itself if it reads Parquet files whose row positions are known, else a stored copy."""
    try:
        df.select("_metadata.file_path", "_metadata.row_index")
        return df
    except AnalysisException:
        return stored(df, purpose)


def locator() -> Column:
    """Where a row of a Parquet table lies: file and position in it. Unique, and the same in every run over the same files."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character unchanged; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def unused(df: DataFrame, name: str) -> str:
    """name, or a variation of it that no column of df has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_rows(docs: DataFrame, places: DataFrame) -> DataFrame:
    """docs, read from files, without the rows at the given places (one column of locators); all other rows keep all their columns."""
    at, gone = unused(docs, "_at"), unused(docs, "_gone")
    return docs.withColumn(at, locator()).join(places.toDF(gone), F.col(at) == F.col(gone), "left_anti").drop(at)
