"""Exact deduplication with a stateful stream.

Digests of the normalised texts pass through a streaming aggregation whose state
lies in RocksDB on the executors' disks and in the checkpoint folder. State never
expires. For each digest it retains the stable identifier of the copy to keep,
the locator of its content (file and row) and the number of copies. Copies found
this way are then compared byte for byte with the content at the locator.

Texts are equal when they are identical after lower-casing A-Z. Of equal texts the
row with the largest doc_id stays. Defined results: null counts as the empty
text, and all empty texts are copies of each other; a null doc_id loses against
any other; of repeated rows with one doc_id, the last by file and position stays.
Two different texts with one SHA-256 digest stop the job instead of losing a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import ascii_lower, from_files, locator, stored, without_rows
from ordermart.runtime import fresh_dir

#: State on the executors' disks; without preallocated files, which take megabytes for each state partition.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def copy_groups(index: DataFrame, index_path: str, files_per_batch: int) -> DataFrame:
    """Stream the index through the state: digest, keep (doc_id, locator) and group_size of each digest.

    Each micro-batch writes the groups it touched to a folder of its own, which a replay overwrites;
    the last state of a digest is the one with the most copies.
    """
    spark = index.sparkSession
    updates = fresh_dir(spark, "copy-groups")
    state = {"keep": F.max("copy"), "group_size": F.count("*")}
    columns = [value.alias(name) for name, value in state.items()]
    stream = spark.readStream.schema(index.schema).option("maxFilesPerTrigger", files_per_batch).parquet(index_path)
    written: list[str] = []

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(path := f"{updates}/{number}")
        written.append(path)

    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = (
            stream.groupBy("digest").agg(*columns).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", fresh_dir(spark, "copy-state")).trigger(availableNow=True).start()
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    if not written:
        return index.groupBy("digest").agg(*columns)  # an empty table starts no micro-batch
    last = F.max_by(F.struct("keep", "group_size"), "group_size").alias("last")
    return spark.read.parquet(*dict.fromkeys(written)).groupBy("digest").agg(last).select("digest", "last.*")


def compare_bytes(rows: DataFrame, groups: DataFrame) -> None:
    """Compare every copy's full text with the retained text of its group; raise if any differs."""
    hits = rows.join(groups.where("group_size > 1"), "digest")
    hits = stored(hits.select("digest", "text", F.col("copy").eqNullSafe(F.col("keep")).alias("retained")), "copies")
    retained = hits.where("retained").select("digest", F.col("text").alias("kept_text"))
    if not hits.join(retained, "digest").where("text <> kept_text").isEmpty():
        raise ValueError("two different texts share a SHA-256 digest")


def find_copies(docs: DataFrame, files_per_batch: int = 1000) -> DataFrame:
    """One row per row of docs: doc_id, locator, keep_id, group_size, kept and text_sha256.

    docs has doc_id and text; other columns are not read. files_per_batch is the number of index files in one micro-batch.
    """
    docs = from_files(docs, "documents")
    rows = docs.select(F.struct("doc_id", locator().alias("locator")).alias("copy"), ascii_lower(F.col("text")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    index_path = fresh_dir(docs.sparkSession, "digests")
    rows.select("digest", "copy").write.parquet(index_path)
    index = docs.sparkSession.read.parquet(index_path)
    groups = stored(copy_groups(index, index_path, files_per_batch), "groups")
    compare_bytes(rows, groups)
    return index.join(groups, "digest").select(
        "copy.doc_id",
        "copy.locator",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("copy") == F.col("keep")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, files_per_batch: int = 1000) -> DataFrame:
    """The rows of docs without copies: one row of each group of equal texts stays, with all its columns."""
    docs = from_files(docs, "documents")
    return without_rows(docs, find_copies(docs, files_per_batch).where(~F.col("kept")).select("locator"))
