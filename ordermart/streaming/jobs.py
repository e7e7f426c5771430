"""Streaming jobs over raw order tables: latest staged orders, daily GMV, per-load gate counts.

Each job is one streaming query with a foreachBatch sink. No row is dropped for
lateness: there is no watermark, because a restated order may arrive weeks
after its first version and must still replace it; the latest-per-key merge
decides by load time, not by arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import cents, day_start, from_cents
from ordermart.operators import quality
from ordermart.plans import staging
from ordermart.plans.incremental import upsert_latest
from ordermart.sources import store
from ordermart.sources.tables import LOADED_AT, RAW_TABLES
from ordermart.streaming.sources import batch_note, before_batch, last_batch, raw_stream, run_available

# ---------------------------------------------------------------- latest staged orders


def latest_orders_sink(spark: SparkSession, path: str):
    """foreachBatch function upserting each batch of raw orders into the staged orders at path."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(spark, path):
            return
        stored = store.read_table(spark, path) if store.current_commit(spark, path) else None
        store.publish_table(upsert_latest(stored, batch, staging.STG_ORDERS), path, note=batch_note(batch_id))

    return apply


def stream_latest_orders(spark: SparkSession, raw_orders_path: str, work: str) -> DataFrame:
    """Maintain the latest staged row per order while raw order files arrive; returns the maintained table."""
    path = f"{work}/stg_orders"
    run_available(
        raw_stream(spark, raw_orders_path, "raw_orders"),
        latest_orders_sink(spark, path),
        f"{work}/_checkpoints/latest_orders",
        "stream_latest_orders",
    )
    return store.read_table(spark, path)


# ---------------------------------------------------------------- daily GMV


GMV_TABLES = ("raw_orders", "raw_order_items", "raw_order_payments")
_MODELS = {
    "raw_orders": staging.STG_ORDERS,
    "raw_order_items": staging.STG_ORDER_ITEMS,
    "raw_order_payments": staging.STG_ORDER_PAYMENTS,
}


def _envelope(df: DataFrame, table: str) -> DataFrame:
    """Rows of one raw table as (table_name, order_id, loaded_at, row struct), with the other structs NULL."""
    fields = []
    for t in GMV_TABLES:
        spec = RAW_TABLES[t]
        if t == table:
            fields.append(F.struct(*spec.schema.fieldNames()).alias(t))
        else:
            fields.append(F.lit(None).cast(spec.schema).alias(t))
    return df.select(F.lit(table).alias("table_name"), F.col("order_id"), F.col(LOADED_AT).alias("loaded_at"), *fields)


def _order_days(orders: DataFrame, ids: DataFrame) -> DataFrame:
    return orders.join(ids, "order_id", "left_semi").select(day_start("purchased_at").alias("order_date"))


def gmv_sink(spark: SparkSession, work: str):
    """foreachBatch function keeping staged orders, items, payments and daily GMV current."""
    paths = {t: f"{work}/{_MODELS[t].name}" for t in GMV_TABLES}
    gmv_path = f"{work}/gmv_daily"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(spark, gmv_path):
            return
        batch = batch.persist()
        ids = batch.where(F.col("order_id").isNotNull()).select("order_id").distinct()
        before = {t: before_batch(spark, paths[t], batch_id) for t in GMV_TABLES}
        old_days = _order_days(before["raw_orders"], ids) if before["raw_orders"] is not None else None
        for t in GMV_TABLES:
            rows = batch.where(F.col("table_name") == t).select(f"{t}.*")
            store.publish_table(upsert_latest(before[t], rows, _MODELS[t]), paths[t], note=batch_note(batch_id))
        orders, items, payments = (store.read_table(spark, paths[t]) for t in GMV_TABLES)
        days = _order_days(orders, ids)
        if old_days is not None:
            days = days.unionByName(old_days)
        days = days.distinct()
        day_match = F.col("order_date").eqNullSafe(F.col("_day"))
        touched = orders.withColumn("order_date", day_start("purchased_at")).join(
            days.withColumnRenamed("order_date", "_day"), day_match, "left_semi"
        )
        item_sums = items.groupBy("order_id").agg(
            F.sum(cents("price")).alias("_items"), F.sum(cents("freight_value")).alias("_freight")
        )
        paid = payments.groupBy("order_id").agg(F.sum(cents("payment_value")).alias("_paid"))
        fresh = (
            touched.join(item_sums, "order_id", "left")
            .join(paid, "order_id", "left")
            .groupBy("order_date")
            .agg(
                F.count(F.lit(1)).alias("orders"),
                from_cents(F.sum(F.coalesce("_items", F.lit(0)))).alias("gmv"),
                from_cents(F.sum(F.coalesce("_freight", F.lit(0)))).alias("freight"),
                from_cents(F.sum(F.coalesce("_paid", F.lit(0)))).alias("paid"),
            )
        )
        if store.current_commit(spark, gmv_path):
            kept = store.read_table(spark, gmv_path).join(
                days.withColumnRenamed("order_date", "_day"), day_match, "left_anti"
            )
            fresh = kept.unionByName(fresh)
        store.publish_table(fresh, gmv_path, note=batch_note(batch_id))
        batch.unpersist()

    return apply


def stream_gmv_daily(spark: SparkSession, table_paths: dict[str, str], work: str) -> DataFrame:
    """Daily GMV kept current while order, item and payment rows stream in; returns the GMV table."""
    streams = [_envelope(raw_stream(spark, table_paths[t], t), t) for t in GMV_TABLES]
    stream = streams[0]
    for s in streams[1:]:
        stream = stream.unionByName(s)
    run_available(stream, gmv_sink(spark, work), f"{work}/_checkpoints/gmv_daily", "stream_gmv_daily")
    return store.read_table(spark, f"{work}/gmv_daily")


# ---------------------------------------------------------------- per-load gate counts


def gate_counts_sink(spark: SparkSession, work: str):
    """foreachBatch function counting quality problems per load time.

    Kept across batches: how often each order id occurs in each load. The rows of a load may
    arrive in several batches, in any order; repeats are counted over all that has arrived.
    """
    ids_path = f"{work}/order_ids_by_load"
    counts_path = f"{work}/gate_counts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(spark, counts_path):
            return
        ids = batch.where(F.col("order_id").isNotNull()).groupBy(LOADED_AT, "order_id").agg(F.count(F.lit(1)).alias("_n"))
        known = before_batch(spark, ids_path, batch_id)
        if known is not None:
            ids = known.unionByName(ids).groupBy(LOADED_AT, "order_id").agg(F.sum("_n").alias("_n"))
        store.publish_table(ids, ids_path, note=batch_note(batch_id))

        first = F.min(LOADED_AT).over(Window.partitionBy("order_id"))  # one row for each load that holds the order
        repeats = store.read_table(spark, ids_path).withColumn("_first", first).groupBy(F.col(LOADED_AT).alias("loaded_at")).agg(
            F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("repeated_in_batch"),
            F.sum(F.when(F.col("_first") < F.col(LOADED_AT), F.col("_n")).otherwise(0)).alias("repeated_earlier"),
        )
        bad_status = F.col("order_status").isNotNull() & ~F.col("order_status").isin(list(quality.ORDER_STATUSES))
        simple = batch.groupBy(F.col(LOADED_AT).alias("loaded_at")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
            F.count_if(bad_status).alias("bad_status"),
        )
        counted = before_batch(spark, counts_path, batch_id)
        if counted is not None:
            summed = ("rows", "null_order_id", "bad_status")
            simple = counted.select("loaded_at", *summed).unionByName(simple).groupBy("loaded_at").agg(*(F.sum(c).alias(c) for c in summed))
        fresh = simple.join(repeats, "loaded_at", "left").select(
            "loaded_at",
            "rows",
            "null_order_id",
            F.coalesce("repeated_in_batch", F.lit(0)).cast("long").alias("repeated_in_batch"),
            F.coalesce("repeated_earlier", F.lit(0)).cast("long").alias("repeated_earlier"),
            "bad_status",
        )
        store.publish_table(fresh, counts_path, note=batch_note(batch_id))

    return apply


def stream_gate_counts(spark: SparkSession, raw_orders_path: str, work: str) -> DataFrame:
    """Quality counts per load batch of raw orders as batches arrive; returns all batches' counts."""
    run_available(
        raw_stream(spark, raw_orders_path, "raw_orders"),
        gate_counts_sink(spark, work),
        f"{work}/_checkpoints/gate_counts",
        "stream_gate_counts",
    )
    return store.read_table(spark, f"{work}/gate_counts")
