"""Incremental maintenance: the order fact and staged orders, merged load by load.

Both are layered tables (ordermart.sources.layers): each load becomes a layer and a
version of its own, keyed by order_id, and no stored row of another order is touched. A
restart resumes after the last merged load, and merging a load again changes nothing.

A load changes the orders with a new order, item, payment or review row, and the orders
that lose a review to another order. A backlog of loads is computed in one pass: each staged
row is valid from its load until a later load replaces it, each table gives an order's values
as of the loads that changed them there, and the fact takes the latest values of all tables.
The raw rows are dealt out by order once, and all later steps keep to that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators.dedup import latest_per_key
from ordermart.plans import marts, staging
from ordermart.sources.layers import LayeredTable
from ordermart.sources.tables import LOADED_AT, RawReader

ORDER_TABLES = ("raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews")

MONTH = "substring(cast({} as string), 1, 7)"


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def label_of(time: str) -> Column:
    """A load time as the label of its merge; text order is time order."""
    return F.col(time).cast("string")


def load_labels(raw: RawReader, tables: Sequence[str], after: str | None = None) -> list[str]:
    """Labels of the tables' distinct load times after the given one, ascending (one per load reaches the driver)."""
    times = reduce(DataFrame.unionByName, [raw(t).select(LOADED_AT) for t in tables]).distinct()
    labels = times.select(label_of(LOADED_AT).alias("label"))
    return sorted(r["label"] for r in (labels if after is None else labels.where(F.col("label") > after)).collect())


def fact_over(raw: RawReader) -> DataFrame:
    return marts.fct_orders(
        staging.stg_orders(raw("raw_orders")),
        staging.stg_order_items(raw("raw_order_items")),
        staging.stg_order_payments(raw("raw_order_payments")),
        staging.stg_order_reviews(raw("raw_order_reviews")),
    )


Step = Callable[[Column], Column]


def staged_by_step(raw: RawReader, model: staging.Model, step: Step, dealt_by: str = "order_id") -> DataFrame:
    """The model's staged rows of every step: valid from the step load on, until a later step replaces them."""
    rows = staging.require(raw(model.table), [f.source for f in model.fields if f.name in model.required])
    typed = staging.conform(rows, model).withColumn("load", step(F.col("ingested_at"))).where("load is not null").repartition(dealt_by)
    tiebreak = [c for c in model.columns if c not in model.keys and c != "ingested_at"]
    newest = latest_per_key(typed, [*model.keys, "load"], [F.col("ingested_at").desc()], tiebreak)
    return newest.withColumn("until", F.lead("load").over(Window.partitionBy(*model.keys).orderBy("load")))


def valid_at() -> Column:
    return (F.col("load") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))


def at_steps(rows: DataFrame) -> DataFrame:
    """Each row at every step that changed its order's rows."""
    order = Window.partitionBy("order_id")
    steps = F.array_union(F.collect_set("load").over(order), F.collect_set("until").over(order))
    return rows.withColumn("_steps", steps).withColumn("at", F.explode("_steps")).drop("_steps")


def fact_changes(raw: RawReader, step: Step) -> DataFrame:
    """The fact row of each order as of each step that changed it, with the step as load.

    step gives the label of a load time; several loads may make one step. Text order is time order.
    """
    per = ["order_id", "at"]
    pack = lambda df, name: df.select(*per, F.struct(*(c for c in df.columns if c not in per)).alias(name))
    orders = staged_by_step(raw, staging.STG_ORDERS, step).drop("until", "ingested_at", "source_file").withColumnRenamed("load", "at")
    items = at_steps(staged_by_step(raw, staging.STG_ORDER_ITEMS, step)).where(valid_at())
    payments = at_steps(staged_by_step(raw, staging.STG_ORDER_PAYMENTS, step)).where(valid_at())
    # a review may move to another order; then the order it leaves may have none
    reviews = staged_by_step(raw, staging.STG_ORDER_REVIEWS, step, "review_id")
    reviews = reviews.select("order_id", "review_id", "review_created_at", "review_score", "review_comment_message", "load", "until").repartition("order_id")
    reviews = latest_per_key(at_steps(reviews), per, [valid_at().desc(), F.col("review_created_at").desc_nulls_first()], ["review_id"])
    reviews = reviews.select(*per, *(F.when(valid_at(), F.col(c)).alias(c) for c in ("review_score", "review_comment_message")))

    parts = {"_order": orders, "_items": marts.item_totals(items, per), "_payments": marts.payment_mix(payments, per), "_review": reviews}
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [pack(df, name) for name, df in parts.items()])
    by_time = Window.partitionBy("order_id").orderBy("at")  # rows of the same step see each other
    latest = changes.select(*per, F.lead("at").over(by_time).alias("_next"), *(F.last(name, ignorenulls=True).over(by_time).alias(name) for name in parts))
    latest = latest.where("_order is not null and (_next is null or _next > at)")
    joined = latest.select("order_id", "at", *(f"{name}.*" for name in parts))
    core = joined.select(*marts.core_columns(), "review_score", "review_comment_message", F.col("at").alias("load"))
    return core.select(*marts.FCT_ORDERS_COLUMNS, "load")


def fact_table(spark: SparkSession, raw: RawReader, path: str) -> LayeredTable:
    return LayeredTable(spark, path, fact_over(raw).schema, ("order_id",), MONTH.format("order_month"))


def maintain_fact(spark: SparkSession, raw: RawReader, path: str, cut: str, until: str | None = None) -> LayeredTable:
    """Keep the fact at path current: build it as of cut, then merge each later load, in time order.

    until stops after the load of that time. Resumes after the last merged load.
    """
    table = fact_table(spark, raw, path)
    if table.last_label() is None:
        first = lambda name: raw(name).where(F.col(LOADED_AT) <= _ts(cut))
        table.build(fact_over(first), str(datetime.fromisoformat(cut)))
    known = lambda name: raw(name) if until is None else raw(name).where(F.col(LOADED_AT) <= _ts(until))
    loads = load_labels(known, ORDER_TABLES, table.last_label())
    if loads:
        table.merge(fact_changes(known, lambda time: time.cast("string")), "load", loads)
    return table


# ---------------------------------------------------------------- staged orders upsert


def upsert_latest(stored: DataFrame | None, batch: DataFrame, model: staging.Model) -> DataFrame:
    """Staged rows of the batch merged into the stored rows: per key, the later load wins.

    The merge is the same latest-per-key choice staging makes, so applying
    batches one at a time, together, or again gives the same table.
    """
    typed = staging.conform(staging.require(batch, [f.source for f in model.fields if f.name in model.required]), model)
    merged = typed if stored is None else stored.select(*typed.columns).unionByName(typed)
    tiebreak = [c for c in model.columns if c not in model.keys and c != "ingested_at"]
    return latest_per_key(merged, model.keys, [F.col("ingested_at").desc_nulls_last()], tiebreak)


def maintain_staged_orders(spark: SparkSession, raw_orders: DataFrame, path: str) -> LayeredTable:
    """Upsert each load of raw orders, in time order, into the staged orders at path; merged loads are skipped."""
    model = staging.STG_ORDERS
    typed = staging.conform(staging.require(raw_orders, ["order_id"]), model).withColumn("load", label_of("ingested_at"))
    table = LayeredTable(spark, path, typed.drop("load").schema, model.keys, MONTH.format("purchased_at"))
    loads = load_labels(lambda _: raw_orders, ["raw_orders"], table.last_label())
    if loads:
        tiebreak = [c for c in model.columns if c not in (*model.keys, "ingested_at")]
        table.merge(latest_per_key(typed, [*model.keys, "load"], [], tiebreak), "load", loads)
    return table
