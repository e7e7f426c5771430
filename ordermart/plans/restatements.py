"""How monthly figures changed after the fact, as late and corrected rows were loaded.

Every raw row version is known from the first snapshot at or after its load. Per order, the
versions give the snapshots at which its month or value changed, and only these changes are
summed up: an order that never changes counts once, however many snapshots follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import cents, from_cents, month_start
from ordermart.operators.dedup import latest_per_key
from ordermart.plans import staging
from ordermart.sources.tables import LOADED_AT

#: Snapshots are taken on the first day of each month at this time.
HOUR = "interval 6 hours"


def snapshot_of(time: Column | str) -> Column:
    """The first snapshot at or after a time."""
    time = F.col(time) if isinstance(time, str) else time
    this_month = month_start(time) + F.expr(HOUR)
    return F.when(time <= this_month, this_month).otherwise(F.add_months(month_start(time), 1).cast("timestamp_ntz") + F.expr(HOUR))


def versions(raw: DataFrame, model: staging.Model) -> DataFrame:
    """The staged row of each key as of each snapshot at which it changed, with known_at."""
    required = [f.source for f in model.fields if f.name in model.required]
    typed = staging.conform(staging.require(raw, required), model).withColumn("known_at", snapshot_of("ingested_at"))
    tiebreak = [c for c in model.columns if c not in model.keys and c != "ingested_at"]
    return latest_per_key(typed, [*model.keys, "known_at"], [F.col("ingested_at").desc_nulls_last()], tiebreak)


def gmv_restatements(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Orders and merchandise value of each month as known at each later snapshot, and the change since the one before.

    Returns order_month, known_at, orders, gmv and gmv_change (NULL where the snapshot before had no
    figures for the month). The last snapshot is the first one at or after the latest load.
    """
    orders = versions(raw_orders, staging.STG_ORDERS).select("order_id", "known_at", F.struct(month_start("purchased_at").alias("month")).alias("placed"))
    by_item = Window.partitionBy("order_id", "order_item_id").orderBy("known_at")
    price = F.coalesce(cents("price"), F.lit(0))
    items = versions(raw_items, staging.STG_ORDER_ITEMS).select("order_id", "known_at", (price - F.coalesce(F.lag(price).over(by_item), F.lit(0))).alias("more"))
    items = items.groupBy("order_id", "known_at").agg(F.sum("more").alias("more"))

    by_order = Window.partitionBy("order_id").orderBy("known_at")
    changes = (
        orders.join(items, ["order_id", "known_at"], "full")
        .withColumn("placed", F.last("placed", ignorenulls=True).over(by_order))
        .withColumn("value", F.sum(F.coalesce("more", F.lit(0))).over(by_order))
    )
    state = lambda sign, placed, value: F.struct(placed["month"].alias("order_month"), F.lit(sign).alias("orders"), (sign * value).alias("value"), placed.isNotNull().alias("known"))
    steps = changes.select("known_at", state(-1, F.lag("placed").over(by_order), F.lag("value").over(by_order)).alias("before"), state(1, F.col("placed"), F.col("value")).alias("after"))
    moved = steps.select("known_at", F.inline(F.array("before", "after"))).where("known and order_month is not null")
    moved = moved.groupBy("order_month", "known_at").agg(F.sum("orders").alias("orders"), F.sum("value").alias("value"))

    last = raw_orders.select(LOADED_AT).union(raw_items.select(LOADED_AT)).agg(snapshot_of(F.max(LOADED_AT))).scalar()
    months = moved.groupBy("order_month").agg(F.min("known_at").cast("date").alias("first"))
    grid = months.select("order_month", F.explode(F.sequence("first", last.cast("date"), F.expr("interval 1 month"))).alias("day"))
    grid = grid.select("order_month", (F.col("day").cast("timestamp_ntz") + F.expr(HOUR)).alias("known_at"))
    by_month = Window.partitionBy("order_month").orderBy("known_at")
    running = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(by_month)
    figures = grid.join(moved, ["order_month", "known_at"], "left").select("order_month", "known_at", running("orders").alias("orders"), running("value").alias("value"))
    figures = figures.where((F.col("orders") > 0) & (F.col("order_month") < month_start("known_at")))
    follows = month_start(F.lag("known_at").over(by_month)) == F.add_months(month_start("known_at"), -1).cast("timestamp_ntz")
    change = F.when(follows, F.col("value") - F.lag("value").over(by_month))
    return figures.select("order_month", "known_at", "orders", from_cents("value").alias("gmv"), from_cents(change).alias("gmv_change"))
