"""Product categories: which ones the same persons buy, and how many items each will sell."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import month_start


def purchases(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Staged items of known orders with customer_id, purchased_at and the product's category (NULL if unknown)."""
    categories = products.select("product_id", F.col("product_category_name").alias("category"))
    return (
        items.select("order_id", "product_id")
        .join(orders.select("order_id", "customer_id", "purchased_at"), "order_id")
        .join(categories, "product_id", "left")
        .select("customer_id", "purchased_at", "category")
    )


def cross_sell(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories bought by the same persons: persons with both, with each, and the lift over chance.

    Purchases are reduced to each person's set of categories, which has no more entries than
    there are categories. Pairs come from within that set, so no purchase is joined with another.
    """
    persons = customers.select("customer_id", F.col("customer_unique_id").alias("person")).where("person is not null")
    bought = purchases(orders, items, products).where("category is not null").join(persons, "customer_id")
    baskets = bought.groupBy("person").agg(F.sort_array(F.collect_set("category")).alias("set"))
    later = F.expr("transform(set, (a, i) -> transform(slice(set, i + 2, size(set)), b -> struct(a as category_a, b as category_b)))")
    alone = F.transform("set", lambda a: F.struct(a.alias("category_a"), F.lit(None).cast("string").alias("category_b")))
    # one pass counts all persons, those with each category and those with each pair
    everyone = F.array(F.struct(F.lit(None).cast("string").alias("category_a"), F.lit(None).cast("string").alias("category_b")))
    counts = baskets.select(F.inline(F.concat(everyone, alone, F.flatten(later)))).groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("persons"))
    single = counts.where("category_a is not null and category_b is null")
    everybody = counts.where("category_a is null").select("persons").scalar()
    a = single.select("category_a", F.col("persons").alias("persons_a"))
    b = single.select(F.col("category_a").alias("category_b"), F.col("persons").alias("persons_b"))
    pairs = counts.where("category_b is not null").withColumnRenamed("persons", "persons_both")
    lift = F.col("persons_both").cast("double") * everybody / (F.col("persons_a").cast("double") * F.col("persons_b"))
    return pairs.join(a, "category_a").join(b, "category_b").select(
        "category_a", "category_b", "persons_both", "persons_a", "persons_b", lift.alias("lift")
    )


def demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame, start: date, months: int = 6) -> DataFrame:
    """Items expected per category in each of the months from start on: category, order_month, predicted_items.

    All categories grow with the market, whose monthly items follow a straight line fitted over every
    month before start, months without items included; each category keeps its share of all items so
    far. Single categories sell too few items a month for trends of their own. Only items purchased before
    start are read. NULL is a category of its own.
    """
    sold = purchases(orders, items, products).where(F.col("purchased_at") < F.lit(start).cast("timestamp_ntz"))
    counts = sold.groupBy("category", month_start("purchased_at").cast("date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    until = F.add_months(F.lit(start), -1)
    every_month = counts.agg(F.min("month").alias("first")).where("first is not null")
    every_month = every_month.select(F.explode(F.sequence("first", until, F.expr("interval 1 month"))).alias("month"))
    market = every_month.join(counts.groupBy("month").agg(F.sum("n").alias("n")), "month", "left")
    ahead = F.months_between("month", F.lit(start))
    line = market.select(F.coalesce("n", F.lit(0)).cast("double").alias("n"), ahead.alias("x"))
    slope, level = (line.agg(f("n", "x")).scalar() for f in (F.regr_slope, F.regr_intercept))
    all_items = counts.agg(F.sum("n").cast("double")).scalar()
    shares = counts.groupBy("category").agg((F.sum("n") / all_items).alias("share"))
    coming = shares.select("category", "share", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("x"))
    # a single month has no slope: it is carried on as it is
    expected = F.greatest(F.coalesce(level + slope * F.col("x"), line.agg(F.avg("n")).scalar()), F.lit(0.0))
    return coming.select("category", F.add_months(F.lit(start), F.col("x")).cast("timestamp_ntz").alias("order_month"), (F.col("share") * expected).alias("predicted_items"))
