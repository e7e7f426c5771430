"""Customer and seller addresses in one spelling, confirmed against observed zip points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import plain_words, trimmed


def zip_prefix(text: Column | str) -> Column:
    """A zip prefix with its leading zeros: one to four digits become five; other text is only trimmed."""
    prefix = trimmed(text)
    return F.when(prefix.rlike("^[0-9]{1,4}$"), F.lpad(prefix, 5, "0")).otherwise(prefix)


def standardise(df: DataFrame, prefix: str, city: str, state: str) -> DataFrame:
    """df's other columns with zip_prefix, city and state in one spelling. Standardising twice changes nothing."""
    others = [c for c in df.columns if c not in (prefix, city, state)]
    return df.select(*others, zip_prefix(prefix).alias("zip_prefix"), plain_words(city).alias("city"), F.upper(trimmed(state)).alias("state"))


def standardised_addresses(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per staged customer and seller: party, id, zip_prefix, city, state, confirmed.

    An address is confirmed if an observed zip point has the same prefix and city. The points
    are reduced to distinct pairs before the join, so a zip with very many points weighs no more
    than any other.
    """
    parties = [
        df.select(F.lit(party).alias("party"), F.col(f"{party}_id").alias("id"), *(f"{party}_{c}" for c in ("zip_code_prefix", "city", "state")))
        for party, df in (("customer", customers), ("seller", sellers))
    ]
    addresses = parties[0].union(parties[1])
    addresses = standardise(addresses, "customer_zip_code_prefix", "customer_city", "customer_state")
    raw_points = geolocation.select(*(f"geolocation_{c}" for c in ("zip_code_prefix", "city", "state"))).distinct()
    points = standardise(raw_points, "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state")
    observed = points.where("zip_prefix is not null and city is not null").select("zip_prefix", "city").distinct()
    return addresses.join(observed.withColumn("_seen", F.lit(True)), ["zip_prefix", "city"], "left").select(
        "party", "id", "zip_prefix", "city", "state", F.coalesce("_seen", F.lit(False)).alias("confirmed")
    )
