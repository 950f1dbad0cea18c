"""Daily USD prices: validation, last-valid-load-wins history, corrections.

Prices are keyed by UTC day, so every frame here is bounded by the number of
calendar days (about 365 rows a year) whatever the size of the chain; that
bound is what lets the ledger broadcast the price history into its joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_valid(price: Column) -> Column:
    return price.isNotNull() & (price >= 0)


def valid_loads(loads: DataFrame) -> DataFrame:
    """Loads with a price that is present and not negative; zero is a valid price."""
    return loads.where(_is_valid(F.col("price_usd")))


def price_quarantine(loads: DataFrame) -> DataFrame:
    """Loads rejected by validation, with the reason (``null_price`` or ``negative_price``)."""
    reason = (
        F.when(F.col("price_usd").isNull(), F.lit("null_price"))
        .when(F.col("price_usd") < 0, F.lit("negative_price"))
    )
    return (
        loads.select("load_id", "day", "source", "loaded_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def latest_valid_load(loads: DataFrame) -> DataFrame:
    """Per day, the valid load with the latest ``loaded_at``; ties go to the larger ``load_id``.

    ``max`` over a struct is a hash aggregate with map-side combining, so a
    day with very many loads never gathers them in one task.
    """
    best = F.max(F.struct("loaded_at", "load_id", "price_usd", "source")).alias("w")
    return (
        valid_loads(loads)
        .groupBy("day")
        .agg(best)
        .select("day", F.col("w.price_usd").alias("price_usd"), F.col("w.source").alias("source"),
                F.col("w.loaded_at").alias("loaded_at"), F.col("w.load_id").alias("load_id"))
    )


def price_history(loads: DataFrame) -> DataFrame:
    """The price history table: one row per day with a valid load, the last one winning."""
    return latest_valid_load(loads).select(
        "day", "price_usd", "source", F.current_timestamp().alias("updated_at")
    )


def price_corrections(loads: DataFrame) -> DataFrame:
    """Days whose valid loads carry two or more distinct prices, with first and final price."""
    valid = valid_loads(loads)
    per_day = valid.groupBy("day").agg(
        F.min(F.struct("loaded_at", "load_id", "price_usd")).alias("first"),
        F.max(F.struct("loaded_at", "load_id", "price_usd")).alias("final"),
        F.count(F.lit(1)).alias("valid_loads"),
        F.count_distinct("price_usd").alias("prices"),
    )
    return per_day.where(F.col("prices") >= 2).select(
        "day",
        F.col("first.price_usd").alias("first_price"),
        F.col("final.price_usd").alias("final_price"),
        "valid_loads",
    )
