"""Supply by coin age: age bands and long- versus short-term holders per block day.

An unspent output's age at the end of day ``d`` is ``d - created_day`` in
whole days. For every band ``[lo, hi)`` an output sits in the band from day
``created_day + lo`` until the earlier of ``created_day + hi`` and its spend
day. Those interval ends become signed deltas; band edges can fall on days
without a block, so each delta moves to the first block day on or after it.
Outputs are first summed by creation and spend day, so only pairs of days are
spread over the bands, whatever the number of outputs. These sums are
checkpointed, as several steps read them and none should read the outputs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import decimals as D
from coinledger.operators.addresses import held_by_group

# Age bands in whole days, [lower, upper); None means open-ended.
AGE_BANDS = (
    ("0d_1d", 0, 1),
    ("1d_1w", 1, 7),
    ("1w_1m", 7, 30),
    ("1m_3m", 30, 90),
    ("3m_155d", 90, 155),
    ("155d_6m", 155, 180),
    ("6m_1y", 180, 365),
    ("1y_2y", 365, 730),
    ("2y_3y", 730, 1095),
    ("3y_5y", 1095, 1825),
    ("5y_plus", 1825, None),
)
# Coins at least this many days old belong to long-term holders.
LONG_TERM_DAYS = 155


def _bands(spark) -> DataFrame:
    rows = [(name, lo, hi) for name, lo, hi in AGE_BANDS]
    return spark.createDataFrame(rows, "age_band string, min_age_days int, max_age_days int")


def _next_block_day(raw_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Map each day to the first block day on or after it (NULL past the last block day)."""
    marks = raw_days.select("day", F.lit(None).cast("date").alias("block_day")).unionByName(
        calendar.select("day", F.col("day").alias("block_day"))
    )
    ahead = Window.orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return marks.select("day", F.first("block_day", ignorenulls=True).over(ahead).alias("to_day")).distinct()


def holder_age_supply(lifecycle: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per block day and age band holding coins: outputs, coins, band bounds and holder class."""
    spark = lifecycle.sparkSession
    bands = F.broadcast(_bands(spark))
    alive = lifecycle.where(
        F.col("spent_day").isNull() | (F.col("spent_day") > F.col("created_day"))
    ).groupBy("created_day", "spent_day").agg(
        F.count(F.lit(1)).alias("outputs"), F.sum(F.col("value_btc").cast(D.COIN_SUM)).cast(D.COIN_SUM).alias("value")
    ).checkpoint()
    start = F.date_add("created_day", F.col("min_age_days"))
    band_end = F.when(F.col("max_age_days").isNotNull(), F.date_add("created_day", F.col("max_age_days")))
    end = F.least(band_end, F.col("spent_day"))
    band_array = F.array(
        *[
            F.struct(F.lit(n).alias("age_band"), F.lit(lo).alias("min_age_days"),
                     F.lit(hi).cast("int").alias("max_age_days"))
            for n, lo, hi in AGE_BANDS
        ]
    )
    per_band = alive.select("*", F.explode(band_array).alias("band")).select(
        "created_day", "spent_day", "outputs", "value", "band.*"
    )
    spans = per_band.select("age_band", start.alias("a"), end.alias("b"), "outputs", "value")
    spans = spans.where(F.col("b").isNull() | (F.col("b") > F.col("a")))
    deltas = spans.select("age_band", F.col("a").alias("raw_day"), F.col("outputs").alias("n"),
                          F.col("value").alias("v")).unionByName(
        spans.where(F.col("b").isNotNull()).select(
            "age_band", F.col("b").alias("raw_day"), (-F.col("outputs")).alias("n"), (-F.col("value")).alias("v")
        )
    )
    per_raw_day = deltas.groupBy("age_band", "raw_day").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    mapping = _next_block_day(per_raw_day.select(F.col("raw_day").alias("day")).distinct(), calendar)
    shifted = per_raw_day.join(
        F.broadcast(mapping.withColumnRenamed("day", "raw_day")), "raw_day"
    ).where(F.col("to_day").isNotNull()).select("age_band", F.col("to_day").alias("day"), "n", "v")
    held = held_by_group(shifted, "age_band", calendar)
    return held.join(bands, "age_band").select(
        "day",
        "age_band",
        "min_age_days",
        "max_age_days",
        F.when(F.col("min_age_days") >= LONG_TERM_DAYS, F.lit("long_term")).otherwise(F.lit("short_term")).alias(
            "holder"
        ),
        F.col("held_n").cast("bigint").alias("utxo_count"),
        F.col("held_v").cast(schemas.AMOUNT).alias("supply_btc"),
    )
