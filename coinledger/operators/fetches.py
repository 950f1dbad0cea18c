"""The landed block feed: fetches, accepted blocks and feed-level checks.

A fetch is one delivery of one block from the node. Deliveries can repeat,
arrive truncated, or carry a competing block at a height already seen. The
ledger accepts, per height, the first complete fetch received; every other
fetch is explained by one of the reports below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinledger.functions.dates import epoch_to_timestamp, epoch_to_utc_day

# Height buckets used to compute "next accepted height" without sending all
# heights to one task: windows run per bucket, and only one row per bucket
# crosses bucket borders.
HEIGHT_BUCKET = 1 << 16


def distinct_fetches(headers: DataFrame) -> DataFrame:
    """One header row per ``fetch_id``; repeated deliveries are identical copies."""
    return headers.dropDuplicates(["fetch_id"])


def fetch_tx_stats(txs: DataFrame) -> DataFrame:
    """Per fetch: distinct transaction positions delivered, and their range.

    Only ``fetch_id`` and ``tx_index`` are read, so the nested transaction
    bodies never leave the scan.
    """
    return (
        txs.select("fetch_id", "tx_index")
        .groupBy("fetch_id")
        .agg(
            F.count_distinct("tx_index").alias("tx_rows"),
            F.min("tx_index").alias("min_index"),
            F.max("tx_index").alias("max_index"),
        )
    )


def block_feed_read(headers: DataFrame, txs: DataFrame) -> DataFrame:
    """Describe each distinct fetch: UTC time and day, rows delivered, completeness.

    A fetch is complete when its distinct positions are exactly ``0 .. n_tx-1``.
    """
    stats = fetch_tx_stats(txs)
    tx_rows = F.coalesce(F.col("tx_rows").cast("int"), F.lit(0))
    complete = (tx_rows == F.col("n_tx")) & (
        (F.col("n_tx") == 0)
        | ((F.col("min_index") == 0) & (F.col("max_index") == F.col("n_tx") - 1))
    )
    return (
        distinct_fetches(headers)
        .join(stats, "fetch_id", "left")
        .select(
            "fetch_id",
            "height",
            "block_hash",
            epoch_to_timestamp(F.col("block_time")).alias("block_time"),
            epoch_to_utc_day(F.col("block_time")).alias("day"),
            "n_tx",
            "received_at",
            tx_rows.alias("tx_rows"),
            F.coalesce(complete, F.lit(False)).alias("complete"),
        )
    )


def truncated_fetches(fetches: DataFrame) -> DataFrame:
    """Fetches whose transaction list is incomplete; they are never accepted."""
    return fetches.where(~F.col("complete")).select(
        "fetch_id", "height", "block_hash", "n_tx", "tx_rows", "received_at"
    )


def accepted_blocks(fetches: DataFrame) -> DataFrame:
    """One block per height: the complete fetch received first (ties: smaller ``fetch_id``)."""
    first = F.min(
        F.struct("received_at", "fetch_id", "block_hash", "block_time", "day")
    ).alias("a")
    return (
        fetches.where(F.col("complete"))
        .groupBy("height")
        .agg(first)
        .select(
            "height",
            F.col("a.block_hash").alias("block_hash"),
            F.col("a.block_time").alias("block_time"),
            F.col("a.day").alias("day"),
            F.col("a.fetch_id").alias("fetch_id"),
            F.col("a.received_at").alias("received_at"),
        )
    )


def _other_complete_fetches(fetches: DataFrame, accepted: DataFrame) -> DataFrame:
    stored = accepted.select(
        "height",
        F.col("fetch_id").alias("accepted_fetch_id"),
        F.col("block_hash").alias("stored_hash"),
    )
    return (
        fetches.where(F.col("complete"))
        .join(stored, "height")
        .where(F.col("fetch_id") != F.col("accepted_fetch_id"))
    )


def repeated_fetches(fetches: DataFrame, accepted: DataFrame) -> DataFrame:
    """Complete fetches that repeat the accepted block of their height (same hash)."""
    return (
        _other_complete_fetches(fetches, accepted)
        .where(F.col("block_hash") == F.col("stored_hash"))
        .select("fetch_id", "height", "block_hash", "received_at")
    )


def reorg_conflicts(fetches: DataFrame, accepted: DataFrame) -> DataFrame:
    """Complete fetches carrying another hash than the accepted block: a reorg, reported only."""
    return (
        _other_complete_fetches(fetches, accepted)
        .where(F.col("block_hash") != F.col("stored_hash"))
        .select(
            "height",
            "stored_hash",
            F.col("block_hash").alias("incoming_hash"),
            "fetch_id",
            "received_at",
        )
    )


def source_blocks(fetches: DataFrame) -> DataFrame:
    """The node's current view per height: the complete fetch received last (ties: larger id)."""
    last = F.max(F.struct("received_at", "fetch_id", "block_hash")).alias("s")
    return (
        fetches.where(F.col("complete"))
        .groupBy("height")
        .agg(last)
        .select("height", F.col("s.block_hash").alias("source_hash"))
    )


def chain_tip(fetches: DataFrame) -> DataFrame:
    """One row: the highest height with a complete fetch (NULL when none)."""
    return fetches.where(F.col("complete")).agg(F.max("height").alias("tip"))


def with_next_height(heights: DataFrame) -> DataFrame:
    """Add ``next_height``: the next larger value of ``height`` in the frame, NULL for the last.

    Computed with windows per height bucket plus a window over the (few)
    bucket summaries, so no task sees more than one bucket of heights.
    """
    bucketed = heights.select("height").distinct().withColumn(
        "bucket", F.floor(F.col("height") / F.lit(HEIGHT_BUCKET))
    )
    within = Window.partitionBy("bucket").orderBy("height")
    local = bucketed.withColumn("local_next", F.lead("height").over(within))
    firsts = bucketed.groupBy("bucket").agg(F.min("height").alias("bucket_first"))
    next_first = firsts.select(
        "bucket",
        F.lead("bucket_first").over(Window.orderBy("bucket")).alias("following_first"),
    )
    return local.join(next_first, "bucket").select(
        "height", F.coalesce("local_next", "following_first").alias("next_height")
    )


def height_gaps(accepted: DataFrame) -> DataFrame:
    """Maximal runs of missing heights between 0 and the highest accepted height."""
    nxt = with_next_height(accepted)
    inner = nxt.where(F.col("next_height") > F.col("height") + 1).select(
        (F.col("height") + 1).alias("first_missing"),
        (F.col("next_height") - 1).alias("last_missing"),
    )
    lowest = accepted.agg(F.min("height").alias("low"))
    leading = lowest.where(F.col("low") > 0).select(
        F.lit(0).alias("first_missing"), (F.col("low") - 1).alias("last_missing")
    )
    return inner.unionByName(leading).select(
        "first_missing",
        "last_missing",
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing"),
    )


def late_blocks(accepted: DataFrame) -> DataFrame:
    """Accepted blocks that landed after a block of a later day had already landed.

    ``latest_day_before`` is a prefix maximum of ``day`` in ``received_at``
    order, excluding blocks received at the same instant. It is computed per
    UTC landing day and combined with a prefix over the landing-day maxima,
    so no single task orders the whole feed.
    """
    t = accepted.select(
        "height",
        "day",
        "received_at",
        F.unix_micros("received_at").alias("us"),
        F.floor(F.unix_seconds("received_at") / F.lit(86400)).alias("landing"),
    )
    strictly_before = (
        Window.partitionBy("landing").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    )
    local = t.withColumn("local_max", F.max("day").over(strictly_before))
    per_landing = t.groupBy("landing").agg(F.max("day").alias("landing_max"))
    earlier = per_landing.select(
        "landing",
        F.max("landing_max")
        .over(Window.orderBy("landing").rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier_max"),
    )
    latest_before = F.greatest("local_max", "earlier_max")
    return (
        local.join(earlier, "landing")
        .select("height", "day", "received_at", latest_before.alias("latest_day_before"))
        .where(F.col("latest_day_before") > F.col("day"))
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Relative rank error of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 100000


def approx_quantiles(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Rows ``(q, <name>)`` of approximate quantiles of a BIGINT expression; none on empty input."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    sketch = df.agg(
        F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("v"), F.count(value).alias("n")
    )
    return sketch.where(F.col("n") > 0).select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias(name))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col(f"z.{name}").alias(name))


def feed_lag_quantiles(accepted: DataFrame) -> DataFrame:
    """Approximate quantiles of landing lag (seconds from block time to receipt)."""
    lag = F.unix_seconds("received_at") - F.unix_seconds("block_time")
    return approx_quantiles(accepted, lag.cast("bigint"), "lag_seconds").select(
        "q", F.col("lag_seconds").cast("bigint").alias("lag_seconds")
    )


def missing_prices(accepted: DataFrame, prices: DataFrame) -> DataFrame:
    """Days of accepted blocks without a valid price: first height and block count per day.

    Their blocks are kept out of the ledger. ``prices`` has one row per day.
    """
    return (
        accepted.join(F.broadcast(prices.select("day")), "day", "left_anti")
        .groupBy("day")
        .agg(F.min("height").alias("first_height"), F.count(F.lit(1)).alias("blocks"))
    )
