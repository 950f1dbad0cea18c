"""Progress marks of named runs: resume checks, pending ranges, high-water marks.

Marks are keyed by run name, a handful of rows set by operators, so they are
broadcast into joins with block tables; block tables are first reduced to
the heights the marks name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinledger.operators import fetches as FX


def resume_check(marks: DataFrame, accepted: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per run: the stored block at its height mark must exist and match the source's hash.

    ``status`` is ``skipped`` (mark below 0), ``block_missing``, ``hash_mismatch`` or ``ok``.
    """
    m = marks.select("parser_name", F.col("last_processed_height").alias("height"))
    wanted = F.broadcast(m.select("height").distinct())
    stored = accepted.join(wanted, "height", "left_semi").select("height", F.col("block_hash").alias("stored_hash"))
    source = FX.source_blocks(fetches.join(wanted, "height", "left_semi"))
    j = m.join(stored, "height", "left").join(source, "height", "left")
    skipped = F.col("height") < 0
    status = (
        F.when(skipped, F.lit("skipped"))
        .when(F.col("stored_hash").isNull(), F.lit("block_missing"))
        .when(F.col("source_hash").isNull() | (F.col("source_hash") != F.col("stored_hash")), F.lit("hash_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "parser_name",
        "height",
        F.when(~skipped, F.col("stored_hash")).alias("stored_hash"),
        F.when(~skipped, F.col("source_hash")).alias("source_hash"),
        status.alias("status"),
    )


def pending_range(mark: Column, tip: Column, start: int = 0, end: int | None = None) -> tuple[Column, Column]:
    """``(lo, hi)``: from ``max(mark + 1, start)`` to ``min(end, tip)``; never rewinds below the mark."""
    lo = F.greatest(mark + 1, F.lit(start))
    hi = tip if end is None else F.least(F.lit(end), tip)
    return lo, hi


def pending_blocks(marks: DataFrame, accepted: DataFrame, fetches: DataFrame, start: int = 0,
                   end: int | None = None) -> DataFrame:
    """Per run: the height range a resumed ingest would take and the accepted blocks in it."""
    tip = FX.chain_tip(fetches).scalar()
    lo, hi = pending_range(F.col("last_processed_height"), tip, start, end)
    bounds = marks.select("parser_name", lo.alias("lo"), hi.cast("int").alias("hi"))
    in_range = (F.col("height") >= F.col("lo")) & (F.col("height") <= F.col("hi"))
    counts = (
        accepted.select("height")
        .join(F.broadcast(bounds), in_range)
        .groupBy("parser_name")
        .agg(F.count(F.lit(1)).alias("pending"))
    )
    return bounds.join(counts, "parser_name", "left").select(
        "parser_name", "lo", "hi", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending")
    )


def ledger_status(marks: DataFrame, latest_metric_day: Column) -> DataFrame:
    """Each run's marks beside the latest metric day."""
    return marks.select(
        "parser_name", "last_processed_height", "last_aggregated_day",
        latest_metric_day.alias("latest_metric_day"),
    )
