"""Daily valuation metrics from signed flows and running sums.

Supply and realized cap at the end of day ``d`` are sums over every output
created by ``d``. Evaluating them per day costs O(days x outputs). Instead,
each output and spend becomes signed deltas on one day:

=========  ==================================  ================  =================
row        day                                 supply delta      realized delta
=========  ==================================  ================  =================
output     created_day                         +value            +value x basis
spend      spent_day                           -value            0
spend      greatest(spent_day, created_day)    0                 -value x basis
=========  ==================================  ================  =================

The deltas are pre-aggregated by day (map-side), which leaves one row per
day, and a running sum over the day calendar gives the series. A spend dated
before its output lowers supply on its own day and never enters realized cap.

Frames keyed by day are bounded by the calendar (about 365 rows a year), so
windows over the whole calendar and broadcasts of the price history are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinledger import schemas
from coinledger.functions import decimals as D
from coinledger.functions import valuation as V

FLOW_COLUMNS = ("supply_delta", "realized_delta", "spent_btc", "spent_basis", "cdd")



def _running():
    """Running frame over the day calendar (one row per day, so one small partition)."""
    return Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def block_days(blocks: DataFrame, from_day: Column | None = None, to_day: Column | None = None) -> DataFrame:
    """Distinct block days, optionally within an inclusive range."""
    days = blocks.select("day").distinct()
    if from_day is not None:
        days = days.where(F.col("day") >= from_day)
    if to_day is not None:
        days = days.where(F.col("day") <= to_day)
    return days


def chain_bounds(blocks: DataFrame) -> DataFrame:
    """First and last block day and lowest and highest height (all NULL when empty)."""
    return blocks.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.min("height").alias("first_height"),
        F.max("height").alias("last_height"),
    )


def _flows(day: Column, **values: Column) -> list[Column]:
    cols = [day.alias("day")]
    types = {f.name: f.dataType for f in schemas.DAILY_FLOWS.fields}
    for name in FLOW_COLUMNS:
        cols.append(values.get(name, D.zero(types[name])).cast(types[name]).alias(name))
    return cols


def daily_flows(outputs: DataFrame, spends: DataFrame, by_block: bool = False) -> DataFrame:
    """Per-day signed deltas of supply and realized cap, and the day's spent sums.

    Additive across ingest batches: flows of two disjoint sets of rows sum to
    the flows of their union. With ``by_block`` the flows also keep the
    ``block_height`` of the row that caused them (the creating or spending
    block), so stored flows can be superseded from a height upward.
    """
    basis = D.usd(F.col("value_btc"), F.col("cost_basis_usd"))
    age = F.greatest(F.datediff("spent_day", "created_day"), F.lit(0))
    block = [F.col("block_height")] if by_block else []
    created = outputs.select(
        *block, *_flows(F.col("created_day"), supply_delta=F.col("value_btc"), realized_delta=basis)
    )
    at_spend = _flows(
        F.col("spent_day"),
        supply_delta=-F.col("value_btc"),
        spent_btc=F.col("value_btc"),
        spent_basis=basis,
        cdd=F.col("value_btc") * age,
    )
    retired = _flows(F.greatest("spent_day", "created_day"), realized_delta=-basis)
    # both rows of a spend come from one pass over the spends
    spent = spends.select(*block, F.inline(F.array(F.struct(*at_spend), F.struct(*retired))))
    keys = ["block_height", "day"] if by_block else ["day"]
    return sum_flows(created.unionByName(spent), keys)


def sum_flows(flows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add flows of the same day (or of the same ``keys``)."""
    keys = keys or ["day"]
    return flows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in FLOW_COLUMNS]).select(
        *keys, *[F.col(c).cast(f.dataType).alias(c) for c, f in
                 zip(FLOW_COLUMNS, schemas.DAILY_FLOWS.fields[1:])]
    )


def running_series(flows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day: running supply and realized cap, and that day's spent sums.

    ``calendar`` lists the days to report (block days). Deltas never fall on
    other days, so the left join loses nothing.
    """
    daily = calendar.select("day").join(sum_flows(flows), "day", "left")
    zero16 = D.zero(D.USD16)
    zero8 = D.zero(D.COIN_SUM)
    return daily.select(
        "day",
        F.sum(F.coalesce("supply_delta", zero8)).over(_running()).alias("supply"),
        F.sum(F.coalesce("realized_delta", zero16)).over(_running()).cast(D.USD16).alias("realized"),
        F.coalesce("spent_btc", zero8).alias("spent_btc"),
        F.coalesce("spent_basis", zero16).alias("spent_basis"),
        F.coalesce("cdd", zero8).alias("cdd"),
    )


def metrics_from_series(series: DataFrame, prices: DataFrame) -> DataFrame:
    """Apply the valuation formulas to a running series and round once to stored types."""
    p = F.broadcast(prices.select("day", F.col("price_usd").alias("spot")))
    s = series.join(p, "day")
    market = V.market_cap(F.col("supply"), F.col("spot"))
    realized_value = D.usd(F.col("spent_btc"), F.col("spot"))
    return s.select(
        "day",
        F.col("spot").cast(schemas.AMOUNT).alias("spot_price_usd"),
        F.col("supply").cast(schemas.AMOUNT).alias("circulating_supply_btc"),
        market.cast(schemas.CAP).alias("market_cap_usd"),
        F.col("realized").cast(schemas.CAP).alias("realized_cap_usd"),
        V.mvrv(market, F.col("realized")).alias("mvrv"),
        V.nupl(market, F.col("realized")).alias("nupl"),
        V.sopr(realized_value, F.col("spent_basis")).alias("sopr"),
        F.col("cdd").cast(schemas.CAP).alias("cdd"),
        F.current_timestamp().alias("updated_at"),
    )


def daily_metrics(flows: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """One row of valuation metrics per calendar day."""
    return metrics_from_series(running_series(flows, calendar), prices)


def circulating_supply(series: DataFrame) -> DataFrame:
    return series.select("day", F.col("supply").cast(schemas.AMOUNT).alias("circulating_supply_btc"))


def realized_cap(series: DataFrame) -> DataFrame:
    return series.select("day", F.col("realized").cast(schemas.CAP).alias("realized_cap_usd"))


def coin_days_destroyed(series: DataFrame) -> DataFrame:
    return series.select("day", F.col("cdd").cast(schemas.CAP).alias("cdd"))


def spent_value(series: DataFrame, prices: DataFrame) -> DataFrame:
    """Per day: coins spent valued at the day's price, and at their original cost basis."""
    p = F.broadcast(prices.select("day", F.col("price_usd").alias("spot")))
    return series.join(p, "day").select(
        "day",
        D.usd(F.col("spent_btc"), F.col("spot")).cast(schemas.CAP).alias("realized_value_usd"),
        F.col("spent_basis").cast(schemas.CAP).alias("original_basis_usd"),
    )


def utxo_set_size(lifecycle: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count and value of the unspent set at the end of each calendar day.

    An output enters on its creation day and leaves on its spend day, or on
    its creation day when the spend is dated earlier (then it is never alive).
    """
    enter = lifecycle.select(
        F.col("created_day").alias("day"), F.lit(1).alias("n"), F.col("value_btc").alias("v")
    )
    leave = lifecycle.where(F.col("spent_day").isNotNull()).select(
        F.greatest("spent_day", "created_day").alias("day"),
        F.lit(-1).alias("n"),
        (-F.col("value_btc")).alias("v"),
    )
    deltas = enter.unionByName(leave).groupBy("day").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    daily = calendar.select("day").join(deltas, "day", "left")
    return daily.select(
        "day",
        F.sum(F.coalesce("n", F.lit(0))).over(_running()).cast("bigint").alias("utxo_count"),
        F.sum(F.coalesce("v", D.zero(D.COIN_SUM))).over(_running()).cast(schemas.AMOUNT).alias("utxo_value_btc"),
    )


def coinbase_issuance(transactions: DataFrame, outputs: DataFrame, blocks: DataFrame,
                      calendar: DataFrame) -> DataFrame:
    """Coins minted per block day by coinbase transactions (first occurrence of each txid)."""
    day_of = blocks.select(F.col("height").alias("block_height"), "day")
    coinbases = transactions.where(F.col("is_coinbase")).join(day_of, "block_height")
    counts = coinbases.groupBy("day").agg(F.count(F.lit(1)).alias("coinbase_txs"))
    minted = (
        outputs.select("txid", "value_btc")
        .join(coinbases.select("txid", "day"), "txid")
        .groupBy("day")
        .agg(F.sum("value_btc").alias("issued"))
    )
    return (
        calendar.select("day")
        .join(counts, "day", "left")
        .join(minted, "day", "left")
        .select(
            "day",
            F.coalesce("coinbase_txs", F.lit(0)).cast("bigint").alias("coinbase_txs"),
            F.coalesce("issued", D.zero(D.COIN_SUM)).cast(schemas.AMOUNT).alias("issued_btc"),
        )
    )
