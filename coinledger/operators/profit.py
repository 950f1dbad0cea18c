"""How much of the supply stands in profit or in loss on each block day.

Outputs are grouped by their cost basis, a price of their creation day, so
there are about as many groups as days. What each group holds is a running
sum, and every day compares its price with one amount per basis: the work
after the first aggregate is bounded by pairs of days, whatever the number of outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import decimals as D
from coinledger.operators.addresses import held_by_group, holding_deltas


def profit_supply(lifecycle: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Per block day: coins in profit, in loss and even, and the unrealized profit and loss in USD."""
    by_basis = lifecycle.select(F.col("cost_basis_usd").alias("address"), "created_day", "spent_day", "value_btc")
    deltas = holding_deltas(by_basis, F.col("value_btc").cast(D.COIN_SUM)).withColumnRenamed("address", "basis")
    held = held_by_group(deltas, "basis", calendar)
    spot = F.broadcast(prices.select("day", F.col("price_usd").alias("spot")))
    gain = F.col("spot") - F.col("basis")

    def total(state: Column, value: Column) -> Column:
        return F.sum(F.when(state, value))

    daily = held.join(spot, "day").groupBy("day").agg(
        total(gain > 0, F.col("held_v")).alias("profit_btc"),
        total(gain < 0, F.col("held_v")).alias("loss_btc"),
        total(gain == 0, F.col("held_v")).alias("even_btc"),
        total(gain > 0, D.usd(F.col("held_v"), gain)).alias("unrealized_profit_usd"),
        total(gain < 0, D.usd(F.col("held_v"), -gain)).alias("unrealized_loss_usd"),
    )
    kinds = {"profit_btc": schemas.AMOUNT, "loss_btc": schemas.AMOUNT, "even_btc": schemas.AMOUNT, "unrealized_profit_usd": schemas.CAP, "unrealized_loss_usd": schemas.CAP}
    return calendar.select("day").join(daily, "day", "left").select(
        "day", *[F.coalesce(F.col(c).cast(kind), D.zero(kind)).alias(c) for c, kind in kinds.items()]
    )
