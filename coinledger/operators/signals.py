"""Market-cycle indicators built on realized value.

An output's cost basis is the price of its creation day, so the whole ledger
is first summed by creation day, spend day and basis. What follows works on
pairs of days, whatever the number of outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import decimals as D
from coinledger.operators import metrics as M

ISSUANCE_DAYS = 365


def value_by_days(lifecycle: DataFrame) -> DataFrame:
    """Coins per creation day, spend day (NULL while unspent) and cost basis."""
    total = F.sum("value_btc").cast(schemas.AMOUNT).alias("value_btc")
    return lifecycle.groupBy("created_day", "spent_day", "cost_basis_usd").agg(total)


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _coin_days(by_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per block day: coin days that the unspent coins have gathered so far.

    An amount created on day ``c`` has gathered ``amount * (d - c)`` on day
    ``d``, so running sums of the amounts and of ``amount * c`` are enough.
    """
    coins = F.col("value_btc").cast(D.COIN_SUM)
    born = F.unix_date("created_day")
    enter = by_days.select(F.col("created_day").alias("day"), coins.alias("coins"), (F.col("value_btc") * born).alias("born"))
    leave = by_days.where(F.col("spent_day").isNotNull()).select(
        F.greatest("spent_day", "created_day").alias("day"), (-coins).alias("coins"), (-F.col("value_btc") * born).alias("born")
    )
    daily = enter.unionByName(leave).groupBy("day").agg(*[F.sum(c).cast(D.COIN_SUM).alias(c) for c in ("coins", "born")])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    held = calendar.select("day").join(daily, "day", "left").select(
        "day", *[F.sum(F.coalesce(c, D.zero(D.COIN_SUM))).over(so_far).alias(c) for c in ("coins", "born")]
    )
    return held.select("day", (F.col("coins").cast(schemas.AMOUNT) * F.unix_date("day") - F.col("born")).cast("double").alias("waiting"))


def market_signals(by_days: DataFrame, issuance: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """MVRV Z-score, Puell multiple, liveliness and realized profit and loss per block day.

    ``by_days`` comes from :func:`value_by_days` and ``issuance`` holds
    ``day, issued_btc``. A ratio is NULL when its divisor is 0.
    """
    spent = by_days.where(F.col("spent_day").isNotNull())
    spot = F.broadcast(prices.select("day", F.col("price_usd").alias("spot")))
    daily = M.daily_metrics(M.daily_flows(by_days, spent), calendar, prices)

    gain = F.col("spot") - F.col("cost_basis_usd")
    made = D.usd(F.col("value_btc"), gain)
    results = spent.withColumnRenamed("spent_day", "day").join(spot, "day").groupBy("day").agg(
        F.sum(F.when(gain > 0, made)).alias("profit"), F.sum(F.when(gain < 0, -made)).alias("loss")
    )
    minted = issuance.join(spot, "day").select("day", D.usd(F.col("issued_btc"), F.col("spot")).alias("minted"))

    # windows over the calendar: one row for each block day
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    year = Window.orderBy(F.unix_date("day")).rangeBetween(1 - ISSUANCE_DAYS, Window.currentRow)
    rows = daily.join(results, "day", "left").join(minted, "day").join(_coin_days(by_days, calendar), "day")
    destroyed = F.sum("cdd").over(so_far).cast("double")

    def stored(amount: str) -> Column:
        return F.coalesce(F.col(amount).cast(schemas.CAP), D.zero(schemas.CAP))

    return rows.select(
        "day",
        _ratio(
            F.col("market_cap_usd") - F.col("realized_cap_usd"), F.stddev_pop(F.col("market_cap_usd").cast("double")).over(so_far)
        ).alias("mvrv_z"),
        _ratio(F.col("minted"), _ratio(F.sum("minted").over(year), F.count("minted").over(year))).alias("puell_multiple"),
        _ratio(destroyed, destroyed + F.col("waiting")).alias("liveliness"),
        stored("profit").alias("realized_profit_usd"),
        stored("loss").alias("realized_loss_usd"),
    )
