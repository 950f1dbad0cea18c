"""Cohort series from modules that callers bring.

A module is a function from a ledger to a DataFrame with exactly the columns
``day DATE, cohort STRING, value DECIMAL(30,8)``. It plans its whole series in
one go, so every module runs as one Spark job over all days. A ledger offers
its tables as attributes: ``blocks``, ``transactions``, ``outputs``,
``spends``, ``lifecycle`` (outputs with their spent state), ``prices`` and
``calendar`` (the block days).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import decimals as D
from coinledger.operators.addresses import holding_deltas
from coinledger.sources.feed import conform


class Ledger(Protocol):
    """The tables a module can use."""

    blocks: DataFrame
    transactions: DataFrame
    outputs: DataFrame
    spends: DataFrame
    lifecycle: DataFrame
    prices: DataFrame
    calendar: DataFrame


CohortModule = Callable[[Ledger], DataFrame]


def miner_holdings(ledger: Ledger) -> DataFrame:
    """Coins held at the end of each block day by addresses that a coinbase has ever paid, and by all others.

    Outputs without an address belong to the others.
    """
    # a block has one coinbase, so their list is small
    coinbases = F.broadcast(ledger.transactions.where("is_coinbase").select("txid", F.lit(True).alias("mined")))
    outputs = ledger.lifecycle.join(coinbases, "txid", "left")
    # one row for each address and day comes first, so a busy address is small by then
    deltas = holding_deltas(outputs, F.col("value_btc"), "mined").groupBy("address", "day").agg(F.sum("v").alias("v"), F.max("mined").alias("mined"))
    ever = F.max("mined").over(Window.partitionBy("address"))
    is_miner = F.col("address").isNotNull() & F.coalesce("miner", F.lit(False))
    daily = deltas.withColumn("miner", ever).groupBy("day").agg(
        F.sum(F.when(is_miner, F.col("v"))).alias("miner"), F.sum(F.when(~is_miner, F.col("v"))).alias("other")
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    held = ledger.calendar.select("day").join(daily, "day", "left").select(
        "day", *[F.sum(F.coalesce(c, D.zero(D.COIN_SUM))).over(so_far).alias(c) for c in ("miner", "other")]
    )
    both = F.array(*[F.struct(F.lit(c).alias("cohort"), F.col(c).cast(schemas.CAP).alias("value")) for c in ("miner", "other")])
    return held.select("day", F.inline(both))


def cohort_series(spark: SparkSession, ledger: Ledger, modules: Mapping[str, CohortModule]) -> DataFrame:
    """The series of all modules in one table, each row with its module's name.

    A module whose columns or types differ from the contract is refused with
    an error that names it, before anything runs.
    """
    series = [
        conform(module(ledger), schemas.COHORT_POINTS, f"cohort module {name!r}").select(F.lit(name).alias("module"), "*")
        for name, module in modules.items()
    ]
    if not series:
        return spark.createDataFrame([], "module string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.COHORT_POINTS))
    return reduce(DataFrame.unionByName, series)
