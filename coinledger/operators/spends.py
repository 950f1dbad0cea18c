"""Spend resolution: match inputs to the outputs they consume.

The sequential UTXO update of a node is one equi-join here. An input may
spend an output with the same outpoint at a strictly smaller position; the
first such input per outpoint is the spend, later ones are double spends,
inputs without such an output are unknown spends.

All three come from a single left join of inputs to outputs on the outpoint
(the outputs side has one row per outpoint), followed by a numbering of the
inputs of each outpoint, which needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinledger.functions import decimals as D

OUTPOINT = ["spent_txid", "spent_vout"]

SPEND_COLUMNS = (
    "spending_txid",
    "vin",
    "block_height",
    "tx_index",
    "spent_txid",
    "spent_vout",
    "spent_at",
    "spent_day",
    "value_btc",
    "created_at",
    "created_day",
    "cost_basis_usd",
)


def _before(h1: Column, i1: Column, h2: Column, i2: Column) -> Column:
    """Position ``(h1, i1)`` is strictly before ``(h2, i2)``."""
    return (h1 < h2) | ((h1 == h2) & (i1 < i2))


def match_inputs(refs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Each input with the output it names, and whether that output exists before it.

    Adds ``out_height``, ``out_tx_index``, the output's value, times and cost
    basis, and ``matched``. One row per input: outputs are unique per outpoint.
    """
    o = outputs.select(
        F.col("txid").alias("spent_txid"),
        F.col("vout").alias("spent_vout"),
        F.col("block_height").alias("out_height"),
        F.col("tx_index").alias("out_tx_index"),
        "value_btc",
        "created_at",
        "created_day",
        "cost_basis_usd",
    )
    joined = refs.join(o, OUTPOINT, "left")
    matched = F.coalesce(
        _before(F.col("out_height"), F.col("out_tx_index"), F.col("block_height"), F.col("tx_index")),
        F.lit(False),
    )
    return joined.withColumn("matched", matched)


def in_turn(matched: DataFrame) -> DataFrame:
    """Number the inputs that may spend the same output by position (``turn``); the first one spends it.

    Later ones also get its ``first_spending_txid``. The join has left the rows clustered by outpoint, so nothing is
    shuffled again.
    """
    by_position = Window.partitionBy(*OUTPOINT, "matched").orderBy("block_height", "tx_index", "vin")
    turn = F.row_number().over(by_position)
    return matched.select(
        "*",
        turn.alias("turn"),
        F.when(turn > 1, F.first("spending_txid").over(by_position)).alias("first_spending_txid"),
    )


def is_first_spend() -> Column:
    """Whether a numbered input spends its output."""
    return F.col("matched") & (F.col("turn") == 1)


def first_spends(judged: DataFrame) -> DataFrame:
    """The spend of each outpoint: its first matching input by ``(block_height, tx_index, vin)``."""
    return judged.where(is_first_spend()).select(*SPEND_COLUMNS)


def unknown_spends(matched: DataFrame) -> DataFrame:
    """Inputs whose outpoint has no spendable output at a strictly smaller position."""
    return matched.where(~F.col("matched")).select(
        "spending_txid",
        "block_height",
        "tx_index",
        "vin",
        "spent_txid",
        "spent_vout",
        F.concat_ws(":", F.col("spent_txid"), F.col("spent_vout").cast("string")).alias("outpoint"),
    )


def double_spends(judged: DataFrame) -> DataFrame:
    """Matching inputs of an outpoint other than its first spend."""
    return judged.where(F.col("matched") & (F.col("turn") > 1)).select(
        "spending_txid",
        "block_height",
        "tx_index",
        "vin",
        "spent_txid",
        "spent_vout",
        "first_spending_txid",
    )


def output_lifecycle(outputs: DataFrame, spends: DataFrame) -> DataFrame:
    """Each spendable output with its spent state (all three spend columns set, or all NULL)."""
    s = spends.select(
        F.col("spent_txid").alias("txid"),
        F.col("spent_vout").alias("vout"),
        F.col("spending_txid").alias("spent_by_txid"),
        "spent_at",
        "spent_day",
    )
    return _with_spent_state(outputs.join(s, ["txid", "vout"], "left"))


def lifecycle_from_inputs(outputs: DataFrame, refs: DataFrame) -> DataFrame:
    """The rows of :func:`output_lifecycle`, straight from the inputs of the same ledger.

    Outputs and inputs are shuffled once each, by outpoint; the first input after an output spends it.
    """
    inputs = refs.select(
        *OUTPOINT,
        F.col("block_height").alias("in_height"),
        F.col("tx_index").alias("in_tx_index"),
        "vin",
        F.col("spending_txid").alias("spent_by_txid"),
        "spent_at",
        "spent_day",
    )
    names_it = (F.col("txid") == F.col("spent_txid")) & (F.col("vout") == F.col("spent_vout"))
    after = _before(F.col("block_height"), F.col("tx_index"), F.col("in_height"), F.col("in_tx_index"))
    in_order = Window.partitionBy("txid", "vout").orderBy("in_height", "in_tx_index", "vin")
    first = outputs.join(inputs, names_it & after, "left").withColumn("nth", F.row_number().over(in_order)).where("nth = 1")
    return _with_spent_state(first)


def _with_spent_state(outputs: DataFrame) -> DataFrame:
    return outputs.select(
        "txid",
        "vout",
        "value_btc",
        "address",
        "block_height",
        "created_at",
        "created_day",
        "cost_basis_usd",
        F.col("spent_by_txid").isNotNull().alias("is_spent"),
        "spent_by_txid",
        "spent_at",
        "spent_day",
    )


def outpoint_lookup(refs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every distinct referenced outpoint with its output's details, NULL when unknown."""
    keys = refs.select(F.col("spent_txid").alias("txid"), F.col("spent_vout").alias("vout")).distinct()
    o = outputs.select("txid", "vout", "value_btc", "created_at", "created_day", "cost_basis_usd",
                       F.lit(True).alias("hit"))
    return keys.join(o, ["txid", "vout"], "left").select(
        "txid",
        "vout",
        F.coalesce(F.col("hit"), F.lit(False)).alias("found"),
        "value_btc",
        "created_at",
        "created_day",
        "cost_basis_usd",
    )


def valued_spends(spends: DataFrame, prices: DataFrame) -> DataFrame:
    """Each spend valued at the spend day's price and at its frozen cost basis."""
    p = F.broadcast(prices.select(F.col("day").alias("spent_day"), F.col("price_usd").alias("spend_price_usd")))
    return spends.join(p, "spent_day").select(
        "spent_txid",
        "spent_vout",
        "spending_txid",
        "vin",
        "spent_day",
        "value_btc",
        "cost_basis_usd",
        "spend_price_usd",
        D.round_to(D.usd(F.col("value_btc"), F.col("spend_price_usd")), D.T.DecimalType(30, 8)).alias(
            "realized_value_usd"
        ),
        D.round_to(D.usd(F.col("value_btc"), F.col("cost_basis_usd")), D.T.DecimalType(30, 8)).alias(
            "basis_value_usd"
        ),
    )


def utxo_snapshot(lifecycle: DataFrame, as_of: Column) -> DataFrame:
    """Outputs alive at the end of ``as_of``: created by then and not spent by then.

    ``as_of`` is a column expression (a literal date or a one-row scalar).
    An output whose spend is dated before its creation is never alive.
    """
    alive = (F.col("created_day") <= as_of) & (
        F.col("spent_day").isNull() | (F.col("spent_day") > as_of)
    )
    return lifecycle.where(alive).select(
        "txid", "vout", "value_btc", "address", "created_day", "cost_basis_usd"
    )


def backdated_spends(spends: DataFrame) -> DataFrame:
    """Spends dated before the output they consume."""
    return spends.where(F.col("spent_day") < F.col("created_day")).select(
        "spent_txid", "spent_vout", "spending_txid", "created_day", "spent_day", "value_btc"
    )
