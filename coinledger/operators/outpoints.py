"""Outputs and the inputs that name them, settled together.

A ledger that is stored needs both tables whole: the outputs, first position
winning, and the inputs with what they spend. Here both are rows of one frame,
shuffled once and put in order for each outpoint. Rows are clustered by the transaction
that made the output, so those of one transaction stay side by side and pack well; ids travel as bytes.
Outputs and spends that are stored already take part as further rows; they
settle what the new ones may do and are not returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import ids
from coinledger.operators import flatten as FL

OUTPOINT = ["txid", "vout"]
OUTPUT_COLUMNS = tuple(schemas.TX_OUTPUTS.fieldNames())
INPUT_COLUMNS = (*schemas.TX_INPUTS.fieldNames(), "matched", "turn", "first_spending_txid")


def _rows(table: DataFrame, is_input: bool, stored: bool, **columns: str) -> DataFrame:
    """Rows of ``table`` in the common columns, ids packed; those not named are NULL."""
    types = {
        "txid": "string", "vout": "int", "block_height": "int", "tx_index": "int", "pos": "int", "at": "timestamp", "day": "date",
        "value_btc": schemas.AMOUNT, "address": "string", "basis": schemas.AMOUNT, "spending_txid": "string",
    }
    rows = table.select(
        F.lit(is_input).alias("is_input"),
        F.lit(stored).alias("stored"),
        *[(F.col(columns[c]) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
    )
    return ids.pack(rows, "txid", "spending_txid")


_POSITION = {"block_height": "block_height", "tx_index": "tx_index"}
_SPENT = {"txid": "spent_txid", "vout": "spent_vout", "pos": "vin", "spending_txid": "spending_txid", **_POSITION}


def new_rows(block_txs: DataFrame) -> DataFrame:
    """The spendable outputs and the inputs of valid transactions, as rows of one frame."""
    outputs = _rows(
        FL.output_rows(block_txs).where(FL.is_spendable()), False, False,
        txid="txid", vout="vout", pos="pos", at="block_time", day="block_day", value_btc="value_btc", address="address", **_POSITION,
    )
    return outputs.unionByName(_rows(FL.input_rows(block_txs), True, False, at="spent_at", day="spent_day", **_SPENT))


def stored_rows(outputs: DataFrame, spends: DataFrame) -> DataFrame:
    """Stored outputs and spends in the same columns, with no more than later inputs need of them."""
    made = _rows(
        outputs, False, True,
        txid="txid", vout="vout", at="created_at", day="created_day", value_btc="value_btc", basis="cost_basis_usd", **_POSITION,
    )
    return made.unionByName(_rows(spends, True, True, **_SPENT))


def settle(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """The outputs table and the judged inputs of ``rows`` in one frame, told apart by ``is_input``.

    Of the outputs with one outpoint a stored one stays, else the first by position. An input is
    ``matched`` when that output sits before it; ``turn`` numbers the matched inputs of an outpoint, and the first spends it.
    """
    # stored outputs first, then new ones, then inputs; each by position
    order = ["is_input", F.col("is_input") | ~F.col("stored"), "block_height", "tx_index", "pos", "value_btc", "address", "at", "day"]
    so_far = Window.partitionBy(*OUTPOINT).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    output = F.struct("block_height", "tx_index", "value_btc", "at", "day", "basis")
    placed = rows.repartition("txid").distinct().select(
        "*",
        F.row_number().over(Window.partitionBy(*OUTPOINT).orderBy(*order)).alias("nth"),
        F.first(F.when(~F.col("is_input"), output)).over(so_far).alias("made"),
    )
    before = F.struct("made.block_height", "made.tx_index") < F.struct("block_height", "tx_index")
    matched = F.col("is_input") & F.col("made").isNotNull() & (F.col("stored") | before)
    judged = placed.withColumn("matched", matched).select(
        "*",
        F.count(F.when(F.col("matched"), 1)).over(so_far).alias("turn"),
        F.first(F.when(F.col("matched"), F.col("spending_txid")), ignorenulls=True).over(so_far).alias("first_spending_txid"),
    )
    kept = judged.where(~F.col("stored") & (F.col("is_input") | (F.col("nth") == 1)))
    price = F.broadcast(prices.select(F.col("day").alias("created_day"), "price_usd"))

    def of_input(column: str):
        return F.when(F.col("is_input"), F.col(column))

    kept = ids.unpack(kept.withColumn("created_day", F.col("made.day")), "txid", "spending_txid", "first_spending_txid")
    return kept.join(price, "created_day", "left").select(
        "is_input",
        F.when(~F.col("is_input"), F.col("txid")).alias("txid"),
        F.when(~F.col("is_input"), F.col("vout")).alias("vout"),
        F.col("made.value_btc").alias("value_btc"),
        "address",
        "block_height",
        "tx_index",
        F.col("made.at").alias("created_at"),
        "created_day",
        F.coalesce("made.basis", "price_usd").cast(schemas.AMOUNT).alias("cost_basis_usd"),
        "spending_txid",
        of_input("pos").alias("vin"),
        of_input("txid").alias("spent_txid"),
        of_input("vout").alias("spent_vout"),
        of_input("at").alias("spent_at"),
        of_input("day").alias("spent_day"),
        "matched",
        F.col("turn").cast("int").alias("turn"),
        F.when(F.col("turn") > 1, F.col("first_spending_txid")).alias("first_spending_txid"),
    )


def outputs_of(settled: DataFrame) -> DataFrame:
    return settled.where(~F.col("is_input")).select(*OUTPUT_COLUMNS)


def inputs_of(settled: DataFrame) -> DataFrame:
    return settled.where("is_input").select(*INPUT_COLUMNS)
