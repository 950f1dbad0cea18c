"""Flatten ledger blocks into transactions, inputs and outputs.

Each transaction row carries its position ``(block_height, tx_index)``: the
order in which a node would apply it. Order matters for first-wins keys and
for which outputs an input may spend, and a DataFrame has to carry it as data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinledger.functions import ids


def is_coinbase(vin: Column) -> Column:
    """A coinbase's first input has its ``coinbase`` field set (any text, even empty)."""
    return F.coalesce(F.get(vin, 0).getField("coinbase").isNotNull(), F.lit(False))


def malformed_reason(vin: Column, vout: Column, coinbase: Column) -> Column:
    """First broken required-field rule of a transaction, or NULL when it is well formed."""
    no_inputs = F.coalesce(F.size(vin), F.lit(0)) == 0
    missing_outpoint = ~coinbase & F.coalesce(
        F.exists(vin, lambda x: x.isNull() | x.txid.isNull() | x.vout.isNull()), F.lit(False)
    )
    missing_field = F.coalesce(
        F.exists(vout, lambda o: o.isNull() | o.n.isNull() | o.value.isNull()), F.lit(False)
    )
    negative = F.coalesce(F.exists(vout, lambda o: o.value < 0), F.lit(False))
    return (
        F.when(no_inputs, F.lit("empty_vin"))
        .when(missing_outpoint, F.lit("missing_outpoint"))
        .when(missing_field, F.lit("missing_field"))
        .when(negative, F.lit("negative_value"))
    )


def block_transactions(txs: DataFrame, blocks: DataFrame, broadcast_blocks: bool = False) -> DataFrame:
    """Transactions of the given blocks (their accepted fetch), classified.

    ``blocks`` needs ``height, fetch_id, block_time, day``; with
    ``broadcast_blocks`` it is broadcast, so the nested transaction rows are
    never shuffled. A repeated delivery repeats its rows as exact copies, and
    they are kept here: every table built on these rows drops the copies on
    its own narrow rows, clustered by the key its next join or aggregate
    needs anyway, instead of shuffling the nested rows to deduplicate them.
    """
    b = blocks.select(
        "fetch_id",
        F.col("height").alias("block_height"),
        "block_time",
        F.col("day").alias("block_day"),
    )
    t = txs.select("fetch_id", "tx_index", "txid", "vin", "vout").join(
        F.broadcast(b) if broadcast_blocks else b, "fetch_id"
    )
    coinbase = is_coinbase(F.col("vin"))
    return t.select(
        "block_height",
        "tx_index",
        "txid",
        "block_time",
        "block_day",
        coinbase.alias("is_coinbase"),
        malformed_reason(F.col("vin"), F.col("vout"), coinbase).alias("malformed"),
        "vin",
        "vout",
    )


def without_copies(df: DataFrame, cluster: list[str], position: list[str]) -> DataFrame:
    """Drop repeated copies of rows, hash-clustered by ``cluster``.

    Copies of one position are equal in every column, so a plain ``distinct``
    removes them with a hash aggregate. The rows are shuffled once, by
    ``cluster``, and a following join or aggregate on ``cluster`` reuses that
    partitioning. ``position`` names the columns that identify a row within
    a cluster; every column of ``df`` must be determined by them.
    """
    missing = [c for c in [*cluster, *position] if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    return df.repartition(*cluster).distinct()


def malformed_transactions(block_txs: DataFrame) -> DataFrame:
    """Transactions that break the document's required-field rules, with the first reason."""
    return (
        block_txs.where(F.col("malformed").isNotNull())
        .select(
            F.col("block_height").alias("height"),
            "tx_index",
            "txid",
            F.col("malformed").alias("reason"),
        )
        .dropDuplicates(["height", "tx_index"])
    )


def valid_transactions(block_txs: DataFrame) -> DataFrame:
    return block_txs.where(F.col("malformed").isNull())


def ledger_transactions(block_txs: DataFrame) -> DataFrame:
    """The transactions table: one row per txid, the first position winning.

    Repeated copies of a position collapse in the same first-wins aggregate.
    """
    first = F.min(F.struct("block_height", "tx_index", "block_time", "is_coinbase")).alias("f")
    return (
        valid_transactions(block_txs)
        .groupBy("txid")
        .agg(first)
        .select(
            "txid",
            F.col("f.block_height").alias("block_height"),
            F.col("f.tx_index").alias("tx_index"),
            F.col("f.block_time").alias("block_time"),
            F.col("f.is_coinbase").alias("is_coinbase"),
        )
    )


def input_rows(block_txs: DataFrame) -> DataFrame:
    """The inputs of every valid ordinary transaction, with those of repeated deliveries."""
    ordinary = valid_transactions(block_txs).where(~F.col("is_coinbase"))
    return ordinary.select(
        F.col("txid").alias("spending_txid"),
        "block_height",
        "tx_index",
        "block_time",
        "block_day",
        F.posexplode("vin").alias("vin", "input"),
    ).select(
        "spending_txid",
        "block_height",
        "tx_index",
        "vin",
        F.col("input.txid").alias("spent_txid"),
        F.col("input.vout").alias("spent_vout"),
        F.col("block_time").alias("spent_at"),
        F.col("block_day").alias("spent_day"),
    )


def input_refs(block_txs: DataFrame, packed_ids: bool = False) -> DataFrame:
    """One row per input of every valid ordinary transaction, repeated txids included.

    Rows are hash-clustered by the referenced outpoint, the key of the spend join. With ``packed_ids`` they are
    smaller: both transaction ids stay packed.
    """
    rows = input_rows(block_txs)
    if packed_ids:
        rows = ids.pack(rows, "spending_txid", "spent_txid")
    return without_copies(rows, ["spent_txid", "spent_vout"], ["block_height", "tx_index", "vin"])


def output_address(script: Column) -> Column:
    """First entry of ``addresses`` when that list is non-empty, else ``address``, else NULL."""
    addresses = script.getField("addresses")
    return F.when(F.coalesce(F.size(addresses), F.lit(0)) > 0, F.get(addresses, 0)).otherwise(
        script.getField("address")
    )


def output_rows(block_txs: DataFrame) -> DataFrame:
    """The outputs of every valid transaction, with those of repeated deliveries.

    Also carries ``block_time`` and ``block_day`` for the tables built on it.
    """
    return (
        valid_transactions(block_txs)
        .select(
            "txid",
            "block_height",
            "tx_index",
            "block_time",
            "block_day",
            F.posexplode("vout").alias("pos", "o"),
        )
        .select(
            "txid",
            "block_height",
            "tx_index",
            "pos",
            F.col("o.n").alias("vout"),
            F.col("o.value").alias("value_btc"),
            F.col("o.scriptPubKey.type").alias("script_type"),
            output_address(F.col("o.scriptPubKey")).alias("address"),
            "block_time",
            "block_day",
        )
    )


def raw_outputs(block_txs: DataFrame, packed_ids: bool = False) -> DataFrame:
    """Every output of every valid transaction, before the unspendable filter and deduplication.

    Rows are hash-clustered by ``(txid, vout)``, the key of the outputs table. With ``packed_ids`` the transaction id stays packed.
    """
    rows = output_rows(block_txs)
    if packed_ids:
        rows = ids.pack(rows, "txid")
    return without_copies(rows, ["txid", "vout"], ["block_height", "tx_index", "pos"])


def is_spendable() -> Column:
    """Only script type ``nulldata`` is unspendable (a NULL type is kept)."""
    return ~F.col("script_type").eqNullSafe("nulldata")


RAW_OUTPUT_COLUMNS = (
    "txid", "block_height", "tx_index", "pos", "vout", "value_btc", "script_type", "address"
)


def spendable_outputs(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """The outputs table: spendable outputs keyed by outpoint, first position winning.

    The cost basis is the creation day's price, frozen here. ``prices`` has one
    row per day, so it is broadcast; the first-wins aggregate on
    ``(txid, vout)`` leaves the table clustered for the spend join.
    """
    spendable = raw.where(is_spendable())
    first = F.min(
        F.struct("block_height", "tx_index", "pos", "value_btc", "address", "block_time", "block_day")
    ).alias("f")
    keyed = spendable.groupBy("txid", "vout").agg(first).select(
        "txid",
        "vout",
        F.col("f.value_btc").alias("value_btc"),
        F.col("f.address").alias("address"),
        F.col("f.block_height").alias("block_height"),
        F.col("f.tx_index").alias("tx_index"),
        F.col("f.block_time").alias("created_at"),
        F.col("f.block_day").alias("created_day"),
    )
    basis = F.broadcast(
        prices.select(F.col("day").alias("created_day"), F.col("price_usd").alias("cost_basis_usd"))
    )
    return keyed.join(basis, "created_day").select(
        "txid",
        "vout",
        "value_btc",
        "address",
        "block_height",
        "tx_index",
        "created_at",
        "created_day",
        "cost_basis_usd",
    )
