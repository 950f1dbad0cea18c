"""Audits of built ledger tables against the stored schema's rules.

Plain Parquet enforces no constraint on write, so the rules run as audits:
each returns a DataFrame of every violation (empty for a correct build).
Row rules take one pass per table; key rules are a grouped count per unique
key and an anti join per reference. Transaction ids may come packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.functions import ids
from coinledger.operators import flatten as FL

# Per audited table: key columns, required columns, columns that must not be negative.
ROW_RULES = {
    "blocks": (
        ("height",),
        ("height", "block_hash", "block_time", "day"),
        ("height",),
    ),
    "transactions": (
        ("txid",),
        ("txid", "block_height", "tx_index", "block_time", "is_coinbase"),
        ("block_height", "tx_index"),
    ),
    "tx_outputs": (
        ("txid", "vout"),
        ("txid", "vout", "value_btc", "block_height", "created_at", "created_day", "cost_basis_usd", "is_spent"),
        ("vout", "value_btc", "block_height", "cost_basis_usd"),
    ),
    "tx_inputs": (
        ("spent_txid", "spent_vout"),
        ("spending_txid", "vin", "block_height", "tx_index", "spent_txid", "spent_vout", "spent_at",
         "spent_day", "value_btc", "created_at", "created_day", "cost_basis_usd"),
        ("vin", "block_height", "tx_index", "spent_vout", "value_btc", "cost_basis_usd"),
    ),
    "price_history": (
        ("day",),
        ("day", "price_usd", "source", "updated_at"),
        ("price_usd",),
    ),
}


def key_text(df: DataFrame, *cols: str):
    """Key columns of ``df`` as text joined by ':'."""
    return F.concat_ws(":", *[ids.as_text(df, c) for c in cols])


def row_violations(df: DataFrame, table: str) -> DataFrame:
    """Broken row rules of one table: ``table_name, row_key, rule``."""
    key, required, non_negative = ROW_RULES[table]
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in required]
    checks += [F.when(F.col(c) < 0, F.lit(f"non_negative:{c}")) for c in non_negative]
    if table == "tx_outputs":
        spend_cols = [F.col(c).isNotNull() for c in ("spent_by_txid", "spent_at", "spent_day")]
        all_set = spend_cols[0] & spend_cols[1] & spend_cols[2]
        none_set = ~spend_cols[0] & ~spend_cols[1] & ~spend_cols[2]
        consistent = (F.col("is_spent") & all_set) | (~F.col("is_spent") & none_set)
        checks.append(F.when(~F.coalesce(consistent, F.lit(False)), F.lit("spend_columns")))
    broken = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return df.select(
        F.lit(table).alias("table_name"), key_text(df, *key).alias("row_key"), F.explode(broken).alias("rule")
    )


def row_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Row-rule violations over the audited tables present in ``tables``."""
    parts = [row_violations(tables[name], name) for name in ROW_RULES if name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _duplicates(df: DataFrame, table: str, cols: tuple[str, ...]) -> DataFrame:
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return (
        present.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("k"))
        .where(F.col("k") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(f"unique({','.join(cols)})").alias("constraint_name"),
            key_text(present, *cols).alias("key_value"),
        )
    )


def _dangling(child: DataFrame, table: str, cols: tuple[str, ...], parent: DataFrame, parent_name: str,
              parent_cols: tuple[str, ...]) -> DataFrame:
    present = child.select(*cols)
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    keys = parent.select(*[F.col(p).alias(c) for c, p in zip(cols, parent_cols)])
    return (
        present.join(keys, list(cols), "left_anti")
        .distinct()
        .select(
            F.lit(table).alias("table_name"),
            F.lit(f"references:{parent_name}({','.join(parent_cols)})").alias("constraint_name"),
            key_text(present, *cols).alias("key_value"),
        )
    )


def key_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Unique-key and reference violations over the ledger tables and price history."""
    b, t, o, i, p = (tables[n] for n in ("blocks", "transactions", "tx_outputs", "tx_inputs", "price_history"))
    parts = [
        _duplicates(b, "blocks", ("height",)),
        _duplicates(b, "blocks", ("block_hash",)),
        _duplicates(t, "transactions", ("txid",)),
        _duplicates(o, "tx_outputs", ("txid", "vout")),
        _duplicates(i, "tx_inputs", ("spending_txid", "vin")),
        _duplicates(p, "price_history", ("day",)),
        _dangling(t, "transactions", ("block_height",), b, "blocks", ("height",)),
        _dangling(o, "tx_outputs", ("block_height",), b, "blocks", ("height",)),
        _dangling(i, "tx_inputs", ("block_height",), b, "blocks", ("height",)),
        _dangling(o, "tx_outputs", ("txid",), t, "transactions", ("txid",)),
        _dangling(i, "tx_inputs", ("spending_txid",), t, "transactions", ("txid",)),
        _dangling(i, "tx_inputs", ("spent_txid", "spent_vout"), o, "tx_outputs", ("txid", "vout")),
        _dangling(o, "tx_outputs", ("spent_by_txid",), t, "transactions", ("txid",)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_transactions(block_txs: DataFrame) -> DataFrame:
    """Txids found at two or more positions (malformed occurrences included)."""
    positions = FL.without_copies(
        block_txs.select("txid", "block_height", "tx_index", "is_coinbase"), ["txid"], ["block_height", "tx_index"]
    )
    return (
        positions.groupBy("txid")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min(F.struct("block_height", "tx_index", "is_coinbase")).alias("f"),
        )
        .where(F.col("occurrences") >= 2)
        .select(
            "txid",
            F.col("occurrences").cast("int").alias("occurrences"),
            F.col("f.block_height").alias("first_height"),
            F.col("f.tx_index").alias("first_tx_index"),
            F.col("f.is_coinbase").alias("is_coinbase"),
        )
    )
