"""Declared schemas of the raw feed and of the ledger tables.

Every table the library reads or writes has an explicit ``StructType`` here.
Nothing is inferred: a landed file whose columns or types differ from these
is rejected before any work starts (see :func:`coinledger.sources.feed.conform`).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Exact coin amounts and USD prices: 8 decimal places.
AMOUNT = T.DecimalType(24, 8)
# Capitalisations and coin days destroyed.
CAP = T.DecimalType(30, 8)
# Ratios (MVRV, NUPL, SOPR): 12 decimal places.
RATIO = T.DecimalType(24, 12)

# ---------------------------------------------------------------- raw feed

SCRIPT_PUB_KEY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("addresses", T.ArrayType(T.StringType())),
    ]
)

TX_INPUT = T.StructType(
    [
        T.StructField("coinbase", T.StringType()),
        T.StructField("txid", T.StringType()),
        T.StructField("vout", T.IntegerType()),
    ]
)

TX_OUTPUT = T.StructType(
    [
        T.StructField("n", T.IntegerType()),
        T.StructField("value", AMOUNT),
        T.StructField("scriptPubKey", SCRIPT_PUB_KEY),
    ]
)

BLOCK_HEADERS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_time", T.LongType()),
        T.StructField("n_tx", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BLOCK_TXS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("tx_index", T.IntegerType()),
        T.StructField("txid", T.StringType()),
        T.StructField("vin", T.ArrayType(TX_INPUT)),
        T.StructField("vout", T.ArrayType(TX_OUTPUT)),
    ]
)

# Decoded block document as a node returns it (verbosity 2), reduced to the
# fields the ledger reads.
BLOCK_DOCUMENT = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField(
            "tx",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("txid", T.StringType()),
                        T.StructField("vin", T.ArrayType(TX_INPUT)),
                        T.StructField("vout", T.ArrayType(TX_OUTPUT)),
                    ]
                )
            ),
        ),
    ]
)

PRICE_LOADS = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("price_usd", AMOUNT),
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ADDRESS_TAGS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("tag_source", T.StringType()),
        T.StructField("tagged_at", T.TimestampType()),
    ]
)

NODE_BLOCKS = T.StructType(
    [
        T.StructField("height", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("document", T.StringType()),
        T.StructField("busy_replies", T.IntegerType()),
    ]
)

RUN_MARKS = T.StructType(
    [
        T.StructField("parser_name", T.StringType()),
        T.StructField("last_processed_height", T.IntegerType()),
        T.StructField("last_aggregated_day", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

RECOMPUTE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("from_day", T.DateType()),
        T.StructField("to_day", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# ------------------------------------------------------------ ledger tables

BLOCKS = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("txid", T.StringType()),
        T.StructField("block_height", T.IntegerType()),
        T.StructField("tx_index", T.IntegerType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("is_coinbase", T.BooleanType()),
    ]
)

TX_OUTPUTS = T.StructType(
    [
        T.StructField("txid", T.StringType()),
        T.StructField("vout", T.IntegerType()),
        T.StructField("value_btc", AMOUNT),
        T.StructField("address", T.StringType()),
        T.StructField("block_height", T.IntegerType()),
        T.StructField("tx_index", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("created_day", T.DateType()),
        T.StructField("cost_basis_usd", AMOUNT),
    ]
)

TX_INPUTS = T.StructType(
    [
        T.StructField("spending_txid", T.StringType()),
        T.StructField("vin", T.IntegerType()),
        T.StructField("block_height", T.IntegerType()),
        T.StructField("tx_index", T.IntegerType()),
        T.StructField("spent_txid", T.StringType()),
        T.StructField("spent_vout", T.IntegerType()),
        T.StructField("spent_at", T.TimestampType()),
        T.StructField("spent_day", T.DateType()),
        T.StructField("value_btc", AMOUNT),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("created_day", T.DateType()),
        T.StructField("cost_basis_usd", AMOUNT),
    ]
)

# Transactions of block documents, decoded but not yet part of the ledger.
NODE_TRANSACTIONS = T.StructType(
    [
        T.StructField("height", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("tx_index", T.IntegerType()),
        T.StructField("txid", T.StringType()),
        T.StructField("vin", T.ArrayType(TX_INPUT)),
        T.StructField("vout", T.ArrayType(TX_OUTPUT)),
    ]
)

DOCUMENT_QUARANTINE = T.StructType(
    [
        T.StructField("height", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Blocks that a repair of the stored chain added (no stored hash) or replaced.
CHAIN_CHANGES = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("stored_hash", T.StringType()),
        T.StructField("node_hash", T.StringType()),
    ]
)

LEDGER_QUARANTINE = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("tx_index", T.IntegerType()),
        T.StructField("txid", T.StringType()),
        T.StructField("vin", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

PRICE_HISTORY = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("price_usd", AMOUNT),
        T.StructField("source", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PRICE_QUARANTINE = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

DAILY_METRICS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("spot_price_usd", AMOUNT),
        T.StructField("circulating_supply_btc", AMOUNT),
        T.StructField("market_cap_usd", CAP),
        T.StructField("realized_cap_usd", CAP),
        T.StructField("mvrv", RATIO),
        T.StructField("nupl", RATIO),
        T.StructField("sopr", RATIO),
        T.StructField("cdd", CAP),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Additive per-day flows of one ingest batch. Summing them over batches and
# taking a running sum over days gives supply and realized cap without
# rescanning the ledger (spent coins are kept as coins, priced when read).
DAILY_FLOWS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("supply_delta", T.DecimalType(38, 8)),
        T.StructField("realized_delta", T.DecimalType(38, 16)),
        T.StructField("spent_btc", T.DecimalType(38, 8)),
        T.StructField("spent_basis", T.DecimalType(38, 16)),
        T.StructField("cdd", T.DecimalType(38, 8)),
    ]
)

PARSER_STATE = T.StructType(
    [
        T.StructField("parser_name", T.StringType()),
        T.StructField("last_processed_height", T.IntegerType()),
        T.StructField("last_aggregated_day", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

COHORT_POINTS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("value", CAP),
    ]
)

RAW_TABLES = {
    "block_headers": BLOCK_HEADERS,
    "block_txs": BLOCK_TXS,
    "price_loads": PRICE_LOADS,
    "address_tags": ADDRESS_TAGS,
    "run_marks": RUN_MARKS,
    "recompute_requests": RECOMPUTE_REQUESTS,
    "node_blocks": NODE_BLOCKS,
}

LARGE_TRANSFERS = T.StructType(
    [
        T.StructField("txid", T.StringType()),
        T.StructField("block_height", T.IntegerType()),
        T.StructField("day", T.DateType()),
        T.StructField("moved_btc", AMOUNT),
        T.StructField("value_usd", CAP),
        T.StructField("sender_cohorts", T.ArrayType(T.StringType())),
        T.StructField("receiver_cohorts", T.ArrayType(T.StringType())),
    ]
)
