"""Spark-native analytics for UTXO ledgers.

The library turns a landed feed of decoded blocks and a table of daily USD
price loads into ledger tables (blocks, transactions, outputs, spends), checks
them (truncated fetches, reorgs, double spends, unknown outputs, missing
prices) and computes daily on-chain valuation metrics in exact decimal
arithmetic: circulating supply, market cap, realized cap, MVRV, NUPL, SOPR and
coin days destroyed, in batch or incrementally with Structured Streaming.

Every operator is a function from DataFrames to DataFrames, so the same code
serves one-off batch jobs, incremental jobs over a stored ledger and
streaming micro-batches.
"""

__all__ = ["schemas"]
