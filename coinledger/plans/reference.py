"""Reference SQL of the named queries (DuckDB), for comparing them with an independent formulation."""

from __future__ import annotations

from coinledger.operators import ledger_sql as LS

REFERENCE_SQL: dict[str, str] = {
    "block_feed_read": LS.BLOCK_FEED_READ_SQL,
    "truncated_fetches": LS.TRUNCATED_FETCHES_SQL,
    "accepted_blocks": LS.ACCEPTED_BLOCKS_SQL,
    "repeated_fetches": LS.REPEATED_FETCHES_SQL,
    "reorg_conflicts": LS.REORG_CONFLICTS_SQL,
    "height_gaps": LS.HEIGHT_GAPS_SQL,
    "late_blocks": LS.LATE_BLOCKS_SQL,
    "resume_check": LS.RESUME_CHECK_SQL,
    "pending_blocks": LS.PENDING_BLOCKS_SQL,
    "price_quarantine": LS.PRICE_QUARANTINE_SQL,
    "price_corrections": LS.PRICE_CORRECTIONS_SQL,
    "price_load": LS.PRICE_LOAD_SQL,
    "missing_prices": LS.MISSING_PRICES_SQL,
    "malformed_transactions": LS.MALFORMED_TRANSACTIONS_SQL,
    "ledger_transactions": LS.LEDGER_TRANSACTIONS_SQL,
    "input_refs": LS.INPUT_REFS_SQL,
    "raw_outputs": LS.RAW_OUTPUTS_SQL,
    "spendable_outputs": LS.SPENDABLE_OUTPUTS_SQL,
    "resolve_spends": LS.RESOLVE_SPENDS_SQL,
    "output_lifecycle": LS.OUTPUT_LIFECYCLE_SQL,
    "outpoint_lookup": LS.OUTPOINT_LOOKUP_SQL,
    "valued_spends": LS.VALUED_SPENDS_SQL,
    "utxo_snapshot": LS.UTXO_SNAPSHOT_SQL,
    "unknown_spends": LS.UNKNOWN_SPENDS_SQL,
    "double_spends": LS.DOUBLE_SPENDS_SQL,
    "backdated_spends": LS.BACKDATED_SPENDS_SQL,
    "duplicate_transactions": LS.DUPLICATE_TRANSACTIONS_SQL,
    "ledger_quarantine": LS.LEDGER_QUARANTINE_SQL,
    "block_days": LS.BLOCK_DAYS_SQL,
    "chain_bounds": LS.CHAIN_BOUNDS_SQL,
    "circulating_supply": LS.CIRCULATING_SUPPLY_SQL,
    "realized_cap": LS.REALIZED_CAP_SQL,
    "spent_value": LS.SPENT_VALUE_SQL,
    "coin_days_destroyed": LS.COIN_DAYS_DESTROYED_SQL,
    "utxo_set_size": LS.UTXO_SET_SIZE_SQL,
    "profit_supply": LS.PROFIT_SUPPLY_SQL,
    "market_signals": LS.MARKET_SIGNALS_SQL,
    "daily_fees": LS.DAILY_FEES_SQL,
    "custom_cohorts": LS.CUSTOM_COHORTS_SQL,
    "coinbase_issuance": LS.COINBASE_ISSUANCE_SQL,
    "daily_metrics": LS.DAILY_METRICS_SQL,
    "address_cohorts": LS.ADDRESS_COHORTS_SQL,
    "cohort_metrics": LS.COHORT_METRICS_SQL,
    "cohort_realized_cap": LS.COHORT_REALIZED_CAP_SQL,
    "cohort_flows": LS.COHORT_FLOWS_SQL,
    "address_balances": LS.ADDRESS_BALANCES_SQL,
    "balance_bands": LS.BALANCE_BANDS_SQL,
    "top_addresses": LS.TOP_ADDRESSES_SQL,
    "address_activity_daily": LS.ADDRESS_ACTIVITY_DAILY_SQL,
    "active_addresses_daily": LS.ACTIVE_ADDRESSES_DAILY_SQL,
    "ledger_ingest": LS.LEDGER_INGEST_SQL,
    "range_sync": LS.RANGE_SYNC_SQL,
    "progress_marks": LS.PROGRESS_MARKS_SQL,
    "ledger_status": LS.LEDGER_STATUS_SQL,
}
