"""Named queries over a folder of raw tables.

Each function takes a session and a folder holding the raw Parquet tables
(``block_headers``, ``block_txs``, ``price_loads``, ``address_tags``,
``run_marks``, ``recompute_requests``) and returns a DataFrame. Read-only
queries plan the ledger lazily from the raw feed, so Catalyst prunes
whatever a query does not need. Job queries write their tables into a new
run folder under the session's shared checkpoint folder and return rows read
back from what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import ids
from coinledger.operators import addresses as AD
from coinledger.operators import as_known as AK
from coinledger.operators import audits as AU
from coinledger.operators import clusters as CL
from coinledger.operators import cohort_modules as CM
from coinledger.operators import fetches as FX
from coinledger.operators import flatten as FL
from coinledger.operators import holders as HO
from coinledger.operators import marks as MK
from coinledger.operators import metrics as M
from coinledger.operators import payments as PY
from coinledger.operators import profit as PF
from coinledger.operators import signals as SG
from coinledger.operators import spends as SP
from coinledger.plans import jobs as J
from coinledger.plans.ledger import Feed, LedgerBuild, ledger_from, price_history_from
from coinledger.plans.store import LedgerStore
from coinledger.plans.workspace import new_run_dir, shared_dir, written_once
from coinledger.sources import feed as FD
from coinledger.sources import prices as PR

# ------------------------------------------------------------------ feed


def block_feed_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct fetch with UTC time and day, delivered rows and completeness."""
    return Feed.read(spark, sf_dir).fetches


def truncated_fetches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetches whose transaction list arrived incomplete."""
    return FX.truncated_fetches(Feed.read(spark, sf_dir).fetches)


def accepted_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One accepted block per height: the first complete fetch received."""
    return Feed.read(spark, sf_dir).accepted


def repeated_fetches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete fetches repeating the accepted block of their height."""
    feed = Feed.read(spark, sf_dir)
    return FX.repeated_fetches(feed.fetches, feed.accepted)


def reorg_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete fetches carrying another hash than the accepted block."""
    feed = Feed.read(spark, sf_dir)
    return FX.reorg_conflicts(feed.fetches, feed.accepted)


def height_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs of heights without an accepted block below the highest accepted height."""
    return FX.height_gaps(Feed.read(spark, sf_dir).accepted)


def late_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted blocks that landed after a block of a later day."""
    return FX.late_blocks(Feed.read(spark, sf_dir).accepted)


def feed_lag_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quantiles of landing lag of accepted blocks."""
    return FX.feed_lag_quantiles(Feed.read(spark, sf_dir).accepted)


def resume_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each run's resume point checked against accepted blocks and the source's current view."""
    feed = Feed.read(spark, sf_dir)
    return MK.resume_check(FD.read_raw(spark, sf_dir, "run_marks"), feed.accepted, feed.fetches)


def pending_blocks(spark: SparkSession, sf_dir: str, start: int = 0, end: int | None = None) -> DataFrame:
    """Each run's pending height range within ``[start, end]`` and the accepted blocks in it."""
    feed = Feed.read(spark, sf_dir)
    return MK.pending_blocks(FD.read_raw(spark, sf_dir, "run_marks"), feed.accepted, feed.fetches, start, end)


# ---------------------------------------------------------------- prices


def price_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price loads rejected by validation."""
    return PR.price_quarantine(FD.read_raw(spark, sf_dir, "price_loads"))


def price_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days whose valid price changed after the first valid load."""
    return PR.price_corrections(FD.read_raw(spark, sf_dir, "price_loads"))


def price_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load prices into a new store's price history; returns the stored history."""
    store = LedgerStore(spark, new_run_dir(spark, "price-load"))
    J.load_prices(store, FD.read_raw(spark, sf_dir, "price_loads"))
    return J.price_history(store)


# ---------------------------------------------------------------- ledger


def missing_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days of accepted blocks without a valid price."""
    feed = Feed.read(spark, sf_dir)
    return FX.missing_prices(feed.accepted, price_history_from(spark, sf_dir))


def malformed_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions of ledger blocks that break the document's required-field rules."""
    return ledger_from(spark, sf_dir).malformed


def ledger_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The transactions table."""
    return ledger_from(spark, sf_dir).transactions


def input_refs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inputs of ordinary transactions with the outpoint they reference."""
    return ledger_from(spark, sf_dir).input_refs


def raw_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every output of every valid transaction, before filtering and deduplication."""
    return ledger_from(spark, sf_dir).raw_outputs.select(*FL.RAW_OUTPUT_COLUMNS)


def spendable_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The outputs table with frozen cost basis."""
    return ledger_from(spark, sf_dir).outputs


def resolve_spends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The inputs table: first spend of each outpoint."""
    return ledger_from(spark, sf_dir).spends


def output_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each spendable output with its spent state."""
    return ledger_from(spark, sf_dir).lifecycle


def outpoint_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Details of every referenced outpoint, NULL when unknown."""
    build = ledger_from(spark, sf_dir)
    return SP.outpoint_lookup(build.input_refs, build.outputs)


def valued_spends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each spend at the spend day's price and at its cost basis."""
    build = ledger_from(spark, sf_dir)
    return SP.valued_spends(build.spends, build.prices)


def _last_day(build: LedgerBuild):
    return build.blocks.agg(F.max("day")).scalar()


def utxo_snapshot(spark: SparkSession, sf_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The unspent output set at the end of ``as_of``, by default the last block day."""
    build = ledger_from(spark, sf_dir)
    return SP.utxo_snapshot(build.lifecycle, _last_day(build) if as_of is None else F.lit(as_of))


def unknown_spends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inputs whose outpoint does not exist at a smaller position."""
    return ledger_from(spark, sf_dir).unknown_spends


def double_spends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spends of an outpoint after its first spend."""
    return ledger_from(spark, sf_dir).double_spends


def backdated_spends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spends dated before the output they consume."""
    return SP.backdated_spends(ledger_from(spark, sf_dir).spends)


def duplicate_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Txids at more than one position."""
    return AU.duplicate_transactions(ledger_from(spark, sf_dir).block_txs)


def ledger_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every transaction or input ingest keeps out of the ledger, with its reason."""
    return ledger_from(spark, sf_dir).quarantine


def _audited_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """The tables of a new store as a whole ingest has written them, outputs with their spent state; transaction ids packed."""
    store = _fresh_store(spark, sf_dir, "audit")
    J.ingest(store, Feed.read(spark, sf_dir), resume=False)
    tables = store.ledger_tables()
    for name, columns in {"transactions": ["txid"], "tx_outputs": ["txid"], "tx_inputs": ["spending_txid", "spent_txid"]}.items():
        tables[name] = ids.pack(tables[name], *columns)
    return tables | {
        "tx_outputs": SP.output_lifecycle(tables["tx_outputs"], tables["tx_inputs"]),
        "price_history": J.price_history(store),
    }


def row_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row-rule audit of the built ledger and the price history."""
    return AU.row_constraints(_audited_tables(spark, sf_dir))


def key_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unique-key and reference audit of the built ledger and the price history."""
    return AU.key_constraints(_audited_tables(spark, sf_dir))


def block_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The transactions of a node's block documents; unusable documents go to the store's quarantine table."""
    store = LedgerStore(spark, new_run_dir(spark, "block-decode"))
    batch = J.decode_documents(store, FD.read_raw(spark, sf_dir, "node_blocks"))
    return store.batch_rows("node_transactions", batch)


# --------------------------------------------------------------- metrics


def block_days(spark: SparkSession, sf_dir: str, from_day: dt.date | None = None, to_day: dt.date | None = None) -> DataFrame:
    """The metrics calendar: distinct ledger block days from ``from_day`` to ``to_day``, either one optional."""
    days = ledger_from(spark, sf_dir).calendar
    if from_day is not None:
        days = days.where(F.col("day") >= F.lit(from_day))
    return days if to_day is None else days.where(F.col("day") <= F.lit(to_day))


def chain_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last block day and height of the ledger."""
    return M.chain_bounds(ledger_from(spark, sf_dir).blocks)


def circulating_supply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Supply at the end of each block day."""
    return M.circulating_supply(ledger_from(spark, sf_dir).series)


def realized_cap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Realized cap at the end of each block day."""
    return M.realized_cap(ledger_from(spark, sf_dir).series)


def spent_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coins spent per block day at that day's price and at their cost basis."""
    build = ledger_from(spark, sf_dir)
    return M.spent_value(build.series, build.prices)


def coin_days_destroyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coin days destroyed per block day."""
    return M.coin_days_destroyed(ledger_from(spark, sf_dir).series)


def utxo_set_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and value of the unspent set at the end of each block day."""
    build = ledger_from(spark, sf_dir)
    return M.utxo_set_size(build.lifecycle, build.calendar)


def coinbase_issuance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coins minted per block day by coinbase transactions."""
    build = ledger_from(spark, sf_dir)
    return M.coinbase_issuance(build.transactions, build.outputs, build.blocks, build.calendar)


def daily_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagship: valuation metrics per block day, written to a new store's daily_metrics table."""
    build = ledger_from(spark, sf_dir)
    store = LedgerStore(spark, new_run_dir(spark, "daily-metrics"))
    batch = store.write_batch({"daily_metrics": build.daily_metrics}, kind="metrics")
    return store.batch_rows("daily_metrics", batch)


def metrics_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored daily metrics read back in day order, after a run over the whole ledger has written them."""
    store = LedgerStore(spark, new_run_dir(spark, "metrics-series"))
    store.write_batch({"daily_metrics": ledger_from(spark, sf_dir).daily_metrics}, kind="metrics")
    return J.metrics_series(store)


def profit_supply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Supply in profit and in loss at each block day's price, with the unrealized profit and loss."""
    build = ledger_from(spark, sf_dir)
    return PF.profit_supply(build.lifecycle, build.calendar, build.prices)


def daily_fees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transaction fees per block day, and how many transactions are balanced."""
    build = ledger_from(spark, sf_dir)
    return PY.daily_fees(build.transactions, build.input_refs, build.raw_outputs, build.spends, build.blocks, build.prices)


def market_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MVRV Z-score, Puell multiple, liveliness and realized profit and loss per block day."""
    shared_dir(spark)
    build = ledger_from(spark, sf_dir)
    issuance = M.coinbase_issuance(build.transactions, build.outputs, build.blocks, build.calendar)
    return SG.market_signals(SG.value_by_days(build.lifecycle).checkpoint(), issuance, build.calendar, build.prices)


def point_in_time_metrics(spark: SparkSession, sf_dir: str, delay_days: int = 1) -> DataFrame:
    """Daily metrics from what had landed ``delay_days`` after the end of each day, for backtests."""
    shared_dir(spark)
    build = ledger_from(spark, sf_dir)
    versions = AK.price_versions(FD.read_raw(spark, sf_dir, "price_loads"), delay_days).checkpoint()
    known = AK.known_blocks(build.blocks, versions, delay_days).checkpoint()
    listed = F.broadcast(known) if build.broadcast_blocks else known
    changes = AK.ledger_changes(build.raw_outputs, build.input_refs, listed).checkpoint()
    return AK.point_in_time_metrics(changes, known, versions)


def holder_age_supply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Supply per block day split into coin-age bands and long/short-term holders."""
    shared_dir(spark)
    build = ledger_from(spark, sf_dir)
    return HO.holder_age_supply(build.lifecycle, build.calendar)


# ------------------------------------------------------------- addresses


def address_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current cohort per address from the tag feed."""
    return AD.address_cohorts(FD.read_raw(spark, sf_dir, "address_tags"))


def _cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return AD.address_cohorts(FD.read_raw(spark, sf_dir, "address_tags"))


def cohort_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coins held per cohort at the end of each block day."""
    build = ledger_from(spark, sf_dir)
    return AD.cohort_metrics(build.lifecycle, _cohorts(spark, sf_dir), build.calendar)


def custom_cohorts(spark: SparkSession, sf_dir: str, modules: Mapping[str, CM.CohortModule] | None = None) -> DataFrame:
    """The daily series of named cohort modules; by default those of miners' holdings."""
    return CM.cohort_series(spark, ledger_from(spark, sf_dir), {"miner": CM.miner_holdings} if modules is None else modules)


def cohort_realized_cap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Realized cap per cohort at the end of each block day."""
    build = ledger_from(spark, sf_dir)
    return AD.cohort_realized_cap(build.lifecycle, _cohorts(spark, sf_dir), build.calendar)


def cohort_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coins received and sent per cohort and block day."""
    build = ledger_from(spark, sf_dir)
    return AD.cohort_flows(build.lifecycle, _cohorts(spark, sf_dir))


def address_balances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Balance per address at the end of the last block day."""
    build = ledger_from(spark, sf_dir)
    return AD.address_balances(build.lifecycle, _last_day(build))


def balance_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Addresses and coins per power of ten of their balance, at the end of each block day."""
    build = ledger_from(spark, sf_dir)
    return AD.balance_bands(build.lifecycle, build.calendar)


def top_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 100 richest addresses with their cohort."""
    build = ledger_from(spark, sf_dir)
    return AD.top_addresses(AD.address_balances(build.lifecycle, _last_day(build)), _cohorts(spark, sf_dir))


def address_activity_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per address and day: outputs and coins received and spent."""
    return AD.address_activity_daily(ledger_from(spark, sf_dir).lifecycle)


def active_addresses_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact distinct receiving, sending and active addresses per block day."""
    build = ledger_from(spark, sf_dir)
    return AD.active_addresses_daily(build.lifecycle, build.calendar)


def approx_active_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct receiving, sending and active addresses per block day."""
    build = ledger_from(spark, sf_dir)
    return AD.approx_active_addresses(build.lifecycle, build.calendar)


def approx_balance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quantiles of current address balances."""
    build = ledger_from(spark, sf_dir)
    return AD.approx_balance_quantiles(AD.address_balances(build.lifecycle, _last_day(build)))


def address_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Addresses grouped into entities by common spending."""
    shared_dir(spark)
    return CL.address_clusters(ledger_from(spark, sf_dir).lifecycle)


def cluster_balances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current balance per address cluster."""
    shared_dir(spark)
    build = ledger_from(spark, sf_dir)
    lifecycle = written_once(build.lifecycle.select("address", "value_btc", "cost_basis_usd", "created_day", "spent_day", "spent_by_txid"), "cluster-balances")
    return CL.cluster_balances(CL.address_clusters(lifecycle), AD.address_balances(lifecycle, _last_day(build)))


def entity_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Who paid whom between address clusters, how much and when."""
    shared_dir(spark)
    lifecycle = ledger_from(spark, sf_dir).lifecycle.select("txid", "address", "value_btc", "created_day", "spent_by_txid")
    lifecycle = written_once(lifecycle, "entity-transfers")
    return PY.entity_transfers(lifecycle, CL.address_clusters(lifecycle))


def coin_trace(spark: SparkSession, sf_dir: str, cohort: str = "exchange") -> DataFrame:
    """Every output that coins from a cohort's addresses have reached, with the number of transactions in between."""
    sources = _cohorts(spark, sf_dir).where(F.col("cohort") == F.lit(cohort))
    return PY.coin_trace(ledger_from(spark, sf_dir).lifecycle, sources, new_run_dir(spark, "coin-trace"))


# ------------------------------------------------------------------ jobs


def _fresh_store(spark: SparkSession, sf_dir: str, name: str) -> LedgerStore:
    store = LedgerStore(spark, new_run_dir(spark, name))
    J.load_prices(store, FD.read_raw(spark, sf_dir, "price_loads"))
    return store


def ledger_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole ingest into a new store; one summary row per ledger block written."""
    feed = Feed.read(spark, sf_dir)
    store = _fresh_store(spark, sf_dir, "ledger-ingest")
    result = J.ingest(store, feed, run="main", resume=False)
    return J.ingest_summary(store, feed, result.batch)


def range_sync(spark: SparkSession, sf_dir: str, start_height: int = 0,
               end_height: int | None = None) -> DataFrame:
    """Initial sync of a height range into a new store, then metrics of its days."""
    feed = Feed.read(spark, sf_dir)
    last = end_height if end_height is not None else FX.chain_tip(feed.fetches).first()["tip"]
    if last is None or last < start_height:  # an inverted range writes nothing
        return spark.createDataFrame([], schemas.DAILY_METRICS)
    store = _fresh_store(spark, sf_dir, "range-sync")
    J.ingest(store, feed, run="main", start=start_height, end=end_height, resume=False)
    return J.aggregate(store, run="main")


def progress_marks(spark: SparkSession, sf_dir: str, run: str = "main") -> DataFrame:
    """Marks after a full ingest and aggregation under ``run``, other runs untouched."""
    feed = Feed.read(spark, sf_dir)
    store = _fresh_store(spark, sf_dir, "progress-marks")
    store.import_marks(FD.read_raw(spark, sf_dir, "run_marks"))
    J.ingest(store, feed, run=run, resume=False)
    J.aggregate(store, run=run)
    return store.marks().select("parser_name", "last_processed_height", "last_aggregated_day")


def ledger_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each run's marks beside the latest metric day of the whole ledger."""
    build = ledger_from(spark, sf_dir)
    return MK.ledger_status(FD.read_raw(spark, sf_dir, "run_marks"), _last_day(build))
