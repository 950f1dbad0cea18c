"""A ledger build: from the landed feed and price loads to the four ledger tables.

:class:`Feed` describes the landed fetches. :class:`LedgerBuild` turns the
accepted blocks of a height range into transactions, outputs and spends,
optionally on top of an already stored ledger (an incremental batch). Every
attribute is a lazily planned DataFrame; nothing runs until an action, so a
query that needs only daily metrics plans only what metrics need.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import ids
from coinledger.operators import fetches as FX
from coinledger.operators import flatten as FL
from coinledger.operators import metrics as M
from coinledger.operators import outpoints as OP
from coinledger.operators import spends as SP
from coinledger.sources import feed as FD
from coinledger.sources import prices as PR

# Accepted blocks are broadcast to the transaction rows when the feed holds at
# most this many header rows (an upper bound on accepted blocks). A broadcast
# row is about 40 bytes, so the bound keeps the broadcast table near 200 MB;
# beyond it the join shuffles both sides by fetch id.
BROADCAST_BLOCKS_MAX_ROWS = 5_000_000

# A batch with at most this many inputs and outputs broadcasts their outpoints, so
# that the stored ledger is read but not shuffled; at about 100 bytes each, 20 MB.
BROADCAST_OUTPOINTS_MAX_ROWS = 200_000


class Feed:
    """The landed block feed: raw headers and transaction rows with declared schemas.

    ``described`` has the rows of :attr:`fetches` when they are known already, so the feed is not read again for them.
    """

    def __init__(self, headers: DataFrame, txs: DataFrame, described: DataFrame | None = None):
        self.headers = FD.conform(headers, schemas.BLOCK_HEADERS, "block_headers")
        self.txs = FD.conform(txs, schemas.BLOCK_TXS, "block_txs")
        self.described = described

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> "Feed":
        """Read ``block_headers`` and ``block_txs`` Parquet tables from ``directory``."""
        return cls(FD.read_raw(spark, directory, "block_headers"), FD.read_raw(spark, directory, "block_txs"))

    def between(self, start: int | None, end: int | None) -> "Feed":
        """The fetches of heights ``start`` to ``end`` (inclusive, either optional).

        Header and transaction rows both carry the height of their fetch, so
        the range reaches both Parquet scans as a pushed filter: an incremental
        run skips the row groups of heights it does not take.
        """
        parts = [self.headers, self.txs] + ([] if self.described is None else [self.described])
        if start is not None:
            parts = [rows.where(F.col("height") >= F.lit(start)) for rows in parts]
        if end is not None:
            parts = [rows.where(F.col("height") <= F.lit(end)) for rows in parts]
        return self if start is None and end is None else Feed(*parts)

    @cached_property
    def fetches(self) -> DataFrame:
        return FX.block_feed_read(self.headers, self.txs) if self.described is None else self.described

    @cached_property
    def accepted(self) -> DataFrame:
        return FX.accepted_blocks(self.fetches)


@dataclass(frozen=True)
class StoredLedger:
    """Committed ledger tables an incremental batch builds on."""

    blocks: DataFrame
    transactions: DataFrame
    outputs: DataFrame
    spends: DataFrame
    unpriced: DataFrame | None = None


def _not_stored(new: DataFrame, stored: DataFrame, keys: list[str], is_small: bool) -> DataFrame:
    """Rows of ``new`` whose key is not stored yet.

    The keys of a small batch are broadcast, so the stored table is read but not shuffled.
    """
    stored = stored.select(*keys)
    if is_small:
        new = new.checkpoint()
        stored = F.broadcast(stored.join(F.broadcast(new.select(*keys)), keys, "left_semi"))
    return new.join(stored, keys, "left_anti")


QUARANTINE_ORDER = ("missing_price", "malformed", "unknown_spend", "double_spend")


class LedgerBuild:
    """Ledger rows of the accepted blocks in ``[start, end]`` (inclusive, either optional).

    With ``stored``, blocks already stored are skipped, keys already stored win
    (they sit at lower positions), and new inputs may spend stored outputs.
    """

    def __init__(
        self,
        feed: Feed,
        prices: DataFrame,
        start: int | None = None,
        end: int | None = None,
        stored: StoredLedger | None = None,
    ):
        self.feed = feed.between(start, end)
        self.prices = prices.select("day", "price_usd")
        self.stored = stored

    # ------------------------------------------------------------ blocks

    @cached_property
    def candidate_blocks(self) -> DataFrame:
        """Accepted blocks in range that are not stored yet."""
        blocks = self.feed.accepted
        if self.stored is not None:
            blocks = blocks.join(self.stored.blocks.select("height"), "height", "left_anti")
        return blocks

    @cached_property
    def blocks(self) -> DataFrame:
        """Ledger blocks: candidates whose day has a price (prices are one row per day)."""
        priced = F.broadcast(self.prices.select("day"))
        return self.candidate_blocks.join(priced, "day", "left_semi")

    @cached_property
    def unpriced_blocks(self) -> DataFrame:
        """Candidates whose day has no price, without those already recorded as such."""
        priced = F.broadcast(self.prices.select("day"))
        blocks = self.candidate_blocks.join(priced, "day", "left_anti")
        if self.stored is not None and self.stored.unpriced is not None:
            blocks = blocks.join(self.stored.unpriced.select("height", "block_hash"), ["height", "block_hash"], "left_anti")
        return blocks

    @cached_property
    def has_stored(self) -> bool:
        return self.stored is not None and not self.stored.blocks.isEmpty()

    # ------------------------------------------------------ transactions

    @cached_property
    def broadcast_blocks(self) -> bool:
        """Whether block lists are small enough to broadcast (checked on the header rows)."""
        return self.feed.headers.count() <= BROADCAST_BLOCKS_MAX_ROWS

    @cached_property
    def block_txs(self) -> DataFrame:
        return FL.block_transactions(self.feed.txs, self.blocks, self.broadcast_blocks)

    @cached_property
    def is_small(self) -> bool:
        """Whether the inputs and outputs are few enough to broadcast their keys to a stored ledger.

        A valid transaction has at least one input, so they are counted only when there are few transactions.
        """
        listed = self.feed.fetches.join(self.blocks, "fetch_id", "left_semi").agg(F.sum("n_tx").alias("n")).first()["n"]
        if (listed or 0) > BROADCAST_OUTPOINTS_MAX_ROWS:
            return False
        n = self.block_txs.agg(F.sum(F.coalesce(F.size("vin"), F.lit(0)) + F.coalesce(F.size("vout"), F.lit(0))).alias("n")).first()["n"]
        return (n or 0) <= BROADCAST_OUTPOINTS_MAX_ROWS

    @cached_property
    def malformed(self) -> DataFrame:
        return FL.malformed_transactions(self.block_txs)

    @cached_property
    def transactions(self) -> DataFrame:
        txs = FL.ledger_transactions(self.block_txs)
        if self.has_stored:
            txs = _not_stored(txs, self.stored.transactions, ["txid"], self.is_small)
        return txs

    @cached_property
    def input_refs(self) -> DataFrame:
        return FL.input_refs(self.block_txs)

    @cached_property
    def raw_outputs(self) -> DataFrame:
        return FL.raw_outputs(self.block_txs)

    @cached_property
    def settled(self) -> DataFrame:
        """The outputs and judged inputs that this build adds to a stored ledger, from one shuffle of both."""
        rows, stored = OP.new_rows(self.block_txs), self.stored
        if self.has_stored:
            older = OP.stored_rows(stored.outputs, stored.spends)
            if self.is_small:
                rows = rows.checkpoint()
                older = older.join(F.broadcast(rows.select(*OP.OUTPOINT).distinct()), OP.OUTPOINT, "left_semi")
            rows = rows.unionByName(older)
        return OP.settle(rows, self.prices)

    @cached_property
    def outputs(self) -> DataFrame:
        if self.stored is not None:
            return OP.outputs_of(self.settled)
        return FL.spendable_outputs(self.raw_outputs, self.prices)

    # ------------------------------------------------------------ spends

    @cached_property
    def matched_inputs(self) -> DataFrame:
        if self.stored is not None:
            return OP.inputs_of(self.settled)
        return SP.match_inputs(self.input_refs, self.outputs)

    @cached_property
    def judged_inputs(self) -> DataFrame:
        """The matched inputs, numbered for each output that they may spend.

        A stored spend of the same output takes its turn before them.
        """
        return self.matched_inputs if self.stored is not None else SP.in_turn(self.matched_inputs)

    @cached_property
    def spends(self) -> DataFrame:
        """The inputs table rows this build adds."""
        return SP.first_spends(self.judged_inputs)

    @cached_property
    def unknown_spends(self) -> DataFrame:
        return SP.unknown_spends(self.matched_inputs)

    @cached_property
    def double_spends(self) -> DataFrame:
        return SP.double_spends(self.judged_inputs)

    # -------------------------------------------------------- quarantine

    @cached_property
    def quarantine(self) -> DataFrame:
        """Every rejected transaction or input of this build with its reason."""
        unpriced_txs = (
            FL.block_transactions(self.feed.txs, self.unpriced_blocks, self.broadcast_blocks)
            .select(
                F.col("block_height").alias("height"), "tx_index", "txid",
                F.lit(None).cast("int").alias("vin"), F.lit("missing_price").alias("reason"),
            )
            .dropDuplicates(["height", "tx_index"])
        )
        malformed = self.malformed.select(
            "height", "tx_index", "txid", F.lit(None).cast("int").alias("vin"), F.lit("malformed").alias("reason")
        )
        unknown = self.unknown_spends.select(
            F.col("block_height").alias("height"), "tx_index", F.col("spending_txid").alias("txid"), "vin",
            F.lit("unknown_spend").alias("reason"),
        )
        double = self.double_spends.select(
            F.col("block_height").alias("height"), "tx_index", F.col("spending_txid").alias("txid"), "vin",
            F.lit("double_spend").alias("reason"),
        )
        return unpriced_txs.unionByName(malformed).unionByName(unknown).unionByName(double)

    # ----------------------------------------------------------- metrics

    @cached_property
    def flows(self) -> DataFrame:
        """Additive daily flows of the rows this build adds."""
        return M.daily_flows(self.outputs, self.spends)

    @cached_property
    def calendar(self) -> DataFrame:
        return M.block_days(self.blocks)

    @cached_property
    def lifecycle(self) -> DataFrame:
        if self.stored is None:
            outputs = FL.spendable_outputs(FL.raw_outputs(self.block_txs, packed_ids=True), self.prices)
            return ids.unpack(SP.lifecycle_from_inputs(outputs, FL.input_refs(self.block_txs, packed_ids=True)), "txid", "spent_by_txid")
        return SP.output_lifecycle(self.outputs, self.spends)

    @cached_property
    def series(self) -> DataFrame:
        return M.running_series(self.flows, self.calendar)

    @cached_property
    def daily_metrics(self) -> DataFrame:
        return M.metrics_from_series(self.series, self.prices)


def price_history_from(spark: SparkSession, directory: str) -> DataFrame:
    """Price history derived from ``<directory>/price_loads.parquet``."""
    return PR.price_history(FD.read_raw(spark, directory, "price_loads"))


def ledger_from(spark: SparkSession, directory: str) -> LedgerBuild:
    """Whole-feed ledger over the raw tables of ``directory``."""
    return LedgerBuild(Feed.read(spark, directory), price_history_from(spark, directory))

