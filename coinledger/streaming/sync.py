"""Structured Streaming: keep the ledger and daily metrics current as the feed lands.

The block feed lands as Parquet files in two folders, headers and
transaction rows, with a drop's transaction rows landing before its headers.
A stream over the headers drives ``foreachBatch``; each micro-batch:

1. records the batch's header rows in the store (landed fetches), once per
   epoch: an epoch whose commit already exists is skipped, so a restart that
   replays the last epoch does not apply it twice;
2. looks at the heights that the batch can have changed: those of its own
   fetches, of earlier fetches that were incomplete, and of blocks whose
   price has arrived;
3. ingests the newly accepted blocks. When they all lie above the stored
   tip the batch appends; when a block lands below the tip, or a fetch that
   was received earlier is completed and takes the place of a stored block,
   the ledger is rebuilt from that height upward (the batch supersedes stored rows there),
   so spends and first-wins keys come out as if blocks had arrived in height
   order;
4. recomputes metrics from the earliest day the batch touched, that of a
   replaced block included (or the day after the day mark), through the last block day. A
   day that has lost its last block loses its row. Ledger and metrics are one commit.

There is no watermark: an output can be spent at any later time and a late
block must never be dropped, so the stored ledger is the stream's state.
The stream's own checkpoint (``checkpointLocation``) tracks which landed
files were processed; a restart resumes from it.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinledger import schemas
from coinledger.operators import fetches as FX
from coinledger.plans import jobs as J
from coinledger.plans.ledger import Feed
from coinledger.plans.store import LANDED_HEADERS as LANDED
from coinledger.plans.store import OPEN_HEIGHTS as OPEN
from coinledger.plans.store import LedgerStore


def _epoch_kind(name: str, epoch_id: int) -> str:
    return f"{name}:{epoch_id}"


def _already_committed(store: LedgerStore, kind: str) -> bool:
    return not store.commits().where(F.col("kind") == F.lit(kind)).isEmpty()


class BlockSync:
    """The ``foreachBatch`` function of the block stream."""

    def __init__(self, store: LedgerStore, txs_path: str, run: str = "main", name: str = "block-sync"):
        self.store = store
        self.txs_path = txs_path
        self.run = run
        self.name = name

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        store = self.store
        spark = store.spark
        kind = _epoch_kind(self.name, epoch_id)
        if _already_committed(store, kind):
            return
        store.write_batch({LANDED: batch}, kind="landed")
        txs = spark.read.schema(schemas.BLOCK_TXS).parquet(self.txs_path)
        feed = Feed(store.read(LANDED), txs)
        # a block is settled while it is the accepted one of its height; one without a price only until it gets one
        late_prices = store.read("unpriced_blocks").join(J.price_history(store), "day", "left_semi")
        missing = late_prices.join(store.read("blocks"), ["height", "block_hash"], "left_anti").select("height", "block_hash")
        known = J.known_blocks(store)
        settled = known.join(missing, ["height", "block_hash"], "left_anti")
        still_open = store.read(OPEN)
        heights = batch.select("height").unionByName(still_open).unionByName(missing.select("height")).distinct().checkpoint()
        fetches = self._fetches_of(feed, heights)
        lowest = FX.accepted_blocks(fetches).join(settled, ["height", "block_hash"], "left_anti").agg(F.min("height").alias("h")).first()["h"]
        opened = fetches.where(~F.col("complete")).select("height").distinct().withColumn("removed", F.lit(False))
        closed = still_open.join(opened, "height", "left_anti").withColumn("removed", F.lit(True))
        open_heights = opened.unionByName(closed).checkpoint()
        stored_top = known.agg(F.max("height").alias("h")).first()["h"]
        if lowest is None:
            # nothing new, or a replayed epoch whose blocks are already stored
            J.aggregate(store, run=self.run)
        else:
            supersede = stored_top is not None and lowest <= stored_top
            # above the stored tip there are no other fetches than those just described
            taken = feed if supersede else Feed(feed.headers, feed.txs, fetches)
            J.ingest(store, taken, run=self.run, start=lowest, resume=False, supersede=supersede, with_metrics=True)
        store.write_batch({OPEN: open_heights}, kind=kind)

    def _fetches_of(self, feed: Feed, heights: DataFrame) -> DataFrame:
        """The landed fetches of some heights; files and row groups of other heights are skipped."""
        span = heights.agg(F.min("height").alias("low"), F.max("height").alias("high")).first()
        near = feed.between(span["low"], span["high"]) if span["low"] is not None else Feed(feed.headers.limit(0), feed.txs.limit(0))
        return FX.block_feed_read(near.headers.join(heights, "height", "left_semi"), near.txs.join(heights, "height", "left_semi")).checkpoint()


def stream_sync(
    spark: SparkSession,
    store: LedgerStore,
    headers_path: str,
    txs_path: str,
    checkpoint_location: str,
    run: str = "main",
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the block stream over landed header files; runs until the landed files are processed."""
    return _start(spark, BlockSync(store, txs_path, run), headers_path, checkpoint_location, max_files_per_trigger)


def _start(spark: SparkSession, apply: Callable[[DataFrame, int], None], headers_path: str, checkpoint_location: str,
           max_files_per_trigger: int) -> StreamingQuery:
    headers = (
        spark.readStream.schema(schemas.BLOCK_HEADERS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(headers_path)
    )
    return (
        headers.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )


class TransferAlerts:
    """The ``foreachBatch`` function of the alert stream: sync the ledger, then correct the alerts.

    Alerts follow the store's commit log, so a restart after a ledger commit
    still writes that commit's alerts, and a replayed batch repeats none.
    """

    def __init__(self, sync: BlockSync, cohorts: DataFrame, min_usd: Decimal):
        self.sync = sync
        self.cohorts = cohorts
        self.min_usd = min_usd

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.sync(batch, epoch_id)
        J.update_transfers(self.sync.store, self.cohorts, self.min_usd)


def stream_transfers(
    spark: SparkSession,
    store: LedgerStore,
    headers_path: str,
    txs_path: str,
    cohorts: DataFrame,
    checkpoint_location: str,
    min_usd: Decimal = Decimal(1_000_000),
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the block stream and keep the table ``large_transfers`` of the store current with it."""
    alerts = TransferAlerts(BlockSync(store, txs_path), cohorts, min_usd)
    return _start(spark, alerts, headers_path, checkpoint_location, max_files_per_trigger)


class PriceSync:
    """The ``foreachBatch`` function of the price stream: apply loads as they arrive."""

    def __init__(self, store: LedgerStore, name: str = "price-sync"):
        self.store = store
        self.name = name

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        kind = _epoch_kind(self.name, epoch_id)
        if _already_committed(self.store, kind):
            return
        J.load_prices(self.store, batch)
        self.store.write_batch({}, kind=kind)


def stream_price_load(
    spark: SparkSession,
    store: LedgerStore,
    loads_path: str,
    checkpoint_location: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the price stream over landed price-load files.

    A load that arrives late but carries an older ``loaded_at`` never replaces
    a newer one: the stored history keeps, per day, the valid load with the
    latest ``(loaded_at, load_id)`` over all batches.
    """
    loads = (
        spark.readStream.schema(schemas.PRICE_LOADS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(loads_path)
    )
    return (
        loads.writeStream.foreachBatch(PriceSync(store))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
