"""Jobs over a :class:`~coinledger.plans.store.LedgerStore`.

* :func:`load_prices` validates price loads and upserts the price history.
* :func:`ingest` adds accepted blocks to the ledger: a whole feed, an explicit
  height range, or a resumed run above a run's height mark.
* :func:`aggregate` computes daily metrics from the stored per-block flows,
  from the earliest day that needs it through the last block day.
* :func:`recompute` recomputes metrics of requested day ranges with current
  prices, leaving progress marks alone.
* :func:`update_transfers` keeps alerts on large transfers in line with the ledger.
* :func:`decode_documents` stores what a node's block documents hold.
* :func:`repair` brings the stored chain in line with the blocks a node holds.

Each job writes one batch and commits it last, so a failure leaves the stored
tables as they were. Heavy intermediates are checkpointed to the session's
shared checkpoint folder, so the several tables one batch writes are derived
from one computation and a lost executor recomputes only from there.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.operators import fetches as FX
from coinledger.operators import marks as MK
from coinledger.operators import metrics as M
from coinledger.operators import payments as PY
from coinledger.operators import spends as SP
from coinledger.plans.ledger import BROADCAST_BLOCKS_MAX_ROWS, BROADCAST_OUTPOINTS_MAX_ROWS, Feed, LedgerBuild, StoredLedger
from coinledger.plans.store import LedgerStore
from coinledger.plans.workspace import shared_dir, written_once
from coinledger.sources import node
from coinledger.sources import prices as PR


class RepairError(RuntimeError):
    """Neither the feed nor the node still has a block that the repaired chain needs."""


class ResumeError(RuntimeError):
    """The stored block at a run's height mark is missing or differs from the source."""


@dataclass(frozen=True)
class IngestResult:
    new_blocks: int
    last_processed_height: int
    batch: str | None


def load_prices(store: LedgerStore, loads: DataFrame) -> str:
    """Validate loads, quarantine invalid ones and upsert the latest valid load per day."""
    history = PR.latest_valid_load(loads).select(
        "day", "price_usd", "source", F.current_timestamp().alias("updated_at"), "loaded_at", "load_id"
    )
    return store.write_batch(
        {"price_history": history, "price_quarantine": PR.price_quarantine(loads)}, kind="prices"
    )


def price_history(store: LedgerStore) -> DataFrame:
    """Stored price history in its published columns."""
    return store.read("price_history").select("day", "price_usd", "source", "updated_at")


def stored_ledger(store: LedgerStore) -> StoredLedger:
    t = store.ledger_tables()
    return StoredLedger(t["blocks"], t["transactions"], t["tx_outputs"], t["tx_inputs"], store.read("unpriced_blocks"))


def known_blocks(store: LedgerStore) -> DataFrame:
    """``height, block_hash`` of every block an ingest has dealt with: stored, or kept out for want of a price."""
    columns = ["height", "block_hash"]
    return store.read("blocks").select(*columns).unionByName(store.read("unpriced_blocks").select(*columns)).distinct()


def _mark(store: LedgerStore, run: str):
    row = store.marks().where(F.col("parser_name") == F.lit(run)).first()
    return row


def check_resume_point(store: LedgerStore, feed: Feed, run: str) -> DataFrame:
    """Resume check of one run against the stored blocks and the feed's current view."""
    marks = store.marks().where(F.col("parser_name") == F.lit(run))
    return MK.resume_check(marks, known_blocks(store), feed.fetches)


def _materialize(build: LedgerBuild, store: LedgerStore, batch: str) -> None:
    """Store what every table of a batch derives from: outputs and inputs, right where the batch will have them.

    The nested transaction rows are not copied: they are re-read from the
    immutable feed, with only the columns each table needs.
    """
    build.__dict__["blocks"] = build.blocks.checkpoint()
    build.__dict__["unpriced_blocks"] = build.unpriced_blocks.checkpoint()
    tables = {"tx_outputs": ~F.col("is_input"), "tx_inputs": F.col("is_input") & SP.is_first_spend()}
    build.__dict__["settled"] = store.stage(build.settled, tables, batch)


def ingest(
    store: LedgerStore,
    feed: Feed,
    run: str = "main",
    start: int | None = None,
    end: int | None = None,
    resume: bool = True,
    move_mark: bool = True,
    supersede: bool = False,
    with_metrics: bool = False,
    also: dict[str, DataFrame] | None = None,
) -> IngestResult:
    """Add accepted blocks of ``[start, end]`` to the ledger.

    With ``resume`` (the default) the run's resume point is checked first and
    only heights above its height mark are taken. Blocks already stored are
    skipped and not counted. Prices come from the stored price history; a
    block whose day has none is quarantined whole, once, and taken when it is
    offered again after a price has arrived. The run's height mark
    rises to the highest height added. With ``supersede`` the build replaces
    stored rows from ``start`` upward (used when a block lands below the
    stored tip). With ``with_metrics`` the same batch brings the daily metrics in
    line, so both become visible at once. ``also`` has rows of further tables for the batch.
    """
    mark = _mark(store, run)
    h = -1 if mark is None else int(mark["last_processed_height"])
    if resume and h >= 0:
        bad = check_resume_point(store, feed.between(h, h), run).where(~F.col("status").isin("ok", "skipped")).first()
        if bad is not None:
            raise ResumeError(f"run {run!r}: {bad['status']} at height {bad['height']}")
    first = start if start is not None else 0
    lo = max(h + 1, first) if resume and not supersede else first
    shared_dir(store.spark)
    taken = feed.between(lo, end)
    taken.__dict__["fetches"] = taken.fetches.checkpoint()
    if FX.chain_tip(taken.fetches).first()["tip"] is None:
        if move_mark and mark is None:
            store.write_batch({"parser_state": _marks_after(store, run)}, kind="marks")
        return IngestResult(0, h, None)
    stored = stored_ledger(store)
    if supersede:
        below = F.col("block_height") < F.lit(lo)
        stored = StoredLedger(
            stored.blocks.where(F.col("height") < F.lit(lo)),
            stored.transactions.where(below),
            stored.outputs.where(below),
            stored.spends.where(below),
            stored.unpriced.where(F.col("height") < F.lit(lo)),
        )
    build = LedgerBuild(taken, price_history(store), stored=stored)
    batch = store.new_batch()
    _materialize(build, store, batch)
    summary = build.blocks.agg(F.count(F.lit(1)).alias("n"), F.max("height").alias("top")).first()
    new_blocks, top = int(summary["n"]), summary["top"]
    last = h if top is None else max(h, int(top))
    frames = {
        "blocks": build.blocks.select("height", "block_hash", "block_time", "day"),
        "transactions": build.transactions,
        "unpriced_blocks": build.unpriced_blocks.select("height", "block_hash", "block_time", "day"),
        "ledger_quarantine": build.quarantine,
        "daily_flows": M.daily_flows(build.outputs, build.spends, by_block=True),
    }
    if with_metrics:
        frames["daily_flows"] = frames["daily_flows"].checkpoint()  # written, and summed up for the metrics
        frames["daily_metrics"], last_day = _metrics_after(store, run, build, frames["daily_flows"], stored, lo if supersede else None)
        frames["parser_state"] = _marks_after(store, run, height=last, day=last_day, aggregated_height=last, move_day=True)
    elif move_mark:
        frames["parser_state"] = _marks_after(store, run, height=last)
    store.write_batch(frames | (also or {}), kind="ingest", supersedes_from=lo if supersede else None, batch=batch)
    return IngestResult(new_blocks, last, batch)


def _metrics_after(store: LedgerStore, run: str, build: LedgerBuild, flows: DataFrame, stored: StoredLedger,
                   superseded_from: int | None) -> tuple[DataFrame, dt.date | None]:
    """The metric rows that change when ``build`` joins ``stored``, and the last block day then.

    They start with the first day of an added or replaced block, or after the
    run's day mark if that is earlier.
    """
    older, touched = store.read("daily_flows"), build.blocks.select("day")
    if superseded_from is not None:
        older = older.where(F.col("block_height") < F.lit(superseded_from))
        touched = touched.unionByName(store.read("blocks").where(F.col("height") >= F.lit(superseded_from)).select("day"))
    calendar = M.block_days(build.blocks.select("day").unionByName(stored.blocks.select("day"))).checkpoint()
    first = touched.agg(F.min("day").alias("d")).first()["d"]
    mark = _mark(store, run)
    if mark is None or mark["last_aggregated_day"] is None:
        first = None
    elif first is not None:
        first = min(first, mark["last_aggregated_day"] + dt.timedelta(days=1))
    rows = M.daily_metrics(older.unionByName(flows).drop("block_height"), calendar, price_history(store))
    return _metric_changes(store, rows, calendar, first), calendar.agg(F.max("day").alias("d")).first()["d"]


def _metric_changes(store: LedgerStore, rows: DataFrame, calendar: DataFrame, first: dt.date | None) -> DataFrame:
    """``rows`` from ``first`` on, and the removal of stored days that have no block any more."""
    gone = store.read("daily_metrics").join(calendar, "day", "left_anti").withColumn("removed", F.lit(True))
    if first is not None:
        rows = rows.where(F.col("day") >= F.lit(first))
    return rows.withColumn("removed", F.lit(False)).unionByName(gone)


def update_transfers(store: LedgerStore, cohorts: DataFrame, min_usd: Decimal) -> str | None:
    """Bring the stored alerts on large transfers in line with the stored ledger.

    Only transactions at heights that changed since the last update are
    judged again. Alerts whose transaction is gone or no longer large are
    withdrawn. An update that was lost is made up for by the next one.
    """
    shared_dir(store.spark)
    last = store.commits().where(F.col("kind") == "transfers").agg(F.max("seq").alias("s")).first()["s"]
    lowest = store.changed_from(-1 if last is None else last)
    if lowest is None:
        return None
    tables, alerts = store.ledger_tables(), store.read("large_transfers")
    changed = F.col("block_height") >= F.lit(lowest)
    named = tables["tx_outputs"].where(changed).select("txid").unionByName(tables["tx_inputs"].where(changed).select(F.col("spending_txid").alias("txid")))
    # a repeated transaction adds rows to its first occurrence, which may lie below
    repeated = named.distinct().join(tables["transactions"].where(changed), "txid", "left_anti").checkpoint()
    few = repeated.count() <= BROADCAST_OUTPOINTS_MAX_ROWS

    def touched(rows: DataFrame, key: str = "txid") -> DataFrame:
        """The rows of every transaction to judge; without repeated ones, nothing below the changed heights is read."""
        again = repeated.withColumnRenamed("txid", key)
        return rows.where(changed & F.col(key).isNotNull()).unionByName(
            rows.where(~changed).join(F.broadcast(again) if few else again, key, "left_semi").select(*rows.columns)
        )

    found = PY.large_transfers(
        touched(tables["transactions"]),
        touched(tables["tx_outputs"]),
        touched(tables["tx_inputs"], "spending_txid"),
        tables["tx_outputs"],
        price_history(store),
        cohorts,
        min_usd,
    ).checkpoint()
    judged = alerts.where(changed).unionByName(alerts.where(~changed).join(repeated, "txid", "left_semi"))
    withdrawn = judged.join(found, "txid", "left_anti").withColumn("removed", F.lit(True))
    return store.write_batch({"large_transfers": found.withColumn("removed", F.lit(False)).unionByName(withdrawn)}, kind="transfers")


def decode_documents(store: LedgerStore, blocks: DataFrame) -> str:
    """Store the transactions of the usable documents of ``blocks``, and the unusable ones with their reason."""
    transactions, rejected = node.decode_documents(blocks)
    return store.write_batch({"node_transactions": transactions, "document_quarantine": rejected}, kind="documents")


def repair(store: LedgerStore, feed: Feed, node_blocks: DataFrame, run: str = "main") -> DataFrame:
    """Bring the stored chain in line with the blocks that a node holds.

    Where the node has a usable document with another hash than the stored
    block, or at a height without one, its block is taken. The ledger is built anew from the lowest such height
    upward, so later spends, repeated transactions and rejected rows are judged again, and the metrics follow. All of it
    is one batch: a failed repair leaves the stored tables as they were.
    ``feed`` is where the stored blocks came from. Returns each added or
    replaced height with both hashes; no rows, and nothing written, when the chain already agrees.
    """
    shared_dir(store.spark)
    headers = node.held_blocks(node_blocks)[0].checkpoint()
    known = known_blocks(store).checkpoint()
    changes = (
        headers.select("height", F.col("block_hash").alias("node_hash"))
        .join(known.withColumnRenamed("block_hash", "stored_hash"), "height", "left")
        .where(~F.col("stored_hash").eqNullSafe(F.col("node_hash")))
        .select("height", "stored_hash", "node_hash")
        .checkpoint()
    )
    lowest = changes.agg(F.min("height").alias("h")).first()["h"]
    if lowest is None:
        return changes
    above = feed.between(lowest, None)
    fetches = above.fetches.checkpoint()
    kept = known.where(F.col("height") >= F.lit(lowest)).join(changes, "height", "left_anti")
    landed = FX.accepted_blocks(fetches.join(kept, ["height", "block_hash"], "left_semi")).select("height", "fetch_id").checkpoint()
    # what did not come from the feed came from the node in an earlier repair
    others = kept.join(landed, "height", "left_anti").join(headers, ["height", "block_hash"], "left_anti").first()
    if others is not None:
        raise RepairError(f"no source for block {others['block_hash']} at height {others['height']}")
    taken = headers.where(F.col("height") >= F.lit(lowest)).join(landed, "height", "left_anti").checkpoint()
    # an ingest reads its transactions several times; only the documents it takes are decoded, once
    heights = taken.select("height")
    if taken.count() <= BROADCAST_BLOCKS_MAX_ROWS:
        heights = F.broadcast(heights)
    txs = written_once(node.held_blocks(node_blocks.join(heights, "height", "left_semi"))[1], "node-transactions")
    chosen = above.headers.join(landed, ["height", "fetch_id"], "left_semi").unionByName(taken)
    described = fetches.join(landed, ["height", "fetch_id"], "left_semi").unionByName(FX.block_feed_read(taken, txs))
    ingest(store, Feed(chosen, above.txs.unionByName(txs), described), run, start=lowest, resume=False, supersede=True, with_metrics=True,
           also={"chain_changes": changes})
    return changes


def _marks_after(store: LedgerStore, run: str, height: int | None = None, day=None,
                 aggregated_height: int | None = None, move_day: bool = False) -> DataFrame:
    """The marks row of ``run`` after a job (other runs are untouched: keyed upsert)."""
    spark = store.spark
    current = store.marks().where(F.col("parser_name") == F.lit(run))
    base = spark.createDataFrame(
        [(run, -1, None, -1)],
        "parser_name string, last_processed_height int, last_aggregated_day date, aggregated_height int",
    ).join(current.select("parser_name"), "parser_name", "left_anti")
    rows = current.select("parser_name", "last_processed_height", "last_aggregated_day", "aggregated_height")
    rows = rows.unionByName(base)
    h = F.col("last_processed_height")
    if height is not None:
        h = F.greatest(h, F.lit(height))
    d = F.col("last_aggregated_day")
    if move_day:
        d = F.lit(day).cast("date")
    a = F.col("aggregated_height") if aggregated_height is None else F.lit(aggregated_height)
    return rows.select(
        "parser_name",
        h.cast("int").alias("last_processed_height"),
        d.alias("last_aggregated_day"),
        a.cast("int").alias("aggregated_height"),
        F.current_timestamp().alias("updated_at"),
    )


def all_metrics(store: LedgerStore) -> DataFrame:
    """Daily metrics of every stored block day from stored flows and current prices."""
    flows = store.read("daily_flows").drop("block_height")
    calendar = M.block_days(store.read("blocks"))
    return M.daily_metrics(flows, calendar, price_history(store))


def aggregate(store: LedgerStore, run: str = "main", from_day: dt.date | None = None) -> DataFrame:
    """Compute and upsert metrics from the start day through the last block day; move the day mark.

    The start is ``from_day`` when given, else the earlier of the day after
    the run's day mark and the first day of a block ingested since its last
    aggregation; the first block day when the run never aggregated. Returns
    the upserted rows (read back from the store).
    """
    spark = store.spark
    mark = _mark(store, run)
    blocks = store.read("blocks")
    bounds = blocks.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if bounds["last"] is None:
        store.write_batch({"parser_state": _marks_after(store, run, move_day=True)}, kind="metrics")
        return spark.createDataFrame([], store.read("daily_metrics").schema)
    height = -1 if mark is None else int(mark["last_processed_height"])
    if from_day is not None:
        start = from_day
    elif mark is None or mark["last_aggregated_day"] is None:
        start = bounds["first"]
    else:
        covered = mark["aggregated_height"] if mark["aggregated_height"] is not None else height
        touched = blocks.where(F.col("height") > F.lit(covered)).agg(F.min("day").alias("d")).first()["d"]
        start = mark["last_aggregated_day"] + dt.timedelta(days=1)
        if touched is not None and touched < start:
            start = touched
    rows = _metric_changes(store, all_metrics(store), M.block_days(blocks), start)
    top = blocks.agg(F.max("height").alias("h")).first()["h"]
    marks = _marks_after(store, run, day=bounds["last"], move_day=True,
                         aggregated_height=max(height, -1 if top is None else int(top)))
    batch = store.write_batch({"daily_metrics": rows, "parser_state": marks}, kind="metrics")
    return store.batch_rows("daily_metrics", batch)


def recompute(store: LedgerStore, requests: DataFrame) -> DataFrame:
    """Recompute the metrics of block days inside each requested inclusive range.

    Returns ``request_id, days`` (block days in the range, 0 when inverted or
    empty). Marks do not move; requests may overlap, in any order.
    """
    calendar = M.block_days(store.read("blocks"))
    req = F.broadcast(requests.select("request_id", "from_day", "to_day"))
    inside = (F.col("day") >= F.col("from_day")) & (F.col("day") <= F.col("to_day"))
    hits = calendar.join(req, inside)
    counts = requests.select("request_id").join(
        hits.groupBy("request_id").agg(F.count(F.lit(1)).alias("days")), "request_id", "left"
    ).select("request_id", F.coalesce("days", F.lit(0)).cast("int").alias("days"))
    named = hits.select("day").distinct()
    rows = all_metrics(store).join(named, "day", "left_semi")
    store.write_batch({"daily_metrics": rows}, kind="recompute")
    return counts


def metrics_series(store: LedgerStore) -> DataFrame:
    """The stored daily metrics in day order, without their time of writing."""
    return store.read("daily_metrics").drop("updated_at").orderBy("day")


def ingest_summary(store: LedgerStore, feed: Feed, batch: str | None) -> DataFrame:
    """Per block an ingest batch wrote: transactions offered, outputs, spends and rejections."""
    blocks = store.batch_rows("blocks", batch)
    n_tx = feed.accepted.select("height", "fetch_id").join(
        feed.fetches.select("fetch_id", "n_tx"), "fetch_id"
    ).select("height", F.col("n_tx").alias("tx_count"))

    def per_height(table: str, col: str, name: str) -> DataFrame:
        return store.batch_rows(table, batch).groupBy(F.col(col).alias("height")).agg(F.count(F.lit(1)).alias(name))

    out = (
        blocks.join(n_tx, "height", "left")
        .join(per_height("tx_outputs", "block_height", "output_count"), "height", "left")
        .join(per_height("tx_inputs", "block_height", "spend_count"), "height", "left")
        .join(per_height("ledger_quarantine", "height", "rejected_count"), "height", "left")
    )
    return out.select(
        "height",
        "block_hash",
        "block_time",
        "day",
        F.col("tx_count").cast("int").alias("tx_count"),
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("output_count", "spend_count", "rejected_count")],
    )
