"""Stored-ledger jobs: commit semantics, resumed runs, replays, recomputation."""

import datetime as dt
import glob
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.operators import fetches as FX
from coinledger.operators import payments as PY
from coinledger.plans import jobs as J
from coinledger.plans import queries as Q
from coinledger.plans.ledger import Feed, LedgerBuild, ledger_from
from coinledger.plans.store import LedgerStore
from coinledger.sources import feed as FD
from coinledger.streaming.sync import BlockSync, TransferAlerts
from tests.builders import DAY0, EPOCH_DAY0, cb, inp, out, two_block_chain, tx


def _store(spark):
    return LedgerStore(spark, tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir")))


def _metric_rows(df):
    return sorted(tuple(r)[:-1] for r in df.collect())


def test_two_block_ingest_and_replay(spark):
    f = two_block_chain()
    headers, txs, loads = f.frames(spark)
    feed = Feed(headers, txs)
    store = _store(spark)
    J.load_prices(store, loads)
    first = J.ingest(store, feed, end=0)
    assert (first.new_blocks, first.last_processed_height) == (1, 0)
    again = J.ingest(store, feed, end=0)
    assert again.new_blocks == 0
    rest = J.ingest(store, feed)
    assert (rest.new_blocks, rest.last_processed_height) == (1, 1)
    t = store.ledger_tables()
    assert (t["blocks"].count(), t["transactions"].count(), t["tx_inputs"].count()) == (2, 2, 1)
    assert t["tx_outputs"].where((F.col("txid") == "spend") & (F.col("vout") == 1)).count() == 0


def test_split_runs_equal_one_run(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    feed = Feed.read(spark, d)
    loads = FD.read_raw(spark, d, "price_loads")
    whole = _store(spark)
    J.load_prices(whole, loads)
    J.ingest(whole, feed)
    split = _store(spark)
    J.load_prices(split, loads)
    for end in (5, 17, 30):
        J.ingest(split, feed, end=end)
        J.aggregate(split)
    J.ingest(split, feed)
    J.aggregate(split)
    assert _metric_rows(split.read("daily_metrics")) == _metric_rows(J.all_metrics(whole))
    assert _metric_rows(split.read("daily_metrics")) == _metric_rows(ledger_from(spark, d).daily_metrics)
    for name in ("blocks", "transactions", "tx_outputs", "tx_inputs", "ledger_quarantine"):
        a = sorted(tuple(r) for r in whole.read(name).collect())
        b = sorted(tuple(r) for r in split.read(name).collect())
        assert a == b, name


def test_resume_point_mismatch_fails_without_writing(spark):
    f = two_block_chain()
    headers, txs, loads = f.frames(spark)
    store = _store(spark)
    J.load_prices(store, loads)
    J.ingest(store, Feed(headers, txs), end=0)
    # the source now serves another block at height 0 (made-up reorg), received later
    f.block(0, [tx("other", [cb()], [out(0, 1.0)])], EPOCH_DAY0, block_hash="h0x",
            received=dt.datetime(2030, 1, 1))
    headers2, txs2, _ = f.frames(spark)
    before = store.commits().count()
    with pytest.raises(J.ResumeError):
        J.ingest(store, Feed(headers2, txs2))
    assert store.commits().count() == before


def test_uncommitted_batch_is_invisible(spark):
    f = two_block_chain()
    headers, txs, loads = f.frames(spark)
    store = _store(spark)
    J.load_prices(store, loads)
    J.ingest(store, Feed(headers, txs))
    # a job that died after writing its rows but before its commit row
    stray = store.read("blocks").withColumn("height", F.col("height") + 100)
    stray.write.parquet(os.path.join(store.root, "blocks", "batch=999999999999-deadbeef"))
    assert sorted(r.height for r in store.read("blocks").collect()) == [0, 1]


def test_price_correction_and_recompute(spark):
    f = two_block_chain()
    headers, txs, loads = f.frames(spark)
    store = _store(spark)
    J.load_prices(store, loads)
    J.ingest(store, Feed(headers, txs))
    J.aggregate(store)
    f.price(DAY0 + dt.timedelta(days=1), 30000, loaded_at=dt.datetime(2030, 1, 1))
    _, _, loads2 = f.frames(spark)
    J.load_prices(store, loads2)
    req = spark.createDataFrame([(1, DAY0, DAY0 + dt.timedelta(days=5)), (2, DAY0 + dt.timedelta(days=3), DAY0)],
                                "request_id long, from_day date, to_day date")
    counts = {r.request_id: r.days for r in J.recompute(store, req).collect()}
    assert counts == {1: 2, 2: 0}
    day2 = store.read("daily_metrics").where(F.col("day") == DAY0 + dt.timedelta(days=1)).first()
    assert (day2.market_cap_usd, day2.realized_cap_usd, day2.mvrv, day2.sopr) == (
        Decimal(1485000), Decimal(990000), Decimal("1.5"), Decimal(3))
    mark = store.marks().where(F.col("parser_name") == "main").first()
    assert mark.last_aggregated_day == DAY0 + dt.timedelta(days=1)


def test_late_block_updates_earlier_day(spark):
    f = two_block_chain()
    headers, txs, loads = f.frames(spark)
    store = _store(spark)
    J.load_prices(store, loads)
    J.ingest(store, Feed(headers, txs))
    J.aggregate(store)
    f.block(2, [tx("cb2", [cb()], [out(0, 50.0, address="miner")])], EPOCH_DAY0 + 86400 + 120)
    headers2, txs2, _ = f.frames(spark)
    J.ingest(store, Feed(headers2, txs2))
    rows = J.aggregate(store).collect()
    assert [(r.day, r.circulating_supply_btc) for r in rows] == [(DAY0 + dt.timedelta(days=1), Decimal("99.5"))]


def test_first_aggregation_from_explicit_day(spark):
    f = two_block_chain()
    headers, txs, loads = f.frames(spark)
    store = _store(spark)
    J.load_prices(store, loads)
    J.ingest(store, Feed(headers, txs))
    rows = J.aggregate(store, from_day=DAY0 + dt.timedelta(days=1)).collect()
    assert len(rows) == 1
    assert J.aggregate(store).count() == 0
    assert store.read("daily_metrics").count() == 1


def _with_unpriced_block():
    """The two-block chain, then a block of a day without a price."""
    f = two_block_chain()
    f.block(2, [tx("late", [cb()], [out(0, 7.0, address="miner")])], EPOCH_DAY0 + 5 * 86400)
    return f


def test_an_unpriced_block_is_quarantined_once_and_taken_when_priced(spark):
    f = _with_unpriced_block()
    headers, txs, loads = f.frames(spark)
    store, feed = _store(spark), Feed(headers, txs)
    J.load_prices(store, loads)
    for resume in (True, False, True):
        J.ingest(store, feed, resume=resume)
        assert [(r.height, r.reason) for r in store.read("ledger_quarantine").collect()] == [(2, "missing_price")]
        assert store.read("blocks").count() == 2
    store.import_marks(spark.createDataFrame([("main", 2, None, None)],
                                             "parser_name string, last_processed_height int, last_aggregated_day date, updated_at timestamp"))
    assert J.ingest(store, feed).new_blocks == 0  # the mark stands on a known block
    f.price(DAY0 + dt.timedelta(days=5), 100)
    J.load_prices(store, f.frames(spark)[2])
    assert J.ingest(store, feed, resume=False).new_blocks == 1


def test_marks_after_an_empty_feed_and_a_feed_without_prices(spark):
    headers, txs, loads = two_block_chain().frames(spark)
    for feed in (Feed(headers.limit(0), txs.limit(0)), Feed(headers, txs)):
        store = _store(spark)
        J.ingest(store, feed, run="new")
        J.aggregate(store, run="new")
        mark = store.marks().where("parser_name = 'new'").collect()
        assert [(m.last_processed_height, m.last_aggregated_day) for m in mark] == [(-1, None)]


def test_stream_result_does_not_depend_on_the_batches(spark, tmp_path):
    # height 1 has two competing blocks; the one received first is completed by the second drop
    f = _with_unpriced_block()
    f.headers.pop(1)
    f.txs = [t for t in f.txs if t[0] != 2]
    early = f.block(1, [tx("a", [cb()], [out(0, 10.0, address="x")]), tx("b", [inp("coinbase", 0)], [out(0, 50.0, address="y")])],
                    EPOCH_DAY0 + 86400, block_hash="first", received=dt.datetime(2024, 1, 2))
    other = f.block(1, [tx("c", [cb()], [out(0, 8.0, address="x")])], EPOCH_DAY0 + 86400, block_hash="second", received=dt.datetime(2024, 1, 3))
    headers, txs, loads = f.frames(spark)
    store, path = _store(spark), str(tmp_path / "txs")
    J.load_prices(store, loads)
    sync = BlockSync(store, path)
    held_back = (F.col("fetch_id") == early) & (F.col("tx_index") == 1)
    txs.where(~held_back).write.parquet(path)
    sync(headers.where(F.col("fetch_id") != 3), 0)
    assert {r.block_hash for r in store.read("blocks").collect()} == {"h0", "second"} and other > early
    txs.where(held_back).write.mode("append").parquet(path)
    sync(headers.where(F.col("fetch_id") == 3), 1)
    whole = LedgerBuild(Feed(headers, txs), J.price_history(store)).daily_metrics
    assert _metric_rows(store.read("daily_metrics")) == _metric_rows(whole)
    rebuilt = store.commits().where("supersedes_from IS NOT NULL").count()
    sync(headers.limit(0), 2)  # the block without a price is settled
    assert store.commits().where("supersedes_from IS NOT NULL").count() == rebuilt
    assert [r.day for r in J.metrics_series(store).collect()] == sorted(r.day for r in whole.collect())


def _day(offset):
    return DAY0 + dt.timedelta(days=offset)


def test_fetch_completed_late_moves_a_block_to_another_day(spark):
    """A block's day vanishes from the metrics when an earlier fetch of another day turns out to be complete."""
    f = two_block_chain()
    f.price(_day(2), 30000)
    early = dt.datetime(2020, 1, 1)
    fetch = f.block(1, [tx("late", [cb()], [out(0, 7, "x")])], EPOCH_DAY0 + 2 * 86400, block_hash="h1x", received=early)
    headers, txs, loads = f.frames(spark)
    store = _store(spark)
    J.load_prices(store, loads)
    landed = os.path.join(store.root, "landed-txs")
    txs.where(F.col("fetch_id") != fetch).write.parquet(landed)
    sync = BlockSync(store, landed)
    sync(headers, 0)
    assert sorted(r.day for r in store.read("daily_metrics").collect()) == [_day(0), _day(1)]
    txs.where(F.col("fetch_id") == fetch).write.mode("append").parquet(landed)
    sync(headers.limit(0), 1)
    whole = LedgerBuild(Feed(headers, txs), J.price_history(store)).daily_metrics
    assert _metric_rows(store.read("daily_metrics")) == _metric_rows(whole)
    assert sorted(r.day for r in store.read("daily_metrics").collect()) == [_day(0), _day(2)]


def test_alerts_follow_the_chain(spark, monkeypatch):
    """An alert is withdrawn when its block is replaced, and one lost in a stopped run is written by the next."""
    f = two_block_chain()
    pays = tx("pays", [inp("coinbase", 0)], [out(0, 30, "user"), out(1, 15, "miner"), out(2, 5)])
    early = f.block(1, [tx("cb", [cb()], [out(0, 60, "miner")]), pays], EPOCH_DAY0 + 86400, block_hash="h1x", received=dt.datetime(2020, 1, 1))
    headers, txs, loads = f.frames(spark)
    store = _store(spark)
    J.load_prices(store, loads)
    landed = os.path.join(store.root, "landed-txs")
    txs.where(F.col("fetch_id") != early).write.parquet(landed)
    cohorts = spark.createDataFrame([("miner", "pool"), ("user", "retail")], "address string, cohort string")
    alerts = TransferAlerts(BlockSync(store, landed), cohorts, Decimal(600_000))
    alerts(headers, 0)
    columns = ["txid", "moved_btc", "value_usd", "sender_cohorts", "receiver_cohorts"]
    assert [tuple(r) for r in store.read("large_transfers").select(*columns).collect()] == [("spend", Decimal("49.5"), 990_000, ["pool"], ["retail"])]
    txs.where(F.col("fetch_id") == early).write.mode("append").parquet(landed)
    with monkeypatch.context() as stopped:
        stopped.setattr(J, "update_transfers", lambda *_: None)
        alerts(headers.limit(0), 1)
    for _ in range(2):  # the second time nothing has changed
        alerts(headers.limit(0), 1)
        assert [tuple(r) for r in store.read("large_transfers").select(*columns).collect()] == [("pays", 35, 700_000, ["pool"], ["retail"])]
    assert store.commits().where("kind = 'transfers'").count() == 2


def test_blocks_above_the_tip_are_described_once(spark, tmp_path, monkeypatch):
    headers, txs, loads = two_block_chain().frames(spark)
    store = _store(spark)
    J.load_prices(store, loads)
    txs.write.parquet(f"{tmp_path}/txs")
    described, read = [], FX.block_feed_read
    monkeypatch.setattr(FX, "block_feed_read", lambda *feed: described.append(1) or read(*feed))
    sync = BlockSync(store, f"{tmp_path}/txs")
    for epoch in (0, 1):
        sync(headers.where(F.col("height") == epoch), epoch)
    assert len(described) == 2
    assert {r.day: r.circulating_supply_btc for r in store.read("daily_metrics").collect()} == {_day(0): 50, _day(1): Decimal("49.5")}


def test_alerts_read_no_older_rows_without_repeated_transactions(spark, monkeypatch):
    headers, txs, loads = two_block_chain().frames(spark)
    feed, store = Feed(headers, txs), _store(spark)
    J.load_prices(store, loads)
    cohorts = spark.createDataFrame([], "address string, cohort string")
    judged, find = [], PY.large_transfers
    monkeypatch.setattr(PY, "large_transfers", lambda *tables: judged.append(tables[1]) or find(*tables))
    for end in (0, 1):
        J.ingest(store, feed, end=end)
        J.update_transfers(store, cohorts, Decimal(1))
    assert [r.txid for r in store.read("large_transfers").collect()] == ["spend"]
    assert [r.txid for r in judged[-1].collect()] == ["spend"]
    ran = judged[-1]._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in ran.splitlines() if "FileScan" in line and "tx_outputs" in line]
    assert len(scans) == 1 and "GreaterThanOrEqual(block_height,1)" in scans[0]


def _document(block_hash, time, txs):
    """A made-up block as JSON text; amounts are bare numbers."""
    def plain(value):
        return {k: plain(v) for k, v in value.items() if v is not None} if isinstance(value, dict) else [plain(v) for v in value] if isinstance(value, list) else value

    text = json.dumps({"hash": block_hash, "time": time, "tx": plain(txs)}, default=lambda v: f"<{v}>")
    return text.replace('"<', "").replace('>"', "")


def _repaired(spark):
    """A ledger of three blocks whose last two the node has replaced, with a third one on top."""
    f = two_block_chain()
    f.price(_day(3), 40000)
    f.block(2, [tx("c2", [cb()], [out(0, 50, "miner")]), tx("s2", [inp("spend", 0)], [out(0, 49, "b")])], EPOCH_DAY0 + 86400)
    headers, txs, loads = f.frames(spark)
    store, feed = _store(spark), Feed(headers, txs)
    J.load_prices(store, loads)
    J.ingest(store, feed, resume=False, with_metrics=True)
    first, later = EPOCH_DAY0, EPOCH_DAY0 + 3 * 86400
    documents = {
        0: ("h0", _document("h0", first, [tx("coinbase", [cb()], [out(0, 50, "miner")])])),
        1: ("n1", _document("n1", later, [tx("n-c1", [cb()], [out(0, 50, "other")])])),
        2: ("n2", _document("n2", later, [tx("n-c2", [cb()], [out(0, 50, "other")]), tx("spend", [inp("coinbase", 0)], [out(0, 48, "user")])])),
        3: ("n3", _document("n3", later, [tx("n-c3", [cb()], [out(0, 50, "other")])])),
        4: ("n4", _document("n4", later, [])[:-5]),  # cut off
    }
    return store, feed, spark.createDataFrame([(h, n, d, 0) for h, (n, d) in documents.items()], schemas.NODE_BLOCKS)


def test_repair_follows_the_node(spark):
    store, feed, node_blocks = _repaired(spark)
    changes = J.repair(store, feed, node_blocks)
    expected = {(1, "h1", "n1"), (2, "h2", "n2"), (3, None, "n3")}
    assert {tuple(r) for r in changes.collect()} == expected == {tuple(r) for r in store.read("chain_changes").collect()}
    assert {(r.height, r.block_hash) for r in store.read("blocks").collect()} == {(0, "h0"), (1, "n1"), (2, "n2"), (3, "n3")}
    assert {r.txid for r in store.read("transactions").collect()} == {"coinbase", "spend", "n-c1", "n-c2", "n-c3"}
    assert [(r.spending_txid, r.block_height) for r in store.read("tx_inputs").collect()] == [("spend", 2)]
    metrics = {r.day: r.circulating_supply_btc for r in store.read("daily_metrics").collect()}
    assert metrics == {_day(0): 50, _day(3): 198}  # the day of the replaced blocks is gone
    commits = store.commits().count()
    assert J.repair(store, feed, node_blocks).count() == 0 and store.commits().count() == commits
    # a later repair takes the blocks that the feed never had from the node again
    newer = node_blocks.where("height <> 3").unionByName(
        spark.createDataFrame([(3, "m3", _document("m3", EPOCH_DAY0 + 3 * 86400, []), 0)], schemas.NODE_BLOCKS))
    assert [tuple(r) for r in J.repair(store, feed, newer).collect()] == [(3, "n3", "m3")]


def test_repair_decodes_documents_only_to_compare_and_to_take_them(spark):
    store, feed, node_blocks = _repaired(spark)
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    J.repair(store, feed, node_blocks.mapInArrow(counted, node_blocks.schema))
    assert reads.value == 2 * node_blocks.count()


def test_failed_repair_changes_nothing(spark, monkeypatch):
    store, feed, node_blocks = _repaired(spark)
    before = {name: sorted(map(str, store.read(name).collect())) for name in ("blocks", "tx_outputs", "tx_inputs", "ledger_quarantine", "daily_metrics")}

    def broken(*args, **options):
        raise OSError("the disk is full")  # made up for the test

    monkeypatch.setattr(spark.__class__, "createDataFrame", broken)  # the commit row is never written
    with pytest.raises(OSError):
        J.repair(store, feed, node_blocks)
    monkeypatch.undo()
    assert before == {name: sorted(map(str, store.read(name).collect())) for name in before}


def test_very_large_amounts_are_exact(spark):
    f = two_block_chain()
    f.block(2, [tx("huge", [cb()], [out(0, "123456789012.12345678", "x")])], EPOCH_DAY0 + 86400)
    headers, txs, loads = f.frames(spark)
    store = _store(spark)
    J.load_prices(store, loads)
    J.ingest(store, Feed(headers, txs), resume=False, with_metrics=True)
    last = store.read("daily_metrics").orderBy(F.col("day").desc()).first()
    assert last.realized_cap_usd == (Decimal("123456789012.12345678") + Decimal("49.5")) * 20000


def test_inverted_range_writes_nothing(spark, data_dir):
    folder = os.path.join(spark.sparkContext.getCheckpointDir(), "..", "runs")
    before = set(glob.glob(f"{folder}/range-sync-*"))
    for start, end in ((10**6, None), (5, 4)):
        assert Q.range_sync(spark, f"{data_dir}/sf0.001", start, end).count() == 0
    assert set(glob.glob(f"{folder}/range-sync-*")) == before
