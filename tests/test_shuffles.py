"""Large tables are read and shuffled no more often than a result needs."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from coinledger.operators import clusters as CL
from coinledger.operators import metrics as M
from coinledger.operators import outpoints as OP
from coinledger.plans import jobs as J
from coinledger.plans import ledger as LG
from coinledger.plans.ledger import Feed, ledger_from
from coinledger.plans.store import LedgerStore
from coinledger.plans.workspace import new_run_dir, shared_dir
from tests.builders import two_block_chain


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _shuffled_ids(df):
    """Types of the transaction ids that a plan deals out by key."""
    nodes, types = [df._jdf.queryExecution().optimizedPlan()], []
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName().startswith("Repartition"):
            columns = [node.output().apply(i) for i in range(node.output().size())]
            types += [c.dataType().simpleString() for c in columns if c.name().endswith("txid")]
    return types


def test_outputs_and_inputs_are_shuffled_with_packed_ids(spark, data_dir):
    build = ledger_from(spark, f"{data_dir}/sf0.001")
    for rows in (build.lifecycle, OP.settle(OP.new_rows(build.block_txs), build.prices)):
        types = _shuffled_ids(rows)
        assert types and set(types) == {"binary"}
        assert {kind for name, kind in rows.dtypes if name.endswith("txid")} == {"string"}


def test_spent_state_takes_one_pass_over_the_outputs(spark, data_dir):
    plan = _plan(ledger_from(spark, f"{data_dir}/sf0.001").lifecycle)
    assert plan.count("Generate posexplode(vout") == 1
    assert plan.count("Generate posexplode(vin") == 1


def test_tables_never_written_drop_out_of_a_plan(spark):
    store = LedgerStore(spark, new_run_dir(spark, "empty"))
    new = spark.range(3).select(F.col("id").cast("string").alias("txid"))
    stored = store.read("transactions").select("txid")
    rows = new.join(stored, "txid", "left_anti").unionByName(stored)
    assert "Join" not in _plan(rows) and "Union" not in _plan(rows)
    assert rows.count() == 3


def _counted(df):
    """``df``, and a counter of the rows read from it."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return df.mapInArrow(counted, df.schema), reads


def test_clusters_read_the_outputs_once(spark):
    rows = [("a", "t1"), ("b", "t1"), ("b", "t2"), ("c", "t2"), ("d", None), (None, "t2")]
    lifecycle = spark.createDataFrame(rows, "address string, spent_by_txid string")
    lifecycle, reads = _counted(lifecycle)
    found = CL.address_clusters(lifecycle).collect()
    assert sorted(tuple(r) for r in found) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
    assert reads.value == len(rows)


def test_daily_flows_read_the_spends_once(spark):
    first, second = dt.date(2020, 1, 1), dt.date(2020, 1, 3)
    columns = "block_height int, created_day date, value_btc decimal(24,8), cost_basis_usd decimal(24,8)"
    outputs = spark.createDataFrame([(0, first, Decimal(5), Decimal(10)), (1, second, Decimal(3), Decimal(20))], columns)
    # the second spend is dated before its output, the third has no cost basis
    rows = [(1, first, Decimal(4), Decimal(10), second), (2, second, Decimal(3), Decimal(20), first), (2, first, Decimal(1), None, second)]
    spends, reads = _counted(spark.createDataFrame(rows, f"{columns}, spent_day date"))
    found = {r["day"]: tuple(r)[1:] for r in M.daily_flows(outputs, spends).collect()}
    assert found == {first: (2, 50, 3, 60, 0), second: (-2, -40, 5, 40, 10)}
    assert reads.value == len(rows)


def test_metrics_and_ledger_share_the_flows_of_a_batch(spark, monkeypatch):
    counters, flows = [], M.daily_flows

    def counted(*args, **options):
        rows, reads = _counted(flows(*args, **options))
        counters.append(reads)
        return rows

    monkeypatch.setattr(M, "daily_flows", counted)
    headers, txs, loads = two_block_chain().frames(spark)
    store = LedgerStore(spark, new_run_dir(spark, "flows"))
    J.load_prices(store, loads)
    J.ingest(store, Feed(headers, txs), with_metrics=True)
    assert [reads.value for reads in counters] == [store.read("daily_flows").count()] == [2]


def test_ingest_writes_outputs_and_inputs_once(spark, data_dir):
    feed, store = Feed.read(spark, f"{data_dir}/odd"), LedgerStore(spark, new_run_dir(spark, "once"))
    J.load_prices(store, spark.read.parquet(f"{data_dir}/odd/price_loads.parquet"))
    shared = Path(shared_dir(spark).removeprefix("file:"))
    before = set(shared.rglob("*.parquet"))
    J.ingest(store, feed, resume=False)
    copies = [p for p in set(shared.rglob("*.parquet")) - before if "/once-" not in str(p) and "cost_basis_usd" in pq.read_schema(p).names]
    assert not copies
    # inputs that spend nothing lie beside the table and are no part of it
    aside = [p for p in Path(store.root.removeprefix("file:")).glob("tx_inputs/batch=*-aside/*.parquet")]
    assert aside and store.read("ledger_quarantine").where("reason = 'unknown_spend'").count() > 0
    spends = store.read("tx_inputs")
    assert spends.count() == ledger_from(spark, f"{data_dir}/odd").spends.count() == spends.select("spent_txid", "spent_vout").distinct().count()


def test_a_large_batch_on_a_stored_ledger_reads_its_rows_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(LG, "BROADCAST_OUTPOINTS_MAX_ROWS", 0)
    feed, store = Feed.read(spark, f"{data_dir}/odd"), LedgerStore(spark, new_run_dir(spark, "stored"))
    J.load_prices(store, spark.read.parquet(f"{data_dir}/odd/price_loads.parquet"))
    heights = sorted(r["height"] for r in feed.accepted.collect())
    J.ingest(store, feed, end=heights[len(heights) // 2])
    build = LG.LedgerBuild(feed.between(heights[len(heights) // 2] + 1, None), J.price_history(store), stored=J.stored_ledger(store))
    plan = _plan(build.judged_inputs)
    assert plan.count("Generate posexplode(vout") == 1
    assert plan.count("Generate posexplode(vin") == 1
    assert _plan(build.transactions).count("Aggregate [txid") == 1
    J.ingest(store, feed)
    whole = ledger_from(spark, f"{data_dir}/odd")
    for stored, expected in ((store.read("tx_outputs"), whole.outputs), (store.read("tx_inputs"), whole.spends)):
        rows = expected.select(*stored.columns)
        assert stored.count() == rows.count() > 0
        assert stored.exceptAll(rows).isEmpty()
