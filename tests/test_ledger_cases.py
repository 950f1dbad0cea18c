"""Hand-built ledgers with hand-derived answers. All data is made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coinledger.plans.ledger import Feed, LedgerBuild
from coinledger.sources import feed as FD
from coinledger.sources import prices as PR
from tests.builders import DAY0, EPOCH_DAY0, FeedBuilder, cb, inp, out, t, two_block_chain, tx

D1 = DAY0 + dt.timedelta(days=1)


def build(spark, f: FeedBuilder, **kw) -> LedgerBuild:
    headers, txs, loads = f.frames(spark)
    return LedgerBuild(Feed(headers, txs), PR.price_history(loads), **kw)


def metrics(b: LedgerBuild):
    return {r["day"]: r for r in b.daily_metrics.collect()}


def test_two_block_chain_tables(spark):
    b = build(spark, two_block_chain())
    assert b.blocks.count() == 2
    assert b.transactions.count() == 2
    assert b.spends.count() == 1
    outs = {(r.txid, r.vout) for r in b.outputs.collect()}
    assert outs == {("coinbase", 0), ("spend", 0)}
    assert b.quarantine.count() == 0


def test_two_block_chain_metrics(spark):
    m = metrics(build(spark, two_block_chain()))
    d0, d1 = m[DAY0], m[D1]
    assert (d0.spot_price_usd, d0.circulating_supply_btc, d0.market_cap_usd, d0.realized_cap_usd) == (
        Decimal("10000"), Decimal("50"), Decimal("500000"), Decimal("500000"))
    assert (d0.mvrv, d0.nupl, d0.sopr, d0.cdd) == (Decimal(1), Decimal(0), None, Decimal(0))
    assert (d1.circulating_supply_btc, d1.market_cap_usd, d1.realized_cap_usd) == (
        Decimal("49.5"), Decimal("990000"), Decimal("990000"))
    assert (d1.mvrv, d1.nupl, d1.sopr, d1.cdd) == (Decimal(1), Decimal(0), Decimal(2), Decimal(50))


def test_backdated_spend(spark):
    f = FeedBuilder()
    for i, p in enumerate((100, 200, 300)):
        f.price(DAY0 + dt.timedelta(days=i), p)
    f.block(0, [tx("a", [cb()], [out(0, 50, address="x")])], t(0))
    f.block(1, [tx("b", [cb()], [out(0, 10, address="y")])], t(2))
    f.block(2, [tx("c", [inp("b", 0)], [out(0, 10, address="z")])], t(1))  # dated before block 1
    m = metrics(build(spark, f))
    day = [DAY0 + dt.timedelta(days=i) for i in range(3)]
    assert [m[d].circulating_supply_btc for d in day] == [Decimal(50), Decimal(50), Decimal(60)]
    assert [m[d].realized_cap_usd for d in day] == [Decimal(5000), Decimal(7000), Decimal(7000)]
    assert [m[d].sopr for d in day] == [None, Decimal("0.666666666667"), None]
    assert [m[d].cdd for d in day] == [Decimal(0)] * 3


def test_replayed_coinbase_adds_nothing_and_replayed_spend_is_double(spark):
    f = two_block_chain()
    f.block(2, [tx("coinbase", [cb()], [out(0, 50.0, address="miner")]),
                tx("spend", [inp("coinbase", 0)], [out(0, 49.5, address="user")])], EPOCH_DAY0 + 86400 + 60)
    b = build(spark, f)
    assert b.outputs.count() == 2
    assert metrics(b)[D1].circulating_supply_btc == Decimal("49.5")
    assert [(r.spending_txid, r.block_height) for r in b.double_spends.collect()] == [("spend", 2)]


def test_same_block_order_matters(spark):
    f = FeedBuilder()
    f.price(DAY0, 100)
    f.block(0, [tx("coinbase", [cb()], [out(0, 5, address="m")]),
                tx("spend", [inp("coinbase", 0)], [out(0, 5, address="u")])], t(0))
    b = build(spark, f)
    assert b.spends.count() == 1 and b.unknown_spends.count() == 0
    assert metrics(b)[DAY0].sopr == Decimal(1)

    g = FeedBuilder()
    g.price(DAY0, 100)
    g.block(0, [tx("spend", [inp("coinbase", 0)], [out(0, 5, address="u")]),
                tx("coinbase", [cb()], [out(0, 5, address="m")])], t(0))
    b2 = build(spark, g)
    assert b2.spends.count() == 0
    assert [r.outpoint for r in b2.unknown_spends.collect()] == ["coinbase:0"]


def test_nulldata_cannot_be_spent(spark):
    f = two_block_chain()
    f.block(2, [tx("late", [inp("spend", 1)], [out(0, 0.1)])], EPOCH_DAY0 + 86400 + 60)
    b = build(spark, f)
    assert [r.outpoint for r in b.unknown_spends.collect()] == ["spend:1"]


def test_malformed_transactions_add_nothing(spark):
    f = FeedBuilder()
    f.price(DAY0, 100)
    f.block(0, [
        tx("cb", [cb()], [out(0, 5, address="m")]),
        tx("empty", [], [out(0, 1)]),
        tx("nooutpoint", [{"coinbase": None, "txid": None, "vout": 0}], [out(0, 1)]),
        tx("nofield", [inp("cb", 0)], [out(0, None)]),
        tx("negative", [inp("cb", 0)], [out(0, -1)]),
        tx("noscript", [inp("cb", 0)], [out(0, 2, script=False)]),
    ], t(0))
    b = build(spark, f)
    reasons = {r.txid: r.reason for r in b.malformed.collect()}
    assert reasons == {"empty": "empty_vin", "nooutpoint": "missing_outpoint", "nofield": "missing_field",
                       "negative": "negative_value"}
    assert {r.txid for r in b.transactions.collect()} == {"cb", "noscript"}
    assert [(r.txid, r.address) for r in b.outputs.where(F.col("txid") == "noscript").collect()] == [
        ("noscript", None)]


def test_output_address_rules(spark):
    f = FeedBuilder()
    f.price(DAY0, 100)
    f.block(0, [tx("cb", [cb()], [
        out(0, 1, address="z", addresses=["x", "y"]),
        out(1, 1, address="z", addresses=[]),
        out(2, 1),
    ])], t(0))
    got = {r.vout: r.address for r in build(spark, f).outputs.collect()}
    assert got == {0: "x", 1: "z", 2: None}


def test_missing_price_rejects_whole_block(spark):
    f = two_block_chain()
    f.loads = [ld for ld in f.loads if ld[1] != D1]
    b = build(spark, f)
    assert [r.height for r in b.blocks.collect()] == [0]
    q = b.quarantine.collect()
    assert [(r.height, r.txid, r.reason) for r in q] == [(1, "spend", "missing_price")]


def test_zero_price_is_valid(spark):
    f = two_block_chain()
    f.loads = [ld if ld[1] != DAY0 else (ld[0], ld[1], Decimal(0), ld[3], ld[4]) for ld in f.loads]
    m = metrics(build(spark, f))
    assert m[DAY0].mvrv is None and m[DAY0].nupl is None
    assert m[D1].sopr is None and m[D1].cdd == Decimal(50)


def test_truncated_fetch_is_not_accepted_and_first_complete_wins(spark):
    f = two_block_chain()
    f.block(2, [tx("x", [cb()], [out(0, 1)]), tx("y", [inp("x", 0)], [out(0, 1)])], t(1, 7200),
            block_hash="h2a", drop_tx=(1,))
    f.block(2, [tx("x", [cb()], [out(0, 1)]), tx("y", [inp("x", 0)], [out(0, 1)])], t(1, 7200),
            block_hash="h2b")
    f.block(2, [tx("x", [cb()], [out(0, 1)])], t(1, 7200), block_hash="h2c")
    headers, txs, loads = f.frames(spark)
    feed = Feed(headers, txs)
    acc = {r.height: r.block_hash for r in feed.accepted.collect()}
    assert acc[2] == "h2b"
    assert [r.block_hash for r in feed.fetches.where(~F.col("complete")).collect()] == ["h2a"]


def test_schema_mismatch_is_rejected(spark):
    bad = spark.createDataFrame([(1, "x")], "fetch_id bigint, height string")
    with pytest.raises(FD.SchemaMismatch):
        FD.conform(bad, FD.schemas.BLOCK_HEADERS, "block_headers")


def test_result_does_not_depend_on_partitioning_or_time_zone(spark, data_dir):
    from coinledger.plans.ledger import ledger_from

    d = f"{data_dir}/sf0.001"
    base = sorted(tuple(r)[:-1] for r in ledger_from(spark, d).daily_metrics.collect())
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(tuple(r)[:-1] for r in ledger_from(spark, d).daily_metrics.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert base == other


def _tables(b: LedgerBuild) -> dict:
    return {
        "transactions": sorted(tuple(r) for r in b.transactions.collect()),
        "input_refs": sorted(tuple(r) for r in b.input_refs.collect()),
        "raw_outputs": sorted(tuple(r) for r in b.raw_outputs.collect()),
        "outputs": sorted(tuple(r) for r in b.outputs.collect()),
        "spends": sorted(tuple(r) for r in b.spends.collect()),
        "malformed": sorted(tuple(r) for r in b.malformed.collect()),
        "unknown": sorted(tuple(r) for r in b.unknown_spends.collect()),
        "double": sorted(tuple(r) for r in b.double_spends.collect()),
        "quarantine": sorted(tuple(r) for r in b.quarantine.collect()),
    }


def test_repeated_deliveries_count_once_with_and_without_broadcast(spark, monkeypatch):
    from coinledger.plans import ledger as L

    f = FeedBuilder()
    f.price(DAY0, 100)
    blocks = [
        (0, [tx("cb0", [cb()], [out(0, 50, address="m"), out(1, 1, address="n")])], t(0)),
        (1, [tx("cb1", [cb()], [out(0, 50, address="m")]),
             tx("s1", [inp("cb0", 0), inp("cb0", 0), inp("zz", 3)], [out(0, 49, address="u")]),
             tx("bad", [], [out(0, 1)])], t(0, 7200)),
        (2, [tx("cb2", [cb()], [out(0, 50, address="m")])], t(1)),
    ]
    for height, txs_, time in blocks:
        fid = f.block(height, txs_, time)
        # A repeated delivery: the same fetch id with identical header and transaction rows.
        f.headers.append(f.headers[-1])
        f.txs.extend([row for row in f.txs if row[0] == fid])
    broadcast = build(spark, f)
    assert broadcast.broadcast_blocks
    monkeypatch.setattr(L, "BROADCAST_BLOCKS_MAX_ROWS", 0)
    shuffled = build(spark, f)
    assert not shuffled.broadcast_blocks
    got = _tables(broadcast)
    assert got == _tables(shuffled)
    assert [r[0] for r in got["transactions"]] == ["cb0", "cb1", "s1"]
    assert len(got["input_refs"]) == 3
    assert len(got["spends"]) == 1
    assert [(r[0], r[3]) for r in got["double"]] == [("s1", 1)]
    assert len(got["unknown"]) == 1
    assert {(r[3], r[4]) for r in got["quarantine"]} == {
        (None, "missing_price"), (None, "malformed"), (1, "double_spend"), (2, "unknown_spend")}


def test_height_range_build_equals_whole_build_restricted(spark, data_dir):
    from coinledger.plans.ledger import ledger_from

    d = f"{data_dir}/odd"
    whole = ledger_from(spark, d)
    lo, hi = 10, 40
    ranged = LedgerBuild(whole.feed, whole.prices, start=lo, end=hi)
    in_range = F.col("block_height").between(lo, hi)
    assert sorted(map(tuple, ranged.raw_outputs.collect())) == sorted(
        map(tuple, whole.raw_outputs.where(in_range).collect()))
    assert sorted(map(tuple, ranged.block_txs.select("block_height", "tx_index", "txid").distinct().collect())) == sorted(
        map(tuple, whole.block_txs.where(in_range).select("block_height", "tx_index", "txid").distinct().collect()))
    assert ranged.blocks.count() == whole.blocks.where(F.col("height").between(lo, hi)).count()
