"""Fees, payments between entities and coin tracing against plain Python on small ledgers."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from coinledger import schemas
from coinledger.operators import cohort_modules as CM
from coinledger.operators import payments as P
from coinledger.plans.ledger import Feed, LedgerBuild
from coinledger.plans.workspace import new_run_dir
from coinledger.sources import feed as FD
from coinledger.sources import prices as PR
from tests.builders import DAY0, FeedBuilder, cb, inp, out, t, tx

LIFECYCLE = "txid string, vout int, address string, value_btc decimal(24,8), created_day date, is_spent boolean, spent_by_txid string"


def random_ledger(seed, chain=0):
    """Made-up outputs, spent by later transactions; ``chain`` adds a run of payments that long."""
    rng = random.Random(seed)
    rows, unspent = [], []
    for i in range(120):
        for o in rng.sample(unspent, min(len(unspent), rng.choice([0, 1, 1, 2, 3]))):
            unspent.remove(o)
            o[6] = f"t{i}"
        for v in range(rng.randint(0, 3)):
            address = rng.choice([None, "hub", *[f"a{k}" for k in range(40)]])
            unspent.append([f"t{i}", v, address, Decimal(rng.randint(0, 500)) / 100, DAY0 + dt.timedelta(days=i // 10), False, None])
            rows.append(unspent[-1])
    rows += [[f"c{i}", 0, "start" if i == 0 else f"c{i}", Decimal(1), DAY0, True, f"c{i + 1}"] for i in range(chain)]
    for r in rows:
        r[5] = r[6] is not None
    return rows


@pytest.mark.parametrize("seed,chain", [(1, 0), (2, 25)])
def test_trace_equals_search(spark, seed, chain):
    rows = random_ledger(seed, chain)
    sources = {"hub", "a3", "start"}
    made, hops = defaultdict(list), {}
    for r in rows:
        made[r[0]].append(r)
    level = [r for r in rows if r[2] in sources]
    hops.update({(r[0], r[1]): 0 for r in level})
    while level:
        following = []
        for r in level:
            for o in made.get(r[6], []):
                if (o[0], o[1]) not in hops:
                    hops[o[0], o[1]] = hops[r[0], r[1]] + 1
                    following.append(o)
        level = following
    lifecycle = spark.createDataFrame(rows, LIFECYCLE)
    addresses = spark.createDataFrame([(s, "x") for s in sources], "address string, cohort string")
    found = P.coin_trace(lifecycle, addresses, new_run_dir(spark, "trace")).collect()
    assert {(r.txid, r.vout): r.hops for r in found} == hops and len(found) == len(hops)
    assert P.coin_trace(lifecycle, addresses.limit(0), new_run_dir(spark, "trace")).count() == 0


def test_transfers_equal_a_plain_count(spark, monkeypatch):
    rows = random_ledger(5)
    entity = {r[2]: "hub" if r[2] in ("hub", "a1", "a2") else r[2] for r in rows if r[2]}
    # one sender for each transaction, as clusters have it
    spending = defaultdict(set)
    for r in rows:
        if r[2] and r[6]:
            spending[r[6]].add(r[2])
    for members in spending.values():
        names = {entity[m] for m in members}
        entity = {a: min(names) if e in names else e for a, e in entity.items()}
    expected = defaultdict(lambda: [set(), Decimal(0), set()])
    for txid, _, address, value, day, *_ in rows:
        if address and txid in spending:
            sender = entity[next(iter(spending[txid]))]
            if sender != entity[address]:
                entry = expected[sender, entity[address]]
                entry[0].add(txid)
                entry[1] += value
                entry[2].add(day)
    clusters = spark.createDataFrame(list(entity.items()), "address string, cluster_id string")
    for hot in (None, 2):  # with 2, busy addresses take the path that leaves their rows in place
        if hot:
            monkeypatch.setattr(P, "hot_limit", lambda rows: hot)
        found = P.entity_transfers(spark.createDataFrame(rows, LIFECYCLE), clusters).collect()
        assert {(r.sender_id, r.receiver_id): (r.transactions, r.value_btc, r.first_day, r.last_day) for r in found} == {
            k: (len(txs), value, min(days), max(days)) for k, (txs, value, days) in expected.items()
        }


def fee_ledger(spark):
    f = FeedBuilder()
    for day, price in ((0, 10), (1, 20), (2, 30)):
        f.price(DAY0 + dt.timedelta(days=day), price)
    f.block(0, [tx("c0", [cb()], [out(0, 50, "m"), out(1, 30, "m"), out(2, 20, "m")])], t(0))
    pay = tx("pay", [inp("c0", 0)], [out(0, 40, "a"), out(0, 5, "b"), out(1, 1, type_="nulldata")])
    f.block(1, [tx("c1", [cb()], [out(0, 1, "m")]), pay, tx("more", [inp("c0", 1)], [out(0, "30.5", "a")]), tx("even", [inp("c0", 2)], [out(0, 20, "a")])], t(1))
    f.block(2, [tx("c2", [cb()], [out(0, 1, "m")]), pay, tx("lost", [inp("nowhere", 0)], [])], t(2))
    headers, txs, loads = f.frames(spark)
    return LedgerBuild(Feed(headers, txs), PR.price_history(loads))


def test_fees_of_unbalanced_and_repeated_transactions(spark):
    b = fee_ledger(spark)
    found = P.daily_fees(b.transactions, b.input_refs, b.raw_outputs, b.spends, b.blocks, b.prices).orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, 0, 0), (2, 1, 4, 80), (0, 1, 0, 0)]


def test_cohort_modules_are_checked_by_name(spark):
    ledger = fee_ledger(spark)
    good = {"miner": CM.miner_holdings, "days": lambda b: b.calendar.selectExpr("day", "'all' AS cohort", "CAST(1 AS DECIMAL(30,8)) AS value")}
    found = CM.cohort_series(spark, ledger, good)
    assert found.columns == ["module", "day", "cohort", "value"]
    assert {(r.module, r.cohort) for r in found.collect()} == {("miner", "miner"), ("miner", "other"), ("days", "all")}
    for wrong in ("value AS v", "CAST(value AS DOUBLE) AS value", "value, 1 AS more"):
        with pytest.raises(FD.SchemaMismatch, match="cohort module 'odd one'"):
            CM.cohort_series(spark, ledger, {"miner": CM.miner_holdings, "odd one": lambda b: CM.miner_holdings(b).selectExpr("day", "cohort", *wrong.split(", "))})
    assert CM.cohort_series(spark, ledger, {}).count() == 0 and [f.dataType for f in CM.cohort_series(spark, ledger, {}).schema][1:] == [f.dataType for f in schemas.COHORT_POINTS]
