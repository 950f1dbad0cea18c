"""Operators without a SQL statement of their result, checked by brute force or by their bounds."""

import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coinledger.operators import addresses as AD
from coinledger.operators import clusters as CL
from coinledger.operators import fetches as FX
from coinledger.operators import holders as HO
from coinledger.operators import metrics as M
from coinledger.operators.hot_keys import join_counted
from coinledger.plans.ledger import ledger_from


@pytest.fixture(scope="module")
def odd_build(spark, data_dir):
    return ledger_from(spark, f"{data_dir}/odd")


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_clusters_equal_union_find(spark, odd_build):
    life = odd_build.lifecycle.collect()
    nodes = {r.address for r in life if r.address is not None}
    by_tx = defaultdict(set)
    for r in life:
        if r.spent_by_txid is not None and r.address is not None:
            by_tx[r.spent_by_txid].add(r.address)
    pairs = [(a, b) for addrs in by_tx.values() for a in addrs for b in addrs if a < b]
    expected = _union_find(pairs, nodes)
    got = {r.address: (r.cluster_id, r.cluster_size) for r in CL.address_clusters(odd_build.lifecycle).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    # a path graph needs many rounds of plain label propagation
    n = 200
    edges = spark.createDataFrame([(f"n{i + 1:04d}", f"n{i:04d}") for i in range(n - 1)], "src string, dst string")
    comps = {r.node: r.component for r in CL.connected_components(edges).collect()}
    assert len(comps) == n and set(comps.values()) == {"n0000"}


def test_components_with_a_hot_hub(spark):
    # one hub node carries a third of all edges, and nodes count as hot from 20 edges on
    import random

    rng = random.Random(7)
    nodes = [f"a{i:04d}" for i in range(600)]
    pairs = set()
    for _ in range(900):
        a, b = rng.sample(nodes[1:], 2)
        pairs.add((max(a, b), min(a, b)))
    for n in rng.sample(nodes[1:], 450):
        pairs.add((n, nodes[0]) if n > nodes[0] else (nodes[0], n))
    edges = spark.createDataFrame(sorted(pairs), "src string, dst string").repartition(8)
    comps = {r.node: r.component for r in CL.connected_components(edges, hot_rows=20).collect()}
    linked = {n for pair in pairs for n in pair}
    expected = _union_find(pairs, linked)
    assert comps == {n: root for n, (root, _) in expected.items()}


def test_rows_of_a_hot_key_stay_in_their_partitions(spark):
    rows = spark.range(0, 900, numPartitions=6).select((F.col("id") % 3 * (F.col("id") % 2)).alias("k"), "id")
    table = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low"))
    joined = join_counted(rows, table, "k", "n", limit=400)
    assert joined.count() == 900 and joined.where("low > id").isEmpty()
    hot = joined.where("k = 0").select(F.spark_partition_id().alias("p")).distinct()
    assert hot.count() == 6


def test_age_bands_take_tied_days_in_any_order(spark):
    day = F.to_date(F.concat(F.lit("2024-01-0"), (F.col("id") * 3 + 1).cast("string")))
    calendar = spark.range(3).select(day.alias("day"))
    for order in (F.col("day").asc(), F.col("day").desc()):
        mapped = HO._next_block_day(calendar.orderBy(order), calendar.orderBy(order))
        assert {(r.day, r.to_day) for r in mapped.collect()} == {(r.day, r.day) for r in calendar.collect()}
        assert mapped.count() == 3


def test_age_bands_sum_to_utxo_set(spark, odd_build):
    bands = HO.holder_age_supply(odd_build.lifecycle, odd_build.calendar)
    per_day = {r.day: (r.n, r.v) for r in bands.groupBy("day").agg(
        F.sum("utxo_count").alias("n"), F.sum("supply_btc").alias("v")).collect()}
    sizes = M.utxo_set_size(odd_build.lifecycle, odd_build.calendar).collect()
    for r in sizes:
        if r.utxo_count == 0:
            assert r.day not in per_day
        else:
            assert per_day[r.day] == (r.utxo_count, r.utxo_value_btc)


def test_age_bands_brute_force(spark, odd_build):
    life = odd_build.lifecycle.collect()
    days = sorted(r.day for r in odd_build.calendar.collect())
    got = {(r.day, r.age_band): (r.utxo_count, r.supply_btc)
           for r in HO.holder_age_supply(odd_build.lifecycle, odd_build.calendar).collect()}
    expected = defaultdict(lambda: [0, Decimal(0)])
    for d in days:
        for r in life:
            alive = r.created_day <= d and (r.spent_day is None or r.spent_day > d)
            if not alive:
                continue
            age = (d - r.created_day).days
            for name, lo, hi in HO.AGE_BANDS:
                if age >= lo and (hi is None or age < hi):
                    expected[(d, name)][0] += 1
                    expected[(d, name)][1] += r.value_btc
    assert got == {k: (v[0], v[1]) for k, v in expected.items()}


def test_approx_active_addresses_within_five_percent(spark, odd_build):
    exact = {r.day: r for r in AD.active_addresses_daily(odd_build.lifecycle, odd_build.calendar).collect()}
    approx = AD.approx_active_addresses(odd_build.lifecycle, odd_build.calendar).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.day]
        for c in ("receiving", "sending", "active"):
            if e[c] == 0:
                assert r[c] == 0
            else:
                assert abs(r[c] - e[c]) <= 0.05 * e[c]


def _within_rank(values, q, v):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    # ceil(q * n) is the rank the sketch targets; allow the stated 0.001 * n tolerance around it
    target = math.ceil(q * n)
    return any(abs(r - target) <= max(0.001 * n, 0) for r in ranks)


def test_balance_quantiles_rank(spark, odd_build):
    last = odd_build.blocks.agg(F.max("day")).scalar()
    balances = AD.address_balances(odd_build.lifecycle, last)
    values = [r.balance_btc for r in balances.collect()]
    for r in AD.approx_balance_quantiles(balances).collect():
        assert _within_rank(values, r.q, r.balance_btc)


def test_lag_quantiles_rank(spark, odd_build):
    acc = odd_build.feed.accepted
    lags = [int((r.received_at - r.block_time).total_seconds()) for r in acc.collect()]
    rows = FX.feed_lag_quantiles(acc).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert _within_rank(lags, r.q, r.lag_seconds)


def test_cohort_series_sums_to_snapshot(spark, odd_build, data_dir):
    from coinledger.sources import feed as FD

    cohorts = AD.address_cohorts(FD.read_raw(spark, f"{data_dir}/odd", "address_tags"))
    per_day = {r.day: r.v for r in AD.cohort_metrics(odd_build.lifecycle, cohorts, odd_build.calendar)
               .groupBy("day").agg(F.sum("value").alias("v")).collect()}
    for r in M.utxo_set_size(odd_build.lifecycle, odd_build.calendar).collect():
        if r.utxo_count:
            assert per_day[r.day] == r.utxo_value_btc
