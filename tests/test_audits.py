"""Each audit rule reports a fault put into an otherwise correct ledger."""

import pytest
from pyspark.sql import functions as F

from coinledger.functions import ids
from coinledger.operators import audits as AU
from coinledger.plans.ledger import Feed, LedgerBuild
from coinledger.sources import prices as PR
from tests.builders import two_block_chain

REFERENCES = {
    "blocks": {("transactions", "height"), ("tx_outputs", "height"), ("tx_inputs", "height")},
    "transactions": {("tx_outputs", "txid"), ("tx_inputs", "txid")},
    "tx_outputs": {("tx_inputs", "txid,vout")},
}
UNIQUE = {
    ("blocks", "height"),
    ("blocks", "block_hash"),
    ("transactions", "txid"),
    ("tx_outputs", "txid,vout"),
    ("tx_inputs", "spending_txid,vin"),
    ("price_history", "day"),
}


@pytest.fixture(scope="module")
def tables(spark):
    headers, txs, loads = two_block_chain().frames(spark)
    prices = PR.price_history(loads)
    build = LedgerBuild(Feed(headers, txs), prices)
    built = {
        "blocks": build.blocks,
        "transactions": build.transactions,
        "tx_outputs": build.lifecycle,
        "tx_inputs": build.spends,
        "price_history": prices,
    }
    return {name: table.checkpoint() for name, table in built.items()}


def test_a_correct_ledger_has_no_violation(tables):
    assert AU.row_constraints(tables).isEmpty() and AU.key_constraints(tables).isEmpty()


@pytest.mark.parametrize("name", AU.ROW_RULES)
def test_each_row_rule_reports_its_fault(tables, name):
    _, required, non_negative = AU.ROW_RULES[name]
    row, kinds = tables[name].limit(1), dict(tables[name].dtypes)
    faults = [(c, None, f"not_null:{c}") for c in required] + [(c, -1, f"non_negative:{c}") for c in non_negative]
    if name == "tx_outputs":
        faults.append(("spent_by_txid", "somebody" if row.first()["spent_by_txid"] is None else None, "spend_columns"))
    broken = None
    for column, value, _ in faults:
        one = row.withColumn(column, F.lit(value).cast(kinds[column]))
        broken = one if broken is None else broken.unionByName(one)
    assert {r.rule for r in AU.row_violations(broken, name).collect()} == {rule for _, _, rule in faults}


def test_each_unique_key_reports_repeats(tables):
    twice = {name: table.union(table) for name, table in tables.items()}
    found = {(r.table_name, r.constraint_name) for r in AU.key_constraints(twice).collect()}
    assert found == {(table, f"unique({key})") for table, key in UNIQUE}


@pytest.mark.parametrize("parent", REFERENCES)
def test_each_reference_reports_a_missing_parent(tables, parent):
    found = {(r.table_name, r.constraint_name) for r in AU.key_constraints(tables | {parent: tables[parent].limit(0)}).collect()}
    assert found == {(child, f"references:{parent}({key})") for child, key in REFERENCES[parent]}


def test_packed_ids_give_the_same_violations(tables):
    twice = {name: table.union(table) for name, table in tables.items()} | {"blocks": tables["blocks"].limit(0)}
    packed = {name: ids.pack(table, *[c for c in table.columns if c.endswith("txid")]) for name, table in twice.items()}
    found, expected = ({tuple(r) for r in AU.key_constraints(t).collect()} for t in (packed, twice))
    assert found == expected and len(found) > 10
    broken = twice["tx_inputs"].withColumn("vin", F.lit(-1))
    rows = [{tuple(r) for r in AU.row_violations(t, "tx_inputs").collect()} for t in (broken, ids.pack(broken, "spending_txid", "spent_txid"))]
    assert rows[0] == rows[1] and rows[0]
