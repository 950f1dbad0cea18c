"""Fetching blocks from a node: retries and backoff, the distributed scan, and decoding.

The node here is an in-process function answering JSON-RPC requests from
made-up blocks; no server or port is involved.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest

from coinledger import schemas
from coinledger.plans.ledger import Feed, LedgerBuild
from coinledger.sources import node as N
from coinledger.sources import prices as PR
from tests.builders import DAY0, EPOCH_DAY0, FeedBuilder


def _blocks():
    """Three made-up blocks as a node would return them, keyed by height."""
    return {
        0: {"hash": "b0", "time": EPOCH_DAY0, "tx": [
            {"txid": "c0", "vin": [{"coinbase": "00"}], "vout": [
                {"n": 0, "value": "50.00000000", "scriptPubKey": {"type": "pubkeyhash", "address": "miner"}}]}]},
        1: {"hash": "b1", "time": EPOCH_DAY0 + 600, "tx": [
            {"txid": "c1", "vin": [{"coinbase": "01"}], "vout": [
                {"n": 0, "value": "50.00000000", "scriptPubKey": {"type": "pubkeyhash", "address": "miner"}}]},
            {"txid": "s1", "vin": [{"txid": "c0", "vout": 0}], "vout": [
                {"n": 0, "value": "20999999.12345678", "scriptPubKey": {"type": "pubkeyhash", "address": "a"}},
                {"n": 1, "value": "0E-8", "scriptPubKey": {"type": "nulldata"}}]}]},
        2: {"hash": "b2", "time": EPOCH_DAY0 + 1200, "tx": [
            {"txid": "c2", "vin": [{"coinbase": "02"}], "vout": [
                {"n": 0, "value": "50.00000000", "scriptPubKey": {"type": "pubkeyhash", "address": "miner"}}]}]},
    }


def _answer(blocks, payload):
    """Body text of a JSON-RPC response; amounts are written as JSON numbers."""
    method, params = payload["method"], payload["params"]
    if method == "getblockhash":
        result = json.dumps(blocks[params[0]]["hash"])
    elif method == "getblock":
        doc = next(b for b in blocks.values() if b["hash"] == params[0])
        # Write amounts as bare JSON numbers, as a node does.
        result = json.dumps(doc)
        for b in blocks.values():
            for t in b["tx"]:
                for o in t["vout"]:
                    result = result.replace(f'"value": "{o["value"]}"', f'"value": {o["value"]}')
    else:
        return json.dumps({"result": None, "error": {"code": -32601, "message": "no such method"}, "id": 1})
    return '{"result": ' + result + ', "error": null, "id": ' + str(payload["id"]) + "}"


class Flaky:
    """A transport that fails ``failures`` times before answering."""

    def __init__(self, failures, error=ConnectionError("refused"), body=None):
        self.failures = failures
        self.error = error
        self.body = body
        self.calls = 0

    def __call__(self, payload):
        self.calls += 1
        if self.calls <= self.failures:
            if self.body is not None:
                return self.body
            raise self.error
        return _answer(_blocks(), payload)


def _hash(transport, height, **options):
    return N.ask(transport, "getblockhash", [height], str, **options)[0]


def test_success_on_third_attempt_with_doubling_waits():
    waits, node = [], Flaky(2)
    assert _hash(node, 1, backoff_sec=0.5, sleep=waits.append) == "b1"
    assert node.calls == 3 and waits == [0.5, 1.0]


def test_exhausted_retries_report_every_attempt():
    waits, node = [], Flaky(10)
    with pytest.raises(N.NodeError) as error:
        _hash(node, 0, sleep=waits.append)
    assert node.calls == 4 and waits == [1.0, 2.0, 4.0]
    assert str(error.value).count("refused") == 4


@pytest.mark.parametrize("body", [
    "not json",
    '{"result": null, "error": {"code": -28, "message": "warming up"}, "id": 1}',
    "[1, 2]",
    '{"result": {"hash": "b2"}, "error": null}',
])
def test_unusable_answers_are_retried(body):
    node = Flaky(1, body=body)
    assert _hash(node, 2, retries=1, sleep=lambda s: None) == "b2"
    assert node.calls == 2


def test_landing_time_is_right_in_any_session_zone(spark):
    blocks, before = _blocks(), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        scanned = N.scan_blocks(spark, 0, 0, lambda: lambda payload: _answer(blocks, payload))
        landed = scanned.selectExpr("unix_seconds(received_at) AS s").first().s
        assert abs(landed - dt.datetime.now(dt.timezone.utc).timestamp()) < 600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_scan_decode_and_build(spark):
    blocks = _blocks()

    def factory():
        return lambda payload: _answer(blocks, payload)

    scanned = N.scan_blocks(spark, 0, 2, factory, partitions=2).checkpoint()
    assert sorted((r.height, r.block_hash) for r in scanned.collect()) == [(0, "b0"), (1, "b1"), (2, "b2")]
    headers, txs, rejected = N.decode_blocks(scanned)
    assert rejected.count() == 0
    assert sorted((r.height, r.n_tx, r.block_time) for r in headers.collect()) == [
        (0, 1, EPOCH_DAY0), (1, 2, EPOCH_DAY0 + 600), (2, 1, EPOCH_DAY0 + 1200)]
    rows = {(r.height, r.tx_index): r for r in txs.collect()}
    assert rows[(1, 1)].txid == "s1"
    assert rows[(1, 1)].vin[0].txid == "c0"
    assert rows[(1, 1)].vout[0].value == Decimal("20999999.12345678")

    f = FeedBuilder()
    f.price(DAY0, 100)
    _, _, loads = f.frames(spark)
    build = LedgerBuild(Feed(headers, txs), PR.price_history(loads))
    assert build.blocks.count() == 3
    assert {(r.txid, r.vout) for r in build.outputs.collect()} == {("c0", 0), ("c1", 0), ("s1", 0), ("c2", 0)}
    assert [tuple(r) for r in build.spends.select("spent_txid", "spent_vout").collect()] == [("c0", 0)]


def test_decode_rejects_bad_documents(spark):
    rows = [
        (5, "x5", '{"result": {"hash": "x5", "tx": []}}'),
        (6, "x6", '{"result": "text"}'),
        (7, "x7", '{"result": {"hash": "other", "time": 1, "tx": []}}'),
    ]
    scanned = spark.createDataFrame(
        [(h, bh, doc, dt.datetime(2024, 1, 1)) for h, bh, doc in rows], N.SCANNED_BLOCKS)
    headers, txs, rejected = N.decode_blocks(scanned)
    assert headers.count() == 0
    assert {(r.height, r.reason) for r in rejected.collect()} == {
        (5, "missing_time"), (6, "not_an_object"), (7, "hash_mismatch")}


def test_documents_are_judged_whole(spark):
    tx = '{"txid": "a", "vin": [{"txid": "p", "vout": 1, "more": 0}, {"coinbase": ""}], "vout": [{"value": 0.10000001, "n": 0}]}'
    head = '"hash": "h", "time": 86400'
    documents = {
        "": '{"tx": [%s, {"txid": "b", "vin": [], "vout": []}], %s}' % (tx, head),
        "invalid_json": '{%s, "tx": [%s]} x' % (head, tx),
        "missing_tx": '{%s, "tx": {"0": %s}}' % (head, tx),
        "missing_hash": '{"hash": null, "time": 1, "tx": []}',
        "missing_time": '{"hash": "h", "tx": []}',
        "missing_txid": '{%s, "tx": [%s, {"vin": [], "vout": []}]}' % (head, tx),
        "missing_vin": '{%s, "tx": [{"txid": "a", "vin": null, "vout": []}]}' % head,
        "missing_vout": '{%s, "tx": [{"txid": "a", "vin": []}]}' % head,
        "not_an_object": '["h"]',
    }
    cut = [documents[""][:n] for n in range(0, len(documents[""]), 9)]
    rows = [(i, "asked", d, 0) for i, d in enumerate([*documents.values(), *cut, None, '{"a": 1}, "end": {}'])]
    txs, rejected = N.decode_documents(spark.createDataFrame(rows, schemas.NODE_BLOCKS))
    reasons = {r.height: r.reason for r in rejected.collect()}
    assert [reasons.get(i, "") for i in range(len(documents))] == list(documents)
    assert all(reasons[i] == "invalid_json" for i in range(len(documents), len(rows)))
    a, b = txs.orderBy("tx_index").collect()
    assert (a.height, a.block_hash, a.block_time.timestamp(), a.tx_index, a.txid) == (0, "h", 86400, 0, "a")
    assert [tuple(v) for v in a.vin] == [(None, "p", 1), ("", None, None)]
    assert [(o.n, o.value, o.scriptPubKey) for o in a.vout] == [(0, Decimal("0.10000001"), None)]
    assert (b.txid, b.vin, b.vout) == ("b", [], [])


def test_empty_range(spark):
    assert N.scan_blocks(spark, 5, 4, lambda: None).count() == 0

