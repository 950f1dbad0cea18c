"""Small hand-built feeds for tests. All blocks, transactions and prices are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from coinledger import schemas

DAY0 = dt.date(2020, 1, 1)
EPOCH_DAY0 = 1577836800  # 2020-01-01T00:00:00Z


def t(day_offset: int, seconds: int = 3600) -> int:
    """Epoch seconds on day ``DAY0 + day_offset``."""
    return EPOCH_DAY0 + day_offset * 86400 + seconds


def cb(data: str = "abcd"):
    return {"coinbase": data, "txid": None, "vout": None}


def inp(txid: str, vout: int):
    return {"coinbase": None, "txid": txid, "vout": vout}


def out(n: int, value, address=None, type_=None, addresses=None, script=True):
    spk = {"type": type_, "address": address, "addresses": addresses} if script else None
    return {"n": n, "value": None if value is None else Decimal(str(value)), "scriptPubKey": spk}


def tx(txid: str, vin: list, vout: list):
    return {"txid": txid, "vin": vin, "vout": vout}


class FeedBuilder:
    """Collects fetches (header + transaction rows) and price loads."""

    def __init__(self):
        self.headers = []
        self.txs = []
        self.loads = []
        self._fetch = 0
        self._load = 0

    def block(self, height: int, txs: list, time: int, block_hash: str | None = None,
              received: dt.datetime | None = None, n_tx: int | None = None, drop_tx: tuple = ()):
        self._fetch += 1
        fid = self._fetch
        received = received or dt.datetime(2024, 1, 1) + dt.timedelta(minutes=fid)
        self.headers.append((fid, height, block_hash or f"h{height}", time,
                             len(txs) if n_tx is None else n_tx, received))
        for i, t_ in enumerate(txs):
            if i in drop_tx:
                continue
            self.txs.append((fid, height, i, t_["txid"], t_["vin"], t_["vout"]))
        return fid

    def price(self, day: dt.date, price, loaded_at: dt.datetime | None = None, source: str = "test"):
        self._load += 1
        loaded_at = loaded_at or dt.datetime(2024, 1, 1) + dt.timedelta(minutes=self._load)
        self.loads.append((self._load, day, None if price is None else Decimal(str(price)), source, loaded_at))

    def frames(self, spark):
        headers = spark.createDataFrame(self.headers, schemas.BLOCK_HEADERS)
        txs = spark.createDataFrame(self.txs, schemas.BLOCK_TXS)
        loads = spark.createDataFrame(self.loads, schemas.PRICE_LOADS)
        return headers, txs, loads


def two_block_chain() -> FeedBuilder:
    """A coinbase of 50 coins, then a block spending it into 49.5 coins and a nulldata output."""
    f = FeedBuilder()
    f.price(DAY0, 10000)
    f.price(DAY0 + dt.timedelta(days=1), 20000)
    f.block(0, [tx("coinbase", [cb()], [out(0, 50.0, address="miner")])], EPOCH_DAY0)
    f.block(1, [tx("spend", [inp("coinbase", 0)],
                   [out(0, 49.5, address="user"), out(1, 0.0, type_="nulldata")])], EPOCH_DAY0 + 86400)
    return f
