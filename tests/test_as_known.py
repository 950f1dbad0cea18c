"""Metrics as first published against a ledger built for each day from what was known then."""

import duckdb
import pytest

from coinledger.operators.ledger_sql import DAILY_METRICS_SQL
from coinledger.plans import queries as Q

METRICS = ["spot_price_usd", "circulating_supply_btc", "market_cap_usd", "realized_cap_usd", "mvrv", "nupl", "sopr", "cdd"]


def ledgers_of_days(folder, delay):
    """For each day with a block, its row of the metrics over only what had landed when it was published."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("block_headers", "block_txs", "price_loads"):
        con.execute(f"CREATE TABLE all_{name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    days = con.execute("SELECT DISTINCT DATE '1970-01-01' + CAST(floor(block_time / 86400) AS INTEGER) FROM all_block_headers").fetchall()
    rows = {}
    for (day,) in days:
        end = f"CAST(DATE '{day:%Y-%m-%d}' + {delay + 1} AS TIMESTAMP)"
        con.execute(f"CREATE OR REPLACE TABLE block_headers AS SELECT * FROM all_block_headers WHERE CAST(received_at AS TIMESTAMP) < {end}")
        con.execute("CREATE OR REPLACE TABLE block_txs AS SELECT * FROM all_block_txs WHERE fetch_id IN (SELECT fetch_id FROM block_headers)")
        con.execute(f"CREATE OR REPLACE TABLE price_loads AS SELECT * FROM all_price_loads WHERE CAST(loaded_at AS TIMESTAMP) < {end}")
        found = con.execute(f"SELECT {', '.join(METRICS)} FROM ({DAILY_METRICS_SQL}) WHERE day = DATE '{day:%Y-%m-%d}'").fetchone()
        if found:
            rows[getattr(day, "date", lambda: day)()] = found
    return rows


@pytest.mark.parametrize("folder,delay", [("sf0.001", 1), ("sf0.001", 4), ("odd", 30)])
def test_each_day_has_the_ledger_of_its_time(spark, data_dir, folder, delay):
    found = Q.point_in_time_metrics(spark, f"{data_dir}/{folder}", delay).collect()
    expected = ledgers_of_days(f"{data_dir}/{folder}", delay)
    assert len(found) == len(expected) > 0
    assert {r.day: tuple(r[c] for c in METRICS) for r in found} == expected


def test_a_long_delay_gives_the_final_metrics(spark, data_dir):
    d = f"{data_dir}/odd"
    found = Q.point_in_time_metrics(spark, d, 100_000).select("day", *METRICS).collect()
    assert sorted(found) == sorted(Q.daily_metrics(spark, d).select("day", *METRICS).collect())
