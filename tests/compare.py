"""Compare a Spark DataFrame with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

RAW_TABLES = ("block_headers", "block_txs", "price_loads", "address_tags", "run_marks", "recompute_requests")
# Wall-clock columns differ between any two runs.
VOLATILE = {"updated_at"}


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):  # sums of doubles depend on the order of their rows
        return float(f"{v:.9g}")
    if isinstance(v, list):
        return tuple(v)
    return v


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between the DataFrame rows and the SQL rows (empty when equal as multisets)."""
    rel = con.execute(sql)
    sql_cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    cols = [c for c in df.columns if c in sql_cols and c not in VOLATILE]
    problems = []
    missing = [c for c in sql_cols if c not in df.columns and c not in VOLATILE]
    if missing:
        problems.append(f"columns missing in result: {missing}")
    idx = [sql_cols.index(c) for c in cols]
    want = Counter(tuple(_norm(r[i]) for i in idx) for r in expected)
    got = Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())
    if want != got:
        extra = got - want
        lack = want - got
        problems.append(
            f"{sum(lack.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
            f"e.g. missing {list(lack)[:2]} unexpected {list(extra)[:2]}"
        )
    return problems
