"""Joins in which one key may hold a large share of all rows.

A shuffle join sends all rows of a key to one task. Here the caller brings a
table with one row for each key and the number of rows that have it. The few
keys with very many rows are broadcast, so their rows stay where they are;
only the others are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_HOT_ROWS = 20_000
MAX_HOT_KEYS = 10_000


def hot_limit(rows: int) -> int:
    """Rows from which a key counts as hot; at most ``MAX_HOT_KEYS`` keys can reach it."""
    return max(MIN_HOT_ROWS, rows // MAX_HOT_KEYS)


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str, limit: int) -> DataFrame:
    """Inner-join ``rows`` with ``table``, which has one row for each ``key``.

    ``table[count]`` is how many of ``rows`` have the key; keys above
    ``limit`` are broadcast. ``rows`` is read twice.
    """
    hot = table.where(F.col(count) > limit)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(table.where(F.col(count) <= limit), key)
    return rows.join(F.broadcast(hot), key).unionByName(rest)
