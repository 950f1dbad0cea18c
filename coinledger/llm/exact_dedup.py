"""Exact deduplication with a sharded cuckoo-filter index of live texts.

Texts are equal when they are the same after white space is taken out; a
SHA-256 digest stands for the text. An index has the live digests in a table,
and for each shard of them a cuckoo filter of short fingerprints. A digest
that its filter does not know is new, and the table is not read for it; a hit
is verified against the table. Unlike a Bloom filter it can forget texts
again. When an insertion finds no free slot, the filter doubles and is
refilled from the stored digests; when there are too many digests for the
shards, all of them are dealt out anew.

Null texts count as empty, and empty texts are equal to each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.operators.hot_keys import hot_limit, join_counted

WHITE_SPACE = " \t\n\x0b\f\r"
SHARD_ROWS = 50_000
SLOTS = 4
MAX_KICKS = 200
STORED = "text_sha256 string, keep_id long, keep_chars long, copies long"
FILTERS = "shard int, slots binary, held long, full boolean"


def buckets_for(digests: int) -> int:
    """Buckets, a power of two, that ``digests`` fill to three quarters at most."""
    return 1 << max(10, (digests // 3).bit_length())


class CuckooFilter:
    """A set of digests (hex strings) as 16-bit fingerprints in buckets of four slots."""

    def __init__(self, buckets: int = 1024, stored: bytes | None = None):
        table = np.zeros(buckets * SLOTS, np.uint16) if stored is None else np.frombuffer(stored, np.uint16)
        self.table = table.tolist()
        self.buckets = len(self.table) // SLOTS

    def _places(self, digest: str) -> tuple[int, int, int]:
        mark = int(digest[:4], 16) or 1
        first = int(digest[4:16], 16) & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & (self.buckets - 1))

    def _slots(self, bucket: int) -> list[int]:
        return self.table[bucket * SLOTS : bucket * SLOTS + SLOTS]

    def __contains__(self, digest: str) -> bool:
        mark, first, second = self._places(digest)
        return mark in self._slots(first) or mark in self._slots(second)

    def _put(self, bucket: int, mark: int) -> bool:
        slots = self._slots(bucket)
        if 0 in slots:
            self.table[bucket * SLOTS + slots.index(0)] = mark
            return True
        return False

    def insert(self, digest: str) -> bool:
        """Add a digest; false when no slot could be freed, after which the filter must be rebuilt."""
        mark, first, second = self._places(digest)
        if self._put(first, mark) or self._put(second, mark):
            return True
        bucket = second
        for kick in range(MAX_KICKS):
            at = bucket * SLOTS + kick % SLOTS
            mark, self.table[at] = self.table[at], mark
            bucket = self._other(bucket, mark)
            if self._put(bucket, mark):
                return True
        return False

    def delete(self, digest: str) -> None:
        """Take out a digest that is known to be in the set."""
        mark, first, second = self._places(digest)
        bucket = first if mark in self._slots(first) else second
        self.table[bucket * SLOTS + self._slots(bucket).index(mark)] = 0

    def grown(self, digests: Iterable[str]) -> CuckooFilter:
        """A filter with twice the buckets, or more, that holds ``digests``."""
        buckets, digests = self.buckets, list(digests)
        while True:
            buckets *= 2
            larger = CuckooFilter(buckets)
            if all(map(larger.insert, digests)):
                return larger

    def size(self) -> int:
        return len(self.table) - self.table.count(0)

    def to_bytes(self) -> bytes:
        return np.array(self.table, np.uint16).tobytes()


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, chars`` of each row's whole text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("text_sha256"), F.length(text).cast("long").alias("chars"))


@dataclass(frozen=True)
class Index:
    """Live digests (``STORED``), and the filter of each of their ``shards`` (``FILTERS``)."""

    stored: DataFrame
    filters: DataFrame
    shards: int

    def with_filters(self, filters: DataFrame) -> Index:
        return Index(self.stored, filters, self.shards)

    def save(self, path: str) -> None:
        """Write the index to a new folder."""
        self.stored.write.parquet(f"{path}/stored")
        self.filters.withColumn("shards", F.lit(self.shards)).write.parquet(f"{path}/filters")


def new_index(spark: SparkSession, expected: int = 0) -> Index:
    """An index that holds nothing, with shards for ``expected`` digests."""
    return Index(spark.createDataFrame([], STORED), spark.createDataFrame([], FILTERS), expected // SHARD_ROWS + 1)


def load_index(spark: SparkSession, path: str) -> Index:
    """An index as it was saved, with its number of shards."""
    filters = spark.read.parquet(f"{path}/filters")
    row = filters.select("shards").first()
    return Index(spark.read.parquet(f"{path}/stored"), filters.drop("shards"), row.shards if row else 1)


def _test(held: CuckooFilter, asked: list[str]) -> tuple[list[bool], bool]:
    return [d in held for d in asked], False


def _add_new(held: CuckooFilter, asked: list[str]) -> tuple[list[bool], bool]:
    """Add what the filter does not know; once it is full, anything may be a hit."""
    hits, full = [], False
    for digest in asked:
        hits.append(full or digest in held)
        full = full or not (hits[-1] or held.insert(digest))
    return hits, full


def _add(held: CuckooFilter, asked: list[str]) -> tuple[list[bool], bool]:
    return [False] * len(asked), not all(map(held.insert, asked))


def _remove(held: CuckooFilter, asked: list[str]) -> tuple[list[bool], bool]:
    for digest in asked:
        held.delete(digest)
    return [True] * len(asked), False


_FILTER = pa.schema([("shard", pa.int32()), ("slots", pa.binary()), ("held", pa.int64()), ("full", pa.bool_())])
_TOLD = pa.schema(
    [("text_sha256", pa.string()), ("keep_id", pa.int64()), ("keep_chars", pa.int64()), ("copies", pa.int64()), ("hit", pa.bool_()), *_FILTER]
)


def _filter_row(shard: int, held: CuckooFilter, full: bool) -> pa.Table:
    return pa.table([[shard], [held.to_bytes()], [held.size()], [full]], schema=_FILTER)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("text_sha256"), F.lit(shards)).cast("int").alias("shard")


def _ask(index: Index, asked: DataFrame, change: Callable) -> tuple[DataFrame, DataFrame]:
    """Apply ``change`` to the filters for the digests in ``asked``.

    Gives the rows of ``asked`` (``STORED``) with ``hit``, and the filters after it. Only filters are read, no stored digests.
    """

    def run(key: tuple, filters: pa.Table, rows: pa.Table) -> pa.Table:
        digests = rows["text_sha256"].to_pylist() if rows.num_rows else []
        if filters.num_rows:
            held, full = CuckooFilter(stored=filters["slots"][0].as_py()), filters["full"][0].as_py()
        else:
            held, full = CuckooFilter(buckets_for(len(digests))), False
        hits, filled = ([True] * len(digests), True) if full else change(held, digests)
        state = _filter_row(key[0].as_py(), held, filled)
        told = [rows.append_column("hit", pa.array(hits, pa.bool_()))] if digests else []
        return pa.concat_tables([_TOLD.empty_table(), *told, state], promote_options="default")

    rows = asked.withColumn("shard", _shard(index.shards))
    told = index.filters.groupBy("shard").cogroup(rows.groupBy("shard")).applyInArrow(run, f"{STORED}, hit boolean, {FILTERS}").checkpoint()
    return told.where("slots is null").drop(*_FILTER.names), told.where("slots is not null").select(*_FILTER.names)


def _refilled(stored: DataFrame, shards: int, only: DataFrame | None = None) -> DataFrame:
    """Filters made anew from the stored digests: of all shards, or of those in ``only``."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        digests = rows["text_sha256"].to_pylist()
        held = CuckooFilter(buckets_for(len(digests)))
        return _filter_row(key[0].as_py(), held if all(map(held.insert, digests)) else held.grown(digests), False)

    rows = stored.select("text_sha256", _shard(shards))
    if only is not None:
        rows = rows.join(only.select("shard"), "shard", "left_semi")
    return rows.groupBy("shard").applyInArrow(run, FILTERS).checkpoint()


def _combined(rows: DataFrame, *part: Column) -> DataFrame:
    """One row for each digest (and part): the longest original, then the smallest id, and how many copies there are."""
    longest = F.max(F.struct("keep_chars", (-F.col("keep_id")).alias("order")))
    groups = rows.groupBy("text_sha256", *part).agg(longest.alias("keep"), F.sum("copies").alias("copies"))
    return groups.select("text_sha256", (-F.col("keep.order")).alias("keep_id"), F.col("keep.keep_chars").alias("keep_chars"), "copies")


def insert_texts(index: Index, texts: DataFrame) -> Index:
    """The index with ``texts`` (from ``digests``) added.

    Copies are combined inside each input partition first, so a text that a
    large part of the rows share reaches its shard once for each partition.
    Digests that a filter does not know are stored as they come. Only hits are looked up and combined with what is stored.
    """
    rows = texts.select("text_sha256", F.col("doc_id").alias("keep_id"), F.col("chars").alias("keep_chars"), F.lit(1).cast("long").alias("copies"))
    told, filters = _ask(index, _combined(rows, F.spark_partition_id().alias("part")), _add_new)
    stored = index.stored.unionByName(told.where("not hit").drop("hit"))
    hits = told.where("hit").drop("hit")
    if not hits.isEmpty():
        asked = hits.select("text_sha256").distinct().checkpoint()
        known = stored.join(asked, "text_sha256", "left_semi").checkpoint()
        mistaken = asked.join(known, "text_sha256", "left_anti")
        if not mistaken.isEmpty():  # a fingerprint of another digest; each needs its own, so that one can be forgotten
            filters = _ask(index.with_filters(filters), _bare(mistaken), _add)[1]
        stored = stored.join(asked, "text_sha256", "left_anti").unionByName(_combined(known.unionByName(hits))).checkpoint()
    size = filters.agg(F.sum("held").alias("held"), F.count_if("full").alias("full")).first()
    if (size.held or 0) > 2 * SHARD_ROWS * index.shards:
        shards = size.held // SHARD_ROWS + 1
        return Index(stored, _refilled(stored, shards), shards)
    if size.full:
        filters = filters.where("not full").unionByName(_refilled(stored, index.shards, filters.where("full")))
    return Index(stored, filters, index.shards)


def _bare(rows: DataFrame) -> DataFrame:
    """Digests alone, in the columns of stored ones."""
    return rows.select("text_sha256", *[F.lit(None).cast("long").alias(c) for c in ("keep_id", "keep_chars", "copies")])


def delete_texts(index: Index, texts: DataFrame) -> Index:
    """The index without ``texts`` (from ``digests``): a later copy of them counts as new."""
    told, _ = _ask(index, _bare(texts.select("text_sha256").distinct()), _test)
    known = index.stored.join(told.where("hit"), "text_sha256", "left_semi").checkpoint()
    return Index(index.stored.join(known, "text_sha256", "left_anti"), _ask(index, known, _remove)[1], index.shards)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the longest original stays, then the smallest id. Rows
    that repeat a ``doc_id`` with equal text all count and share its decision.
    """
    rows = digests(docs).checkpoint()
    n = rows.count()
    live = insert_texts(new_index(docs.sparkSession, n), rows).stored.select("text_sha256", "keep_id", "copies")
    return join_counted(rows, live, "text_sha256", "copies", hot_limit(n)).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
