"""Stored ledger tables as append-only Parquet with a commit log.

Plain Parquet has no transactions, so every job writes its rows into a new
``batch=<id>`` partition of each table it touches and, only after all of them
are written, appends one row to the ``_commits`` table. Readers see rows of
committed batches only, so a job that fails part-way leaves the stored tables
as they were; its partitions stay invisible and are never deleted. A retried
job writes under a new batch id.

Two read rules sit on top:

* Keyed tables that are replaced by key (price history, daily metrics,
  progress marks) are read "last batch wins" per key. A row written with
  ``removed`` set takes its key out of the table until a later batch writes it again.
* A commit may supersede stored ledger rows from a height upward
  (``supersedes_from``): rows of earlier batches at that height or above are
  hidden. A late block below the stored tip is applied this way, by
  rebuilding the ledger above it.

The commit log has one row per job run, so it is broadcast into reads.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinledger import schemas
from coinledger.plans.workspace import COMPRESSION

COMMITS = T.StructType(
    [
        T.StructField("batch", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("supersedes_from", T.IntegerType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Header rows of fetches a stream has landed so far.
LANDED_HEADERS = "landed_headers"

# Heights with a landed fetch that is not complete yet.
OPEN_HEIGHTS = "open_heights"

# Table name -> (schema, height column for superseding or None, key for last-wins or None)
TABLES = {
    LANDED_HEADERS: (schemas.BLOCK_HEADERS, None, None),
    OPEN_HEIGHTS: (T.StructType([T.StructField("height", T.IntegerType())]), None, ("height",)),
    "blocks": (schemas.BLOCKS, "height", None),
    "transactions": (schemas.TRANSACTIONS, "block_height", None),
    "tx_outputs": (schemas.TX_OUTPUTS, "block_height", None),
    "tx_inputs": (schemas.TX_INPUTS, "block_height", None),
    # blocks kept out because their day has no price, until it gets one
    "unpriced_blocks": (schemas.BLOCKS, "height", None),
    "ledger_quarantine": (schemas.LEDGER_QUARANTINE, "height", None),
    "node_transactions": (schemas.NODE_TRANSACTIONS, None, None),
    "document_quarantine": (schemas.DOCUMENT_QUARANTINE, None, None),
    "chain_changes": (schemas.CHAIN_CHANGES, None, None),
    "daily_flows": (
        T.StructType([T.StructField("block_height", T.IntegerType())] + schemas.DAILY_FLOWS.fields),
        "block_height",
        None,
    ),
    "price_history": (
        T.StructType(
            schemas.PRICE_HISTORY.fields
            + [T.StructField("loaded_at", T.TimestampType()), T.StructField("load_id", T.LongType())]
        ),
        None,
        ("day",),
    ),
    "price_quarantine": (schemas.PRICE_QUARANTINE, None, ("load_id",)),
    "daily_metrics": (schemas.DAILY_METRICS, None, ("day",)),
    "large_transfers": (schemas.LARGE_TRANSFERS, None, ("txid",)),
    "parser_state": (
        T.StructType(
            schemas.PARSER_STATE.fields[:3]
            + [T.StructField("aggregated_height", T.IntegerType())]
            + schemas.PARSER_STATE.fields[3:]
        ),
        None,
        ("parser_name",),
    ),
}


# Keyed tables whose winner per key is chosen by data columns before batch order.
LATEST_BY = {"price_history": ("loaded_at", "load_id")}


REMOVED = T.StructField("removed", T.BooleanType())


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so joins and unions with it drop out of a plan."""
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _not_removed() -> Column:
    return ~F.coalesce(F.col(REMOVED.name), F.lit(False))


class LedgerStore:
    """Ledger tables under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # ------------------------------------------------------------ commit log

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def commits(self) -> DataFrame:
        if not self._exists("_commits"):
            return self.spark.createDataFrame([], COMMITS)
        return self.spark.read.schema(COMMITS).parquet(self._path("_commits"))

    def last_seq(self) -> int:
        row = self.commits().agg(F.max("seq").alias("s")).first()
        return -1 if row is None or row["s"] is None else int(row["s"])

    def changed_from(self, since: int) -> int | None:
        """The lowest height whose ledger rows were added or replaced by commits after ``since``."""
        later = self.commits().where(F.col("seq") > F.lit(since))
        replaced = later.agg(F.min("supersedes_from").alias("h")).first()["h"]
        if not self._exists("blocks"):
            return replaced
        written = self.spark.read.schema("height int, batch string").option("basePath", self._path("blocks")).parquet(self._path("blocks"))
        added = written.join(F.broadcast(later.select("batch")), "batch", "left_semi").agg(F.min("height").alias("h")).first()["h"]
        return min((h for h in (replaced, added) if h is not None), default=None)

    # ----------------------------------------------------------------- reads

    def read(self, name: str) -> DataFrame:
        """Committed, visible rows of a table (empty with its schema when never written)."""
        schema, height_col, key = TABLES[name]
        if not self._exists(name):
            return _no_rows(self.spark, schema)
        marked = [REMOVED] if key is not None else []
        with_batch = T.StructType(schema.fields + marked + [T.StructField("batch", T.StringType())])
        rows = (
            self.spark.read.schema(with_batch)
            .option("basePath", self._path(name))
            .parquet(self._path(name))
        )
        later = Window.orderBy("seq").rangeBetween(1, Window.unboundedFollowing)
        hidden_from = F.min("supersedes_from").over(later)  # the lowest height that a later batch replaced
        rows = rows.join(F.broadcast(self.commits().select("batch", "seq", hidden_from.alias("hidden_from"))), "batch")
        if height_col is not None:
            rows = rows.where(F.col("hidden_from").isNull() | (F.col(height_col) < F.col("hidden_from")))
        if key is not None:
            order = [F.col(c).desc() for c in LATEST_BY.get(name, ())] + [F.col("seq").desc()]
            latest = Window.partitionBy(*key).orderBy(*order)
            rows = rows.withColumn("_r", F.row_number().over(latest)).where((F.col("_r") == 1) & _not_removed())
        return rows.select(*[f.name for f in schema.fields])

    # ---------------------------------------------------------------- writes

    def new_batch(self) -> str:
        """The id of a batch to come, for rows that are staged before it is written."""
        return f"{self.last_seq() + 1:012d}-{uuid.uuid4().hex[:8]}"

    def stage(self, rows: DataFrame, tables: dict[str, Column], batch: str) -> DataFrame:
        """Put the rows of several tables in place for a batch that is not committed yet, and read them all back.

        ``tables`` says which rows belong to which table; all are computed in one pass and written only once.
        A row of no table is kept beside the last one and never becomes part of it.
        """
        *_, last = tables
        aside, staged = f"{batch}-aside", os.path.join("_staged", batch)
        places = {name: (name, batch) for name in tables} | {aside: (last, aside)}
        target = F.coalesce(*[F.when(belongs, F.lit(name)) for name, belongs in tables.items()], F.lit(aside))
        rows.withColumn("_place", target).write.option("compression", COMPRESSION).partitionBy("_place").parquet(self._path(staged))
        paths = []
        for place, (name, part) in places.items():
            source, path = os.path.join(staged, f"_place={place}"), os.path.join(name, f"batch={part}")
            if self._exists(source):
                self._move(source, path)
                paths.append(self._path(path))
        return self.spark.read.schema(rows.schema).parquet(*paths) if paths else _no_rows(self.spark, rows.schema)

    def _move(self, source: str, target: str) -> None:
        """Give a folder of this store its place."""
        jvm = self.spark.sparkContext._jvm
        old, new = (jvm.org.apache.hadoop.fs.Path(self._path(p)) for p in (source, target))
        fs = old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(new.getParent())
        if not fs.rename(old, new):
            raise OSError(f"cannot move {old} to {new}")

    def write_batch(self, frames: dict[str, DataFrame], kind: str, supersedes_from: int | None = None,
                    batch: str | None = None) -> str:
        """Write ``frames`` as one batch and commit it; returns the batch id.

        Nothing becomes visible until the commit row is written, after every
        table's partition is complete. ``batch`` names one whose first tables were staged.
        """
        seq = self.last_seq() + 1
        batch = batch or self.new_batch()
        for name, df in frames.items():
            schema, _, key = TABLES[name]
            fields = schema.fields + [REMOVED] if key is not None and REMOVED.name in df.columns else schema.fields
            out = df.select(*[F.col(f.name).cast(f.dataType) for f in fields])
            out.write.mode("errorifexists").option("compression", COMPRESSION).parquet(os.path.join(self._path(name), f"batch={batch}"))
        commit = self.spark.createDataFrame(
            [(batch, seq, kind, supersedes_from)],
            "batch string, seq long, kind string, supersedes_from int",
        ).select("batch", "seq", "kind", "supersedes_from", F.current_timestamp().alias("committed_at"))
        commit.coalesce(1).write.mode("append").parquet(self._path("_commits"))
        return batch

    def batch_rows(self, name: str, batch: str | None) -> DataFrame:
        """The rows that one committed batch wrote to a table; none without a batch or for a table it left alone."""
        schema, _, key = TABLES[name]
        path = os.path.join(name, f"batch={batch}")
        if batch is None or not self._exists(path):
            return self.spark.createDataFrame([], schema)
        if key is None:
            return self.spark.read.schema(schema).parquet(self._path(path))
        rows = self.spark.read.schema(T.StructType(schema.fields + [REMOVED])).parquet(self._path(path))
        return rows.where(_not_removed()).drop(REMOVED.name)

    # ------------------------------------------------------------- helpers

    def marks(self) -> DataFrame:
        return self.read("parser_state")

    def import_marks(self, run_marks: DataFrame) -> str:
        """Store externally kept progress marks; metrics are taken to cover each run's height."""
        rows = run_marks.select(
            "parser_name",
            "last_processed_height",
            "last_aggregated_day",
            F.col("last_processed_height").alias("aggregated_height"),
            F.coalesce(F.col("updated_at"), F.current_timestamp()).alias("updated_at"),
        )
        return self.write_batch({"parser_state": rows}, kind="marks")

    def ledger_tables(self) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in ("blocks", "transactions", "tx_outputs", "tx_inputs")}
