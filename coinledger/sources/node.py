"""Fetch decoded blocks from a node's JSON-RPC service, spread over Spark tasks.

A scan covers an inclusive height range. Spark splits the range into
partitions and each task opens its own transport, so the number of partitions
bounds how many requests hit the node at once. Per height a task asks for the
block hash, then for the decoded block, and hands each block on before it
asks for the next. Transport failures, malformed bodies and errors that the
node reports are all retried with growing waits.

The block document is kept as the exact response text, so amounts reach Spark
as decimal text and :func:`decode_blocks` parses them into
``DECIMAL(24,8)`` without passing through binary floats.

A scan talks to the network, so its rows differ between two runs: write or
``checkpoint()`` it once before using it more than once.
"""

from __future__ import annotations

import base64
import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinledger import schemas

# A transport sends one JSON-RPC request object and returns the response body.
Transport = Callable[[dict], "str | bytes"]

SCANNED_BLOCKS = T.StructType(
    [
        T.StructField("height", T.IntegerType(), False),
        T.StructField("block_hash", T.StringType(), False),
        T.StructField("document", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

# The body of a getblock response: the decoded block under "result".
_BLOCK_RESPONSE = T.StructType([T.StructField("result", schemas.BLOCK_DOCUMENT)])


class NodeError(RuntimeError):
    """The node gave no usable answer in any attempt."""


def http_transport(url: str, user: str, password: str, timeout: float = 30.0) -> Transport:
    """A transport that POSTs the request to ``url`` with HTTP basic authentication."""
    token = base64.b64encode(f"{user}:{password}".encode()).decode()
    headers = {"Content-Type": "application/json", "Authorization": f"Basic {token}"}

    def send(payload: dict) -> bytes:
        request = urllib.request.Request(url, data=json.dumps(payload).encode(), headers=headers, method="POST")
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.read()

    return send


def ask(
    transport: Transport,
    method: str,
    params: list,
    kind: type,
    retries: int = 3,
    backoff_sec: float = 1.0,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[Any, str]:
    """Ask the node until the result is a ``kind``: the result, and the response body it came in.

    The wait doubles after each failed attempt. When all have failed, the
    error lists what went wrong in each.
    """
    problems = []
    for attempt in range(1 + retries):
        if attempt:
            sleep(backoff_sec * 2 ** (attempt - 1))
        try:
            body = transport({"jsonrpc": "1.0", "id": attempt, "method": method, "params": params})
            text = body if isinstance(body, str) else body.decode()
            answer = json.loads(text)
        except (OSError, ValueError) as problem:
            problems.append(f"{type(problem).__name__}: {problem}")
            continue
        fields = answer if isinstance(answer, dict) else {}
        if not fields.get("error") and isinstance(fields.get("result"), kind):
            return fields["result"], text
        problems.append(f"answered {fields.get('error') or text[:80]!r}")
    raise NodeError(f"{method}{tuple(params)}: " + "; ".join(problems))


def scan_heights(
    wanted: DataFrame,
    connect: Callable[[pd.DataFrame], Transport],
    max_retries: int = 3,
    backoff_sec: float = 1.0,
) -> DataFrame:
    """One row per row of ``wanted``, which has a ``height``: hash, response text and when it landed.

    ``connect`` is called on the executor with a batch of the rows and gives
    the transport for them, so further columns can tell it which node to ask.
    Each partition of ``wanted`` asks for one block at a time.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            transport = connect(batch)
            for height in batch["height"].tolist():
                block_hash, _ = ask(transport, "getblockhash", [height], str, max_retries, backoff_sec)
                _, document = ask(transport, "getblock", [block_hash, 2], dict, max_retries, backoff_sec)
                row = (height, block_hash, document, pd.Timestamp.now(tz="UTC"))
                yield pd.DataFrame([row], columns=[f.name for f in SCANNED_BLOCKS.fields])

    return wanted.mapInPandas(fetch, SCANNED_BLOCKS)


def scan_blocks(
    spark: SparkSession,
    start: int,
    end: int,
    transport_factory: Callable[[], Transport],
    partitions: int | None = None,
    max_retries: int = 3,
    backoff_sec: float = 1.0,
) -> DataFrame:
    """``scan_heights`` of the range ``[start, end]``, all from one node.

    ``transport_factory`` is called on the executors, so a transport may hold
    a connection. ``partitions`` bounds the concurrent load on the node
    (default: the session's default parallelism).
    """
    n = max(1, min(partitions or spark.sparkContext.defaultParallelism, end - start + 1))
    heights = spark.range(start, max(start, end + 1), numPartitions=n).withColumnRenamed("id", "height")
    return scan_heights(heights, lambda batch: transport_factory(), max_retries, backoff_sec)


def _checked(rows: DataFrame, body: Column) -> DataFrame:
    """Add ``doc``, the block document of a response body, and ``reason``, what makes it unusable or NULL.

    A usable document is valid JSON to its end and has a hash, a time and a
    list of transactions, each with its id, inputs and outputs. One broken
    transaction spoils the whole document. Amounts are parsed as decimals.
    """
    parsed = rows.withColumn("doc", F.from_json(body, _BLOCK_RESPONSE).getField("result"))

    def lacks(field: str) -> Column:
        return F.exists("doc.tx", lambda tx: tx.isNull() | tx.getField(field).isNull())

    return parsed.withColumn(
        "reason",
        F.when(F.json_object_keys(body).isNull(), F.lit("invalid_json"))
        .when(F.col("doc").isNull(), F.lit("not_an_object"))
        .when(F.col("doc.hash").isNull(), F.lit("missing_hash"))
        .when(F.col("doc.time").isNull(), F.lit("missing_time"))
        .when(F.col("doc.tx").isNull(), F.lit("missing_tx"))
        .when(lacks("txid"), F.lit("missing_txid"))
        .when(lacks("vin"), F.lit("missing_vin"))
        .when(lacks("vout"), F.lit("missing_vout")),
    )


def _feed_rows(good: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Header and transaction rows of usable documents, as a landed feed has them."""
    headers = good.select(
        "fetch_id",
        F.col("height").cast("int").alias("height"),
        F.col("doc.hash").alias("block_hash"),
        F.col("doc.time").alias("block_time"),
        F.size("doc.tx").cast("int").alias("n_tx"),
        "received_at",
    )
    txs = good.select("fetch_id", "height", F.posexplode("doc.tx").alias("tx_index", "tx")).select(
        "fetch_id", F.col("height").cast("int").alias("height"), F.col("tx_index").cast("int").alias("tx_index"), "tx.txid", "tx.vin", "tx.vout"
    )
    return headers, txs


def decode_blocks(scanned: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse scanned responses into feed rows: ``(block_headers, block_txs, rejected)``.

    A document that is unusable, or whose hash differs from the one asked for,
    is rejected with a reason; the others become one header row and one row
    per transaction, with the same columns as a landed feed, so the ledger
    build reads them directly. The fetch id is a hash of height, block hash
    and landing time.
    """
    other = F.when(F.col("doc.hash") != F.col("block_hash"), F.lit("hash_mismatch"))
    checked = _checked(scanned, F.col("document")).withColumns(
        {"reason": F.coalesce("reason", other), "fetch_id": F.xxhash64("height", "block_hash", "received_at")}
    )
    headers, txs = _feed_rows(checked.where(F.col("reason").isNull()))
    rejected = checked.where(F.col("reason").isNotNull()).select("height", "block_hash", "received_at", "reason")
    return headers, txs, rejected


def _checked_documents(blocks: DataFrame) -> DataFrame:
    """``blocks`` (``height, block_hash, document``) with each document parsed and checked.

    The document is parsed as a member of an object that goes on after it, so
    text behind its end counts as an error too.
    """
    body = F.concat(F.lit('{"result":'), "document", F.lit(',"end":0}'))
    whole = F.coalesce(F.json_object_keys(body) == F.array(F.lit("result"), F.lit("end")), F.lit(False))
    checked = _checked(blocks.select("height", "block_hash", "document"), body)
    return checked.withColumn("reason", F.when(~whole, F.lit("invalid_json")).otherwise(F.col("reason")))


def decode_documents(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode block documents: their transactions in order, and the unusable documents with a reason.

    The height is that of ``blocks``, whatever the document says; hash and
    time are the document's.
    """
    checked = _checked_documents(blocks)
    good = checked.where(F.col("reason").isNull())
    txs = good.select("height", F.col("doc.hash").alias("block_hash"), F.timestamp_seconds("doc.time").alias("block_time"), F.posexplode("doc.tx").alias("tx_index", "tx"))
    return (
        txs.select("height", "block_hash", "block_time", "tx_index", "tx.txid", "tx.vin", "tx.vout"),
        checked.where(F.col("reason").isNotNull()).select("height", "block_hash", "reason"),
    )


def held_blocks(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable documents among ``blocks`` as feed rows ``(block_headers, block_txs)``.

    Fetch ids are negative, so they never meet those of a landed feed.
    """
    good = _checked_documents(blocks).where(F.col("reason").isNull())
    return _feed_rows(good.withColumns({"fetch_id": -1 - F.col("height").cast("long"), "received_at": F.current_timestamp()}))
