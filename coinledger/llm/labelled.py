"""Shared steps of the text classifiers: a bounded labelled sample, one fitting task, whole-table scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinledger.llm.memory import released
from coinledger.llm.text_hash import blocks


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without a label are left out. The chosen ids number ``max_rows`` at
    most, which bounds what the join broadcasts.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def fit_in_one_task(
    sample: DataFrame, epochs: int, fit: Callable[[Iterator[tuple[object, int]]], bytes], features: Callable
) -> bytes:
    """Stream ``epochs`` shuffled passes over a bounded sample through one task and return its model.

    The task holds one Arrow batch at a time. ``features(block)`` gives one
    item for each document of a block; ``fit`` consumes ``(item, label)``
    pairs in order and returns the model as bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs():
            for batch in batches:
                answers = batch.column("label").to_pylist()
                for block in blocks(batch.column("text")):
                    yield from zip(features(block), answers[block.first :], strict=False)

        yield pa.record_batch([pa.array([fit(pairs())], pa.binary())], ["model"])

    passes = sample.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    ordered = passes.repartition(1).sortWithinPartitions("epoch", F.xxhash64("doc_id", "epoch"), "doc_id")
    model = ordered.select("text", "label").mapInArrow(run, "model binary").first()
    return bytes(model["model"]) if model else fit(iter(()))  # an empty sample gives no task


def with_score(docs: DataFrame, name: str, score: Callable[[object], np.ndarray]) -> DataFrame:
    """Append the column ``name``: ``score(block)`` gives one number for each document's whole text.

    The other columns pass through the Python workers as they are. A column
    already called ``name`` is replaced.
    """
    kept = docs.drop(name)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            parts = [score(block) for block in blocks(batch.column("text"))]
            scores = pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    return kept.mapInArrow(run, schema)
