"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept, as Parquet in the
session's shared folder, so a stage can be run again without those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.llm import queries as Q
from coinledger.llm.decontaminate import without_contamination
from coinledger.llm.mixing import mixed, repeating_weights
from coinledger.llm.quality import score_quality
from coinledger.llm.simhash import without_near_duplicates
from coinledger.llm.token_files import place_in_folder, read_token_files, write_token_files
from coinledger.plans.workspace import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = score_quality(docs, Q.learned_quality(spark, docs, sf_dir), "_score")
    return scored.where(scored["_score"] >= Q.GOOD_SCORE).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold much of a benchmark item."""
    return without_contamination(docs, Q.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight and put the documents in training order."""
    return mixed(docs, repeating_weights(docs, Q.SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files in training order and describe what they hold.

    ``docs`` is read from the Parquet files of the mix, whose order is the training order.
    """
    path = new_run_dir(spark, "corpus-tokens")
    placed = docs.select("doc_id", "text", place_in_folder(F.col("_metadata.file_name")).alias("file"), F.col("_metadata.row_index").alias("row"))
    write_token_files(placed, path, os.path.join(os.environ["TOKENIZER_DIR"], Q.TOKENIZER), order=("file", "row"))
    return read_token_files(spark, path)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = Q.table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = new_run_dir(spark, f"corpus-stage-{i + 1}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
