"""Named queries over a folder of Parquet tables: ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations``, ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.llm import chat as CH
from coinledger.llm import decontaminate as DC
from coinledger.llm import exact_dedup as ED
from coinledger.llm import main_text as MT
from coinledger.llm import mixing as MX
from coinledger.llm import personal_data as PD
from coinledger.llm import phrases as PH
from coinledger.llm import quality as QU
from coinledger.llm import simhash as SH
from coinledger.llm import token_files as TF
from coinledger.llm import toxicity as TX
from coinledger.llm import warc as WA
from coinledger.llm import whitening as WH
from coinledger.plans.workspace import new_run_dir, shared_dir

GOOD_SCORE = 0.7
TOXIC_SCORE = 0.5
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOKENIZER = "byte_bpe_50k.json"
TOP_PHRASES = 2000
COMPONENTS = 16
# embeddings are whitened on a grid of 64 steps a unit, shifted to positive whole numbers
GRID, SHIFT = 64, 1_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, in a session that has a place for checkpoints."""
    shared_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def learned_quality(spark: SparkSession, docs: DataFrame, folder: str):
    """A quality model from the labels outside the held-out quarter."""
    return QU.fit_quality(docs, table(spark, folder, "labels").where(_fold(4) != 2))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good text; a quarter of the documents is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = QU.score_quality(docs, learned_quality(spark, docs, folder))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic; a fifth of the documents is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = TX.fit_toxicity(docs, table(spark, folder, "labels").where(_fold(5) != 0))
    return TX.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands verbatim in the benchmark, and in which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = DC.find_contamination(docs, table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a training mix takes of each document, in the order in which it first meets them."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    plan = MX.plan_mix(docs, MX.repeating_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("first_position")).orderBy(
        "first_position", "doc_id"
    )


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    path = new_run_dir(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    TF.write_token_files(table(spark, folder, "documents"), path, tokenizer)
    return TF.read_token_files(spark, path)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    groups = SH.near_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def chat_format(conversations: DataFrame) -> DataFrame:
    """Format conversations (rows by turn) for training, and describe what reading the result gives back."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(turn))
    messages = F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    records = conversations.groupBy("conv_id").agg(messages.alias("messages"))
    output = CH.format_chat(CH.canonical_turns(records)).select("conv_id", "segments", "formatted")
    turns = CH.read_turns(F.col("formatted"))
    said = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: CH.unescape(s.text)), "")
    return (
        output.withColumns({"turns": turns, "said": said})
        .withColumn("whole", F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2("whole", 256).alias("turns_sha256"),
            F.length("said").cast("long").alias("loss_chars"),
            F.sha2("said", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the equal document that stays."""
    return ED.exact_duplicates(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, or words that disclose it."""
    found = PD.personal_data(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s.kind != "term")
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in PD.KINDS[:-1]]
    return found.select("doc_id", *counts, F.sha2(PD.span_list(base), 256).alias("base_sha256"), PD.span_list(F.col("spans")).alias("spans"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    found = MT.extract_main_text(pages, MT.fit_main_text(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the first principal components, scaled to unit variance: a row for each component."""
    table_ = table(spark, folder, "embeddings").select("vec_id", "embedding")
    rows = WH.usable_vectors(table_, "embedding").select(
        "vec_id", F.transform("embedding", lambda c: F.floor(F.lit(GRID) * c.cast("double")).cast("long") + SHIFT).alias("vector")
    )
    distinct = WH.distinct_vectors(rows, "vector")
    model = WH.fit_whitening(distinct)
    n, sums = F.lit(model.count).cast("long"), F.array(*map(F.lit, model.sums)).cast("array<long>")
    from_mean = F.transform(F.arrays_zip(F.col("vector").alias("x"), sums.alias("s")), lambda e: n * e.x - e.s)
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))  # null beyond the range of a long
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances[:COMPONENTS]]).cast("array<double>")
    return rows.select(
        "vec_id", deviation.alias("deviation"), F.posexplode(WH.whitened(F.col("vector"), model, COMPONENTS)).alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(WH.identity_error(distinct, model, COMPONENTS)).alias("identity_error"),
    )


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return PH.mine_phrases(table(spark, folder, "documents"), TOP_PHRASES)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and describe each record as read back from them."""
    path = new_run_dir(spark, "web-archive")
    WA.write_warc(table(spark, folder, "pages"), path)
    page_id = {c: F.substring_index(c, ":", -1).try_cast("long") for c in ("record_id", "refers_to")}
    return WA.read_warc(spark, path, keep_payload=False).select(
        page_id["record_id"].alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        page_id["refers_to"].alias("refers_to"),
        "problem",
    )
