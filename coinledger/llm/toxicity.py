"""Toxicity: logistic regression over hashed words, word pairs and skip pairs, learned by FTRL-proximal.

Features are binary: a document has a word, a pair of neighbouring words, or
a pair with one word between them, or it has not. FTRL-proximal gives every
feature its own learning rate, and its L1 term keeps the weight of a feature
at exactly zero until the evidence for it is strong, so the model is a short
list of buckets and weights.

Null and empty texts have no features and get the score of the bias alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from coinledger.llm import text_hash as H
from coinledger.llm.labelled import fit_in_one_task, labelled_sample, with_score

BUCKET_BITS = 20
SAMPLE_ROWS = 8000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 0.0


class ToxicityModel(NamedTuple):
    """Bias, then the buckets with a weight other than zero in ascending order, and these weights."""

    bias: float
    buckets: np.ndarray
    weights: np.ndarray


def _features(block: H.Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature occurrence in the block, and the document it is in."""
    codes = H.lower_ascii(block.codes)
    starts, ends = H.spans(H.word_characters(codes))
    words = H.span_hashes(codes, starts, ends)
    owner = np.searchsorted(block.bounds, starts, "right") - 1
    hashes, owners = [words], [owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        pairs = H.mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])
        hashes.append(pairs[same])
        owners.append(owner[gap:][same])
    buckets = (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return buckets, np.concatenate(owners)


def _by_document(block: H.Block):
    """For each document its distinct buckets."""
    buckets, owner = _features(block)
    order = np.argsort(owner, kind="stable")
    at = np.searchsorted(owner[order], np.arange(block.size + 1))
    for i in range(block.size):
        yield np.unique(buckets[order[at[i] : at[i + 1]]])


def _train(pairs) -> bytes:
    """One pass of FTRL-proximal over the pairs; bucket 0 of the state is the bias, free of the L1 term."""
    z, n = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == 0, 0.0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for buckets, label in pairs:
        at = np.concatenate([[0], buckets + 1])
        w = weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - bool(label)
        grown = n[at] + error * error
        z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
        n[at] = grown
    w = weights(np.arange(len(z)))
    kept = np.flatnonzero(w[1:])
    return np.concatenate([w[:1], kept.astype(np.float64), w[kept + 1]]).tobytes()


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``) on at most ``max_rows`` labelled documents."""
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    return _model(fit_in_one_task(sample, EPOCHS, _train, _by_document))


def _model(stored: bytes) -> ToxicityModel:
    values = np.frombuffer(stored, np.float64)
    k = len(values) // 2
    return ToxicityModel(float(values[0]), values[1 : k + 1].astype(np.int64), values[k + 1 :])


def _scores(block: H.Block, model: ToxicityModel) -> np.ndarray:
    total = np.full(block.size, model.bias)
    if len(model.buckets):
        weighed = np.zeros(1 << BUCKET_BITS, bool)
        weighed[model.buckets] = True
        buckets, owner = _features(block)
        hit = weighed[buckets]
        once = np.unique(owner[hit] << BUCKET_BITS | buckets[hit])
        found = np.searchsorted(model.buckets, once & ((1 << BUCKET_BITS) - 1))
        np.add.at(total, once >> BUCKET_BITS, model.weights[found])
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_score(docs, name, lambda block: _scores(block, shared.value))
