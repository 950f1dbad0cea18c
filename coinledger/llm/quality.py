"""Quality classifier: supervised subword embeddings.

Each word and each run of three or four characters is hashed to a learned
vector. A document is the mean of its vectors, and a softmax layer on the
mean gives the probability that the text is good. A word that repeats the one
before it also counts as the special word "repeated", so that runs of copied
words are visible whatever the word is. The model is trained with stochastic
gradient descent in numpy. As the output layer is linear in the mean, scoring
needs one number for each hash bucket, not its whole vector.

Null and empty texts have no features and get the score of the bias alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from coinledger.llm import text_hash as H
from coinledger.llm.labelled import fit_in_one_task, labelled_sample, with_score

BUCKET_BITS = 17
DIMENSIONS = 8
GRAM_SIZES = (3, 4)
SAMPLE_ROWS = 4000
EPOCHS = 2
LEARNING_RATE = 20.0


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _features(block: H.Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(buckets, bounds)``: the hash buckets of one kind of feature, and where each document's begin."""
    codes, bounds, kinds = block.codes, block.bounds, []
    gram = np.zeros(len(codes), np.uint64)
    for k in range(max(GRAM_SIZES)):
        gram[: len(codes) - k] += (codes[k:].astype(np.uint64) + np.uint64(1)) * np.uint64(pow(0x100000001B3, k + 1, 1 << 64))
        if k + 1 in GRAM_SIZES:
            # the grams that start in a document's last k characters would reach the next document
            inside = np.ones(len(codes), bool)
            for back in range(1, k + 2):
                inside[np.maximum(bounds[1:] - back, bounds[:-1])] = False
            before = np.concatenate([[0], np.cumsum(inside)])
            kinds.append((_buckets(gram[inside] * np.uint64(0x9E3779B97F4A7C15 + 2 * k)), before[bounds]))
    starts, ends = H.spans((codes != 32) & ((codes < 9) | (codes > 13)))
    words = H.span_hashes(codes, starts, ends)
    first = np.searchsorted(starts, bounds)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[first[first < len(words)]] = False
    words[again] = 0  # the bucket of the word "repeated"
    kinds.append((_buckets(words), first))
    return kinds


def _by_document(block: H.Block):
    """For each document its distinct buckets with their shares of all its features."""
    kinds = _features(block)
    for i in range(block.size):
        own = np.concatenate([b[at[i] : at[i + 1]] for b, at in kinds])
        buckets, counts = np.unique(own, return_counts=True)
        yield buckets, (counts / max(len(own), 1)).astype(np.float32)


def _train(pairs, steps: int) -> bytes:
    """Stochastic gradient descent on the log loss; returns the bias and one number for each bucket."""
    random = np.random.default_rng(11)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    for step, ((buckets, shares), label) in enumerate(pairs):
        rate = LEARNING_RATE * max(1 - step / steps, 0.02)
        mean = shares @ vectors[buckets]
        logits = output @ mean + bias
        odds = np.exp(logits - logits.max())
        error = odds / odds.sum()
        error[1 if label else 0] -= 1
        back = error @ output
        output -= 0.05 * rate * np.outer(error, mean)
        bias -= 0.002 * rate * error
        vectors[buckets] -= rate * np.outer(shares, back)
    weights = vectors @ (output[1] - output[0])
    return np.concatenate([[bias[1] - bias[0]], weights]).astype(np.float32).tobytes()


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Learn from ``labels`` (``doc_id, quality``) on at most ``max_rows`` labelled documents.

    Returns the model: the bias, then a weight for each hash bucket. Without
    any labelled row every document scores one half.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows)
    return np.frombuffer(fit_in_one_task(sample, EPOCHS, lambda p: _train(p, max_rows * EPOCHS), _by_document), np.float32)


def score_quality(docs: DataFrame, model: np.ndarray, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good; other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(block: H.Block) -> np.ndarray:
        bias, weights = shared.value[0], shared.value[1:]
        total, count = np.zeros(block.size), np.zeros(block.size)
        for buckets, at in _features(block):
            total += H.sums_by_document(weights[buckets], at)
            count += np.diff(at)
        return 1 / (1 + np.exp(-(bias + total / np.maximum(count, 1))))

    return with_score(docs, name, score)
