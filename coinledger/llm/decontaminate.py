"""Benchmark decontamination with suffix arrays of the training texts.

The words of a shard of documents are sorted into a suffix array. Every
suffix of every benchmark item is then looked up by binary search, one word
deeper at a time, which gives the places where ``window`` or more of its words
stand verbatim in the shard. Neighbouring places join into the longest
verbatim matches. Words are compared by a 64-bit hash of their characters.

A word is a run of digits, ASCII letters and characters beyond ASCII, with
A-Z lower-cased. An item shorter than the window matches as a whole; an item
without words matches nothing. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinledger.llm import text_hash as H

WINDOW_WORDS = 13
SHARD_CHARS = 1 << 21
BENCHMARK_CHARS = 1 << 25
MATCHES = T.ArrayType(
    T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("words", T.LongType())])
)
_ARROW_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("words", pa.int64())]))


class Suffixes(NamedTuple):
    """Items as word hashes, each followed by a 0, and the windows to look up: start, length, owner."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    ids: list


def _words(block: H.Block) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block with a 0 after each document, and where each document starts."""
    codes = H.lower_ascii(block.codes)
    starts, ends = H.spans(H.word_characters(codes))
    first = np.searchsorted(starts, block.bounds)
    owner = np.repeat(np.arange(block.size), np.diff(first))
    words = np.zeros(len(starts) + block.size, np.uint64)
    words[np.arange(len(starts)) + owner] = H.span_hashes(codes, starts, ends) | np.uint64(1)
    return words, first + np.arange(block.size + 1)


def suffixes(ids: list, texts: list[str | None], window: int) -> Suffixes:
    """The windows of the items: ``window`` words from each start, or a shorter item as a whole."""
    parts = [_words(b) for b in H.blocks(pa.array(texts, pa.string()))] or [(np.zeros(0, np.uint64), np.zeros(1, np.int64))]
    words = np.concatenate([w for w, _ in parts])
    sizes = np.concatenate([np.diff(at) - 1 for _, at in parts])
    begin = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    count = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    item = np.repeat(np.arange(len(sizes)), count)
    offset = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    return Suffixes(words, begin[item] + offset, np.minimum(sizes, window)[item], item, ids)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions ordered by the words that follow, compared to at least ``depth`` words (prefix doubling)."""
    n, step, key = len(words), 1, words
    while True:
        order = np.argsort(key)
        sorted_key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], sorted_key[1:] != sorted_key[:-1]]))
        if step >= depth or rank[order[-1]] == n:
            return order
        later = np.zeros(n, np.int64)
        later[:-step] = rank[step:]
        key, step = rank * (n + 1) + later, step * 2


def _bound(words: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, value: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in all ranges at once: the first suffix whose word at ``depth`` is not below (or is above) the value."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        at = np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words) - 1)
        below = (words[at] <= value) if after else (words[at] < value)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def occurrences(words: np.ndarray, query: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Every place in ``words`` where a window of the items stands: ``(position, window)``."""
    if not len(words) or not len(query.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = suffix_array(words, int(query.length.max()))
    first = words[order]
    active = np.arange(len(query.start))
    wanted = query.words[query.start]
    low, high = np.searchsorted(first, wanted, "left"), np.searchsorted(first, wanted, "right")
    for depth in range(1, int(query.length.max())):
        active = active[high[active] > low[active]]
        deeper = active[query.length[active] > depth]
        if not len(deeper):
            break
        value = query.words[query.start[deeper] + depth]
        left = _bound(words, order, low[deeper], high[deeper], depth, value, False)
        high[deeper] = _bound(words, order, left, high[deeper], depth, value, True)
        low[deeper] = left
    count = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(count)), count)
    return order[low[window] + np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)], window


def _matches(block: H.Block, query: Suffixes) -> tuple[np.ndarray, list[list[dict]]]:
    """Words in each document, and its longest verbatim matches with the items."""
    words, first = _words(block)
    position, window = occurrences(words, query)
    shift = position - query.start[window]
    order = np.lexsort((position, shift, query.item[window]))
    position, window, shift = position[order], window[order], shift[order]
    item = query.item[window]
    new = np.ones(len(position), bool)
    new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (position[1:] != position[:-1] + 1)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(position)) - 1
    found: list[list[dict]] = [[] for _ in range(block.size)]
    owner = np.searchsorted(first, position[begin], "right") - 1
    length = position[last] - position[begin] + query.length[window[last]] if len(begin) else begin
    for d, p, n, i in zip(owner.tolist(), position[begin].tolist(), length.tolist(), item[begin].tolist()):
        found[d].append({"item_id": query.ids[i], "start": p - int(first[d]), "words": n})
    return np.diff(first) - 1, found


def _search(docs: DataFrame, query: Suffixes) -> DataFrame:
    """Append the matches with ``query`` to those in ``docs.matches``, and set ``n_words``."""
    shared = docs.sparkSession.sparkContext.broadcast(query)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for block in H.blocks(batch.column("text"), SHARD_CHARS):
                n, matches = _matches(block, shared.value)
                sizes.append(n)
                found += matches
            found = [[*old, *new] for old, new in zip(batch.column("matches").to_pylist(), found)]
            new = {"n_words": pa.array(np.concatenate([*sizes, np.zeros(0, np.int64)])), "matches": pa.array(found, _ARROW_MATCHES)}
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(i)) for i, n in enumerate(names)], names=names)

    return docs.mapInArrow(run, docs.schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``matches``, ``n_hit`` and ``contaminated``.

    ``matches`` lists the longest verbatim matches of ``window`` words or more
    with ``benchmark`` (``item_id, text``): item, first word (from 0) and
    length. ``n_hit`` counts the document's words inside any match. A
    document is contaminated when these are at least a twentieth of its
    words. Columns of ``docs`` with these names are replaced.

    The benchmark is looked up in parts of about ``BENCHMARK_CHARS``
    characters, so what is broadcast at a time stays bounded however large it
    is; an empty benchmark matches nothing.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // BENCHMARK_CHARS + 1
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "matches": F.array().cast(MATCHES)})
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").collect()
        found = _search(found, suffixes([r.item_id for r in rows], [r.text for r in rows], window))
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m.start.alias("start"), (m.start + m.words).alias("end"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda a, s: F.struct(
            (a.n + F.greatest(F.lit(0), s.end - F.greatest(a.reach, s.start))).alias("n"), F.greatest(a.reach, s.end).alias("reach")
        ),
        lambda a: a.n,
    )
    return found.withColumn("n_hit", covered).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def without_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the contaminated documents; their columns stay as they are."""
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text")
    clean = find_contamination(packed, benchmark, window).where(~F.col("contaminated"))
    return clean.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
