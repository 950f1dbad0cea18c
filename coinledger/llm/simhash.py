"""SimHash near-duplicates, found by bit-sliced comparison.

A document's fingerprint has 64 bits; a bit is set when it is set in more
than half of the hashes of the document's word shingles. Documents whose
fingerprints differ in few bits are near copies, and near copies of near
copies belong to one group.

The search is exact. If the bits are cut into ``max_bits + 2`` blocks, two
fingerprints within ``max_bits`` bits agree on at least two blocks, so each
distinct fingerprint is filed once for each pair of blocks and compared only
with those filed under equal bits. Comparison works on bit planes: plane
``k`` holds bit ``k`` of 64 fingerprints in each machine word, carry-save
adders count the differing bits of 64 pairs at once, and words in which every
pair is already beyond the radius are abandoned. A file drawer with very many
fingerprints is cut into parts, and each pair of parts is its own small unit
of work. A unit returns a spanning forest of its links, never all pairs.

Null and empty texts have no shingles and the fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinledger.llm.memory import released
from coinledger.operators.clusters import connected_components
from coinledger.operators.hot_keys import hot_limit, join_counted

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PART_ROWS = 8192
UNIT_ROWS = 1024
QUERIES = 256
EARLY_PLANES = 24
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: max(len(words) - shingle_words, 0)] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    votes, n = np.zeros(64, np.int64), len(last)
    for at in range(0, n, 65536):
        hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts[at : at + 65536], last[at : at + 65536])])
        places = np.frombuffer(hashes, np.uint8).reshape(-1, 8).T
        votes += np.concatenate([np.bincount(place, minlength=256) @ _BYTE_BITS for place in places])
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, name: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint of each document's whole text, one row for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], [batch.schema.names[0], name])

    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(run, T.StructType([narrow.schema["doc_id"], T.StructField(name, T.LongType())]))


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes of the fingerprints: row k holds bit k of all, 64 in each word; the rest is padding."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-len(prints) // 64) * 64), np.uint8)
    padded[:, : len(prints)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the pairs whose counted difference is above the radius."""
    more, equal = over.copy(), ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            more |= equal & counters[k]
            equal &= ~counters[k]
    return more


def _add(counters: list[np.ndarray], over: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add two planes of differences to the bitwise counters with a carry-save step."""
    half = counters[0] ^ a
    carry = (counters[0] & a) | (half & b)
    counters[0] = half ^ b
    for k in range(1, len(counters)):
        counters[k], carry = counters[k] ^ carry, counters[k] & carry
    over |= carry


def near_pairs(planes: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of 64 fingerprints with one within the radius of a query: ``(query, word, bits)``."""
    width, bits_needed = planes.shape[1], max(radius.bit_length(), 1)
    flip = [np.where(queries >> np.uint64(k) & np.uint64(1), _ALL, np.uint64(0)) for k in range(64)]
    counters = [np.zeros((len(queries), width), np.uint64) for _ in range(bits_needed)]
    over = np.zeros((len(queries), width), np.uint64)
    for k in range(0, EARLY_PLANES, 2):
        _add(counters, over, planes[k] ^ flip[k][:, None], planes[k + 1] ^ flip[k + 1][:, None])
    query, word = np.nonzero(_beyond(counters, over, radius) != _ALL)
    counters, over = [c[query, word] for c in counters], over[query, word]
    for k in range(EARLY_PLANES, 64, 2):
        _add(counters, over, planes[k][word] ^ flip[k][query], planes[k + 1][word] ^ flip[k + 1][query])
    found = ~_beyond(counters, over, radius)
    near = found != 0
    return query[near], word[near], found[near]


def forest(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within the radius of each other, directly or in steps."""
    prints = np.unique(prints.astype(np.int64)).view(np.uint64)
    planes, root, links = _planes(prints), np.arange(len(prints)), []
    for at in range(0, len(prints), QUERIES):
        query, word, found = near_pairs(planes, prints[at : at + QUERIES], radius)
        lanes = np.unpackbits(found.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, lane = np.nonzero(lanes)
        left, right = query[hit] + at, word[hit] * 64 + lane
        later = (right > left) & (right < len(prints))
        left, right = left[later], right[later]
        cuts = np.flatnonzero(np.diff(left, prepend=-1))
        for i, j in zip(cuts, [*cuts[1:], len(left)]):
            roots = np.unique(np.append(root[right[i:j]], root[left[i]]))
            if len(roots) > 1:
                links += [(int(prints[r]), int(prints[roots[0]])) for r in roots[1:]]
                root[np.isin(root, roots)] = roots[0]
    return links


def _link_units(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each unit, whose rows follow one another; small units are compared together."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def links(prints: np.ndarray) -> pa.RecordBatch:
        pairs = np.array(forest(prints, radius), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs.max(axis=1)), pa.array(pairs.min(axis=1))], ["src", "dst"])

    for batch in batches:
        held.append(tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("unit", "fingerprint")))
        if sum(len(u) for u, _ in held) < UNIT_ROWS:
            continue
        units, prints = (np.concatenate(x) for x in zip(*held))
        ends = np.flatnonzero(np.diff(units)) + 1  # the last unit may go on in the next batch
        start = 0
        while len(later := ends[ends >= start + UNIT_ROWS]) or (len(ends) and ends[-1] > start):
            end = int(later[0] if len(later) else ends[-1])
            yield links(prints[start:end])
            start = end
        held = [(units[start:], prints[start:])]
    if held:
        yield links(np.concatenate([p for _, p in held]))


def _units(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(unit, fingerprint)``: every two fingerprints within ``max_bits`` bits share a unit."""
    cuts = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    block = [
        F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << (hi - lo)) - 1) for lo, hi in zip(cuts, cuts[1:])
    ]
    keys = [F.xxhash64(F.lit(i), a, b) for i, (a, b) in enumerate(combinations(block, 2))]
    filed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("drawer"))
    shared = filed.groupBy("drawer").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    parts = F.ceil(F.col("n") / PART_ROWS)
    part = F.pmod(F.xxhash64("fingerprint"), parts)
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.xxhash64("drawer", F.least(part, other), F.greatest(part, other)))
    return filed.join(shared, "drawer").select(F.explode(pairs).alias("unit"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents by their fingerprints: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``max_bits`` differing bits lead to, the document itself included. Rows
    that repeat a document each get a row. Rows without an id take part, and
    a group in which no row has one gets a null ``component_id``.
    """
    rows = with_fingerprint(docs, shingle_words=shingle_words).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    units = _units(prints, max_bits).repartition("unit").sortWithinPartitions("unit")
    links = units.mapInArrow(lambda b: _link_units(b, max_bits), "src long, dst long")
    members = connected_components(links).withColumnRenamed("node", "fingerprint").join(prints, "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("k"))
    grouped = join_counted(members, smallest, "component", "k", hot_limit(prints.count()))
    labels = prints.join(grouped.select("fingerprint", "component_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"), "n"
    )
    return join_counted(rows, labels, "fingerprint", "n", hot_limit(rows.count())).select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies; its columns stay as they are.

    The row with the smallest id stays. Rows without an id come last, and rows
    that share an id are told apart by a digest of their texts, so that each
    of them is dropped only for its own text.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("key")).distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), key.alias("key")).dropDuplicates(["key"])
    return rows.join(copies.hint("shuffle_hash"), "key", "left_anti").select("row.*")
