"""Phrases that occur together more often than their parts suggest (collocations).

A phrase is two or more words in a row within one piece of a text; the marks
``. , ; : ! ?`` and line breaks end a piece. Phrases are counted for each
language by Rabin-Karp fingerprints: one prefix polynomial over a block of
text gives the fingerprint of any run of words as a difference of two sums.

Only text that can belong to a frequent phrase is counted. Each counting pass
sends fingerprints and counts through a shuffle and keeps the frequent ones as
a bitmap. The next pass skips word runs that have an infrequent part, since a
run is never more frequent than its parts. The bitmap has a bounded size; when
it fills up it lets more through and costs time, never results.

The last pass writes out words. For each fingerprint of the bitmap a task
points at one occurrence, compares all others with the text there (different
phrases may share a fingerprint), and hands on the phrase with its count and
that pointer. Counts are then summed by phrase, so they are exact.

Null texts have no words. A null language counts as ``und``. Equal rows count
as often as they occur. An empty table gives no phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from coinledger.llm.text_hash import Block, blocks, lower_ascii, prefix_sums, run_hashes, spans

MIN_COUNT = 100
MAX_WORDS = 5
NO_LANGUAGE = "und"
MAX_FILTER_BITS = 1 << 28
BITS_PER_FINGERPRINT = 32
SHUFFLED_BITS = 40
_BLOCK_CHARS = 1 << 20
_HELD = 1 << 21  # fingerprints or phrases that a task holds before it hands them on
_BLANK, _TAB = 32, 9
_BREAKS = [ord(c) for c in ".,;:!?\n\v\f\r"]
_ENDS_WORD = np.isin(np.arange(129), [_BLANK, _TAB, *_BREAKS])


class Words:
    """The words of a block of texts, with one blank between the words of a piece."""

    def __init__(self, block: Block, languages: np.ndarray):
        codes = lower_ascii(block.codes)
        codes[codes == _TAB] = _BLANK
        kept = np.ones(len(codes), bool)
        kept[1:] = (codes[1:] != _BLANK) | (codes[:-1] != _BLANK)
        self.codes = codes[kept]
        self.sums = prefix_sums(self.codes)
        self.starts, self.ends = spans(~_ENDS_WORD[np.minimum(self.codes, 128)])
        text_ends = np.cumsum(kept)[block.bounds[1:] - 1]
        self.document = np.searchsorted(text_ends, self.starts, side="right")
        self.language = languages[block.first + self.document]
        self.linked = np.zeros(len(self.starts), bool)  # to the next word
        self.linked[:-1] = (self.starts[1:] == self.ends[:-1] + 1) & (self.codes[self.ends[:-1]] == _BLANK)

    def runs(self, n: int) -> np.ndarray:
        """The first words of all runs of ``n`` words."""
        whole = np.ones(max(0, len(self.starts) - n + 1), bool)
        for k in range(n - 1):
            whole &= self.linked[k : k + len(whole)]
        return np.flatnonzero(whole)

    def fingerprints(self, first: np.ndarray, n: int) -> np.ndarray:
        """The fingerprints of runs of ``n`` words, different in each language."""
        return run_hashes(self.sums, self.starts[first], self.ends[first + n - 1]) ^ self.language[first]

    def text(self, first: int, n: int) -> str:
        return self.codes[self.starts[first] : self.ends[first + n - 1]].tobytes().decode("utf-32-le", "surrogatepass")

    def same_characters(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words at ``a`` and at ``b`` are equal and of one language."""
        size = self.ends[a] - self.starts[a]
        same = (size == self.ends[b] - self.starts[b]) & (self.language[a] == self.language[b])
        size = np.where(same, size, 0)
        before = np.cumsum(size) - size
        place = np.arange(size.sum())
        differs = self.codes[place + np.repeat(self.starts[a] - before, size)] != self.codes[place + np.repeat(self.starts[b] - before, size)]
        same[np.searchsorted(before + size, np.flatnonzero(differs), side="right")] = False
        return same

    @cached_property
    def equals(self) -> np.ndarray:
        """For each word, where an equal word of its language stands: the same place for all equal words."""
        found, left = np.empty(len(self.starts), np.int64), np.arange(len(self.starts))
        while len(left):
            _, pointer, group = np.unique(self.fingerprints(left, 1), return_index=True, return_inverse=True)
            same = self.same_characters(left, left[pointer][group])
            found[left[same]] = left[pointer][group][same]
            left = left[~same]
        return found

    def same_text(self, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
        """Whether the runs of ``n`` words at ``a`` and at ``b`` are equal and of one language."""
        same = self.equals[a] == self.equals[b]
        for k in range(1, n):
            same &= self.equals[a + k] == self.equals[b + k]
        return same


def _salt(language: str) -> int:
    """The value that sets a language's fingerprints apart."""
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, Words, list[str], list]]:
    for batch in batches:
        names = batch.column("lang").to_pylist()
        salts = {name: _salt(name) for name in set(names)}
        languages = np.array([salts[name] for name in names], np.uint64)
        ids = batch.column("id").to_pylist()
        for block in blocks(batch.column("text"), _BLOCK_CHARS):
            yield block, Words(block, languages), names, ids


def _has(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    place = fingerprints & np.uint64(len(bits) * 64 - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _possible(words: Words, n: int, known: tuple[int, np.ndarray] | None) -> np.ndarray:
    """Runs of ``n`` words whose parts of the known length are all in the bitmap."""
    first = words.runs(n)
    if known is None:
        return first
    size, bits = known
    starts = words.runs(size)
    frequent = np.zeros(len(words.starts) + 1, bool)
    frequent[starts] = _has(bits, words.fingerprints(starts, size))
    for k in range(n - size + 1):
        first = first[frequent[first + k]]
    return first


def _count(texts: DataFrame, sizes: range, known: tuple[int, Broadcast] | None, min_count: int) -> DataFrame:
    """The fingerprints of runs of these sizes that occur ``min_count`` times or more.

    Only ``SHUFFLED_BITS`` of a fingerprint travel. Phrases that share them are
    counted together, which can let an infrequent one pass but never stops a frequent one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = known and (known[0], known[1].value)
        held, size = [], 0
        for _, words, _, _ in _blocks(batches):
            for n in sizes:
                held.append(words.fingerprints(_possible(words, n, parts), n))
                size += len(held[-1])
            if size >= _HELD:
                yield _counted(held)
                held, size = [], 0
        if held:
            yield _counted(held)

    counted = texts.mapInArrow(run, "fingerprint long, n long")
    return counted.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("fingerprint")


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    found, n = np.unique(np.concatenate(held) & np.uint64((1 << SHUFFLED_BITS) - 1), return_counts=True)
    return pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["fingerprint", "n"])


def _bitmap(fingerprints: DataFrame, max_bits: int) -> Broadcast:
    """Broadcast a bitmap with a bit for each fingerprint: at most ``max_bits`` in size."""
    found = fingerprints.checkpoint()
    wanted = found.count() * BITS_PER_FINGERPRINT
    size = min(max_bits, max(1 << 12, 1 << wanted.bit_length()))
    place = F.col("fingerprint").bitwiseAND(F.lit(size - 1))
    filled = found.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(fingerprint & 63 as int))")).alias("bits"))
    table = filled.toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy()
    return fingerprints.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def _phrases(words: Words, first: np.ndarray, fingerprints: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
    """Distinct phrases among runs of ``n`` words: where each first stands, and how often it occurs."""
    while len(first):
        _, pointer, group = np.unique(fingerprints, return_index=True, return_inverse=True)
        same = words.same_text(first, first[pointer][group], n)
        yield from zip(first[pointer].tolist(), np.bincount(group[same], minlength=len(pointer)).tolist())
        first, fingerprints = first[~same], fingerprints[~same]


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, max_filter_bits: int = MAX_FILTER_BITS, id_column: str = "doc_id") -> DataFrame:
    """Every word and phrase of up to ``max_words`` words that occurs ``min_count`` times or more in its language.

    ``docs`` needs ``text``, ``lang`` and the id column. Returns ``lang, phrase, n,
    example_doc, example_word``: the occurrences, and the place of one of them (its
    document and the number of its first word there). The row with the empty
    phrase has the number of all words of the language.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    singles = _bitmap(_count(texts, range(1, 2), None, min_count), max_filter_bits)
    levels = [(1, singles)]
    if max_words >= 2:
        levels.append((2, _bitmap(_count(texts, range(2, 3), levels[0], min_count), max_filter_bits)))
    if max_words >= 3:
        levels.append((3, _bitmap(_count(texts, range(3, max_words + 1), levels[1], min_count), max_filter_bits)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [level.value for _, level in levels]
        held: dict[tuple[str, str], list] = {}
        for block, words, names, ids in _blocks(batches):
            before = np.searchsorted(words.document, np.arange(block.size))  # words of the texts before
            language = np.array(names, object)[block.first : block.first + block.size]
            totals = np.bincount(words.document, minlength=block.size)
            for name in set(language):
                _add(held, name, "", int(totals[language == name].sum()), None, None)
            for n in range(1, max_words + 1):
                first = words.runs(n)
                if n > 2:  # cheap to test before the fingerprint is known
                    first = _possible(words, n, (2, bits[1]))
                fingerprints = words.fingerprints(first, n)
                frequent = _has(bits[min(n, 3) - 1], fingerprints)
                for word, times in _phrases(words, first[frequent], fingerprints[frequent], n):
                    document = int(words.document[word])
                    _add(held, names[block.first + document], words.text(word, n), times, ids[block.first + document], word - int(before[document]))
            if len(held) >= _HELD // 8:
                yield _rows(held, kind)
                held = {}
        if held:
            yield _rows(held, kind)

    id_type = texts.schema["id"].dataType
    kind = to_arrow_type(id_type)
    found = texts.mapInArrow(run, f"lang string, phrase string, n long, id {id_type.simpleString()}, word long")
    example = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "word")))
    return (
        found.groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n"), example.alias("example"))
        .where((F.col("n") >= min_count) | (F.col("phrase") == ""))
        .select("lang", "phrase", "n", F.col("example.id").alias("example_doc"), F.col("example.word").alias("example_word"))
    )


def _add(held: dict, lang: str, phrase: str, n: int, doc_id, word: int | None) -> None:
    have = held.get((lang, phrase))
    if have is None:
        held[lang, phrase] = [n, doc_id, word]
    else:
        have[0] += n


def _rows(held: dict, kind: pa.DataType) -> pa.RecordBatch:
    langs, phrases = zip(*held)
    n, ids, places = zip(*held.values())
    return pa.record_batch([pa.array(langs), pa.array(phrases), pa.array(n, pa.int64()), pa.array(ids, kind), pa.array(places, pa.int64())], ["lang", "phrase", "n", "id", "word"])


def mine_phrases(docs: DataFrame, top: int, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, absorb_percent: int = 100, **counting) -> DataFrame:
    """The ``top`` phrases of each language whose parts keep together most.

    A phrase that occurs ``a`` times is cut in two wherever it can be; parts that
    occur ``l`` and ``r`` times among ``n`` words give ``floor(1000 a n / (l r))``, and
    the weakest cut (the first of equals) is its score. A phrase inside a longer one that
    has ``absorb_percent`` of its occurrences is left out. Returns ``lang, rank, phrase,
    a, l, r, n, score, example_doc, example_word``, best first; ties go to the more
    frequent phrase, then to the first by its UTF-8 bytes.
    """
    counts = count_phrases(docs, min_count, max_words, **counting).checkpoint()
    frequent = counts.where(F.col("phrase") != "")
    size = F.size(F.split("phrase", " "))
    phrases = frequent.withColumn("size", size).where(F.col("size") > 1)
    # what a longer phrase absorbs, one word shorter phrases absorb too: none is less frequent than the longer one
    shorter = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    longer = phrases.where(F.col("size") > 2).select("lang", shorter.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorb_percent * F.col("n")))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).withColumns(
        {"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")}
    )
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    totals = F.broadcast(counts.where(F.col("phrase") == "").select("lang", F.col("n").alias("total")))  # one row for each language
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "l", "r", "total")}
    parts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumns({f"_{c}": v for c, v in wide.items()})
    scored = parts.withColumn("score", F.expr("(1000BD * _n * _total) div (_l * _r)"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    whole = scored.groupBy("lang", "phrase", "n", "total", "example_doc", "example_word").agg(weakest)
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("n").desc(), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score", "example_doc", "example_word"
    )
