"""Personal data: exact patterns, and terms that give a protected entity away.

E-mail addresses, IPv4 addresses, card numbers and phone numbers are found by
pattern in every whole text. Taking them out may not be enough: a name that
shares documents with the same address again and again still tells whose it is.
So the documents that hold both a term and an entity are counted over the whole
corpus. How much a term discloses about an entity is the share of the entity's
information content that the term carries (their pointwise mutual information
over the entity's own). Terms beyond a threshold, in enough different documents
to be evidence, are sanitised like the entity itself wherever they stand in the
documents that hold it.

Copies of a document are no further evidence, or every rare word of a copied
text would disclose what stands in it. So documents are compared by min-hashes
of their word sequences: the number of different values among a pair's
documents, averaged over several hashes, tells how many unlike ones there are. Short texts
such as orders or notes are often alike without being copies, so they count as
one only if all their words are the same.

Null texts count as empty and hold nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinledger.operators.hot_keys import hot_limit, join_counted

KINDS = ("email", "ip", "card", "phone", "term")
MIN_CONTEXTS = 3
DISCLOSURE = 0.9
BROADCAST_TERMS = 200_000
SEQUENCE_WORDS = 3
MIN_HASHES = 16
SHORT_WORDS = 50

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# no match can start inside a run of digits whose start fails, so these start at a run's first digit only
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SPANS = "array<struct<kind:string,start:long,end:long>>"
_FOUND = f"doc_id long, spans {SPANS}, entities array<long>, text string"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_WORDS = "row long, words array<struct<term:string,start:long,end:long>>, sketch array<long>"
_FACTORS = np.random.default_rng(7).integers(1 << 62, size=(MIN_HASHES + SEQUENCE_WORDS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)



def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, reach = text.find("@"), 0
    while at >= 0:
        start = at
        while start > reach and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            reach = domain.end()
            yield start, reach
        at = text.find("@", max(at + 1, reach))


def luhn(digits: str) -> bool:
    """True when the check digit of a card number is right."""
    doubled = [d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2])]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the personal data in a text, by kind and then by place."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return found


def _free_words(text: str) -> list[re.Match]:
    """The words of a text outside every entity."""
    covered = sorted((s, e) for _, s, e in entities(text))
    starts, reach, words = [s for s, _ in covered], [0], []
    for _, e in covered:
        reach.append(max(reach[-1], e))
    for m in _WORD.finditer(text):
        if reach[bisect_left(starts, m.end())] <= m.start():
            words.append(m)
    return words


def _sketch(words: list[str]) -> np.ndarray:
    """Min-hashes of the word sequences; two longer texts share each with a chance equal to the share of sequences they have in common."""
    if len(words) < SHORT_WORDS:
        return np.full(MIN_HASHES, xxhash.xxh64_intdigest(" ".join(words)) >> 1, np.int64)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words] + [0] * (SEQUENCE_WORDS - 1), np.uint64)
    n = max(len(words) - SEQUENCE_WORDS + 1, 1)
    sequences = sum(hashes[i : i + n] * _FACTORS[i] for i in range(SEQUENCE_WORDS))
    sequences ^= sequences >> np.uint64(32)
    return np.array([(((sequences * f) >> np.uint64(1)).min()) for f in _FACTORS[SEQUENCE_WORDS:]], np.int64)


def _scan(docs: DataFrame) -> DataFrame:
    """Each document's spans and entities (hashes), and its text if it has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, keys, texts = [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                found = entities(text)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
                keys.append(list({xxhash.xxh64_intdigest(f"{k}:{text[s:e].lower()}") >> 1 for k, s, e in found}))
                texts.append(text if found else None)
            columns = [batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN)), pa.array(keys, pa.list_(pa.int64())), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "spans", "entities", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _FOUND)


def _words(texts: DataFrame) -> DataFrame:
    """The words outside every entity of each text (``row, text``), with their places, and the text's sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in zip(batch.column("row"), batch.column("text")):
                found = _free_words(value.as_py())
                terms = [m[0] for m in found]
                places = [pa.array([m.start() for m in found], pa.int64()), pa.array([m.end() for m in found], pa.int64())]
                words = pa.StructArray.from_arrays([pa.array(terms, pa.string()), *places], ["term", "start", "end"])
                columns = [pa.array([row.as_py()], pa.int64()), pa.ListArray.from_arrays([0, len(found)], words), pa.array([_sketch(terms)], pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["row", "words", "sketch"])

    return texts.select("row", "text").mapInArrow(run, _WORDS)


def _disclosed(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``row`` and ``terms``: the terms in each document that give away ``DISCLOSURE`` or more of an entity in it.

    All probabilities are shares of the documents of the whole corpus: a term
    that is as common elsewhere discloses nothing. One document more than there
    are is counted, so that an entity that all of them hold has some content.

    What a term tells about an entity depends only on the documents that hold
    them. So entities of the same documents count as one, and so do terms of
    the same documents: a long list that is copied a few times makes one pair,
    not one for each address and word. Of the rest, only pairs whose counts
    can reach the threshold are written.
    """
    total = found.count() + 1.0
    same_documents = F.bit_xor(F.xxhash64("row"))
    holders = found.select("row", F.explode("entities").alias("entity"))
    sizes = holders.groupBy("entity").agg(F.count(F.lit(1)).alias("seen"), same_documents.alias("of")).where(F.col("seen") >= MIN_CONTEXTS).checkpoint()
    repeated = holders.join(sizes, "entity").groupBy("row").agg(F.collect_set(F.struct("of", "seen")).alias("entities")).checkpoint()
    words = _words(found.join(repeated.select("row"), "row"))
    terms = F.array_distinct(F.transform("words", lambda w: F.lower(w.term)))
    held = words.select("row", "sketch", terms.alias("terms")).checkpoint()

    standing = held.select("row", F.explode("terms").alias("term"))
    wanted = standing.groupBy("term").agg(F.count(F.lit(1)).alias("beside"), same_documents.alias("rows")).where(F.col("beside") >= MIN_CONTEXTS).checkpoint()
    few = wanted.count() <= BROADCAST_TERMS
    everywhere = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), _BETWEEN_WORDS))).alias("term"))
    if few:
        everywhere = everywhere.join(F.broadcast(wanted.select("term")), "term", "left_semi")
    counts = everywhere.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    # the share of a term's documents that must hold an entity, for the rarest entity and for each
    least, needed = (MIN_CONTEXTS / total) ** (1 - DISCLOSURE), F.pow(F.col("entity.seen") / total, F.lit(1 - DISCLOSURE))
    almost = 1 - 1e-9  # these bounds only save work; rounding must not decide
    known = wanted.join(counts, "term").where(F.col("beside") >= F.col("n") * least * almost).select("term", "beside", "n", F.xxhash64("rows", "n").alias("of")).checkpoint()
    placed = standing.join(F.broadcast(known), "term") if few else join_counted(standing, known, "term", "beside", hot_limit(int(total)))
    placed = placed.checkpoint()

    groups = placed.groupBy("row").agg(F.collect_set(F.struct("of", "beside", "n")).alias("terms")).join(repeated, "row")
    possible = F.least("term.beside", "entity.seen") >= F.col("term.n") * needed * almost
    together = groups.select("row", "terms", F.explode("entities").alias("entity")).select("row", "entity", F.explode("terms").alias("term")).where(possible)
    pairs = together.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= MIN_CONTEXTS)
    given_term = F.least(F.col("together") / F.col("term.n"), F.lit(1.0))
    disclosed = 1 + F.log2(given_term) / -F.log2(F.col("entity.seen") / total)
    telling = pairs.where(disclosed >= DISCLOSURE).select("entity", "term").checkpoint()

    cases = together.join(telling, ["entity", "term"]).select("row", F.col("entity.of").alias("entity"), F.col("term.of").alias("of")).checkpoint()
    unlike = (
        cases.join(held.select("row", "sketch"), "row")
        .select("entity", "of", F.posexplode("sketch").alias("hash", "value"))
        .groupBy("entity", "of", "hash")
        .agg(F.count_distinct("value").alias("contexts"))
        .groupBy("entity", "of")
        .agg(F.avg("contexts").alias("contexts"))
        .where(F.round("contexts") >= MIN_CONTEXTS)
    )
    flagged = cases.join(unlike, ["entity", "of"]).select("row", "of").distinct()
    return placed.join(flagged, ["row", "of"]).groupBy("row").agg(F.collect_set("term").alias("terms"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) for each row of ``docs``.

    Spans are ordered by kind as in ``KINDS`` and then by place. Kinds are
    found independently of each other and may overlap; spans of one kind do
    not. Spans of kind ``term`` are words that disclose an entity of the same document.
    """
    found = _scan(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    disclosed = _disclosed(docs, found).checkpoint()
    telling = F.filter("words", lambda w: F.array_contains("terms", F.lower(w.term)))
    terms = (
        _words(found.join(disclosed.select("row"), "row"))
        .join(disclosed, "row")
        .select("row", F.transform(telling, lambda w: F.struct(F.lit("term").alias("kind"), w.start.alias("start"), w.end.alias("end"))).alias("terms"))
    )
    return found.select("row", "doc_id", "spans").join(terms, "row", "left").select(
        "doc_id", F.concat("spans", F.coalesce("terms", F.array().cast(SPANS))).alias("spans")
    )


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def sanitised(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, reach = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= reach:
            out += [text[reach:start], f"[{kind.upper()}]"]
        reach = max(reach, end)
    return "".join([*out, text[reach:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each text sanitised: personal data and what discloses it replaced by its kind. Null texts stay null."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).checkpoint()
    found = personal_data(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    name, at = "spans", docs.columns.index("text")
    while name in docs.columns:
        name += "_"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, spans = batch.columns
            texts = [t and sanitised(t, [(s["kind"], s["start"], s["end"]) for s in found]) for t, found in zip(columns[at].to_pylist(), spans.to_pylist())]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return rows.join(found, F.col("row") == F.col("doc_id")).select("doc.*", F.col("spans").alias(name)).mapInArrow(run, docs.schema)
