"""Token files: documents as token ids in Arrow files of equal-length sequences.

Documents are put in order (by id, or as a training mix has them), encoded, closed with an end id and packed end to
end into sequences of fixed length. A file is an Arrow IPC file with one
record batch: fixed-size lists of ids and of mask bits (false: padding at the
end of the file), and for each sequence the documents that end in it. Lists of
one size have no offsets, so a memory-mapped file gives sequence ``i`` without
reading or copying anything else.

Spark's own writer puts the files in place, so they can go to any store that
Spark reaches and a lost executor's attempt leaves nothing behind.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from coinledger.llm.memory import released

SEQUENCE_LENGTH = 2048
FILE_TOKENS = 1 << 22
BLOCK_BYTES = 2 << 20
CACHE_PIECES = 1 << 17
# how byte-level tokenizers cut a text: English endings, letters, digits, other marks, white space
_PIECES = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_MAGIC = b"ARROW1"  # the last bytes of every Arrow IPC file


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _gather(flat: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Runs of ``flat``, which follow each other with these sizes, put together in another order."""
    sizes, starts = sizes[order], (np.cumsum(sizes) - sizes)[order]
    kind = np.int32 if max(len(flat), sizes.sum()) < 1 << 31 else np.int64  # the largest array of a block
    places = np.repeat((starts - (np.cumsum(sizes) - sizes)).astype(kind), sizes)
    places += np.arange(len(places), dtype=kind)
    return flat[places]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[list, pa.Array]]:
    """Ids and texts in blocks of about ``BLOCK_BYTES``; a null text is an empty one."""
    ids, texts = batch.column("doc_id").to_pylist(), pc.fill_null(batch.column("text"), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(ids):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_BYTES, side="right")))
        yield ids[at:end], texts.slice(at, end - at)
        at = end


def _strings(array: pa.Array) -> list[str]:
    """The values as Python strings; many times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


class Encoder:
    """Encode texts with a tokenizer given as JSON.

    Byte-level tokenizers encode each piece of a text on its own, and a single
    space between other characters always opens a new piece. So a block of
    texts is cut at such spaces, every distinct word is cut into pieces once,
    every distinct piece is encoded once, and numpy puts the ids back in the
    order of the texts. Up to ``CACHE_PIECES`` pieces are remembered for the
    next blocks. Texts with other white space next to a space are cut whole;
    texts with special tokens, and other kinds of tokenizers, go through the tokenizer as they are.
    """

    def __init__(self, definition: str, dtype: type):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype, self.known = dtype, {}
        split = self.tokenizer.pre_tokenizer
        plain = isinstance(split, ByteLevel) and not split.add_prefix_space and split.use_regex and self.tokenizer.normalizer is None
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join(map(re.escape, special)) or "(?!)") if plain else re.compile("")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        cut = pc.split_pattern(texts, " ")
        coded = cut.flatten().dictionary_encode()
        words = coded.dictionary
        odd = pc.or_(pc.equal(words, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(words, 0, 1))).to_numpy(zero_copy_only=False)
        places, firsts = coded.indices.to_numpy(), cut.offsets.to_numpy()[:-1] - cut.offsets[0].as_py()
        text_of = np.repeat(np.arange(len(texts)), np.diff(cut.offsets.to_numpy()))
        # the first word of a text has no space before it, so it stands for itself
        later = np.ones(len(places), bool)
        later[firsts] = False
        uncut = np.bincount(text_of[later & odd[places]], minlength=len(texts)) > 0
        opening = _strings(words.take(pa.array(places[firsts])))
        encoded = {}
        for i, text in enumerate(_strings(texts)):
            if self.whole.search(text):
                encoded[i], opening[i], uncut[i] = self.tokenizer.encode(text, add_special_tokens=False).ids, "", True
            elif uncut[i]:
                opening[i] = text
        pieces = _PIECES.findall(" ".join(["", *_strings(words.filter(pa.array(~odd)))]))
        in_words = len(pieces)
        per_unit = np.zeros(len(words) + len(texts), np.int64)
        for i, text in enumerate(opening, len(words)):
            found = _PIECES.findall(text)
            per_unit[i] = len(found)
            pieces += found
        pieces = pa.array(pieces, pa.string())
        opens = pc.starts_with(pieces.slice(0, in_words), " ").to_numpy(zero_copy_only=False)
        per_unit[: len(words)][~odd] = np.diff(np.append(np.flatnonzero(opens), in_words))
        ids, sizes = self._pieces(pieces)
        before = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.cumsum(per_unit)
        unit_sizes = before[ends] - before[ends - per_unit]
        order = places.astype(np.int64)
        order[firsts] = len(words) + np.arange(len(texts))
        kept = ~later | ~uncut[text_of]
        order, text_of = order[kept], text_of[kept]
        lengths = np.bincount(text_of, unit_sizes[order], len(texts)).astype(np.int64)
        tokens = _gather(ids, unit_sizes, order)
        if encoded:
            parts = np.split(tokens, np.cumsum(lengths)[:-1])
            for i, own in encoded.items():
                parts[i], lengths[i] = np.array(own, self.dtype), len(own)
            tokens = np.concatenate(parts)
        return tokens, lengths

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each piece has."""
        coded = pieces.dictionary_encode()
        distinct = _strings(coded.dictionary)
        known = self.known
        new = [p for p in distinct if p not in known]
        if len(known) + len(new) > CACHE_PIECES:
            known = {p: known[p] for p in distinct if p in known}
        if new:
            # a lone surrogate becomes the byte 255, which no text has
            letters = _byte_letters()
            spelled = "\udcff".join(new).encode("utf-8", "surrogateescape").decode("latin-1").translate(letters).split(letters[255])
            tokenize, kind = self.tokenizer.model.tokenize, np.dtype(self.dtype).char
            known.update(zip(new, [array(kind, [t.id for t in tokenize(s)]).tobytes() for s in spelled]))
        self.known = known
        found = [known[p] for p in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // np.dtype(self.dtype).itemsize
        order = coded.indices.to_numpy()
        return _gather(np.frombuffer(b"".join(found), self.dtype), sizes, order), sizes[order]


@lru_cache(maxsize=1)
def encoder(definition: str, dtype: type) -> Encoder:
    """A Python worker keeps its encoder from one task to the next."""
    return Encoder(definition, dtype)


def _arrow_file(ids: list[int | None], tokens: list[np.ndarray], length: int) -> bytes:
    """One file: the documents' tokens packed into sequences of ``length``."""
    stream = np.concatenate(tokens)
    ends = np.cumsum([len(t) for t in tokens])
    rows = -(-len(stream) // length)
    padded = np.zeros(rows * length, stream.dtype)
    padded[: len(stream)] = stream
    mask = np.arange(rows * length) < len(stream)
    closing = np.searchsorted((ends - 1) // length, np.arange(rows + 1))
    last = pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(ends - 1, pa.int64())], ["doc_id", "position"])
    columns = {
        "tokens": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        "ends": pa.ListArray.from_arrays(pa.array(closing, pa.int32()), last),
    }
    batch, out = pa.record_batch(columns), pa.BufferOutputStream()
    with pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def place_in_folder(file_name: Column) -> Column:
    """Where a file that Spark wrote stands among those of its folder: by number of its task, then of the file."""
    number = [F.regexp_extract(file_name, p, 1).try_cast("int") for p in (r"part-(\d+)-", r"-c(\d+)\.")]
    return F.struct(number[0].alias("task"), number[1].alias("file"))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    length: int = SEQUENCE_LENGTH,
    file_tokens: int = FILE_TOKENS,
    order: tuple[str, ...] = ("doc_id",),
) -> None:
    """Write the tokens of all ``docs`` (``doc_id, text``) in ascending ``order`` to a new folder.

    ``tokenizer`` is the path of a definition of the tokenizers library; null
    texts count as empty and give the end id alone. Rows that are equal in the
    columns of ``order`` stay together in the order of their texts; nulls come
    first. A file holds whole documents, about ``file_tokens`` tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    dtype = np.uint16 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = encoder(definition.value, dtype)
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_ids, texts in released(_blocks(batch)):
                found, lengths = encode(texts)
                ends = np.cumsum(lengths)
                closed = np.split(np.insert(found, ends, end_id), ends + np.arange(1, len(ends) + 1))
                for doc_id, document in zip(doc_ids, closed):
                    ids.append(doc_id)
                    tokens.append(document)
                    held += len(document)
                    if held >= file_tokens:
                        yield _row(_arrow_file(ids, tokens, length))
                        ids, tokens, held = [], [], 0
        if ids:
            yield _row(_arrow_file(ids, tokens, length))

    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    files = ordered.select("doc_id", "text").mapInArrow(run, "file binary").select(F.col("file").cast("string"))
    # the writer ends each record with a separator of our choice: the closing bytes of the format
    files.write.option("maxRecordsPerFile", 1).option("lineSep", _MAGIC.decode()).text(path)


def _row(file: bytes) -> pa.RecordBatch:
    return pa.record_batch([pa.array([file.removesuffix(_MAGIC)], pa.binary())], ["file"])


def open_token_file(path: str) -> pa.RecordBatch:
    """A token file as a memory-mapped record batch: only the sequences that are used are read."""
    return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)


def sequence(file: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of sequence ``i`` without copying them, and its mask (false: padding)."""
    return file["tokens"][i].values.to_numpy(), file["mask"][i].values.to_numpy(zero_copy_only=False)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents back: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before, ``n_tokens`` includes
    the end id, and ``ids_crc32`` is the checksum of the ids as little-endian
    32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data = pa.ipc.open_file(pa.py_buffer(content.as_buffer())).get_batch(0)
                tokens = data.column("tokens").flatten().to_numpy()
                ends = data.column("ends").flatten()
                stop = ends.field("position").to_numpy() + 1
                begin = np.concatenate([[0], stop[:-1]])
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(begin, stop)]
                yield pa.record_batch(
                    [pa.array([name] * len(stop)), ends.field("doc_id"), pa.array(begin), pa.array(stop - begin), pa.array(sums, pa.int64())],
                    ["file", "doc_id", "begin", "n_tokens", "ids_crc32"],
                )

    found = spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("path", "content")
    rows = found.mapInArrow(run, "file string, doc_id long, begin long, n_tokens long, ids_crc32 long").checkpoint()
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("held"))  # one row for each file
    before = Window.orderBy(place_in_folder(F.col("file"))).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    return rows.join(offsets, "file").select("doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
