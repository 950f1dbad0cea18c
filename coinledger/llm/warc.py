"""Web archives: pages as WARC records, each in a gzip member of its own.

The writer gives each page a ``response`` record with its HTTP header and
payload. Of records with equal payloads of ``MIN_REVISIT_BYTES`` or more, the
one with the largest id keeps it; the others become ``revisit`` records that
have the HTTP header, the digest, and the id of the record they refer to.

The reader goes through an archive from start to end. It unpacks a member in
small steps, takes as many bytes as ``Content-Length`` says, and compares the
payload with its digest, so it never holds more than one record. It reads
archives of other writers too. A damaged member gives one row with its
problem, and reading goes on at the next member.

Null pages are empty ones. A page without an id is always a response; repeated rows with one id and
one payload are treated alike. An empty table gives an archive without records.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import urllib.parse
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1000
STEP = 1 << 16
RECORD_ID = "urn:x-page:"
_MEMBER = b"\x1f\x8b\x08"  # how a gzip member begins
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "type string, record_id string, refers_to string, url string, digest string, payload_bytes long, payload binary, problem string"


def _header(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def warc_record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit without the payload."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and urllib.parse.quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": refers_to if refers_to is None else f"<{RECORD_ID}{refers_to}>",
        "WARC-Profile": refers_to if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(wbits=31)
    return packer.compress(_header("WARC/1.1", fields)) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def with_originals(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the id of the page with the same payload that keeps it, or null.

    Only ids and digests are compared. The pages themselves are joined by
    their own id, so a payload that very many pages share stays spread out.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    keys = pages.where((F.octet_length("html") >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", F.sha2(body, 256).alias("digest"))
    kept = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    copies = keys.join(kept, "digest").where(F.col("page_id") != F.col("refers_to")).distinct()
    return pages.select("page_id", "url", "html", F.sha2(body, 256).alias("digest")).join(copies, ["page_id", "digest"], "left").drop("digest")


def write_warc(pages: DataFrame, path: str, date: dt.datetime | None = None, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) to a new folder of archives; ``date`` is when they were fetched."""
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                member = warc_record(page_id, url, html or b"", refers_to, stamp)
                if member[-1]:  # the high byte of the length: records of 16 MB or more are followed by an empty member
                    member += zlib.compressobj(wbits=31).flush()
                yield pa.record_batch([pa.array([member[:-1]], pa.binary())], ["member"])

    rows = with_originals(pages, min_bytes).withColumn("html", F.col("html").cast("binary"))
    members = rows.mapInArrow(run, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").text(path)  # the writer adds the zero byte that ends each member


class _Member:
    """One gzip member of ``data``, unpacked step by step."""

    def __init__(self, data: memoryview, start: int):
        self.data, self.at, self.held = data, start, b""
        self.unpacker = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        if self.unpacker.eof:
            return False
        step = self.unpacker.unconsumed_tail
        if not step:
            step = self.data[self.at : self.at + STEP]
            self.at += len(step)
        part = self.unpacker.decompress(step, STEP * 16)
        if not part and not len(step) and not self.unpacker.eof:
            raise EOFError("the archive ends inside a record")
        self.held += part
        self.at -= len(self.unpacker.unused_data)
        return True

    def until(self, end: bytes) -> bytes:
        """What comes before the next ``end``, which is passed over; nothing at the end of the member."""
        while end not in self.held:
            if not self._more():
                if self.held:
                    raise ValueError("a header without an end")
                return b""
        found, _, self.held = self.held.partition(end)
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in parts."""
        while size:
            if not self.held and not self._more():
                raise ValueError("a record shorter than its length")
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            yield part

    def finish(self) -> int:
        """Check the end of the member and return where the next one starts."""
        while self._more():
            pass
        if self.held != b"\r\n\r\n":
            raise ValueError("a record longer than its length")
        return self.at


def _fields(header: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", header).decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def _plain(uri: str | None) -> str | None:
    return uri and uri.strip("<>")


def _digests(said: str | None) -> tuple[str | None, str | None]:
    """Algorithm and lower-case hex digest of a digest field, which may be in base 32 or hex."""
    name, _, value = (said or "").partition(":")
    if not value or name.lower() not in hashlib.algorithms_available:
        return None, None
    name = name.lower()
    is_hex = len(value) == 2 * hashlib.new(name).digest_size
    return name, value.lower() if is_hex else base64.b32decode(value.upper()).hex()


def _record(member: _Member, keep_payload: bool) -> tuple | None:
    header = member.until(b"\r\n\r\n")
    if not header:
        return None
    fields = _fields(header)
    kind, left = fields.get("warc-type"), int(fields["content-length"])
    http: dict[str, str] = {}
    if fields.get("content-type", "").startswith("application/http") and left:
        text = member.until(b"\r\n\r\n")
        http, left = _fields(text), left - len(text) - 4
    name, said = _digests(fields.get("warc-payload-digest"))
    digest, size, parts = hashlib.new(name or "sha1"), 0, []
    for part in member.take(left):
        digest.update(part)
        size += len(part)
        if keep_payload:
            parts.append(part)
    problem = None
    if kind == "revisit":
        size = int(http["content-length"]) if "content-length" in http else None
    elif said not in (None, digest.hexdigest()):
        problem = "payload differs from its digest"
    digest_text = said if kind == "revisit" or said else digest.hexdigest()
    payload = b"".join(parts) if keep_payload and kind != "revisit" else None
    return kind, _plain(fields.get("warc-record-id")), _plain(fields.get("warc-refers-to")), fields.get("warc-target-uri"), digest_text, size, payload, problem


def warc_records(archive: bytes | memoryview, keep_payload: bool = True) -> Iterator[tuple]:
    """The records of an archive in order: type, id, referred id, URL, digest, payload's length, payload, problem."""
    data, at = memoryview(archive), 0
    while at < len(data):
        try:
            member = _Member(data, at)
            record = _record(member, keep_payload)
            if record is None:
                at = member.at
                continue
            at = member.finish()
            yield record
        except (zlib.error, ValueError, KeyError, EOFError) as problem:
            yield (*[None] * 7, f"{type(problem).__name__}: {problem}")
            at = _next_member(data, at + 1)


def _next_member(data: memoryview, at: int) -> int:
    """Where the next gzip member seems to begin; the end if none does."""
    while at < len(data):
        found = bytes(data[at : at + STEP + len(_MEMBER)]).find(_MEMBER)
        if found >= 0:
            return at + found
        at += STEP
    return len(data)


def read_warc(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """The records of all archives in a folder, as ``warc_records`` gives them; without payloads unless wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["type", "record_id", "refers_to", "url", "digest", "payload_bytes", "payload", "problem"]
        kinds = [*[pa.string()] * 5, pa.int64(), pa.binary(), pa.string()]

        def rows(held: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for record in warc_records(memoryview(content.as_buffer()), keep_payload):
                    held.append(record)
                    size += len(record[6] or b"") + 500
                    if size > STEP * 64:
                        yield rows(held)
                        held, size = [], 0
                if held:
                    yield rows(held)

    return spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("content").mapInArrow(run, _RECORDS)
