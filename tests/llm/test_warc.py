"""Web archives give back what was written, and damage stays where it is."""

import gzip
import hashlib
import random

from coinledger.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, refers_to int"
LONG = "<p>é" + "x" * 2000


def pages():
    same = [(i, f"http://site.test/{i}", LONG, "", 0) for i in (3, 9, 4)]
    odd = [(None, None, LONG, "", 0), (5, "http://site.test/ü b\r\nEvil: 1", None, None, None), (6, "", "", "", 0), (7, None, "short", "", 0), (8, None, "short", "", 0)]
    return same + odd + [(3, "http://site.test/3", LONG, "", 0), (10, None, "a" * (17 << 20), "", 0), (11, None, "\r\n\r\nWARC/1.1\r\n", "", 0)]


def test_round_trip(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_warc(spark.createDataFrame(pages(), SCHEMA), path)
    found = warc.read_warc(spark, path).collect()
    assert all(r.problem is None for r in found)
    got = sorted((r.record_id.split(":")[-1], r.type, r.refers_to, r.payload_bytes, r.digest, None if r.payload is None else bytes(r.payload)) for r in found)
    expected = []
    for page_id, _, html, *_ in pages():
        body = (html or "").encode()
        revisit = page_id in (3, 4)
        expected.append(
            (str(page_id or ""), "revisit" if revisit else "response", warc.RECORD_ID + "9" if revisit else None, len(body), hashlib.sha1(body).hexdigest(), None if revisit else body)
        )
    assert sorted(map(str, got)) == sorted(map(str, expected))
    assert {r.url for r in found if r.record_id.endswith(":5")} == {"http://site.test/%C3%BC%20b%0D%0AEvil:%201"}
    light = warc.read_warc(spark, path, keep_payload=False).collect()
    assert sorted((r.record_id, r.payload_bytes) for r in light) == sorted((r.record_id, r.payload_bytes) for r in found)
    assert all(r.payload is None for r in light)


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_warc(spark.createDataFrame([], SCHEMA), path)
    assert warc.read_warc(spark, path).count() == 0


def test_reading_goes_on_after_damage():
    rng = random.Random(1)
    bodies = [rng.randbytes(3000) for _ in range(4)]
    members = [warc.warc_record(i, None, b, None, "2024-01-01T00:00:00Z") for i, b in enumerate(bodies)]
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 255
    found = list(warc.warc_records(b"".join([members[0], bytes(broken), members[2], members[3][:-200]])))
    assert [r[6] for r in found if r[7] is None] == [bodies[0], bodies[2]]
    assert sum(r[7] is not None for r in found) >= 2


def test_records_of_other_writers():
    body = b"key: value"
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/warc-fields\r\nContent-Length: 10\r\n\r\n" + body + b"\r\n\r\n"
    wrong = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nContent-Length: 10\r\n\r\n" + body + b"\r\n\r\n"
    cut = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 99\r\n\r\n" + body + b"\r\n\r\n"
    found = list(warc.warc_records(b"".join(map(gzip.compress, (info, wrong, cut, info)))))
    assert [(r[0], r[6], r[7] is None) for r in found if r[0]] == [("warcinfo", body, True), ("resource", body, False), ("warcinfo", body, True)]
    assert found[0][4] == hashlib.sha1(body).hexdigest()
