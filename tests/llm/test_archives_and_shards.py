from __future__ import annotations

import base64
import collections
import gzip
import hashlib
import io

import pytest

from salesmart.llm.sharding import assign_shards, fill_table
from salesmart.llm.warc import encode_record, page_number, payload_digest, read_archives, read_records, write_archives


def test_pages_survive_the_round_trip(spark, tmp_path):
    html = {1: "<p>é</p>" * 3000, 2: "same", 9: "same", 5: "same", 3: None, 4: "", 6: "a\r\n\r\nb", 7: "WARC/1.1\r\n"}
    rows = [(i, f"http://x/ä {i}\n" if i % 2 else None, text, "clash") for i, text in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    files = write_archives(pages, str(tmp_path), "2024-01-01T00:00:00Z")
    found = read_archives(spark, files).withColumns({"id": page_number("record_id"), "of": page_number("refers_to")}).collect()
    assert {r.id: r.of for r in found if r.record_type == "revisit"} == {2: 9, 5: 9, 3: 4}
    for r in found:
        payload = (html[r.id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), payload_digest(payload))
        assert r.payload == (None if r.record_type == "revisit" else payload)
        assert r.target_uri == (f"http://x/ä%20{r.id}%0A" if r.id % 2 else None)
    large_only = read_archives(spark, write_archives(pages, str(tmp_path), "2024-01-01T00:00:00Z", 5), payloads=False)
    assert large_only.where("record_type = 'revisit'").count() == 0
    assert read_archives(spark, write_archives(pages.limit(0), str(tmp_path), "2024-01-01T00:00:00Z")).count() == 0


def member(http: bytes, payload: bytes, *fields: str) -> bytes:
    """A made-up record as other writers store it."""
    block = http + b"\r\n\r\n" + payload
    head = ["WARC/1.0", "WARC-Type: response", "WARC-Record-ID: <urn:x:1>", *fields, f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_archives_of_other_writers():
    http, payload = b"HTTP/1.1 200 OK", "é<p>".encode()
    sha256, md5 = hashlib.sha256(payload), hashlib.md5(payload)
    good = [
        member(http, payload, "Content-Type: application/http; msgtype=response"),
        member(http, payload, f"WARC-Payload-Digest: sha256:{sha256.hexdigest()}"),
        member(http, payload, f"WARC-Payload-Digest: SHA-256:{base64.b32encode(sha256.digest()).decode().lower()}"),
        member(http, payload, f"WARC-Payload-Digest: md5:{md5.hexdigest()}", "WARC-Block-Digest: unknown:abc"),
        member(http + b"\r\nServer: caf\xe9", payload),
        member(http + b"\r\nContent-Length: 7\r\nContent-Encoding: gzip", payload),
        member(http + b"\r\nTransfer-Encoding: chunked", payload, f"WARC-Payload-Digest: sha1:{payload_digest(b'whole')}"),
    ]
    found = list(read_records(io.BytesIO(b"".join(good))))
    assert [(record.payload, record.payload_bytes) for record in found] == [(payload, len(payload))] * len(good)
    dns = member(b"20240101", b"example.org. 300 IN A 192.0.2.1", "Content-Type: text/dns")
    assert next(read_records(io.BytesIO(dns))).payload.startswith(b"20240101")
    for wrong in (f"sha256:{'0' * 64}", f"md5:{'0' * 32}", f"sha1:{payload_digest(b'other')}"):
        with pytest.raises(ValueError, match="payload digest"):
            list(read_records(io.BytesIO(member(http, payload, f"WARC-Payload-Digest: {wrong}"))))


def test_damaged_archives_fail():
    member = encode_record("1", None, b"payload", payload_digest(b"payload"), None, "2024-01-01T00:00:00Z")
    assert [r.payload for r in read_records(io.BytesIO(member * 3))] == [b"payload"] * 3
    plain = gzip.decompress(member)
    for broken in (
        member[:-9],
        gzip.compress(plain.replace(b"\r\n\r\npayload", b"\r\n\r\npayl0ad")),
        gzip.compress(plain[:-6]),
        gzip.compress(b"no record"),
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(member + broken)))


def test_shards_own_equal_shares_and_mostly_keep_them():
    names = [f"s{i}" for i in range(10)]
    before, after = fill_table(names, 5003), fill_table(names[:-1], 5003)
    counts = collections.Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 5003
    other = names[::-1]
    assert [names[i] for i in before] == [other[i] for i in fill_table(other, 5003)]
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            fill_table(wrong)
    with pytest.raises(ValueError):
        fill_table(names, 5000)


def test_documents_get_one_shard_by_id(spark):
    rows = spark.createDataFrame([(i % 500, "t", 99) for i in range(1000)] + [(None, None, 1)] * 2, "doc_id long, text string, Shard int")
    placed = assign_shards(rows, ["a", "b", "c"])
    assert placed.columns == ["doc_id", "text", "shard", "shard_name"]
    assert placed.count() == 1002
    assert placed.groupBy("doc_id").agg({"shard": "min", "shard_name": "approx_count_distinct"}).count() == 501
    assert placed.select("doc_id", "shard").distinct().count() == 501
    assert {r["count"] > 250 for r in placed.groupBy("shard").count().collect()} == {True}
