"""Web archives: writing pages as WARC files and reading such files back.

Every record is a gzip member of its own. A page whose payload another page also has is
written as a revisit, which names the page that keeps the payload. The reader goes
through a file once, inflating piece by piece, frames each record by its stated length
and checks its digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote_from_bytes

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.tables import utf8_values

_CHUNK = 1 << 16
#: Payload bytes handed on at a time.
_BATCH_BYTES = 8 << 20
_PAGE_URI = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.arrow_udf(T.StringType())
def _digests(text: pa.Array) -> pa.Array:
    return pa.array([payload_digest(value) for value in utf8_values(text)], pa.string())


@dataclass(frozen=True)
class Record:
    """One record: its named fields (names in lower case), and the page's payload, which
    only a response has. ``payload_bytes`` is the payload's length as stored; a revisit, which
    stores none, states the full length in its HTTP header."""

    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int


def _differs(digest: str | None, data: bytes) -> bool:
    """Whether data certainly has another digest than the one stated, such as ``sha1:...`` in
    base32 or hexadecimal. None, an unknown kind or another notation proves nothing."""
    kind, _, value = (digest or "").partition(":")
    kind = kind.strip().lower().replace("-", "")
    if kind not in hashlib.algorithms_guaranteed or kind.startswith("shake"):
        return False
    own = hashlib.new(kind, data).digest()
    forms = {len(form): form for form in (own.hex().upper(), base64.b32encode(own).decode().rstrip("="))}
    value = value.strip().upper().rstrip("=")
    return len(value) in forms and forms[len(value)] != value


def _fields(head: bytes) -> dict[str, str]:
    # Sites send header bytes of any encoding; those that are no UTF-8 are marked as unknown.
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def encode_record(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One page as a gzip member: a response, or a revisit of page ``refers_to``."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_PAGE_URI}{page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        # White space and control characters would end the field.
        safe = re.sub(rb"[\x00-\x20\x7F]", lambda m: quote_from_bytes(m[0]).encode(), url.encode())
        head.append(f"WARC-Target-URI: {safe.decode()}")
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{_PAGE_URI}{refers_to}>")
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _decode(data: bytes) -> Record:
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    fields = _fields(head)
    length = int(fields["content-length"])
    block, end = rest[:length], rest[length:]
    if len(block) != length or end != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} is not as long as it says")
    if _differs(fields.get("warc-block-digest"), block):
        raise ValueError(f"record {fields.get('warc-record-id')} does not match its block digest")
    if "http" not in fields.get("content-type", "http").lower():
        return Record(fields, block if fields["warc-type"] == "response" else None, len(block))
    http, _, payload = block.partition(b"\r\n\r\n")
    sent = _fields(http)
    if fields["warc-type"] != "response":
        size = sent.get("content-length", "")
        return Record(fields, None, int(size) if size.isdecimal() else len(payload))
    # The payload of a transfer in chunks is another one than the bytes stored here.
    if "transfer-encoding" not in sent and _differs(fields.get("warc-payload-digest"), payload):
        raise ValueError(f"record {fields.get('warc-record-id')} does not match its payload digest")
    return Record(fields, payload, len(payload))


def read_records(stream) -> Iterator[Record]:
    """The records of an archive, one gzip member after another; a damaged one fails.

    Archives of any writer are read: digests may be missing or of any kind, HTTP headers may
    be in any encoding, and a stated HTTP length need not be that of the stored body. Only the record at hand is in memory.
    """
    waiting = stream.read(_CHUNK)
    while waiting:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not waiting:
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(waiting))
            waiting = inflate.unused_data if inflate.eof else stream.read(_CHUNK)
        yield _decode(b"".join(parts))
        waiting = waiting or stream.read(_CHUNK)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local paths as file:/folder.
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    least_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> list[str]:
    """Write one record per page into new files of a shared folder; returns the files.

    Among equal payloads of at least ``least_revisit_bytes`` bytes, the page with the
    largest id keeps the payload and the others revisit it; rows that repeat that id keep
    it too. A null payload is empty, a null URL is left out, and a null id is written as
    an empty one. ``date`` (such as 2024-05-01T00:00:00Z) is the date of all records.

    A task writes its file under a name of its own and then moves it into place, so a task
    that runs again replaces its file whole.
    """
    run = f"{folder.rstrip('/')}/warc-{uuid.uuid4().hex}"
    rows = pages.select(
        F.col(id_column).alias("page"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"),
    ).withColumn("digest", _digests("payload"))
    keepers = (
        rows.where(F.octet_length("payload") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("keeper"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "keeper")
    )
    small = F.octet_length("payload") < least_revisit_bytes
    ready = rows.join(keepers, "digest", "left").select(
        F.coalesce(F.col("page").cast("string"), F.lit("")),
        "url",
        "payload",
        "digest",
        F.when(~small & ~F.col("page").eqNullSafe(F.col("keeper")), F.col("keeper").cast("string")),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        task = TaskContext.get()
        system, path = _open(run)
        system.create_dir(path, recursive=True)
        name, attempt = f"part-{task.partitionId():05d}.warc.gz", f"{path}/.{task.taskAttemptId()}"
        with system.open_output_stream(attempt, compression=None) as out:
            while batch is not None:
                page, url, _, digest, refers_to = (column.to_pylist() if i != 2 else None for i, column in enumerate(batch.columns))
                for fields in zip(page, url, utf8_values(batch.column(2)), digest, refers_to):
                    out.write(encode_record(*fields, date))
                batch = next(batches, None)
        system.move(attempt, f"{path}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([f"{run}/{name}"])], names=["file"])

    # One name per task comes back, however many pages there are.
    return sorted(row.file for row in ready.mapInArrow(write, "file string").collect())


def read_archives(spark: SparkSession, files: list[str], payloads: bool = True) -> DataFrame:
    """The records of WARC files, each file read from start to end by one task.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and, unless ``payloads`` is false, ``payload``
    (null for revisits). Digests are checked either way.
    """
    schema = pa.schema(
        [(name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
        + [("payload_bytes", pa.int64())]
        + [("payload", pa.binary())] * payloads
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            system, path = _open(files[number])
            rows, size = [], 0
            with system.open_input_stream(path, compression=None) as stream:
                for record in read_records(stream):
                    named = record.fields.get
                    row = [
                        named("warc-record-id", "").strip("<>"),
                        named("warc-type"),
                        named("warc-target-uri"),
                        named("warc-refers-to", "").strip("<>") or None,
                        named("warc-payload-digest", "").removeprefix("sha1:") or None,
                        record.payload_bytes,
                    ]
                    rows.append([*row, record.payload] if payloads else row)
                    size += 200 + (len(record.payload or b"") if payloads else 0)
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    kinds = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long"
    numbers = spark.range(0, len(files), 1, max(1, len(files)))
    return numbers.mapInArrow(read, kinds + ", payload binary" * payloads)


def page_number(uri: str) -> Column:
    """The integer page id that a record's name or reference holds."""
    return F.expr(f"try_cast(replace({uri}, '{_PAGE_URI}', '') as long)")
