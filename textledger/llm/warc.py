"""Web archives (WARC 1.1, one gzip member per record): writer and splittable reader.

Writer: records with equal payloads are stored once. The one with the smallest
id is a ``response``; the others are ``revisit`` records that point to it.

Reader: each task takes a byte range of a file, looks for the gzip magic bytes,
accepts a candidate only if it inflates to a WARC header, and reads every record
that starts inside its range, also past the range's end. So one large archive is
read by many tasks, each record exactly once.

Compressed bytes can hold the magic by chance, which the header check settles.
A payload that itself holds gzip data could show a whole nested record; the
writer breaks up every magic in the data it compresses, so this can't happen in
its own archives.

Nulls: a null payload is an empty one, a null id or address is left out of the
record and comes back null. A record with a null id is a response. Rows that
repeat an id and a payload are all responses. A payload is held in memory whole. No rows give no archive and an
empty result.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textledger.llm.batches import small_steps
from textledger.llm.storage import byte_ranges, filesystem, write_file
from textledger.operators.joins import spread_join

_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20
_ID_PREFIX = "urn:record:"
RECORDS = (
    "record_id string, target_uri string, record_type string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_archives(
    records: DataFrame,
    folder: str,
    *,
    record_id: Column,
    target_uri: Column,
    payload: Column,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write ``records`` as ``*.warc.gz`` files and return their number.

    Payloads of ``min_revisit_bytes`` or more are stored once each; shorter ones always. ``payload`` is binary.
    """
    when = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = records.select(
        record_id.alias("record_id"),
        target_uri.alias("target_uri"),
        F.coalesce(payload, F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    # One row per task and payload leaves the scan, however often a payload occurs.
    shared = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("record_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Copies of a very common payload are dealt over several tasks and so over several archives.
    planned = spread_join(rows, shared, "digest", spread_by="record_id", how="left").select(
        F.col("record_id").cast("string"),
        F.col("target_uri").cast("string"),
        "payload",
        F.when(F.col("original") != F.col("record_id"), F.col("original")).cast("string").alias("refers_to"),
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0

        def members() -> Iterator[bytes]:
            nonlocal written
            for batch in small_steps(batches, "payload"):
                for row in batch.to_pylist():
                    written += 1
                    yield _member(row["record_id"], row["target_uri"], row["payload"], row["refers_to"], when)

        parts = members()
        first = next(parts, None)
        if first is not None:
            write_file(f"{folder}/records-{TaskContext.get().partitionId():06d}.warc.gz", _chain(first, parts))
        yield pa.RecordBatch.from_pydict({"n": pa.array([written], pa.int64())})

    return planned.mapInArrow(write, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0]


def read_archives(spark: SparkSession, pattern: str, *, with_payload: bool = True, range_bytes: int = 32 << 20) -> DataFrame:
    """Every record of the archives that match ``pattern``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32) describe the full payload, for revisits too;
    ``payload`` is null for revisits, and everywhere without ``with_payload``.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows, size = [], 0
                for record in records_in_range(part["path"], part["size"], part["start"], part["stop"]):
                    size += len(record["payload"] or b"")
                    rows.append(record if with_payload else record | {"payload": None})
                    if size > _READ * 4 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return byte_ranges(spark, pattern, range_bytes).mapInArrow(read, RECORDS)


_ARROW = pa.schema(
    [(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORDS.split(", "))]
)


def records_in_range(path: str, size: int, start: int, stop: int) -> Iterator[dict]:
    """Records whose gzip member starts at ``start`` or later and before ``stop``."""
    store, name = filesystem(path)
    with store.open_input_file(name) as file:
        at, buffer, base = start, b"", start
        while at < stop:
            if at - base + len(_MAGIC) > len(buffer):
                buffer, base = file.read_at(min(_READ, size - at), at), at
            found = buffer.find(_MAGIC, at - base)
            if found < 0:
                # The magic may begin in the last two bytes.
                step = max(at + 1, base + len(buffer) - len(_MAGIC) + 1)
                if base + len(buffer) >= size:
                    return
                at, buffer, base = step, b"", step
                continue
            at = base + found
            if at >= stop:
                return
            member = _inflate(file, size, at, buffer[found:])
            if member is None:
                at += 1
            else:
                at, content = member
                yield _parse(content)


def _inflate(file: pa.NativeFile, size: int, at: int, head: bytes) -> tuple[int, bytes] | None:
    """The end and content of the record at ``at``, or None if no WARC header starts there."""
    inflater, content, position = zlib.decompressobj(31), [], at
    data, checked = head, False
    while not inflater.eof:
        if not data:
            if position >= size:
                if checked:
                    raise EOFError(f"the record at byte {at} is cut off")
                return None
            data = file.read_at(min(_READ, size - position), position)
        position += len(data)
        try:
            content.append(inflater.decompress(data))
        except zlib.error:
            if checked:
                raise
            return None
        data = b""
        if not checked:
            begun = b"".join(content)[:7]
            if len(begun) < 7 and not inflater.eof:
                continue
            if begun != b"WARC/1.":
                return None
            checked = True
    return position - len(inflater.unused_data), b"".join(content)


def _parse(content: bytes) -> dict:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    if not fields.get("content-type", "").startswith("application/http"):
        http, payload = b"", block
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "record_id": _unwrap(fields.get("warc-record-id")),
        "target_uri": unquote(fields["warc-target-uri"]) if "warc-target-uri" in fields else None,
        "record_type": fields["warc-type"],
        "refers_to": _unwrap(fields.get("warc-refers-to")),
        "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
        "payload_digest": digest if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload": None if revisit else payload,
    }


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _wrap(record_id: str) -> str:
    return f"<{_ID_PREFIX}{quote(record_id, safe='')}>"


def _unwrap(value: str | None) -> str | None:
    """The id of a record this library wrote, or another archive's id as it stands."""
    inner = (value or "").strip("<>")
    return (unquote(inner.removeprefix(_ID_PREFIX)) if inner.startswith(_ID_PREFIX) else inner) if value else None


def _member(record_id: str | None, uri: str | None, payload: bytes, refers_to: str | None, when: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {when}"]
    if record_id is not None:
        head.append(f"WARC-Record-ID: {_wrap(record_id)}")
    if uri is not None:
        head.append(f"WARC-Target-URI: {quote(uri, safe='')}")
    if refers_to is not None:
        head.append(f"WARC-Refers-To: {_wrap(refers_to)}")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    head.append(f"Content-Length: {len(block)}")
    return _compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def _compress(content: bytes) -> bytes:
    packer, out = zlib.compressobj(3, zlib.DEFLATED, 31), []
    *before, last = content.split(_MAGIC)
    for part in before:
        # Data that doesn't compress is stored as it is: keep its magic bytes apart.
        out += [packer.compress(part + _MAGIC[:1]), packer.flush(zlib.Z_SYNC_FLUSH), packer.compress(_MAGIC[1:])]
    return b"".join([*out, packer.compress(last), packer.flush()])


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest
