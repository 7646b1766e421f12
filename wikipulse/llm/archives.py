"""Conversion of legacy ARC web archives to WARC.

An ARC file declares its version and the fields of its header lines in a first record. Each
header line ends with the length of what follows, so payloads may hold anything. The
converter keeps the captured bytes and derives what WARC adds: record ids, ISO timestamps,
record types and digests. The ids depend only on the source file and the place in it, so a
repeated task writes the same records.

WARC files are sequences of gzip members, one for each record. ARC files may also be plain,
or hold many records in a member.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wikipulse.llm.storage import stored

#: Uncompressed bytes of records after which a new file begins.
FILE_BYTES = 16 << 20
#: Smaller payloads are stored again rather than referred to.
REVISIT_BYTES = 100
_SLICE = 4096
#: A header line after any line ends.
_LINE = re.compile(rb"[\r\n]*([^\n]+)\n?")
_META = "source string, record_id string, url string, date string, rank long, http_head binary, payload_digest string, payload_bytes long"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def gzip_members(data: bytes) -> Iterator[bytes]:
    """The content of each gzip member of a file."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(31), []
        # A member leaves the rest of its last slice over, not the rest of the file.
        while at < len(view) and not unpacker.eof:
            parts.append(unpacker.decompress(view[at:at + _SLICE]))
            at += _SLICE
        at = min(at, len(view)) - len(unpacker.unused_data)
        yield b"".join(parts) + unpacker.flush()
        while at < len(view) and not view[at]:
            at += 1


def write_files(files: DataFrame, path: str) -> None:
    """Write each row of the binary column ``content``, which ends in a gzip member of under
    16 MB, as a file of its own.

    Spark's text writer commits whole tasks, on any file system it knows. It ends every row
    with a separator. A gzip member ends with the high byte of its length, which is zero for
    these sizes, so that byte is left to the writer.
    """
    (files.select(F.expr("CAST(substring(content, 1, octet_length(content) - 1) AS STRING)"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def _closed(members: list[bytes], last_size: int) -> bytes:
    return b"".join(members) + (gzip_member(b"") if last_size >> 24 else b"")


def pack_files(head: bytes, records: Iterable[bytes | tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
    """Batches with one file (``content``) each: ``head`` and records up to ``FILE_BYTES``.

    A record is its bytes, or a finished gzip member with the size of its content."""
    members, total, size = [], 0, 0
    for record in records:
        member, size = record if isinstance(record, tuple) else (gzip_member(record), len(record))
        members.append(member)
        total += size
        if total >= FILE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array([_closed([gzip_member(head), *members], size)], pa.binary())], names=["content"])
            members, total = [], 0
    if members:
        yield pa.RecordBatch.from_arrays([pa.array([_closed([gzip_member(head), *members], size)], pa.binary())], names=["content"])


def parse_arc(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Number, header fields and block of each capture in an ARC file of version 1 or 2.

    The file is plain or a sequence of gzip members with any number of records each. The
    declared length is the last field; an address with spaces takes what the others leave. A
    record cut short by the end of its member is kept as far as it goes. What follows a
    record without being a header line is skipped up to the end of the member.
    """
    fields = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    number = 0
    for member in gzip_members(data) if data.startswith(b"\x1f\x8b") else [data]:
        at = 0
        while line := _LINE.match(member, at):
            parts = line[1].decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
            version = line[1].startswith(b"filedesc://")
            if at and not version and not (len(parts) == len(fields) and parts[-1].strip().isdecimal()):
                break
            at = line.end() + int(parts[-1])
            block = member[line.end():at]
            if version:
                fields = block.decode("utf-8", "replace").splitlines()[1].split(" ")
            else:
                yield number, dict(zip(fields, parts, strict=True)), block
            number += 1


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def http_field(head: bytes, name: str) -> str | None:
    """The value of an HTTP header field, or None."""
    for line in head.decode("latin-1").split("\r\n")[1:]:
        key, _, value = line.partition(":")
        if key.lower() == name.lower():
            return value.strip()
    return None


def warc_record(fields: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a WARC file."""
    for member in gzip_members(data):
        if not member:
            continue
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[:int(fields["Content-Length"])]


def _digest_field(digest: str) -> str:
    return f"sha256:{digest}"


def _captures(spark: SparkSession, path: str, rank_field: str | None, with_records: bool) -> DataFrame:
    """One row per capture of the ARC files, ``with_records`` also its finished response record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                source, rows = name.as_py().rpartition("/")[2], []
                for number, header, block in parse_arc(content.as_py()):
                    head, payload = _split_http(block)
                    digest, stamp = hashlib.sha256(payload).hexdigest(), header["Archive-date"].ljust(14, "0")
                    rank = http_field(head, rank_field) if rank_field else None
                    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{source}#{number}").urn
                    date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
                    row = [source, record_id, header["URL"], date, int(rank) if rank else None, head, digest, len(payload)]
                    if with_records:
                        record = warc_record({"WARC-Type": "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
                                              "WARC-Target-URI": header["URL"], "WARC-IP-Address": header["IP-address"],
                                              "WARC-Payload-Digest": _digest_field(digest),
                                              "Content-Type": "application/http; msgtype=response" if head else header["Content-type"]}, block)
                        row += [gzip_member(record), len(record)]
                    rows.append(row)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    schema = _META + (", record binary, record_bytes long" if with_records else "")
    names = [c.split(" ")[0] for c in schema.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split(" ")[1]] for c in schema.split(", ")]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def convert_arc(spark: SparkSession, source: str, target: str, rank_field: str | None = None) -> None:
    """Convert all ARC files in ``source`` to WARC files in the new folder ``target``.

    Of captures with equal payloads of at least ``REVISIT_BYTES``, the first becomes a
    response and the others revisits of it, without the payload. The first is the one with
    the smallest integer in the HTTP header ``rank_field``, if given, then the earliest, then
    the first by record id. Captures keep their HTTP headers, address and time.
    """
    narrow = _captures(spark, source, rank_field, False).where(F.col("payload_bytes") >= REVISIT_BYTES)
    order = F.struct(F.col("rank").isNull().alias("unranked"), "rank", "date", "record_id", "url")
    first = (narrow.groupBy("payload_digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
             .select("payload_digest", F.col("first.record_id").alias("first_id"), F.col("first.url").alias("first_url"), F.col("first.date").alias("first_date")))
    full = _captures(spark, source, rank_field, True).join(first, "payload_digest", "left")
    again = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("record_id")) & (F.col("payload_bytes") >= REVISIT_BYTES)
    columns = ["record_id", "url", "date", "http_head", "payload_digest", "first_id", "first_url", "first_date"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes | tuple[bytes, int]]:
            for batch in batches:
                for row in (r for k in range(0, batch.num_rows, 256) for r in batch.slice(k, 256).to_pylist()):
                    if row["record"] is not None:
                        yield row["record"], row["record_bytes"]
                        continue
                    yield warc_record({
                        "WARC-Type": "revisit", "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["date"], "WARC-Target-URI": row["url"],
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        "WARC-Payload-Digest": _digest_field(row["payload_digest"]), "WARC-Refers-To": f"<{row['first_id']}>",
                        "WARC-Refers-To-Target-URI": row["first_url"], "WARC-Refers-To-Date": row["first_date"],
                        "Content-Type": "application/http; msgtype=response"}, row["http_head"])

        yield from pack_files(warc_record({"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"), records())

    chosen = full.select(*columns, F.when(~again, F.col("record")).alias("record"), "record_bytes")
    write_files(chosen.mapInArrow(run, "content binary"), target)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits in WARC files: ``record_id``, ``record_type``, ``url``, ``date``,
    ``http_head``, ``payload_digest``, ``payload_bytes`` and ``refers_to``, a record id.

    A response's digest and length are taken from its payload. A revisit has no payload: its
    digest is the declared one, and its length that of the response it refers to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_warc(content.as_py()):
                    kind = fields["WARC-Type"]
                    if kind not in ("response", "revisit"):
                        continue
                    head, payload = _split_http(block)
                    own = kind == "response"
                    rows.append((fields["WARC-Record-ID"].strip("<>"), kind, fields["WARC-Target-URI"], fields["WARC-Date"], head,
                                 hashlib.sha256(payload).hexdigest() if own else fields["WARC-Payload-Digest"].partition(":")[2],
                                 len(payload) if own else None, None if own else fields["WARC-Refers-To"].strip("<>")))
                if rows:
                    kinds = [pa.string()] * 4 + [pa.binary(), pa.string(), pa.int64(), pa.string()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    names = ["record_id", "record_type", "url", "date", "http_head", "payload_digest", "own_bytes", "refers_to"]
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "record_id string, record_type string, url string, date string, http_head binary, payload_digest string, own_bytes long, refers_to string")
    records = stored(records, "archive-records")
    responses = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("own_bytes").alias("first_bytes"))
    return records.join(responses, "refers_to", "left").select(
        "record_id", "record_type", "url", "date", "http_head", "payload_digest", F.coalesce("own_bytes", "first_bytes").alias("payload_bytes"), "refers_to")
