"""Legacy web archives (ARC, versions 1 and 2) converted to WARC.

An ARC file opens with a version block; each record is a header line, whose fields depend on
that version, and as many bytes as it declares. WARC wants more than that line says, so
record identifiers, ISO timestamps, record types and digests are derived. A payload that
was stored before becomes a revisit of its first record.

The WARC files are written by Spark's text writer, with the two line ends that close a WARC
record as its separator. So they are committed like any table, on any file system.
"""

from __future__ import annotations

import gzip
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators.joins import join_small

# Fields of a record's header line; a URL may hold spaces, so lines are split from the right.
ARC_FIELDS = {
    "1": ["uri", "ip", "date", "mime", "length"],
    "2": ["uri", "ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"],
}
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 5000
BATCH_BYTES = 4 << 20

_RECORD = pa.schema([(n, pa.string()) for n in ("record_id", "key", "uri", "ip", "date", "mime", "digest")]
                    + [("head", pa.binary()), ("payload", pa.binary())])
_STORED = pa.schema([(n, pa.string()) for n in ("record_id", "key", "uri", "date", "record_type", "refers_to",
                                                "payload_digest")] + [("payload_bytes", pa.int64())])


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Status line and headers with their blank line, and the payload; no head if not HTTP."""
    end = block.find(b"\r\n\r\n") + 4
    return (block[:end], block[end:]) if block.startswith(b"HTTP/") and end > 3 else (b"", block)


def http_header(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        field, colon, value = line.partition(b":")
        if colon and field.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def arc_records(archive: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Header fields, offset and content of each record after the version block.

    Raises ValueError at a header line that doesn't fit the version, or a record cut short.
    """
    at, fields = 0, ARC_FIELDS["1"]
    while at < len(archive):
        end = archive.find(b"\n", at)
        if end == at:  # blank lines part records
            at += 1
            continue
        line = archive[at:end if end >= 0 else None].decode("utf-8", "replace")
        version_block = line.startswith("filedesc://")
        values = line.rsplit(" ", len(ARC_FIELDS["1"] if version_block else fields) - 1)
        if end < 0 or len(values) != len(ARC_FIELDS["1"] if version_block else fields) or not values[-1].isdigit():
            raise ValueError(f"no ARC header at byte {at}: {line[:80]}")
        content = archive[end + 1:end + 1 + int(values[-1])]
        if len(content) < int(values[-1]):
            raise ValueError(f"the record at byte {at} is cut short")
        if version_block:
            fields = ARC_FIELDS[content.split(b" ", 1)[0].decode()]
        else:
            yield dict(zip(fields, values)), at, content
        at = end + 1 + len(content)


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("payload") or b"") + 500
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def parse_archives(archives: DataFrame, key_header: str | None = None) -> DataFrame:
    """Records of ARC files given as ``path`` and ``content``, as Spark's ``binaryFile`` reads them.

    ``key`` is the HTTP header ``key_header`` of a record, else its file and offset. It gives
    the record's identifier, so converting an archive again gives the same identifiers.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for path, content in zip(*(batch.column(c) for c in ("path", "content"))):
                    for fields, offset, block in arc_records(content.as_py()):
                        head, payload = http_parts(block)
                        key = http_header(head, key_header) if key_header else None
                        key = key if key is not None else f"{path}@{offset}"
                        yield fields | {"key": key, "head": head, "payload": payload,
                                        "digest": payload_digest(payload),
                                        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}>"}

        yield from _in_batches(rows(), _RECORD)

    return archives.select("path", "content").mapInArrow(
        parse, ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'string'}" for f in _RECORD))


def _warc_record(first: Column) -> Column:
    """A WARC record; with ``first``, the identifier of an equal payload's record, a revisit."""
    http = F.length("head") > 0
    kind = F.when(first.isNotNull(), "revisit").when(http, "response").otherwise("resource")
    date = F.date_format(F.to_timestamp("date", "yyyyMMddHHmmss"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    content = F.when(first.isNotNull(), F.col("head")).otherwise(F.concat("head", "payload"))
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": F.col("record_id"), "WARC-Date": date,
        "WARC-Target-URI": F.when(F.col("uri") != "-", F.col("uri")), "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"), "WARC-Refers-To": first,
        "WARC-Profile": F.when(first.isNotNull(), F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        "X-Record-Key": F.col("key"), "X-Payload-Length": F.length("payload").cast("string"),
        "Content-Type": F.when(http, "application/http; msgtype=response").otherwise(F.col("mime")),
        "Content-Length": F.length(content).cast("string"),
    }
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    return F.concat(lines.cast("binary"), F.lit(RECORD_END).cast("binary"), content).cast("string")


def convert_archives(archives: DataFrame, folder: str, key_header: str | None = None) -> None:
    """Write the records of ARC files as compressed WARC files under ``folder``.

    Of records with equal payloads, empty ones included, that with the least key (by number,
    where keys are numbers) keeps the payload; the others revisit it.
    """
    records = parse_archives(archives, key_header)
    order = F.struct(F.expr("try_cast(key as bigint)"), "key")
    firsts = (records.groupBy("digest").agg(F.min_by("record_id", order).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    first = F.when(F.col("first") != F.col("record_id"), F.col("first"))
    (join_small(records, firsts, "digest", "left").select(_warc_record(first))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def warc_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and content of each record of an open WARC file."""
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of compressed WARC files: identifiers, type and payload.

    Digest and length are those of the payload read, and for revisits, which have none, those
    that the record states.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for content in batch.column(0):
                    file = io.BufferedReader(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())), 1 << 20)
                    for fields, block in warc_records(file):
                        revisit = fields["warc-type"] == "revisit"
                        payload = http_parts(block)[1]
                        yield {"record_id": fields["warc-record-id"], "key": fields["x-record-key"],
                               "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
                               "record_type": fields["warc-type"], "refers_to": fields.get("warc-refers-to"),
                               "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit
                               else payload_digest(payload),
                               "payload_bytes": int(fields["x-payload-length"]) if revisit else len(payload)}

        yield from _in_batches(rows(), _STORED)

    return (spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        read, ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else 'string'}" for f in _STORED)))
