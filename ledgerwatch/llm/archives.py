"""Converting legacy ARC web archives to WARC, and reading WARC back.

An ARC file opens with a version block whose last line names the fields of all
header lines that follow; version 1 has five of them, version 2 ten. Each record
is a header line and as many bytes as the line declares. The converter gives
each record what WARC asks for and ARC lacks: an identifier, an ISO timestamp, a
type and SHA-1 digests. Of records with equal payloads only the newest is stored
whole; the others become ``revisit`` records that refer to it.

Files are streamed record by record through their decompressor, and Spark's own
readers and writers move the bytes, so any store that Spark reaches will do.
"""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = ("record_id string, url string, ip string, date string, content_type string, headers map<string,string>, "
                 "head binary, payload binary, payload_bytes bigint, payload_digest string")
WARC_SCHEMA = ("record_id string, type string, url string, date string, refers_to string, headers map<string,string>, "
               "payload binary, payload_bytes bigint, payload_digest string")
BATCH_BYTES = 8 << 20  # payload bytes handed on at a time
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def _open(content: bytes) -> io.BufferedIOBase:
    """A stream of the file's bytes; gzip files may hold one member for each record."""
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def split_http(block: bytes) -> tuple[bytes, bytes, list[tuple[str, str]]]:
    """Head (status line, headers and blank line), payload, and headers by lower-case name; no head without a status line."""
    if not block.startswith(b"HTTP/"):
        return b"", block, []
    end = min((at + len(mark) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0), default=len(block))
    lines = block[:end].decode("utf-8", "replace").splitlines()[1:]
    headers = dict((name.strip().lower(), value.strip()) for name, mark, value in (x.partition(":") for x in lines) if mark)
    return block[:end], block[end:], list(headers.items())


def arc_records(content: bytes, name: str) -> Iterator[dict]:
    """Records of one ARC file. A record cut off by the file's end keeps the bytes there are."""
    stream = _open(content)
    fields: list[str] = []
    number = 0
    while line := stream.readline():
        parts = line.decode("utf-8", "replace").strip().split(" ")
        if len(parts) < 5 or not parts[-1].isdigit():
            continue  # the empty line between records, or rubbish
        block = stream.read(int(parts[-1]))
        if parts[0].startswith("filedesc:"):
            fields = block.decode("utf-8", "replace").strip().split("\n")[-1].lower().split(" ")
            continue
        number += 1
        # Field values hold no blanks, but old crawlers left some in URLs.
        extra = len(parts) - len(fields)
        if fields and extra > 0:
            parts = [" ".join(parts[:extra + 1]), *parts[extra + 1:]]
        record = dict(zip(fields or ["url", "ip-address", "archive-date", "content-type", "archive-length"], parts, strict=False))
        stamp = record.get("archive-date", "").ljust(14, "0")
        head, payload, headers = split_http(block)
        yield {"record_id": f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{name}#{number}')}>", "url": record.get("url"),
               "ip": record.get("ip-address"), "content_type": record.get("content-type"), "headers": headers,
               "date": f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z",
               "head": head, "payload": payload, "payload_bytes": len(payload), "payload_digest": digest(payload)}


def warc_records(content: bytes, name: str) -> Iterator[dict]:
    """Responses and revisits of one WARC file."""
    stream = _open(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        kind = fields["warc-type"]
        if kind not in ("response", "revisit"):
            continue
        _, payload, headers = split_http(block) if fields["content-type"].startswith("application/http") else (b"", block, [])
        whole = kind == "response"
        yield {"record_id": fields["warc-record-id"], "type": kind, "url": fields.get("warc-target-uri"),
               "date": fields["warc-date"], "refers_to": fields.get("warc-refers-to"), "headers": headers,
               "payload": payload if whole else None, "payload_bytes": len(payload) if whole else None,
               "payload_digest": digest(payload) if whole else fields["warc-payload-digest"].removeprefix("sha1:")}


_TYPES = {"headers": pa.map_(pa.string(), pa.string()), "head": pa.binary(), "payload": pa.binary(),
          "payload_bytes": pa.int64()}


def _read(spark: SparkSession, path: str, parse, schema: str, columns: list[str] | None) -> DataFrame:
    names = [part.split(" ")[0] for part in schema.replace("map<string,string>", "map").split(", ")]
    wanted = [n for n in names if columns is None or n in columns]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[n] for r in rows], _TYPES.get(n, pa.string())) for n in wanted], wanted)

        for batch in batches:
            for name, content in zip(*(batch.column(k) for k in range(2)), strict=True):
                for row in parse(content.as_py(), name.as_py().rsplit("/", 1)[-1]):
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 500
                    if size > BATCH_BYTES:
                        yield packed()
                        rows, size = [], 0
        if rows:
            yield packed()

    kept = ", ".join(part for part in schema.split(", ") if part.split(" ")[0] in wanted)
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, kept)


def read_arc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of a folder of ARC files, plain or gzipped, with the columns of ``RECORD_SCHEMA`` or some of them."""
    return _read(spark, path, arc_records, RECORD_SCHEMA, columns)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Responses and revisits of a folder of WARC files, with the columns of ``WARC_SCHEMA`` or some of them.

    A revisit has no payload; its digest is that of the payload it refers to.
    """
    return _read(spark, path, warc_records, WARC_SCHEMA, columns)


def _warc_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record without the two line ends that close it."""
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            revisit = r["refers_to"] is not None
            block = r["head"] + (b"" if revisit else r["payload"])
            fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", r["record_id"]),
                      ("WARC-Date", r["date"]), ("WARC-Target-URI", r["url"]), ("WARC-IP-Address", r["ip"]),
                      ("WARC-Payload-Digest", f"sha1:{r['payload_digest']}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
                      ("WARC-Refers-To", r["refers_to"]), ("WARC-Profile", _REVISIT if revisit else None),
                      ("Content-Type", "application/http; msgtype=response" if r["head"] else r["content_type"] or "unknown"),
                      ("Content-Length", str(len(block)))]
            head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
            out.append(f"WARC/1.1\r\n{head}\r\n".encode() + block)
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, newest: Column | None = None,
                least_revisit_bytes: int = 0) -> None:
    """Write a folder of ARC files as WARC files, gzipped.

    Of records whose payloads are equal and of at least ``least_revisit_bytes``,
    the one with the greatest ``newest`` (an expression over the record's
    columns, by default its date; ties by identifier) is a response and the
    others revisit it. Each file holds about as much as a file that was read.
    """
    newest = F.col("date") if newest is None else newest
    slim = read_arc(spark, arc_path, ["record_id", "date", "url", "headers", "payload_bytes", "payload_digest"]).filter(
        F.col("payload_bytes") >= least_revisit_bytes).select("record_id", "payload_digest", newest.alias("newest"))
    kept = slim.groupBy("payload_digest").agg(
        F.max_by("record_id", F.struct("newest", "record_id")).alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = slim.select("record_id", "payload_digest").join(kept, "payload_digest").filter(
        F.col("record_id") != F.col("refers_to")).select("record_id", "refers_to")
    records = read_arc(spark, arc_path).drop("headers", "payload_bytes").join(revisits, "record_id", "left")
    (records.mapInArrow(_warc_bytes, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(warc_path))


def archived_payloads(spark: SparkSession, warc_path: str, label: str) -> DataFrame:
    """What a folder of WARC files says about each record's payload.

    ``label`` is an HTTP header that names the record. Returns it with
    ``payload_bytes, payload_digest, record_type, refers_to``, the last being the
    label of the response that a revisit refers to.
    """
    records = read_warc(spark, warc_path, ["record_id", "type", "refers_to", "headers", "payload_bytes", "payload_digest"])
    records = records.withColumn("label", F.col("headers")[label.lower()])
    targets = records.filter(F.col("type") == "response").select(
        F.col("record_id").alias("refers_to"), F.col("label").alias("target"), F.col("payload_bytes").alias("target_bytes"))
    return records.join(targets, "refers_to", "left").select(
        "label", F.coalesce("payload_bytes", "target_bytes").alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"), F.col("target").alias("refers_to"))
