"""Conversion of legacy ARC web archives to WARC, and a reader for WARC.

An ARC file opens with a version block, whose last line names the fields of
every later header line; each capture is such a line and as many bytes as it
declares. The converter follows the declared lengths, so text inside a page that
looks like a header is never taken for one, and gives every capture what WARC
asks for and ARC lacks: an id, a type, an ISO date, and digests. A payload that
was captured before becomes a revisit record, which names the first capture in
place of repeating the bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from spendmap.llm.storage import stored

# What the fields of a header line look like; URIs and types may hold blanks.
FIELD_PATTERNS = {"URL": rb"(.*)", "Content-type": rb"(.*)", "Archive-date": rb"(\d{8,14})", "Archive-length": rb"(\d+)"}
VERSION_LINE = re.compile(rb"(filedesc://.*) (\S+) (\d{8,14}) (\S+) (\d+)\r?\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
# Archives are large and read seldom; the fastest level costs a few more bytes and half the time.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
OUTPUT_BYTES = 8 << 20
BROKEN_STREAM = (EOFError, gzip.BadGzipFile, zlib.error)


@dataclass
class Capture:
    """One record of an ARC file; ``kind`` is ``filedesc``, ``capture`` or ``damaged``."""

    kind: str
    offset: int
    content: bytes
    uri: str = ""
    ip: str = ""
    date: str = ""
    mime: str = ""
    truncated: bool = False

    def split(self) -> tuple[bytes, bytes]:
        """HTTP head, if there is one, and payload."""
        if not self.content.startswith(b"HTTP/"):
            return b"", self.content
        end = re.search(rb"\r?\n\r?\n", self.content)
        return (self.content[: end.end()], self.content[end.end() :]) if end else (self.content, b"")


def open_archive(content: pa.Buffer) -> io.BufferedIOBase:
    """Stream over an archive's bytes, unpacked if they are gzip members."""
    stream = io.BufferedReader(pa.BufferReader(content))
    return gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream


def iso_date(digits: str, otherwise: str) -> str:
    """``yyyymmdd[hh[mm[ss]]]`` as an ISO date in UTC."""
    try:
        return datetime.strptime(digits.ljust(14, "0"), "%Y%m%d%H%M%S").isoformat() + "Z"
    except ValueError:
        return otherwise


def read_captures(stream: io.BufferedIOBase) -> Iterator[Capture]:
    """The records of an ARC file in order, with whatever lies between them as ``damaged`` ones."""
    header, names, started = None, [], "1970-01-01T00:00:00Z"
    skipped, offset = b"", 0
    try:
        while line := stream.readline():
            start, offset = offset, offset + len(line)
            if opening := VERSION_LINE.fullmatch(line):
                block = stream.read(int(opening[5]))
                offset += len(block)
                lines = block.splitlines()
                names = lines[1].decode(errors="replace").split() if len(lines) > 1 else []
                header = re.compile(rb" ".join(FIELD_PATTERNS.get(n, rb"(\S+)") for n in names) + rb"\r?\n")
                started = iso_date(opening[3].decode(), started)
                yield Capture("filedesc", start, block, opening[1].decode(errors="replace"), date=started)
                continue
            fields = header and names and header.fullmatch(line)
            if not fields:
                skipped += line if line.strip() or skipped else b""
                continue
            if skipped:
                yield Capture("damaged", start - len(skipped), skipped, date=started)
                skipped = b""
            values = dict(zip(names, (f.decode(errors="replace") for f in fields.groups())))
            length = int(values["Archive-length"]) if "Archive-length" in values else 0
            content = stream.read(length)
            offset += len(content)
            yield Capture(
                "capture",
                start,
                content,
                values.get("URL", ""),
                values.get("IP-address", ""),
                iso_date(values.get("Archive-date", ""), started),
                values.get("Content-type", ""),
                len(content) < length,
            )
    except BROKEN_STREAM:
        skipped += b"[unreadable from here]"
    if skipped:
        yield Capture("damaged", offset, skipped, date=started)


def record_id(archive: str, capture: Capture) -> str:
    """An id that is the same whenever the same archive is converted."""
    place = "\n".join([archive, str(capture.offset), capture.uri, capture.date])
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha256(place.encode()).digest()[:16], version=4)}>"


def warc_record(archive: str, capture: Capture, original: dict | None) -> bytes:
    """The WARC record of a capture, without the blank lines that end it.

    ``original`` holds id, URI and date of the first capture of the same payload.
    """
    head, payload = capture.split()
    block, mime, digest = capture.content, capture.mime or "application/octet-stream", None
    if capture.kind == "filedesc":
        kind, mime = "warcinfo", "application/warc-fields"
        block = f"format: WARC File Format 1.0\r\ndescription: converted from {capture.uri}\r\n".encode()
    elif capture.kind == "damaged":
        kind, mime = "metadata", "application/octet-stream"
    else:
        kind = "response" if head else "resource"
        digest = hashlib.sha256(payload).hexdigest()
    if head:
        mime = "application/http; msgtype=response"
    fields = {
        "WARC-Type": "revisit" if original else kind,
        "WARC-Record-ID": record_id(archive, capture),
        "WARC-Date": capture.date,
    }
    if capture.kind == "capture":
        fields |= {"WARC-Target-URI": capture.uri, "WARC-Payload-Digest": f"sha256:{digest}"}
        if capture.ip not in ("", "-", "0.0.0.0"):
            fields["WARC-IP-Address"] = capture.ip
        if capture.truncated:
            fields["WARC-Truncated"] = "unspecified"
    if original:
        block = head
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["uri"],
            "WARC-Refers-To-Date": original["date"],
        }
    fields |= {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": mime,
        "Content-Length": str(len(block)),
    }
    return "\r\n".join(["WARC/1.0", *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode() + block


def _per_archive(files: DataFrame, schema: str, read: Callable[[dict, io.BufferedIOBase], Iterator[tuple]]) -> DataFrame:
    """Apply ``read`` to each file's other columns and stream; rows leave in batches of bounded size."""
    names = [part.strip().split()[0] for part in schema.split(",")]
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, t.type) for v, t in zip(zip(*rows), arrow)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for k in range(files.num_rows):
                others = {n: files.column(n)[k].as_py() for n in files.schema.names if n != "content"}
                rows, size = [], 0
                for row in read(others, open_archive(files.column("content")[k].as_buffer())):
                    rows.append(row)
                    size += 200 + sum(len(v) for v in row if isinstance(v, bytes))
                    if size > OUTPUT_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return files.mapInArrow(run, schema)


def _archive_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def convert_archives(spark: SparkSession, source: str, target: str, revisit_bytes: int = 100) -> None:
    """Convert all ARC files under ``source``, gzipped or not, to gzipped WARC files in the new folder ``target``.

    Of captures with the same payload of at least ``revisit_bytes`` bytes, the
    earliest (then the one with the smallest URI, then id) is kept whole and the
    others become revisit records. Shorter payloads are always repeated.

    Captures with an HTTP head become responses, others resources, and the
    version block a warcinfo record. Bytes that belong to no capture are kept as
    metadata records; a capture cut off by the end of its file is marked as
    truncated. Ids depend only on the archive's file name and the capture's
    place in it. A folder without archives gives an empty one.

    Files are read twice: for the digests, then for the records. Only places,
    names and digests are shuffled; each task needs memory for the largest file.
    """
    files = _archive_files(spark, source)

    def digests(file: dict, stream: io.BufferedIOBase) -> Iterator[tuple]:
        for capture in read_captures(stream):
            payload = capture.split()[1]
            if capture.kind == "capture" and len(payload) >= revisit_bytes:
                name = file["path"].rsplit("/", 1)[-1]
                digest = hashlib.sha256(payload).digest()
                yield file["path"], capture.offset, digest, capture.date, capture.uri, record_id(name, capture)

    schema = "path string, offset long, digest binary, date string, uri string, record_id string"
    captures = stored(_per_archive(files, schema, digests), "web-archive-digests")
    first = captures.groupBy("digest").agg(
        F.min(F.struct("date", "uri", "record_id")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    repeats = captures.join(first.where("copies > 1"), "digest").where(F.col("record_id") != F.col("first.record_id"))
    repeats = repeats.groupBy("path").agg(F.collect_list(F.struct("offset", "first")).alias("repeats"))

    def records(file: dict, stream: io.BufferedIOBase) -> Iterator[tuple]:
        known = {r["offset"]: r["first"] for r in file["repeats"] or []}
        name = file["path"].rsplit("/", 1)[-1]
        for capture in read_captures(stream):
            yield (warc_record(name, capture, known.get(capture.offset)),)

    written = _per_archive(files.join(repeats, "path", "left"), "record binary", records)
    # The text writer copies bytes as they are and puts the separator behind each row.
    lines = written.select(F.col("record").cast("string"))
    lines.write.options(**FAST_GZIP).option("lineSep", RECORD_END).text(target)


def _warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each WARC record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields: dict[str, str] = {}
        name = ""
        while (line := stream.readline()).strip():
            text = line.decode(errors="replace").rstrip("\r\n")
            if text[0] in " \t" and name:
                fields[name] += " " + text.strip()
            else:
                name, _, value = text.partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


RECORD_SCHEMA = (
    "record_id string, record_type string, date string, uri string, refers_to string, "
    "payload_digest string, http_head string, payload binary"
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``, gzipped or not.

    ``payload`` is the block without its HTTP head, and null for revisits. Fields
    that a record lacks are null.
    """

    def read(_: dict, stream: io.BufferedIOBase) -> Iterator[tuple]:
        for fields, block in _warc_records(stream):
            kind = fields.get("warc-type")
            head, payload = Capture("capture", 0, block).split()
            names = ("warc-date", "warc-target-uri", "warc-refers-to", "warc-payload-digest")
            yield (
                fields.get("warc-record-id"),
                kind,
                *(fields.get(n) for n in names),
                head.decode(errors="replace") or None,
                None if kind == "revisit" else payload,
            )

    return _per_archive(_archive_files(spark, path), RECORD_SCHEMA, read)
