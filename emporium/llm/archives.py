"""Conversion of legacy ARC archives to WARC.

ARC files open with a version block whose second line says which fields each record header
has; records follow by their declared length. WARC identifiers, times, types and digests are
made from them. Archives are gzip files, each read by one task as a stream, so memory holds
one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
# Fields of a record header after the URL, by ARC version.
# URL, IP address, date, what stands between, and length of a record.
ARC_HEADER = re.compile(r"(.+?) ([0-9A-Fa-f.:]+) (\d{4,}) (.*) (\d+)")
# Fields between media type and length: result code, checksum, location, offset and file name.
EXTRA_FIELDS = {"1": 0, "2": 5}
EARLIEST = "00000101000000"
CAPTURE = "record_id string, url string, ip string, date string, mime string, truncated boolean, http binary, payload binary, payload_digest string"
WARC_RECORD = (
    "record_id string, record_type string, url string, date string, refers_to string, payload_digest string, "
    "http binary, payload binary, payload_bytes long, intact boolean"
)


class ArchiveStream:
    """One file as a stream, from its lines without their ends."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.rest, self.at = lines, b"", 0

    def _more(self) -> bool:
        if not self.rest:
            line = next(self.lines, None)
            if line is None:
                return False
            self.rest = line + b"\n"
        return True

    def readline(self) -> bytes:
        """The rest of the current line with its end; empty at the end of the file."""
        if not self._more():
            return b""
        line, self.rest = self.rest, b""
        self.at += len(line)
        return line

    def read(self, size: int) -> bytes:
        """As many bytes, or fewer at the end of the file."""
        parts = []
        while size > 0 and self._more():
            part, self.rest = self.rest[:size], self.rest[size:]
            size -= len(part)
            self.at += len(part)
            parts.append(part)
        return b"".join(parts)


def digest_of(content: bytes) -> str:
    """SHA-1 in base 32, the usual form in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its blank line, and payload; a block of another protocol is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, end, payload = block.partition(b"\r\n\r\n")
    return head + end, payload


def arc_records(name: str, stream: ArchiveStream) -> Iterator[tuple]:
    """Rows of CAPTURE from one ARC file.

    ``name`` is the file's whole path; record ids come from it and the record's place. Media types
    may hold spaces, and shorter dates are filled up to their earliest second. A record that ends
    before its declared length is kept and marked truncated. Lines that are no record header,
    where one should stand, are skipped.
    """
    extra = 0
    while line := stream.readline():
        start = stream.at - len(line)
        if line.startswith(b"filedesc://"):
            version = stream.read(int(line.split()[-1])).split(None, 1)
            extra = EXTRA_FIELDS.get(version[0].decode(), 0) if version else 0
            continue
        header = ARC_HEADER.fullmatch(line.decode("utf-8", "replace").rstrip("\r\n"))
        if not header:
            continue
        url, ip, date, rest, size = header.groups()
        mime = rest.rsplit(" ", extra)[0] if extra else rest
        date = (date + EARLIEST[len(date):])[:len(EARLIEST)]
        size = int(size)
        block = stream.read(size)
        http, payload = split_http(block)
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}>"
        yield (record_id, url, ip, date, mime, len(block) < size, http, payload, digest_of(payload))


def warc_records(name: str, stream: ArchiveStream) -> Iterator[tuple]:
    """Rows of WARC_RECORD from one WARC file. ``intact`` tells whether a stored payload has its digest."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := stream.readline()).strip():
            field, _, value = line.decode("utf-8", "replace").partition(":")
            header[field.strip().lower()] = value.strip()
        http, payload = split_http(stream.read(int(header.get("content-length", 0))))
        digest = header.get("warc-payload-digest", "").removeprefix("sha1:")
        revisit = header.get("warc-type") == "revisit"
        yield (
            header.get("warc-record-id"), header.get("warc-type"), header.get("warc-target-uri"), header.get("warc-date"),
            header.get("warc-refers-to"), digest, http, None if revisit else payload, None if revisit else len(payload),
            None if revisit else digest_of(payload) == digest,
        )


def _read(spark: SparkSession, path: str, schema: str, records: Callable, batch_bytes: int = 1 << 22) -> DataFrame:
    """Records of the gzip archives under ``path``.

    Lines of a file reach the task in order, as gzip files aren't split.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = (pair for frame in frames for pair in zip(frame["file"], frame["line"]))
        rows, held = [], 0
        for file, own in groupby(lines, key=lambda pair: pair[0]):
            for row in records(file, ArchiveStream(line for _, line in own)):
                rows.append(row)
                held += sum(len(v) for v in row if isinstance(v, bytes))
                if held > batch_bytes or len(rows) >= 5000:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=names)

    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.input_file_name().alias("file"), F.col("value").cast("binary").alias("line")).mapInPandas(parse, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures stored in ARC files of version 1 or 2 (columns of CAPTURE)."""
    return _read(spark, path, CAPTURE, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files (columns of WARC_RECORD)."""
    return _read(spark, path, WARC_RECORD, warc_records)


def http_field(http: Column, name: str) -> Column:
    """Value of an HTTP header field; NULL if it is absent or empty."""
    return F.nullif(F.regexp_extract(http.cast("string"), rf"(?i)\r\n{re.escape(name)}: *([^\r\n]*)", 1), F.lit(""))


def mark_revisits(captures: DataFrame, order: Column) -> DataFrame:
    """Add ``refers_to``: the record that stores the same payload, NULL for that record itself.

    Among equal payloads the capture that is first by ``order``, then by record id, stores it.
    """
    first = captures.groupBy(F.col("payload_digest").alias("_digest")).agg(F.min(F.struct(order, "record_id")).alias("_first"))
    stored = F.col("_first.record_id")
    return (
        captures.join(first, F.col("payload_digest") == F.col("_digest"))
        .withColumn("refers_to", F.when(stored != F.col("record_id"), stored))
        .drop("_digest", "_first")
    )


def write_warc(captures: DataFrame, path: str) -> None:
    """Write captures with ``refers_to`` as gzip WARC files, one for each partition.

    HTTP captures become response records, or revisit records without payload where
    ``refers_to`` is set; others become resource records.
    """
    revisit = F.col("refers_to").isNotNull()
    kind = F.when(revisit, "revisit").when(F.octet_length("http") > 0, "response").otherwise("resource")
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")

    def field(name: str, value: Column, given: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
        return line if given is None else F.when(given, line).otherwise("")

    header = F.concat(
        F.lit(f"WARC/1.0{CRLF}"),
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", date),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-IP-Address", F.col("ip"), F.regexp_like("ip", F.lit("[1-9a-fA-F]"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("WARC-Truncated", F.lit("disconnect"), F.col("truncated")),
        field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"), revisit),
        field("WARC-Refers-To", F.col("refers_to"), revisit),
        field("Content-Type", F.when(F.octet_length("http") > 0, "application/http; msgtype=response").otherwise(F.col("mime"))),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF),
    )
    # Text is written byte by byte as it stands, so binary payloads keep their bytes.
    record = F.concat(header.cast("binary"), block).cast("string").alias("value")
    captures.select(record).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, order: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Convert the ARC files to WARC files and return the records read back from these.

    ``order`` names the column by which the first of several equal payloads is found, given
    the captures; by default the capture date.
    """
    captures = read_arc(spark, arc_path)
    write_warc(mark_revisits(captures, order(captures) if order else F.col("date")), warc_path)
    return read_warc(spark, warc_path)


def resolve_revisits(records: DataFrame, name: Column) -> DataFrame:
    """One row per record with its ``name`` and, for revisits, name and payload size of the record referred to."""
    narrow = records.select(name.alias("name"), "record_id", "record_type", "refers_to", "payload_digest", "payload_bytes")
    stored = narrow.filter(F.col("record_type") != "revisit").select(
        F.col("record_id").alias("_id"), F.col("name").alias("_name"), F.col("payload_bytes").alias("_bytes")
    )
    return narrow.join(stored, F.col("refers_to") == F.col("_id"), "left").select(
        "name", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("_name").alias("refers_to")
    )
