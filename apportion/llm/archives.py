"""Converting legacy ARC web archives to WARC, and reading WARC archives.

An ARC file starts with a version block that says which fields its header
lines have; each record follows with its declared length. Every record becomes
a WARC record with a record id, an ISO date, a type and a payload digest made
from what the ARC record states. Of captures with equal, long enough payloads
the latest is kept whole, and the others become revisit records that refer to it.

Archives are gzip files. Spark's text writer writes them, with the end of a
WARC record as its line separator, so they reach any file system that Spark
does and a retried task leaves no half-written archive.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.shared import broadcast_if_small, staged

#: Fields of the header lines by ARC version, the declared length last.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Shorter payloads are always stored, because a revisit record would save nothing.
LEAST_REVISITED = 1000
BATCH_BYTES = 8 << 20
#: Archives are read whole by one task each, so no more records than this go into one.
ARCHIVE_RECORDS = 10_000


def _plain(content: bytes) -> memoryview:
    """The unpacked archive; of a damaged gzip file, what comes before the damage."""
    if content[:2] != b"\x1f\x8b":
        return memoryview(content)
    plain = bytearray()
    with gzip.open(io.BytesIO(content)) as archive, suppress(EOFError, OSError, zlib.error):
        while part := archive.read1(1 << 16):
            plain += part
    return memoryview(plain)


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Head (status line and headers with the blank line) and payload of a record's block.

    What is no HTTP response has no head.
    """
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (b"", block)


def _lines(data: memoryview, at: int) -> tuple[bytes, int]:
    """The line that starts at ``at`` without its end, and where the next one starts."""
    size = 1 << 10
    while True:
        part = bytes(data[at : at + size])
        end = part.find(b"\n")
        if end >= 0 or at + size >= len(data):
            return (part[:end], at + end + 1) if end >= 0 else (part, len(data))
        size *= 8


def arc_records(content: bytes) -> Iterator[dict]:
    """Records of an ARC file with the fields of its version, their ``at`` and ``block``.

    A URL may hold blanks, so fields are taken from the right. Lines that are
    no header, such as the blank ones between records, are skipped.
    """
    data, at, fields = _plain(content), 0, ARC_FIELDS[1]
    while at < len(data):
        start = at
        line, at = _lines(data, at)
        values = line.rstrip(b"\r").decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
        version_block = line.startswith(b"filedesc:")
        if version_block:
            values = line.decode("utf-8", "replace").rsplit(" ", 4)
        if len(values) < len(ARC_FIELDS[1]) or not values[-1].strip().isdigit():
            continue
        length = int(values[-1])
        block = bytes(data[at : at + length])
        at += length
        if version_block:
            version = block.split(b" ", 1)[0]
            fields = ARC_FIELDS.get(int(version) if version.isdigit() else 1, ARC_FIELDS[1])
        else:
            yield dict(zip(fields, values)) | {"at": start, "block": block}


def warc_records(content: bytes) -> Iterator[dict]:
    """Records of a WARC file: ``headers`` by lower-case name, and ``block``, which is empty if its length is no number."""
    data, at = _plain(content), 0
    while at < len(data):
        line, at = _lines(data, at)
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while line.strip() and at < len(data):
            line, at = _lines(data, at)
            name, colon, value = line.decode("utf-8", "replace").partition(":")
            if colon:
                headers[name.strip().lower()] = value.strip()
        stated = headers.get("content-length", "")
        length = int(stated) if stated.isdecimal() else 0
        yield {"headers": headers, "block": bytes(data[at : at + length])}
        at += length


def _read(spark: SparkSession, folder: str, rows: Callable[[bytes], Iterator[dict]], schema: str) -> DataFrame:
    """A row for each record of all archives in the folder, in batches of bounded size."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                held, size = [], 0
                for row in rows(content):
                    held.append(row | {"archive": path.rsplit("/", 1)[-1]})
                    size += len(row.get("payload") or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame(held)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held)

    def ordered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in schema.split(", ")]
        for rows_found in parse(batches):
            yield rows_found[names]

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(ordered, schema)


def read_arc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records of all ARC files (plain or gzip) in the folder.

    ``archive`` and ``at`` name the record; ``digest`` (SHA-1 in hexadecimal)
    and ``bytes`` describe the whole payload, which is null without ``with_payload``.
    """

    def rows(content: bytes) -> Iterator[dict]:
        for record in arc_records(content):
            head, payload = http_parts(record.pop("block"))
            found = {name: record[name] for name in ("url", "ip", "date", "content_type", "at")}
            found |= {"bytes": len(payload), "digest": hashlib.sha1(payload).hexdigest()}
            yield found | {"head": head if with_payload else None, "payload": payload if with_payload else None}

    return _read(spark, folder, rows, "archive string, at long, url string, ip string, date string, content_type string, bytes long, digest string, head binary, payload binary")


def _record_id(archive: Column, at: Column) -> Column:
    """A URN made from the record's place, so that a repeated run writes the same ids."""
    name = F.sha1(F.concat_ws("/", archive, at))
    # Version 5 and variant 8 mark a UUID made from a name by SHA-1.
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "$1-$2-5$3-8$4-$5"), F.lit(">"))


def _iso_date(date: Column) -> Column:
    """ARC's 14 digits (or the 12 of older archives) as an ISO date in UTC."""
    return F.regexp_replace(F.rpad(date, 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def revisits(records: DataFrame, least_bytes: int = LEAST_REVISITED) -> DataFrame:
    """``(archive, at, refers_to, refers_url, refers_date)`` of the records whose payload a later capture has too."""
    place = F.struct("date", "archive", "at", "url")
    long = records.where(F.col("bytes") >= least_bytes).select("digest", place.alias("place"))
    kept = long.groupBy("digest").agg(F.max("place").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = long.join(kept, "digest").where("place <> kept")
    return later.select(
        "place.archive",
        "place.at",
        _record_id(F.col("kept.archive"), F.col("kept.at")).alias("refers_to"),
        F.col("kept.url").alias("refers_url"),
        _iso_date(F.col("kept.date")).alias("refers_date"),
    )


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str, least_bytes: int = LEAST_REVISITED) -> None:
    """Write the records of all ARC files in one folder as WARC files in another, which must not exist yet.

    HTTP captures become ``response`` records, or ``revisit`` records if a
    later capture has the same payload of at least ``least_bytes`` bytes; the
    rest becomes ``resource`` records. Revisit records keep the HTTP head.
    Empty payloads and repeated captures are converted like any other. Of a
    damaged archive, the records before the damage are converted; the last of
    them can be cut short.
    """
    earlier = staged(revisits(read_arc(spark, arc_folder, with_payload=False), least_bytes), "revisits")
    records = read_arc(spark, arc_folder).join(broadcast_if_small(earlier), ["archive", "at"], "left")
    again = F.col("refers_to").isNotNull()
    is_http = F.length("head") > 0
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(again, "revisit").when(is_http, "response").otherwise("resource")),
        _header("WARC-Record-ID", _record_id(F.col("archive"), F.col("at"))),
        _header("WARC-Date", _iso_date(F.col("date"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Payload-Length", F.col("bytes")),
        _header("WARC-Profile", F.when(again, F.lit(REVISIT_PROFILE))),
        _header("WARC-Refers-To", F.col("refers_to")),
        _header("WARC-Refers-To-Target-URI", F.col("refers_url")),
        _header("WARC-Refers-To-Date", F.col("refers_date")),
        _header("Content-Type", F.when(is_http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        _header("Content-Length", F.length(block)),
        F.lit("\r\n"),
    )
    whole = F.concat(head.cast("binary"), block).cast("string")
    records.select(whole.alias("value")).write.option("maxRecordsPerFile", ARCHIVE_RECORDS).option("lineSep", RECORD_END).option("compression", "gzip").text(warc_folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all WARC files (plain or gzip) in the folder.

    ``bytes`` and ``digest`` are those of the payload itself where the record
    holds it; for revisit records they are what the record states of it.
    """

    def rows(content: bytes) -> Iterator[dict]:
        for record in warc_records(content):
            headers = record["headers"]
            head, payload = http_parts(record["block"])
            found = {"type": headers.get("warc-type"), "id": headers.get("warc-record-id"), "url": headers.get("warc-target-uri"), "date": headers.get("warc-date")}
            found |= {"refers_to": headers.get("warc-refers-to"), "refers_date": headers.get("warc-refers-to-date"), "head": head, "payload": payload}
            if found["type"] == "revisit":
                stated = headers.get("warc-payload-length")
                found |= {"bytes": int(stated) if stated and stated.isdecimal() else None, "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None}
            else:
                found |= {"bytes": len(payload), "digest": hashlib.sha1(payload).hexdigest()}
            yield found

    return _read(spark, folder, rows, "archive string, type string, id string, url string, date string, refers_to string, refers_date string, bytes long, digest string, head binary, payload binary")
