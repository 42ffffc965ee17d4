"""Converter of legacy ARC web archives to WARC, and a reader of WARC records.

An ARC file opens with a version block that names the fields of its record
headers; version 1 and version 2 have different ones. A header line ends with
the length of its record. The converter reads records by those, and makes up
what WARC asks for: identifiers, timestamps, record types and digests. Of equal
payloads only the first is written; the others become revisit records.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha256
from io import BytesIO
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import frame_of, stored

MIN_REVISIT_BYTES = 100
# HTTP response header with the number of the source row that a record was made from.
SOURCE_HEADER = "X-Source-Id"
_BREAK = "\r\n"


def _opened(content: bytes) -> BinaryIO:
    return gzip.GzipFile(fileobj=BytesIO(content)) if content[:2] == b"\x1f\x8b" else BytesIO(content)


def _exactly(file: BinaryIO, length: int, what: str) -> bytes:
    data = file.read(length)
    if len(data) != length:
        raise ValueError(f"{what} ends after {len(data)} of {length} bytes")
    return data


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(number, header fields, body) of each record of an ARC file, plain or gzipped.

    A URL may hold spaces, so fields are counted from the end of the line.
    Broken files raise an error: ARC has no marks to find the next record by.
    """
    file, fields, number = _opened(content), None, 0
    while line := file.readline():
        if not line.strip():
            continue
        parts = line.decode("utf-8", "replace").rstrip(_BREAK)
        length = int(parts.rsplit(" ", 1)[1])
        body = _exactly(file, length, f"ARC record {number}")
        if parts.startswith("filedesc:"):
            fields = body.decode("utf-8", "replace").splitlines()[1].split(" ")
        elif fields is None:
            raise ValueError("an ARC file must open with its version block")
        else:
            yield number, dict(zip(fields, parts.rsplit(" ", len(fields) - 1), strict=True)), body
            number += 1


def _http_parts(url: str, body: bytes) -> tuple[bytes, bytes]:
    """HTTP header block (empty for other protocols) and payload."""
    if url.startswith(("http://", "https://")) and body.startswith(b"HTTP/"):
        head, gap, payload = body.partition(b"\r\n\r\n")
        return head + gap, payload
    return b"", body


def _header_value(head: bytes, name: str) -> str | None:
    for line in head.decode("utf-8", "replace").split(_BREAK)[1:]:
        key, _, value = line.partition(":")
        if key.lower() == name.lower():
            return value.strip()
    return None


_FACTS = "file string, number long, source_id long, record_uri string, digest string, payload_bytes long"
_RECORDS = f"{_FACTS}, about string, http boolean, head binary, payload binary"


def _converted(batches: Iterator[pd.DataFrame], whole: bool) -> Iterator[pd.DataFrame]:
    """What WARC needs to know of each ARC record; ``whole`` adds its header lines, HTTP block and payload."""
    for batch in batches:
        for file, content in zip(batch["path"], batch["content"], strict=True):
            rows, size = [], 0
            for number, fields, body in arc_records(content):
                url, date = fields["URL"], fields["Archive-date"]
                head, payload = _http_parts(url, body)
                source = _header_value(head, SOURCE_HEADER)
                uri = f"urn:uuid:{uuid5(NAMESPACE_URL, f'{url} {date} {source} {file} {number}')}"
                row = (file, number, None if source is None else int(source), uri, sha256(payload).hexdigest(), len(payload))
                if whole:
                    when = datetime.strptime(date, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
                    about = [f"WARC-Target-URI: {url}", f"WARC-Date: {when}", f"WARC-IP-Address: {fields['IP-address']}"]
                    row += (_BREAK.join(about), bool(head), head, payload)
                rows.append(row)
                size += len(body)
                if size > 1 << 24:
                    yield _frame(rows, whole)
                    rows, size = [], 0
            yield _frame(rows, whole)


def _frame(rows: list[tuple], whole: bool) -> pd.DataFrame:
    columns = [x.split()[0] for x in (_RECORDS if whole else _FACTS).split(", ")]
    return frame_of(rows, columns, "source_id")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Convert the ARC files in a folder to gzipped WARC files in a new folder.

    See ``convert_records``.
    """
    convert_records(_files(spark, arc_path), warc_path, min_revisit_bytes)


def convert_records(files: DataFrame, warc_path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Convert ARC files, given as (path, content), to gzipped WARC files in a new folder.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest source id (then file and number) is a response and all
    others are revisits that refer to it. Records without HTTP headers become
    resources. A page that was recorded several times has a record for each. Each
    task reads one file at a time.
    """
    facts = stored(files.mapInPandas(lambda b: _converted(b, False), _FACTS), "arc_facts")
    place = F.struct(F.coalesce("source_id", F.lit(2**63 - 1)).alias("source"), "file", "number", "source_id", "record_uri")
    large = facts.where(F.col("payload_bytes") >= min_revisit_bytes)
    first = large.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = stored(first.select(F.col("digest").alias("copied"), "first"), "arc_copies")
    repeats = large.join(first, large["digest"] == first["copied"]).where("record_uri != first.record_uri")
    repeats = stored(
        repeats.select(
            F.col("record_uri").alias("repeat_uri"),
            F.col("first.record_uri").alias("first_uri"),
            F.col("first.source_id").alias("first_source"),
        ),
        "arc_revisits",
    )
    records = files.mapInPandas(lambda b: _converted(b, True), _RECORDS)
    records = records.join(repeats, records["record_uri"] == repeats["repeat_uri"], "left")
    records.select(_warc_record()).write.option("lineSep", _BREAK * 2).option("compression", "gzip").text(warc_path)


def _warc_record() -> Column:
    """A WARC record without the two line breaks that end it; the first of a file comes after a warcinfo record."""
    repeat = F.col("repeat_uri").isNotNull()

    def line(name: str, *value) -> Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit(_BREAK))

    kind = F.when(repeat, "revisit").when(F.col("http"), "response").otherwise("resource")
    body = F.when(repeat, F.col("head")).otherwise(F.concat("head", "payload"))
    refers = F.concat(
        line("WARC-Refers-To", F.lit("<"), F.col("first_uri"), F.lit(">")),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.coalesce(line("X-Refers-To-Source-Id", F.col("first_source").cast("string")), F.lit("")),
    )
    content = F.when(F.col("http"), "application/http; msgtype=response").otherwise("application/octet-stream")
    header = F.concat(
        F.lit(f"WARC/1.0{_BREAK}"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.lit("<"), F.col("record_uri"), F.lit(">")),
        F.col("about"),
        F.lit(_BREAK),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(repeat, refers).otherwise(F.lit("")),
        line("Content-Type", content),
        line("Content-Length", F.length(body).cast("string")),
        F.lit(_BREAK),
    )
    about = f"software: panelcast ARC converter{_BREAK}format: WARC File Format 1.0{_BREAK}"
    info = F.concat(
        F.lit(f"WARC/1.0{_BREAK}WARC-Type: warcinfo{_BREAK}"),
        line("WARC-Record-ID", F.lit("<urn:uuid:"), F.uuid(), F.lit(">")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.lit(f"Content-Type: application/warc-fields{_BREAK}Content-Length: {len(about)}{_BREAK * 2}{about}{_BREAK * 2}"),
    )
    opens_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    record = F.concat(header.cast("binary"), body)
    return F.when(opens_file, F.concat(info.cast("binary"), record)).otherwise(record).cast("string").alias("value")


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields with lower-case names, body) of each record of a WARC file, plain or gzipped."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, _exactly(file, int(fields["content-length"]), "WARC record")


_READ = (
    "record_uri string, target_uri string, source_id long, record_type string, payload_bytes long, "
    "payload_digest string, refers_to_uri string, refers_to_source long"
)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [x.split()[0] for x in _READ.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, body in warc_records(content):
                kind = fields["warc-type"]
                if kind == "warcinfo":
                    continue
                head, payload = _http_parts(fields["warc-target-uri"], body)
                digest, length = fields["warc-payload-digest"].removeprefix("sha256:"), int(fields["x-payload-length"])
                if kind != "revisit":
                    length = len(payload)
                    if sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{fields['warc-record-id']} doesn't match its digest")
                source, refers = _header_value(head, SOURCE_HEADER), fields.get("x-refers-to-source-id")
                rows.append(
                    (
                        fields["warc-record-id"].strip("<>"),
                        fields["warc-target-uri"],
                        None if source is None else int(source),
                        kind,
                        length,
                        digest,
                        fields["warc-refers-to"].strip("<>") if kind == "revisit" else None,
                        None if refers is None else int(refers),
                    )
                )
            yield pd.DataFrame(rows, columns=columns).astype({"source_id": "Int64", "refers_to_source": "Int64"})


def read_warc(spark: SparkSession, warc_path: str) -> DataFrame:
    """A row for each record of the WARC files in a folder but warcinfo; payloads are held against their digests."""
    return _files(spark, warc_path).select("content").mapInPandas(_read, _READ)
