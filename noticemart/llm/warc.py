"""WARC archives (ISO 28500): write pages, make whole-file gzip streams seekable, and read records by offset.

An archive gzipped as a single stream is not splittable: one task must read it from the start. `normalise_archives`
decompresses each such file once, rewrites every record as a separate gzip member, and stores each member's offset in a
sidecar index. Any task can then fetch any record.

Tasks open archives through `pyarrow.fs`, so they must be on a mounted file system, HDFS or a supported object store.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from noticemart.llm.batches import SLICE_BYTES, ship_package
from noticemart.llm.documents import text_or_empty
from noticemart.operators.joins import per_key
from noticemart.session import freeing_shuffle_files, materialize, temporary_folder
from noticemart.sources.folders import Folder

MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = datetime(1970, 1, 1)
INDEX_SUFFIX = ".index.jsonl"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_GZIP_WBITS = 31
# Maps sidecar index columns to the WARC headers they are copied from.
_INDEXED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "n_records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime = UNKNOWN_DATE
) -> None:
    """Write `pages` to `folder` as indexed, seekable archives: `write_gzip_streams`, then `normalise_archives`."""
    spark = pages.sparkSession
    with temporary_folder(spark) as staging_dir:
        write_gzip_streams(pages, f"{staging_dir}/pages", captured_at)
        corrupt = (
            normalise_archives(spark, f"{staging_dir}/pages", folder)
            .where(F.col("damage").isNotNull())
            .first()
        )
    if corrupt:
        raise CorruptArchiveError(f"{corrupt.archive} is incomplete: {corrupt.damage}")


def write_gzip_streams(
    pages: DataFrame, folder: str, captured_at: datetime = UNKNOWN_DATE
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new folder, as one gzip stream per file.

    Identical payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the lowest `page_id` gets a response record and
    the others get revisit records. Rows tied on that id are all responses, and null ids sort last. Null html becomes an
    empty payload, and payloads are never truncated. A null url becomes `about:blank`, and line breaks in urls are
    percent-encoded. Other columns are ignored, and empty input gives an archive with no records. `captured_at` is UTC.
    """
    payload = text_or_empty("html")
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    enriched = pages.select(
        "page_id",
        F.coalesce(url, F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "digest")))
    )
    original = F.min(
        F.struct(F.col("page_id").isNull(), "page_id", "record_id", "url")
    ).alias("original")
    dedup_candidates = enriched.where(F.col("size") >= MIN_REVISIT_BYTES)
    payloads = per_key(dedup_candidates, ["digest"], original, F.count("*").alias("n"))
    records = enriched.join(
        materialize(payloads.where("n > 1")), "digest", "left"
    ).select(_build_record(captured_at))
    with freeing_shuffle_files(pages.sparkSession):
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(folder, compression="gzip", lineSep=_RECORD_END.decode())


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite each gzipped archive under `source` into `folder`, with one gzip member per record and a sidecar index.

    Returns one row per non-empty file: `source`, `archive`, `n_records` and `damage` (the error that stopped the read,
    if any). Complete records before the error are kept. Each file is streamed by one task, which buffers one compressed
    record at a time. Files are published atomically, index last, and never overwritten, so tasks and runs are idempotent.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source)
        .select("path")
    )
    rewrite = partial(_normalise_files, Folder(spark, folder).address)
    return materialize(files.mapInArrow(rewrite, from_arrow_schema(_REPORT_SCHEMA)))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file`, `offset`, `length`, `record_type`, `record_id` and `url` of every record in `folder`."""
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder, mode="FAILFAST")
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by rows from `read_index`, returning `file`, `offset`, `headers` and `payload`.

    Header names are lowercased. The payload is the record's content block with any HTTP headers removed.
    """
    ship_package(index.sparkSession)
    fetch = partial(_fetch_records, Folder(index.sparkSession, folder).address)
    return index.select("file", "offset", "length").mapInArrow(
        fetch, from_arrow_schema(_RECORD_SCHEMA)
    )


def list_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List the pages written by `archive_pages`, resolving each revisit to the response that holds its payload.

    Returns `page_id`, `payload_bytes`, `payload_digest` (SHA-256 of the bytes read), `record_type`, `refers_to` (the
    response's `page_id`, for a revisit) and `url`.
    """
    headers = F.col("headers")
    records = read_records(read_index(spark, folder), folder).select(
        headers["page-id"].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response"
        ),
    )
    records = materialize(records)
    responses = records.where("record_type = 'response'")
    original = F.first(
        F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    ).alias("held")
    revisits = records.where("record_type = 'revisit'").join(
        per_key(responses, ["response"], original), "response", "left"
    )
    pages = responses.unionByName(
        revisits.select("page_id", "record_type", "url", "held.*"),
        allowMissingColumns=True,
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id(name: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(captured_at: datetime) -> Column:
    original = F.col("original")
    is_revisit = original.isNotNull() & ~original.page_id.eqNullSafe(F.col("page_id"))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    http_headers = _build_header_block("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, original.record_id),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original.url),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_headers) + F.octet_length(body),
    }
    return F.concat(_build_header_block("WARC/1.1", warc_fields), http_headers, body)


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _normalise_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_normalise_file(path, folder) for path in batch["path"].to_pylist()],
            _REPORT_SCHEMA,
        )


def _normalise_file(source: str, folder: str) -> dict:
    stem = source.rpartition("/")[2].partition(".")[0]
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:12]}.warc.gz"
    report = {
        "source": source,
        "archive": f"{folder}/{name}",
        "n_records": 0,
        "damage": None,
    }
    with (
        _create_file_atomically(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        _create_file_atomically(f"{folder}/{name}") as archive,
        _open_file(source) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as stream,
    ):
        try:
            for headers, member in _iter_gzip_members(stream):
                entry = {"file": name, "offset": archive.tell(), "length": len(member)}
                entry |= {
                    column: headers.get(field)
                    for column, field in _INDEXED_HEADERS.items()
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                report["n_records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["damage"] = str(error)
    return report


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """For each record in a decompressed stream, yield its headers and the record compressed as a gzip member."""
    while header_lines := _read_header_lines(stream):
        headers = _parse_headers(header_lines)
        compressor = zlib.compressobj(wbits=_GZIP_WBITS)
        parts = [compressor.compress(b"".join(header_lines))]
        remaining_bytes = int(headers["content-length"])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, SLICE_BYTES))):
                raise CorruptArchiveError("the last record is cut off")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield headers, b"".join(
            [*parts, compressor.compress(_RECORD_END), compressor.flush()]
        )


def _read_header_lines(stream: BinaryIO) -> list[bytes]:
    """Read the next record's header lines, including the terminating blank line. Return an empty list at EOF."""
    lines, remaining_bytes = [], _MAX_HEADER_BYTES
    while line := stream.readline(remaining_bytes):
        is_empty = not line.strip(b"\r\n")
        if lines or not is_empty:
            lines.append(line)
            remaining_bytes -= len(line)
            if not lines[0].startswith(b"WARC/"):
                raise CorruptArchiveError("a record does not start with a WARC version")
            if is_empty:
                return lines
    if lines:
        raise CorruptArchiveError("a record's headers do not end")
    return lines


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    unfolded = re.sub(
        r"\r?\n[ \t]+", " ", b"".join(lines[1:-1]).decode(errors="replace")
    )
    fields = (line.partition(":") for line in unfolded.split("\n") if line)
    headers = {name.lower(): value.strip(" \t\r") for name, _, value in fields}
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptArchiveError("a record has no Content-Length")
    return headers


def _fetch_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for name, file_entries in groupby(entries, itemgetter("file")):
        with io.BufferedReader(_open_file(f"{folder}/{name}"), 1 << 18) as archive:
            for entry in file_entries:
                archive.seek(entry["offset"])
                record = io.BytesIO(
                    zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS)
                )
                headers = _parse_headers(_read_header_lines(record))
                payload = record.read(int(headers["content-length"]))
                if (
                    headers.get("content-type", "")
                    .lower()
                    .startswith("application/http")
                ):
                    payload = b"".join(
                        re.split(rb"\r?\n\r?\n", payload, maxsplit=1)[1:]
                    )
                records.append({**entry, "headers": headers, "payload": payload})
                buffered_bytes += record.tell()
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _resolve_uri(address: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe="/:@"))


def _open_file(address: str) -> pa.NativeFile:
    fs, path = _resolve_uri(address)
    return fs.open_input_file(path)


@contextmanager
def _create_file_atomically(address: str) -> Iterator[pa.NativeFile]:
    """Write to a unique hidden temporary file, then move it into place unless another attempt already did."""
    fs, path = _resolve_uri(address)
    parent = path.rpartition("/")[0]
    fs.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    if fs.get_file_info(path).type == FileType.NotFound:
        fs.move(temp_path, path)
    else:
        fs.delete_file(temp_path)
