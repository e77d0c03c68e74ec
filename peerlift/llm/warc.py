"""Parallel, streaming reads and writes of web pages in Zstandard-compressed WARC files."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from peerlift.llm import warc_format
from peerlift.llm.batches import bounded_slices, byte_lengths
from peerlift.llm.storage import (
    attempt_file_name,
    create_file,
    resolve_uri,
    materialize_parquet,
    materialize_parquet_at,
)
from peerlift.llm.warc_format import ArchiveError, Record
from peerlift.operators.joins import lookup_join

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

# Characters that are not percent-encoded in headers: the reserved URI characters and the percent sign.
URI_CHARACTERS = ":/?#[]@!$&'()*+,;=%"
UNKNOWN_URL = "about:blank"

TRAINING_BYTES = 1 << 20
BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row. Return each file's `path`, also saved under `manifest/`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response
    record and its duplicates as revisit records. Null ids sort lowest, and rows tied for the largest id are all
    responses. A null `html` becomes an empty payload, and a null or empty `url` becomes about:blank. Other columns
    are ignored, and an empty input produces no archives.

    Args:
        folder: Absolute path or URI accessible to Spark and Arrow on every executor. Must not already have a manifest.
        archive_bytes: Approximate file size in bytes at which a task rolls over to a new file.
        captured_at: Capture timestamp for all records. Defaults to the current time.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    content_hash = unhex(sha2(payload, 256)).alias("content")
    hashed_pages = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload"), content_hash
    )
    groups = hashed_pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = groups.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("rows")
    ).where(col("rows") > 1)
    joined = lookup_join(
        hashed_pages,
        materialize_parquet(duplicates.drop("rows"), "repeated-payloads"),
        ["content"],
        "left",
    )
    refers_to = when(~col("page_id").eqNullSafe(col("response_id")), col("response_id"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = joined.select("page_id", "url", "payload", refers_to.alias("refers_to"))
    manifest = records.mapInArrow(
        partial(_write_files, folder, date, archive_bytes), "path string, records long"
    )
    return materialize_parquet_at(manifest, f"{folder}/manifest")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every .warc.zst file, for folders that have no manifest."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    ).select("path")


def read_archives(
    archives: DataFrame, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the files in the `path` column into one `RECORD_SCHEMA` row per record. Null paths are skipped.

    Versions, mandatory headers, lengths, checksums and SHA-1 digests are validated. The payload of an HTTP message
    is its raw body. A revisit record has a null `payload`, but reports the original payload's length and digest.

    Args:
        strict: If true, raise on a corrupt record. Otherwise, emit an `error` row and skip the rest of that file.
        max_record_bytes: Maximum decompressed record size. Larger records are treated as corrupt.
    """
    paths = archives.select("path").dropna()
    num_partitions = max(1, paths.count())
    read_partition = partial(_read_files, strict, max_record_bytes)
    return paths.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _record_id(folder: str, page_id: int | None, digest: str) -> str:
    """Build a record id, deterministic for a non-null `page_id` so that a revisit can derive its response's id."""
    name = f"{folder}#{page_id}#{digest}"
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, name)).urn}>"


def _serialize_page_record(
    folder: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = warc_format.format_sha1_digest(payload)
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(folder, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or UNKNOWN_URL, safe=URI_CHARACTERS),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if refers_to is None:
        return warc_format.serialize(headers, http_head.encode() + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(folder, refers_to, digest),
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": refers_to,
    }
    return warc_format.serialize(headers | revisit_headers, http_head.encode())


def _write_files(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[part]
        for batch in batches
        for part in bounded_slices(byte_lengths(batch["payload"]), BATCH_BYTES)
    )
    records = (
        _serialize_page_record(folder, date, **page)
        for rows in slices
        for page in rows.to_pylist()
    )
    for file_index in count():
        samples = _take_records(records, min(TRAINING_BYTES, archive_bytes))
        if not samples:
            return
        dictionary_frame, compressor = warc_format.train_compressor(samples)
        path = f"{folder}/{attempt_file_name(file_index, '.warc.zst')}"
        record_count = 0
        with create_file(path) as file:
            bytes_written = file.write(dictionary_frame)
            for record_count, record in enumerate(chain(samples, records), start=1):
                bytes_written += file.write(compressor.compress(record))
                if bytes_written >= archive_bytes and record_count >= len(samples):
                    break
        yield pa.record_batch({"path": [path], "records": [record_count]})


def _take_records(records: Iterator[bytes], remaining_bytes: int) -> list[bytes]:
    """Consume records until their total size reaches `remaining_bytes` or the iterator is exhausted."""
    batch = []
    while remaining_bytes > 0 and (record := next(records, None)):
        batch.append(record)
        remaining_bytes -= len(record)
    return batch


def _read_files(
    strict: bool, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _read_file(path, strict, max_record_bytes):
            rows.append(row)
            buffered_bytes += len(row.get("payload") or b"") + len(path)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_file(path: str, strict: bool, max_record_bytes: int) -> Iterator[dict]:
    file_system, location = resolve_uri(path)
    with file_system.open_input_stream(
        location, compression=None, buffer_size=1 << 20
    ) as file:
        try:
            for record in warc_format.read_records(file, max_record_bytes):
                yield {"path": path, **_record_to_row(record)}
        except ArchiveError as error:
            if strict:
                raise ArchiveError(f"{path}: {error}") from error
            yield {"path": path, "error": str(error)}


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    payload = record.block
    http_headers = {}
    if payload and headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = warc_format.split_message(payload)
    digest = headers.get("warc-payload-digest")
    content_length = _parse_int(http_headers.get("content-length"))
    is_revisit = headers["warc-type"] == "revisit"
    if (
        not is_revisit
        and "warc-truncated" not in headers
        and "transfer-encoding" not in http_headers
    ):
        warc_format.check_digest(digest, payload)
    return {
        "offset": record.offset,
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("page-id")),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload_bytes": content_length if is_revisit else len(payload),
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "payload": None if is_revisit else payload,
    }


def _parse_int(text: str | None) -> int | None:
    try:
        return None if text is None else int(text)
    except ValueError as error:
        raise ArchiveError(f"{text[:20]!r} is no integer") from error
