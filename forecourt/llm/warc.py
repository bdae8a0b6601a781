"""Write pages to WARC archives with payload deduplication, and read archives into a DataFrame of captures.

Tasks stream archives record by record, so archive size is not limited by memory. The folder must be accessible to
every executor and on a file system that Arrow supports: a mounted path, HDFS, S3, GCS or Azure.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from hashlib import sha256
from io import BytesIO
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import any_null, alias_columns
from forecourt.llm.shuffles import get_shuffle_partitions
from forecourt.llm.warc_records import (
    DamagedArchive,
    Record,
    serialise_record,
    read_records,
)
from forecourt.llm.workers import (
    SLICE_BYTES,
    SLICE_ROWS,
    arrow_schema,
    ship_package,
    iter_slices,
)
from forecourt.operators.joins import skew_join
from forecourt.sources.folders import staged

RESPONSE, REVISIT = "response", "revisit"
DEFAULT_URL = "about:invalid"
DEFAULT_DATE = "1970-01-01T00:00:00Z"

CAPTURE_SCHEMA = """page_id long, url string, captured_at timestamp_ntz, record_type string, payload_bytes long,
    payload_digest string, refers_to long, archive string, offset long, length long, payload binary"""

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_SHA256_PREFIX = "sha256:"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    level: int = 6,
) -> DataFrame:
    """Write one WARC record per row, and return ``archive`` (the path), ``records`` and ``bytes`` for each file.

    Payloads of at least `min_revisit_bytes` are deduplicated: rows with the smallest ``page_id`` become response
    records, and the rest become revisit records that reference the original and store no payload. Null ids sort last.
    Null HTML is written as an empty payload, a null URL as `DEFAULT_URL`, and characters that would break a header are
    percent-encoded. Duplicate rows produce duplicate records, other columns are ignored, and empty input writes no
    files.

    Each archive is renamed to its final path only once complete, and a retried task writes the same file names.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        folder: New output directory for the archives.
        captured_at: Capture time of each page as a timezone-naive UTC timestamp. Falls back to `DEFAULT_DATE`.
        min_revisit_bytes: Smaller payloads are always stored in full, since a reference would save no space.
        archive_bytes: File size at which a task rolls over to a new archive.
        level: Gzip compression level.
    """
    ship_package(pages.sparkSession)
    timestamp = (
        (F.lit(None) if captured_at is None else captured_at)
        .cast("timestamp_ntz")
        .cast("string")
    )
    warc_date = F.concat(
        F.substring(timestamp, 1, 10),
        F.lit("T"),
        F.substring(timestamp, 12, 8),
        F.lit("Z"),
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        *alias_columns(
            url=F.coalesce("url", F.lit(DEFAULT_URL)),
            date=F.coalesce(warc_date, F.lit(DEFAULT_DATE)),
            payload=F.coalesce("html", F.lit("")).cast("binary"),
        ),
    ).withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})

    revisits = _find_revisits(
        captures.filter(F.col("size") >= min_revisit_bytes).drop("payload")
    )
    join_key = F.struct("page_id", "digest")
    responses = captures.join(
        revisits.select(join_key.alias("revisit")),
        join_key == F.col("revisit"),
        "left_anti",
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    write_partition = partial(
        _write_partition, folder.rstrip("/"), uuid4().hex[:8], archive_bytes, level
    )
    return staged(
        records.mapInArrow(write_partition, "archive string, records long, bytes long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.warc.gz`` files under a folder, returning their paths in an ``archive`` column."""
    files = spark.read.options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).load(folder, "binaryFile")
    return files.select(F.col("path").alias("archive"))


def read_archives(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read the files in the ``archive`` column into one `CAPTURE_SCHEMA` row per response or revisit record.

    For a response, the size and SHA-256 are computed from the payload and validated against the header. For a revisit,
    they are the values its headers declare for the full payload, and ``payload`` is null. ``offset`` and ``length``
    locate the record in its file. Other record types are skipped, and a corrupt archive fails the job with
    `DamagedArchive`. Duplicate paths are read only once.
    """
    ship_package(archives.sparkSession)
    schema = arrow_schema(CAPTURE_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        )
        captures = chain.from_iterable(map(_read_archive, files))
        return _to_record_batches(
            (
                captures
                if with_payloads
                else (capture | {"payload": None} for capture in captures)
            ),
            schema,
        )

    paths = (
        archives.select("archive")
        .dropna()
        .repartition(get_shuffle_partitions(archives), "archive")
        .distinct()
    )
    captures_df = paths.mapInArrow(read_partition, CAPTURE_SCHEMA)
    return captures_df if with_payloads else captures_df.drop("payload")


def fetch_payloads(wanted: DataFrame, index: DataFrame) -> DataFrame:
    """Return a `CAPTURE_SCHEMA` row with the full ``payload`` for each index entry in `wanted`, including revisits.

    Only the records that store these payloads are read, by seeking to their offsets, and payloads are never shuffled.
    A revisit resolves to the payload of a response in `index` with the same digest, or null if there is none. To limit
    skew, revisits of a frequent payload are spread across tasks, each of which reads it once. Entries without a
    location get a null payload, duplicate entries are preserved, and other columns are dropped. A record that does not
    match its index entry raises `DamagedArchive`.
    """
    ship_package(wanted.sparkSession)
    schema = arrow_schema(CAPTURE_SCHEMA)
    location_cols = ("archive", "offset", "length")
    has_payload = (F.col("record_type") == RESPONSE) & ~any_null(location_cols)
    locations = (
        index.filter(has_payload)
        .groupBy("payload_digest")
        .agg(F.min(F.struct(*location_cols)).alias("holder"))
    )
    entries = staged(
        wanted.select([name for name in schema.names if name != "payload"])
    )
    joined = skew_join(entries, staged(locations), "payload_digest", spread_by="offset")
    resolved = staged(
        joined.withColumn(
            "holder",
            F.when(has_payload, F.struct(*location_cols)).otherwise(F.col("holder")),
        )
    )
    sorted_df = resolved.repartitionByRange(
        get_shuffle_partitions(resolved), "holder", *location_cols
    ).sortWithinPartitions("holder")
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(_iter_fetched_captures(batches), schema),
        CAPTURE_SCHEMA,
    )


def _find_revisits(candidates: DataFrame) -> DataFrame:
    """Return captures that duplicate the payload of a smaller id, with that ``original``. Payloads are not shuffled."""
    candidates = staged(candidates)
    first_capture = F.min(
        F.when(F.isnotnull("page_id"), F.struct("page_id", "url", "date"))
    )
    digest_groups = candidates.groupBy("digest").agg(
        *alias_columns(original=first_capture, copies=F.count("*"))
    )
    originals = staged(digest_groups.filter("copies > 1").drop("copies"))
    joined = skew_join(candidates, originals, "digest", spread_by="page_id")
    return staged(
        joined.filter(
            F.isnotnull("original")
            & ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
        )
    )


def _write_partition(
    folder: str,
    job: str,
    archive_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for chunk in iter_slices(batch["payload"])
        for row in batch[chunk].to_pylist()
    )
    members = (_build_gzip_member(row, level) for row in rows)
    for file_index, first_member in zip(count(), members):
        name = f"{job}-{TaskContext.get().partitionId():05}-{file_index:05}.warc.gz"
        record_count, size = _write_archive(
            folder, name, chain([first_member], members), archive_bytes
        )
        yield pa.record_batch(
            {
                "archive": [f"{folder}/{name}"],
                "records": [record_count],
                "bytes": [size],
            }
        )


def _write_archive(
    folder: str, name: str, members: Iterable[bytes], archive_bytes: int
) -> tuple[int, int]:
    """Write gzip members until the file reaches `archive_bytes`, and return the record count and file size."""
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{uuid4().hex}"
    record_count = 0
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": DEFAULT_DATE,
        "WARC-Filename": name,
    }
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        headers = warcinfo | {"Content-Type": "application/warc-fields"}
        size = stream.write(
            serialise_record(headers, b"format: WARC File Format 1.1\r\n", level=1)
        )
        for member in members:
            size += stream.write(member)
            record_count += 1
            if size >= archive_bytes:
                break
    file_system.move(temp_path, f"{path}/{name}")
    return record_count, size


def _build_gzip_member(row: dict, level: int) -> bytes:
    def build_record_id(capture: dict) -> str:
        return _record_id(
            capture["page_id"], capture["url"], capture["date"], row["digest"]
        )

    original = row["original"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": build_record_id(row),
        "WARC-Date": row["date"],
        "WARC-Target-URI": _escape_uri(row["url"]),
        "WARC-Payload-Digest": _SHA256_PREFIX + row["digest"],
        "WARC-Page-ID": row["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    return serialise_record(
        headers, http_header.encode() + (row["payload"] or b""), level
    )


def _read_archive(archive: str) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        try:
            for offset, length, record in read_records(stream):
                if record.fields.get("warc-type") in (RESPONSE, REVISIT):
                    yield _parse_capture(record) | {
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                    }
        except DamagedArchive as error:
            raise DamagedArchive(f"{archive}: {error}") from error


def _iter_fetched_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for location, group in groupby(entries, itemgetter("holder")):
        capture = _read_capture_at(**location) if location else {"payload": None}
        for entry in group:
            if location and entry["payload_digest"] not in (
                None,
                capture["payload_digest"],
            ):
                raise DamagedArchive(
                    f"{location['archive']}: another payload lies at offset {location['offset']}"
                )
            yield entry | {"payload": capture["payload"]}


def _read_capture_at(archive: str, offset: int, length: int) -> dict:
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_file(path) as file:
        member = BytesIO(file.read_at(length, offset))
    try:
        ((_, _, record),) = read_records(member)
        return _parse_capture(record)
    except ValueError as error:
        raise DamagedArchive(
            f"{archive}: no whole record lies at offset {offset}"
        ) from error


def _to_record_batches(
    captures: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, buffered_bytes = [], 0
    for capture in captures:
        batch.append(capture)
        buffered_bytes += len(capture["payload"] or b"")
        if buffered_bytes >= SLICE_BYTES or len(batch) >= SLICE_ROWS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _parse_capture(record: Record) -> dict:
    headers, (http_headers, payload) = record.fields, record.http()
    raw_digest = headers.get("warc-payload-digest", "")
    digest = (
        raw_digest.removeprefix(_SHA256_PREFIX)
        if re.fullmatch(_SHA256_PREFIX + "[0-9a-f]{64}", raw_digest)
        else None
    )
    if headers["warc-type"] == REVISIT:
        size = _parse_int(http_headers.get("content-length"))
        payload = None
    else:
        size = len(payload)
        computed_digest = sha256(payload).hexdigest()
        if digest not in (None, computed_digest):
            raise DamagedArchive(
                f"The payload of {headers.get('warc-record-id')} does not have its digest"
            )
        digest = computed_digest
    return {
        "page_id": _parse_int(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri", DEFAULT_URL).strip("<>"),
        "captured_at": datetime.fromisoformat(
            headers.get("warc-date", DEFAULT_DATE)
        ).replace(tzinfo=None),
        "record_type": headers["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id")),
        "payload": payload,
    }


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI or local path to an Arrow file system and path."""
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_uri(url: str) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("-?[0-9]+", text) else None
