"""Write pages to WARC files on shared storage and hash their records.

Tasks stream files through Arrow filesystems, so memory use stays low regardless of file size.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial, reduce
from hashlib import sha256
from itertools import batched, chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_remove, col, lit, split

from kitchenstars import files
from kitchenstars.llm.tasks import ship_library, sanitize_text
from kitchenstars.workspace import materialize

ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 22
# Ten-byte record start markers: a gzip member header, or the WARC version line if uncompressed.
GZIP_START = re.compile(
    rb"\x1f\x8b\x08[\x00-\x1f].{4}[\x00\x02\x04][\x00-\x0d\xff]", re.DOTALL
)
PLAIN_START = re.compile(rb"WARC/1\.[01]\r\n")
START_BYTES = 10
RECORD_SCHEMA = (
    "replica string, archive string, offset long, length long, digest string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new directory and return its files and sizes.

    Each row, including duplicates, becomes a resource record in its own gzip member. A null
    ``html`` becomes an empty body, and a missing ``url`` becomes ``about:blank``. Other columns are
    ignored. Files are written to a temporary path and renamed on completion, so failed or retried
    tasks never publish a partial archive.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    ship_library(spark)
    files.make_directory(spark, folder)
    write_partition = partial(
        _write_files, files.qualify_path(spark, folder), captured, archive_bytes
    )
    pages = pages.select(
        "page_id", sanitize_text("url").alias("url"), col("html").cast("binary")
    )
    return materialize(
        pages.mapInArrow(write_partition, "archive string, records long, bytes long")
    )


def hash_records(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Return the ``offset``, ``length`` and SHA-256 ``digest`` of every record in each replica.

    ``archive`` is the file path relative to its ``replica`` directory. Files are split on record
    start markers without decompression or parsing, so every stored byte belongs to exactly one
    record and corruption cannot fail the read. A record with a corrupt start marker is merged into
    the previous record.
    """
    ship_library(spark)
    listings = (
        _list_archives(spark, name, folder) for name, folder in replicas.items()
    )
    return reduce(DataFrame.union, listings).mapInArrow(_hash_files, RECORD_SCHEMA)


def split_records(
    stream: BinaryIO, start_pattern: re.Pattern[bytes], chunk_size: int = READ_BYTES
) -> Iterator[tuple[int, int, str]]:
    """Yield the offset, length and digest of each record in a stream."""
    offset = 0
    length = 0
    digest = sha256()
    pending = b""
    for chunk in chain(iter(partial(stream.read, chunk_size), b""), [b""]):
        buffer, consumed = pending + chunk, 0
        for match in start_pattern.finditer(buffer):
            digest.update(buffer[consumed : match.start()])
            if length := length + match.start() - consumed:
                yield offset, length, digest.hexdigest()
            offset = offset + length
            length = 0
            digest = sha256()
            consumed = match.start()
        # Carry over the trailing bytes in case a start marker spans two chunks.
        safe_end = (
            max(consumed, len(buffer) - START_BYTES + 1) if chunk else len(buffer)
        )
        digest.update(buffer[consumed:safe_end])
        length = length + safe_end - consumed
        pending = buffer[safe_end:]
    if length:
        yield offset, length, digest.hexdigest()


def get_filesystem_and_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _serialize_record(
    captured: datetime, page_id: int | None, url: str, html: bytes | None
) -> bytes:
    body = html or b""
    target_uri = quote(url or "about:blank", safe=punctuation)
    digest = sha256(body).hexdigest()
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{uuid5(NAMESPACE_URL, f'{page_id} {target_uri} {digest}').urn}>\r\n"
        f"WARC-Date: {captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}\r\n"
        f"WARC-Target-URI: {target_uri}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(body)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + body + b"\r\n\r\n", compresslevel=3, mtime=0)


def _write_files(
    folder: str,
    captured: datetime,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = get_filesystem_and_path(folder)
    task_context = TaskContext.get()
    pages = (
        [cell.as_py() for cell in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    records = (_serialize_record(captured, *page) for page in pages)
    for file_idx, first_record in enumerate(records):
        filename = f"pages-{task_context.partitionId():05}-{file_idx:03}.warc.gz"
        temp_path = f"{root}/.{filename}.{task_context.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=READ_BYTES
        ) as stream:
            for record_count, record in enumerate(chain([first_record], records), 1):
                stream.write(record)
                if (size := stream.tell()) >= archive_bytes:
                    break
        fs.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch(
            {"archive": [filename], "records": [record_count], "bytes": [size]}
        )


def _list_archives(spark: SparkSession, replica: str, folder: str) -> DataFrame:
    """List archive files. Spark assigns them to tasks by size without reading their contents."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    segments = array_remove(split("path", "/"), "")
    depth = len(
        [segment for segment in files.qualify_path(spark, folder).split("/") if segment]
    )
    return reader.load(folder, "binaryFile").select(
        lit(replica).alias("replica"),
        array_join(F.slice(segments, depth + 1, F.size(segments)), "/").alias(
            "archive"
        ),
        "path",
    )


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = get_filesystem_and_path(file["path"])
        with fs.open_input_stream(path, compression=None) as stream:
            records = split_records(
                stream, GZIP_START if path.endswith(".gz") else PLAIN_START
            )
            rows = ((file["replica"], file["archive"], *record) for record in records)
            for row_batch in batched(rows, 10_000):
                column_names = ["replica", "archive", "offset", "length", "digest"]
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*row_batch)], column_names
                )
