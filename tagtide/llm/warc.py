"""Read and write web archives as ``.warc.zst`` files, one task per file."""

import base64
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, sha2, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from tagtide.folders import Folder
from tagtide.llm import warc_format
from tagtide.llm.arrays import utf8
from tagtide.operators.joins import with_group_aggregates
from tagtide.sinks.scratch import release, store

EXTENSION = ".warc.zst"
# The extension header for the page id, and the standard revisit profile for identical payloads.
PAGE_ID_HEADER = "Page-Id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        *[(name, pa.string()) for name in _HEADER_COLUMNS],
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_DICTIONARY_BYTES = 32 << 10
_DICTIONARY_SAMPLES = 256


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 256 << 20,
    whole_file_bytes: int = 128 << 20,
) -> DataFrame:
    """Read the ``.warc.zst`` files at or below ``path`` into one row per record.

    The columns are ``archive`` and ``offset``; ``record_type``, ``record_id``, ``target_uri``, ``refers_to`` and
    ``payload_digest``; all ``headers`` by lowercase name; ``http_head`` and ``payload``; and ``error``. A corrupt or
    oversized frame, or a record with invalid headers, lengths or digests, produces a row with only ``archive``,
    ``offset`` and ``error``. An empty file or directory produces no rows.

    Spark itself reads files of up to ``whole_file_bytes``, on any file system. Larger ones are streamed frame by frame
    with ``pyarrow.fs``, so they must be on a file system that it supports.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{EXTENSION}", recursiveFileLookup=True
    )
    is_small = col("length") <= whole_file_bytes
    sources = (
        files.where(is_small)
        .select("path", "content")
        .union(files.where(~is_small).select("path", lit(None)))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_archive(uri, content) as file:
                    yield from _iter_record_batches(
                        uri, warc_format.read_records(file, max_record_bytes)
                    )

    return sources.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add an ``original`` struct of ``columns``, from the referenced record for revisits and the row itself otherwise.

    It is null if the referenced record is missing. ``records`` is read twice, so drop its payloads and materialise it
    first.
    """
    is_revisit = col("record_type") == "revisit"
    keyed = records.withColumn(
        "_source", when(is_revisit, col("refers_to")).otherwise(col("record_id"))
    )
    original = F.max(when(~is_revisit, struct(*columns)))
    return with_group_aggregates(
        keyed.drop("original"), ["_source"], ["record_id"], original=original
    ).drop("_source")


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_min_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one record per ``page_id, url, html`` row to archives of about ``archive_bytes`` in a new directory.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. A null html is written as empty, a null URL as ``about:blank``, and a
    null id sorts lowest. Duplicate rows produce duplicate records. Other columns are ignored. ``pages`` is read twice.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = utf8("html")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    digests = store(
        hashed_pages.where(length("payload") >= revisit_min_bytes)
        .select("page_id", "content")
        .distinct()
    )
    originals = with_group_aggregates(
        digests, ["content"], ["page_id"], original=F.max("page_id")
    )
    revisits = originals.where("NOT page_id <=> original").toDF(
        "revisit_id", "revisit_content", "original"
    )
    is_revisit = expr("page_id <=> revisit_id AND content = revisit_content")
    annotated_pages = hashed_pages.join(revisits, is_revisit, "left").select(
        *hashed_pages.columns, "original"
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, batch.num_rows, 256)
        )
        records = (
            _format_page_record(date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        while samples := list(islice(records, _DICTIONARY_SAMPLES)):
            archive = pa.array(
                [_build_archive(samples, records, archive_bytes)], pa.binary()
            )
            yield pa.record_batch([archive], ["archive"])

    # Each row is a whole archive. The text writer writes its bytes unchanged and commits every file exactly once, even
    # if tasks fail or are retried. It requires a line separator, so use an empty skippable frame.
    line_separator = warc_format.build_skippable_frame(
        warc_format.SKIPPABLE_MAGICS[0], b""
    ).decode("ascii")
    archives = annotated_pages.mapInArrow(build_archives, "archive binary").select(
        col("archive").cast("string")
    )
    archives.write.options(
        maxRecordsPerFile=1, lineSep=line_separator, compression="none"
    ).text(path)
    release(digests)
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            (folder / name).move_to(folder / f"{name.removesuffix('.txt')}{EXTENSION}")


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    original: int | None,
) -> bytes:
    def build_record_id(source_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{source_id} {content.hex()}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: None if page_id is None else quote(str(page_id)),
    }
    http_head = _HTTP_HEAD % len(payload)
    if original is None:
        return warc_format.format_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
    }
    return warc_format.format_record(headers | revisit_headers, http_head)


def _build_archive(
    samples: list[bytes], records: Iterator[bytes], target_bytes: int
) -> bytes:
    """Train a dictionary on ``samples``, archive them, then append ``records`` until ``target_bytes`` is reached."""
    try:
        prefixes = [sample[:_DICTIONARY_BYTES] for sample in samples]
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, prefixes, k=256, d=8, f=16
        )
        dictionary_frame = warc_format.build_skippable_frame(
            warc_format.DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes())
        )
    except zstandard.ZstdError:
        # Too few records to train on. The dictionary is optional.
        dictionary, dictionary_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    archive = bytearray().join(
        chain([dictionary_frame], map(compressor.compress, samples))
    )
    while len(archive) < target_bytes and (record := next(records, None)):
        archive += compressor.compress(record)
    return bytes(archive)


def _open_archive(uri: str, content: pa.Scalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    filesystem, path = FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
    )
    return io.BufferedReader(filesystem.open_input_file(path), _BATCH_BYTES)


def _iter_record_batches(
    archive: str, records: Iterator[tuple[int, warc_format.Record | str]]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for offset, record in records:
        row = {"archive": archive, "offset": offset}
        if isinstance(record, str):
            row["error"] = record
        else:
            row |= record._asdict() | {
                column: record.headers.get(name)
                for column, name in _HEADER_COLUMNS.items()
            }
        rows.append(row)
        buffered_bytes += 1024 + len(row.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
