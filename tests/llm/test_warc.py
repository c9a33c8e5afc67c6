import base64
import hashlib
import struct

import pyarrow.parquet as pq
import pytest
import zstandard

from tagtide.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(number):
    """Build a raw WARC record with a synthetic URI and content."""
    block = generate_text(number, 60).encode()
    return (
        (
            f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:test:{number}>\r\nWARC-Date: 2031-01-02T03:04:05Z\r\n"
            f"Note: folded\r\n over two lines\r\nWARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n"
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def build_zstd_frames(records, compress_dictionary=False):
    dictionary = zstandard.train_dictionary(
        4096, [record(number) for number in range(200)]
    )
    dict_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if compress_dictionary
        else dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return [
        struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes,
        *map(compressor.compress, records),
    ]


def read(spark, archive_dir, **options):
    return sorted(
        read_archives(spark, str(archive_dir), **options).collect(),
        key=lambda row: (row.archive, row.offset),
    )


@pytest.mark.parametrize(
    "compress_dictionary, whole_file_bytes", [(False, 1 << 20), (True, 0)]
)
def test_decodes_records_with_leading_dictionary(
    spark, tmp_path, compress_dictionary, whole_file_bytes
):
    frames = build_zstd_frames(map(record, range(3)), compress_dictionary)
    frames.insert(2, struct.pack("<II", 0x184D2A51, 5) + b"extra")
    (tmp_path / "some name.warc.zst").write_bytes(b"".join(frames))
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    rows = read(spark, tmp_path, whole_file_bytes=whole_file_bytes)
    assert [
        (row.offset, row.record_id, row.payload.decode(), row.error) for row in rows
    ] == [
        (
            len(b"".join(frames[:frame_index])),
            f"<urn:test:{n}>",
            generate_text(n, 60),
            None,
        )
        for n, frame_index in enumerate([1, 3, 4])
    ]
    assert rows[0].headers["note"] == "folded over two lines"


def test_reports_corrupt_records_without_losing_valid_records(spark, tmp_path):
    # These synthetic records are deliberately corrupted.
    valid_record = record(1)
    corrupt_records = {
        "unknown version": valid_record.replace(b"WARC/1.0", b"WARC/9.9"),
        "missing header warc-date": valid_record.replace(b"WARC-Date", b"Other"),
        "has no name": valid_record.replace(b"Note:", b"Note"),
        "Content-Length": valid_record[:-4] + b"more\r\n\r\n",
        "does not end": valid_record[:-4],
        "wrong warc-block-digest": valid_record[:-5] + b"!\r\n\r\n",
        "larger than allowed": valid_record + bytes(20_000),
    }
    dictionary, valid_frame, *corrupt_frames = build_zstd_frames(
        [valid_record, *corrupt_records.values()]
    )
    corrupt_frames += [
        valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        b"stray bytes",
        valid_frame[:40],
    ]
    (tmp_path / "a.warc.zst").write_bytes(
        dictionary
        + b"".join(frame + valid_frame for frame in corrupt_frames)
        + valid_frame[:-9]
    )
    rows = read(spark, tmp_path, max_record_bytes=10_000)
    expected_errors = [
        *corrupt_records,
        "checksum",
        "not a Zstandard frame",
        "decompression error",
        "ends inside a frame",
    ]
    assert [
        error in row.error
        for error, row in zip(expected_errors, rows[::2], strict=True)
    ] == [True] * 11
    assert [row.record_id for row in rows[1::2]] == ["<urn:test:1>"] * 10


def test_write_read_round_trip_preserves_pages(spark, sample_dir, tmp_path):
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    payloads = [
        *EDGE_CASE_TEXTS,
        "head\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(0, 300_000),
        *["<p>copy</p>"] * 900,
    ]
    urls = [None, "http://a.test/é b\r\nInjected: 1"]
    pages += [(10_000 + n, urls[n % 2], html) for n, html in enumerate(payloads)]
    pages += [
        (None, None, "<p>copy</p>"),
        (None, None, "no id"),
        (-1, None, "twice"),
        (-1, None, "twice"),
    ]
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS original"
    )
    write_archives(pages_df.coalesce(1), f"{tmp_path}/out", archive_bytes=50_000)

    files = sorted((tmp_path / "out").glob("*.warc.zst"))
    assert len(files) > 1 and files[0].read_bytes()[:4] == struct.pack("<I", 0x184D2A5D)
    records_df = read_archives(spark, f"{tmp_path}/out").selectExpr(
        "*", "bigint(headers['page-id']) AS page_id"
    )
    rows = resolve_revisits(records_df, ["page_id", "payload"]).collect()
    assert not any(row.error or "injected" in row.headers for row in rows)

    pages.sort(key=lambda page: (page[0] is not None, page[0] or 0))
    latest_id_by_html = {html or "": page_id for page_id, _, html in pages}
    expected = [
        (
            page_id,
            "response" if page_id == latest_id_by_html[html or ""] else "revisit",
            latest_id_by_html[html or ""],
            html or "",
        )
        for page_id, _, html in pages
    ]
    actual = [
        (
            row.page_id,
            row.record_type,
            row.original.page_id,
            row.original.payload.decode(),
        )
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(expected)
    for row in rows:
        assert (
            row.payload_digest
            == f"sha1:{base64.b32encode(hashlib.sha1(row.original.payload).digest()).decode()}"
        )
        assert row.record_type == "response" or not row.payload


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
        PAGE_SCHEMA,
    )
    write_archives(pages_df, f"{tmp_path}/out", revisit_min_bytes=4)
    assert [
        row.headers["page-id"]
        for row in read(spark, tmp_path)
        if row.record_type == "revisit"
    ] == ["3"]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), f"{tmp_path}/out")
    assert read(spark, tmp_path) == []
