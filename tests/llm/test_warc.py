"""Tests that WARC archives store every page in seekable files that standard tools can read."""

import re
import struct
from collections import Counter
from hashlib import sha1

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException

from filmyard.llm import jobs
from filmyard.llm.warc import BundleLayout, read_archive, write_archive
from filmyard.statements import load_sql
from filmyard.workspace import create_small_df
from tests.comparing import assert_matches_sql, assert_rows_equal, connect
from tests.llm.texts import random_line, with_conflicting_columns

SMALL_LAYOUT = BundleLayout(frame_bytes=3000, bundle_bytes=8000)
PAGES = [(n, f"https://example.org/{n}", random_line(n, 100)) for n in range(60)]


def pages(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string, html string")


@pytest.fixture
def archive(spark, tmp_path):
    archive_dir = tmp_path / "an archive"
    return archive_dir, write_archive(
        pages(spark, PAGES).coalesce(1), str(archive_dir), SMALL_LAYOUT
    )


def test_sample_round_trip_matches_sql(spark, sample_dir):
    records_df = jobs.archived_pages(spark, sample_dir).drop("record_id")
    assert_matches_sql(
        records_df, connect(sample_dir, ["pages"]), load_sql("archive_records")
    )


def test_edge_case_pages_and_revisits_round_trip(spark, as_if_large, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    # Synthetic payload that mimics the boundary between two WARC records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    cases = [(n, large_html, 30) for n in (*range(20), 0, None)]
    cases += [
        (30, large_html, None),
        (30, large_html, None),
        (31, small_html, None),
        (32, small_html, None),
    ]
    cases += [
        (33, None, None),
        (34, "", None),
        (35, fake_boundary, None),
        (35, "y" * 3 * 2**20, None),
    ]
    urls = {33: None, 35: "http://example.org/é \r\nX: y"}
    pages_df = pages(
        spark, [(page_id, urls.get(page_id, "u"), html) for page_id, html, _ in cases]
    )
    write_archive(
        with_conflicting_columns(pages_df, "digest", "payload", "last"),
        str(tmp_path),
        SMALL_LAYOUT,
    )

    records_df = read_archive(spark, str(tmp_path))
    expected = []
    for page_id, html, original_id in cases:
        payload = (html or "").encode()
        url = {33: "about:blank", 35: "http://example.org/%C3%A9%20%0D%0AX:%20y"}.get(
            page_id, "u"
        )
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        digest = sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                url,
                record_type,
                original_id,
                len(payload),
                digest,
                stored_payload,
            )
        )
    assert_rows_equal(records_df.drop("record_id", "refers_to_record"), expected)
    original_id = records_df.filter("page_id = 30").first().record_id
    assert_rows_equal(
        records_df.select("refers_to_record").distinct(), [(None,), (original_id,)]
    )


def test_bundle_is_valid_zstandard_with_seek_table(archive):
    archive_dir, index_df = archive
    entries = index_df.collect()
    assert (
        len({row.bundle for row in entries}) > 2
        and max(row.offset for row in entries) > 0
    )
    for name, n_records in Counter(row.bundle for row in entries).items():
        data = (archive_dir / "bundles" / name).read_bytes()
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert decompressed.count(b"WARC/1.1\r\n") == n_records
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        assert magic == 0x8F92EAB1
        frames, start = [], 0
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", data[-9 - 8 * n_frames : -9]
        ):
            frames.append(zstandard.decompress(data[start : start + compressed_size]))
            assert len(frames[-1]) == decompressed_size
            start += compressed_size
        assert struct.unpack_from("<II", data, start) == (0x184D2A5E, 8 * n_frames + 9)
        for entry in (row for row in entries if row.bundle == name):
            record = frames[entry.frame][entry.offset :][: entry.length]
            header, _, body = record.partition(b"\r\n\r\n")
            assert f"WARC-Record-ID: <{entry.record_id}>".encode() in header
            assert (
                body[int(re.search(rb"Content-Length: (\d+)", header)[1]) :]
                == b"\r\n\r\n"
            )


def test_indexed_read_skips_other_frames(spark, archive):
    archive_dir, index_df = archive
    for bundle in (archive_dir / "bundles").iterdir():
        # Deliberately corrupt the first frame.
        data = bundle.read_bytes()
        bundle.write_bytes(data[:50] + bytes(20) + data[70:])
    selected_df = index_df.filter("frame = 2")
    result = read_archive(spark, str(archive_dir), selected_df).select(
        "page_id", "payload"
    )
    assert_rows_equal(
        result,
        [
            (row.page_id, PAGES[row.page_id][2].encode())
            for row in selected_df.collect()
        ],
    )
    with pytest.raises(PythonException, match="ZstdError"):
        read_archive(spark, str(archive_dir)).collect()


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    source_df = pages(spark, PAGES).coalesce(1)
    write_archive(
        source_df.mapInArrow(fail_first_attempt, source_df.schema),
        str(tmp_path),
        SMALL_LAYOUT,
    )
    assert_rows_equal(
        read_archive(spark, str(tmp_path)).select("page_id"),
        [page[:1] for page in PAGES],
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(pages(spark, []), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []
