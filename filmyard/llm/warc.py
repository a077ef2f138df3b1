"""Read and write web archives as indexed, seekable Zstandard bundles of WARC 1.1 records.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet table ``index``, which maps each
record id to a bundle, a frame and an offset in that frame. A record lookup reads only one frame.

Tasks access the bundles through Arrow's file systems, so the folder may be on a shared disk, HDFS,
S3 or GCS. Each task attempt writes to unique file names, and only the index rows of the attempt
that Spark commits are kept, so a lost executor leaves at worst an orphaned file.
"""

import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, nullif, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from filmyard.llm.batches import byte_lengths, iter_slices, sanitize_text
from filmyard.llm.corpus import null_to_empty
from filmyard.llm.seekable import SeekableReader, SeekableWriter
from filmyard.operators.skew import HotKeys
from filmyard.storage import Storage, resolve_arrow_path, escape_glob
from filmyard.workspace import materialize, release_materialized, distribute_package

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URI = "about:blank"
HEADER_TERMINATOR = b"\r\n\r\n"

INDEX_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("page_id", pa.int64()),
        ("bundle", pa.string()),
        *((name, pa.int64()) for name in ("frame", "offset", "length")),
    ]
)
RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("refers_to_record", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


@dataclass(frozen=True)
class BundleLayout:
    """Uncompressed frame size, bundle size, minimum payload size to deduplicate, and zstd level."""

    frame_bytes: int = 2**20
    bundle_bytes: int = 2**28
    min_revisit_bytes: int = 1000
    compression_level: int = 3


def _make_record_id(page_id: int | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{digest}").urn


def _format_header_block(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((first_line, *lines)).encode() + HEADER_TERMINATOR


def _parse_header_block(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _format_record(page: dict, record_id: str, date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit with HTTP headers but no payload."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_header_block("HTTP/1.1 200 OK", http_headers)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or PLACEHOLDER_URI, punctuation),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
    }
    if page["original"] is None:
        block += page["payload"]
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_make_record_id(page['original'], page['digest'])}>",
            "Refers-To-Page-ID": page["original"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header_block("WARC/1.1", fields) + block + HEADER_TERMINATOR


def _parse_record(record: bytes) -> dict:
    fields, body = _parse_header_block(record)
    http_headers, payload = _parse_header_block(body[: int(fields["Content-Length"])])
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    is_response = fields["WARC-Type"] == "response"
    if is_response and sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_ids = {
        name: int(value) for name, value in fields.items() if name.endswith("Page-ID")
    }
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": page_ids.get("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": page_ids.get("Refers-To-Page-ID"),
        "refers_to_record": (
            None if is_response else fields["WARC-Refers-To"].strip("<>")
        ),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _write_bundles(
    pages: Iterator[dict], folder: str, date: str, layout: BundleLayout
) -> Iterator[pa.RecordBatch]:
    """Write one task's pages to bundles, yielding the index entries of each completed bundle."""
    filesystem, path = resolve_arrow_path(folder)
    for first_page in pages:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        entries = []
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/.{bundle_name}", compression=None
        ) as stream:
            writer = SeekableWriter(
                stream, layout.frame_bytes, layout.compression_level
            )
            for page in chain([first_page], pages):
                record_id = _make_record_id(page["page_id"], page["digest"])
                record = _format_record(page, record_id, date)
                frame, offset = writer.append(record)
                entries.append(
                    (
                        record_id,
                        page["page_id"],
                        bundle_name,
                        frame,
                        offset,
                        len(record),
                    )
                )
                if writer.n_bytes >= layout.bundle_bytes:
                    break
            writer.finish()
        filesystem.move(f"{path}/.{bundle_name}", f"{path}/{bundle_name}")
        yield pa.record_batch(list(zip(*entries)), INDEX_SCHEMA)


def _read_frames(entries: Iterable[dict], folder: str) -> Iterator[pa.RecordBatch]:
    """Read the records for the given index entries, which must be sorted by bundle and frame."""
    filesystem, path = resolve_arrow_path(folder)
    for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with filesystem.open_input_file(f"{path}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records = (
                    frame[e["offset"] : e["offset"] + e["length"]]
                    for e in frame_entries
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_parse_record, records)), RECORD_SCHEMA
                )


def write_archive(
    pages: DataFrame,
    folder: str,
    layout: BundleLayout = BundleLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id``, ``url``, ``html`` row to a new archive; return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is a response and the others are revisits of it. Smaller payloads are always responses.

    Null html is written as an empty payload, and an oversized payload gets a frame sized to fit. A
    null url is written as ``about:blank``, and characters that are invalid in a header are
    percent-encoded. A null id ranks lowest and is never referenced by a revisit. Rows with the same
    id and payload are all written, with the same record type and record id. Empty input produces an
    empty archive. Other columns are ignored.
    """
    spark = pages.sparkSession
    storage = Storage(pages.sparkSession)
    distribute_package(spark)
    bundles_dir = storage.qualified(f"{folder}/bundles")
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"),
        sanitize_text("url").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    large_payloads = payloads.where(octet_length("payload") >= layout.min_revisit_bytes)
    digest_stats = large_payloads.groupBy("digest").agg(
        F.max("page_id").alias("last"), count("*").alias("size")
    )
    duplicates = materialize(digest_stats.where("size > 1"), "repeated-payloads")
    hot_keys = HotKeys.from_sizes(duplicates, "digest", "size", spread_by=["page_id"])
    joined = hot_keys.join(payloads, duplicates, "left").withColumn(
        "original", nullif("last", "page_id")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            part
            for batch in batches
            for part in iter_slices(batch, byte_lengths(batch["payload"]))
        )
        records = chain.from_iterable(part.to_pylist() for part in slices)
        return _write_bundles(records, bundles_dir, date, layout)

    joined.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    release_materialized(duplicates)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index.

    Columns are ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.
    """
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        escape_glob(f"{folder}/index")
    )


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally only those whose ``record_id`` is in ``record_ids``.

    Only frames containing requested records are read. A response includes its ``payload``, verified
    against its digest. A revisit has no payload, but reports the size and digest of the original.
    """
    distribute_package(spark)
    bundles_dir = Storage(spark).qualified(f"{folder}/bundles")
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _read_frames(
            (entry for batch in batches for entry in batch.to_pylist()), bundles_dir
        )

    # Each small index row expands to a much larger record, so partitions must not be coalesced.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    locations = index.select("bundle", "frame", "offset", "length").repartition(
        n_partitions, "bundle"
    )
    return locations.sortWithinPartitions(locations.columns).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
