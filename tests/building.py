"""Helpers for building small data directories and record tables from inline test rows."""

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from filmyard.operators.records import parse_records
from filmyard.plans.catalogue import CATALOGUE_COLUMNS
from filmyard.workspace import create_small_df

# Strings that are parsed as null, hard-coded so the readers are tested against an independent list.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

PAGE_SCHEMA = pa.schema(
    {"rec_no": pa.int64(), "delivery": pa.int32(), "record_json": pa.string()}
)
CATALOGUE_SCHEMA = pa.schema(
    {"row_no": pa.int64(), "delivery": pa.int32()}
    | {name: pa.int64() if name == "id" else pa.string() for name in CATALOGUE_COLUMNS}
)
RATING_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "movie_id": pa.int64(),
        "rating": pa.float64(),
        "rated_at": pa.int64(),
        "delivery": pa.int32(),
    }
)
CREDIT_SHEET_SCHEMA = pa.schema(
    {"credit_no": pa.int64()}
    | dict.fromkeys(("imdb_id", "credit_role", "credited_as"), pa.string())
)


def make_film_id(number: int) -> str:
    return f"tt{number:07}"


def make_film_record(number: int, fields: Mapping | None = None) -> dict:
    """Build the page record for film ``number``."""
    link = f"https://films.example/title/{make_film_id(number)}/"
    return {"Director": "Ada Example", "imdb_link": link, **(fields or {})}


def make_page_row(rec_no: int, record: Mapping | str, delivery: int = 1) -> dict:
    record_json = record if isinstance(record, str) else json.dumps(record)
    return {"rec_no": rec_no, "delivery": delivery, "record_json": record_json}


def make_catalogue_row(row_no: int, number: int, **overrides) -> dict:
    """Build a catalogue row for film ``number``."""
    defaults = {
        "delivery": 1,
        "adult": "False",
        "id": number,
        "imdb_id": make_film_id(number),
    }
    return {"row_no": row_no, **defaults, **overrides}


def make_rating_row(
    user_id, movie_id, rating=4.0, rated_at=1_700_000_000, delivery=1
) -> dict:
    return dict(
        zip(RATING_SCHEMA.names, (user_id, movie_id, rating, rated_at, delivery))
    )


def write_rows(path: Path, rows: Sequence[Mapping], schema: pa.Schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_data_folder(
    data_dir: Path, pages=(), catalogue=(), ratings=(), sheets=()
) -> str:
    """Write the input tables to ``data_dir`` and return its path."""
    write_rows(data_dir / "wiki_records.parquet", pages, PAGE_SCHEMA)
    write_rows(data_dir / "film_catalogue.parquet", catalogue, CATALOGUE_SCHEMA)
    write_rows(data_dir / "ratings.parquet", ratings, RATING_SCHEMA)
    write_rows(data_dir / "credit_sheets.parquet", sheets, CREDIT_SHEET_SCHEMA)
    return str(data_dir)


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    """Write ``{file name: text}`` byte for byte and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def record_table(spark: SparkSession, *records: Mapping | str) -> DataFrame:
    """Build a record table with ``rec_no`` starting at 0; strings are treated as raw JSON."""
    rows = [
        (rec_no, make_page_row(rec_no, record)["record_json"])
        for rec_no, record in enumerate(records)
    ]
    json_df = create_small_df(spark, rows, "rec_no bigint, text string")
    return parse_records(json_df, "text").drop("text")
