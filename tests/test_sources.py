"""Test the readers for landed files. All file contents, including malformed data, are synthetic."""

import csv
import io
import json
from functools import partial
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, substring_index, to_json

from filmyard.sources import stretches
from filmyard.sources.csv_files import read_csv_checked, read_csv_raw, read_csv_typed
from filmyard.sources.json_files import read_json_lines, read_json_records
from tests.building import NULL_TOKENS, record_table, write_files
from tests.comparing import assert_rows_equal, collect_rows

TYPES = {"id": "bigint", "score": "double"}


def test_json_reader_preserves_record_order_and_flags_malformed_files(spark, tmp_path):
    malformed_files = {
        "cut": '[{"a": 1}, {"a"',
        "message": "<html>Unavailable</html>",
        "object": '{"a": 1}',
        "number": '[{"a": 1}, 2]',
        "null": '[{"a": 1}, null]',
        "trailing": '[{"a": 1}] []',
        "blank": "\n",
    }
    valid_files = {
        "indented": json.dumps([{"a": None, "A": ["x"]}, {}], indent=2),
        "repeated": '[{"a": 1, "a": 2}]',
        "empty": "[]",
    }
    df = read_json_records(spark, write_files(tmp_path, malformed_files | valid_files))
    assert_rows_equal(
        df.select(substring_index("file", "/", -1), "pos", "status", to_json("record")),
        [
            *((name, -1, "bad_file", None) for name in malformed_files),
            ("indented", 0, "ok", '{"a":null,"A":["x"]}'),
            ("indented", 1, "ok", "{}"),
            ("repeated", 0, "ok", '{"a":2}'),
        ],
    )


def test_duplicate_nested_keys_are_allowed_with_default_session_config(spark, tmp_path):
    text = '{"x": {"k": 1, "k": 2}}'
    input_dir = write_files(tmp_path, {"a.json": f"[{text}]"})
    for reader, source in ((record_table, text), (read_json_records, input_dir)):
        df = reader(spark.newSession(), source)
        assert collect_rows(df.select(to_json("record"))) == [('{"x":{"k":2}}',)]


def test_input_cannot_escape_json_wrapper(spark):
    suffixes = [
        '],"complete":true}',
        '],"end":[]}}',
        "]}}",
        '],"more":[',
        ']},"sealed":{"0":[{}',
    ]
    df = record_table(spark, *(f'{{"a":1}}{suffix}' for suffix in suffixes))
    assert df.filter("record IS NOT NULL").collect() == []


def test_json_lines_preserve_order_across_splits(spark, tmp_path):
    lines = [json.dumps({"n": n}) for n in range(2000)] + ["", "cut {"]
    input_dir = write_files(tmp_path, {"pages.jsonl": "\n".join(lines)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_json_lines(spark, input_dir).orderBy("pos")
        actual = collect_rows(df.select(col("record")["n"].cast("int"), "status"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [*((n, "ok") for n in range(2000)), (None, "bad_line")]


def test_raw_csv_round_trips_csv_writer_output(spark, tmp_path):
    rng = Random(6)
    cells = [
        "plain",
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "two\r\nlines",
        "\n",
        "ends\\",
        '\\"',
        " ",
        " padded ",
        "#note",
        "None",
        "ü😀",
        "long " * 3000,
        *NULL_TOKENS,
    ]
    files, expected = {}, []
    for name, line_endings in {
        "lf": ["\n"],
        "crlf": ["\r\n"],
        "mixed": ["\n", "\r\n"],
    }.items():
        records = [
            rng.choices(cells, k=rng.choice([0, 1, 2, 3, 3, 3, 4])) for _ in range(150)
        ]
        buffer = io.StringIO()
        for record in [["a", "b", "c"], *records]:
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(
                buffer, lineterminator=rng.choice(line_endings), quoting=quoting
            ).writerow(record)
        files[name] = buffer.getvalue()
        padded_rows = ([*record, "", ""][:3] for record in records if record)
        expected += [
            tuple(None if cell in NULL_TOKENS else cell for cell in row)
            for row in padded_rows
        ]
    input_dir = write_files(tmp_path, files | {"header only": "a,b,c\r\n"})
    assert_rows_equal(
        read_csv_raw(spark, input_dir, ["a", "b", "c"]).drop("file"), expected
    )


def test_raw_csv_infers_column_names_from_header(spark, tmp_path):
    df = read_csv_raw(spark, write_files(tmp_path, {"f": "No. of reels,title\r\n2,x"}))
    assert df.drop("file").first().asDict() == {"No. of reels": "2", "title": "x"}


def test_raw_csv_resolves_columns_by_name(spark, tmp_path):
    input_dir = write_files(tmp_path, {"f": "extra,b,a\n0,2,1\n"})
    assert collect_rows(read_csv_raw(spark, input_dir, ["a", "b"]).drop("file")) == [
        ("1", "2")
    ]
    with pytest.raises(ValueError, match=r"lacks the columns \['c'\]"):
        read_csv_raw(spark, input_dir, ["a", "c"])


def test_raw_csv_resolves_header_per_file(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"f": "a,b,c\n1,2,3\n", "g": "c,extra,a,b\n6,0,4,5\n"}
    )
    assert_rows_equal(
        read_csv_raw(spark, input_dir, "abc").drop("file"), ["123", "456"]
    )
    write_files(tmp_path, {"h": "a,b\n7,8"})
    with pytest.raises(Exception, match="header .* lacks"):
        read_csv_raw(spark, input_dir, "abc").collect()


@pytest.mark.parametrize("piece_bytes", [7, 50])
def test_file_splits_contain_each_line_exactly_once(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(stretches, "MAX_TASK_BYTES", 16)
    lines = ["first", "", "é영😀" * 4, "a\r", "123456", "b", "", "", "no line end"]
    files = {"a b+c%": "\ufeff" + "\n".join(lines), "z": "z"}
    input_dir = write_files(tmp_path / "a %20 folder", files)
    splits = stretches.plan_splits(
        stretches.get_file_sizes(spark, input_dir), piece_bytes
    )
    rows = [
        row
        for split in splits
        for row in stretches.read_split(spark, input_dir, split).collect()
    ]
    assert [row.value for row in rows if row.value] == [*filter(None, lines), "z"]


@pytest.mark.parametrize("files", [{}, {"blank": "\n"}])
def test_raw_csv_returns_no_rows_for_empty_input(spark, tmp_path, files):
    df = read_csv_raw(spark, write_files(tmp_path, files), ["a"])
    assert (df.columns, df.count()) == (["file", "a"], 0)


@pytest.mark.parametrize(
    ("reader", "text"),
    [
        (read_json_records, "[{}]"),
        (read_json_lines, "{}"),
        (read_csv_raw, "id,score\n1,2"),
        (partial(read_csv_typed, types=TYPES), "id,score\n1,2"),
        (partial(read_csv_checked, types=TYPES), "id,score\n1,2"),
    ],
)
def test_readers_recurse_into_subdirectories(spark, tmp_path, reader, text):
    write_files(tmp_path / "later", {"b": text})
    assert reader(spark, write_files(tmp_path, {"a": text})).count() == 2


def test_typed_csv(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a": "id,score\n1,2.5\n,\n", "b": "id,score\r\n3,\r\n"}
    )
    assert_rows_equal(
        read_csv_typed(spark, input_dir, TYPES), [(1, 2.5), (None, None), (3, None)]
    )


@pytest.mark.parametrize("text", ["id,score\nx,1\n", "score,id\n1,1\n"])
def test_typed_csv_fails_on_invalid_value_or_header(spark, tmp_path, text):
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        read_csv_typed(spark, write_files(tmp_path, {"a": text}), TYPES).collect()


def test_checked_csv_assigns_validation_status_to_each_line(spark, tmp_path):
    bad_shapes = ["1", " ", "1,2,3", "1;2", "1,2\r3,4"]
    bad_values = ["x,1", "1.0,1", f"{2**63},1", "1,NaN", "1,\t2", '"1",2', "ID,SCORE"]
    lines = [
        "id,score",
        " +1 , 2e0",
        "",
        "\r",
        ",\r",
        "id,score\r",
        *bad_shapes,
        *bad_values,
        "y,\r",
        "5,",
    ]
    df = read_csv_checked(spark, write_files(tmp_path, {"a": "\n".join(lines)}), TYPES)
    assert_rows_equal(
        df.drop("file"),
        [
            ("ok", 1, 2.0, None),
            ("ok", None, None, None),
            ("ok", 5, None, None),
            *(("bad_shape", None, None, line) for line in bad_shapes),
            *(("bad_value", None, None, line) for line in [*bad_values, "y,"]),
        ],
    )
