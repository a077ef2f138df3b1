"""Check that reading a file in blocks returns the same records as reading it whole."""

import csv
import gzip
import io
import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index, to_json

from filmyard.sources import large_files
from filmyard.sources.csv_files import read_csv_raw
from filmyard.sources.json_files import read_json_records
from tests.building import NULL_TOKENS, write_files
from tests.comparing import assert_rows_equal, collect_rows

BLOCK_BYTES = 200
# All inputs defined here, including the malformed ones, are synthetic.
FRAGMENTS = [*'{}[]"\\,\n ', "},{", '""', '\\"', "\r\n", "é영", "x" * 90]
FILLER = json.dumps({"plot": "x" * BLOCK_BYTES})


@pytest.fixture(autouse=True)
def small_blocks(spark, monkeypatch):
    monkeypatch.setattr(large_files, "MIN_LARGE_BYTES", 0)
    spark.conf.set(large_files.MAX_PARTITION_BYTES_SETTING, BLOCK_BYTES)
    yield
    spark.conf.unset(large_files.MAX_PARTITION_BYTES_SETTING)


def random_edge_case_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))


def file_name():
    return substring_index("file", "/", -1)


def read_parsed_pages(spark, input_dir):
    df = read_json_records(spark, input_dir).select(
        file_name(), "pos", to_json("record")
    )
    return [
        (name, pos, text and json.loads(text))
        for name, pos, text in sorted(df.collect())
    ]


def test_json_arrays_preserve_records_and_order(spark, as_if_large, tmp_path):
    rng = random.Random(1)
    records = [
        {
            random_edge_case_text(rng): random_edge_case_text(rng),
            "nested": [{"a": {"b": random_edge_case_text(rng)}}],
        }
        for _ in range(25)
    ]
    records += [{}, {"longer than a block": "}{" * 3 * BLOCK_BYTES}]
    file_contents = {
        "compact.json": json.dumps(records, separators=(",", ":"), ensure_ascii=False),
        "empty.json": f"[{' ' * BLOCK_BYTES}]",
        "indented.json": f"\n{json.dumps(records, indent=1)}\n",
        "small.json": '[{"a": 1}]',
    }
    input_dir = write_files(tmp_path, file_contents)
    (tmp_path / "packed.json.gz").write_bytes(
        gzip.compress(file_contents["compact.json"].encode())
    )
    large_file_names = ("compact.json", "indented.json", "packed.json.gz")
    expected = [
        (name, pos, record)
        for name in large_file_names
        for pos, record in enumerate(records)
    ]
    assert read_parsed_pages(spark, input_dir) == [
        *expected,
        ("small.json", 0, {"a": 1}),
    ]


def test_malformed_json_file_yields_no_partial_records(spark, tmp_path):
    templates = [
        "[@,@",
        "[@,@,",
        '[@,{"a": "b',
        "[@ @]",
        "[@,,@]",
        "[@,]",
        "[@,1]",
        "[@,null,@]",
        "[@,[@]]",
        "[@]]",
        "[@]}",
        "[@] x",
        "[@],@]",
        "[@][@]",
        '{"pages": [@,@]}',
        "@",
        ",@]",
        '[@,{"a":}]',
    ]
    file_contents = {
        f"{n:02}.json": template.replace("@", FILLER)
        for n, template in enumerate(templates)
    }
    input_dir = write_files(tmp_path, file_contents | {"intact.json": f"[{FILLER}]"})
    expected = [
        *((name, -1, None) for name in file_contents),
        ("intact.json", 0, json.loads(FILLER)),
    ]
    assert read_parsed_pages(spark, input_dir) == expected


def test_csv_records_can_span_lines_and_blocks(spark, as_if_large, tmp_path):
    rng = random.Random(2)
    file_contents = {"small.csv": 'a,b,c\n1,"2\n",3\n'}
    for name, line_end in {"lf.csv": "\n", "crlf.csv": "\r\n"}.items():
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_end)
        writer.writerows(["abc", ["long", "line\n" * BLOCK_BYTES, "NA"]])
        for _ in range(40):
            writer.writerow(
                ["id", *(random_edge_case_text(rng) for _ in range(rng.randrange(4)))]
            )
            buffer.write(
                rng.choice(
                    ["", line_end, f'a 12" reel,b,c{line_end}', f"#,1{line_end}"]
                )
            )
        file_contents[name] = buffer.getvalue() + 'no,line,"end"'
    expected = [
        (
            name,
            *(
                None if field in NULL_TOKENS else field
                for field in [*record, "", ""][:3]
            ),
        )
        for name, text in file_contents.items()
        for record in list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
    ]
    records_df = read_csv_raw(spark, write_files(tmp_path, file_contents))
    assert_rows_equal(records_df.withColumn("file", file_name()), expected)


def test_split_and_whole_file_reads_match_on_sample_files(
    spark, large_sample_dir, tmp_path
):
    def write_raw_files(table_name):
        files = pq.read_table(f"{large_sample_dir}/{table_name}.parquet").to_pylist()
        file_contents = {str(file["file_no"]): file["file_text"] for file in files}
        return write_files(tmp_path / table_name, file_contents)

    pages_dir = write_raw_files("wiki_files")
    catalogue_dir = write_raw_files("catalogue_files")
    spark.conf.set(large_files.MAX_PARTITION_BYTES_SETTING, "6kb")
    assert all(
        large_files.has_large_files(spark, input_dir)
        for input_dir in (pages_dir, catalogue_dir)
    )
    split_pages = read_parsed_pages(spark, pages_dir)
    split_records = collect_rows(read_csv_raw(spark, catalogue_dir))
    spark.conf.unset(large_files.MAX_PARTITION_BYTES_SETTING)
    assert read_parsed_pages(spark, pages_dir) == split_pages
    assert_rows_equal(read_csv_raw(spark, catalogue_dir), split_records)


@pytest.mark.parametrize("task_bytes", ["100", "1mb"])
def test_file_boundary_handling_is_independent_of_split_size(
    spark, tmp_path, task_bytes
):
    spark.conf.set(large_files.MAX_PARTITION_BYTES_SETTING, task_bytes)
    json_contents = {"intact": f"\ufeff[{FILLER}]", "stray": f"\ufeff[{FILLER}]}}"}
    expected = [("intact", 0, json.loads(FILLER)), ("stray", -1, None)]
    assert (
        read_parsed_pages(spark, write_files(tmp_path / "json", json_contents))
        == expected
    )

    prefixes = ["", "\ufeff", "\r\n", "\n\r\n"]
    truncated_fields = ['"cut\n', '"cut', '"cut\r\n\n', '"cut\r', '"x""\n']
    suffixes = [
        *truncated_fields,
        *truncated_fields,
        '"x\r"\r\n',
        '"x\r"',
        '"x"y\r\n\r\n',
    ]
    csv_contents = {
        f"{n}": f"{prefixes[n % 4]}a,b\r\n{'x' * 99},{suffix}"
        for n, suffix in enumerate(suffixes)
    }
    expected = [
        (name, *list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1])
        for name, text in csv_contents.items()
    ]
    records_df = read_csv_raw(
        spark, write_files(tmp_path / "csv", csv_contents), ["a", "b"]
    )
    assert_rows_equal(records_df.withColumn("file", file_name()), expected)


def test_oversized_record_raises_instead_of_marking_file_malformed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(large_files, "MAX_RECORD_BYTES", 2 * BLOCK_BYTES)
    text = f'[{{}}, {{"all": [{FILLER},{FILLER}]}}]'
    with pytest.raises(
        Exception, match="record 1 of .*a.json is longer than 400 bytes"
    ):
        read_parsed_pages(spark, write_files(tmp_path / "valid", {"a.json": text}))
    truncated_json_dir = write_files(tmp_path / "cut", {"a.json": text[:-3]})
    assert read_parsed_pages(spark, truncated_json_dir) == [("a.json", -1, None)]
    unclosed_quote_dir = write_files(
        tmp_path / "csv", {"a.csv": 'a,b\n1,"2\n' + "3,4\n" * BLOCK_BYTES}
    )
    with pytest.raises(Exception, match="record 1 of .*a.csv is longer than 400 bytes"):
        read_csv_raw(spark, unclosed_quote_dir).collect()
