"""Fuzzy matching of manually entered credits to people. All names are fictional."""

from filmyard.jobs.identity import match_credit_sheets
from tests.building import (
    CREDIT_SHEET_SCHEMA,
    make_film_id,
    make_film_record,
    make_page_row,
    write_data_folder,
)
from tests.comparing import assert_rows_equal


def test_match_method_for_each_data_entry_error(spark, as_if_large, tmp_path):
    cast = ["Zoë Marlow", "Jon Petrov", "Jan Petrov", "Al Wu"]
    cases = [
        (
            make_film_id(1),
            "starring",
            " ZOE  marlow (voice)",
            "Zoë Marlow",
            "same_name",
        ),
        (f" {make_film_id(1)}", "starring", "Z. Marlow", "Zoë Marlow", "initial"),
        (make_film_id(1), "starring", "Zoe Mralow", "Zoë Marlow", "misspelt"),
        (make_film_id(1), "starring", "Jon Petrov", "Jon Petrov", "same_name"),
        (make_film_id(1), "starring", "Jon Petrow", "Jon Petrov", "misspelt"),
        (make_film_id(1), "starring", "J. Petrov", None, "ambiguous"),
        (make_film_id(1), "starring", "Ed Wu", None, "not_listed"),
        (make_film_id(1), "director", "Zoë Marlow", None, "not_listed"),
        (make_film_id(1), None, "Ada Exampel", "Ada Example", "misspelt"),
        (make_film_id(1), "starring", " ", None, "no_name"),
        (make_film_id(1), "starring", None, None, "no_name"),
        (make_film_id(2), "starring", "Zoë Marlow", None, "no_page"),
        (None, "starring", "Zoë Marlow", None, "no_page"),
    ]
    sheets = [
        dict(zip(CREDIT_SHEET_SCHEMA.names, (n, *case))) for n, case in enumerate(cases)
    ]
    data_dir = write_data_folder(
        tmp_path,
        [make_page_row(1, make_film_record(1, {"Starring": cast}))],
        sheets=sheets,
    )
    matches_df = match_credit_sheets(spark, data_dir).select(
        "credit_no", "person", "method"
    )
    assert_rows_equal(matches_df, [(n, *case[3:]) for n, case in enumerate(cases)])


def test_most_sample_credits_of_known_films_are_matched(spark, sample_dir):
    method_counts = dict(
        match_credit_sheets(spark, sample_dir).groupBy("method").count().collect()
    )
    sheets_df = spark.read.parquet(f"{sample_dir}/credit_sheets.parquet")
    assert sum(method_counts.values()) == sheets_df.count()
    assert min(method_counts["initial"], method_counts["misspelt"]) > 0
    assert (
        method_counts["same_name"]
        + method_counts["initial"]
        + method_counts["misspelt"]
        > method_counts["not_listed"]
    )
