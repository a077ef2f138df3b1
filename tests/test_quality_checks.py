"""Test the data quality jobs that report cleaning errors, using hand-computed cases."""

from filmyard.jobs.comparison import conflicting_figures
from filmyard.jobs.page_texts import misread_field_texts
from filmyard.jobs.pages import near_miss_keys
from tests.building import (
    make_film_record,
    make_catalogue_row,
    make_page_row,
    write_data_folder,
)
from tests.comparing import assert_rows_equal


def test_near_miss_key_counts_as_data_loss_only_without_known_key(spark, tmp_path):
    pages = [
        make_page_row(1, {"directed by": "A", "Release dates": "1990"}, delivery=3),
        make_page_row(
            2, {"directed by": "A", "Director": None, "Writers": "B"}, delivery=2
        ),
        make_page_row(
            3, {"Release Date": "1990", "Producer": "C", "Narrated by": "D", "": "E"}
        ),
        make_page_row(4, {"McCune–Reischauer": "F"}),
    ]
    assert_rows_equal(
        near_miss_keys(spark, write_data_folder(tmp_path, pages)),
        [
            ("directed by", "Directed by", 2, 1, 2),
            ("Release dates", "Release Date", 1, 1, 3),
            ("Writers", "Writer(s)", 1, 1, 2),
            ("McCune–Reischauer", "McCune-Reischauer", 1, 1, 1),
        ],
    )


def test_parse_errors_are_classified_and_valid_texts_are_not_flagged(spark, tmp_path):
    cases = [
        ("Budget", "$5 million (1990–1991)", None, "lost_to_dash"),
        ("Budget", "$1.234", 1.234, "dot_for_thousands"),
        ("Box office", "$1.234.567", None, "dot_for_thousands"),
        ("Box office", "HK$3 million", 3e6, "foreign_dollars"),
        ("Box office", "US$1.250 billion", 1.25e9, None),
        ("Budget", "$10–12 million", 12e6, None),
        ("Budget", "£3 million", None, None),
        ("Length", "1.5 hours", 300.0, "decimal_hours"),
        ("Running time", "1 hour, 42 minutes", 60.0, "minutes_dropped"),
        ("Running time", "102 Minutes", 0.0, "read_as_zero"),
        ("Running time", "2 hours", 120.0, None),
        ("Running time", "unknown", 0.0, None),
    ]
    pages = [
        make_page_row(rec_no, {key: text})
        for rec_no, (key, text, *_) in enumerate(cases)
    ]
    result_df = misread_field_texts(spark, write_data_folder(tmp_path, pages))
    assert_rows_equal(
        result_df.drop("rec_no", "column_name"),
        [case[1:] for case in cases if case[-1]],
    )


def test_unit_mismatch_is_distinguished_from_other_conflicts(spark, tmp_path):
    budgets = ["30", "25000", "3000000", "10000000", "0", "-5", None]
    catalogue = [
        make_catalogue_row(row_no, 1, budget=budget)
        for row_no, budget in enumerate(budgets)
    ]
    data_dir = write_data_folder(
        tmp_path,
        [make_page_row(1, make_film_record(1, {"Budget": "$30 million"}))],
        catalogue,
    )
    result_df = conflicting_figures(spark, data_dir).select("in_catalogue", "unit_slip")
    assert_rows_equal(result_df, [(30.0, True), (25_000.0, True), (3e6, False)])
