"""Test that the stored table of cleaned pages includes columns beyond those the job returns."""

from filmyard.jobs.pages import clean_wiki_films
from filmyard.operators.records import get_key_columns
from filmyard.plans.pages import FILM_COLUMNS
from tests.building import make_film_record, make_page_row, write_data_folder
from tests.comparing import assert_rows_equal


def test_extra_fields_are_stored_unless_sparse(spark, tmp_path):
    fields = {
        "Narrated by": "Ada",
        "Budget": "$2 million",
        "budget": "low",
        "Length": "1 h",
    }
    records = [
        make_film_record(1, fields),
        make_film_record(2, fields),
        make_film_record(3, {"Notes": "rare"}),
    ]
    records += [make_film_record(film_id) for film_id in range(4, 11)]
    data_dir = write_data_folder(
        tmp_path / "data",
        [make_page_row(n, record) for n, record in enumerate(records)],
    )
    clean_wiki_films(spark, data_dir, f"{tmp_path}/out")

    stored_df = spark.read.parquet(f"{tmp_path}/out/wiki_films")
    assert stored_df.columns == [*FILM_COLUMNS, "narrated_by", "budget_2"]
    assert get_key_columns(stored_df) == {
        "Narrated by": "narrated_by",
        "budget": "budget_2",
    }
    select_exprs = ["budget", "running_time", "narrated_by::string", "budget_2::string"]
    assert_rows_equal(
        stored_df.filter("rec_no = 0").selectExpr(*select_exprs),
        [(2e6, 60.0, "Ada", "low")],
    )
