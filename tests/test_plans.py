"""Test that Spark generates the intended physical plans for the jobs."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col, desc

from filmyard.jobs import comparison, page_texts, pages
from filmyard.jobs.movies import stage_row_counts
from filmyard.operators.bipartite import resident_edges
from filmyard.operators.ordering import top_n_per_group
from filmyard.plans import movies, ratings
from filmyard.sources.tables import DataFolder

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def movies_table(spark, data_dir):
    return movies.load_movies(DataFolder(spark, data_dir))


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        pages.dedupe_wiki_films,
        pages.film_credits,
        pages.merge_field_aliases,
        page_texts.unmatched_field_texts,
        comparison.find_false_matches,
        comparison.compare_numeric_fields,
    ],
)
def test_page_json_is_parsed_once(spark, sample_dir, job):
    assert get_plan(job(spark, sample_dir)).count("from_json") == 1


def test_movies_table_runs_in_jvm_and_scans_each_source_once(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    plan = get_plan(movies.movies_with_ratings(movies.load_movies(data), data.ratings))
    assert count_nodes(plan, "Scan parquet") == 3
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan)


def test_report_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_plan(comparison.title_mismatches(spark, sample_dir))
    assert (
        "ReadSchema: struct<row_no:bigint,adult:string,imdb_id:string,title:string>"
        in plan
    )
    assert "EqualTo(adult,False)" in plan
    assert "Box office" not in plan


def test_rating_counts_use_partial_aggregation_and_one_shuffle(spark, sample_dir):
    plan = get_plan(ratings.rating_counts(DataFolder(spark, sample_dir).ratings))
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "HashAggregate")) == (1, 2)
    assert "rated_at" not in plan


@pytest.mark.parametrize(
    "job",
    [
        pages.film_credits,
        pages.dedupe_wiki_films,
        comparison.join_film_sources,
        movies_table,
    ],
)
def test_page_cleaning_codegen_stays_within_jit_method_limit(
    spark, sample_dir, request, job
):
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.enabled"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    generated_code = get_plan(job(spark, sample_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8000


def test_get_latest_ratings_avoids_sort(spark, sample_dir):
    plan = get_plan(ratings.get_latest_ratings(DataFolder(spark, sample_dir).ratings))
    assert (count_nodes(plan, "Sort"), count_nodes(plan, "Exchange")) == (0, 1)


def test_stage_row_counts_scans_ratings_once(spark, sample_dir):
    assert get_plan(stage_row_counts(spark, sample_dir)).count("ratings.parquet") == 1


def test_pivot_of_all_values_reads_counts_instead_of_raw_ratings(spark, sample_dir):
    plan = get_plan(ratings.pivot_ratings(DataFolder(spark, sample_dir).ratings))
    assert "ratings.parquet" not in plan and "CASE WHEN" not in plan


def test_skewed_film_id_uses_salted_join(spark, awkward_dir):
    assert "_lane" in get_plan(movies.load_pairs(DataFolder(spark, awkward_dir)))


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    top_df = top_n_per_group(
        DataFolder(spark, sample_dir).ratings, ["movie_id"], [desc("rating")], 3
    )
    assert re.search(r"row_number\(\), 3, Partial", get_plan(top_df))


@pytest.mark.parametrize("n_users", [2, 100])
@pytest.mark.parametrize("end", ["user", "film"])
def test_cached_edges_are_joined_without_extra_shuffle_or_sort(spark, n_users, end):
    edges_df = spark.range(100).select(
        (col("id") % n_users).alias("user"), col("id").alias("film")
    )
    with resident_edges(edges_df, many="user", few="film") as join_on:
        plan = get_plan(join_on[end](edges_df.groupBy(end).count()))
    assert re.search(
        r"SortMergeJoin.*\n(.*(Project|Filter).*\n)*.*InMemoryTableScan", plan
    )
