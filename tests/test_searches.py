"""Test that pruned similarity searches and connected components match brute force exactly."""

from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest

from filmyard.jobs.analytics import similar_films
from filmyard.operators import overlap
from filmyard.operators.fuzzy import fuzzy_join
from filmyard.operators.graphs import connected_components
from filmyard.operators.skew import ROWS_PER_SALT_SETTING
from filmyard.session import BROADCAST_LIMIT_SETTING, setting
from filmyard.workspace import create_small_df
from tests.brute_force import components, edit_distance
from tests.building import make_rating_row, write_data_folder
from tests.comparing import assert_rows_equal
from tests.costs import cost_of_block

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def sets(monkeypatch):
    """Return small sets with near and exact duplicates, one huge set and very frequent members."""
    monkeypatch.setattr(overlap, "HOLDERS_PER_LIST", 7)
    rng = Random(4)
    member_sets = [
        set(rng.sample(range(40), rng.randrange(1, 15))) | {0, 1} for _ in range(70)
    ]
    member_sets += [
        members ^ {rng.randrange(40), rng.randrange(40)} for members in member_sets[:30]
    ]
    return dict(
        enumerate(
            [*member_sets, *[member_sets[0]] * 12, set(range(200)), {5}, {5}, {5, 6}],
            start=-9,
        )
    )


def make_memberships_df(spark, sets):
    rows = [(item, member) for item, members in sets.items() for member in members]
    return create_small_df(spark, rows, "item bigint, member bigint")


def brute_force_nearest(sets, n, min_common):
    expected = []
    for item, members in sets.items():
        neighbors = [
            (
                other,
                len(members & other_members),
                len(members & other_members) / len(members | other_members),
            )
            for other, other_members in sets.items()
            if other != item and len(members & other_members) >= min_common
        ]
        neighbors.sort(key=lambda neighbor: (-neighbor[2], -neighbor[1], neighbor[0]))
        expected += [
            (item, rank, *neighbor)
            for rank, neighbor in enumerate(neighbors[:n], start=1)
        ]
    return expected


@pytest.mark.parametrize(
    ("n", "min_common"), [(500, 1), (500, 3), (500, 6), (1, 1), (4, 3)]
)
def test_nearest_items_match_brute_force(spark, sets, n, min_common):
    nearest_df = overlap.find_nearest_items(
        make_memberships_df(spark, sets), n, min_common
    )
    assert_rows_equal(nearest_df, brute_force_nearest(sets, n, min_common))


def test_overlap_counts_are_summed_across_arrow_batches(spark, sets, request):
    batch_setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    request.addfinalizer(lambda: spark.conf.unset(batch_setting))
    spark.conf.set(batch_setting, "37")
    spark.conf.set(ROWS_PER_SALT_SETTING, "100")
    nearest_df = overlap.find_nearest_items(make_memberships_df(spark, sets), 500, 4)
    assert_rows_equal(nearest_df, brute_force_nearest(sets, 500, 4))


def test_many_duplicate_sets_are_not_compared_pairwise(spark):
    spark.conf.set(ROWS_PER_SALT_SETTING, "10000")
    duplicates_df = spark.range(100_000).selectExpr(
        "id AS item", "explode(sequence(1, 6)) AS member"
    )
    nearest_df = overlap.find_nearest_items(duplicates_df, n=2, min_common=5)
    assert_rows_equal(
        nearest_df.groupBy("other").count(), [(0, 99_999), (1, 99_999), (2, 2)]
    )


def test_members_shared_by_all_items_do_not_cause_quadratic_candidate_growth(
    spark, monkeypatch
):
    monkeypatch.setattr(overlap, "HOLDERS_PER_LIST", 30)
    spark.conf.set(ROWS_PER_SALT_SETTING, "10000")
    candidate_counts = []
    original_candidates = overlap._candidates

    def spy_on_candidates(*args):
        candidates_df = original_candidates(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(overlap, "_candidates", spy_on_candidates)
    for n_items in (200, 400):
        rng = Random(n_items)
        sets = {
            item: {*range(-5 - item % 2, 0), *rng.sample(range(3 * n_items), item % 7)}
            for item in range(n_items)
        }
        nearest_df = overlap.find_nearest_items(make_memberships_df(spark, sets), 10, 5)
        assert_rows_equal(nearest_df, brute_force_nearest(sets, 10, 5))
    assert candidate_counts[1] < 2.5 * candidate_counts[0]


def test_few_frequent_members_do_not_trigger_extra_full_scans(spark, monkeypatch):
    monkeypatch.setattr(overlap, "HOLDERS_PER_LIST", 15)
    spark.conf.set(ROWS_PER_SALT_SETTING, "10000")
    rng = Random(7)
    sets = {item: {-1, -2, *rng.sample(range(2000), 300)} for item in range(20)}
    with cost_of_block(spark) as cost:
        nearest_df = overlap.find_nearest_items(make_memberships_df(spark, sets), 10, 5)
        assert_rows_equal(nearest_df, brute_force_nearest(sets, 10, 5))
    assert 0 < cost.rows_read < 5 * sum(map(len, sets.values()))


def test_similar_films_ignores_null_ids_and_duplicate_ratings(spark, tmp_path):
    users_by_film = {1: {*range(6)}, 2: {*range(5), 8}, 3: {*range(4)}}
    rows = [
        make_rating_row(user, film, None)
        for film, users in users_by_film.items()
        for user in [*users, None]
    ]
    rows += [make_rating_row(user, None) for user in range(6)]
    result_df = similar_films(spark, write_data_folder(tmp_path, ratings=rows * 2))
    assert_rows_equal(result_df, [(1, 1, 2, 5, 5 / 7), (2, 1, 1, 5, 5 / 7)])


@pytest.mark.parametrize(
    ("threshold", "min_size"), [("0.6", 10), ("0.5", 1), ("0.3", 4), ("1", 1)]
)
def test_similar_pairs_match_brute_force(spark, sets, threshold, min_size):
    eligible_items = [
        item for item, members in sets.items() if len(members) >= min_size
    ]
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(eligible_items, 2)
    )
    expected = [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in pairs
        if Fraction(intersection_size, union_size) >= Fraction(threshold)
    ]
    assert_rows_equal(
        overlap.find_similar_pairs(
            make_memberships_df(spark, sets), float(threshold), min_size
        ),
        expected,
    )


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "x", "😀"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_fuzzy_join_matches_brute_force(spark, max_edits):
    rng = Random(max_edits)
    references = {
        "".join(rng.choices("abcdéf😀 ", k=rng.randrange(18))) for _ in range(60)
    }
    queries = {
        apply_random_edits(rng, text, rng.randrange(6))
        for text in sorted(references) * 8
    }
    left_df = create_small_df(spark, [(text,) for text in queries], "wanted string")
    right_df = create_small_df(
        spark, [(text,) for text in [*references, None]], "known string"
    )
    distances = (
        (query, ref, edit_distance(query, ref))
        for query, ref in product(queries, references)
    )
    result_df = fuzzy_join(left_df, right_df, "wanted", "known", max_edits)
    assert_rows_equal(
        result_df.select("wanted", "known", "distance"),
        [row for row in distances if row[2] <= max_edits],
    )


@pytest.mark.parametrize("n_known", [1, 30])
def test_fuzzy_join_avoids_hash_join_on_exploded_texts(spark, n_known):
    left_df = create_small_df(spark, [("a long title 0",)], "wanted string")
    right_df = create_small_df(
        spark, [(f"a long title {n}",) for n in range(n_known)], "known string"
    )
    with setting(spark, BROADCAST_LIMIT_SETTING, "10MB"):
        result_df = fuzzy_join(left_df, right_df, "wanted", "known", 2)
        assert len(result_df.collect()) == n_known
    assert "HashJoin" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("seed", [0, 1])
def test_connected_components_handles_long_chains_and_hubs(spark, seed):
    rng = Random(seed)
    chain = rng.sample(range(200), 200) if seed else list(range(200))
    edges = list(zip(chain, chain[1:]))
    edges += [(350, node) for node in range(300, 400)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    expected = [
        (node, min(component))
        for component in components(edges)
        for node in component - {min(component)}
    ]
    edges_df = create_small_df(
        spark, [*edges, (None, 1), (900, 900)], "one int, other int"
    )
    assert_rows_equal(connected_components(edges_df, "one", "other"), expected)
