"""Entity resolution for films, people and companies."""

import json
import re
from random import Random

import pytest

from filmyard.jobs import identity
from tests.brute_force import components, edit_distance
from tests.building import (
    make_film_record,
    make_catalogue_row,
    make_page_row,
    write_data_folder,
)
from tests.comparing import assert_rows_equal, query_rows

parametrize_data_dirs = pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])


def normalize_title(title):
    return re.sub(r"\([^()]*\)\Z", "", (title or "").lower().strip(" ")).strip(" ")


def brute_force_candidates(title, year, catalogue):
    if not title or not isinstance(year, int):
        return
    for row in catalogue:
        candidate_title = normalize_title(row["title"])
        release_date = row["release_date"]
        if candidate_title and release_date and abs(release_date.year - year) <= 1:
            if (distance := edit_distance(title, candidate_title)) <= 2:
                yield distance, abs(release_date.year - year), row["row_no"], row[
                    "imdb_id"
                ]


@parametrize_data_dirs
def test_title_links_match_brute_force(spark, as_if_large, request, folder):
    data_dir = request.getfixturevalue(folder)
    catalogue = query_rows(data_dir, "clean_catalogue")
    records = {
        row["rec_no"]: json.loads(row["page"])
        for row in query_rows(data_dir, "readable_pages")
    }
    expected = []
    for row in query_rows(data_dir, "judged_pages"):
        if row["has_director"] and not row["has_episodes"] and row["imdb_id"] is None:
            year = records[row["rec_no"]].get("year")
            candidates = list(
                brute_force_candidates(normalize_title(row["title"]), year, catalogue)
            )
            distance, _, row_no, imdb_id = min(candidates, default=[None] * 4)
            expected.append((row["rec_no"], len(candidates), row_no, imdb_id, distance))
    assert any(row[1] for row in expected)
    assert_rows_equal(identity.link_unmatched_by_title(spark, data_dir), expected)


@parametrize_data_dirs
def test_clusters_match_brute_force(spark, as_if_large, request, folder):
    data_dir = request.getfixturevalue(folder)
    match_keys = {
        ("wiki", row["rec_no"]): {"film": row["imdb_id"], "url": row["url"]}
        for row in query_rows(data_dir, "judged_pages")
        if row["verdict"] == "film"
    }
    for row in query_rows(data_dir, "clean_catalogue"):
        id_match = re.fullmatch(r"tt[0-9]{7}", row["imdb_id"] or "")
        match_keys["catalogue", row["row_no"]] = {
            "film": id_match and id_match[0],
            "id": row["id"],
        }
    edges = [
        (member, key)
        for member in match_keys
        for key in match_keys[member].items()
        if key[1] is not None
    ]

    expected = []
    for cluster in components([*edges, *zip(match_keys, match_keys)]):
        members = cluster & set(match_keys)
        min_record_nos = [
            min(
                (record_no for source, record_no in members if source == target_source),
                default=None,
            )
            for target_source in ("wiki", "catalogue")
        ]
        n_ids = sum(node_type == "film" for node_type, _ in cluster)
        expected += [
            (*member, *min_record_nos, len(members), n_ids) for member in members
        ]
    assert_rows_equal(identity.film_identity_clusters(spark, data_dir), expected)


def test_name_variants_are_merged_and_similar_names_stay_distinct(spark, tmp_path):
    # All names are fictional.
    variants_by_name = {
        "Zoë O'Døyle": [
            "Zoë O'Døyle",
            "Zoë O'Døyle",
            "Zoe O’Doyle",
            "Zoë ODoyle",
            "ZOË O'DØYLE",
            "Zoë\xa0O'Døyle (uncredited)",
            "O'Døyle, Zoë",
        ],
        "Al Ray-Lin": ["Al Ray-Lin (voice)", "AL RAY LIN", "AL RAY LIN"],
        "Al Ray": ["Al Ray"],
        "Al Ray, Jr.": ["Al Ray, Jr.", "Al Ray, Jr.", "Al Ray Jr"],
        "Al Roy": ["Al Roy"],
        "李安": ["李安"],
        "(various)": ["(various)"],
        "?": ["?"],
    }
    credits = [
        (name, variant)
        for name, variants in variants_by_name.items()
        for variant in variants
    ]
    pages = [
        make_page_row(n, make_film_record(n, {"Director": variant}))
        for n, (_, variant) in enumerate(credits)
    ]
    resolved_df = identity.resolve_person_names(
        spark, write_data_folder(tmp_path, pages)
    )
    assert_rows_equal(resolved_df.select("canonical_name", "person"), set(credits))
    assert resolved_df.select("person_key").distinct().count() == len(variants_by_name)


def test_company_names_are_mapped_to_ids_only_with_evidence(
    spark, as_if_large, tmp_path
):
    # All companies are fictional.
    companies = {
        1: "Orla's Pictures",
        2: "Kest & Sons",
        3: "Vane Films",
        4: "Vane Studios",
        5: "Moor Films",
        6: "Moor Studios",
        7: "Northern Light Works",
    }
    films = [
        ("ORLA'S PICTURES, Inc.", []),
        ("Kest and Sons Ltd.", [1, 2]),
        ("Kest", []),
        ("Vane", [4, 1]),
        ("Moor", [5, 6]),
        ("Kest Films", []),
        ("Stranger", [1]),
        *[("NLW", [7])] * 3,
        ("[2]", list(companies)),
    ]
    pages = [
        make_page_row(n, make_film_record(n, {"Production company(s)": name}))
        for n, (name, _) in enumerate(films)
    ]
    catalogue = [
        make_catalogue_row(
            n,
            n,
            production_companies=str(
                [
                    {"name": companies[company_id], "id": company_id}
                    for company_id in ids
                ]
            ),
        )
        for n, (_, ids) in enumerate(films)
    ]
    matched_df = identity.reconcile_production_companies(
        spark, write_data_folder(tmp_path, pages, catalogue)
    )
    assert_rows_equal(
        matched_df.select("page_name", "company_id", "method", "n_films"),
        [
            ("ORLA'S PICTURES, Inc.", 1, "name", 1),
            ("Kest and Sons Ltd.", 2, "name", 1),
            ("Kest", 2, "short_name", 1),
            ("Vane", 4, "short_name", 1),
            ("Moor", None, None, 1),
            ("Kest Films", None, None, 1),
            ("Stranger", None, None, 1),
            ("NLW", 7, "shared_films", 3),
        ],
    )


def test_nearly_all_sample_company_mentions_are_matched(spark, sample_dir):
    rows = identity.reconcile_production_companies(spark, sample_dir).collect()
    n_matched = sum(row.n_films for row in rows if row.company_id is not None)
    assert n_matched >= 0.98 * sum(row.n_films for row in rows)


def test_detects_injected_false_matches_missed_by_date_rule(spark, tmp_path):
    rng = Random(5)

    def random_film():
        title = "".join(rng.choices("abcdefghijklmnop", k=12))
        year = rng.randrange(1970, 2020)
        return title, year, rng.randrange(70, 180), rng.randrange(1, 300)

    pages = []
    catalogue = []
    false_match_row_nos = set(range(0, 400, 12))
    for n in range(400):
        title, year, minutes, budget_millions = page_film = random_film()
        page_fields = {
            "title": rng.choice(
                [title, title, f"{title.upper()} (film)", f"{title}s", None]
            ),
            "Release date": str(year + (rng.random() < 0.1)),
            "Running time": rng.choice([f"{minutes} min"] * 9 + ["unknown"]),
            "Budget": f"${budget_millions} million",
        }
        pages.append(make_page_row(n, make_film_record(n, page_fields)))
        title, year, minutes, budget_millions = (
            random_film() if n in false_match_row_nos else page_film
        )
        if n % 24 == 0:
            title = page_film[
                0
            ]  # Half of the injected false matches share their page's title.
        catalogue_fields = {
            "runtime": str(minutes),
            "budget": rng.choice([f"{budget_millions}000000", "0"]),
        }
        catalogue.append(
            make_catalogue_row(
                n, n, title=title, release_date=f"{year}-05-05", **catalogue_fields
            )
        )

    rows = identity.score_match_plausibility(
        spark, write_data_folder(tmp_path, pages, catalogue)
    ).collect()
    assert len(rows) == 400
    assert not any(row.fails_date_rule for row in rows)
    assert (
        len({row.row_no for row in rows if row.is_false_match} ^ false_match_row_nos)
        <= 3
    )


def test_every_edge_case_pair_gets_a_match_probability(spark, as_if_large, awkward_dir):
    rows = identity.score_match_plausibility(spark, awkward_dir).collect()
    assert len(rows) == len(query_rows(awkward_dir, "join_film_sources"))
    assert all(0 <= row.match_probability <= 1 for row in rows)


def test_model_flags_superset_of_date_rule_failures_at_low_rate(spark, sample_dir):
    rows = identity.score_match_plausibility(spark, sample_dir).collect()
    flagged_by_rule, flagged_by_model = (
        {row.row_no for row in rows if row[flag]}
        for flag in ("fails_date_rule", "is_false_match")
    )
    assert flagged_by_rule and flagged_by_rule < flagged_by_model
    assert len(flagged_by_model) < 0.1 * len(rows)
