"""Film recommendations from a mixture model of user clusters, fitted on all ratings.

Users are clustered by the films they rate, using expectation maximisation with hard assignments.
Each cluster (the ``audience`` column) ranks all films by the probability that a member rates and
likes them, and each user gets the top unrated films from that ranking. Ratings are not sampled and
users are never cross joined with films, so the cost is linear in the number of ratings.
Ratings stay partitioned into user blocks; only per-film counts and top-ranked films are shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    posexplode,
    sequence,
)

from filmyard.models.rating_blocks import (
    MESSAGE_SCHEMA,
    RatingPartition,
    RatingBlocks,
    rating_blocks,
)
from filmyard.operators.ordering import number_rows
from filmyard.workspace import (
    materialize,
    materialize_iteration,
    materialize_with_cleanup,
)

LIKE_THRESHOLD = 4.0
N_CLUSTERS = 64
CLUSTERING_ITERATIONS = 2
# Smoothing for cluster assignment: a pseudo-count of raters added to every film.
PRIOR_RATERS = 40
# Smoothing for ranking: pseudo-ratings added to each cluster, distributed by global popularity.
PRIOR_RATINGS = 3000
# Log probabilities are scaled to integers so that their sums do not depend on row order.
LOG_PROB_SCALE = 10**6
RANKS_PER_BLOCK = 1024
SCORE_BUCKETS_PER_DOUBLING = 16

# One row per block: each user's cluster, and each cluster's total and max per-user rating counts.
_ASSIGNMENT_SCHEMA = (
    "home int, audiences binary, sizes array<bigint>, most_rated array<bigint>"
)


def _compute_like_probabilities(ratings: DataFrame) -> DataFrame:
    """Return each film's rater count and the smoothed probability that a rater likes it."""
    n_raters = count("*")
    n_likes = count_if(col("rating") >= LIKE_THRESHOLD)
    like_prob = (n_likes + 1) / (n_raters + 2)
    return ratings.groupBy("movie_id").agg(
        n_raters.alias("n_raters"), like_prob.alias("appeal")
    )


def _build_assignment_table(
    block: RatingPartition, assignments: np.ndarray
) -> pa.Table:
    sizes = np.bincount(assignments[block.users], minlength=N_CLUSTERS)
    max_ratings = np.zeros(N_CLUSTERS, np.int64)
    np.maximum.at(max_ratings, assignments, np.bincount(block.users))
    arrays = (
        np.int32([block.number]),
        [assignments.astype(np.uint8).tobytes()],
        [sizes],
        [max_ratings],
    )
    return pa.table(list(arrays), names=["home", "audiences", "sizes", "most_rated"])


def _read_cluster_assignments(block: RatingPartition) -> np.ndarray:
    return np.frombuffer(block.inbox["audiences"].drop_null()[0].as_py(), np.uint8)


def _init_clusters(block: RatingPartition, seeds: list[int]) -> pa.Table:
    """Assign each user to the cluster of the least popular seed film they rated, or cluster 0."""
    movie_ids = block["movie_ids"]
    seed_clusters = np.zeros(block.n_slots, np.uint8)
    for cluster, seed in enumerate(seeds, start=1):
        seed_clusters[movie_ids == seed] = cluster
    assignments = np.zeros(len(block["user_ids"]), np.uint8)
    np.maximum.at(assignments, block.users, seed_clusters[block.slots])
    return _build_assignment_table(block, assignments)


def _count_raters_by_cluster(block: RatingPartition) -> pa.Table:
    """Emit a vector of per-film rater counts for each cluster."""
    rating_clusters = _read_cluster_assignments(block)[block.users]
    cluster_slots = (
        block.slots[rating_clusters == cluster] for cluster in range(N_CLUSTERS)
    )
    return block.send(
        np.bincount(slots, minlength=block.n_slots) for slots in cluster_slots
    )


def _cluster_log_likelihood(rater_counts: np.ndarray, share: float) -> np.ndarray:
    """Return each film's smoothed, scaled log-likelihood in a cluster with this rating share."""
    return np.trunc(np.log(rater_counts / share + PRIOR_RATERS) * LOG_PROB_SCALE)


def _reassign_clusters(block: RatingPartition, shares: list[float]) -> pa.Table:
    """Assign each user to the cluster with the highest log-likelihood; ties go to the first.

    A user's own rating is excluded from the counts, otherwise users would never change cluster.
    """
    assignments = _read_cluster_assignments(block).copy()
    rating_clusters = assignments[block.users]
    best_scores = np.zeros(len(assignments))
    for cluster, (rater_counts, share) in enumerate(
        zip(block.received(), shares, strict=True)
    ):
        weights = _cluster_log_likelihood(rater_counts, share)[block.slots]
        member_rows = np.flatnonzero(rating_clusters == cluster)
        weights[member_rows] = _cluster_log_likelihood(
            rater_counts[block.slots[member_rows]] - 1, share
        )
        scores = np.bincount(block.users, weights)
        assignments[scores > best_scores] = cluster
        best_scores = np.maximum(best_scores, scores)
    return _build_assignment_table(block, assignments)


def _explode_cluster_counts(assignments: DataFrame, name: str) -> DataFrame:
    return assignments.select(
        "home", posexplode(name).alias("audience", "count")
    ).filter("count > 0")


def _fit_clusters(blocks: RatingBlocks, films: DataFrame) -> DataFrame:
    """Cluster the users and return each block's assignments after the final iteration."""
    most_rated = films.orderBy(desc("n_raters"), "movie_id").take(N_CLUSTERS)
    init_fn = partial(_init_clusters, seeds=[film.movie_id for film in most_rated[1:]])
    assignments = materialize(blocks.apply(init_fn, _ASSIGNMENT_SCHEMA), "audiences")
    for _ in range(CLUSTERING_ITERATIONS):
        sizes = dict(
            _explode_cluster_counts(assignments, "sizes")
            .groupBy("audience")
            .sum("count")
            .collect()
        )
        total = max(sum(sizes.values()), 1)
        shares = [sizes.get(cluster, total) / total for cluster in range(N_CLUSTERS)]
        rater_counts = blocks.answer(
            blocks.apply(_count_raters_by_cluster, MESSAGE_SCHEMA, assignments)
        )
        inbox = rater_counts.unionByName(
            assignments.select("home", "audiences"), allowMissingColumns=True
        )
        reassigned = blocks.apply(
            partial(_reassign_clusters, shares=shares), _ASSIGNMENT_SCHEMA, inbox
        )
        assignments = materialize_iteration(reassigned, "audiences", assignments)
    return assignments


def _rank_films_by_cluster(
    rater_counts: DataFrame, films: DataFrame, depths: DataFrame
) -> DataFrame:
    """Rank films within each cluster as ``place``, at least down to its maximum ``depth``.

    All films are scored and counted per score bucket. Only the required top buckets are sorted.
    """
    counts = materialize(rater_counts.join(films, "movie_id"), "raters")
    cluster_counts = counts.select(
        *films.columns, posexplode("values").alias("audience", "count")
    )
    global_share = col("n_raters") / films.agg(F.sum("n_raters")).scalar()
    score = (col("count") + PRIOR_RATINGS * global_share) * col("appeal")
    scored = cluster_counts.select("audience", "movie_id", score.alias("score"))
    bucket = floor(log2("score") * SCORE_BUCKETS_PER_DOUBLING)
    running_count = F.sum("count").over(
        Window.partitionBy("audience").orderBy(desc("band"))
    )
    cutoffs = (
        scored.groupBy("audience", bucket.alias("band"))
        .count()
        .withColumn("n_better", running_count - col("count"))
        .join(depths.groupBy("audience").agg(F.max("depth").alias("depth")), "audience")
        .filter("n_better < depth")
        .groupBy("audience")
        .agg(F.min("band").alias("lowest"))
    )
    candidates = scored.join(broadcast(materialize(cutoffs, "chart-cuts")), "audience")
    candidates = candidates.filter(bucket >= col("lowest")).drop("lowest")
    return number_rows(candidates, ["audience"], [desc("score"), col("movie_id")])


def _top_films_per_block(rankings: DataFrame, depths: DataFrame) -> DataFrame:
    """Return each cluster's ranking per block (``home``), down to the depth its users may need."""
    starts = sequence(lit(1), "depth", lit(RANKS_PER_BLOCK))
    ranks = sequence("start", least("depth", col("start") + RANKS_PER_BLOCK - 1))
    required_ranks = depths.withColumn("start", explode(starts)).withColumn(
        "place", explode(ranks)
    )
    # The planner estimates ``required_ranks`` to be as small as ``depths`` and would broadcast it.
    return required_ranks.hint("merge").join(rankings, ["audience", "place"])


def _top_unrated_films(block: RatingPartition, n: int) -> pa.Table:
    """Return each user's top ``n`` unrated films from their cluster's ranking."""
    rankings = block.inbox.select(["audience", "place", "movie_id"]).drop_null()
    rankings = rankings.sort_by([("audience", "ascending"), ("place", "ascending")])
    ranked_ids = rankings["movie_id"].to_numpy()
    bounds = np.searchsorted(rankings["audience"].to_numpy(), np.arange(N_CLUSTERS + 1))
    unique_ids, film_indices = np.unique(
        np.concatenate([block["movie_ids"], ranked_ids]), return_inverse=True
    )
    assignments = _read_cluster_assignments(block)
    n_rated = np.bincount(block.users)
    user_ids = block["user_ids"]
    rated_keys = np.sort(block.users * len(unique_ids) + film_indices[block.slots])
    tables = []
    for cluster in np.unique(assignments).tolist():
        users, (start, end) = (
            np.flatnonzero(assignments == cluster),
            bounds[cluster : cluster + 2],
        )
        depths = np.minimum(n_rated[users] + n, end - start)
        user_indices = np.repeat(users, depths)
        ranking_rows = (
            start
            + np.arange(len(user_indices))
            - np.repeat(np.cumsum(depths) - depths, depths)
        )
        candidate_keys = (
            user_indices * len(unique_ids) + film_indices[block.n_slots + ranking_rows]
        )
        is_unrated = (
            rated_keys.take(np.searchsorted(rated_keys, candidate_keys), mode="clip")
            != candidate_keys
        )
        user_indices, ranking_rows = user_indices[is_unrated], ranking_rows[is_unrated]
        ranks = (
            np.arange(len(user_indices))
            - np.searchsorted(user_indices, user_indices)
            + 1
        ).astype(np.int32)
        arrays = [
            column[ranks <= n]
            for column in (user_ids[user_indices], ranks, ranked_ids[ranking_rows])
        ]
        tables.append(pa.table(arrays, names=["user_id", "place", "movie_id"]))
    return pa.concat_tables(tables)


def recommend(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Recommend ``n`` films that each user has not rated, ranked best first as ``place``.

    ``ratings`` has one row per user and film and is read several times. Only films with ratings are
    candidates, and a user gets fewer than ``n`` only if no more candidates remain.
    """

    def build_recommendations(blocks: RatingBlocks) -> DataFrame:
        films = materialize(_compute_like_probabilities(ratings), "film-appeal")
        assignments = _fit_clusters(blocks, films)
        depths = _explode_cluster_counts(assignments, "most_rated").withColumn(
            "depth", col("count") + n
        )
        rater_counts = blocks.per_film(
            blocks.apply(_count_raters_by_cluster, MESSAGE_SCHEMA, assignments)
        )
        top_films = _top_films_per_block(
            _rank_films_by_cluster(rater_counts, films, depths), depths
        )
        inbox = top_films.select("home", "audience", "place", "movie_id").unionByName(
            assignments.select("home", "audiences"), allowMissingColumns=True
        )
        schema = "user_id bigint, place int, movie_id bigint"
        return blocks.apply(partial(_top_unrated_films, n=n), schema, inbox)

    with rating_blocks(ratings) as blocks:
        return materialize_with_cleanup(
            ratings.sparkSession,
            partial(build_recommendations, blocks),
            "recommendations",
        )
