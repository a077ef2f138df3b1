"""Baseline rating predictor: global mean plus a film bias plus a user bias."""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, greatest, least, lit

from filmyard.functions.cells import round_estimate
from filmyard.models.rating_blocks import MESSAGE_SCHEMA, RatingPartition, rating_blocks
from filmyard.operators.skew import HotKeys
from filmyard.plans.ratings import RATING_SCALE
from filmyard.workspace import materialize, materialize_iteration


def _compute_user_offsets(
    block: RatingPartition, mean: float, damping: float
) -> np.ndarray:
    """Compute a block's user offsets from its film offsets, or zeros if there are none yet."""
    if block.inbox is None:
        return np.zeros(len(block["user_ids"]))
    (film_offsets,) = block.received()
    residuals = np.nan_to_num(block["ratings"] - mean - film_offsets[block.slots])
    return np.bincount(block.users, residuals) / (np.bincount(block.users) + damping)


def _sum_film_residuals(
    block: RatingPartition, mean: float, damping: float
) -> pa.Table:
    """Sum a block's rating residuals per film, after subtracting the mean and user offsets."""
    user_offsets = _compute_user_offsets(block, mean, damping)
    residuals = np.nan_to_num(block["ratings"] - mean - user_offsets[block.users])
    return block.send([np.bincount(block.slots, residuals)])


def _build_user_offset_table(
    block: RatingPartition, mean: float, damping: float
) -> pa.Table:
    return pa.table(
        {
            "user_id": block["user_ids"],
            "offset": _compute_user_offsets(block, mean, damping),
        }
    )


@dataclass(frozen=True)
class BiasModel:
    """The global ``mean`` rating, with tables of each film's and each user's ``offset`` from it."""

    mean: float
    films: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, passes: int, damping: float) -> Self:
        """Fit by alternating least squares, updating all films and then all users in each pass.

        ``damping`` regularises the offsets by acting as that many zero-residual ratings, so a few
        extreme ratings cannot dominate. ``ratings`` must be materialized, with one row per user and
        film.
        """
        (mean,) = ratings.agg(avg("rating")).first()
        if mean is None:
            mean = (RATING_SCALE[0] + RATING_SCALE[-1]) / 2
        sum_residuals = partial(_sum_film_residuals, mean=mean, damping=damping)
        build_user_table = partial(_build_user_offset_table, mean=mean, damping=damping)
        with rating_blocks(ratings) as blocks:
            residual_sums = blocks.apply(sum_residuals, MESSAGE_SCHEMA)
            for _ in range(passes - 1):
                residual_sums = blocks.apply(
                    sum_residuals, MESSAGE_SCHEMA, blocks.answer(residual_sums, damping)
                )
            residual_sums = materialize(residual_sums, "film-sums")
            film_offsets = blocks.per_film(residual_sums, damping).selectExpr(
                "movie_id", "values[0] AS offset"
            )
            film_offsets = materialize(film_offsets, "film-offsets")
            schema = "user_id bigint, offset double"
            user_offsets = blocks.apply(
                build_user_table, schema, blocks.answer(residual_sums, damping)
            )
            user_offsets = materialize_iteration(
                user_offsets, "user-offsets", residual_sums
            )
        return cls(mean, film_offsets, user_offsets)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, clamped to the scale. Unknown users and films get offset 0."""
        joined, estimate = pairs, lit(self.mean)
        for key, offsets in (("movie_id", self.films), ("user_id", self.users)):
            hot_keys = HotKeys.measure(pairs, key, spread_by=["user_id", "movie_id"])
            joined = hot_keys.join(
                joined, offsets.withColumnRenamed("offset", f"{key}_offset"), "left"
            )
            estimate += coalesce(f"{key}_offset", lit(0.0))
        clamped = least(greatest(estimate, lit(RATING_SCALE[0])), lit(RATING_SCALE[-1]))
        return joined.select(
            *pairs.columns, round_estimate(clamped).alias("predicted_rating")
        )
