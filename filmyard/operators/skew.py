"""Salted joins for tables with skewed join keys.

Spark splits a skewed partition only if both sides of the join come directly from a shuffle, which
is not the case for a side that was just aggregated by the key. This module instead detects the hot
keys, distributes their rows across salt buckets (``lanes``), and replicates the other side's rows
for those keys to every bucket.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, when, xxhash64

from filmyard.operators.columns import column

ROWS_PER_SALT_SETTING = "spark.filmyard.rowsPerLane"
DEFAULT_ROWS_PER_SALT = 100_000
# A key outside the top 4,096, like one of 4,096 salt buckets, holds under 1/4,096 of all rows.
MAX_HOT_KEYS = 4096
MAX_SALT_BUCKETS = 4096

SALT_COLUMN = "_lane"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of column ``key``, with the number of salt buckets for each in ``lanes``.

    The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries.
    The key counts affect only partition balance, never results, so they can be taken from a
    cheaper table with a similar key distribution.
    """

    key: str
    spread_by: tuple[str, ...]
    lanes: Mapping[object, int]

    @classmethod
    def measure(cls, df: DataFrame, key: str, spread_by: Sequence[str]) -> Self:
        """Detect hot keys by counting rows per key, with partial aggregation before the shuffle."""
        sizes_df = df.groupBy(column(key)).agg(F.count("*").alias("_size"))
        return cls.from_sizes(sizes_df, key, "_size", spread_by)

    @classmethod
    def from_sizes(
        cls, sizes_df: DataFrame, key: str, size_col: str, spread_by: Sequence[str]
    ) -> Self:
        """Detect hot keys from a DataFrame with one row per key and its count in ``size_col``."""
        conf = sizes_df.sparkSession.conf
        rows_per_bucket = int(
            conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
        )
        hot_key_counts = (
            sizes_df.filter(column(size_col) > rows_per_bucket)
            .orderBy(column(size_col).desc())
            .select(column(key), column(size_col))
            .take(MAX_HOT_KEYS)
        )
        bucket_counts = {
            value: min(
                2 ** math.ceil(math.log2(n_rows / rows_per_bucket)), MAX_SALT_BUCKETS
            )
            for value, n_rows in hot_key_counts
        }
        return cls(key, tuple(spread_by), bucket_counts)

    def under(self, key: str, spread_by: Sequence[str] | None = None) -> Self:
        """Return a copy with the same hot keys for a DataFrame with different column names."""
        return replace(self, key=key, spread_by=tuple(spread_by or self.spread_by))

    def lane_count(self) -> Column:
        """Return the number of salt buckets for each row's key; 1 if the key is not hot."""
        values_by_count = defaultdict(list)
        for value, count in self.lanes.items():
            if value is not None:
                values_by_count[count].append(value)
        key = column(self.key)
        bucket_count = when(key.isNull(), self.lanes.get(None, 1))
        for count, values in values_by_count.items():
            bucket_count = bucket_count.when(key.isin(values), count)
        return bucket_count.otherwise(1)

    def deal(self, df: DataFrame) -> DataFrame:
        """Add the salt column, assigning each row to one of its key's buckets."""
        row_hash = xxhash64(*map(column, self.spread_by))
        return df.withColumn(SALT_COLUMN, pmod(row_hash, self.lane_count()).cast("int"))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self.lane_count() - 1))
        )

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the key and any ``also_on`` columns, salting the hot keys.

        ``how`` must be 'inner', 'left', 'left_semi' or 'left_anti'.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how!r} join would return the copied rows more than once"
            )
        join_keys = [self.key, *also_on]
        if not self.lanes:
            return skewed_df.join(other_df, join_keys, how)
        return (
            self.deal(skewed_df)
            .join(self.copy(other_df), [*join_keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )


def join_both_skewed(
    left_df: DataFrame,
    left_hot_keys: HotKeys,
    right_df: DataFrame,
    right_hot_keys: HotKeys,
) -> DataFrame:
    """Perform a salted inner join on a key that may be skewed on either or both sides."""
    if not right_hot_keys.lanes:
        return left_hot_keys.join(left_df, right_df)
    left_df = right_hot_keys.copy(
        left_hot_keys.deal(left_df).withColumnRenamed(SALT_COLUMN, "_left_lane")
    )
    right_df = right_hot_keys.deal(
        left_hot_keys.copy(right_df).withColumnRenamed(SALT_COLUMN, "_left_lane")
    )
    return left_df.join(right_df, [left_hot_keys.key, "_left_lane", SALT_COLUMN]).drop(
        "_left_lane", SALT_COLUMN
    )
