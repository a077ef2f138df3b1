"""Look up a few keys in a large stored table without a full scan or shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from filmyard.operators.columns import column
from filmyard.operators.joins import join_null_safe
from filmyard.session import BROADCAST_LIMIT_SETTING, get_bytes_setting

BUCKET_COLUMN = "key_bucket"
N_BUCKETS = 4096
# Estimated broadcast overhead per key, in addition to its string length.
BYTES_PER_KEY = 48


def _hash_bucket(key: str) -> Column:
    return pmod(xxhash64(column(key)), lit(N_BUCKETS)).cast("int").alias(BUCKET_COLUMN)


def sort_by_bucket(rows: DataFrame, key: str) -> DataFrame:
    """Sort partitions by a hash bucket of ``key``, so Parquet statistics enable data skipping."""
    return rows.select("*", _hash_bucket(key)).sortWithinPartitions(BUCKET_COLUMN)


class LookupKeys:
    """The distinct values of ``key`` in ``rows``, with statistics collected once for all lookups.

    Set ``is_grouped`` if the rows are already grouped by ``key``. Unless a key is null, a lookup
    then preserves their partitioning, so its result can be grouped without another shuffle.
    """

    def __init__(self, rows: DataFrame, key: str, is_grouped: bool = False):
        values = rows.select(column(key))
        self._key = key
        self._values = values if is_grouped else values.distinct()
        n_bytes = zeroifnull(octet_length(column(key).cast("string"))) + BYTES_PER_KEY
        has_null = bool_or(column(key).isNull())
        bucket_stats = (
            self._values.groupBy(_hash_bucket(key))
            .agg(F.sum(n_bytes), has_null)
            .collect()
        )
        self._sizes = {bucket: size for bucket, size, _ in bucket_stats}
        self._never_null = is_grouped and not any(
            contains_null for *_, contains_null in bucket_stats
        )
        if sum(self._sizes.values()) <= get_bytes_setting(
            rows.sparkSession, BROADCAST_LIMIT_SETTING
        ):
            self._values = broadcast(self._values)

    def pick(self, table: DataFrame) -> DataFrame:
        """Return the rows matching these keys from a table written with ``sort_by_bucket``.

        The table must be bucketed on the same key. Other buckets are pruned in the scan, and the
        remaining rows are not shuffled if the keys fit the session's broadcast limit.
        """
        if len(self._sizes) <= N_BUCKETS // 2:
            table = table.filter(
                f"{BUCKET_COLUMN} IN ({', '.join(map(str, [-1, *self._sizes]))})"
            )
        return join_null_safe(
            table, self._values, [self._key], "left_semi", never_null=self._never_null
        ).drop(BUCKET_COLUMN)
