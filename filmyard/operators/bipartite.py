"""Cached, partitioned bipartite graph edges for repeated joins with node values."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit

from filmyard.operators.skew import SALT_COLUMN, HotKeys
from filmyard.session import BROADCAST_LIMIT_SETTING, get_bytes_setting
from filmyard.workspace import cached

# Estimated broadcast size of one node with a short key and one numeric value.
BYTES_PER_NODE = 48
MIN_PARTITION_EDGES = 10_000
MAX_PARTITION_EDGES = 5_000_000

JoinFn = Callable[[DataFrame], DataFrame]


def choose_num_partitions(spark: SparkSession, n_edges: int) -> int:
    """Choose one partition per core, unless that makes partitions too small or too large."""
    min_partitions, max_partitions = (
        n_edges // size + 1 for size in (MAX_PARTITION_EDGES, MIN_PARTITION_EDGES)
    )
    return max(
        min_partitions, min(max_partitions, spark.sparkContext.defaultParallelism)
    )


@contextmanager
def _cache_partitioned_edges(
    edges: DataFrame, n_edges: int, hot: HotKeys
) -> Iterator[tuple[DataFrame, JoinFn]]:
    """Yield cached edges partitioned by one endpoint, and a join that does not reshuffle them."""
    keys = [hot.key, SALT_COLUMN] if hot.lanes else [hot.key]
    n_partitions = choose_num_partitions(edges.sparkSession, n_edges)
    partitioned = (
        hot.deal(edges).repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    )

    def join_values(values: DataFrame) -> DataFrame:
        replicated = hot.copy(values) if hot.lanes else values
        return partitioned.join(replicated.repartition(n_partitions, *keys), keys)

    with cached(partitioned):
        # The planner only knows a cached table's partitioning once it has been materialized.
        partitioned.count()
        yield partitioned, join_values


@contextmanager
def resident_edges(
    edges: DataFrame, many: str, few: str
) -> Iterator[dict[str, JoinFn]]:
    """Yield, for each endpoint column, a function that joins one value per node onto the edges.

    The edges are shuffled once, with hot keys salted; after that only node values are shuffled.
    Values for the lower-cardinality ``few`` side are broadcast if they fit the session's limit.
    Otherwise that side gets its own partitioned copy of the edges. Lost partitions are recomputed
    from ``edges``, which should be a materialized table.
    """
    degrees = edges.groupBy(few).count()
    n_nodes, n_edges = degrees.agg(count("*"), coalesce(F.sum("count"), lit(0))).first()
    with _cache_partitioned_edges(
        edges, n_edges, HotKeys.measure(edges, many, [few])
    ) as (partitioned, join_many):
        if n_nodes * BYTES_PER_NODE <= get_bytes_setting(
            edges.sparkSession, BROADCAST_LIMIT_SETTING
        ):
            yield {
                many: join_many,
                few: lambda values: partitioned.join(broadcast(values), few),
            }
            return
        hot_keys = HotKeys.from_sizes(degrees, few, "count", [many])
        with _cache_partitioned_edges(edges, n_edges, hot_keys) as (_, join_few):
            yield {many: join_many, few: join_few}
