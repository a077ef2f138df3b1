"""Bounded-size shared arrays and Bloom filters for pruning rows before a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    lit,
    shiftrightunsigned,
    xxhash64,
)

BITS_PER_KEY = 32
# Caps the filter at 8 MiB. Beyond that, the false positive rate grows instead of the size.
MAX_SIEVE_CELLS = 2**20


def shared_array(spark: SparkSession, values: np.ndarray) -> Column:
    """Return an array as a scalar subquery. Unlike a literal, it is not inlined in every plan."""
    list_array = pa.ListArray.from_arrays([0, len(values)], values)
    return spark.createDataFrame(pa.table({"values": list_array})).scalar()


def bloom_might_contain(keys: DataFrame, key: str) -> Column:
    """Return a Bloom filter predicate testing whether the value of ``key`` may occur in ``keys``.

    The filter uses one hash function. It has no false negatives but occasional false positives, so
    an exact join or aggregation must follow. The predicate is never null, so its negation selects
    all other rows. ``keys`` is read twice and should be materialized.
    """
    n_cells = min(keys.count() * BITS_PER_KEY // 64 + 1, MAX_SIEVE_CELLS)
    cell_index = shiftrightunsigned(xxhash64(key), 6) % n_cells
    bit_index = xxhash64(key).bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    cell_bits = (
        keys.groupBy(cell_index.alias("cell"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_cells, np.int64)
    bitset[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return shared_array(keys.sparkSession, bitset)[cell_index].bitwiseAND(bit_mask) != 0
