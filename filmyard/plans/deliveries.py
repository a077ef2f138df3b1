"""Helpers for deliveries: numbered input batches, each corresponding to one job run."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame

from filmyard.operators.aggregates import collect_distinct_values
from filmyard.operators.filters import filter_equals


def list_deliveries(*dfs: DataFrame) -> list[int]:
    """Return the distinct delivery numbers across all DataFrames, in ascending order."""
    deliveries = reduce(DataFrame.union, (df.select("delivery") for df in dfs))
    return collect_distinct_values(deliveries, "delivery")


def iter_deliveries(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each delivery's number and rows, in ascending order."""
    for delivery in list_deliveries(df):
        yield delivery, filter_equals(df, "delivery", delivery)


def format_delivery_id(delivery: int) -> str:
    """Return the load id that tables use to record that a delivery has been written."""
    return f"delivery-{delivery}"
