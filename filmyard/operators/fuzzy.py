"""An exact edit-distance join that uses blocking to avoid a cross join.

Each string is split into ``max_edits + 2`` segments, so any match contains two of them unchanged,
each at one of a few offsets. Strings are joined on these segment pairs, and only the resulting
candidates are compared (based on Li et al. 2011, "Pass-Join").
"""

import json
from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from filmyard.operators.columns import column, compute_once
from filmyard.operators.skew import HotKeys

_SEGMENT_LAYOUT_FIELDS = ("first", "second", "first_shift", "second_shift", "growth")


def _enumerate_segment_layouts(
    max_edits: int, changes: Sequence[int]
) -> list[tuple[int, ...]]:
    """List the positions of two intact segments when each other one is resized by ``changes``.

    A length change of one per segment is enough: if a segment has more edits than that, a
    neighbour has none and can be counted as changed instead.
    """
    segments = range(max_edits + 2)
    layouts = set()
    for first, second in combinations(segments, 2):
        options = (
            [0] if segment in (first, second) else changes for segment in segments
        )
        for deltas in product(*options):
            layouts.add(
                (first, second, sum(deltas[:first]), sum(deltas[:second]), sum(deltas))
            )
    return sorted(layouts)


def _with_blocking_keys(
    table: DataFrame,
    name: str,
    equal: Sequence[str],
    max_edits: int,
    changes: Sequence[int],
) -> DataFrame:
    """Explode to one row per segment layout, with a blocking ``_key`` from its two segments."""
    layouts = [
        dict(zip(_SEGMENT_LAYOUT_FIELDS, values))
        for values in _enumerate_segment_layouts(max_edits, changes)
    ]
    schema = f"array<struct<{', '.join(f'{field}: int' for field in _SEGMENT_LAYOUT_FIELDS)}>>"
    exploded = table.withColumn(
        "_at", explode(from_json(lit(json.dumps(layouts)), schema))
    )
    text, layout = column(name), col("_at")
    length = F.length(text) - layout["growth"]

    def segment_start(index: Column) -> Column:
        return (index * length / (max_edits + 2)).cast("int")

    def extract_segment(index: Column, shift: Column) -> Column:
        start = segment_start(index)
        return substring(text, start + shift + 1, segment_start(index + 1) - start)

    segments = (
        extract_segment(layout[field], layout[f"{field}_shift"])
        for field in ("first", "second")
    )
    key = xxhash64(
        *map(column, equal), length, layout["first"], layout["second"], *segments
    )
    return exploded.filter(length >= 0).withColumn("_key", key).drop("_at")


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    left_text: str,
    right_text: str,
    max_edits: int,
    equal: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct row pairs whose Levenshtein ``distance`` is at most ``max_edits``.

    The ``equal`` columns are exact join keys with the same names and types on both sides; no other
    column name may be shared. ``left`` is exploded more, so make it the smaller table, and
    deduplicate the strings beforehand to avoid repeated comparisons.
    """
    probes = _with_blocking_keys(left, left_text, equal, max_edits, changes=(-1, 0, 1))
    index = _with_blocking_keys(right, right_text, equal, max_edits, changes=(0,))
    hot_keys = HotKeys.measure(index, "_key", spread_by=right.columns)
    # The planner uses size estimates from before the explode, and would hold one side in memory.
    candidates = hot_keys.join(index, probes.hint("merge"), also_on=equal).drop("_key")
    distance = levenshtein(column(left_text), column(right_text), max_edits)
    return (
        compute_once(candidates, "distance", distance)
        .filter(col("distance") >= 0)
        .distinct()
    )
