"""Brute-force reference implementations of the search and graph algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    result, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        result.append(component)
    return result
