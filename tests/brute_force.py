"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable

import pandas as pd


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack.extend(neighbours[node])
    return roots


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )
