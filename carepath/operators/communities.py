"""Groups of items that occur together more often than their frequencies suggest."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Gains in modularity below this are taken for rounding errors.
LEAST_GAIN = 1e-9


def co_occurrences(baskets: DataFrame, items: str) -> DataFrame:
    """(x, y, n): how many rows hold both items of the array column ``items``, for x before y;
    for x equal to y, how many rows hold x. Nulls and repeats within an array don't count."""
    held = F.array_sort(F.array_distinct(F.array_compact(items)))
    pairs = F.flatten(
        F.transform("held", lambda x, i: F.transform(
            F.slice("held", i + 1, F.size("held")), lambda y: F.struct(x.alias("x"), y.alias("y"))
        ))
    )
    found = baskets.select(held.alias("held")).select(F.inline(pairs))
    return found.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))


def modular_groups(x: np.ndarray, y: np.ndarray, weight: np.ndarray, nodes: int) -> np.ndarray:
    """The group of each node 0, 1, ... of an undirected weighted graph without loops.

    An edge is given once. Groups have a high modularity: the share of weight inside them, less the
    share expected from the weights of their nodes. Nodes move to the group that gains most, then
    whole groups merge, until neither gains anything.
    """
    start, end = np.concatenate([x, y]), np.concatenate([y, x])
    order = np.argsort(start, kind="stable")
    end, share = end[order], np.concatenate([weight, weight])[order] / (2 * weight.sum())
    bounds = np.searchsorted(start[order], np.arange(nodes + 1))
    degree = np.bincount(start[order], share, nodes)
    group, total = np.arange(nodes), degree.copy()
    while True:
        moved = True
        while moved:
            moved = False
            for node in range(nodes):
                near = slice(bounds[node], bounds[node + 1])
                old = group[node]
                total[old] -= degree[node]
                # A group without members has no weight: moving there gains 0.
                gain = np.bincount(group[end[near]], share[near], nodes) - degree[node] * total
                best = gain.argmax()
                if 2 * (gain[best] - gain[old]) > LEAST_GAIN:
                    group[node], moved = best, True
                total[group[node]] += degree[node]
        names, group = np.unique(group, return_inverse=True)
        between = np.zeros((len(names), len(names)))
        np.add.at(between, (group[start[order]], group[end]), share)
        sums = np.bincount(group, degree, len(names))
        gain = np.triu(between - np.outer(sums, sums), 1)
        a, b = np.unravel_index(gain.argmax(), gain.shape)
        if 2 * gain[a, b] <= LEAST_GAIN:
            return group
        group[group == b] = a
        total = np.bincount(group, degree, nodes)
