"""Comparing all rows that share a key, in tiles of bounded size.

A key that few rows have makes one tile. The rows of a common key are dealt into parts, and each
pair of parts makes a tile, so that every two rows meet in one task that never holds more than
two parts, however many rows the key has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What tells tiles apart.
TILE = ["key", "part_a", "part_b"]


def tiled(rows: DataFrame, size: int) -> DataFrame:
    """(id, key, part, part_a, part_b): for every row (id, key) the tiles that it belongs to.
    Keys of a single row are left out."""
    counts = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / size).cast("int")
    dealt = rows.join(counts, "key").withColumn("parts", parts)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return dealt.select("id", "key", "part", other).select(
        "id", "key", "part", F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b")
    )


def by_tile(rows: DataFrame) -> DataFrame:
    """The rows of each tile together and in a row, for ``groups``."""
    return rows.repartition(*TILE).sortWithinPartitions(*TILE)


def groups(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of one tile after another."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch])
        keys = rest[TILE].to_numpy()
        cuts = np.nonzero((keys[1:] != keys[:-1]).any(axis=1))[0] + 1
        columns = {c: rest[c].to_numpy() for c in rest.columns}
        start = 0
        for end in cuts.tolist():
            yield {c: v[start:end] for c, v in columns.items()}
            start = end
        rest = rest.iloc[start:]
    if rest is not None and len(rest):
        yield {c: rest[c].to_numpy() for c in rest.columns}


def first_meeting(keys: list[np.ndarray], key: int) -> np.ndarray:
    """For every two members of a tile, true if they share no key smaller than ``key``: so that a
    pair counts in one of the tiles where it meets only."""
    member = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    found = np.concatenate(keys)
    member, found = member[found < key], found[found < key]
    _, at, counts = np.unique(found, return_inverse=True, return_counts=True)
    shared = counts[at] > 1
    member, at = member[shared], np.unique(at[shared], return_inverse=True)[1]
    met = np.zeros((len(keys), len(keys)), bool)
    for start in range(0, at.max(initial=-1) + 1, 4096):
        here = (at >= start) & (at < start + 4096)
        has = np.zeros((len(keys), min(4096, at.max() + 1 - start)), np.float32)
        has[member[here], at[here] - start] = 1
        met |= has @ has.T > 0
    return ~met
