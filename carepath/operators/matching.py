"""Pairs of treated and untreated rows that are otherwise alike."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a cell numbered in one task; larger cells are dealt into parts.
PART = 50_000


def matched_pairs(
    rows: DataFrame, key: str, treated: str, exact: Sequence[str], rounds: Sequence[Mapping[str, float]],
    enough: float, store,
) -> DataFrame:
    """Pairs (treated_id, untreated_id) of rows that agree in ``exact``, each row in one at most.

    Every round gives a width for each measure: rows whose measures fall in the same steps of that
    width form a cell, and the rows of a cell are paired in an order that only depends on their
    keys. Rounds get coarser and take what is left. They end once ``enough`` of the largest possible number
    of pairs is reached, so that poor matches are only made where they are needed. NULL is a value
    of its own. ``store`` writes a table and reads it back.
    """
    total = rows.groupBy(*exact).agg(
        F.count_if(F.col(treated)).alias("t"), F.count_if(~F.col(treated)).alias("u")
    ).agg(F.sum(F.least("t", "u")).alias("possible"), F.sum(F.col("t") + F.col("u")).alias("rows")).first()
    possible = total["possible"] or 0
    parts = -(-(total["rows"] or 1) // PART)
    left, pairs, found = rows, None, 0
    for widths in rounds:
        cell = [F.col(c) for c in exact] + [F.floor(F.col(c) / w).alias(f"_{c}") for c, w in widths.items()]
        cells = left.select(key, treated, F.struct(*cell).alias("cell"), F.pmod(F.xxhash64(key), F.lit(parts)).alias("part"))
        order = Window.partitionBy("cell", "part", treated).orderBy(F.xxhash64(F.lit(1), key), key)
        numbered = cells.withColumn("nth", F.row_number().over(order))
        both = numbered.groupBy("cell", "part", "nth").agg(
            F.max(F.when(F.col(treated), F.col(key))).alias("treated_id"),
            F.max(F.when(~F.col(treated), F.col(key))).alias("untreated_id"),
        )
        new = store(both.where("treated_id IS NOT NULL AND untreated_id IS NOT NULL").select("treated_id", "untreated_id"))
        pairs = new if pairs is None else pairs.union(new)
        found += new.count()
        if found >= enough * possible:
            break
        used = new.select(F.explode(F.array("treated_id", "untreated_id")).alias(key))
        left = left.join(used, key, "left_anti")
    return pairs
