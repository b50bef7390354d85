"""Frequent combinations of items, and how they go with an outcome."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.functions import columns as C
from carepath.operators.cache import cached

#: Pairs of item set and pattern that a task compares at once (4 bytes each).
COMPARED = 1 << 23


def treatment_items() -> Column:
    """What a prepared encounter shows, as sorted texts such as ``insulin=Up``: its age group, the
    categories of its three diagnoses, its HbA1c result if measured and every drug prescribed."""

    def item(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), value)  # NULL stays NULL

    def unless(c: str, absent: str) -> Column:
        return item(c, F.when(F.col(c) != absent, F.col(c)))

    diagnoses = [item("diagnosis", C.diagnosis_category(c)) for c in ("diag_1", "diag_2", "diag_3")]
    found = [item("age_group", F.col("age_group")), *diagnoses, unless("a1c_result", "None")]
    found += [unless(c, "No") for c in S.DRUG_COLUMNS]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*found))))


def _one_item_more(found: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Sorted item sets of one item more than ``found``, whose parts are all in there."""
    known, more = set(found), []
    for _, alike in groupby(sorted(found), key=lambda items: items[:-1]):
        for a, b in combinations(alike, 2):
            items = (*a, b[-1])
            if all(items[:i] + items[i + 1 :] in known for i in range(len(items) - 2)):
                more.append(items)
    return more


def _outcomes(sets: DataFrame, patterns: list[tuple[str, ...]]) -> DataFrame:
    """(pattern, total_cases, readmitted_cases): in how many rows of ``sets`` (items, n, flags) each
    pattern is, by its place in ``patterns``."""
    place = {item: i for i, item in enumerate(sorted({item for items in patterns for item in items}))}
    sizes = np.array([len(items) for items in patterns], np.float32)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holds = np.zeros((len(place), len(patterns)), np.float32)
        for p, items in enumerate(patterns):
            holds[[place[i] for i in items], p] = 1
        cases = np.zeros((2, len(patterns)), np.int64)
        step = max(1, COMPARED // len(patterns))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.iloc[start : start + step]
                has = np.zeros((len(part), len(place)), np.float32)
                for row, items in enumerate(part["items"]):
                    has[row, [place[i] for i in items if i in place]] = 1
                contained = (has @ holds == sizes).astype(np.float64)
                cases += (part[["n", "flags"]].to_numpy(np.float64).T @ contained).astype(np.int64)
        seen = np.nonzero(cases[0])[0]
        yield pd.DataFrame({"pattern": seen, "total_cases": cases[0, seen], "readmitted_cases": cases[1, seen]})

    counts = sets.mapInPandas(count, "pattern bigint, total_cases bigint, readmitted_cases bigint")
    return counts.groupBy("pattern").agg(*[F.sum(c).alias(c) for c in ("total_cases", "readmitted_cases")])


def frequent_patterns(rows: DataFrame, percent: int = 1) -> DataFrame:
    """Every set of items that at least ``percent`` % of ``rows`` (items, flag 0 or 1) contain.

    Returns items (sorted), total_cases, readmitted_cases (sum of the flag), readmission_rate and
    lift, the rate over that of all rows. The rows are read once: what counts is how many have the
    same frequent items. Over these, patterns are counted by their size, as one can only be frequent
    if all its parts are. Their number depends on how many items a row has, not on the number of
    rows, so they are sent to the tasks.
    """
    spark = rows.sparkSession
    sums = [F.sum("n").alias("n"), F.sum("flags").alias("flags")]
    found: list[tuple[list[str], int, int]] = []
    with cached(rows.groupBy("items").agg(F.count(F.lit(1)).alias("n"), F.sum("flag").cast("bigint").alias("flags"))) as sets:
        total = sets.agg(*sums).first()
        least = -(-(total["n"] or 0) * percent // 100)
        single = sets.select(F.explode(F.array_distinct("items")).alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
        items = sorted(r["item"] for r in single.where(F.col("n") >= least).collect())
        frequent = F.array_intersect("items", F.array(*map(F.lit, items)).cast("array<string>")).alias("items")
        with cached(sets.groupBy(frequent).agg(*sums).where("size(items) > 0")) as few:
            patterns = [(item,) for item in items]
            while patterns:
                counts = _outcomes(few, patterns).where(F.col("total_cases") >= least).collect()
                found += [(list(patterns[p]), n, flags) for p, n, flags in counts]
                patterns = _one_item_more([patterns[r["pattern"]] for r in counts])
    counts = spark.createDataFrame(found, "items array<string>, total_cases bigint, readmitted_cases bigint")
    rate = F.col("readmitted_cases") / F.col("total_cases")
    overall = F.lit(total["flags"] / total["n"] if total["n"] else None).cast("double")
    return counts.select("*", rate.alias("readmission_rate"), F.try_divide(rate, overall).alias("lift"))
