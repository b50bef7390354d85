"""Releasing rows in as much detail as hides each person among others."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def released_by_level(
    rows: DataFrame,
    person: str,
    levels: Sequence[dict[str, Column]],
    k: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """``rows`` without ``person``, with ``level`` (from 1) and the values of the first level that hides them.

    Each level gives the same names coarser values. It releases those rows left by the levels before
    it whose values are shared by such rows of ``k`` or more persons; NULL equals NULL. Rows that no
    level hides are withheld. A row without a person is released with others, but hides nobody.
    Persons are counted in partial aggregates, so a common combination isn't gathered in one task.
    ``store`` writes the rows of a level and reads them back.
    """
    names, left, released = list(levels[0]), rows, []
    kept = [c for c in rows.columns if c != person]
    for number, values in enumerate(levels, 1):
        coarse = left.withColumns({f"_{n}": v for n, v in values.items()})
        persons = coarse.groupBy(*[F.col(f"_{n}").alias(f"_of_{n}") for n in names]).agg(F.countDistinct(person).alias("_persons"))
        same = reduce(Column.__and__, [F.col(f"_{n}").eqNullSafe(F.col(f"_of_{n}")) for n in names])
        marked = store(coarse.join(persons.where(F.col("_persons") >= k), same, "left").drop(*[f"_of_{n}" for n in names]))
        hidden = marked.where("_persons IS NOT NULL")
        others = [c for c in kept if c not in names]
        released.append(hidden.select(F.lit(number).alias("level"), *[F.col(f"_{n}").alias(n) for n in names], *others))
        left = marked.where("_persons IS NULL").select(*rows.columns)
    return reduce(DataFrame.unionByName, released)
