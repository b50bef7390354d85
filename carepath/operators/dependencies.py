"""Columns that determine other columns of a table, fully or nearly."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Columns of more values are compared with the rest after their rows were dealt out by value.
WIDE = 50_000
#: Rows that are counted at once.
ROWS = 100_000
_CELLS = "i int, j int, a long, b long, n long"


def _counted(batch: pd.DataFrame, pairs: Sequence[tuple[int, int]]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each pair of columns the combinations of values: both values, their number, and where each
    first value starts."""
    known = {c: pd.factorize(batch.iloc[:, c].to_numpy()) for c in {c for pair in pairs for c in pair}}
    for i, j in pairs:
        (a, values), (b, others) = known[i], known[j]
        cells, size = a * len(others) + b, len(values) * len(others)
        if size <= 10 * ROWS:
            n = np.bincount(cells, minlength=size)
            both = np.flatnonzero(n)
            n = n[both]
        else:
            both, n = np.unique(cells, return_counts=True)
        first = both // len(others)
        yield values[first], others[both % len(others)], n, np.flatnonzero(np.diff(first, prepend=-1))


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= ROWS:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def _kept_in_parts(codes: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """(i, j, kept): rows of the most frequent dependent of each determinant value, found in each
    part of the rows and added up. The whole table keeps no more than its parts do."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = np.zeros(len(pairs), np.int64)
        for batch in _batches(batches):
            kept += [np.maximum.reduceat(n, starts).sum() for _, _, n, starts in _counted(batch, pairs)]
        yield pd.DataFrame({"i": [i for i, _ in pairs], "j": [j for _, j in pairs], "kept": kept})

    return codes.mapInPandas(count, "i int, j int, kept long").groupBy("i", "j").agg(F.sum("kept").alias("kept"))


def _kept(codes: DataFrame, pairs: list[tuple[int, int]], by: int | None = None) -> DataFrame:
    """(i, j, kept) for the whole table. With ``by``, the determinant of all pairs, rows are sorted by
    its value first: only values at the edge of a batch go on to others, so their counts meet."""
    if by is not None:
        codes = codes.repartition(codes.columns[by]).sortWithinPartitions(codes.columns[by])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _batches(batches):
            edges = None if by is None else batch.iloc[[0, -1], by].to_numpy()
            for (i, j), (a, b, n, starts) in zip(pairs, _counted(batch, pairs), strict=True):
                if edges is not None:
                    inner = ~np.isin(a[starts], edges)
                    yield pd.DataFrame({"i": [i], "j": j, "a": None, "b": None, "n": np.maximum.reduceat(n, starts)[inner].sum()})
                    open_ = np.isin(a, edges)
                    a, b, n = a[open_], b[open_], n[open_]
                yield pd.DataFrame({"i": i, "j": j, "a": a, "b": b, "n": n})

    cells = codes.mapInPandas(count, _CELLS).groupBy("i", "j", "a", "b").agg(F.sum("n").alias("n"))
    return cells.groupBy("i", "j", "a").agg(F.max("n").alias("n")).groupBy("i", "j").agg(F.sum("n").alias("kept"))


def column_dependencies(
    rows: DataFrame, columns: Sequence[str], store, percent: int = 10, wide: int = WIDE
) -> DataFrame:
    """(determinant, dependent, exceptions, strength) for every ordered pair of columns.

    ``exceptions`` are the fewest rows to leave out so that rows of equal determinant have equal
    dependents; ``others`` are the rows that do not have the dependent's most frequent value.
    Pairs with exceptions above ``percent`` % of others are left out, and dependents with one value
    only. NULL is a value. ``store`` writes a table and reads it back.

    Counts of single columns rule out most pairs with a key: d values of the determinant can
    explain no more than d times the rows of the dependent's most frequent value. Most other pairs
    have too many exceptions within the parts of the table already, which are counted in place. For
    the rest, the combinations of values are counted over the whole table; a determinant of over
    ``wide`` values has nearly as many as rows, so there the rows meet by its value instead.
    """
    spark = rows.sparkSession
    codes = store(rows.select(*[F.xxhash64(F.lit(0), F.col(c).isNull(), c).alias(c) for c in columns]))
    single = codes.unpivot([], list(columns), "column", "value").groupBy("column", "value").count()
    found = {r["column"]: r for r in single.groupBy("column").agg(
        F.count(F.lit(1)).alias("values"), F.max("count").alias("most"), F.sum("count").alias("rows")
    ).collect()}
    schema = "determinant string, dependent string, exceptions bigint, strength double"
    if not found:
        return spark.createDataFrame([], schema)
    sizes = [found[c] for c in columns]
    others = [s["rows"] - s["most"] for s in sizes]

    def possible(i: int, j: int, kept: int) -> bool:
        return i != j and others[j] > 0 and 100 * (sizes[j]["rows"] - kept) <= percent * others[j]

    every = range(len(columns))
    asked = [(i, j) for i in every for j in every if possible(i, j, sizes[i]["values"] * sizes[j]["most"])]
    narrow = [(i, j) for i, j in asked if sizes[i]["values"] <= wide]
    if narrow:
        narrow = [(r["i"], r["j"]) for r in _kept_in_parts(codes, narrow).collect() if possible(*r)]
    kept = [_kept(codes, narrow)] if narrow else []
    for i in every:
        pairs = [(a, b) for a, b in asked if a == i and sizes[a]["values"] > wide]
        if pairs:
            kept.append(_kept(codes, pairs, by=i))
    out = [
        (columns[i], columns[j], sizes[j]["rows"] - n, 1 - (sizes[j]["rows"] - n) / others[j])
        for part in kept for i, j, n in part.collect() if possible(i, j, n)
    ]
    return spark.createDataFrame(out, schema)
