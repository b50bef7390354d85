"""How far the values of new rows are from those of known rows, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(keys, column_name, value, n): rows with each value, as text, of each column; NULL is a value."""
    texts = [F.col(c).cast("string").alias(c) for c in columns]
    long = rows.select(*keys, *texts).unpivot(list(keys), list(columns), "column_name", "value")
    return long.groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _term(share: Column, mean: Column) -> Column:
    return F.when(share > 0, share * F.log2(share / mean)).otherwise(0.0)


def column_drift(new: DataFrame, known: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """(period, column_name, new_rows, drift): the Jensen-Shannon divergence, in bits, between the
    values of a period's new rows and those of all known rows: 0 for equal shares, 1 if no value is common.

    Only counts per value are joined. A known value that a period lacks adds half its share, so all
    of these together are worked out from what the period's values leave of the known rows. Without
    known rows the drift is a half.
    """
    seen, before = value_counts(new, [period], columns), value_counts(known, [], columns)
    new_rows = new.groupBy(F.col(period).alias("_period")).agg(F.count(F.lit(1)).alias("new_rows"))
    known_rows = known.agg(F.count(F.lit(1))).scalar()
    before = before.select(F.col("column_name").alias("c"), F.col("value").alias("v"), F.col("n").alias("m"))
    both = seen.join(before, (F.col("column_name") == F.col("c")) & F.col("value").eqNullSafe(F.col("v")), "left")
    both = both.join(new_rows, F.col(period).eqNullSafe(F.col("_period")))
    both = both.withColumn("known_rows", known_rows).fillna(0, ["m"])
    p, q = F.col("n") / F.col("new_rows"), F.col("m") / F.greatest("known_rows", F.lit(1))
    mean = (p + q) / 2
    missing = (F.max("known_rows") - F.sum("m")) / F.greatest(F.max("known_rows"), F.lit(1))
    drift = (F.sum(_term(p, mean) + _term(q, mean)) + missing) / 2
    return both.groupBy(period, "column_name").agg(F.max("new_rows").alias("new_rows"), drift.alias("drift"))
