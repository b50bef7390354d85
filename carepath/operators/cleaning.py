"""Cleaning operators: unknown markers, fills, invalid values and repeats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath import schema
from carepath.functions.columns import nullify as _nullify
from carepath.operators.joins import KEYS_LIMIT


def nullify(
    df: DataFrame,
    cols: Iterable[str] = schema.UNKNOWN_MARKED_COLUMNS,
    sentinel: str = schema.UNKNOWN,
) -> DataFrame:
    """Turn the exact ``sentinel`` text into NULL in ``cols`` (one projection)."""
    return df.withColumns({c: _nullify(c, sentinel) for c in cols if c in df.columns})


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def recode(df: DataFrame, c: str, mapping: Mapping[str, str]) -> DataFrame:
    """Rewrite exact values of a string column; other values and NULL stay."""
    expr = F.col(c)
    for old, new in mapping.items():
        expr = F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(c, expr)


def drop_invalid(df: DataFrame, c: str, invalid: str) -> DataFrame:
    """Keep rows whose value is neither NULL nor exactly ``invalid``."""
    return df.where(F.col(c).isNotNull() & (F.col(c) != F.lit(invalid)))


def mode_value(df: DataFrame, c: str):
    """Most frequent non-NULL value of ``c``; ties go to the smallest value.

    Runs one aggregation job (partial counts per task, then one row per
    distinct value) and brings back a single value.
    """
    counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(
        F.min_by(F.col(c), F.struct((-F.col("n")).alias("neg_n"), F.col(c).alias("v"))).alias("m")
    ).first()
    return None if best is None else best["m"]


def impute_mode(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fill NULLs in each column with that column's mode (NULL stays if all are NULL)."""
    fills = {c: mode_value(df, c) for c in cols}
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items() if v is not None}
    )


def dedupe(df: DataFrame, key: str = "encounter_id") -> DataFrame:
    """One row per key. Rows sharing a key are identical copies, so any one serves.

    Planned as a hash aggregate on the key with partial aggregation before the
    shuffle, so a key with many copies collapses inside each task first.
    """
    return df.dropDuplicates([key])


def split_repeats(df: DataFrame, key: str | None = None, most: int = KEYS_LIMIT) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` (the whole row, if None) occurs once, and all others.

    Only hashes of the keys are shuffled; those that repeat are counted first, then broadcast.
    Equal keys never part; a few single rows may be among the others. With over ``most`` repeated
    keys all rows are. ``df`` is read several times: pass stored rows.
    """
    hashed = F.xxhash64(*[F.col(c) for c in ([key] if key else df.columns)])
    repeated = df.select(hashed.alias("_key")).groupBy("_key").count().where("count > 1").select("_key")
    if repeated.count() > most:
        return df.where(F.lit(False)), df
    repeated = F.broadcast(repeated)
    return df.join(repeated, hashed == F.col("_key"), "left_anti"), df.join(repeated, hashed == F.col("_key"), "left_semi")


def drop_repeats(df: DataFrame, key: str | None = None) -> DataFrame:
    """Drop rows that repeat an earlier row in every column.

    For jobs that keep every column of a stored table. Only rows whose ``key`` occurs again are
    shuffled whole and compared; naming a column with few repeats spares hashing the others.
    The comparison is a hash aggregate whose keys are the columns themselves: ``dedupe`` keeps
    string columns in aggregation buffers, which Spark can only sort-aggregate. ``dedupe`` stays
    the choice for narrow reports, because column pruning removes the buffers a report does not read.
    """
    once, others = split_repeats(df, key)
    return once.unionByName(others.distinct())
