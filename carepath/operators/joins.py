"""Joins with lookup tables.

A lookup is broadcast only after its row count has been checked against a
bound; above the bound the join is left to the planner (shuffle join, with
adaptive execution splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup ever broadcast: rows, and bytes of its values.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Most keys ever broadcast on their own.
KEYS_LIMIT = 10_000_000


def _value_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: UTF-8 length of strings, 8 for any other value."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        if f.dataType.typeName() == "string"
        else F.lit(8)
        for f in df.schema.fields
    ]
    total = sizes[0]
    for size in sizes[1:]:
        total = total + size
    return total


def within_size(df: DataFrame, rows: int, size_bytes: int) -> bool:
    """True when ``df`` has at most ``rows`` rows of at most ``size_bytes`` bytes in all.

    Reads no more than rows + 1 rows, so the check stays cheap on a large input.
    """
    head = df.limit(rows + 1).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_value_bytes(df)).alias("b")
    ).first()
    return head["n"] <= rows and (head["b"] or 0) <= size_bytes


def sized_broadcast(
    df: DataFrame, rows: int = BROADCAST_ROW_LIMIT, size_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """``broadcast(df)`` when it is within both bounds, else ``df`` unchanged (shuffle join)."""
    return F.broadcast(df) if within_size(df, rows, size_bytes) else df


def broadcast_keys(keys: DataFrame) -> DataFrame:
    """``keys``, one column of numbers that picks rows of a large table, broadcast if they fit."""
    return sized_broadcast(keys, KEYS_LIMIT, 8 * KEYS_LIMIT)


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    how: str = "left",
    broadcast: bool = True,
) -> DataFrame:
    """Left outer equi-join keeping all columns of both sides.

    Keys compare exactly; a key listed twice in the lookup gives two rows, and a
    NULL or unmatched key keeps its row with NULL lookup columns.
    """
    right = sized_broadcast(lookup) if broadcast else lookup
    cond: Column = df[key] == right[lookup_key]
    return df.join(right, cond, how)


def first_description(lookup: DataFrame, key: str = "code", value: str = "description") -> DataFrame:
    """One row per key with the smallest value, for lookups that repeat keys."""
    return lookup.groupBy(key).agg(F.min(value).alias(value))
