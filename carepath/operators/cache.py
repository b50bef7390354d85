"""Scoped caching of an intermediate result reused by several actions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` cached while the block runs, then release it.

    Actions on the cached table must run inside the block; a lost executor's
    blocks are recomputed from lineage. Select the needed columns before caching:
    filling a cache reads every column of the cached plan.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
