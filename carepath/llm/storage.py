"""Intermediate tables in the shared folder of the session, so that a lost executor
costs a re-read instead of the whole lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.plans.workspace import run_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back."""
    path = run_dir(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, most: int = 200_000) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has ``most`` rows or fewer.
    A larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= most else table
