"""Loading the stored tables of a data folder (one Parquet data set per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath import schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def load_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk encounter extract, columns in schema order; older extracts lack some."""
    rows = load(spark, data_dir, "encounters")
    return rows.select(*[c for c in schema.ENCOUNTER_COLUMNS if c in rows.columns])
