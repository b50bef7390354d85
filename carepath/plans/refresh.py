"""Keeping the stored prepared rows current with landed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.operators import features, joins, merge
from carepath.plans.extracts import parsed_lines, store_parsed
from carepath.plans.prepare import current_store, read_prepared
from carepath.plans.workspace import run_dir
from carepath.sources import files


def refresh_prepared_store(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Bring the prepared rows stored by age group in ``store_dir`` up to date with the landed lines.

    Only encounters with a newer valid version are prepared; all other rows are copied as they are.
    Invalid lines go to quarantine. The result is a new version of the store,
    ``prepared_refreshed/v1`` and so on, which reports on that folder read from then on. A run that
    stops midway leaves the version before it in place. Every row keeps its version key, so lines
    may be applied again, in several runs and in any order.
    """
    current = current_store(spark, store_dir)
    if current is None:
        raise ValueError(f"no prepared rows by age group in {store_dir}")
    store = spark.read.parquet(current)
    if merge.VERSION not in store.columns:
        store = store.withColumn(merge.VERSION, merge.bulk_version())
    work = run_dir(spark, "refresh_prepared_store")
    parsed = store_parsed(parsed_lines(spark, data_dir), work)["parsed"]
    valid = spark.read.parquet(parsed).where(F.col("status") == "valid")
    had = store.select("encounter_id", F.col(merge.VERSION).alias("_had"))
    newer = merge.latest(merge.line_versions(valid)).join(had, "encounter_id", "left")
    newer = newer.where(F.col("_had").isNull() | (F.col(merge.VERSION) > F.col("_had")))
    columns = [c for c in (*S.PREPARED_COLUMNS, merge.VERSION) if c in store.columns]
    path = files.write_parquet(features.derive(features.clean(newer)).select(*columns), f"{work}/newer")
    newer = spark.read.parquet(path)
    if not newer.isEmpty():
        _, following = files.table_versions(spark, f"{store_dir}/prepared_refreshed")
        kept = store.join(joins.broadcast_keys(newer.select("encounter_id")), "encounter_id", "left_anti").select(*columns)
        current = files.write_parquet(kept.unionByName(newer), following, partition_by=["age_group"])
    return read_prepared(spark, current)
