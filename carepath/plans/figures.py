"""Figures of any period of extraction days, from a stored summary of each day.

A day's summary holds its number of versions, a sketch of its patients and one of its stays.
Sketches of several days merge into that of the period, so no line is read again."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.plans.workspace import run_dir
from carepath.sources import extracts as X
from carepath.sources.tables import load

#: Size of the sketches, as powers of two and in kept values: under 1 % error each.
PATIENT_BITS, STAY_VALUES = 14, 800


def extraction_day() -> F.Column:
    """The UTC date of extracted_at, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("extracted_at") / 86_400_000_000).cast("int"))


def store_day_summaries(lines: DataFrame, summaries: str, days: Collection[date] | None = None) -> None:
    """Store the summary of each extraction day of ``lines`` in the folder ``summaries``.

    Only days in ``lines`` are replaced, so when lines come late it is enough to name their
    ``days``: all lines of these days are read, and no other summary changes.
    """
    lines = lines.withColumn("day", extraction_day())
    if days is not None:
        lines = lines.where(F.col("day").isin(*days))
    versions = X.valid_lines(X.parse(lines.drop("day"))).withColumn("day", extraction_day())
    daily = versions.groupBy("day").agg(
        F.count(F.lit(1)).alias("versions"),
        F.hll_sketch_agg("patient_nbr", PATIENT_BITS).alias("patients"),
        F.kll_sketch_agg_bigint(F.col("time_in_hospital").cast("bigint"), STAY_VALUES).alias("stays"),
    )
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summaries)


def figures_by_period(spark: SparkSession, summaries: str) -> DataFrame:
    """(from_day, to_day, versions, patients, median_stay) for every two stored days in order.

    ``patients`` and ``median_stay`` are approximate. For each first day, the summaries of the days
    after it are merged one by one.
    """
    schema = "versions bigint, patients binary, stays binary, day date"
    daily = spark.read.schema(schema).parquet(summaries)
    starts = F.broadcast(daily.select(F.col("day").alias("from_day")))  # a row for each day of the calendar
    so_far = Window.partitionBy("from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = daily.join(starts, F.col("from_day") <= F.col("day")).select(
        "from_day", F.col("day").alias("to_day"), F.sum("versions").over(so_far).alias("versions"),
        F.hll_union_agg("patients").over(so_far).alias("patients"), F.kll_merge_agg_bigint("stays").over(so_far).alias("stays"),
    )
    median = F.when(F.kll_sketch_get_n_bigint("stays") > 0, F.kll_sketch_get_quantile_bigint("stays", F.lit(0.5)))
    return merged.select(
        "from_day", "to_day", "versions", F.hll_sketch_estimate("patients").alias("patients"), median.cast("int").alias("median_stay")
    )


def extract_figures_by_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Versions, patients and median stay of the landed extracts for every period of days."""
    summaries = f"{run_dir(spark, 'extract_figures_by_period', out_dir)}/days"
    store_day_summaries(load(spark, data_dir, "extract_lines"), summaries)
    return figures_by_period(spark, summaries)
