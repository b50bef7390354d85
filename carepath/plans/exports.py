"""BI exports: small report tables published as single CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carepath.plans import reports as R
from carepath.plans.prepare import prepared_rows
from carepath.plans.workspace import run_dir
from carepath.sources import files


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as one CSV file with a header, replacing ``path``; return what was written."""
    files.write_report_csv(df, path)
    return files.read_csv(df.sparkSession, path, schema=df.schema)


def export_readmission_by_diagnosis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Readmission rate (fraction) and case count per diagnosis category over 100 cases."""
    out = run_dir(spark, "export_readmission_by_diagnosis", out_dir)
    table = R.export_readmission_by_diagnosis_table(prepared_rows(spark, data_dir))
    return publish(table, f"{out}/readmission_by_diagnosis")


def export_stay_by_age(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean length of stay and case count per age group."""
    out = run_dir(spark, "export_stay_by_age", out_dir)
    table = R.export_stay_by_age_table(prepared_rows(spark, data_dir))
    return publish(table, f"{out}/stay_by_age")


MEDICATION_IMPACT_SCHEMA = T.StructType(
    [
        T.StructField("insulin", T.StringType()),
        T.StructField("readmission_rate", T.DoubleType()),
        T.StructField("avg_stay_days", T.DoubleType()),
    ]
)


def export_medication_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Readmission rate and mean stay per insulin level; empty when insulin is absent."""
    out = run_dir(spark, "export_medication_impact", out_dir)
    table = R.export_medication_impact_table(prepared_rows(spark, data_dir))
    if table is None:
        return spark.createDataFrame([], MEDICATION_IMPACT_SCHEMA)
    return publish(table, f"{out}/medication_impact")
