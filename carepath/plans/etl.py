"""End-to-end run: encounter CSV export in, prepared Parquet and reports out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath import schema as S
from carepath.operators import cleaning, features
from carepath.plans import reports as R
from carepath.plans.exports import publish
from carepath.plans.prepare import null_counts_of, store_prepared
from carepath.plans.statistics import insulin_chi_square_of
from carepath.plans.workspace import run_dir
from carepath.sources import files


def run_etl(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Read the CSV export under the declared schema, clean and derive, store and publish.

    Outputs under ``out_dir``: prepared/ (Snappy Parquet), prepared_by_readmission/
    and prepared_by_age/ (partitioned copies), null_counts/, the three BI exports
    as single CSV files, and insulin_chi_square/. The CSV is parsed once into
    typed Parquet (typed_input/); the prepared table is stored next and every
    report reads the stored copy.
    Returns the stored prepared rows.
    """
    out = run_dir(spark, "readmission_etl_run", out_dir)
    # Parse the CSV once: typed rows are staged as Parquet and every step reads that.
    staged = files.write_parquet(files.read_encounters(spark, csv_path), f"{out}/typed_input")
    raw = spark.read.parquet(staged).select(*S.ENCOUNTER_COLUMNS)
    # Profile missing values on every input row, after unknown markers become NULL.
    files.write_parquet(null_counts_of(cleaning.nullify(raw)), f"{out}/null_counts")
    paths = store_prepared(features.prepare(raw, whole_rows=True), out)
    prepared = spark.read.parquet(paths["prepared"]).select(*S.PREPARED_COLUMNS)
    publish(R.export_readmission_by_diagnosis_table(prepared), f"{out}/exports/readmission_by_diagnosis")
    publish(R.export_stay_by_age_table(prepared), f"{out}/exports/stay_by_age")
    impact = R.export_medication_impact_table(prepared)
    if impact is not None:
        publish(impact, f"{out}/exports/medication_impact")
    files.write_parquet(insulin_chi_square_of(prepared), f"{out}/insulin_chi_square")
    return prepared
