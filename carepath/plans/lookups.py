"""Joins of encounters with the lookup tables, and the enriched senior cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.operators import joins, reports
from carepath.operators.cache import cached
from carepath.plans.prepare import PREPARED_SQL, current_store, prepared_rows, store_by_age
from carepath.plans.workspace import run_dir
from carepath.sources import files
from carepath.sources.tables import load

DIAGNOSIS_POSITIONS = "stack(3, 1, diag_1, 2, diag_2, 3, diag_3) AS (position, code)"


def decode_code_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable labels for admission type, discharge disposition and admission source."""
    rows = prepared_rows(spark, data_dir).select(
        "encounter_id", "admission_type_desc", "discharge_disposition_id", "admission_source_id"
    )
    dispositions = load(spark, data_dir, "discharge_dispositions").select(
        F.col("discharge_disposition_id").alias("_d_id"),
        F.col("description").alias("discharge_description"),
        F.col("category").alias("discharge_category"),
    )
    sources = load(spark, data_dir, "admission_sources").select(
        F.col("admission_source_id").alias("_s_id"),
        F.col("description").alias("admission_source_description"),
    )
    out = rows.join(
        joins.sized_broadcast(dispositions),
        F.col("discharge_disposition_id") == F.col("_d_id"),
        "left",
    ).join(joins.sized_broadcast(sources), F.col("admission_source_id") == F.col("_s_id"), "left")
    return out.select(
        "encounter_id", "admission_type_desc", "discharge_description", "discharge_category",
        "admission_source_description",
    )


def secondary_diagnosis_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters and readmission rate per diagnosis code in each of the three positions."""
    long = prepared_rows(spark, data_dir).select(
        F.expr(DIAGNOSIS_POSITIONS), "readmission_flag"
    )
    return (
        long.where(F.col("code").isNotNull())
        .groupBy(F.col("position").cast("int").alias("position"), "code")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.avg("readmission_flag").alias("readmission_rate"),
        )
    )


def diagnosis_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of recorded diagnosis codes found in the lookup, per position.

    Codes are counted per (position, code) before the lookup join, so the join
    sees one row per distinct code rather than one per encounter.
    """
    per_code = (
        prepared_rows(spark, data_dir)
        .select(F.expr(DIAGNOSIS_POSITIONS))
        .groupBy("position", "code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    codes = load(spark, data_dir, "diagnosis_codes").select(F.col("code").alias("_code")).distinct()
    joined = per_code.join(
        joins.sized_broadcast(codes), F.col("code") == F.col("_code"), "left"
    )
    out = joined.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.sum(F.when(F.col("code").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("coded"),
        F.sum(F.when(F.col("_code").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("matched"),
    )
    out = reports.with_every(out, "position", [1, 2, 3], ["coded", "matched"])
    return out.withColumn(
        "match_share",
        F.when(F.col("coded") > 0, F.col("matched") / F.col("coded")),
    )


def enrich_all_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """A description for each of the three diagnosis codes of every encounter.

    A code listed more than once takes its smallest description, so each join
    keeps one row per encounter.
    """
    lookup = joins.sized_broadcast(joins.first_description(load(spark, data_dir, "diagnosis_codes")))
    out = prepared_rows(spark, data_dir).select("encounter_id", "diag_1", "diag_2", "diag_3")
    for i in (1, 2, 3):
        side = lookup.select(
            F.col("code").alias(f"_c{i}"), F.col("description").alias(f"diag_{i}_description")
        )
        out = out.join(side, F.col(f"diag_{i}") == F.col(f"_c{i}"), "left")
    return out.select(
        "encounter_id", "diag_1_description", "diag_2_description", "diag_3_description"
    )


def diagnosis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's ``diagnosis_codes``; a catalog without one gets a view of the data folder's."""
    name = "diagnosis_codes"
    views = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    if name in views or not spark.catalog.tableExists(name):
        files.register_table(load(spark, data_dir, name), name)
    return files.read_table(spark, name)


def catalog_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the diagnosis lookup by its name in the catalog."""
    return diagnosis_table(spark, data_dir).select("code", "description")


def senior_rows(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The Senior partition of the store by age group in the data folder, else of one written to ``out``."""
    path = current_store(spark, data_dir) or store_by_age(prepared_rows(spark, data_dir, whole_rows=True), out)
    return files.read_parquet(spark, path, where=F.col("age_group") == "Senior").select(
        *S.PREPARED_COLUMNS
    )


def senior_partition_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepared rows of the Senior age group, from the store partitioned by age group."""
    return senior_rows(spark, data_dir, run_dir(spark, "senior_partition_scan", out_dir))


def enriched_cohort(cohort: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cohort rows left-joined to the lookup on diag_1 = code, compared exactly."""
    return joins.enrich(cohort, lookup.select("code", "description"), "diag_1", "code")


def senior_cohort_enriched(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Senior cohort from the age-partitioned store, enriched with diagnosis descriptions.

    The cohort is kept in memory while it is reused: the enriched table is
    written from it, and so is a one-row summary of the cohort's lookup matches.
    """
    out = run_dir(spark, "senior_cohort_enriched", out_dir)
    cohort = senior_rows(spark, data_dir, out)
    lookup = diagnosis_table(spark, data_dir)
    with cached(cohort) as c:
        enriched = enriched_cohort(c, lookup)
        path = files.write_parquet(enriched, f"{out}/senior_enriched")
        summary = enriched.agg(
            F.count(F.lit(1)).alias("rows"), F.count("code").alias("matched_rows")
        )
        files.write_parquet(summary, f"{out}/senior_enriched_summary")
    return spark.read.parquet(path).select(*S.PREPARED_COLUMNS, "code", "description")


def top_readmission_causes(spark: SparkSession, store_dir: str, table: str = "diagnosis_codes") -> DataFrame:
    """Primary diagnoses of each age group, ranked by the readmissions they account for.

    Reads the prepared rows stored by age group in ``store_dir`` and the catalog's ``table`` (code,
    description), both as they stand. Counts come before the lookup, of which a code listed twice
    gives its smallest description. NULL is an age group and a diagnosis like any other; diagnoses
    with equally many readmissions share a rank.
    """
    store = current_store(spark, store_dir)
    if store is None:
        raise ValueError(f"no prepared rows by age group in {store_dir}")
    causes = spark.read.parquet(store).groupBy("age_group", "diag_1").agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.sum("readmission_flag").cast("bigint").alias("readmitted_cases"),
    )
    lookup = joins.first_description(files.read_table(spark, table)).withColumnRenamed("code", "diag_1")
    readmitted, group = F.col("readmitted_cases"), Window.partitionBy("age_group")
    return causes.join(joins.sized_broadcast(lookup), "diag_1", "left").select(
        "age_group", "diag_1", "description", "total_cases", "readmitted_cases",
        (readmitted / F.col("total_cases")).alias("readmission_rate"),
        F.try_divide(readmitted, F.sum(readmitted).over(group)).alias("readmission_share"),
        F.rank().over(group.orderBy(readmitted.desc())).cast("bigint").alias("cause_rank"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results.

DECODE_CODE_COLUMNS_SQL = f"""
SELECT p.encounter_id, p.admission_type_desc, d.description AS discharge_description,
  d.category AS discharge_category, s.description AS admission_source_description
FROM ({PREPARED_SQL}) p
LEFT JOIN discharge_dispositions d ON p.discharge_disposition_id = d.discharge_disposition_id
LEFT JOIN admission_sources s ON p.admission_source_id = s.admission_source_id
"""

_POSITIONS_SQL = f"""
SELECT 1 AS position, diag_1 AS code, readmission_flag FROM ({PREPARED_SQL})
UNION ALL SELECT 2, diag_2, readmission_flag FROM ({PREPARED_SQL})
UNION ALL SELECT 3, diag_3, readmission_flag FROM ({PREPARED_SQL})
"""

SECONDARY_DIAGNOSIS_FREQUENCY_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, code, CAST(count(*) AS BIGINT) AS encounters,
  avg(readmission_flag) AS readmission_rate
FROM ({_POSITIONS_SQL}) WHERE code IS NOT NULL GROUP BY position, code
"""

DIAGNOSIS_LOOKUP_COVERAGE_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, CAST(count(code) AS BIGINT) AS coded,
  CAST(count_if(code IN (SELECT code FROM diagnosis_codes)) AS BIGINT) AS matched,
  CASE WHEN count(code) > 0 THEN count_if(code IN (SELECT code FROM diagnosis_codes)) / count(code) END
    AS match_share
FROM ({_POSITIONS_SQL}) GROUP BY position
"""

ENRICH_ALL_DIAGNOSES_SQL = f"""
WITH l AS (SELECT code, min(description) AS description FROM diagnosis_codes GROUP BY code)
SELECT p.encounter_id, l1.description AS diag_1_description, l2.description AS diag_2_description,
  l3.description AS diag_3_description
FROM ({PREPARED_SQL}) p
LEFT JOIN l l1 ON p.diag_1 = l1.code
LEFT JOIN l l2 ON p.diag_2 = l2.code
LEFT JOIN l l3 ON p.diag_3 = l3.code
"""

CATALOG_TABLE_SCAN_SQL = "SELECT code, description FROM diagnosis_codes"

SENIOR_PARTITION_SCAN_SQL = f"SELECT * FROM ({PREPARED_SQL}) WHERE age_group = 'Senior'"

SENIOR_COHORT_ENRICHED_SQL = f"""
SELECT p.*, l.code, l.description
FROM ({PREPARED_SQL}) p LEFT JOIN diagnosis_codes l ON p.diag_1 = l.code
WHERE p.age_group = 'Senior'
"""
