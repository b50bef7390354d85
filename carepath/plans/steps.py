"""Single steps of the preparation and reporting pipeline, each runnable as a job
over a whole data folder, so every step can be inspected on its own."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.operators import cleaning, features, joins, reports, stats
from carepath.operators.cache import cached
from carepath.plans.prepare import MARKED_ENCOUNTERS_SQL, PREPARED_SQL, prepared_rows
from carepath.plans.reports import READMISSION_RATE_BY_DIAGNOSIS_SQL
from carepath.plans.workspace import run_dir
from carepath.sources import files
from carepath.sources.tables import load, load_encounters


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with the exact '?' made NULL in race, gender and the diagnoses."""
    return cleaning.nullify(load_encounters(spark, data_dir))


def _marked_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.nullify(cleaning.dedupe(load_encounters(spark, data_dir)))


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """encounter_id and race, a missing race filled with the constant 'Caucasian'."""
    rows = _marked_unique(spark, data_dir).select("encounter_id", "race")
    return cleaning.fill_missing(rows, {"race": S.RACE_FILL})


def recode_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """encounter_id and gender with 'Unknown/Invalid' rewritten as 'Other'."""
    rows = _marked_unique(spark, data_dir).select("encounter_id", "gender")
    return cleaning.recode(rows, "gender", S.GENDER_RECODE)


def decode_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_rows(spark, data_dir).select(
        "encounter_id", "admission_type_id", "admission_type_desc"
    )


def total_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_rows(spark, data_dir).select("encounter_id", *S.VISIT_COLUMNS, "total_visits")


def readmission_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_rows(spark, data_dir).select("encounter_id", "readmitted", "readmission_flag")


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_rows(spark, data_dir).select("encounter_id", "age", "age_group")


def diagnosis_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_rows(spark, data_dir).select("encounter_id", "diag_1", "diag_1_category")


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows of the Senior age group."""
    return prepared_rows(spark, data_dir, whole_rows=True).where(F.col("age_group") == "Senior")


def insulin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric index of the insulin level, most frequent level 0.0; NULL stays NULL."""
    rows = prepared_rows(spark, data_dir).select("encounter_id", "insulin")
    return features.index_category(rows, "insulin", "insulin_index").select(
        "encounter_id", "insulin", "insulin_index"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insulin index packed into a one-slot feature vector (shown as an array)."""
    indexed = insulin_index(spark, data_dir).where(F.col("insulin_index").isNotNull())
    assembled = stats.assemble(indexed, ["insulin_index"], "features")
    return assembled.select(
        "encounter_id", "insulin_index", vector_to_array("features").alias("features")
    )


def broadcast_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prepared rows left-joined to the diagnosis lookup on diag_1 = code."""
    lookup = load(spark, data_dir, "diagnosis_codes").select("code", "description")
    return joins.enrich(prepared_rows(spark, data_dir, whole_rows=True), lookup, "diag_1", "code")


def _round_trip(spark, data_dir, job, **write_options) -> DataFrame:
    out = run_dir(spark, job)
    path = files.write_parquet(
        prepared_rows(spark, data_dir, whole_rows=True), f"{out}/prepared", **write_options
    )
    return spark.read.parquet(path).select(*S.PREPARED_COLUMNS)


def parquet_sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows written over an earlier output, read back."""
    out = run_dir(spark, "parquet_sink_overwrite")
    files.write_parquet(spark.range(3), f"{out}/prepared")
    path = files.write_parquet(prepared_rows(spark, data_dir, whole_rows=True), f"{out}/prepared")
    return spark.read.parquet(path).select(*S.PREPARED_COLUMNS)


def parquet_sink_snappy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _round_trip(spark, data_dir, "parquet_sink_snappy", compression="snappy")


def parquet_sink_by_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    return _round_trip(
        spark, data_dir, "parquet_sink_by_readmission", partition_by=["readmission_flag"]
    )


def parquet_sink_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return _round_trip(spark, data_dir, "parquet_sink_by_age", partition_by=["age_group"])


def top_k_by_measure(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k admitting specialties with the most encounters, ties by specialty."""
    counts = reports.value_counts(prepared_rows(spark, data_dir), "medical_specialty")
    return reports.top(counts, "count", k=k, tiebreak=["medical_specialty"])


def cached_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two reports read one cached table of prepared rows; the cache is released after.

    Only the columns the reports need are cached. Returns the readmission rate
    report, read back from where it was written while the cache was held.
    """
    out = run_dir(spark, "cached_reports")
    base = prepared_rows(spark, data_dir).select(
        "diag_1_category", "readmission_flag", "time_in_hospital"
    )
    with cached(base) as rows:
        rates = reports.top(
            reports.readmission_rates(rows, "diag_1_category", percent=True),
            "readmission_rate",
            tiebreak=["diag_1_category"],
        )
        files.write_parquet(rates.coalesce(1), f"{out}/readmission_rate_by_diagnosis")
        files.write_parquet(
            reports.average_stay(rows, "diag_1_category").coalesce(1), f"{out}/avg_stay_by_diagnosis"
        )
    return spark.read.parquet(f"{out}/readmission_rate_by_diagnosis")


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results.

SENTINEL_TO_NULL_SQL = MARKED_ENCOUNTERS_SQL
_MARKED_UNIQUE = f"(SELECT DISTINCT ON (encounter_id) * FROM ({MARKED_ENCOUNTERS_SQL}))"
FILL_CONSTANT_SQL = f"SELECT encounter_id, coalesce(race, 'Caucasian') AS race FROM {_MARKED_UNIQUE}"
RECODE_INVALID_SQL = (
    "SELECT encounter_id, CASE WHEN gender = 'Unknown/Invalid' THEN 'Other' ELSE gender END AS gender "
    f"FROM {_MARKED_UNIQUE}"
)
DECODE_ADMISSION_TYPE_SQL = (
    f"SELECT encounter_id, admission_type_id, admission_type_desc FROM ({PREPARED_SQL})"
)
TOTAL_VISITS_SQL = (
    "SELECT encounter_id, number_outpatient, number_emergency, number_inpatient, total_visits "
    f"FROM ({PREPARED_SQL})"
)
READMISSION_FLAG_SQL = f"SELECT encounter_id, readmitted, readmission_flag FROM ({PREPARED_SQL})"
AGE_GROUP_SQL = f"SELECT encounter_id, age, age_group FROM ({PREPARED_SQL})"
DIAGNOSIS_CATEGORY_SQL = f"SELECT encounter_id, diag_1, diag_1_category FROM ({PREPARED_SQL})"
COHORT_FILTER_SQL = f"SELECT * FROM ({PREPARED_SQL}) WHERE age_group = 'Senior'"
INSULIN_INDEX_SQL = f"""
WITH p AS ({PREPARED_SQL}),
lv AS (SELECT insulin, CAST(row_number() OVER (ORDER BY count(*) DESC, insulin) - 1 AS DOUBLE) AS i
       FROM p WHERE insulin IS NOT NULL GROUP BY insulin)
SELECT p.encounter_id, p.insulin, lv.i AS insulin_index FROM p LEFT JOIN lv USING (insulin)
"""
ASSEMBLE_FEATURES_SQL = (
    f"SELECT encounter_id, insulin_index, [insulin_index] AS features FROM ({INSULIN_INDEX_SQL}) "
    "WHERE insulin_index IS NOT NULL"
)
BROADCAST_LOOKUP_JOIN_SQL = f"""
SELECT p.*, l.code, l.description FROM ({PREPARED_SQL}) p LEFT JOIN diagnosis_codes l ON p.diag_1 = l.code
"""
PARQUET_SINK_OVERWRITE_SQL = PREPARED_SQL
PARQUET_SINK_SNAPPY_SQL = PREPARED_SQL
PARQUET_SINK_BY_READMISSION_SQL = PREPARED_SQL
PARQUET_SINK_BY_AGE_SQL = PREPARED_SQL
TOP_K_BY_MEASURE_SQL = f"""
SELECT medical_specialty, CAST(count(*) AS BIGINT) AS count FROM ({PREPARED_SQL})
GROUP BY medical_specialty ORDER BY count DESC, medical_specialty ASC NULLS FIRST LIMIT 20
"""
CACHED_REPORTS_SQL = READMISSION_RATE_BY_DIAGNOSIS_SQL
