"""Per-patient views of the prepared encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.operators import cleaning
from carepath.plans.prepare import MARKED_ENCOUNTERS_SQL, PREPARED_SQL, prepared_rows
from carepath.sources.tables import load_encounters


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: encounters, readmissions, early readmissions, days, first and last encounter."""
    return prepared_rows(spark, data_dir).groupBy("patient_nbr").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("readmission_flag").cast("bigint").alias("readmitted_encounters"),
        F.count_if(F.col("readmitted") == S.EARLY_READMISSION).cast("bigint").alias("early_readmissions"),
        F.sum("time_in_hospital").cast("bigint").alias("total_days"),
        F.min("encounter_id").alias("first_encounter_id"),
        F.max("encounter_id").alias("last_encounter_id"),
    )


def first_encounter_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's first encounter (smallest encounter_id) with its analysis columns.

    ``min`` over a struct led by encounter_id picks the whole first row in one
    aggregation, with partial aggregation before the shuffle.
    """
    first = F.min(
        F.struct("encounter_id", "age_group", "diag_1_category", "readmission_flag")
    ).alias("_first")
    return (
        prepared_rows(spark, data_dir)
        .groupBy("patient_nbr")
        .agg(first)
        .select(
            "patient_nbr",
            "_first.encounter_id",
            "_first.age_group",
            "_first.diag_1_category",
            "_first.readmission_flag",
        )
    )


def frequent_patients_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k patients with the most encounters, ties to the smaller patient_nbr."""
    per_patient = prepared_rows(spark, data_dir).groupBy("patient_nbr").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("readmission_flag").cast("bigint").alias("readmitted_encounters"),
    )
    top = per_patient.orderBy(F.desc("encounters"), F.asc("patient_nbr")).limit(k)
    # The window runs over the k rows left by the distributed top-k.
    rank = F.row_number().over(Window.orderBy(F.desc("encounters"), F.asc("patient_nbr")))
    return top.select(
        rank.cast("int").alias("rank"), "patient_nbr", "encounters", "readmitted_encounters"
    )


def patient_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients recorded with more than one race or more than one gender."""
    rows = cleaning.nullify(
        cleaning.dedupe(load_encounters(spark, data_dir)).select(
            "encounter_id", "patient_nbr", "race", "gender"
        ),
        ["race", "gender"],
    )
    per_patient = rows.groupBy("patient_nbr").agg(
        F.array_sort(F.collect_set("race")).alias("races"),
        F.array_sort(F.collect_set("gender")).alias("genders"),
        F.count(F.lit(1)).alias("encounters"),
    )
    return per_patient.where((F.size("races") > 1) | (F.size("genders") > 1))


def readmission_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of a patient's encounters linked by readmissions within 30 days.

    An encounter continues the chain of the patient's previous encounter when
    that one was readmitted '<30'; otherwise it starts a chain. Chains of two
    or more encounters are returned.
    """
    rows = prepared_rows(spark, data_dir).select(
        "patient_nbr", "encounter_id", "readmitted", "time_in_hospital"
    )
    history = Window.partitionBy("patient_nbr").orderBy("encounter_id")
    continues = F.lag("readmitted").over(history).eqNullSafe(F.lit(S.EARLY_READMISSION))
    starts_so_far = F.count_if("starts").over(history.rowsBetween(Window.unboundedPreceding, 0))
    labelled = rows.withColumn("starts", ~continues).withColumn("chain", starts_so_far)
    chains = labelled.groupBy("patient_nbr", "chain").agg(
        F.min("encounter_id").alias("first_encounter_id"),
        F.max("encounter_id").alias("last_encounter_id"),
        F.count(F.lit(1)).alias("encounters"),
        F.coalesce(F.sum("time_in_hospital"), F.lit(0)).cast("bigint").alias("total_days"),
    )
    return chains.where(F.col("encounters") >= 2).select(
        "patient_nbr", "first_encounter_id", "last_encounter_id", "encounters", "total_days"
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results.

PATIENT_SUMMARY_SQL = f"""
SELECT patient_nbr, CAST(count(*) AS BIGINT) AS encounters,
  CAST(sum(readmission_flag) AS BIGINT) AS readmitted_encounters,
  CAST(count(*) FILTER (WHERE readmitted = '<30') AS BIGINT) AS early_readmissions,
  CAST(sum(time_in_hospital) AS BIGINT) AS total_days,
  min(encounter_id) AS first_encounter_id, max(encounter_id) AS last_encounter_id
FROM ({PREPARED_SQL}) GROUP BY patient_nbr
"""

FIRST_ENCOUNTER_PER_PATIENT_SQL = f"""
SELECT patient_nbr, encounter_id, age_group, diag_1_category, readmission_flag
FROM ({PREPARED_SQL})
QUALIFY row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id) = 1
"""

FREQUENT_PATIENTS_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY encounters DESC, patient_nbr) AS INTEGER) AS rank,
  patient_nbr, encounters, readmitted_encounters
FROM (SELECT patient_nbr, CAST(count(*) AS BIGINT) AS encounters,
        CAST(sum(readmission_flag) AS BIGINT) AS readmitted_encounters
      FROM ({PREPARED_SQL}) GROUP BY patient_nbr)
ORDER BY encounters DESC, patient_nbr LIMIT 100
"""

PATIENT_ATTRIBUTE_CONFLICTS_SQL = f"""
SELECT patient_nbr,
  coalesce(list_sort(list_distinct(list(race) FILTER (WHERE race IS NOT NULL))), []) AS races,
  coalesce(list_sort(list_distinct(list(gender) FILTER (WHERE gender IS NOT NULL))), []) AS genders,
  CAST(count(*) AS BIGINT) AS encounters
FROM (SELECT DISTINCT ON (encounter_id) * FROM ({MARKED_ENCOUNTERS_SQL}) ORDER BY encounter_id)
GROUP BY patient_nbr
HAVING count(DISTINCT race) > 1 OR count(DISTINCT gender) > 1
"""

READMISSION_EPISODES_SQL = f"""
WITH s AS (
  SELECT patient_nbr, encounter_id, time_in_hospital,
    CASE WHEN lag(readmitted) OVER (PARTITION BY patient_nbr ORDER BY encounter_id)
              IS NOT DISTINCT FROM '<30' THEN 0 ELSE 1 END AS st
  FROM ({PREPARED_SQL})),
c AS (SELECT *, sum(st) OVER (PARTITION BY patient_nbr ORDER BY encounter_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM s)
SELECT patient_nbr, min(encounter_id) AS first_encounter_id, max(encounter_id) AS last_encounter_id,
  CAST(count(*) AS BIGINT) AS encounters, CAST(coalesce(sum(time_in_hospital), 0) AS BIGINT) AS total_days
FROM c GROUP BY patient_nbr, chain HAVING count(*) >= 2
"""
