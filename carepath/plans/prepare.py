"""Preparing the encounter extract, and the profiling that runs on the way.

``prepare_encounters`` is the job every report builds on: clean, derive, and
store the result as Parquet (plus copies partitioned by readmission flag and by
age group for pruned reads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.operators import cleaning, features, reports
from carepath.plans.workspace import run_dir
from carepath.sources import files
from carepath.sources.tables import load_encounters


def prepared_rows(spark: SparkSession, data_dir: str, whole_rows: bool = False) -> DataFrame:
    """Prepared encounter rows of a data folder.

    Where ``prepare_encounters`` has stored them in the folder (``prepared/``), they are read
    from there, or from the store as refreshed since. Otherwise the extract is prepared on the fly
    and nothing is stored. Columns that the extract lacks are missing here too.

    Pass ``whole_rows=True`` when the job keeps every column (stores, full-row
    scans): only rows that share their encounter_id are then shuffled.
    Reports that read a few columns keep the default, which column pruning
    narrows to those columns.
    """
    refreshed = _refreshed(spark, data_dir)
    if refreshed:
        return read_prepared(spark, refreshed)
    if files.path_exists(spark, f"{data_dir}/prepared/_SUCCESS"):
        return read_prepared(spark, f"{data_dir}/prepared")
    return features.prepare(load_encounters(spark, data_dir), whole_rows=whole_rows)


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Stored prepared rows, columns in schema order; those of an older extract lack some."""
    rows = spark.read.parquet(path)
    return rows.select(*[c for c in S.PREPARED_COLUMNS if c in rows.columns])


#: A version of the refreshed store with this file stands for the rows as prepared last.
PREPARED_ANEW = "_PREPARED_ANEW"


def _refreshed(spark: SparkSession, store_dir: str) -> str | None:
    """The prepared rows as refreshed since they were last prepared, if they were."""
    newest, _ = files.table_versions(spark, f"{store_dir}/prepared_refreshed", done=("_SUCCESS", PREPARED_ANEW))
    return None if newest is None or files.path_exists(spark, f"{newest}/{PREPARED_ANEW}") else newest


def _supersede_refreshed(spark: SparkSession, store_dir: str) -> None:
    """Make a new preparation count from now on, not the refreshed rows of an earlier one."""
    if _refreshed(spark, store_dir):
        _, following = files.table_versions(spark, f"{store_dir}/prepared_refreshed")
        files.create_empty(spark, f"{following}/{PREPARED_ANEW}")


def store_prepared(prepared: DataFrame, out_dir: str) -> dict[str, str]:
    """Write prepared rows as Snappy Parquet, then the two partitioned copies.

    The copies are written from the stored table, so the cleaning and the
    de-duplication shuffle run once.
    """
    spark = prepared.sparkSession
    main = files.write_parquet(prepared, f"{out_dir}/prepared", compression="snappy")
    stored = spark.read.parquet(main)
    by_flag = files.write_parquet(
        stored, f"{out_dir}/prepared_by_readmission", partition_by=["readmission_flag"]
    )
    by_age = store_by_age(stored, out_dir)
    return {"prepared": main, "by_readmission": by_flag, "by_age": by_age}


def store_by_age(prepared: DataFrame, out_dir: str) -> str:
    """Write prepared rows as Parquet with one folder per age group; returns the path."""
    path = files.write_parquet(prepared, f"{out_dir}/prepared_by_age", partition_by=["age_group"])
    _supersede_refreshed(prepared.sparkSession, out_dir)
    return path


def current_store(spark: SparkSession, store_dir: str) -> str | None:
    """Path of the prepared rows by age group in ``store_dir``: as last refreshed, else as first
    stored; None if there are none."""
    first = f"{store_dir}/prepared_by_age"
    return _refreshed(spark, store_dir) or (first if files.path_exists(spark, f"{first}/_SUCCESS") else None)


def prepare_encounters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and derive the encounter extract and store it for all reports.

    With the data folder as ``out_dir``, every report on that folder reads the stored rows.
    """
    out = run_dir(spark, "prepare_encounters", out_dir)
    prepared = features.prepare(load_encounters(spark, data_dir), whole_rows=True)
    paths = store_prepared(prepared, out)
    return read_prepared(spark, paths["prepared"])


def marked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored encounter row, repeats included, with '?' made NULL in the marked columns."""
    return cleaning.nullify(load_encounters(spark, data_dir))


def null_counts_of(df: DataFrame) -> DataFrame:
    """One row: for every column, the number of rows where it is NULL (bigint)."""
    return df.agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns]
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every encounter column after unknown markers become NULL."""
    return null_counts_of(marked_rows(spark, data_dir))


def race_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per race after unknown markers become NULL, most frequent first."""
    return reports.value_counts(marked_rows(spark, data_dir), "race", by_count=True)


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per gender value as written, before invalid entries are recoded."""
    return reports.value_counts(marked_rows(spark, data_dir), "gender")


def impute_race_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """encounter_id and race, a missing race filled with the most frequent known one."""
    rows = cleaning.nullify(cleaning.dedupe(load_encounters(spark, data_dir)))
    return cleaning.impute_mode(rows.select("encounter_id", "race"), ["race"])


def drop_invalid_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters whose gender is recorded and not 'Unknown/Invalid'."""
    rows = cleaning.nullify(cleaning.dedupe(load_encounters(spark, data_dir)))
    return cleaning.drop_invalid(rows, "gender", S.INVALID_GENDER).select("encounter_id", "gender")


def dedupe_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per encounter_id, all 50 columns as stored."""
    return cleaning.drop_repeats(load_encounters(spark, data_dir), "encounter_id").select(*S.ENCOUNTER_COLUMNS)


AUDIT_COLUMNS = (
    "encounter_id", "admission_type_id", "admission_type_desc", "number_outpatient",
    "number_emergency", "number_inpatient", "total_visits", "readmitted", "readmission_flag",
)


def derived_columns_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived admission label, visit total and readmission flag beside their inputs."""
    return prepared_rows(spark, data_dir).select(*AUDIT_COLUMNS)


def preview_prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten prepared rows with the smallest encounter_id, audit columns, in that order."""
    return reports.preview(derived_columns_audit(spark, data_dir), 10, ["encounter_id"])


def readmission_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with and without any readmission."""
    return reports.value_counts(prepared_rows(spark, data_dir), "readmission_flag")


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, over views named as the tables.

def _category_sql(c: str) -> str:
    n = f"TRY_CAST(split_part({c}, '.', 1) AS DECIMAL(38,0))"
    arms = []
    for label, ranges in S.DIAGNOSIS_CATEGORIES:
        cond = " OR ".join(f"({n} BETWEEN {lo} AND {hi})" for lo, hi in ranges)
        arms.append(f"WHEN ({cond}) THEN '{label}'")
    return (
        f"CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN NOT regexp_full_match(split_part({c}, '.', 1), '[0-9]+') THEN 'Other' "
        + " ".join(arms)
        + " ELSE 'Other' END"
    )


_AGE_LOWER = (
    "CASE WHEN regexp_full_match(age, '\\[[0-9]+-[0-9]+\\)') "
    "THEN TRY_CAST(regexp_extract(age, '^\\[([0-9]+)-', 1) AS BIGINT) END"
)

MARKED_ENCOUNTERS_SQL = (
    "SELECT * REPLACE (nullif(race, '?') AS race, nullif(gender, '?') AS gender, "
    "nullif(diag_1, '?') AS diag_1, nullif(diag_2, '?') AS diag_2, nullif(diag_3, '?') AS diag_3) "
    "FROM encounters"
)

PREPARED_SQL = f"""
SELECT *,
  CASE admission_type_id WHEN 1 THEN 'Emergency' WHEN 2 THEN 'Urgent' WHEN 3 THEN 'Elective'
    WHEN 4 THEN 'Newborn' WHEN 5 THEN 'Not Available' WHEN 6 THEN 'NULL'
    WHEN 7 THEN 'Trauma Center' WHEN 8 THEN 'Unknown' END AS admission_type_desc,
  CAST(coalesce(number_outpatient, 0) + coalesce(number_emergency, 0)
       + coalesce(number_inpatient, 0) AS INTEGER) AS total_visits,
  CAST(CASE WHEN readmitted IN ('<30', '>30') THEN 1 ELSE 0 END AS INTEGER) AS readmission_flag,
  CASE WHEN ({_AGE_LOWER}) >= 60 THEN 'Senior' WHEN ({_AGE_LOWER}) >= 30 THEN 'Adult'
       WHEN ({_AGE_LOWER}) >= 0 THEN 'Young' END AS age_group,
  {_category_sql('diag_1')} AS diag_1_category
FROM (
  SELECT * REPLACE (
    coalesce(race, 'Caucasian') AS race,
    CASE WHEN gender = 'Unknown/Invalid' THEN 'Other' ELSE gender END AS gender)
  FROM (SELECT DISTINCT ON (encounter_id) * FROM ({MARKED_ENCOUNTERS_SQL}) ORDER BY encounter_id)
)
"""

PREPARE_ENCOUNTERS_SQL = PREPARED_SQL

NULL_COUNTS_SQL = (
    "SELECT "
    + ", ".join(f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}" for c in S.ENCOUNTER_COLUMNS)
    + f" FROM ({MARKED_ENCOUNTERS_SQL})"
)

RACE_FREQUENCY_SQL = (
    f"SELECT race, CAST(count(*) AS BIGINT) AS count FROM ({MARKED_ENCOUNTERS_SQL}) "
    "GROUP BY race ORDER BY count DESC, race ASC NULLS FIRST"
)

GENDER_DISTRIBUTION_SQL = (
    f"SELECT gender, CAST(count(*) AS BIGINT) AS count FROM ({MARKED_ENCOUNTERS_SQL}) GROUP BY gender"
)

IMPUTE_RACE_MODE_SQL = f"""
WITH rows AS (SELECT DISTINCT encounter_id, race FROM ({MARKED_ENCOUNTERS_SQL})),
mode AS (SELECT race FROM rows WHERE race IS NOT NULL GROUP BY race
         ORDER BY count(*) DESC, race ASC LIMIT 1)
SELECT encounter_id, coalesce(rows.race, (SELECT race FROM mode)) AS race FROM rows
"""

DROP_INVALID_GENDER_SQL = f"""
SELECT DISTINCT encounter_id, gender FROM ({MARKED_ENCOUNTERS_SQL})
WHERE gender IS NOT NULL AND gender <> 'Unknown/Invalid'
"""

DEDUPE_ENCOUNTERS_SQL = "SELECT DISTINCT ON (encounter_id) * FROM encounters ORDER BY encounter_id"

DERIVED_COLUMNS_AUDIT_SQL = (
    f"SELECT {', '.join(AUDIT_COLUMNS)} FROM ({PREPARED_SQL})"
)

PREVIEW_PREPARED_ROWS_SQL = (
    f"SELECT {', '.join(AUDIT_COLUMNS)} FROM ({PREPARED_SQL}) ORDER BY encounter_id LIMIT 10"
)

READMISSION_DISTRIBUTION_SQL = (
    f"SELECT readmission_flag, CAST(count(*) AS BIGINT) AS count FROM ({PREPARED_SQL}) "
    "GROUP BY readmission_flag"
)
