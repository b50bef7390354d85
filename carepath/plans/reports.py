"""Length-of-stay and readmission reports over prepared encounter rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.functions import columns as C
from carepath.operators import joins, reports
from carepath.plans.prepare import PREPARED_SQL, _category_sql, prepared_rows
from carepath.sources.tables import load


def avg_stay_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stay per age group, rounded half up to 2 decimals, longest first."""
    return reports.average_stay(prepared_rows(spark, data_dir), "age_group")


def avg_stay_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stay per primary diagnosis category, rounded half up to 2 decimals, longest first."""
    return reports.average_stay(prepared_rows(spark, data_dir), "diag_1_category")


def readmission_rate_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate in percent per primary diagnosis category, highest first."""
    out = reports.readmission_rates(prepared_rows(spark, data_dir), "diag_1_category", percent=True)
    return reports.top(out, "readmission_rate", tiebreak=["diag_1_category"])


def significant_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """As readmission_rate_by_diagnosis, for categories with more than 100 cases."""
    out = reports.readmission_rates(
        prepared_rows(spark, data_dir), "diag_1_category", percent=True, more_than=100
    )
    return reports.top(out, "readmission_rate", tiebreak=["diag_1_category"])


def insulin_by_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency counts of insulin level against readmission flag."""
    return reports.contingency(prepared_rows(spark, data_dir), "insulin")


def a1c_by_readmission(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Contingency counts of HbA1c result against readmission flag (None without the column)."""
    return reports.contingency(prepared_rows(spark, data_dir), "a1c_result")


def readmission_by_age_and_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.readmission_rates(prepared_rows(spark, data_dir), ["age_group", "diag_1_category"])


def readmission_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.readmission_rates(prepared_rows(spark, data_dir), "admission_type_desc")


def readmission_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.readmission_rates(
        prepared_rows(spark, data_dir), "medical_specialty", with_stay=True
    )


def readmission_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.readmission_rates(prepared_rows(spark, data_dir), "payer_code", with_stay=True)


def readmission_by_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.readmission_rates(prepared_rows(spark, data_dir), "time_in_hospital")


def medication_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.readmission_rates(prepared_rows(spark, data_dir), ["change", "diabetes_med"])


def readmission_by_discharge_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate by discharge outcome group of discharge_dispositions.

    The encounters are first reduced to one row per disposition code (partial
    aggregation), so the lookup join sees one row per code, not per encounter.
    """
    per_code = reports.readmission_rates(prepared_rows(spark, data_dir), "discharge_disposition_id")
    lookup = load(spark, data_dir, "discharge_dispositions").select(
        F.col("discharge_disposition_id").alias("_id"), "category"
    )
    joined = per_code.join(
        joins.sized_broadcast(lookup),
        F.col("discharge_disposition_id") == F.col("_id"),
        "left",
    )
    out = joined.groupBy("category").agg(
        F.sum("total_cases").cast("bigint").alias("total_cases"),
        F.sum("readmitted_cases").cast("bigint").alias("readmitted_cases"),
    )
    return out.withColumn(
        "readmission_rate", C.rate(F.col("readmitted_cases"), F.col("total_cases"))
    )


# Discharge outcome groups after which a readmission cannot follow.
NO_RETURN_CATEGORIES = ("expired", "hospice")


def readmission_within_30_days_by_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of encounters readmitted within 30 days, per discharge outcome group.

    Encounters whose discharge ends in death or hospice care cannot be readmitted
    and are left out, so they do not dilute the rates of the other groups. A NULL
    or unlisted disposition code forms the NULL group. As in the discharge
    category report, encounters are counted per code before the lookup join.
    """
    rows = prepared_rows(spark, data_dir).select(
        "discharge_disposition_id",
        F.col("readmitted").eqNullSafe(F.lit("<30")).cast("int").alias("_early"),
    )
    per_code = rows.groupBy("discharge_disposition_id").agg(
        F.count(F.lit(1)).alias("total_cases"), F.sum("_early").alias("early_cases")
    )
    lookup = load(spark, data_dir, "discharge_dispositions").select(
        F.col("discharge_disposition_id").alias("_id"), "category"
    )
    joined = per_code.join(
        joins.sized_broadcast(lookup), F.col("discharge_disposition_id") == F.col("_id"), "left"
    ).where(F.col("category").isNull() | ~F.col("category").isin(*NO_RETURN_CATEGORIES))
    out = joined.groupBy("category").agg(
        F.sum("total_cases").cast("bigint").alias("total_cases"),
        F.sum("early_cases").cast("bigint").alias("early_readmitted_cases"),
    )
    return out.withColumn(
        "early_readmission_rate",
        C.rate(F.col("early_readmitted_cases"), F.col("total_cases")),
    )


def readmission_by_admission_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per admission source id, with its description."""
    per_code = reports.readmission_rates(prepared_rows(spark, data_dir), "admission_source_id")
    lookup = load(spark, data_dir, "admission_sources").select(
        F.col("admission_source_id").alias("_id"), "description"
    )
    joined = per_code.join(
        joins.sized_broadcast(lookup), F.col("admission_source_id") == F.col("_id"), "left"
    )
    return joined.select(
        "admission_source_id", "description", "total_cases", "readmitted_cases", "readmission_rate"
    )


def readmitted_pivot_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each readmitted outcome per age band, one column per outcome."""
    r = F.col("readmitted")
    return (
        prepared_rows(spark, data_dir)
        .groupBy("age")
        .agg(
            F.count_if(r == "<30").cast("bigint").alias("readmitted_lt30"),
            F.count_if(r == ">30").cast("bigint").alias("readmitted_gt30"),
            F.count_if(r == "NO").cast("bigint").alias("not_readmitted"),
            F.count_if(r.isNull() | ~r.isin("<30", ">30", "NO")).cast("bigint").alias("other"),
            F.count(F.lit(1)).alias("total"),
        )
    )


def readmission_cube_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission over every subset of (age_group, gender, race), subtotals and total.

    The cube is built over the counts of the finest groups, not over the encounters.
    """
    demographics = ["age_group", "gender", "race"]
    finest = prepared_rows(spark, data_dir).groupBy(*demographics).agg(
        F.count(F.lit(1)).alias("n"), F.sum("readmission_flag").alias("readmitted_n")
    )
    out = finest.cube(*demographics).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("n").cast("bigint").alias("total_cases"),
        F.sum("readmitted_n").cast("bigint").alias("readmitted_cases"),
    )
    return out.withColumn(
        "readmission_rate", C.rate(F.col("readmitted_cases"), F.col("total_cases"))
    )


def medication_impact_all_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate and mean stay per level of each of the 23 drug columns.

    The drug columns are unpivoted into (drug, level) before one aggregation,
    so the table is scanned once.
    """
    long = reports.unpivot(
        prepared_rows(spark, data_dir),
        ["readmission_flag", "time_in_hospital"],
        S.DRUG_COLUMNS,
        "drug",
        "level",
    )
    return long.groupBy("drug", "level").agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg("readmission_flag").alias("readmission_rate"),
        F.avg("time_in_hospital").alias("avg_stay_days"),
    )


def adjusted_drug_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of readmission with and without each drug, crude and adjusted.

    The adjusted ratio (Mantel-Haenszel) compares patients of the same age group and primary
    diagnosis category only. A ratio is NULL where its divisor is 0.
    """
    strata = ["age_group", "diag_1_category"]
    long = reports.unpivot(
        prepared_rows(spark, data_dir), ["readmission_flag", *strata], S.DRUG_COLUMNS, "drug", "level"
    )
    taken, back = F.col("level") != "No", F.col("readmission_flag") == 1
    cells = long.groupBy("drug", *strata).agg(
        F.count_if(taken & back).cast("double").alias("a"),
        F.count_if(taken & ~back).cast("double").alias("b"),
        F.count_if(~taken & back).cast("double").alias("c"),
        F.count_if(~taken & ~back).cast("double").alias("d"),
    )
    a, b, c, d = map(F.col, "abcd")
    size = F.nullif(a + b + c + d, F.lit(0.0))
    sums = cells.groupBy("drug").agg(
        F.sum(a + b).cast("bigint").alias("treated"),
        F.sum(c + d).cast("bigint").alias("untreated"),
        (F.sum(a) * F.sum(d)).alias("crude_for"),
        (F.sum(b) * F.sum(c)).alias("crude_against"),
        F.sum(a * d / size).alias("adjusted_for"),
        F.sum(b * c / size).alias("adjusted_against"),
    )
    return reports.with_every(sums, "drug", S.DRUG_COLUMNS, ["treated", "untreated"]).select(
        "drug", "treated", "untreated",
        C.rate(F.col("crude_for"), F.col("crude_against")).alias("crude_odds_ratio"),
        C.rate(F.col("adjusted_for"), F.col("adjusted_against")).alias("adjusted_odds_ratio"),
    )


def excess_readmission_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against expected readmissions per admitting specialty.

    An encounter's expected chance is the readmission rate of all encounters with its age group,
    primary diagnosis category and admission type.
    """
    case = ["age_group", "diag_1_category", "admission_type_desc"]
    cells = prepared_rows(spark, data_dir).groupBy("medical_specialty", *case).agg(
        F.count(F.lit(1)).alias("n"), F.sum("readmission_flag").alias("readmitted_n")
    )
    chances = cells.groupBy(*case).agg((F.sum("readmitted_n") / F.sum("n")).alias("chance"))
    same_case = [cells[c].eqNullSafe(chances[c]) for c in case]
    out = cells.join(chances, same_case).groupBy("medical_specialty").agg(
        F.sum("n").cast("bigint").alias("total_cases"),
        F.sum("readmitted_n").cast("bigint").alias("readmitted_cases"),
        F.sum(F.col("n") * F.col("chance")).alias("expected_cases"),
    )
    return out.withColumn("excess_ratio", C.rate(F.col("readmitted_cases"), F.col("expected_cases")))


def a1c_group(a1c: str = "a1c_result", change: str = "change"):
    a, ch = F.col(a1c), F.col(change)
    high = a.isin(">7", ">8")
    return (
        F.when(a.isNull() | (a == "None"), "not_measured")
        .when(a == "Norm", "normal")
        .when(high & (ch == "Ch"), "high_changed")
        .when(high, "high_unchanged")
        .otherwise("other")
    )


def a1c_testing_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission by HbA1c testing, result and medication change within each diagnosis category."""
    rows = prepared_rows(spark, data_dir).withColumn("a1c_group", a1c_group())
    return reports.readmission_rates(rows, ["diag_1_category", "a1c_group"])


def visit_history_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate and stay by prior-year visits, five or more in one bucket."""
    rows = prepared_rows(spark, data_dir).withColumn(
        "visits_bucket", F.least(F.col("total_visits"), F.lit(5)).cast("int")
    )
    return reports.readmission_rates(rows, "visits_bucket", with_stay=True)


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per pair of primary and secondary diagnosis categories."""
    rows = prepared_rows(spark, data_dir).withColumn(
        "diag_2_category", C.diagnosis_category("diag_2")
    )
    return reports.readmission_rates(rows, ["diag_1_category", "diag_2_category"])


WILSON_Z = 1.959963985


def readmission_rate_wilson_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per diagnosis category with a 95% Wilson score interval."""
    base = reports.readmission_rates(prepared_rows(spark, data_dir), "diag_1_category")
    n = F.col("total_cases").cast("double")
    p = F.col("readmission_rate")
    z2 = WILSON_Z * WILSON_Z
    centre = p + F.lit(z2) / (2 * n)
    half = F.lit(WILSON_Z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n))
    denom = 1 + F.lit(z2) / n
    return base.select(
        "diag_1_category",
        F.col("total_cases").alias("n"),
        F.col("readmitted_cases").alias("k"),
        p.alias("readmission_rate"),
        ((centre - half) / denom).alias("lower"),
        ((centre + half) / denom).alias("upper"),
    )


def stay_quantiles_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile stay per age group (relative error 1e-4)."""
    q = F.percentile_approx("time_in_hospital", [0.5, 0.9], 10000)
    out = prepared_rows(spark, data_dir).groupBy("age_group").agg(
        F.count(F.lit(1)).alias("encounters"), q.alias("_q")
    )
    return out.select(
        "age_group",
        "encounters",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def approx_distinct_patients_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and approximate distinct patients (HyperLogLog++, 1% error) per category."""
    return prepared_rows(spark, data_dir).groupBy("diag_1_category").agg(
        F.count(F.lit(1)).alias("cases"),
        F.approx_count_distinct("patient_nbr", rsd=0.01).alias("patients"),
    )


def lab_and_medication_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of lab procedures, procedures and medications."""
    pairs = (("lab", "num_lab_procedures"), ("procedures", "num_procedures"),
             ("medications", "num_medications"))
    aggs = [F.count(F.lit(1)).alias("encounters")]
    for name, c in pairs:
        aggs += [F.avg(c).alias(f"{name}_mean"), F.stddev_samp(c).alias(f"{name}_stddev")]
    return prepared_rows(spark, data_dir).groupBy("age_group").agg(*aggs)


def drug_regimen_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of prescribed diabetes drugs and their readmission rates."""
    names = F.array(
        *[F.when(F.col(d).isNotNull() & (F.col(d) != "No"), F.lit(d)) for d in S.DRUG_COLUMNS]
    )
    rows = prepared_rows(spark, data_dir).withColumn(
        "regimen", F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    )
    out = reports.readmission_rates(rows, "regimen")
    return out.select(
        "regimen",
        F.size("regimen").cast("int").alias("drugs"),
        "total_cases",
        "readmitted_cases",
        "readmission_rate",
    )


def top_diagnoses_per_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent diagnosis categories within each admitting specialty.

    Counts are aggregated first; the ranking window then sees one row per
    (specialty, category), at most a dozen per specialty.
    """
    counts = reports.value_counts(
        prepared_rows(spark, data_dir), ["medical_specialty", "diag_1_category"]
    ).withColumnRenamed("count", "cases")
    totals = F.sum("cases").over(Window.partitionBy("medical_specialty"))
    ranked = reports.ranked_within(
        counts.withColumn("_total", totals),
        "medical_specialty",
        [F.desc("cases"), F.asc_nulls_last("diag_1_category")],
        3,
    )
    return ranked.select(
        "medical_specialty",
        F.col("rank").cast("int").alias("rank"),
        "diag_1_category",
        "cases",
        (F.col("cases") / F.col("_total")).alias("share"),
    )


def export_readmission_by_diagnosis_table(prepared: DataFrame) -> DataFrame:
    return reports.readmission_summary(prepared, "diag_1_category", more_than=100)


def export_stay_by_age_table(prepared: DataFrame) -> DataFrame:
    return reports.stay_summary(prepared, "age_group")


def export_medication_impact_table(prepared: DataFrame) -> DataFrame | None:
    return reports.medication_impact(prepared, "insulin")


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results.

def _rates_sql(by: str, source: str = f"({PREPARED_SQL})", extra: str = "", stay: bool = False) -> str:
    stay_col = ", avg(time_in_hospital) AS avg_stay_days" if stay else ""
    return (
        f"SELECT {by}, CAST(count(*) AS BIGINT) AS total_cases, "
        f"CAST(sum(readmission_flag) AS BIGINT) AS readmitted_cases, "
        f"sum(readmission_flag) / count(*) AS readmission_rate{stay_col} "
        f"FROM {source} {extra} GROUP BY {by}"
    )


def _avg_stay_sql(by: str) -> str:
    return (
        f"SELECT {by}, CASE WHEN count(time_in_hospital) > 0 THEN "
        f"CAST((200 * sum(time_in_hospital) + count(time_in_hospital)) // "
        f"(2 * count(time_in_hospital)) AS DOUBLE) / 100 END AS avg_hospital_days "
        f"FROM ({PREPARED_SQL}) GROUP BY {by} "
        f"ORDER BY avg_hospital_days DESC NULLS LAST, {by} ASC NULLS FIRST"
    )


AVG_STAY_BY_AGE_SQL = _avg_stay_sql("age_group")
AVG_STAY_BY_DIAGNOSIS_SQL = _avg_stay_sql("diag_1_category")

READMISSION_RATE_BY_DIAGNOSIS_SQL = f"""
SELECT diag_1_category, CAST(count(*) AS BIGINT) AS total_cases,
  CAST(sum(readmission_flag) AS BIGINT) AS readmitted_cases,
  100.0 * sum(readmission_flag) / count(*) AS readmission_rate
FROM ({PREPARED_SQL}) GROUP BY diag_1_category
ORDER BY readmission_rate DESC, diag_1_category ASC NULLS FIRST
"""

SIGNIFICANT_DIAGNOSES_SQL = f"""
SELECT * FROM ({READMISSION_RATE_BY_DIAGNOSIS_SQL}) WHERE total_cases > 100
ORDER BY readmission_rate DESC, diag_1_category ASC NULLS FIRST
"""


def _contingency_sql(c: str) -> str:
    return (
        f"SELECT {c}, readmission_flag, CAST(count(*) AS BIGINT) AS count FROM ({PREPARED_SQL}) "
        f"GROUP BY {c}, readmission_flag ORDER BY {c} ASC NULLS FIRST, readmission_flag ASC"
    )


INSULIN_BY_READMISSION_SQL = _contingency_sql("insulin")
A1C_BY_READMISSION_SQL = _contingency_sql("a1c_result")
READMISSION_BY_AGE_AND_DIAGNOSIS_SQL = _rates_sql("age_group, diag_1_category")
READMISSION_BY_ADMISSION_TYPE_SQL = _rates_sql("admission_type_desc")
READMISSION_BY_SPECIALTY_SQL = _rates_sql("medical_specialty", stay=True)
READMISSION_BY_PAYER_SQL = _rates_sql("payer_code", stay=True)
READMISSION_BY_STAY_LENGTH_SQL = _rates_sql("time_in_hospital")
MEDICATION_CHANGE_EFFECT_SQL = _rates_sql("change, diabetes_med")

READMISSION_BY_DISCHARGE_CATEGORY_SQL = _rates_sql(
    "d.category",
    f"({PREPARED_SQL}) p LEFT JOIN discharge_dispositions d "
    "ON p.discharge_disposition_id = d.discharge_disposition_id",
).replace("SELECT d.category,", "SELECT d.category AS category,")

READMISSION_WITHIN_30_DAYS_BY_DISCHARGE_SQL = f"""
SELECT d.category AS category, CAST(count(*) AS BIGINT) AS total_cases,
  CAST(count_if(p.readmitted = '<30') AS BIGINT) AS early_readmitted_cases,
  CAST(count_if(p.readmitted = '<30') AS DOUBLE) / count(*) AS early_readmission_rate
FROM ({PREPARED_SQL}) p
LEFT JOIN discharge_dispositions d ON p.discharge_disposition_id = d.discharge_disposition_id
WHERE d.category IS NULL OR d.category NOT IN ('expired', 'hospice')
GROUP BY d.category
"""

READMISSION_BY_ADMISSION_SOURCE_SQL = f"""
SELECT r.admission_source_id, s.description, r.total_cases, r.readmitted_cases, r.readmission_rate
FROM ({_rates_sql('admission_source_id')}) r
LEFT JOIN admission_sources s ON r.admission_source_id = s.admission_source_id
"""

READMITTED_PIVOT_BY_AGE_SQL = f"""
SELECT age,
  CAST(count(*) FILTER (WHERE readmitted = '<30') AS BIGINT) AS readmitted_lt30,
  CAST(count(*) FILTER (WHERE readmitted = '>30') AS BIGINT) AS readmitted_gt30,
  CAST(count(*) FILTER (WHERE readmitted = 'NO') AS BIGINT) AS not_readmitted,
  CAST(count(*) FILTER (WHERE readmitted IS NULL OR readmitted NOT IN ('<30', '>30', 'NO')) AS BIGINT) AS other,
  CAST(count(*) AS BIGINT) AS total
FROM ({PREPARED_SQL}) GROUP BY age
"""

READMISSION_CUBE_DEMOGRAPHICS_SQL = f"""
SELECT age_group, gender, race, CAST(grouping(age_group, gender, race) AS INTEGER) AS grouping_id,
  CAST(count(*) AS BIGINT) AS total_cases, CAST(sum(readmission_flag) AS BIGINT) AS readmitted_cases,
  sum(readmission_flag) / count(*) AS readmission_rate
FROM ({PREPARED_SQL}) GROUP BY CUBE (age_group, gender, race)
"""

MEDICATION_IMPACT_ALL_DRUGS_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS drug, {d} AS level, CAST(count(*) AS BIGINT) AS cases, "
    f"avg(readmission_flag) AS readmission_rate, avg(time_in_hospital) AS avg_stay_days "
    f"FROM ({PREPARED_SQL}) GROUP BY {d}"
    for d in S.DRUG_COLUMNS
)

A1C_TESTING_BY_DIAGNOSIS_SQL = _rates_sql(
    "diag_1_category, a1c_group",
    f"""(SELECT *, CASE WHEN a1c_result IS NULL OR a1c_result = 'None' THEN 'not_measured'
      WHEN a1c_result = 'Norm' THEN 'normal'
      WHEN a1c_result IN ('>7', '>8') AND change = 'Ch' THEN 'high_changed'
      WHEN a1c_result IN ('>7', '>8') THEN 'high_unchanged' ELSE 'other' END AS a1c_group
      FROM ({PREPARED_SQL}))""",
)

VISIT_HISTORY_READMISSION_SQL = _rates_sql(
    "visits_bucket",
    f"(SELECT *, CAST(least(total_visits, 5) AS INTEGER) AS visits_bucket FROM ({PREPARED_SQL}))",
    stay=True,
)

COMORBIDITY_PAIRS_SQL = _rates_sql(
    "diag_1_category, diag_2_category",
    f"(SELECT *, {_category_sql('diag_2')} AS diag_2_category FROM ({PREPARED_SQL}))",
)

READMISSION_RATE_WILSON_INTERVAL_SQL = f"""
WITH r AS (SELECT diag_1_category, CAST(count(*) AS BIGINT) AS n,
             CAST(sum(readmission_flag) AS BIGINT) AS k,
             sum(readmission_flag) / count(*) AS p
           FROM ({PREPARED_SQL}) GROUP BY diag_1_category),
z AS (SELECT {WILSON_Z} AS z)
SELECT diag_1_category, n, k, p AS readmission_rate,
  (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS lower,
  (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS upper
FROM r, z
"""

LAB_AND_MEDICATION_STATS_SQL = f"""
SELECT age_group, CAST(count(*) AS BIGINT) AS encounters,
  avg(num_lab_procedures) AS lab_mean, stddev_samp(num_lab_procedures) AS lab_stddev,
  avg(num_procedures) AS procedures_mean, stddev_samp(num_procedures) AS procedures_stddev,
  avg(num_medications) AS medications_mean, stddev_samp(num_medications) AS medications_stddev
FROM ({PREPARED_SQL}) GROUP BY age_group
"""

_REGIMEN_SQL = (
    "list_sort(list_filter(["
    + ", ".join(f"CASE WHEN {d} IS NOT NULL AND {d} <> 'No' THEN '{d}' END" for d in S.DRUG_COLUMNS)
    + "], lambda x: x IS NOT NULL))"
)

DRUG_REGIMEN_PATTERNS_SQL = f"""
SELECT regimen, CAST(len(regimen) AS INTEGER) AS drugs, CAST(count(*) AS BIGINT) AS total_cases,
  CAST(sum(readmission_flag) AS BIGINT) AS readmitted_cases,
  sum(readmission_flag) / count(*) AS readmission_rate
FROM (SELECT *, {_REGIMEN_SQL} AS regimen FROM ({PREPARED_SQL})) GROUP BY regimen
"""

TOP_DIAGNOSES_PER_SPECIALTY_SQL = f"""
WITH c AS (SELECT medical_specialty, diag_1_category, CAST(count(*) AS BIGINT) AS cases
           FROM ({PREPARED_SQL}) GROUP BY medical_specialty, diag_1_category),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY medical_specialty
                 ORDER BY cases DESC, diag_1_category ASC NULLS LAST) AS INTEGER) AS rank,
             cases / sum(cases) OVER (PARTITION BY medical_specialty) AS share FROM c)
SELECT medical_specialty, rank, diag_1_category, cases, share FROM r WHERE rank <= 3
"""

EXPORT_READMISSION_BY_DIAGNOSIS_SQL = f"""
SELECT diag_1_category, avg(readmission_flag) AS readmission_rate,
  CAST(count(encounter_id) AS BIGINT) AS case_count
FROM ({PREPARED_SQL}) GROUP BY diag_1_category HAVING count(encounter_id) > 100
ORDER BY readmission_rate DESC, diag_1_category ASC NULLS FIRST
"""

EXPORT_STAY_BY_AGE_SQL = f"""
SELECT age_group, avg(time_in_hospital) AS avg_stay_days,
  CAST(count(encounter_id) AS BIGINT) AS case_count
FROM ({PREPARED_SQL}) GROUP BY age_group
"""

EXPORT_MEDICATION_IMPACT_SQL = f"""
SELECT insulin, avg(readmission_flag) AS readmission_rate, avg(time_in_hospital) AS avg_stay_days
FROM ({PREPARED_SQL}) GROUP BY insulin
"""

ADJUSTED_DRUG_EFFECT_SQL = " UNION ALL ".join(f"""
SELECT '{drug}' AS drug, CAST(coalesce(sum(a + b), 0) AS BIGINT) AS treated,
  CAST(coalesce(sum(c + d), 0) AS BIGINT) AS untreated,
  CAST(sum(a) * sum(d) AS DOUBLE) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
  sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM (SELECT CAST(count(*) AS DOUBLE) AS n,
    count(*) FILTER ({drug} <> 'No' AND readmission_flag = 1) AS a,
    count(*) FILTER ({drug} <> 'No' AND readmission_flag = 0) AS b,
    count(*) FILTER ({drug} = 'No' AND readmission_flag = 1) AS c,
    count(*) FILTER ({drug} = 'No' AND readmission_flag = 0) AS d
  FROM ({PREPARED_SQL}) WHERE {drug} IS NOT NULL GROUP BY age_group, diag_1_category)
""" for drug in S.DRUG_COLUMNS)

EXCESS_READMISSION_BY_SPECIALTY_SQL = f"""
SELECT medical_specialty, CAST(count(*) AS BIGINT) AS total_cases,
  CAST(sum(readmission_flag) AS BIGINT) AS readmitted_cases, sum(chance) AS expected_cases,
  sum(readmission_flag) / nullif(sum(chance), 0) AS excess_ratio
FROM (SELECT *, avg(readmission_flag) OVER (
    PARTITION BY age_group, diag_1_category, admission_type_desc) AS chance FROM ({PREPARED_SQL}))
GROUP BY medical_specialty
"""
