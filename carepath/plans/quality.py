"""Data quality profiles and validation of the encounter extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.operators import reports
from carepath.sources.tables import load_encounters


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows, NULLs, '?' markers, distinct values and longest value.

    All 50 columns are unpivoted into (column_name, value) and reduced to one
    row per distinct value first (partial aggregation in every task), so the
    per-column figures come from a table the size of the distinct values.
    """
    enc = load_encounters(spark, data_dir)
    long = reports.unpivot(enc, [], S.ENCOUNTER_COLUMNS, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("value") == S.UNKNOWN, F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("question_marks"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    counts = ["rows", "nulls", "question_marks", "distinct_values"]
    return reports.with_every(out, "column_name", S.ENCOUNTER_COLUMNS, counts)


def _violation(c: str) -> F.Column:
    v = F.col(c)
    if c in S.INTEGER_DOMAINS:
        lo, hi = S.INTEGER_DOMAINS[c]
        bad = v.isNotNull() & ~v.between(lo, hi)
    else:
        bad = v.isNotNull() & ~v.isin(*S.STRING_DOMAINS[c])
    return F.when(bad, v.cast("string"))


def value_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (encounter, column) whose value lies outside the documented domain.

    Rows sharing an encounter_id are identical copies, so violations are found
    on the stored rows first and only the (few) violation rows are
    de-duplicated: the shuffle carries violations, not the whole table.
    """
    checked = [c for c in S.ENCOUNTER_COLUMNS if c in S.STRING_DOMAINS or c in S.INTEGER_DOMAINS]
    rows = load_encounters(spark, data_dir).select(
        "encounter_id", *[_violation(c).alias(c) for c in checked]
    )
    long = rows.unpivot(["encounter_id"], checked, "column_name", "value")
    return long.where(F.col("value").isNotNull()).dropDuplicates(["encounter_id", "column_name"])


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results.

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    f"CAST(count_if(CAST({c} AS VARCHAR) = '?') AS BIGINT) AS question_marks, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, "
    f"CAST(max(length(CAST({c} AS VARCHAR))) AS INTEGER) AS max_length FROM encounters"
    for c in S.ENCOUNTER_COLUMNS
)


def _violation_sql(c: str) -> str:
    if c in S.INTEGER_DOMAINS:
        lo, hi = S.INTEGER_DOMAINS[c]
        cond = f"{c} IS NOT NULL AND NOT ({c} BETWEEN {lo} AND {hi})"
    else:
        allowed = ", ".join("'" + v.replace("'", "''") + "'" for v in S.STRING_DOMAINS[c])
        cond = f"{c} IS NOT NULL AND {c} NOT IN ({allowed})"
    return (
        f"SELECT encounter_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value "
        f"FROM (SELECT DISTINCT ON (encounter_id) * FROM encounters) WHERE {cond}"
    )


VALUE_DOMAIN_VIOLATIONS_SQL = " UNION ALL ".join(
    _violation_sql(c)
    for c in S.ENCOUNTER_COLUMNS
    if c in S.STRING_DOMAINS or c in S.INTEGER_DOMAINS
)
