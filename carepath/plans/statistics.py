"""Chi-square tests of independence between encounter attributes and readmission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath import schema as S
from carepath.operators import stats
from carepath.plans.prepare import PREPARED_SQL, prepared_rows


def insulin_chi_square_of(prepared: DataFrame) -> DataFrame:
    """Pearson test between insulin level and readmission flag; rows with a NULL level are dropped."""
    return stats.chi_square(prepared, ["insulin"], "readmission_flag")


def insulin_readmission_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson test between insulin level and readmission flag."""
    return insulin_chi_square_of(prepared_rows(spark, data_dir))


def chi_square_a1c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson test between HbA1c result and readmission flag."""
    return stats.chi_square(prepared_rows(spark, data_dir), ["a1c_result"], "readmission_flag")


def chi_square_all_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson test against readmission for every categorical attribute, in one pass."""
    return stats.chi_square(
        prepared_rows(spark, data_dir), S.CATEGORICAL_FEATURES, "readmission_flag"
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results. The p-value is 1 - P(a, x), with the
# lower regularised gamma P summed as a power series over 2000 terms.

def _chi_square_sql(features: tuple[str, ...]) -> str:
    long = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, readmission_flag AS label "
        f"FROM ({PREPARED_SQL}) WHERE {c} IS NOT NULL"
        for c in features
    )
    return f"""
WITH long AS ({long}),
cells AS (SELECT feature, level, label, count(*) AS n FROM long GROUP BY ALL),
r AS (SELECT feature, level, sum(n) AS r FROM cells GROUP BY ALL),
c AS (SELECT feature, label, sum(n) AS c FROM cells GROUP BY ALL),
t AS (SELECT feature, sum(n) AS total FROM cells GROUP BY ALL),
grid AS (SELECT r.feature, r.level, c.label, r.r * c.c / t.total AS e
         FROM r JOIN c USING (feature) JOIN t USING (feature)),
stat AS (
  SELECT g.feature, sum((coalesce(cells.n, 0) - g.e) ^ 2 / g.e) AS statistic,
    CAST((count(DISTINCT g.level) - 1) * (count(DISTINCT g.label) - 1) AS INTEGER) AS dof
  FROM grid g LEFT JOIN cells USING (feature, level, label) GROUP BY g.feature),
series AS (
  SELECT feature, statistic, dof,
    (SELECT sum(exp((dof / 2.0 + k) * ln(statistic / 2.0) - statistic / 2.0 - lgamma(dof / 2.0 + k + 1)))
     FROM range(0, 2000) AS s(k)) AS lower
  FROM stat WHERE dof > 0 AND statistic > 0)
SELECT stat.feature, CASE WHEN stat.dof = 0 THEN 0.0 ELSE stat.statistic END AS statistic,
  stat.dof AS degrees_of_freedom,
  CASE WHEN stat.dof = 0 OR stat.statistic <= 0 THEN 1.0 ELSE greatest(0.0, 1.0 - series.lower) END
    AS p_value
FROM stat LEFT JOIN series USING (feature)
"""


INSULIN_READMISSION_CHI_SQUARE_SQL = _chi_square_sql(("insulin",))
CHI_SQUARE_A1C_SQL = _chi_square_sql(("a1c_result",))
CHI_SQUARE_ALL_CATEGORICALS_SQL = _chi_square_sql(S.CATEGORICAL_FEATURES)
