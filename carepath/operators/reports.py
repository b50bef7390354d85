"""Grouped reports over prepared encounter rows.

All are plain aggregates: Spark plans a partial aggregate in every task, one
shuffle of the partial results on the grouping keys, and a final aggregate, so
a hot group costs no more than a cold one. NULL is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions import columns as C


def value_counts(df: DataFrame, cols: str | Sequence[str], by_count: bool = False) -> DataFrame:
    """Rows per value (or value combination): the columns and ``count``.

    With ``by_count`` the largest count comes first, ties by value ascending.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    out = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
    if by_count:
        out = out.orderBy(F.desc("count"), *[F.asc_nulls_first(c) for c in cols])
    return out


def readmission_rates(
    df: DataFrame,
    by: str | Sequence[str],
    percent: bool = False,
    more_than: int | None = None,
    with_stay: bool = False,
    flag: str = "readmission_flag",
    stay: str = "time_in_hospital",
) -> DataFrame:
    """total_cases, readmitted_cases and readmission_rate per group.

    The rate is a fraction, or a percentage with ``percent``. ``more_than`` keeps
    groups with more cases than that; ``with_stay`` adds the mean of non-NULL stays.
    """
    by = [by] if isinstance(by, str) else list(by)
    aggs = [
        F.count(F.lit(1)).alias("total_cases"),
        F.sum(F.col(flag)).cast("bigint").alias("readmitted_cases"),
    ]
    if with_stay:
        aggs.append(F.avg(F.col(stay)).alias("avg_stay_days"))
    out = df.groupBy(*by).agg(*aggs)
    if more_than is not None:
        out = out.where(F.col("total_cases") > more_than)
    rate: Column = C.rate(F.col("readmitted_cases"), F.col("total_cases"))
    if percent:
        rate = F.lit(100.0) * F.col("readmitted_cases").cast("double") / F.col("total_cases")
    cols = [*by, "total_cases", "readmitted_cases", rate.alias("readmission_rate")]
    if with_stay:
        cols.append("avg_stay_days")
    return out.select(*cols)


def top(df: DataFrame, by: str, k: int | None = None, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Sorted by ``by`` descending, ties by ``tiebreak`` ascending (NULLs first); first k rows.

    With k set Spark plans a distributed top-k (each task keeps k rows).
    """
    out = df.orderBy(F.desc(by), *[F.asc_nulls_first(c) for c in tiebreak])
    return out if k is None else out.limit(k)


def sort_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending on every column, NULLs first."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols])


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows under a total order, so the preview is repeatable."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)


def average_stay(df: DataFrame, by: str, stay: str = "time_in_hospital") -> DataFrame:
    """Mean of non-NULL stays per group, rounded half up to 2 decimals, longest first."""
    out = df.groupBy(by).agg(
        F.sum(F.col(stay)).alias("_total"), F.count(F.col(stay)).alias("_n")
    )
    out = out.select(
        F.col(by), C.round_half_up_mean(F.col("_total"), F.col("_n")).alias("avg_hospital_days")
    )
    return out.orderBy(F.desc_nulls_last("avg_hospital_days"), F.asc_nulls_first(by))


def contingency(df: DataFrame, c: str, label: str = "readmission_flag") -> DataFrame:
    """Long-form contingency counts of two columns, ascending on both, NULLs first.

    Empty cells have no row. Skipped (None) when ``c`` is not a column of ``df``.
    """
    if c not in df.columns:
        return None
    return sort_by(value_counts(df, [c, label]), [c, label])


def readmission_summary(
    df: DataFrame, by: str, more_than: int | None = None, flag: str = "readmission_flag"
) -> DataFrame:
    """BI export: readmission_rate (mean flag) and case_count (non-NULL encounter_id)."""
    out = df.groupBy(by).agg(
        F.avg(F.col(flag)).alias("readmission_rate"),
        F.count(F.col("encounter_id")).alias("case_count"),
    )
    if more_than is not None:
        out = out.where(F.col("case_count") > more_than)
    return out.orderBy(F.desc_nulls_last("readmission_rate"), F.asc_nulls_first(by))


def stay_summary(df: DataFrame, by: str, stay: str = "time_in_hospital") -> DataFrame:
    """BI export: unrounded mean stay and case count (non-NULL encounter_id) per group."""
    return df.groupBy(by).agg(
        F.avg(F.col(stay)).alias("avg_stay_days"),
        F.count(F.col("encounter_id")).alias("case_count"),
    )


def medication_impact(
    df: DataFrame, drug: str = "insulin", flag: str = "readmission_flag", stay: str = "time_in_hospital"
) -> DataFrame | None:
    """BI export: readmission rate and mean stay per level of a drug; None without the column."""
    if drug not in df.columns:
        return None
    return df.groupBy(drug).agg(
        F.avg(F.col(flag)).alias("readmission_rate"),
        F.avg(F.col(stay)).alias("avg_stay_days"),
    )


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str) -> DataFrame:
    """Long form: one row per input row and column of ``cols`` (values cast to string)."""
    return df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        list(ids), list(cols), name, value
    )


def with_every(df: DataFrame, c: str, values: Sequence, counts: Sequence[str]) -> DataFrame:
    """One row at least for each of ``values`` in ``c``; where it was missing, ``counts`` are 0."""
    wanted = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(c))
    return wanted.join(df, c, "left").fillna(0, list(counts))


def ranked_within(df: DataFrame, group: str, order: Sequence[Column], k: int) -> DataFrame:
    """Rows ranked 1.. within each group by ``order``; ranks above k dropped.

    Meant for already aggregated input, where a group holds few rows.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
