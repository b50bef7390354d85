"""Derived analysis columns: admission label, visit total, readmission flag,
age group, diagnosis category and a numeric index of a categorical column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath import schema
from carepath.functions import columns as C
from carepath.operators import cleaning


def decode_admission_type(
    df: DataFrame,
    c: str = "admission_type_id",
    out: str = "admission_type_desc",
    mapping: Mapping[int, str] = schema.ADMISSION_TYPE_LABELS,
) -> DataFrame:
    return df.withColumn(out, C.decode(c, mapping))


def with_total_visits(
    df: DataFrame, cols: Iterable[str] = schema.VISIT_COLUMNS, out: str = "total_visits"
) -> DataFrame:
    return df.withColumn(out, C.row_total(cols))


def with_readmission_flag(
    df: DataFrame,
    c: str = "readmitted",
    values: Iterable[str] = schema.READMITTED_VALUES,
    out: str = "readmission_flag",
) -> DataFrame:
    return df.withColumn(out, C.flag(c, values))


def with_age_group(df: DataFrame, c: str = "age", out: str = "age_group") -> DataFrame:
    return df.withColumn(out, C.age_group(c))


def with_diagnosis_category(
    df: DataFrame, c: str = "diag_1", out: str = "diag_1_category"
) -> DataFrame:
    return df.withColumn(out, C.diagnosis_category(c))


def derive(df: DataFrame) -> DataFrame:
    """Append the five derived columns in one projection."""
    return df.withColumns(
        {
            "admission_type_desc": C.decode("admission_type_id", schema.ADMISSION_TYPE_LABELS),
            "total_visits": C.row_total(schema.VISIT_COLUMNS),
            "readmission_flag": C.flag("readmitted", schema.READMITTED_VALUES),
            "age_group": C.age_group("age"),
            "diag_1_category": C.diagnosis_category("diag_1"),
        }
    )


def clean(df: DataFrame) -> DataFrame:
    """Unknown markers to NULL, missing race filled, invalid gender recoded."""
    df = cleaning.nullify(df)
    df = cleaning.fill_missing(df, {"race": schema.RACE_FILL})
    return cleaning.recode(df, "gender", schema.GENDER_RECODE)


def prepare(encounters: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Prepared encounter rows: one per encounter_id, cleaned, plus derived columns.

    Only exact repeats are dropped. The result has the 50 encounter columns
    followed by admission_type_desc, total_visits, readmission_flag, age_group
    and diag_1_category. ``whole_rows`` suits jobs that keep every column: the
    only rows that share their encounter_id are then shuffled and compared
    (see ``cleaning.drop_repeats``).
    """
    rows = cleaning.drop_repeats(encounters, "encounter_id") if whole_rows else cleaning.dedupe(encounters)
    rows = derive(clean(rows))
    return rows.select(*[c for c in schema.PREPARED_COLUMNS if c in rows.columns])


def index_category(df: DataFrame, c: str, out: str | None = None) -> DataFrame:
    """Numeric index of a categorical column, most frequent level first.

    Ties go to the smaller value; NULL stays NULL (the order of Spark's
    StringIndexer). The level table is computed by one aggregation and joined
    back; it is broadcast if it turns out small when the query runs.
    """
    out = out or f"{c}_index"
    levels = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
    ranked = levels.select(
        F.col(c),
        (F.row_number().over(Window.orderBy(F.desc("_n"), F.col(c))) - 1).cast("double").alias(out),
    )
    return df.join(ranked, on=c, how="left")
