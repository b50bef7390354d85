"""Results that must not depend on size, and input with columns, rows or values missing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.functions import columns
from carepath.operators import features, models
from carepath.plans import exports, extracts, reports, statistics
from carepath.sources.extracts import split_fields


def test_fields_keep_their_text_at_any_length(spark):
    long = "a,b" * 40_000
    cases = {
        f'x,"{long}",y': ["x", long, "y"],
        '"abc"def,2': ['"abc"def', "2"],
        'ab"c,d"e,2': ['ab"c,d"e', "2"],
        '"a ""b"", c",,"",z': ['a "b", c', None, None, "z"],
        '"open, to the end': ['"open, to the end'],
        ",": [None, None],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "line string").select(split_fields(F.col("line"))).collect()
    assert [r[0] for r in rows] == list(cases.values())


def test_mean_is_exact_for_large_groups(spark):
    rows = spark.createDataFrame([(12_015_004, 3_000_001), (1, 8), (0, 5), (3, 0)], "total long, n long")
    found = rows.select(columns.round_half_up_mean(F.col("total"), F.col("n"))).collect()
    assert [r[0] for r in found] == [4.0, 0.13, 0.0, None]


def test_code_with_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("428\n",), ("428",)], "code string")
    assert [r[0] for r in rows.select(columns.diagnosis_category("code")).collect()] == ["Other", "Circulatory"]


def test_importance_with_many_levels(spark, small_dir):
    rows = features.prepare(spark.read.parquet(f"{small_dir}/encounters.parquet"))
    rows = rows.withColumn("payer_code", F.concat(F.lit("P"), F.col("encounter_id") % 150))
    assert models.attribute_importance(rows, "readmission_flag").count() > 5


@pytest.fixture()
def folder(spark, small_dir, scratch):
    """Writes an encounter table of its own: data(rows) -> data folder."""

    def data(change) -> str:
        change(spark.read.parquet(f"{small_dir}/encounters.parquet")).write.parquet(f"{scratch}/encounters.parquet")
        return scratch

    return data


def test_reports_skip_absent_columns(spark, folder):
    data = folder(lambda rows: rows.drop("insulin", "a1c_result"))
    assert reports.a1c_by_readmission(spark, data) is None
    assert exports.export_medication_impact(spark, data).collect() == []
    assert reports.avg_stay_by_age(spark, data).count() > 0


def test_chi_square_has_a_row_without_data(spark, folder):
    data = folder(lambda rows: rows.limit(0))
    assert [tuple(r) for r in statistics.insulin_readmission_chi_square(spark, data).collect()] == [("insulin", 0.0, 0, 1.0)]


def test_merge_survives_a_stopped_run(spark, small_dir, scratch):
    first = extracts.upsert_encounter_extracts(spark, small_dir, out_dir=scratch).count()
    extracts.upsert_encounter_extracts(spark, small_dir, out_dir=scratch)
    os.remove(f"{scratch}/encounters/v2/_SUCCESS")  # as if the second merge had stopped midway
    again = extracts.upsert_encounter_extracts(spark, small_dir, out_dir=scratch)
    assert again.count() == first and again.columns == list(S.ENCOUNTER_COLUMNS)
