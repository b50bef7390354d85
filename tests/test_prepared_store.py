"""The stored prepared table: preparing anew after a refresh, and extracts that lack columns."""

from __future__ import annotations

import pytest

from carepath import schema as S
from carepath.operators import features
from carepath.plans import exports, prepare, refresh, reports, statistics, steps
from carepath.sources import files
from tests.test_extracts import _line, _lines, _row
from tests.test_stored_inputs import _extract


def _land(spark, folder, encounter_id):
    """One landed delivery with one encounter."""
    _lines(spark, [_line(_row(str(encounter_id)))]).write.parquet(f"{folder}/extract_lines.parquet")


def test_a_new_preparation_replaces_earlier_refreshes(spark, scratch):
    _extract(spark, [{"encounter_id": i, "patient_nbr": 1} for i in range(5)], scratch)
    _land(spark, scratch, 77)
    prepare.prepare_encounters(spark, scratch, out_dir=scratch)
    assert refresh.refresh_prepared_store(spark, scratch, scratch).count() == 6
    assert prepare.prepared_rows(spark, scratch).count() == 6
    spark.createDataFrame([[i] + [None] * 49 for i in range(3)], S.ENCOUNTER_SCHEMA).write.mode("overwrite").parquet(
        f"{scratch}/encounters.parquet"
    )
    prepare.prepare_encounters(spark, scratch, out_dir=scratch)
    assert prepare.prepared_rows(spark, scratch).count() == 3
    assert refresh.refresh_prepared_store(spark, scratch, scratch).count() == 4
    assert prepare.prepared_rows(spark, scratch).count() == 4


def test_reports_on_a_store_without_optional_columns(spark, scratch):
    rows = [[i, 1] + [None] * 48 for i in range(4)]
    spark.createDataFrame(rows, S.ENCOUNTER_SCHEMA).drop("a1c_result", "insulin").write.parquet(f"{scratch}/encounters.parquet")
    for _ in range(2):  # prepared on the fly, then stored
        assert reports.a1c_by_readmission(spark, scratch) is None
        assert exports.export_medication_impact(spark, scratch).count() == 0
        assert reports.readmission_rate_by_diagnosis(spark, scratch).first()["total_cases"] == 4
        stored = prepare.prepare_encounters(spark, scratch, out_dir=scratch)
        assert stored.count() == 4 and "insulin" not in stored.columns
    _land(spark, scratch, 9)
    assert refresh.refresh_prepared_store(spark, scratch, scratch).count() == 5
    assert reports.a1c_by_readmission(spark, scratch) is None


@pytest.mark.parametrize("read", [files.read_encounters, files.read_encounters_inferred])
def test_line_breaks_inside_csv_fields(spark, scratch, read):
    fields = ["7", "8"] + [""] * 48
    fields[11] = '"Cardiology\nand ""chest"""'
    with open(f"{scratch}/e.csv", "w", encoding="utf-8") as fh:
        fh.write(f"{S.CSV_HEADER}\n{','.join(fields)}\n")
    rows = read(spark, f"{scratch}/e.csv", line_breaks=True).collect()
    assert [(r["encounter_id"], r["medical_specialty"]) for r in rows] == [(7, 'Cardiology\nand "chest"')]


def test_an_index_is_planned_without_running_a_job(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    prepare.prepared_rows(spark, small_dir)
    spark.sparkContext.setJobGroup("plan-index", "planning")
    rows = features.index_category(prepare.prepared_rows(spark, small_dir), "insulin")
    planned = tracker.getJobIdsForGroup("plan-index")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    reads = rows._jdf.queryExecution().optimizedPlan().toString().count("Relation [")
    assert reads <= 2 and len(planned) <= 1  # reading the folder's schema may take one
    assert steps.insulin_index(spark, small_dir).count() == statistics.prepared_rows(spark, small_dir).count()
