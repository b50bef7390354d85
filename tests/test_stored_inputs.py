"""Jobs over stored inputs: a prepared store, an empty extract, CSV headers, patient histories."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.plans import extracts, lookups, patients, prepare, quality, reports
from carepath.sources import files
from tests.test_extracts import _line, _lines, _row


def _extract(spark, rows, folder):
    """Store made-up encounters given as dicts; columns not named are NULL."""
    typed = [[r.get(f.name) for f in S.ENCOUNTER_SCHEMA] for r in rows]
    spark.createDataFrame(typed, S.ENCOUNTER_SCHEMA).write.parquet(f"{folder}/encounters.parquet")


def test_reports_read_the_prepared_store(spark, scratch):
    _extract(spark, [{"encounter_id": i, "patient_nbr": 1, "age": "[70-80)"} for i in range(4)], scratch)
    prepare.prepare_encounters(spark, scratch, out_dir=scratch)
    rates = reports.readmission_rate_by_diagnosis(spark, scratch)
    assert all("/prepared/" in f for f in rates.inputFiles()) and rates.first()["total_cases"] == 4
    seniors = lookups.senior_partition_scan(spark, scratch)
    assert all("/prepared_by_age/" in f for f in seniors.inputFiles()) and seniors.count() == 4


def test_profiles_of_an_empty_extract(spark, scratch):
    _extract(spark, [], scratch)
    spark.createDataFrame([], "code string, description string").write.parquet(f"{scratch}/diagnosis_codes.parquet")
    profile = quality.column_profile(spark, scratch).collect()
    assert len(profile) == 50 and {(r["rows"], r["max_length"]) for r in profile} == {(0, None)}
    coverage = {tuple(r) for r in lookups.diagnosis_lookup_coverage(spark, scratch).collect()}
    assert coverage == {(p, 0, 0, None) for p in (1, 2, 3)}
    assert reports.adjusted_drug_effect(spark, scratch).count() == len(S.DRUG_COLUMNS)


@pytest.mark.parametrize("spelling", ["GENDER", "sex", " gender"])
def test_any_difference_in_a_csv_header_fails(spark, scratch, spelling):
    names = [spelling if c == "gender" else c for c in S.ENCOUNTER_COLUMNS]
    with open(f"{scratch}/e.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(names) + "\n")
    with pytest.raises(ValueError):
        files.read_encounters(spark, f"{scratch}/e.csv").select("encounter_id")


def test_csv_types_are_numbers_or_text(spark, scratch):
    with open(f"{scratch}/t.csv", "w", encoding="utf-8") as fh:
        fh.write("a,b,c,d,e\n1,true,2026-01-02,123456789012345678901,3000000000\n")
    types = [t for _, t in files.read_csv(spark, f"{scratch}/t.csv").dtypes]
    assert types == ["int", "string", "string", "double", "bigint"]


def test_episodes_equal_a_walk_through_each_history(spark, scratch):
    rng = random.Random(5)
    rows = [
        {"encounter_id": i, "patient_nbr": rng.choice([1, 1, 1, 2, 3]), "time_in_hospital": rng.choice([2, None]),
         "readmitted": rng.choice(["<30", "<30", ">30", "NO", None])}
        for i in range(400)
    ]
    _extract(spark, rows, scratch)
    chains, last = [], {}
    for r in rows:
        before = last.get(r["patient_nbr"])
        if before and before[-1]["readmitted"] == "<30":
            before.append(r)
        else:
            last[r["patient_nbr"]] = [r]
            chains.append(last[r["patient_nbr"]])
    expected = {
        (c[0]["patient_nbr"], c[0]["encounter_id"], c[-1]["encounter_id"], len(c),
         sum(r["time_in_hospital"] or 0 for r in c))
        for c in chains if len(c) > 1
    }
    assert {tuple(r) for r in patients.readmission_episodes(spark, scratch).collect()} == expected


def test_history_leaves_out_versions_that_change_nothing(spark, scratch):
    # A made-up delivery that repeats the bulk row of encounter 1 and corrects encounter 2.
    bulk = spark.createDataFrame([tuple(_row(eid=str(i), readmitted="NO")) for i in (1, 2)],
                                 ",".join(f"{c} string" for c in S.ENCOUNTER_COLUMNS))
    bulk.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in S.ENCOUNTER_SCHEMA]).write.parquet(
        f"{scratch}/encounters.parquet")
    lines = [_line(_row(eid="1", readmitted="NO")), _line(_row(eid="2", readmitted="<30"))]
    _lines(spark, lines).write.parquet(f"{scratch}/extract_lines.parquet")
    found = extracts.encounter_version_history(spark, scratch, out_dir=f"{scratch}/out").collect()
    states = {(r["encounter_id"], r["readmitted"], r["valid_from"] is None, r["is_current"]) for r in found}
    assert states == {(1, "NO", True, True), (2, "NO", True, False), (2, "<30", False, True)}
