"""Properties: results do not depend on partitioning; the two rate units agree."""

from __future__ import annotations

import pytest

from carepath.plans import extracts, patients, reports


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize(
    "job",
    [
        reports.readmission_rate_by_diagnosis,
        reports.readmission_cube_demographics,
        patients.readmission_episodes,
        extracts.readmission_label_corrections,
    ],
    ids=lambda f: f.__name__,
)
def test_independent_of_partitioning(spark, small_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(job(spark, small_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_percent_rate_is_hundred_times_fraction(spark, small_dir):
    pct = {r["diag_1_category"]: r["readmission_rate"] for r in
           reports.readmission_rate_by_diagnosis(spark, small_dir).collect()}
    frac = {r["diag_1_category"]: r["readmission_rate"] for r in
            reports.readmission_by_age_and_diagnosis(spark, small_dir)
            .groupBy("diag_1_category").sum("total_cases", "readmitted_cases")
            .selectExpr("diag_1_category", "`sum(readmitted_cases)` / `sum(total_cases)` AS readmission_rate")
            .collect()}
    assert pct.keys() == frac.keys()
    for k in pct:
        assert pct[k] == pytest.approx(100 * frac[k], rel=1e-12)
