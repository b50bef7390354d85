"""The end-to-end run: every side output equals the matching query over the same rows."""

from __future__ import annotations

import glob

from carepath.plans import prepare, reports, statistics
from carepath.plans.etl import run_etl
from carepath.sources import files
from carepath.sources.tables import load_encounters
from tests.sqlcheck import assert_same


def test_side_outputs_match_their_queries(spark, small_dir, scratch):
    csv_path = f"{scratch}/encounters_csv"
    load_encounters(spark, small_dir).coalesce(1).write.options(**files.CSV_OPTIONS).csv(csv_path)
    out = f"{scratch}/run"
    prepared = run_etl(spark, csv_path, out_dir=out)
    assert_same(prepared, prepare.PREPARED_SQL, small_dir)
    assert_same(spark.read.parquet(f"{out}/null_counts"), prepare.NULL_COUNTS_SQL, small_dir)
    assert glob.glob(f"{out}/prepared/*.snappy.parquet")
    assert glob.glob(f"{out}/prepared_by_readmission/readmission_flag=1")
    assert glob.glob(f"{out}/prepared_by_age/age_group=Senior")
    exports = (
        ("readmission_by_diagnosis", reports.export_readmission_by_diagnosis_table,
         reports.EXPORT_READMISSION_BY_DIAGNOSIS_SQL, True),
        ("stay_by_age", reports.export_stay_by_age_table, reports.EXPORT_STAY_BY_AGE_SQL, False),
        ("medication_impact", reports.export_medication_impact_table,
         reports.EXPORT_MEDICATION_IMPACT_SQL, False),
    )
    for name, table_of, sql, ordered in exports:
        path = f"{out}/exports/{name}"
        assert len(glob.glob(f"{path}/part-*.csv")) == 1
        back = files.read_csv(spark, path, schema=table_of(prepared).schema)
        assert_same(back, sql, small_dir, ordered=ordered)
    chi = spark.read.parquet(f"{out}/insulin_chi_square")
    assert_same(chi, statistics.INSULIN_READMISSION_CHI_SQUARE_SQL, small_dir)
