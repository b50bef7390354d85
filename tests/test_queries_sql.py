"""Every job with a SQL statement of its result agrees with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from carepath.plans import extracts, lookups, patients, prepare, quality, reports, statistics, steps
from tests.sqlcheck import assert_same

ORDERED = {
    "race_frequency", "avg_stay_by_age", "avg_stay_by_diagnosis", "readmission_rate_by_diagnosis",
    "significant_diagnoses", "insulin_by_readmission", "a1c_by_readmission",
    "preview_prepared_rows", "top_k_by_measure", "cached_reports",
}

JOBS = [
    (prepare, n) for n in (
        "prepare_encounters", "null_counts", "race_frequency", "gender_distribution",
        "readmission_distribution", "impute_race_mode", "drop_invalid_gender",
        "derived_columns_audit", "preview_prepared_rows", "dedupe_encounters",
    )
] + [
    (reports, n) for n in (
        "avg_stay_by_age", "avg_stay_by_diagnosis", "readmission_rate_by_diagnosis",
        "significant_diagnoses", "insulin_by_readmission", "a1c_by_readmission",
        "readmission_by_age_and_diagnosis", "readmission_by_admission_type",
        "readmission_by_specialty", "readmission_by_payer", "readmission_by_stay_length",
        "medication_change_effect", "readmission_by_discharge_category",
        "readmission_within_30_days_by_discharge",
        "readmission_by_admission_source", "readmitted_pivot_by_age",
        "readmission_cube_demographics", "medication_impact_all_drugs",
        "a1c_testing_by_diagnosis", "visit_history_readmission", "comorbidity_pairs",
        "readmission_rate_wilson_interval", "lab_and_medication_stats",
        "drug_regimen_patterns", "top_diagnoses_per_specialty", "adjusted_drug_effect",
        "excess_readmission_by_specialty",
    )
] + [
    (extracts, n) for n in (
        "ingest_extract_lines", "quarantine_extract_lines", "upsert_encounter_extracts",
        "encounters_as_of", "readmission_label_corrections", "extract_delivery_report",
        "duplicate_extract_lines", "encounter_version_history",
    )
] + [
    (patients, n) for n in (
        "patient_summary", "first_encounter_per_patient", "frequent_patients_top_k",
        "patient_attribute_conflicts", "readmission_episodes",
    )
] + [(quality, n) for n in ("column_profile", "value_domain_violations")] + [
    (lookups, n) for n in (
        "decode_code_columns", "secondary_diagnosis_frequency", "diagnosis_lookup_coverage",
        "enrich_all_diagnoses", "catalog_table_scan", "senior_partition_scan",
        "senior_cohort_enriched",
    )
] + [
    (statistics, n) for n in (
        "insulin_readmission_chi_square", "chi_square_a1c", "chi_square_all_categoricals",
    )
] + [
    (steps, n) for n in (
        "sentinel_to_null", "fill_constant", "recode_invalid", "decode_admission_type",
        "total_visits", "readmission_flag", "age_group", "diagnosis_category", "cohort_filter",
        "insulin_index", "assemble_features", "broadcast_lookup_join", "parquet_sink_overwrite",
        "parquet_sink_snappy", "parquet_sink_by_readmission", "parquet_sink_by_age",
        "top_k_by_measure", "cached_reports",
    )
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql(spark, small_dir, module, name):
    df = getattr(module, name)(spark, small_dir)
    assert_same(df, getattr(module, f"{name.upper()}_SQL"), small_dir, ordered=name in ORDERED)


@pytest.mark.parametrize(
    "name", ["export_readmission_by_diagnosis", "export_stay_by_age", "export_medication_impact"]
)
def test_exports_match_sql(spark, small_dir, name):
    from carepath.plans import exports

    df = getattr(exports, name)(spark, small_dir)
    assert_same(df, getattr(reports, f"{name.upper()}_SQL"), small_dir,
                ordered=name == "export_readmission_by_diagnosis")
