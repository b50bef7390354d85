"""Edge cases of joins and grouped reports on small hand-made tables."""

from __future__ import annotations

from carepath.operators import joins, reports
from carepath.plans.prepare import null_counts_of


def test_lookup_join_keeps_unmatched_and_repeats_matches(spark):
    rows = spark.createDataFrame([(1, None), (2, "999"), (3, "428")], "id int, diag_1 string")
    lookup = spark.createDataFrame(
        [("428", "heart failure"), ("428", "heart failure, unspecified"), ("428 ", "padded")],
        "code string, description string",
    )
    out = joins.enrich(rows, lookup, "diag_1", "code").orderBy("id", "description").collect()
    assert [(r["id"], r["code"]) for r in out] == [(1, None), (2, None), (3, "428"), (3, "428")]


def _cases(spark, sizes):
    rows = []
    eid = 0
    for cat, n, null_ids in sizes:
        for i in range(n):
            eid += 1
            rows.append((None if i < null_ids else eid, cat, i % 2, 3))
    return spark.createDataFrame(
        rows, "encounter_id long, diag_1_category string, readmission_flag int, time_in_hospital int"
    )


def test_thresholds_are_strict_and_count_differently(spark):
    df = _cases(spark, [("A", 100, 0), ("B", 101, 0), ("C", 101, 1)])
    pct = reports.readmission_rates(df, "diag_1_category", percent=True, more_than=100)
    assert sorted(r["diag_1_category"] for r in pct.collect()) == ["B", "C"]
    bi = reports.readmission_summary(df, "diag_1_category", more_than=100)
    assert [r["diag_1_category"] for r in bi.collect()] == ["B"]


def test_optional_columns_skip_without_error(spark):
    df = spark.createDataFrame([(1, 0)], "encounter_id long, readmission_flag int")
    assert reports.contingency(df, "a1c_result") is None
    assert reports.medication_impact(df, "insulin") is None


def test_null_counts_of_empty_table_is_one_row_of_zeros(spark):
    empty = spark.createDataFrame([], "a string, b int")
    row = null_counts_of(empty).collect()
    assert len(row) == 1 and tuple(row[0]) == (0, 0)


def test_average_stay_nulls_and_ties(spark):
    df = spark.createDataFrame(
        [("x", 2), ("x", None), ("y", 2), (None, 5), ("z", None)], "g string, time_in_hospital int"
    )
    out = [(r["g"], r["avg_hospital_days"]) for r in reports.average_stay(df, "g").collect()]
    assert out == [(None, 5.0), ("x", 2.0), ("y", 2.0), ("z", None)]


def test_contingency_order_puts_null_first(spark):
    df = spark.createDataFrame(
        [("Up", 1), (None, 0), ("Down", 1), ("Down", 0), (None, 0)], "insulin string, readmission_flag int"
    )
    out = [tuple(r) for r in reports.contingency(df, "insulin").collect()]
    assert out == [(None, 0, 2), ("Down", 0, 1), ("Down", 1, 1), ("Up", 1, 1)]


def test_early_readmission_by_discharge_leaves_out_no_return_groups(spark, scratch):
    from carepath import schema as S
    from carepath.plans.reports import readmission_within_30_days_by_discharge

    # Made-up encounters: codes 1 and 2 are listed, 3 expired, 4 hospice, 5 unlisted, NULL missing;
    # encounter 2 is stored twice and counts once.
    spec = [(1, 1, "<30"), (2, 1, ">30"), (2, 1, ">30"), (3, 2, "NO"), (4, 3, "<30"),
            (5, 4, "<30"), (6, 5, "<30"), (7, None, "NO"), (8, None, "<30"), (9, 2, "<30")]
    columns = {c: None for c in S.ENCOUNTER_COLUMNS}
    rows = []
    for eid, code, readmitted in spec:
        row = dict(columns, encounter_id=eid, patient_nbr=eid, discharge_disposition_id=code,
                   readmitted=readmitted)
        rows.append(tuple(row[c] for c in S.ENCOUNTER_COLUMNS))
    spark.createDataFrame(rows, S.ENCOUNTER_SCHEMA).write.parquet(f"{scratch}/encounters.parquet")
    lookup = [(1, "Sent home", "home"), (2, "Moved", "transfer"), (3, "Died", "expired"),
              (4, "Hospice at home", "hospice")]
    spark.createDataFrame(
        lookup, "discharge_disposition_id int, description string, category string"
    ).write.parquet(f"{scratch}/discharge_dispositions.parquet")
    out = {
        r["category"]: (r["total_cases"], r["early_readmitted_cases"], r["early_readmission_rate"])
        for r in readmission_within_30_days_by_discharge(spark, scratch).collect()
    }
    assert out == {"home": (2, 1, 0.5), "transfer": (2, 1, 0.5), None: (3, 2, 2 / 3)}
