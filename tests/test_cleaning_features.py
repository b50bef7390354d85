"""Edge cases of the cleaning and derivation operators on small hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepath.functions import columns as C
from carepath.operators import cleaning, features


def _col(spark, values, typ="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id int, v {typ}")


def _values(df, c="v"):
    return [r[c] for r in df.orderBy("id").collect()]


def test_unknown_marker_only_exact(spark):
    df = _col(spark, ["?", "??", "? ", "", None])
    assert _values(cleaning.nullify(df, ["v"])) == [None, "??", "? ", "", None]


def test_fill_constant_ignores_mode(spark):
    df = _col(spark, ["Asian", "Asian", None])
    assert _values(cleaning.fill_missing(df, {"v": "Caucasian"})) == ["Asian", "Asian", "Caucasian"]


def test_mode_ties_go_to_smallest_and_all_null_stays(spark):
    df = _col(spark, ["b", "b", "a", "a", None, None, None])
    assert _values(cleaning.impute_mode(df, ["v"])) == ["b", "b", "a", "a", "a", "a", "a"]
    empty = _col(spark, [None, None])
    assert _values(cleaning.impute_mode(empty, ["v"])) == [None, None]


def test_mode_respects_case_and_space(spark):
    df = _col(spark, ["x", "X", "X ", "X ", None])
    assert _values(cleaning.impute_mode(df, ["v"]))[-1] == "X "


def test_drop_invalid_drops_null_too(spark):
    df = _col(spark, ["Male", "Unknown/Invalid", None, "Male "])
    assert _values(cleaning.drop_invalid(df, "v", "Unknown/Invalid")) == ["Male", "Male "]


def test_recode_keeps_null(spark):
    df = _col(spark, ["Male", "Unknown/Invalid", None])
    assert _values(cleaning.recode(df, "v", {"Unknown/Invalid": "Other"})) == ["Male", "Other", None]


def test_admission_labels(spark):
    df = _col(spark, [1, 6, 8, 9, None], "int")
    out = features.decode_admission_type(df, "v", "d")
    assert _values(out, "d") == ["Emergency", "NULL", "Unknown", None, None]


def test_total_visits_reads_null_as_zero(spark):
    df = spark.createDataFrame(
        [(0, 1, 2, 3), (1, 1, None, 3), (2, None, None, None)], "id int, a int, b int, c int"
    )
    out = df.withColumn("t", C.row_total(["a", "b", "c"]))
    assert _values(out, "t") == [6, 4, 0]


def test_readmission_flag(spark):
    df = _col(spark, ["<30", ">30", "NO", "Yes", None, " <30"])
    assert _values(df.withColumn("f", C.flag("v", ["<30", ">30"])), "f") == [1, 1, 0, 0, 0, 0]


def test_age_group(spark):
    df = _col(spark, ["[20-30)", "[30-40)", "[50-60)", "[60-70)", "?", None, " [60-70)", "[0-10)"])
    out = df.withColumn("g", C.age_group("v"))
    assert _values(out, "g") == ["Young", "Adult", "Adult", "Senior", None, None, None, "Young"]


def test_diagnosis_category(spark):
    codes = ["250.83", "459.9", "460", "785", "38", "V57", "E888", None, " 428", "428.0", "0250",
             "174", "800", "999", "1000", "", ".5"]
    out = _col(spark, codes).withColumn("c", C.diagnosis_category("v"))
    assert _values(out, "c") == [
        "Diabetes", "Circulatory", "Respiratory", "Circulatory", "Other", "Other", "Other", None,
        "Other", "Circulatory", "Diabetes", "Neoplasms", "Injury", "Injury", "Other", "Other", "Other",
    ]


def test_half_up_mean_is_exact(spark):
    # 199 stays of 1 day and one of 2: mean 1.005 rounds up to 1.01.
    df = spark.createDataFrame([(1,)] * 199 + [(2,)], "x int")
    out = df.agg(C.round_half_up_mean(F.sum("x"), F.count("x")).alias("m")).first()["m"]
    assert out == 1.01


def test_index_category_order(spark):
    df = _col(spark, ["Up", "Down", "No", "No", None])
    out = features.index_category(df, "v", "i")
    assert _values(out, "i") == [2.0, 1.0, 0.0, 0.0, None]


def test_prepare_is_idempotent_on_cleaned_columns(spark, small_dir):
    from carepath.schema import ENCOUNTER_COLUMNS
    from carepath.sources.tables import load_encounters

    once = features.prepare(load_encounters(spark, small_dir))
    twice = features.prepare(once.select(*ENCOUNTER_COLUMNS))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_group_counts_add_up(spark, small_dir):
    from carepath.plans import reports

    rates = reports.readmission_rate_by_diagnosis(spark, small_dir)
    total = rates.agg(F.sum("total_cases")).first()[0]
    from carepath.plans.prepare import prepared_rows

    assert total == prepared_rows(spark, small_dir).count()


def test_whole_row_repeats_match_key_dedupe(spark):
    rows = [(1, "a", None), (1, "a", None), (2, None, 5), (2, None, 5), (2, None, 5), (3, "", 0)]
    df = spark.createDataFrame(rows, "id bigint, s string, n int")
    by_key = sorted(map(tuple, cleaning.dedupe(df, "id").collect()))
    whole = sorted(map(tuple, cleaning.drop_repeats(df).collect()))
    assert by_key == whole == [(1, "a", None), (2, None, 5), (3, "", 0)]


def test_only_rows_with_repeated_keys_are_compared_whole(spark, scratch):
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c"), (3, None)]
    spark.createDataFrame(rows, "id bigint, s string").write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t")
    once, others = cleaning.split_repeats(df, "id")
    assert sorted(map(tuple, once.collect())) == [(2, "b"), (3, None)]
    assert others.count() == 4
    once, others = cleaning.split_repeats(df, "id", most=1)
    assert once.count() == 0 and others.count() == 6
    assert sorted(map(tuple, cleaning.drop_repeats(df, "id").collect()), key=str) == sorted(set(rows), key=str)


def test_whole_row_prepare_hash_aggregates(spark, small_dir):
    from carepath.sources.tables import load_encounters

    enc = load_encounters(spark, small_dir)
    whole = features.prepare(enc, whole_rows=True)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    by_key = features.prepare(enc)
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, by_key.collect()), key=str)
