"""Physical plans: pushdown, pruning, broadcast joins and no Python in report plans."""

from __future__ import annotations

from carepath.plans import lookups, reports
from carepath.plans.prepare import prepared_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_needed_columns_and_stay_in_the_jvm(spark, small_dir):
    plan = _plan(reports.readmission_rate_by_diagnosis(spark, small_dir))
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(schema.split(",")) == ["diag_1:string", "encounter_id:bigint", "readmitted:string"]
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_senior_scan_prunes_partitions(spark, small_dir, scratch):
    df = lookups.senior_partition_scan(spark, small_dir, out_dir=scratch)
    filters = _plan(df).split("PartitionFilters: [")[1].split("]")[0]
    assert "isnotnull(age_group" in filters and "= Senior)" in filters
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1


def test_lookup_joins_are_broadcast(spark, small_dir):
    plan = _plan(lookups.enrich_all_diagnoses(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_filter_reaches_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    # A filter on the de-duplication key passes the aggregate and reaches the Parquet scan.
    df = prepared_rows(spark, small_dir).where(F.col("encounter_id") == 1)
    assert "PushedFilters: [IsNotNull(encounter_id), EqualTo(encounter_id,1)]" in _plan(df)


def test_broadcast_only_within_bounds(spark):
    from carepath.operators import joins

    small = spark.createDataFrame([("a", "x" * 10)] * 5, "code string, description string")
    assert joins.within_size(small, rows=5, size_bytes=100)
    assert not joins.within_size(small, rows=4, size_bytes=10_000)
    assert not joins.within_size(small, rows=5, size_bytes=50)
    big = joins.sized_broadcast(small, rows=5, size_bytes=50)
    plan = big.join(small.select("code"), "code")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in plan.lower()
