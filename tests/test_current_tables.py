"""Stored tables kept current, put back, and used to score and explain readmissions."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.operators import patterns
from carepath.plans import extracts, lookups, models, prepare, refresh
from tests.test_extracts import T0, T1, _line, _lines, _row


def _bulk(spark, folder, rows):
    """Store made-up encounters, given as rows of texts."""
    table = spark.createDataFrame([tuple(r) for r in rows], ",".join(f"{c} string" for c in S.ENCOUNTER_COLUMNS))
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in S.ENCOUNTER_SCHEMA]
    table.select(*typed).write.mode("overwrite").parquet(f"{folder}/encounters.parquet")


@pytest.fixture()
def deliveries(spark, scratch):
    """Made-up deliveries: the first corrects encounter 1 and brings 3; the second, landed later,
    moves 2 to another age group, corrects 3, brings 4 and has a line without a key."""
    bulk = [_row(eid="1"), _row(eid="2"), _row(eid="5", diag_1="?")]
    first = _lines(spark, [_line(_row(eid="1", readmitted="<30")), _line(_row(eid="3"))])
    second = _lines(
        spark,
        [_line(_row(eid="2", age="[0-10)")), _line(_row(eid="3", readmitted=">30")), _line(_row(eid="4", age=None)),
         _line(_row(eid=None))],
        name="feed/b.csv", extracted=T0 + timedelta(hours=1), received=T1 + timedelta(hours=1),
    )
    folders = {}
    for name, lines in {"first": first, "second": second, "both": first.union(second)}.items():
        folders[name] = f"{scratch}/{name}"
        _bulk(spark, folders[name], bulk)
        lines.write.parquet(f"{folders[name]}/extract_lines.parquet")
    return folders


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("order", [["both", "both"], ["first", "second"], ["second", "first"]])
def test_refreshed_store_holds_the_latest_versions(spark, scratch, deliveries, order):
    store = f"{scratch}/store"
    prepare.store_by_age(prepare.prepared_rows(spark, deliveries["both"]), store)
    for name in order:
        found = refresh.refresh_prepared_store(spark, deliveries[name], store)
    assert {(r["encounter_id"], r["age_group"], r["readmitted"], r["diag_1"]) for r in found.collect()} == {
        (1, "Senior", "<30", "428"), (2, "Young", "NO", "428"), (3, "Senior", ">30", "428"),
        (4, None, "NO", "428"), (5, "Senior", "NO", None),
    }
    assert found.columns == list(S.PREPARED_COLUMNS) and found.count() == 5
    assert _rows(prepare.prepared_rows(spark, store)) == _rows(found)  # reports read the refreshed rows


def test_rollback_undoes_later_deliveries(spark, scratch, deliveries):
    merged = _rows(extracts.upsert_encounter_extracts(spark, deliveries["both"], f"{scratch}/t"))
    early = _rows(extracts.upsert_encounter_extracts(spark, deliveries["first"], f"{scratch}/early"))

    def back(*delivery):
        return _rows(extracts.roll_back_merged_table(spark, deliveries["both"], f"{scratch}/t", *delivery))

    assert back("feed/b.csv", T1 + timedelta(hours=1)) == merged
    assert back("feed/a.csv", T1) == early != merged
    assert _rows(extracts.upsert_encounter_extracts(spark, deliveries["second"], f"{scratch}/t")) == merged


def test_causes_come_from_the_tables_as_they_stand(spark, scratch):
    _bulk(spark, scratch, [
        _row(eid="1", readmitted="<30"), _row(eid="2"), _row(eid="3", diag_1="38", readmitted=">30"),
        _row(eid="4", diag_1="?"), _row(eid="5", age="?"),
    ])
    prepare.store_by_age(prepare.prepared_rows(spark, scratch), scratch)
    codes = [("428", "Heart failure"), ("428", "Congestive"), ("038", "Septicaemia")]
    spark.createDataFrame(codes, "code string, description string").createOrReplaceTempView("known_codes")
    assert {tuple(r) for r in lookups.top_readmission_causes(spark, scratch, "known_codes").collect()} == {
        ("Senior", "428", "Congestive", 2, 1, 0.5, 0.5, 1), ("Senior", "38", None, 1, 1, 1.0, 0.5, 1),
        ("Senior", None, None, 1, 0, 0.0, 0.0, 3), (None, "428", "Congestive", 1, 0, 0.0, None, 1),
    }


def test_landed_encounters_get_a_score_each(spark, scratch, deliveries):
    _bulk(spark, deliveries["both"], [_row(eid=str(i), readmitted=("NO", "<30")[i % 2]) for i in (1, 2, 5, 6)])
    first = models.score_landed_encounters(spark, deliveries["both"], f"{scratch}/scores").collect()
    assert sorted(r["encounter_id"] for r in first) == [3, 4] and all(0 <= r["score"] <= 1 for r in first)
    # The stored model scores, so the labels of the extract no longer matter.
    _bulk(spark, deliveries["both"], [_row(eid=str(i), readmitted="NO") for i in (1, 2, 5, 6)])
    assert _rows(models.score_landed_encounters(spark, deliveries["both"], f"{scratch}/scores")) == sorted(map(tuple, first), key=str)


def test_patterns_equal_a_count_of_all_subsets(spark, small_dir):
    rows = prepare.prepared_rows(spark, small_dir).select(patterns.treatment_items().alias("items"), "readmission_flag")
    local = [tuple(r) for r in rows.collect()]
    single = Counter(i for items, _ in local for i in items)
    cases, readmitted = Counter(), Counter()
    for items, flag in local:
        items = [i for i in items if 100 * single[i] >= len(local)]
        for size in range(1, len(items) + 1):
            for p in combinations(items, size):
                cases[p] += 1
                readmitted[p] += flag
    expected = {(p, n, readmitted[p]) for p, n in cases.items() if 100 * n >= len(local)}
    found = models.readmission_risk_patterns(spark, small_dir).collect()
    assert {(tuple(r["items"]), r["total_cases"], r["readmitted_cases"]) for r in found} == expected
    assert len(found) == len(expected) > 100
    overall = sum(flag for _, flag in local) / len(local)
    assert all(abs(r["lift"] - r["readmitted_cases"] / r["total_cases"] / overall) < 1e-9 for r in found)


def test_patterns_of_no_rows(spark):
    empty = spark.createDataFrame([], "items array<string>, flag int")
    assert patterns.frequent_patterns(empty).count() == 0
    bare = spark.createDataFrame([([], 1)], "items array<string>, flag int")
    assert patterns.frequent_patterns(bare).count() == 0


def test_merge_of_stored_versions_equals_one_merge_of_all(spark, small_dir, scratch):
    """Most encounters have one version; those with several keep the latest."""
    from carepath.operators import merge
    from carepath.sources.tables import load_encounters

    bulk = merge.bulk_versions(load_encounters(spark, small_dir).limit(60))
    bulk.write.parquet(f"{scratch}/versions")
    later = F.struct(
        F.lit(1).alias("source"), F.timestamp_seconds(F.lit(5)).alias("extracted_at"),
        F.timestamp_seconds(F.lit(6)).alias("received_at"), F.lit("a.csv").alias("file_name"), F.lit(2).alias("line_number"),
    )
    stored = spark.read.parquet(f"{scratch}/versions")
    stored.where("encounter_id % 3 = 0").withColumn("_version", later).write.mode("append").parquet(f"{scratch}/versions")
    stored = spark.read.parquet(f"{scratch}/versions")
    got = merge.latest_of_stored(stored)
    assert sorted(map(str, got.collect())) == sorted(map(str, merge.latest(stored).collect()))
    assert got.where("_version.source = 1").count() == stored.where("_version.source = 1").count()


def test_patterns_are_found_in_one_pass_over_the_rows(spark):
    rng = random.Random(5)
    rows = [(sorted(rng.sample("abcdefgh", rng.randrange(6))), rng.randrange(2)) for _ in range(400)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    table = spark.createDataFrame(rows, "items array<string>, flag int").mapInPandas(counted, "items array<string>, flag int")
    found = {tuple(r["items"]): (r["total_cases"], r["readmitted_cases"]) for r in patterns.frequent_patterns(table, 5).collect()}
    want = {}
    for size in range(1, 6):
        for items in combinations("abcdefgh", size):
            flags = [flag for has, flag in rows if set(items) <= set(has)]
            if len(flags) >= 20:
                want[items] = (len(flags), sum(flags))
    assert found == want and max(map(len, want)) > 2
    assert read.value == len(rows)
