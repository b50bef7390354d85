"""Readers and writers: codecs, partition folders, single CSV reports and round trips."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import types as T

from carepath import schema as S
from carepath.plans import prepare
from carepath.sources import files


def test_prepared_store_layout(spark, small_dir, scratch):
    prepare.prepare_encounters(spark, small_dir, out_dir=scratch)
    assert glob.glob(f"{scratch}/prepared/*.snappy.parquet")
    flags = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/prepared_by_readmission/readmission_flag=*"))
    assert flags == ["readmission_flag=0", "readmission_flag=1"]
    ages = {os.path.basename(p) for p in glob.glob(f"{scratch}/prepared_by_age/age_group=*")}
    assert {"age_group=Senior", "age_group=Adult", "age_group=Young"} <= ages


def test_overwrite_replaces(spark, scratch):
    path = f"{scratch}/t"
    files.write_parquet(spark.range(5), path)
    files.write_parquet(spark.range(2), path)
    assert spark.read.parquet(path).count() == 2


def test_report_csv_round_trip(spark, scratch):
    schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("n", T.LongType())])
    rows = [("NULL", 1), (None, 2), ("Surgery, General", 3), ('say "hi"', 4), (" padded ", 5)]
    df = spark.createDataFrame(rows, schema)
    path = files.write_report_csv(df, f"{scratch}/report")
    parts = glob.glob(f"{path}/part-*.csv")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "label,n"
    back = files.read_csv(spark, path, schema=schema)
    assert sorted(back.collect(), key=lambda r: r["n"]) == sorted(df.collect(), key=lambda r: r["n"])


def _write_csv(path, header, rows):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        for r in rows:
            fh.write(r + "\n")


def _record(diag_1):
    values = ["1", "2"] + ["x"] * 48
    values[S.ENCOUNTER_COLUMNS.index("diag_1")] = diag_1
    for c in S.INTEGER_COLUMNS:
        values[S.ENCOUNTER_COLUMNS.index(c)] = "1"
    return ",".join(values)


def test_inferred_and_declared_types(spark, scratch):
    path = f"{scratch}/enc.csv"
    _write_csv(path, S.CSV_HEADER, [_record("038"), _record("250.10")])
    inferred = files.read_encounters_inferred(spark, path)
    assert dict(inferred.dtypes)["diag_1"] == "double"
    assert sorted(r["diag_1"] for r in inferred.collect()) == [38.0, 250.1]
    typed = files.read_encounters(spark, path)
    assert sorted(r["diag_1"] for r in typed.collect()) == ["038", "250.10"]
    assert typed.schema == S.ENCOUNTER_SCHEMA


def test_declared_schema_rejects_swapped_header(spark, scratch):
    names = list(S.ENCOUNTER_COLUMNS)
    names[2], names[3] = names[3], names[2]
    path = f"{scratch}/swapped.csv"
    _write_csv(path, ",".join(names), [_record("428")])
    with pytest.raises(Exception):
        files.read_encounters(spark, path).collect()


def test_partitioned_null_reads_back_as_null(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, "Senior")], "id int, age_group string")
    files.write_parquet(df, f"{scratch}/p", partition_by=["age_group"])
    back = {r["id"]: r["age_group"] for r in spark.read.parquet(f"{scratch}/p").collect()}
    assert back == {1: None, 2: "Senior"}


def test_partitioned_write_leaves_rows_unsorted(spark, scratch):
    spark.sql(f"CREATE TABLE kept_in_folders (id BIGINT, part INT) USING parquet PARTITIONED BY (part) LOCATION '{scratch}/t'")
    insert = "EXPLAIN INSERT INTO kept_in_folders SELECT id, CAST(id % 3 AS INT) FROM range(9)"
    try:
        with files.open_folders(spark):
            assert "Sort" not in spark.sql(insert).first()[0]
        assert "Sort" in spark.sql(insert).first()[0]  # other writes of the session stay as they were
    finally:
        spark.sql("DROP TABLE kept_in_folders")


def test_more_folders_than_are_kept_open(spark, scratch):
    parts = 3 * files.OPEN_FOLDERS
    rows = spark.range(0, 1000, 1, 2).selectExpr("id", f"nullif(id % {parts}, 0) AS part")
    path = files.write_parquet(rows, f"{scratch}/t", partition_by=["part"])
    back = {(r["id"], r["part"]) for r in spark.read.parquet(path).collect()}
    assert back == {(i, i % parts or None) for i in range(1000)}
