"""Streaming upserts: resume after a stop, replayed batches, late versions."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.plans.extracts import merged_encounters
from carepath.sources import extracts as X
from carepath.streaming import extract_stream as XS
from carepath.streaming import overdue_repairs
from tests.test_extracts import _line, _lines, _row

BASE = datetime(2026, 5, 4, 6, 0, tzinfo=timezone.utc)


def _delivery(spark, name, rows, hours):
    t = BASE + timedelta(hours=hours)
    return _lines(spark, [_line(r) for r in rows], name=name, extracted=t, received=t + timedelta(minutes=5))


def _bulk(spark):
    rows = [_row(eid=str(i), readmitted="NO") for i in range(1, 6)]
    typed = spark.createDataFrame([tuple(r) for r in rows], ",".join(f"{c} string" for c in S.ENCOUNTER_COLUMNS))
    return typed.select(*[F.col(c).cast(S.ENCOUNTER_SCHEMA[c].dataType) for c in S.ENCOUNTER_COLUMNS])


def _rows(df):
    return sorted(map(tuple, df.select(*S.ENCOUNTER_COLUMNS).collect()), key=str)


def test_stream_resumes_and_matches_batch_merge(spark, scratch):
    # Made-up deliveries: corrections of bulk encounters, a new one, and a late older version.
    d1 = _delivery(spark, "feed/1.csv", [_row(eid="2", readmitted="<30"), _row(eid="9")], 1)
    d2 = _delivery(spark, "feed/2.csv", [_row(eid="2", readmitted=">30")], 3)
    late = _delivery(spark, "feed/0.csv", [_row(eid="2", readmitted="NO"), _row(eid="4", readmitted="<30")], 0)
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "state")
    bulk = _bulk(spark)
    for i, d in enumerate([d1, d2]):
        d.coalesce(1).write.parquet(f"{landing}/{i}")
    XS.stream_encounter_upserts(spark, f"{landing}/*", bulk, root, buckets=4, files_per_trigger=1)
    late.coalesce(1).write.parquet(f"{landing}/2")
    table = XS.stream_encounter_upserts(spark, f"{landing}/*", bulk, root, buckets=4, files_per_trigger=1)
    everything = d1.unionByName(d2).unionByName(late)
    expected = merged_encounters(bulk, X.valid_lines(X.parse(everything)))
    got = table.read(spark)
    assert _rows(got) == _rows(expected)
    states = {r["encounter_id"]: r["readmitted"] for r in got.collect()}
    assert states[2] == ">30" and states[4] == "<30" and states[9] == "NO"


def test_replayed_batch_changes_nothing(spark, scratch):
    d1 = _delivery(spark, "feed/1.csv", [_row(eid="3", readmitted="<30")], 1)
    table = XS.EncounterTable(os.path.join(scratch, "t"), buckets=4, diagnosis_rates=True)
    table.bootstrap(_bulk(spark))
    table.apply(d1, 0)
    once = _rows(table.read(spark))
    rates_once = sorted(map(tuple, table.readmission_rate_by_diagnosis(spark).collect()), key=str)
    table.apply(d1, 0)
    assert _rows(table.read(spark)) == once
    assert sorted(map(tuple, table.readmission_rate_by_diagnosis(spark).collect()), key=str) == rates_once


def test_a_batch_writes_only_what_it_brings(spark, scratch, monkeypatch):
    monkeypatch.setattr(XS, "WRITES_PER_BUCKET", 3)
    table = XS.EncounterTable(os.path.join(scratch, "t"), buckets=1, diagnosis_rates=True)
    table.bootstrap(_bulk(spark))
    written = []
    for i, readmitted in enumerate(["<30", ">30", "NO", "<30"]):
        table.apply(_delivery(spark, f"feed/{i}.csv", [_row(eid="3", readmitted=readmitted)], i), i)
        newest = table.rows_in[0].split(",")[-1]
        written.append(spark.read.parquet(f"{table.table}/write={newest}").count())
        found = {r["encounter_id"]: r["readmitted"] for r in table.read(spark).collect()}
        assert found == {1: "NO", 2: "NO", 3: readmitted, 4: "NO", 5: "NO"}
        rates = table.readmission_rate_by_diagnosis(spark).collect()
        assert [(r["total_cases"], r["readmitted_cases"]) for r in rates] == [(5, int(readmitted != "NO"))]
    assert written == [1, 1, 5, 1]  # the third batch finds three writes and merges them


def test_week_and_day_are_utc_in_any_session_time_zone(spark):
    ts = datetime(2026, 5, 10, 23, 30, tzinfo=timezone.utc)  # a Sunday, late evening UTC
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(
                F.unix_date(XS.extraction_day(F.col("t"))).alias("d"),
                F.unix_seconds(XS.extraction_week(F.col("t"))).alias("w"),
            ).first()
            assert r["d"] == (datetime(2026, 5, 10, tzinfo=timezone.utc).timestamp() // 86400)
            assert r["w"] == datetime(2026, 5, 4, tzinfo=timezone.utc).timestamp()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_header_and_lines_in_different_batches(spark, scratch):
    # Made-up deliveries: one header lands last, one never.
    whole = _delivery(spark, "feed/a/1.csv", [_row(eid="2", readmitted="<30"), _row(eid="x")], 1)
    headless = _delivery(spark, "feed/b/2.csv", [_row(eid="7")], 2).where("line_number > 1")
    table = XS.EncounterTable(os.path.join(scratch, "t"), buckets=4)
    ledger = XS.LineLedger(os.path.join(scratch, "l"))
    table.bootstrap(_bulk(spark))
    for i, batch in enumerate([whole.where("line_number > 1").unionByName(headless), whole.where("line_number = 1")]):
        table.apply(batch, i)
        ledger.apply(batch, i)
    states = {r["encounter_id"]: r["readmitted"] for r in table.read(spark).collect()}
    assert states[2] == "<30" and 7 not in states
    found = {(r["system"], r["reason"], r["lines"]) for r in table.log.quarantine_summary(spark).collect()}
    assert found == {("a", "bad_integer", 1), ("b", "bad_header", 1)}
    day = ledger.volume_by_day(spark).first()
    assert (day["valid_lines"], day["invalid_lines"], day["deliveries"]) == (1, 2, 2)


def test_a_stopped_write_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    d1 = _delivery(spark, "feed/1.csv", [_row(eid="3", readmitted="<30")], 1)
    root = os.path.join(scratch, "t")
    table = XS.EncounterTable(root, buckets=4)
    table.bootstrap(_bulk(spark))
    before = _rows(table.read(spark))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(XS.EncounterTable, "_switch", stop)
        with pytest.raises(RuntimeError):
            table.apply(d1, 0)
    resumed = XS.EncounterTable(root, diagnosis_rates=True)
    assert _rows(resumed.read(spark)) == before
    resumed.bootstrap(_bulk(spark))  # counts were never kept before: all encounters are counted now
    assert sum(r["total_cases"] for r in resumed.readmission_rate_by_diagnosis(spark).collect()) == 5
    resumed.apply(d1, 0)
    assert {r["encounter_id"]: r["readmitted"] for r in resumed.read(spark).collect()}[3] == "<30"


def test_lines_not_repaired_within_a_week_raise_an_alert(spark, scratch):
    # Made-up deliveries. Rejected: 1 is repaired on the last day, 2 too late, 3 never, 4 is not due yet.
    week = 168
    bad = [_row(eid=str(i), time_in_hospital="n/a") for i in (1, 2, 3)]
    deliveries = [
        _delivery(spark, "feed/1.csv", [*bad, _row(eid="x"), _row(eid="5")], 0),
        _delivery(spark, "feed/2.csv", [_row(eid="1"), _row(eid="4", time_in_hospital="n/a")], week),
        _delivery(spark, "feed/3.csv", [_row(eid="2")], week + 1),
    ]
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    found = []
    for i, delivery in enumerate(deliveries):
        # The header of the first delivery lands after its lines.
        parts = [delivery.where("line_number > 1"), delivery.where("line_number = 1")] if i == 0 else [delivery]
        for k, part in enumerate(parts):
            part.coalesce(1).write.parquet(f"{landing}/{i}{k}")
            alerts = overdue_repairs.stream_overdue_repairs(spark, f"{landing}/*", root)
            found.append([(r["encounter_id"], r["reason"], r["line_number"]) for r in alerts.read(spark).collect()])
    assert found[:3] == [[], [], []]
    assert sorted(found[3]) == [(2, "bad_integer", 3), (3, "bad_integer", 4)]
    alerts.apply(deliveries[2], 3)  # a batch that runs again
    assert alerts.read(spark).count() == 2
