"""Parsing and merging of landed extract lines, on made-up lines."""

from __future__ import annotations

from datetime import datetime, timezone

from carepath import schema as S
from carepath.operators import merge
from carepath.sources import extracts as X

T0 = datetime(2026, 3, 2, 8, 0, tzinfo=timezone.utc)
T1 = datetime(2026, 3, 2, 9, 0, tzinfo=timezone.utc)


def _row(eid="7", readmitted="NO", specialty="Cardiology", **overrides):
    values = {c: "No" for c in S.ENCOUNTER_COLUMNS}
    values.update(
        encounter_id=eid, patient_nbr="70", race="Caucasian", gender="Female", age="[60-70)",
        weight="?", admission_type_id="1", discharge_disposition_id="1", admission_source_id="7",
        time_in_hospital="3", payer_code="MC", medical_specialty=specialty,
        num_lab_procedures="40", num_procedures="1", num_medications="12",
        number_outpatient="0", number_emergency="0", number_inpatient="1", diag_1="428",
        diag_2="250.83", diag_3="V57", number_diagnoses="9", max_glu_serum="None",
        a1c_result="None", change="No", diabetes_med="Yes", readmitted=readmitted,
    )
    values.update(overrides)
    return [values[c] for c in S.ENCOUNTER_COLUMNS]


def _line(fields):
    def q(v):
        if v is None:
            return ""
        if "," in v or '"' in v:
            return '"' + v.replace('"', '""') + '"'
        return v

    return ",".join(q(v) for v in fields)


def _lines(spark, rows, header=S.CSV_HEADER, name="feed/a.csv", extracted=T0, received=T1):
    data = [(name, 1, header, extracted, received)]
    data += [(name, i + 2, text, extracted, received) for i, text in enumerate(rows)]
    return spark.createDataFrame(
        data, "file_name string, line_number int, line string, extracted_at timestamp, received_at timestamp"
    )


def test_quoted_fields_and_carriage_return(spark):
    # Made-up specialty text with a comma and an inner quote.
    text = _line(_row(specialty='Surgery, "General"')) + "\r"
    parsed = X.parse(_lines(spark, [text]))
    row = X.valid_lines(parsed).first()
    assert row["medical_specialty"] == 'Surgery, "General"'
    assert row["encounter_id"] == 7 and row["readmitted"] == "NO"


def test_reasons_in_order(spark):
    rows = [
        _line(_row(eid="1")),
        _line(_row(eid="2"))[:-3],  # drops the last field: 49 fields
        "",  # an empty line has one field
        _line(_row(eid=None)),
        _line(_row(eid="5", time_in_hospital="3.0")),
        _line(_row(eid="6", num_procedures="n/a")),
        _line(_row(eid="8", num_medications="1e2")),
        _line(_row(eid="9", admission_type_id="99999999999")),
        _line(_row(eid="10", number_inpatient="-1")),
    ]
    parsed = X.parse(_lines(spark, rows))
    reasons = {r["line_number"]: r["reason"] for r in parsed.collect()}
    assert reasons == {
        2: None, 3: "field_count", 4: "field_count", 5: "missing_encounter_id", 6: "bad_integer",
        7: "bad_integer", 8: "bad_integer", 9: "bad_integer", 10: None,
    }


def test_bad_header_spoils_the_delivery(spark):
    header = S.CSV_HEADER.replace("encounter_id", "Encounter_ID")
    parsed = X.parse(_lines(spark, [_line(_row())], header=header))
    assert [r["reason"] for r in parsed.collect()] == ["bad_header"]


def test_stored_copies_count_once(spark):
    lines = _lines(spark, [_line(_row())])
    parsed = X.parse(lines.unionByName(lines))
    assert parsed.count() == 1


def test_empty_field_is_null_and_text_kept(spark):
    parsed = X.parse(_lines(spark, [_line(_row(race=" Caucasian", weight=None))]))
    row = X.valid_lines(parsed).first()
    assert row["race"] == " Caucasian" and row["weight"] is None


def test_latest_version_wins_and_late_versions_do_not(spark):
    early = _lines(spark, [_line(_row(readmitted="<30"))], name="feed/b.csv", extracted=T1, received=T1)
    late = _lines(spark, [_line(_row(readmitted=">30"))], name="feed/a.csv", extracted=T0,
                  received=datetime(2026, 3, 9, tzinfo=timezone.utc))
    valid = X.valid_lines(X.parse(early.unionByName(late)))
    bulk = valid.select(*S.ENCOUNTER_COLUMNS).withColumn("readmitted", valid["readmitted"].substr(0, 0))
    versions = merge.bulk_versions(bulk).unionByName(merge.line_versions(valid))
    out = merge.latest(versions, keep_version=False).collect()
    assert len(out) == 1 and out[0]["readmitted"] == "<30"
    # Merging the result again with the same lines changes nothing.
    again = merge.latest(
        merge.stored_versions(merge.latest(versions)).unionByName(merge.line_versions(valid)),
        keep_version=False,
    ).collect()
    assert again == out


def test_upsert_rerun_into_stored_table_changes_nothing(spark, small_dir, scratch):
    from carepath.plans import extracts

    first = extracts.upsert_encounter_extracts(spark, small_dir, out_dir=scratch)
    rows = sorted(map(tuple, first.collect()), key=str)
    again = extracts.upsert_encounter_extracts(spark, small_dir, out_dir=scratch)
    assert sorted(map(tuple, again.collect()), key=str) == rows
