"""Figures of periods from daily summaries, against the lines themselves."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from carepath.plans import extracts, figures
from carepath.sources.tables import load
from tests.test_extracts import _line, _lines, _row


def _exact(versions, start, end) -> tuple[int, int, list[int]]:
    rows = versions[(versions["day"] >= start) & (versions["day"] <= end)]
    return len(rows), rows["patient_nbr"].nunique(), sorted(rows["time_in_hospital"].dropna())


def test_every_period_is_near_the_exact_figures(spark, medium_dir):
    got = figures.extract_figures_by_period(spark, medium_dir).collect()
    versions = extracts.ingest_extract_lines(spark, medium_dir).select(
        figures.extraction_day().alias("day"), "patient_nbr", "time_in_hospital"
    ).toPandas()
    days = versions["day"].nunique()
    assert len(got) == days * (days + 1) // 2
    for r in got[:: max(1, len(got) // 500)]:
        n, patients, stays = _exact(versions, r["from_day"], r["to_day"])
        assert r["versions"] == n and abs(r["patients"] - patients) <= max(1, 0.05 * patients)
        if stays:
            assert r["median_stay"] in stays
            assert sum(s <= r["median_stay"] for s in stays) >= 0.49 * len(stays) >= 0
            assert sum(s < r["median_stay"] for s in stays) <= 0.51 * len(stays)


def test_late_lines_change_their_own_day_only(spark, scratch):
    first = datetime(2026, 3, 2, 23, 59, tzinfo=timezone.utc)
    lines = [
        _lines(spark, [_line(_row(str(10 * d + i), patient_nbr=str(i), time_in_hospital="" if d == 2 else "4")) for i in range(3)],
               name=f"feed/{d}.csv", extracted=first + timedelta(days=d), received=first + timedelta(days=d))
        for d in range(3)
    ]
    late = _lines(spark, [_line(_row("99", patient_nbr="77"))], name="feed/late.csv", extracted=first, received=first + timedelta(days=9))
    landed = lines[0].union(lines[1]).union(lines[2])
    figures.store_day_summaries(landed, f"{scratch}/days")
    before = {d: os.listdir(f"{scratch}/days/{d}") for d in os.listdir(f"{scratch}/days") if d.startswith("day=")}
    figures.store_day_summaries(landed.union(late), f"{scratch}/days", [first.date()])
    after = {d: os.listdir(f"{scratch}/days/{d}") for d in before}
    assert {d for d in before if before[d] != after[d]} == {"day=2026-03-02"}
    got = {(str(r[0])[-1], str(r[1])[-1]): tuple(r)[2:] for r in figures.figures_by_period(spark, f"{scratch}/days").collect()}
    assert got["2", "2"] == (4, 4, pytest.approx(4, abs=1)) and got["2", "4"][:2] == (10, 4) and got["4", "4"] == (3, 3, None)
