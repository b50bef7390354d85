"""Anonymous releases and the drift of landed data."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carepath.operators import anonymity, drift
from carepath.plans import releases
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("name", ["anonymous_encounter_release", "landed_data_drift"])
def test_job_matches_sql(spark, small_dir, name):
    df = getattr(releases, name)(spark, small_dir)
    assert df.count() > 0
    assert_same(df, getattr(releases, f"{name.upper()}_SQL"), small_dir)


def test_rows_are_released_at_the_first_level_that_hides_them(spark, scratch):
    # Made-up persons: three share town and street, two share the town only, one stands alone.
    people = [(1, "A", "x"), (2, "A", "x"), (3, "A", "x"), (3, "A", "x"), (4, "B", "y"), (4, "B", "y"), (5, "B", None), (6, None, "z"), (None, "B", "y")]
    rows = spark.createDataFrame([(*p, i) for i, p in enumerate(people)], "person long, town string, street string, n int")
    stores = iter(range(9))

    def store(df):
        path = f"{scratch}/{next(stores)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    levels = [{"place": F.concat("town", "street")}, {"place": F.col("town")}]
    out = anonymity.released_by_level(rows, "person", levels, 2, store)
    assert "person" not in out.columns
    places = defaultdict(set)
    for r in out.collect():
        places[r.level, r.place].add(r.n)
    # Without a street the first level has NULL for persons 5 and 6, who hide each other.
    assert places == {(1, "Ax"): {0, 1, 2, 3}, (1, None): {6, 7}}
    assert anonymity.released_by_level(rows.limit(0), "person", levels, 2, store).count() == 0


def test_drift_between_equal_and_foreign_values(spark):
    known = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 2)], "x string, y int")
    new = spark.createDataFrame([("m", None, 7), ("m", "a", 8), ("n", "a", 1)], "month string, x string, y int")
    got = {(r.month, r.column_name): (r.new_rows, r.drift) for r in drift.column_drift(new, known, "month", ["x", "y"]).collect()}
    assert got["m", "x"] == (2, 0.0) and got["m", "y"] == (2, 1.0)
    assert got["n", "x"] == got["n", "y"] == (1, pytest.approx(0.311278, abs=1e-6))
    assert drift.column_drift(new, known.limit(0), "month", ["x"]).first().drift == 0.5
