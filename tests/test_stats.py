"""Chi-square tests against hand-computed values and a brute-force statistic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carepath.functions.distributions import chi2_sf
from carepath.operators import features, stats


def _table(spark, counts):
    rows = []
    for level, per_label in counts.items():
        for label, n in enumerate(per_label):
            rows += [(level, label)] * n
    return spark.createDataFrame(rows, "level string, flag int")


def _result(df):
    r = df.first()
    return r["statistic"], r["degrees_of_freedom"], r["p_value"]


def test_two_by_two(spark):
    df = _table(spark, {"a": [10, 20], "b": [20, 10]})
    stat, dof, p = _result(stats.chi_square(df, ["level"], "flag"))
    assert stat == pytest.approx(6.666667, abs=1e-6) and dof == 1 and p == pytest.approx(0.009823, abs=1e-6)


def test_empty_cells_count(spark):
    df = _table(spark, {"a": [10, 0], "b": [0, 10]})
    stat, dof, _ = _result(stats.chi_square(df, ["level"], "flag"))
    assert stat == pytest.approx(20.0) and dof == 1


def test_single_level(spark):
    df = _table(spark, {"a": [7, 3]})
    assert _result(stats.chi_square(df, ["level"], "flag")) == (0.0, 0, 1.0)


def test_nulls_are_left_out_per_feature(spark):
    df = _table(spark, {"a": [10, 20], "b": [20, 10]}).withColumn("other", F.lit(None).cast("string"))
    out = {r["feature"]: r for r in stats.chi_square(df, ["level", "other"], "flag").collect()}
    assert set(out) == {"level", "other"}
    assert tuple(out["other"]) == ("other", 0.0, 0, 1.0)  # no value speaks against independence


def test_matches_brute_force_and_spark_ml(spark):
    counts = {"x": [5, 9, 0], "y": [12, 3, 4], "z": [1, 0, 8], "w": [0, 6, 2]}
    df = _table(spark, counts)
    levels = list(counts)
    n = sum(sum(v) for v in counts.values())
    col_tot = [sum(counts[lv][j] for lv in levels) for j in range(3)]
    brute = sum(
        (counts[lv][j] - sum(counts[lv]) * col_tot[j] / n) ** 2 / (sum(counts[lv]) * col_tot[j] / n)
        for lv in levels
        for j in range(3)
    )
    stat, dof, p = _result(stats.chi_square(df, ["level"], "flag"))
    assert stat == pytest.approx(brute, rel=1e-12) and dof == 6
    indexed = features.index_category(df, "level", "level_index")
    vec = stats.assemble(indexed, ["level_index"]).select("features", F.col("flag").cast("double").alias("label"))
    ml_stat, ml_dof, ml_p = _result(stats.chi_square_test(vec, "features", "label", ["level"]))
    assert ml_stat == pytest.approx(stat, rel=1e-9) and ml_dof == dof and ml_p == pytest.approx(p, abs=1e-9)


@pytest.mark.parametrize(
    "stat,dof,expected",
    [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (11.344867, 3, 0.01), (0.0, 4, 1.0), (200.0, 3, 0.0)],
)
def test_chi2_sf_known_values(stat, dof, expected):
    assert chi2_sf(stat, dof) == pytest.approx(expected, abs=1e-6)


def test_chi2_sf_against_series():
    # Q(a, x) = 1 - sum_k x^(a+k) e^(-x) / Gamma(a + k + 1)
    for dof in (1, 2, 3, 7, 20):
        for stat in (0.5, 3.0, 12.0, 40.0):
            a, x = dof / 2, stat / 2
            lower = sum(math.exp((a + k) * math.log(x) - x - math.lgamma(a + k + 1)) for k in range(400))
            assert chi2_sf(stat, dof) == pytest.approx(1 - lower, abs=1e-12)
