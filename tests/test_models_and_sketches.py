"""Held-out quality of the readmission models and accuracy of the approximate reports."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from carepath.plans import models, reports
from carepath.plans.prepare import prepared_rows


def _auc(labels, scores) -> float:
    """Area under the ROC curve by ranks; tied scores count half."""
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels == 1
    n1, n0 = pos.sum(), len(labels) - pos.sum()
    return float((ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0))


def _check_classifier(spark, data_dir, job, label_of, scratch):
    scored = job(spark, data_dir, out_dir=scratch).toPandas()
    held = (
        prepared_rows(spark, data_dir)
        .where(models.is_holdout())
        .select("encounter_id", "readmission_flag", "readmitted", "number_inpatient")
        .toPandas()
    )
    assert len(scored) == len(held) and scored.encounter_id.is_unique
    assert scored.score.between(0, 1).all()
    m = held.merge(scored, on="encounter_id")
    labels = label_of(m).astype(int).to_numpy()
    baseline = _auc(labels, m.number_inpatient.fillna(0).to_numpy())
    assert _auc(labels, m.score.to_numpy()) >= min(0.60, baseline)


def test_readmission_classifier(spark, medium_dir, scratch):
    _check_classifier(spark, medium_dir, models.readmission_classifier,
                      lambda m: m.readmission_flag, scratch)


def test_early_readmission_classifier(spark, medium_dir, scratch):
    _check_classifier(spark, medium_dir, models.early_readmission_classifier,
                      lambda m: m.readmitted.eq("<30"), scratch)


def test_clusters_cover_every_encounter(spark, small_dir):
    out = models.encounter_clusters(spark, small_dir)
    assert out.count() == prepared_rows(spark, small_dir).count()
    assert out.select("encounter_id").distinct().count() == out.count()


def test_feature_importance_is_a_ranking(spark, small_dir):
    out = models.readmission_feature_importance(spark, small_dir).toPandas()
    assert list(out["rank"]) == list(range(1, len(out) + 1))
    assert abs(out.importance.sum() - 1.0) < 1e-6


def test_distinct_patients_within_five_percent(spark, medium_dir):
    approx = reports.approx_distinct_patients_by_diagnosis(spark, medium_dir)
    exact = prepared_rows(spark, medium_dir).groupBy("diag_1_category").agg(
        F.countDistinct("patient_nbr").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    joined = approx.join(exact, approx.diag_1_category.eqNullSafe(exact.diag_1_category), "full")
    assert joined.count() == exact.count()
    for r in joined.collect():
        assert r["cases"] == r["n"]
        assert abs(r["patients"] - r["exact"]) <= 0.05 * r["exact"] and r["patients"] >= 1


def test_stay_quantiles_within_rank_error(spark, medium_dir):
    approx = {r["age_group"]: r for r in reports.stay_quantiles_by_age(spark, medium_dir).collect()}
    stays = prepared_rows(spark, medium_dir).select("age_group", "time_in_hospital").toPandas()
    for group, rows in stays.groupby(stays.age_group.fillna("<none>")):
        values = rows.time_in_hospital.dropna().to_numpy()
        r = approx[None if group == "<none>" else group]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in set(values)
            assert (values <= v).mean() >= q - 0.01 and (values < v).mean() <= q + 0.01
