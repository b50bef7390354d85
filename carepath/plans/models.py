"""Modelling jobs: readmission classifiers, encounter clusters, attribute importance.

The held-out encounters are those whose encounter_id is divisible by 5; models
are fitted on the others only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.operators import features, merge, models, patterns
from carepath.plans.extracts import parsed_lines
from carepath.plans.prepare import prepared_rows
from carepath.plans.workspace import run_dir
from carepath.sources import extracts as X
from carepath.sources import files
from carepath.sources.tables import load_encounters

HOLDOUT_MODULUS = 5


def is_holdout(c: str = "encounter_id") -> F.Column:
    return (F.col(c) % HOLDOUT_MODULUS) == 0


def _labelled(spark: SparkSession, data_dir: str, label: F.Column) -> DataFrame:
    return prepared_rows(spark, data_dir).withColumn("label", label.cast("double"))


def _classify(spark: SparkSession, data_dir: str, label: F.Column, job: str, out_dir: str | None):
    out = run_dir(spark, job, out_dir)
    rows = _labelled(spark, data_dir, label)
    _, scored = models.train_and_score(
        rows.where(~is_holdout()), rows.where(is_holdout()), "label", f"{out}/model"
    )
    return scored


def readmission_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability of any readmission for held-out encounters; the model is stored."""
    return _classify(
        spark, data_dir, F.col("readmission_flag"), "readmission_classifier", out_dir
    )


def early_readmission_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Probability of readmission within 30 days for held-out encounters; the model is stored."""
    label = (F.coalesce(F.col("readmitted"), F.lit("")) == S.EARLY_READMISSION).cast("int")
    return _classify(spark, data_dir, label, "early_readmission_classifier", out_dir)


def encounter_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster id of every encounter by its utilisation and treatment profile (k-means, k=6)."""
    _, out = models.cluster_profiles(prepared_rows(spark, data_dir))
    return out


def readmission_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes ranked by their importance in a random forest predicting any readmission."""
    rows = _labelled(spark, data_dir, F.col("readmission_flag")).where(~is_holdout())
    return models.attribute_importance(rows, "label")


def score_landed_encounters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability of any readmission for encounters that landed after the bulk extract.

    The model stored in ``out_dir``/model scores them; if there is none yet, one is fitted on the
    bulk extract and stored first. Each new encounter counts once, in its latest valid version.
    """
    out = run_dir(spark, "score_landed_encounters", out_dir)
    bulk = load_encounters(spark, data_dir)
    if not files.path_exists(spark, f"{out}/trained_on/_SUCCESS"):  # written last, so the model is whole
        train = features.prepare(bulk).withColumn("label", F.col("readmission_flag").cast("double"))
        models.fit_classifier(train, "label", f"{out}/model")
        files.write_parquet(train.groupBy("label").count(), f"{out}/trained_on")
    valid = X.valid_lines(parsed_lines(spark, data_dir)).join(bulk, "encounter_id", "left_anti")
    landed = merge.latest(merge.line_versions(valid), keep_version=False)
    landed = features.derive(features.clean(landed))
    return models.score_with_stored(landed, f"{out}/model", ["encounter_id", "patient_nbr"])


def readmission_risk_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of age group, diagnoses, HbA1c result and drug doses that at least 1% of
    encounters show, with their readmission rate and its ratio to the overall rate (lift)."""
    rows = prepared_rows(spark, data_dir).select(
        patterns.treatment_items().alias("items"), F.col("readmission_flag").alias("flag")
    )
    return patterns.frequent_patterns(rows, percent=1)
