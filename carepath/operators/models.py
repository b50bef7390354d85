"""Spark ML pipelines over prepared encounter rows: readmission models,
utilisation clusters and attribute importance.

Every stage is a distributed Spark ML estimator; the fitted pipeline is a
Spark ML model that can be saved and applied to new encounters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.operators.cache import cached

# Numeric attributes a model may use (NULL read as 0).
NUMERIC_FEATURES: tuple[str, ...] = (
    "time_in_hospital", "num_lab_procedures", "num_procedures", "num_medications",
    "number_outpatient", "number_emergency", "number_inpatient", "number_diagnoses",
    "total_visits",
)

# Categorical attributes a model may use (NULL is a level of its own).
CATEGORICAL_FEATURES: tuple[str, ...] = (
    "race", "gender", "age_group", "admission_type_desc", "discharge_disposition_id",
    "admission_source_id", "payer_code", "diag_1_category", "max_glu_serum", "a1c_result",
    "metformin", "insulin", "change", "diabetes_med",
)

# Utilisation and treatment profile used to cluster encounters.
PROFILE_FEATURES: tuple[str, ...] = (
    "time_in_hospital", "num_lab_procedures", "num_procedures", "num_medications",
    "number_outpatient", "number_emergency", "number_inpatient", "number_diagnoses",
    "drugs_prescribed",
)


def model_inputs(
    df: DataFrame,
    numeric=NUMERIC_FEATURES,
    categorical=CATEGORICAL_FEATURES,
    keep: Sequence[str] = ("encounter_id", "label"),
) -> DataFrame:
    """Only the model's columns: numeric ones with NULL as 0.0, categorical ones as
    text with NULL as a level of its own, plus the ``keep`` columns present."""
    return df.select(
        *[c for c in keep if c in df.columns],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(f"{c}_level") for c in categorical],
    )


def _indexers(categorical: Sequence[str]) -> list[StringIndexer]:
    """One indexer for all categorical columns: their levels are counted in one pass."""
    if not categorical:
        return []
    return [
        StringIndexer(
            inputCols=[f"{c}_level" for c in categorical],
            outputCols=[f"{c}_idx" for c in categorical],
            handleInvalid="keep",
        )
    ]


def classifier_pipeline(label: str, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> Pipeline:
    """Indexed and one-hot categorical attributes plus numeric ones, into logistic regression."""
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[*numeric, *[f"{c}_vec" for c in categorical]], outputCol="features"
    )
    lr = LogisticRegression(
        featuresCol="features", labelCol=label, maxIter=50, regParam=0.001, standardization=True
    )
    return Pipeline(stages=[*_indexers(categorical), encoder, assembler, lr])


def probability_of_positive(scored: DataFrame, out: str = "score") -> DataFrame:
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1])


def fit_classifier(train: DataFrame, label: str, model_path: str | None = None) -> PipelineModel:
    """Fit the classifier on ``train`` and store it if a path is given.

    The training columns are cached while the iterative fit reads them.
    """
    with cached(model_inputs(train)) as rows:
        model = classifier_pipeline(label).fit(rows)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def train_and_score(
    train: DataFrame, test: DataFrame, label: str, model_path: str | None = None
) -> tuple[PipelineModel, DataFrame]:
    """Fit the classifier on ``train`` and score ``test``: encounter_id, score."""
    model = fit_classifier(train, label, model_path)
    scored = probability_of_positive(model.transform(model_inputs(test)))
    return model, scored.select("encounter_id", F.col("score").cast("double"))


def score_with_stored(rows: DataFrame, model_path: str, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns of ``rows`` and the score that the model stored at ``model_path`` gives."""
    scored = PipelineModel.load(model_path).transform(model_inputs(rows, keep=keep))
    return probability_of_positive(scored).select(*keep, "score")


def cluster_profiles(df: DataFrame, k: int = 6, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """K-means over standardised utilisation and treatment profiles: encounter_id, cluster."""
    drugs = sum(
        (F.when(F.col(d).isNotNull() & (F.col(d) != "No"), 1).otherwise(0) for d in S.DRUG_COLUMNS),
        F.lit(0),
    )
    rows = model_inputs(
        df.withColumn("drugs_prescribed", drugs), numeric=PROFILE_FEATURES, categorical=()
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
        ]
    )
    with cached(rows) as r:
        model = pipeline.fit(r)
    out = model.transform(rows).select("encounter_id", F.col("cluster").cast("int").alias("cluster"))
    return model, out


def attribute_importance(df: DataFrame, label: str, seed: int = 11) -> DataFrame:
    """Random-forest impurity importance per attribute, largest first, with its rank."""
    categorical = CATEGORICAL_FEATURES
    inputs = [*NUMERIC_FEATURES, *[f"{c}_idx" for c in categorical]]
    with cached(model_inputs(df, keep=(label,))) as rows:
        indexed = Pipeline(stages=_indexers(categorical)).fit(rows)
        levels = [len(labels) for stage in indexed.stages for labels in stage.labelsArray]
        forest = RandomForestClassifier(
            featuresCol="features", labelCol=label, numTrees=24, maxDepth=7, seed=seed,
            maxBins=max(64, *[n + 1 for n in levels]),  # a bin for every level, and one for unseen ones
        )
        assembler = VectorAssembler(inputCols=inputs, outputCol="features")
        model = forest.fit(assembler.transform(indexed.transform(rows)))
    weights = model.featureImportances.toArray().tolist()
    names = [*NUMERIC_FEATURES, *categorical]
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(n, float(w)) for n, w in zip(names, weights)], "feature string, importance double"
    )
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return table.select(rank.cast("int").alias("rank"), "feature", "importance")
