"""Pearson chi-square tests of independence against a label.

Two routes give the same statistic:

* ``chi_square`` works on any number of categorical columns at once. The
  columns are unpivoted to (feature, level, label) and counted; every later
  step works on that table of observed cells, whose size is the number of
  distinct levels, not of rows. Empty cells are accounted for without
  enumerating them: over a level with total R, the labels it was never seen
  with contribute R * (N - sum of their totals it was seen with) / N.
* ``chi_square_test`` is Spark ML's ``ChiSquareTest`` over a vector column
  assembled from numeric indices (``assemble``), as a modelling pipeline does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.distributions import chi2_p_value

RESULT_COLUMNS = ("feature", "statistic", "degrees_of_freedom", "p_value")


def contingency_cells(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Observed (feature, level, label, n) cells; rows with a NULL level are left out per feature."""
    long = df.select(
        F.col(label).alias("_label"), *[F.col(c).cast("string").alias(c) for c in features]
    ).unpivot(["_label"], list(features), "feature", "level")
    return (
        long.where(F.col("level").isNotNull())
        .groupBy("feature", "level", "_label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def chi_square(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """One row per feature: statistic, degrees_of_freedom and p_value (no continuity correction)."""
    cells = contingency_cells(df, features, label)
    by_feature = Window.partitionBy("feature")
    by_level = Window.partitionBy("feature", "level")
    by_label = Window.partitionBy("feature", "_label")
    cells = (
        cells.withColumn("_total", F.sum("n").over(by_feature))
        .withColumn("_level_total", F.sum("n").over(by_level))
        .withColumn("_label_total", F.sum("n").over(by_label))
    )
    total, row, col = F.col("_total"), F.col("_level_total"), F.col("_label_total")
    cells = cells.withColumn("_e", row.cast("double") * col / total)
    cells = cells.withColumn("_seen", F.sum("_label_total").over(by_level))
    # Per cell: its own term; once per level (its first label): the unseen labels' expectations.
    first_of_level = F.row_number().over(by_level.orderBy("_label")) == 1
    unseen = F.when(
        first_of_level, row.cast("double") * (total - F.col("_seen")) / total
    ).otherwise(0.0)
    cells = cells.withColumn("_term", (F.col("n") - F.col("_e")) ** 2 / F.col("_e") + unseen)
    per_feature = cells.groupBy("feature").agg(
        F.sum("_term").alias("statistic"),
        F.countDistinct("level").alias("_levels"),
        F.countDistinct("_label").alias("_labels"),
    )
    dof = ((F.col("_levels") - 1) * (F.col("_labels") - 1)).cast("int")
    out = per_feature.select(
        "feature",
        F.when(dof == 0, F.lit(0.0)).otherwise(F.col("statistic")).alias("statistic"),
        dof.alias("degrees_of_freedom"),
    )
    # A feature without any value has a row too: nothing speaks against independence.
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in features])).alias("feature"))
    out = names.join(out, "feature", "left").fillna({"statistic": 0.0, "degrees_of_freedom": 0})
    return out.withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("degrees_of_freedom")))


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one ML vector column through a one-stage pipeline."""
    assembler = VectorAssembler(inputCols=list(cols), outputCol=out)
    return Pipeline(stages=[assembler]).fit(df).transform(df)


def chi_square_test(df: DataFrame, features: str, label: str, names: Sequence[str]) -> DataFrame:
    """Spark ML's Pearson test per vector slot, as rows of ``RESULT_COLUMNS``.

    Rows must have no NULL feature or label. Results are renamed by ``names``.
    """
    result = ChiSquareTest.test(df, features, label, flatten=True)
    lookup = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i), F.lit(n))])
    return result.select(
        lookup[F.col("featureIndex")].alias("feature"),
        F.col("statistic").cast("double").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("degrees_of_freedom"),
        F.col("pValue").cast("double").alias("p_value"),
    )
