"""Document quality by a sparse ensemble of rules over text statistics.

Shallow decision trees split labelled documents by simple statistics of the whole text. Every
path of a tree becomes a rule, a conjunction of thresholds. A logistic regression with a lasso
penalty gives most rules no weight; the rest is compiled into one Spark column expression,
which scores documents without any model library.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.storage import stored

#: Labelled documents that a model is fitted on at most.
MOST_LABELLED = 20_000

#: (statistic, true if it is above the threshold, threshold)
Condition = tuple[str, bool, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Shares and means over the whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.length(text) + F.lit(1.0)
    words = F.regexp_count(text, F.lit(r"\s+")) + F.lit(1.0)

    def share(characters: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))) / size

    return {
        "stat_upper": share(r"\p{Lu}"),
        "stat_digits": share(r"\p{N}"),
        "stat_symbols": share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]"),
        "stat_marks": F.regexp_count(text, F.lit("[!?]{2}")) / words,
        "stat_ends": F.regexp_count(text, F.lit(r"[.!?]\s")) / words,
        "stat_different": F.size(F.array_distinct(F.split(text, r"\s+"))) / words,
        "stat_word": size / words,
        "stat_line": size / (F.regexp_count(text, F.lit("\n")) + 1),
        "stat_length": F.log(size),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a column for each statistic. The generator keeps Spark from computing them
    again in every condition that reads one."""
    stats = text_statistics(F.col("text"))
    row = F.struct(*[c.cast("double").alias(name) for name, c in stats.items()])
    return docs.select("*", F.inline(F.array(row)))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    rules: list[tuple[float, list[Condition]]]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: list[Condition]) -> Column:
    found = F.lit(True)
    for name, above, threshold in rule:
        found = found & (F.col(name) > threshold if above else F.col(name) <= threshold)
    return found


def tree_rules(tree: str, names: list[str]) -> list[list[Condition]]:
    """Every path from the root of a printed tree down to a node, as a rule."""
    rules, path = [], []
    for line in tree.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (names[int(m[2])], m[3] == ">", float(m[4]))))
            rules.append([c for _, c in path])
    return rules


def fit_rules(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    most: int = MOST_LABELLED,
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit on the documents that ``labels`` (doc_id, label 0 or 1) names.

    Of more than ``most`` labels, those with the lowest hash of the doc_id are taken. Null labels
    are ignored. With labels of one kind only, or none, the score is the same for every text.
    """
    sample = (
        labels.where("label in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    known = with_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    names = list(text_statistics(F.col("text")))
    known = stored(spark, known.select("label", *names), "labelled")  # at most ``most`` rows
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        sure = 4.0 if counts.get(1.0) else -4.0 if counts else 0.0
        return RuleEnsemble(sure, [])
    known = known.coalesce(4).cache()
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=7
    ).fit(VectorAssembler(inputCols=names, outputCol="features").transform(known))
    rules: list[list[Condition]] = []
    for tree in forest.trees:
        rules += [r for r in tree_rules(tree.toDebugString, names) if r not in rules]
    if not rules:
        known.unpersist()
        return RuleEnsemble(0.0, [])
    held = F.array(*[holds(r).cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50, standardization=False)
    model = lasso.fit(known.select("label", array_to_vector(held).alias("features")))
    known.unpersist()
    weights = model.coefficients.toArray().tolist()
    return RuleEnsemble(model.intercept, [(w, r) for w, r in zip(weights, rules, strict=True) if w])


def score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """(doc_id, score) for every document; null and empty texts are scored as empty ones."""
    return with_statistics(docs.select("doc_id", "text")).select("doc_id", model.score().alias("score"))


def drop_poor_documents(docs: DataFrame, model: RuleEnsemble, least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, with their own columns. Columns whose names
    start with ``stat_`` are refused, as they would hide the statistics."""
    if clash := [c for c in docs.columns if c.lower().startswith("stat_")]:
        raise ValueError(f"rename these columns first: {clash}")
    return with_statistics(docs).where(model.score() >= least).select(*docs.columns)
