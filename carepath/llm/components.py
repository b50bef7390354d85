"""Connected components of a link table, and of the links found inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.storage import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id, component_id) for every id that has a link to another id.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats, self links and
    rows with a null don't matter. component_id is the smallest id reachable. Each pass hangs
    the larger neighbours of a node on its smallest one, then the smaller ones too, until the
    links are stars (logarithmically many passes). Minima are aggregated before the shuffle and
    joined back, so a node with a third of all links is never gathered in one task.
    """
    stars = stored(
        spark,
        links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "links",
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).union(
                stars.select("lo", "lo").distinct()
            )
        seen = state
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        low = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (
            large.join(low, "hi")
            .select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
            .select("e.*")
            .where("hi != lo")
            .distinct()
        )
        stars = stored(spark, small, "links")


def star_labels(n: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node reachable over the links u[i] - v[i]."""
    label = np.arange(n)
    while len(u):
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, u, low)
        np.minimum.at(new, v, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


class LinkForest:
    """Collects links between n nodes; never holds many more than ``most`` of them."""

    def __init__(self, n: int, most: int = 2_000_000):
        self.n, self.most, self.size = n, most, 0
        self.u: list[np.ndarray] = []
        self.v: list[np.ndarray] = []

    def add(self, u: np.ndarray, v: np.ndarray) -> None:
        self.u.append(u)
        self.v.append(v)
        self.size += len(u)
        if self.size > self.most + self.n:
            label = self.labels()
            self.u, self.v, self.size = [np.arange(self.n)], [label], self.n

    def labels(self) -> np.ndarray:
        if not self.u:
            return np.arange(self.n)
        return star_labels(self.n, np.concatenate(self.u), np.concatenate(self.v))
