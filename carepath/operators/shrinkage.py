"""Rates of groups drawn towards each other by how little is known of each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _psi(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and second derivative of the log gamma function, by its series for large numbers."""
    x = np.array(x, float)
    first, second = np.zeros_like(x), np.zeros_like(x)
    for _ in range(10):
        small = x < 10
        first -= np.where(small, 1 / x, 0)
        second += np.where(small, 1 / x**2, 0)
        x = np.where(small, x + 1, x)
    y = 1 / x**2
    first += np.log(x) - 0.5 / x - y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y * (1 / 240 - y / 132))))
    second += 1 / x + y / 2 + y / x * (1 / 6 - y * (1 / 30 - y * (1 / 42 - y * (1 / 30 - y * 5 / 66))))
    return first, second


def beta_prior(groups: DataFrame) -> tuple[float, float] | None:
    """The a and b of a beta distribution under which the groups (n, k) are most likely: each has a
    rate from it, and k of its n cases. None if the groups differ no more than by chance, so that
    the likelihood keeps rising with a + b.

    Newton's method on the logarithms of a and b. Each step sums the derivatives over the groups
    in one small Spark job; groups of equal n and k are taken together.
    """
    alike = groups.groupBy("n", "k").agg(F.count(F.lit(1)).alias("times")).cache()
    n, k, times = (F.col(c).cast("double") for c in ("n", "k", "times"))
    total = alike.agg(F.sum(n * times).alias("n"), F.sum(k * times).alias("k")).first()
    if not total["n"] or total["k"] in (0, total["n"]):
        return None
    p = total["k"] / total["n"]
    excess = k * (k - 1) / p + (n - k) * (n - k - 1) / (1 - p) - n * (n - 1)
    if alike.agg(F.sum(excess * times)).first()[0] <= 0:
        return None

    def slopes(at: np.ndarray) -> np.ndarray:
        a, b = np.exp(at)

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for g in batches:
                n, k, times = (g[c].to_numpy(float) for c in ("n", "k", "times"))
                (a1, a2), (b1, b2), (s1, s2) = (
                    [np.sum(times * (high - low)) for high, low in zip(_psi(x + more), _psi(np.array(x)), strict=True)]
                    for x, more in ((a, k), (b, n - k), (a + b, n))
                )
                yield pd.DataFrame([[a1 - s1, b1 - s1, a2 - s2, b2 - s2, -s2]], columns=list("abcde"))

        parts = alike.mapInPandas(add, "a double, b double, c double, d double, e double")
        return np.array(parts.agg(*[F.sum(c) for c in "abcde"]).first(), float)

    at = np.log([p, 1 - p]) + np.log(10.0)
    for _ in range(200):
        a, b = np.exp(at)
        da, db, aa, bb, ab = slopes(at)
        slope = np.array([a * da, b * db])
        bend = np.array([[a * a * aa + a * da, a * b * ab], [a * b * ab, b * b * bb + b * db]])
        values, axes = np.linalg.eigh(bend)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(values), 1e-12))  # uphill along both axes
        at = at + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-10 or np.abs(at).max() > 40:
            break
    alike.unpersist()
    return float(np.exp(at[0])), float(np.exp(at[1]))
