"""How certain group rates and their ranking are, where rows of one unit belong together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions import columns as C


def resampled_rates(rows: DataFrame, group: str, unit: str, flag: str, resamples: int = 2000) -> DataFrame:
    """Per ``group`` the mean of ``flag`` (0 or 1), the 2.5 % and 97.5 % quantiles of that mean over
    resamples of the units, and the chance that no other group has a higher one.

    A resample draws units with replacement and takes all their rows: each unit counts as often as
    a Poisson number of mean 1 says. Units with equal rows are drawn together, by a Poisson number
    of the mean of their count, so the work depends on how many kinds of units there are. The
    draws follow from the kind alone: a repeated run or task gives the same result.
    """
    cells = rows.groupBy(unit, group).agg(F.count(F.lit(1)).alias("n"), F.sum(flag).cast("bigint").alias("flags"))
    kinds = cells.groupBy(unit).agg(F.array_sort(F.collect_list(F.struct(group, "n", "flags"))).alias("cells"))
    kinds = kinds.groupBy("cells").agg(F.count(F.lit(1)).alias("units")).withColumn("seed", F.xxhash64("cells"))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for cells, units, seed in zip(batch["cells"], batch["units"], batch["seed"], strict=True):
                drawn = np.random.default_rng(seed & (2**64 - 1)).poisson(units, resamples)
                for cell in cells:
                    held = sums.setdefault(cell[group], np.zeros((2, resamples), np.int64))
                    held += np.outer((cell["n"], cell["flags"]), drawn)
        numbers = np.arange(resamples)
        for name, (n, flags) in sums.items():
            yield pd.DataFrame({group: name, "resample": numbers, "n": n, "flags": flags})

    schema = f"{group} string, resample int, n bigint, flags bigint"
    drawn = kinds.select("cells", "units", "seed").mapInPandas(draw, schema)
    drawn = drawn.groupBy(group, "resample").agg(F.sum("n").alias("n"), F.sum("flags").alias("flags")).where("n > 0")
    drawn = drawn.select(group, "resample", C.rate(F.col("flags"), F.col("n")).alias("mean"))
    highest = drawn.groupBy("resample").agg(F.max("mean").alias("highest"))
    spread = drawn.join(highest, "resample").groupBy(group).agg(
        F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("range"),
        F.avg((F.col("mean") == F.col("highest")).cast("int")).alias("top_chance"),
    )
    actual = cells.groupBy(group).agg(F.sum("n").alias("n"), F.sum("flags").alias("flags"))
    return actual.join(spread, group, "left").select(
        group, C.rate(F.col("flags"), F.col("n")).alias("readmission_rate"),
        F.get("range", F.lit(0)).alias("rate_low"), F.get("range", F.lit(1)).alias("rate_high"), "top_chance",
    )
