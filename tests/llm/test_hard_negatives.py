from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.llm.hard_negatives import hard_negatives, hilbert_position

SCHEMA = "id string, vec_id long, label int, embedding array<double>, score int"


def mined_by_hand(rows: list[tuple[int, int, list[float]]]) -> list[tuple]:
    whole = {i: (label, [int(np.floor(x * 256)) for x in v]) for i, label, v in rows}
    out = []
    for anchor in (i for i in whole if i % 5 == 0):
        label, vector = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, own == label) for i, (own, v) in whole.items() if i != anchor)
        for s, positive, _ in [r for r in scores if r[2]][:5]:
            fit = [(i, -t) for t, i, same in scores if not same and -50 * s <= -100 * t <= -95 * s][:3]
            out += [(anchor, positive, rank, i, -s, t) for rank, (i, t) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize(("size", "block"), [(8, 16), (20, 1024), (3, 5)])
def test_same_as_all_products(spark, size, block):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(4, size))
    rows = [(int(i), int(rng.integers(3)), (centres[rng.integers(4)] + rng.normal(size=size) * 0.4).round(1).tolist()) for i in rng.permutation(400)]
    rows += [(1000, 0, rows[0][2]), (1001, 1, rows[0][2]), (1005, 7, [1.0] * size), (1010, 8, [0.0] * size), (1015, 8, [0.0] * size), (1020, 0, [1.0]), (1025, 1, [])]
    rows += [(1030, 2, [1e6] * size), (1031, 2, [9e5] * size), (1032, 1, [8e5] * size)]
    odd = [(None, 1, [1.0]), (2000, None, [1.0]), (2005, 1, None), (2010, 1, [None] * size), (2015, 1, [float("nan")]), (2020, 1, [float("inf")])]
    again = [(rows[0][0], rows[0][1] + 1, rows[1][2]), rows[3]]
    table = spark.createDataFrame([("x", i, label, v, 1) for i, label, v in rows + odd + again], SCHEMA)
    got = hard_negatives(spark, table, F.col("vec_id") % 5 == 0, block=block).collect()
    assert sorted(tuple(r) for r in got) == mined_by_hand(rows)


def test_no_rows(spark):
    assert hard_negatives(spark, spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 2), (5, 1)])
def test_curve_visits_neighbours(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    position = hilbert_position(cells, bits)
    assert sorted(position.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(position)], axis=0)).sum(axis=1) == 1).all()
