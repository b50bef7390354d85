from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from carepath.llm.lattice_dedup import STEPS, near_vectors, nearest_lattice_point

SCHEMA = "label int, embedding array<double>, vec_id long, key string"


def test_lattice_points_are_nearest():
    assert len(np.unique(STEPS, axis=0)) == 240 and set((STEPS**2).sum(axis=1)) == {8}
    x = np.random.default_rng(2).normal(size=(2000, 8)) * 3
    point = nearest_lattice_point(x)
    assert (nearest_lattice_point(point) == point).all()
    around = ((x[:, None] - point[:, None] - STEPS / 2) ** 2).sum(axis=2).min(axis=1)
    assert (((x - point) ** 2).sum(axis=1) <= around + 1e-9).all()


def made_up_vectors() -> dict[int, list[float | None] | None]:
    rng = np.random.default_rng(3)
    found = []
    for size, noise in product((1, 2, 3, 40), (0.0, 0.01, 0.03, 0.05)):
        centre = rng.normal(size=64)
        centre /= np.linalg.norm(centre)
        found += list(centre + rng.normal(size=(size, 64)) * noise)
    found += list(rng.normal(size=(300, 64)) * 1e-200)
    ids = rng.permutation(len(found) + 20) * 3
    out = dict(zip(ids.tolist(), [v.tolist() for v in found]))
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0], [2.0, 4.0]]
    return out | dict(zip(ids[len(found) :].tolist(), odd))


@pytest.mark.parametrize("part", [16, 1024])
def test_links_match_brute_force(spark, part):
    vectors = made_up_vectors()
    table = spark.createDataFrame([(1, v, i, "x") for i, v in vectors.items()] + [(1, [1.0], None, "x")], SCHEMA)
    got = {r.vec_id: r for r in near_vectors(spark, table, part=part).collect()}
    assert got.keys() == vectors.keys()
    whole = {i: np.array(v) for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = [i for i, v in whole.items() if len(v) == 64]
    unit = np.stack([whole[i] / np.abs(whole[i]).max() for i in ids])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = dict(zip(ids, near.sum(axis=1) - 1))
    pair = [i for i, v in vectors.items() if v and len(v) == 2]
    want |= {i: 1 for i in pair}
    assert all(got[i].n_links <= want.get(i, 0) for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.97 * sum(want.values())
    lone = [i for i in got if not want.get(i)]
    assert all(got[i].component_id == i and got[i].kept for i in lone)
    assert {got[i].component_id for i in pair} == {min(pair)}
    sure = unit @ unit.T >= 0.97
    for row, i in zip(sure, ids):
        assert {got[ids[j]].component_id for j in np.nonzero(row)[0]} == {got[i].component_id}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_empty_table(spark):
    assert near_vectors(spark, spark.createDataFrame([], SCHEMA)).collect() == []
