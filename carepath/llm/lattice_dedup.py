"""Near-duplicate vectors by lattice hashing.

Random projections map a vector to a few eight-dimensional points for each table, which are
rounded to the nearest points of the E8 lattice, the densest packing there is. Together these
are the vector's cell. Each table also probes the neighbouring cells that the vector lies closest
to. Vectors that share a cell in any table are compared by their exact cosine."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.llm.components import connected_components, star_labels
from carepath.llm.storage import stored
from carepath.llm.tiles import by_tile, first_meeting, groups, tiled

TABLES = 12
#: Lattice points in a cell; more of them make cells rarer.
POINTS = 2
#: Neighbouring cells probed in each table.
PROBES = 3
#: Length on a projected unit vector that counts as 1 in the lattice.
WIDTH = 1.6
#: Vectors of a part, when many share a cell.
PART = 1024


def _shortest_steps() -> np.ndarray:
    """The 240 steps from a lattice point to its neighbours, times two."""
    steps = [[0] * 8 for _ in range(112)]
    for step, ((i, j), (s, t)) in zip(steps, product(combinations(range(8), 2), product((2, -2), repeat=2)), strict=True):
        step[i], step[j] = s, t
    return np.array(steps + [s for s in product((1, -1), repeat=8) if s.count(-1) % 2 == 0], np.int64)


STEPS = _shortest_steps()


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row of eight numbers: whole numbers with an even sum, or all
    of them moved by a half."""

    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        off = y - point
        odd = np.nonzero(point.sum(axis=-1) % 2)
        worst = (*odd, np.abs(off).argmax(axis=-1)[odd])
        point[worst] += np.where(off[worst] >= 0, 1.0, -1.0)
        return point

    a, b = even(x), even(x - 0.5) + 0.5
    nearer = ((x - a) ** 2).sum(axis=-1) <= ((x - b) ** 2).sum(axis=-1)
    return np.where(nearer[..., None], a, b)


@lru_cache(maxsize=4)
def _projection(dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(dimension)
    project = rng.normal(size=(dimension, TABLES * POINTS * 8)) / WIDTH
    return project, rng.integers(1 << 62, size=(POINTS, 8)) * 2 + 1, rng.integers(1 << 62, size=(TABLES, 1))


def cell_keys(unit: np.ndarray) -> np.ndarray:
    """Hashes of the cells of unit vectors in all tables, own and probed: a row for each vector."""
    project, factors, salts = _projection(unit.shape[1])
    out = []
    for start in range(0, len(unit), 256):
        x = (unit[start : start + 256] @ project).reshape(-1, TABLES, POINTS, 8)
        point = nearest_lattice_point(x)
        own = ((2 * point).astype(np.int64) * factors).sum(axis=(-1, -2))
        closer = ((x - point) @ STEPS.T).reshape(len(x), TABLES, -1)  # the larger, the nearer the neighbour
        best = np.argpartition(-closer, PROBES, axis=-1)[..., :PROBES]
        moved = (STEPS[best % len(STEPS)] * factors[best // len(STEPS)]).sum(axis=-1)
        out.append((np.concatenate((own[..., None], own[..., None] + moved), axis=-1) ^ salts).reshape(len(x), -1))
    return np.concatenate(out) if out else np.empty((0, TABLES * (PROBES + 1)), np.int64)


def unit_vectors(x: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1, in double precision."""
    x = x / np.abs(x).max(axis=1, keepdims=True).astype(float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _encode(batches: Iterator[pd.DataFrame], number: str) -> Iterator[pd.DataFrame]:
    """(vec_id, vector, keys): the vector as bytes of the type ``number``, or null if it has no direction."""
    for batch in batches:
        vectors = [None if v is None else np.array(v, dtype=float) for v in batch["embedding"]]  # a null is NaN
        with np.errstate(all="ignore"):
            norms = np.array([0.0 if v is None or not np.isfinite(v).all() else np.linalg.norm(v / (np.abs(v).max(initial=0) or 1)) for v in vectors])
        found: list[bytes | None] = [None] * len(batch)
        keys: list[np.ndarray | None] = [None] * len(batch)
        sizes = np.array([0 if v is None else len(v) for v in vectors])
        for size in np.unique(sizes[norms > 0]):
            at = np.nonzero((norms > 0) & (sizes == size))[0]
            x = np.stack([vectors[i] for i in at])
            for i, v, k in zip(at, x.astype(number), cell_keys(unit_vectors(x)), strict=True):
                found[i], keys[i] = v.tobytes(), np.unique(k)
        yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": found, "keys": keys})


def near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.9, part: int = PART) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    n_links counts the other vectors found with that cosine or more; component_id is the smallest
    vec_id reachable over links, kept tells whether it is the vector's own. Vectors that are null,
    zero or hold a null or non-finite number link with nothing, nor do vectors of different
    lengths. Equal vectors are compared once. Rows with a null vec_id are left out, other columns
    ignored; rows that repeat a vec_id count as several vectors.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding")
    single = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType())
    number = "<f4" if single else "<f8"
    rows = stored(spark, rows.mapInPandas(partial(_encode, number=number), "vec_id long, vector binary, keys array<long>"), "vectors")
    first = F.min(F.struct(F.col("vec_id").alias("id"), "keys")).alias("first")
    different = rows.where("vector is not null").groupBy("vector").agg(first, F.count("*").alias("copies"))
    different = stored(spark, different.select("first.*", "vector", "copies"), "different_vectors")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in groups(batches):
            unit = unit_vectors(np.frombuffer(b"".join(tile["vector"]), number).reshape(len(tile["id"]), -1))
            near = unit @ unit.T >= cosine
            if tile["part_a"][0] != tile["part_b"][0]:
                near &= tile["part"][:, None] != tile["part"]
            np.fill_diagonal(near, False)
            if near.any():
                near &= first_meeting(list(tile["keys"]), tile["key"][0])
                root = star_labels(len(near), *np.nonzero(near))
                links = near @ tile["copies"]
                found = links > 0
                yield pd.DataFrame({"id": tile["id"], "links": links, "root": tile["id"][root]})[found]

    dealt = tiled(different.select("id", F.explode("keys").alias("key")), part).join(different, "id")
    dealt = dealt.withColumn("keys", F.filter("keys", lambda k: k < F.col("key")))  # all that first_meeting needs
    found = stored(spark, by_tile(dealt).mapInPandas(compare, "id long, links long, root long"), "near_vectors")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups_ = connected_components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = different.select("id", "vector", "copies").join(links, "id", "left").join(groups_, "id", "left")
    out = rows.select("vec_id", "vector").join(known, "vector", "left")
    component = F.coalesce("component_id", "id", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
