"""Near-duplicate documents by SimHash, compared exactly in tiles.

Every document gets a 64-bit fingerprint of its word shingles. Distinct fingerprints are laid
out in tiles of equal population count; tile pairs whose counts differ by more than the radius
can hold no pair within it and are skipped, all others are compared with exclusive-or and bit
counts. The comparison is exact: it finds every pair of fingerprints within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.components import LinkForest, connected_components
from carepath.llm.storage import stored

#: Fingerprints in one tile (8 bytes each).
TILE = 65_536
#: Fingerprint pairs compared at once in a task (9 bytes each).
CHUNK = 1 << 18


def simhash(text: str | None, shingle: int = 4) -> int:
    """Unsigned 64-bit fingerprint of the text's word shingles, repeats included.

    Words lie between ASCII white space, A-Z are lower-cased. A text with fewer words than
    ``shingle`` is one shingle; one without words has fingerprint 0. A bit is set if it is set
    in over half of the shingle hashes (XXH64, seed 42).
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[shingle - 1 :].tolist(), strict=True)],
        dtype="<u8",
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp): the fingerprint of every document as a signed bigint."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fp = np.array([simhash(t, shingle) for t in b["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": fp.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, fp long")


def _quarters(fp: np.ndarray) -> np.ndarray:
    """Population counts of the four 16-bit parts."""
    return np.bitwise_count(fp.view(np.uint16).reshape(-1, 4)).astype(np.int16)


def link_tiles(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(fp, root) for the fingerprints of two tiles that lie within ``radius`` bits of another:
    links that connect the same fingerprints as all pairs within the radius do.

    Inside a tile, fingerprints are sorted into runs of equal population counts of their
    quarters; runs whose counts differ by more than the radius in total are skipped as well.
    """
    a, b = np.unique(a), np.unique(b)
    qa, qb = _quarters(a), _quarters(b)
    runs_a, of_a = np.unique(qa, axis=0, return_inverse=True)
    runs_b, of_b = np.unique(qb, axis=0, return_inverse=True)
    in_a, in_b = np.argsort(of_a.ravel(), kind="stable"), np.argsort(of_b.ravel(), kind="stable")
    a, b = a[in_a], b[in_b]
    start_a = np.concatenate(([0], np.cumsum(np.bincount(of_a.ravel()))))
    size_b = np.bincount(of_b.ravel())
    forest = LinkForest(len(a) + len(b))
    for r, run in enumerate(runs_a):
        near = np.abs(runs_b - run).sum(axis=1) <= radius
        if not near.any():
            continue
        at_b = np.nonzero(np.repeat(near, size_b))[0]
        other = b[at_b]
        step = max(1, CHUNK // len(other))
        for i in range(start_a[r], start_a[r + 1], step):
            part = a[i : min(i + step, start_a[r + 1])]
            u, v = np.nonzero(np.bitwise_count(part[:, None] ^ other[None, :]) <= radius)
            forest.add(u + i, at_b[v] + len(a))
    both = np.concatenate((a, b))
    root = both[forest.labels()]
    linked = both != root
    return both[linked], root[linked]


def fingerprint_links(spark: SparkSession, prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """(a, b): links between distinct fingerprints (column ``fp``), with the same components as
    all pairs within ``radius`` bits."""
    sized = prints.select("fp", F.bit_count("fp").alias("ones"))
    sizes = {r["ones"]: r["count"] for r in sized.groupBy("ones").count().collect()}  # 65 rows at most
    if not sizes:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b"))
    parts = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, -(-n // tile))])
    tiles = stored(
        spark,
        sized.withColumn("part", F.pmod(F.xxhash64("fp"), parts[F.col("ones")]).cast("int"))
        .groupBy("ones", "part")
        .agg(F.collect_list("fp").alias("fps")),  # about ``tile`` fingerprints
        "tiles",
    )
    ids = tiles.select("ones", "part")
    pairs = (
        ids.withColumn("ones2", F.explode(F.sequence("ones", F.col("ones") + radius)))
        .join(ids.select(F.col("ones").alias("ones2"), F.col("part").alias("part2")), "ones2")
        .where("ones < ones2 or part <= part2")
    )
    pairs = pairs.join(tiles, ["ones", "part"]).join(
        tiles.select(F.col("ones").alias("ones2"), F.col("part").alias("part2"), F.col("fps").alias("fps2")),
        ["ones2", "part2"],
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x, y in zip(batch["fps"], batch["fps2"], strict=True):
                a, b = link_tiles(np.asarray(x).view(np.uint64), np.asarray(y).view(np.uint64), radius)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return pairs.select("fps", "fps2").repartition(n).mapInPandas(compare, "a long, b long")


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, shingle: int = 4, radius: int = 4, tile: int = TILE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    fingerprint: 16 hex digits. component_id: the smallest doc_id reachable over fingerprints
    that differ in ``radius`` bits or fewer, the document itself included. Null and empty texts
    have fingerprint 0 and link like any other; rows with a null doc_id are left out; extra
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    prints = stored(spark, fingerprints(docs.where("doc_id is not null"), shingle), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(spark, first, radius, tile)
    groups = connected_components(spark, links).select(F.col("id").alias("fp"), F.col("component_id").alias("root"))
    named = first.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(lowest, "root").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Of rows that repeat a doc_id one stays. Rows without a doc_id can't be told apart and all stay.
    """
    kept = near_duplicate_groups(spark, docs, shingle, radius).where("doc_id = component_id").select("doc_id")
    one_each = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.select(*docs.columns).union(docs.where("doc_id is null"))
