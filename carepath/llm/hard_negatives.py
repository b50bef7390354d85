"""Mining hard negatives: for pairs of an anchor and a similar vector of its label, vectors of other
labels that are nearly as similar.

Vectors are stored in blocks along a Hilbert curve, so that a block holds vectors close to each
other. Beside each block stand the smallest and the largest value of each dimension. By interval
arithmetic they bound the products of an anchor with all vectors of the block, and only blocks
where a wanted product may lie are read for it. All products are whole numbers and exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.storage import stored

#: Vectors in a block, and blocks or anchors that are weighed against each other at a time.
BLOCK, PAGE = 1024, 4096
#: Dimensions that order the vectors, and bits of each.
CURVE, BITS = 16, 4
LARGEST = np.iinfo(np.int64).max

ANCHORS = "id long, label long, vector array<long>, windows array<struct<number:int,low:long,high:long>>"


def hilbert_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where cells (a row of whole numbers of ``bits`` bits each) lie along the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(flip, below, swap)
            if axis is not x[0]:
                axis ^= np.where(flip, 0, swap)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    out = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            out = (out << np.uint64(1)) | (axis >> bit & 1).astype(np.uint64)
    return out


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = vectors.str.len().to_numpy(dtype=int)
    out = np.zeros((len(vectors), max(width, sizes.max(initial=0))), np.int64)
    if len(vectors):
        out[np.arange(out.shape[1]) < sizes[:, None]] = np.concatenate(vectors.to_list())
    return out


def _packed(matrix: np.ndarray) -> bytes:
    """A matrix of whole numbers in as few bytes each as they need; the first byte tells how many."""
    top = max(-int(matrix.min(initial=0)), int(matrix.max(initial=0)))
    size = next(s for s in (1, 2, 4, 8) if top < 1 << (8 * s - 1) or s == 8)
    return bytes([size]) + matrix.astype(f"<i{size}").tobytes()


def _unpacked(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).reshape(rows, -1).astype(np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; those beyond 64 bits are held at the limit."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    longest = [np.square(m.astype(float)).sum(axis=1).max(initial=0) for m in (a, b)]
    if max(longest) < 1 << 52:  # every sum on the way is a whole number that a double holds
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), -LARGEST, LARGEST).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` highest allowed scores of each row; ties go to the smaller id."""
    if scores.shape[1] > most:
        held = np.where(allowed, scores, -LARGEST - 1)
        allowed = allowed & (held >= np.partition(held, -most, axis=1)[:, -most, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    return row[nth < most], column[nth < most]


def _blocks(spark: SparkSession, vectors: DataFrame, size: int) -> DataFrame:
    """The vectors in blocks of one label each, in the order of the Hilbert curve, as Parquet."""
    ends = [f(F.get("vector", F.lit(i))).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(CURVE)]
    found = np.array([x or 0 for x in vectors.agg(*ends).first()], float).reshape(2, -1)
    low, step = found[0], np.maximum(found[1] - found[0], 1) / (1 << BITS)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            head = _matrix(batch["vector"].str[:CURVE], CURVE)
            cells = np.clip((head - low) / step, 0, (1 << BITS) - 1)
            yield batch.assign(curve=(hilbert_position(cells, BITS) >> np.uint64(1)).astype(np.int64))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, number = None, 0
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            label = rest["label"].to_numpy()
            cuts = [0, *(np.nonzero(np.diff(label))[0] + 1).tolist(), len(rest)]
            start = 0
            for a, b in zip(cuts, cuts[1:], strict=False):
                for start in range(a, b, size):
                    if start + size < b or b < len(rest):
                        yield block(rest[start : min(start + size, b)], number)
                        number += 1
            rest = rest[start:]
        if rest is not None and len(rest):
            yield block(rest, number)

    def block(rows: pd.DataFrame, number: int) -> pd.DataFrame:
        matrix = _matrix(rows["vector"])
        return pd.DataFrame({
            "block": [(int(rows["task"].iloc[0]) << 32) + number], "label": rows["label"].iloc[:1].to_numpy(),
            "ids": [rows["vec_id"].to_numpy()], "anchors": [rows["anchor"].to_numpy()],
            "vectors": [_packed(matrix)], "low": [matrix.min(axis=0)], "high": [matrix.max(axis=0)],
        })

    placed = vectors.mapInPandas(place, "vec_id long, label long, vector array<long>, anchor boolean, curve long")
    in_order = placed.repartitionByRange("label", "curve").sortWithinPartitions("label", "curve", "vec_id")
    in_order = in_order.drop("curve").withColumn("task", F.spark_partition_id())
    schema = "block long, label long, ids array<long>, anchors array<boolean>, vectors binary, low array<long>, high array<long>"
    return stored(spark, in_order.mapInPandas(pack, schema), "vector_blocks")


def _anchors(blocks: DataFrame, most: int) -> DataFrame:
    """Every anchor with the least product that can be among its ``most`` highest ones: the last of
    those within its own block."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                at = np.nonzero(row.anchors)[0]
                if not len(at):
                    continue
                matrix = _unpacked(row.vectors, len(row.ids))
                scores = products(matrix[at], matrix)
                others = np.ones(scores.shape, bool)
                others[np.arange(len(at)), at] = False
                low = np.full(len(at), -LARGEST)
                if len(row.ids) > most:
                    low = np.partition(np.where(others, scores, -LARGEST), -most, axis=1)[:, -most]
                windows = [[{"number": 0, "low": x, "high": LARGEST}] for x in low.tolist()]
                yield pd.DataFrame({"id": row.ids[at], "label": row.label, "vector": list(matrix[at]), "windows": windows})

    return blocks.mapInPandas(find, ANCHORS)


def _search(anchors: DataFrame, blocks: DataFrame, same_label: bool, most: int) -> DataFrame:
    """(id, number, other, score): for each window of each anchor the ``most`` highest products
    within it, among the other vectors of the same label or those of different ones."""
    pages, chunks = (max(1, -(-t.count() // PAGE)) for t in (blocks, anchors))
    count = anchors.select(F.max(F.size("windows"))).first()[0] or 0

    def choose(asking: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"block": [], "ids": [], "vectors": [], "bounds": []})
        if not len(asking) or not len(zones):
            return out
        vectors = _matrix(asking["vector"])
        low, high = _matrix(zones["low"]), _matrix(zones["high"])
        width = min(vectors.shape[1], low.shape[1])
        a, low, high = vectors[:, :width].astype(float), low[:, :width].T.astype(float), high[:, :width].T.astype(float)
        up, down = np.maximum(a, 0), np.minimum(a, 0)
        slack = np.abs(a) @ np.maximum(np.abs(low), np.abs(high)) * 1e-12  # for sums that a double rounds
        most_, least = up @ high + down @ low + slack, up @ low + down @ high - slack
        bounds = np.zeros((len(asking), count, 2), np.int64)
        bounds[..., 0], bounds[..., 1] = 1, 0  # no window
        for i, windows in enumerate(asking["windows"]):
            for w in windows:
                bounds[i, w["number"]] = w["low"], w["high"]
        needed = np.zeros(most_.shape, bool)
        for n in range(count):
            start, end = bounds[:, n, 0, None], bounds[:, n, 1, None]
            needed |= (start <= end) & (most_ >= start) & (least <= end)
        needed &= (asking["label"].to_numpy()[:, None] == zones["label"].to_numpy()) == same_label
        rows = []
        for block, wanted in zip(zones["block"], needed.T, strict=True):
            if wanted.any():
                rows.append((block, asking["id"].to_numpy()[wanted], _packed(vectors[wanted]), bounds[wanted].tobytes()))
        return pd.DataFrame(rows, columns=out.columns) if rows else out

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                scores = products(_unpacked(row.vectors, len(row.ids)), _unpacked(row.block_vectors, len(row.block_ids)))
                bounds = np.frombuffer(row.bounds, np.int64).reshape(len(row.ids), count, 2)
                other = row.ids[:, None] != row.block_ids
                for n in range(count):
                    allowed = other & (scores >= bounds[:, n, 0, None]) & (scores <= bounds[:, n, 1, None])
                    a, b = best(scores, row.block_ids, allowed, most)
                    yield pd.DataFrame({"id": row.ids[a], "number": n, "other": row.block_ids[b], "score": scores[a, b]})

    every_page = F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page")
    every_chunk = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk")
    asking = anchors.select("*", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), every_page)
    zones = blocks.select("block", "label", "low", "high", F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int").alias("page"), every_chunk)
    asked = asking.groupBy("page", "chunk").cogroup(zones.groupBy("page", "chunk")).applyInPandas(
        choose, "block long, ids array<long>, vectors binary, bounds binary"
    )
    read = blocks.select("block", F.col("ids").alias("block_ids"), F.col("vectors").alias("block_vectors"))
    found = asked.join(read, "block").mapInPandas(score, "id long, number int, other long, score long")
    first = Window.partitionBy("id", "number").orderBy(F.desc("score"), "other")
    return found.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= most)


def hard_negatives(
    spark: SparkSession, vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
    from_percent: int = 50, to_percent: int = 95, scale: int = 256, block: int = BLOCK,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``anchor`` tells by vec_id which rows are anchors.
    Numbers are multiplied by ``scale`` and rounded down; a score is the inner product with the
    anchor, ties go to the smaller vec_id. An anchor's positives are the highest-scoring other rows
    of its label. The negatives of a pair are the highest-scoring rows of other labels whose score
    is within the given percentages of the positive's. Where there are fewer, all are returned.

    Rows with a null vec_id, label or vector, or a null or non-finite number take no part. Of rows
    that repeat a vec_id the one with the smallest label, then vector, counts. A shorter vector
    counts as filled up with zeros. Scores beyond 64 bits are held at the limit. Other columns are
    ignored.
    """
    number = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")
    rows = vectors.where(number & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole
    )
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.*")
    rows = stored(spark, rows.withColumn("anchor", F.coalesce(anchor, F.lit(False))), "whole_vectors")
    blocks = _blocks(spark, rows, block)

    anchors = stored(spark, _anchors(blocks, positives), "anchors")
    close = stored(spark, _search(anchors, blocks, True, positives), "positives")
    wide = F.col("score").cast("decimal(28,0)")
    window = F.struct(
        (F.col("nth") - 1).alias("number"),
        F.ceil(wide * from_percent / 100).cast("long").alias("low"), F.floor(wide * to_percent / 100).cast("long").alias("high"),
    )
    windows = close.where("score >= 0").groupBy("id").agg(F.collect_list(window).alias("windows"))
    asking = stored(spark, anchors.drop("windows").join(windows, "id"), "windows")
    far = _search(asking, blocks, False, negatives)
    pairs = close.select("id", (F.col("nth") - 1).alias("number"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(pairs, ["id", "number"]).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("nth").alias("rank"), F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
