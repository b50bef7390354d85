"""Removal of lines that repeat across a corpus, exactly or within one edit.

Exact repeats are found by a hash of the line. Near repeats are found through their deletion
neighbourhood: a line emits the hash of every text that is left when one character goes, and
two lines are within one edit only if they share such a text or one of them is one. Candidates
are checked by their edit distance. The bound is one character inserted, deleted or replaced.

Emitting a key for each character of each line would dwarf the corpus. Two lines within one
edit share their first or their last half, so only lines that share a half with a different
line emit keys, and only for characters in the other half. That loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.storage import broadcast_if_small, stored

#: Shorter lines are compared exactly only: one character may change their meaning.
SHORTEST_NEAR = 20
#: An odd base of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: A line's place as one number: doc_id * LINES + position.
LINES = 1 << 31


def deletion_keys(line: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """Hashes of the line without its i-th character, start <= i < end: with i as part of the
    hash, and without it; and the hash of the whole line."""
    points = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(len(points), BASE, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(points * powers)))
    left = sums[start:end] + (sums[-1] - sums[start + 1 : end + 1]) * np.uint64(INVERSE)
    at = np.arange(start, end, dtype=np.uint64)
    return _mix(left ^ _mix(at + np.uint64(1))), _mix(left), _mix(sums[-1:])[0]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _halves(line: Column) -> dict[str, Column]:
    """Hashes of the halves that a line may share with one at most one character longer or shorter."""
    size = F.length(line)
    found = {}
    for name, half in (("even", F.floor(size / 2)), ("odd", F.floor((size - 1) / 2))):
        half = half.cast("int")
        fits = size >= SHORTEST_NEAR - 1
        if name == "odd":
            fits = fits & (size % 2 == 0)  # else the same half
        found[f"first_{name}"] = F.when(fits, F.xxhash64(F.lit(1), half, F.substring(line, 1, half)))
        found[f"last_{name}"] = F.when(fits, F.xxhash64(F.lit(2), half, F.substring(line, size - half + 1, half)))
    return found


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Every different line that isn't blank, with the place where it stands first."""
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line")
    )
    lines = lines.withColumn("line", F.trim("line")).where("line != ''")
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(LINES).cast("decimal(11,0)") + F.col("pos")
    halves = _halves(F.col("line"))
    return (
        lines.select(
            F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"), *[c.alias(n) for n, c in halves.items()],
            place.cast("decimal(38,0)").alias("place"),
        )
        .groupBy("h1", "h2")  # 96 bits
        .agg(F.min("place").alias("place"), *[F.first(n).alias(n) for n in halves])
    )


def _with_doc(table: DataFrame) -> DataFrame:
    """Add doc_id and pos, the two parts of ``place``."""
    return table.withColumn("pos", F.expr(f"cast(pmod(place, {LINES}) as int)")).withColumn(
        "doc_id", F.expr(f"(place - pos) div {LINES}")
    )


def _near_repeats(spark: SparkSession, docs: DataFrame, lines: DataFrame) -> DataFrame:
    """(place) of the lines that have an earlier one within one edit."""
    halves = lines.select(
        "place", "h1",
        F.explode(F.array(*[F.struct(F.col(n).alias("half"), F.lit(n.startswith("first")).alias("first"))
                            for n in lines.columns if n.startswith(("first", "last"))])).alias("x"),
    ).select("place", "h1", "x.*").where("half is not null")
    shared = halves.groupBy("half").agg(F.min("h1").alias("a"), F.max("h1").alias("b")).where("a != b").select("half")
    some = halves.join(shared, "half", "left_semi").groupBy("place").agg(
        F.max("first").alias("share_first"), F.max(~F.col("first")).alias("share_last")
    )
    wanted = stored(spark, _with_doc(some), "near_lines")
    texts = docs.select("doc_id", F.split("text", "\n").alias("lines")).join(broadcast_if_small(wanted), "doc_id")
    texts = stored(
        spark,
        texts.select("place", "share_first", "share_last", F.trim(F.col("lines")[F.col("pos")]).alias("line"))
        .where("line is not null").dropDuplicates(["place"]),
        "near_texts",
    )

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, first, last, line in batch.itertuples(index=False):
                half, size = (len(line) - 1) // 2, len(line)
                start, end = (0 if last else half), (size if first else size - half)
                replaced, shorter, whole = deletion_keys(line, start, end)
                keys = np.concatenate((replaced, shorter, [whole])).view(np.int64)
                kind = np.repeat(np.array([0, 1, 2], np.int8), (len(replaced), len(shorter), 1))
                yield pd.DataFrame({"key": keys, "kind": kind, "place": place})

    keys = stored(
        spark,
        texts.select("place", "share_first", "share_last", "line").mapInPandas(
            emit, "key long, kind byte, place decimal(38,0)"
        ),
        "deletions",
    )
    # Lines that differ in one and the same character are all within one edit of each other: the
    # earliest of them stands for all.
    replaced = keys.where("kind = 0").select("key", "place")
    earliest = replaced.groupBy("key").agg(F.min("place").alias("other"), F.count("*").alias("n")).where("n > 1")
    pairs = replaced.join(earliest, "key").select("place", "other")
    whole = keys.where("kind = 2").select("key", F.col("place").alias("other"))
    pairs = pairs.union(keys.where("kind = 1").join(whole, "key").select("place", "other"))
    pairs = pairs.where("place != other").select(
        F.greatest("place", "other").alias("place"), F.least("place", "other").alias("other")
    ).distinct()
    line = texts.select("place", "line")
    near = pairs.join(line, "place").join(line.toDF("other", "other_line"), "other")
    near = near.where(F.greatest(F.length("line"), F.length("other_line")) >= SHORTEST_NEAR)
    return near.where(F.levenshtein("line", "other_line", 1).between(0, 1)).select("place").distinct()


def drop_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with only the first of all lines that are equal or within one edit of each other.

    Lines end at \\n and are compared without blanks around them. First is the line in the lowest
    doc_id, then the one nearest the start. A line goes if any earlier line is near enough, kept
    or not. Lines under 20 characters are compared exactly. Every document stays: one without a
    line of its own gets an empty text, blank lines stay beside others. Null texts stay null; rows
    with a null doc_id stay as they are and aren't compared; repeated rows count as one document.
    """
    lines = stored(spark, _distinct_lines(docs), "lines")
    near = stored(spark, _near_repeats(spark, docs, lines), "near_repeats")
    kept = _with_doc(lines.select("place").join(near, "place", "left_anti"))
    kept = kept.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_list("pos").alias("__kept"))  # a document's lines

    @F.pandas_udf("string")
    def rebuild(text: pd.Series, kept: pd.Series) -> pd.Series:
        return pd.Series([_kept_text(t, k) for t, k in zip(text, kept, strict=True)], dtype=object)

    text = F.when(F.col("doc_id").isNull(), F.col("text")).otherwise(rebuild("text", "__kept"))
    joined = docs.join(kept, F.col("doc_id") == F.col("__id"), "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])


def _kept_text(text: str | None, kept: np.ndarray | None) -> str | None:
    if text is None:
        return None
    if kept is None or not len(kept):
        return ""
    lines = text.split("\n")
    if len(kept) == len(lines):
        return text
    stay = set(kept.tolist())
    return "\n".join(line for i, line in enumerate(lines) if i in stay or not line.strip(" "))
