"""Search for benchmark items inside documents.

A benchmark item can lie anywhere in a document, so it is compared with windows of its own
length. Only windows that share a word shingle with the item, in the same place, can be similar;
these are cut out. Windows and items get SimHash fingerprints of their weighted shingles. A
fingerprint is split into one block more than the radius, so that two fingerprints within it
agree in a block: a join on blocks finds them all. The exact similarity of the weighted shingles
decides. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.storage import broadcast_if_small, stored

#: Differing bits up to which two fingerprints are candidates. At a similarity of 0.8 some 13 of
#: 64 bits differ, with a standard deviation of 3.
RADIUS = 24


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _places(words: Column, size: Column) -> Column:
    """1-based places where a shingle of ``size`` words starts."""
    return F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))


def _hashes(words: Column, size: Column) -> Column:
    """A hash of every shingle, in order."""
    return F.transform(_places(words, size), lambda i: F.xxhash64(F.slice(words, i, size)))


def _weighted(words: Column, size: Column) -> Column:
    """The different shingles with their weights: the number of characters."""
    shingle = lambda i: F.slice(words, i, size)
    return F.array_distinct(
        F.transform(
            _places(words, size),
            lambda i: F.struct(F.xxhash64(shingle(i)).alias("h"), F.length(F.concat_ws("", shingle(i))).alias("w")),
        )
    )


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, x: total + x["w"])


def _fingerprint(shingles: Column) -> Column:
    """A bit is set if the shingles whose hash has it weigh more than the others."""

    def bit(found: Column, b: Column) -> Column:
        signed = F.aggregate(
            shingles, F.lit(0), lambda s, x: s + F.when(F.getbit(x["h"], b) == 1, x["w"]).otherwise(-x["w"])
        )
        return found.bitwiseOR(F.when(signed > 0, F.expr("1L")).otherwise(F.expr("0L")) * F.element_at(powers, b + 1))

    powers = F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)])
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def _blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint in radius + 1 blocks of bits, as (block number, bits)."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    parts = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    return F.explode(F.array(*parts))


def benchmark_matches(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    shingle: int = 5,
    similarity: float = 0.8,
    radius: int = RADIUS,
) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for every document that holds a benchmark item.

    ``similarity`` is the weight of the shingles that item and window share over the weight of
    the heavier of the two; the best window counts, ``first_word`` (from 0) is where it starts.
    Items with fewer words than a shingle are one shingle. Case and punctuation don't matter.
    Null and empty texts hold nothing and are held by nothing; rows with a null doc_id or item_id
    are left out; repeated rows count once; other columns are ignored.
    """
    items = benchmark.where("item_id is not null").select("item_id", words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(shingle)))
    items = items.withColumn("shingles", _weighted(F.col("words"), F.col("size")))
    items = stored(
        spark,
        items.select("item_id", "words", "size", "shingles", _fingerprint(F.col("shingles")).alias("print")).distinct(),
        "items",
    )
    spots = stored(
        spark,
        items.select(
            "item_id", "size", F.size("words").alias("n_words"),
            F.posexplode(_hashes(F.col("words"), F.col("size"))).alias("at", "h"),
        ),
        "item_shingles",
    )
    texts = docs.where("doc_id is not null").select("doc_id", words(F.col("text")).alias("words"))
    sizes = [r["size"] for r in items.select("size").distinct().collect()]  # ``shingle`` values at most
    found = None
    for size in sizes:
        hits = texts.select("doc_id", F.posexplode(_hashes(F.col("words"), F.lit(size))).alias("pos", "h")).join(
            broadcast_if_small(spots.where(F.col("size") == size).drop("size")), "h"
        )
        hits = hits.select("doc_id", "item_id", "n_words", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"))
        found = hits if found is None else found.union(hits)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, similarity double, first_word int")
    windows = stored(spark, found.distinct(), "windows")
    cut = texts.join(broadcast_if_small(windows), "doc_id").join(items.select("item_id", "size").distinct(), "item_id")
    cut = cut.select(
        "doc_id", "item_id", "start", "n_words", _weighted(F.slice("words", F.col("start") + 1, F.col("n_words")), F.col("size")).alias("shingles")
    )
    cut = stored(spark, cut.withColumn("print", _fingerprint(F.col("shingles"))), "window_prints")
    # An item's words are part of the key: two items with one id stay apart.
    keys = items.select("item_id", F.size("words").alias("n_words"), F.col("print").alias("item_print"), _blocks(F.col("print"), radius).alias("b"))
    near = (
        cut.select("doc_id", "item_id", "start", "n_words", "print", _blocks(F.col("print"), radius).alias("b"))
        .join(keys, ["item_id", "n_words", "b"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
        .select("doc_id", "item_id", "start", "n_words", "item_print")
        .distinct()
    )
    whole = items.select("item_id", F.size("words").alias("n_words"), F.col("print").alias("item_print"), F.col("shingles").alias("item"))
    shared = _weight(F.array_intersect("shingles", "item"))
    rows = near.join(cut.drop("print"), ["doc_id", "item_id", "start", "n_words"]).join(whole, ["item_id", "n_words", "item_print"])
    rows = rows.select("doc_id", "item_id", "start", (shared / F.greatest(_weight(F.col("shingles")), _weight(F.col("item")))).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("place"))).alias("best")
    rows = rows.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best)
    return rows.select("doc_id", "item_id", "best.similarity", (-F.col("best.place")).alias("first_word"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item. Rows with a null doc_id stay."""
    found = stored(spark, benchmark_matches(spark, docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
