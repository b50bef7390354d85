"""Mining phrases whose words occur together more often than apart.

Every word starts one window: the word and those that follow it in its piece of text, ``MOST``
words at most, padded with nulls. Only these longest windows are counted. A ROLLUP over their
columns adds up the counts of shorter and shorter beginnings, which are the counts of all shorter
phrases, since each occurrence of a phrase begins one window.

Nearly all windows are rare, so a window ends before the word that makes it rare for certain. Two
passes over the texts tell where: the first counts words and pairs in a fixed number of counters by
their hash, the second longer phrases whose pairs are all frequent. Phrases may share a counter, so
the counters only ever let too much through, never too little, and what is returned rests on exact
counts alone. With texts of many billion words, more counters save shuffling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.storage import stored
from carepath.llm.text_bytes import text_groups

#: Words of the longest phrases.
MOST = 4
#: Two to this power is the number of counters. Each task that counts holds them all, in a byte each;
#: their outcome, one bit each, goes to every worker.
COUNTERS = 28
#: The same for the counters that are added up together over all tasks.
SLICE = 19
#: Bytes of text worked through at a time.
GROUP = 1 << 20

BLANK, BREAK = 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = BLANK
KIND[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

WORDS = [f"w{i + 1}" for i in range(MOST)]
FACTOR = 0x9E3779B97F4A7C15


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of some texts: ``strings``, the row of their text, a hash of each with its
    language, and in ``follows`` whether the next word stands in the same piece of text."""

    def __init__(self, data: np.ndarray, at: np.ndarray, lang: np.ndarray):
        kind, text = KIND[data], LOWER[data]
        inside = np.concatenate(([False], kind == 0, [False]))
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True
        start = np.nonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))[0]
        end = np.nonzero(inside[1:-1] & (~inside[2:] | edge[1:]))[0] + 1
        self.row = np.searchsorted(at, start, "right") - 1
        piece = np.cumsum(kind == BREAK)[start] if len(start) else start
        self.follows = np.zeros(len(start), bool)
        self.follows[:-1] = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])
        size = end - start
        offsets = np.concatenate(([0], np.cumsum(size)))
        letters = text[inside[1:-1]]
        self.strings = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
        # A word's hash is a polynomial in its letters: a difference of sums, brought to a common power.
        with np.errstate(over="ignore"):
            powers = np.full(len(letters) + 1, FACTOR, np.uint64)
            powers[:1] = 1
            powers = np.cumprod(powers)
            back = np.full(len(letters) + 1, pow(FACTOR, -1, 1 << 64), np.uint64)
            back[:1] = 1
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * powers[:-1])))
            h = (sums[offsets[1:]] - sums[offsets[:-1]]) * np.cumprod(back)[offsets[:-1]]
            self.lang = lang[self.row]
            self.hash = _mixed(h + size.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + self.lang)

    def windows(self, known: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For windows of one to ``MOST`` words, which words start one that may be frequent, and a
        hash of each. ``known`` holds the bits of the counters for one and two words, then for
        three and four, as far as they are known."""
        n, window, pairs = len(self.hash), self.hash, np.zeros(0, bool)
        start = np.ones(n, bool)
        for size in range(1, MOST + 1):
            if size > 1:
                last = size - 2  # the last pair of the window starts so many words later
                after = (self.follows if size == 2 else pairs)[last:]
                start = start & np.concatenate((after, np.zeros(min(last, n), bool)))
                window = _mixed(window * np.uint64(FACTOR) + np.roll(self.hash, 1 - size))
            level = (size - 1) // 2
            if level < len(known):
                bits, at = known[level], window >> np.uint64(64 - (len(known[level]) * 8).bit_length() + 1)
                start = start & ((bits[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8)) & 128 > 0)
            if size == 2:
                pairs = start
            yield start, window


def _read(batch: pa.RecordBatch) -> Iterator[tuple[Words, pa.Array]]:
    langs = pc.fill_null(batch.column("lang"), "und")
    names = langs.dictionary_encode()
    known = pd.util.hash_array(np.array(names.dictionary.to_pylist(), object)) if len(names.dictionary) else np.empty(0, np.uint64)
    lang = known[names.indices.to_numpy()]
    for first, data, at in text_groups(batch, GROUP):
        yield Words(data, at, lang[first : first + len(at) - 1]), langs.slice(first, len(at) - 1)


def _bits(sent: Sequence[Broadcast]) -> list[np.ndarray]:
    return [np.frombuffer(s.value, np.uint8) for s in sent]


def _packed(total: np.ndarray, width: int, codec: pa.Codec) -> pa.RecordBatch:
    """The counters above zero, by slices: their gaps, one byte of all after the other, then their counts."""
    rows = []
    for part, counts in enumerate(total.reshape(-1, 1 << width)):
        at = np.flatnonzero(counts)
        if len(at):
            gaps = np.diff(at, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T
            rows.append((part, len(at), codec.compress(gaps.tobytes() + counts[at].tobytes(), asbytes=True)))
    part, size, counts = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(size, pa.int32()), pa.array(counts, pa.binary())], ["part", "size", "counts"])


def frequent_hashes(spark: SparkSession, texts: DataFrame, least: int, counters: int, known: Sequence[Broadcast]) -> bytes:
    """One bit for each counter, set if its phrases occur ``least`` times or more in all. Counts words
    and pairs, or with the bits of these ``known`` the phrases of three and four words.

    A task holds all counters, which stop at ``least``, and sends each of them once at most."""
    width, first = min(SLICE, counters), 2 * len(known)
    kind = np.min_scalar_type(least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, total = _bits(known), np.zeros(1 << counters, kind)
        for batch in batches:
            for words, _ in _read(batch):
                counted = islice(words.windows(bits), first, first + 2)
                every = np.concatenate([window[start] for start, window in counted]) >> np.uint64(64 - counters)
                found, times = np.unique(every.astype(np.uint32), return_counts=True)
                total[found] = np.minimum(total[found] + times, least)
        yield _packed(total, width, pa.Codec("zstd"))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec, part, total = pa.Codec("zstd"), -1, np.zeros(1 << width, np.int64)
        for batch in batches:
            for number, size, counts in zip(batch["part"], batch["size"], batch["counts"], strict=True):
                if number != part:
                    if part >= 0:
                        yield pd.DataFrame({"part": [part], "bits": [np.packbits(total >= least).tobytes()]})
                        total[:] = 0
                    part = number
                plain = codec.decompress(counts, size * (4 + kind.itemsize), asbytes=True)
                gaps = np.frombuffer(plain, np.uint8, 4 * size).reshape(4, size).T.copy().view("<u4")
                total[np.cumsum(gaps[:, 0])] += np.frombuffer(plain, kind, offset=4 * size)
        if part >= 0:
            yield pd.DataFrame({"part": [part], "bits": [np.packbits(total >= least).tobytes()]})

    counted = texts.mapInArrow(count, "part int, size int, counts binary")
    slices = counted.repartition("part").sortWithinPartitions("part").mapInPandas(add, "part int, bits binary")
    size = (1 << width) // 8
    bits = bytearray(size << (counters - width))
    for row in slices.collect():  # one bit for each counter, whatever the size of the texts
        bits[row.part * size : (row.part + 1) * size] = row.bits
    return bytes(bits)


def phrase_counts(spark: SparkSession, docs: DataFrame, least: int, counters: int = COUNTERS) -> DataFrame:
    """(lang, phrase, words, f): how often each phrase of up to ``MOST`` words occurs, if ``least``
    times or more, and in a row with 0 words how many words the language has."""
    texts = docs.select("lang", "text")
    known: list[Broadcast] = []
    for _ in range(2):
        known.append(spark.sparkContext.broadcast(frequent_hashes(spark, texts, least, counters, list(known))))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _bits(known)
        for batch in batches:
            for words, langs in _read(batch):
                n = len(words.hash)
                size, window = np.zeros(n, np.int64), _mixed(words.lang)  # rare words count for their language only
                for start, longer in words.windows(bits):
                    size += start
                    window = np.where(start, longer, window)
                _, at, times = np.unique(window, return_index=True, return_counts=True)
                at_size = size[at]
                columns = [
                    words.strings.take(pa.array(np.minimum(at + i, n - 1), mask=at_size <= i)).cast(pa.string()) for i in range(MOST)
                ]
                lang = langs.take(pa.array(words.row[at]))
                yield pa.RecordBatch.from_arrays([lang, *columns, pa.array(times)], ["lang", *WORDS, "n"])

    schema = f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long"
    longest = texts.mapInArrow(windows, schema).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    sums = longest.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("g"))
    # A sum over the first k words, the rest rolled up; a window shorter than k has a null there.
    phrase, words = F.concat_ws(" ", *WORDS), F.lit(MOST) - F.bit_count("g").cast("int")
    whole = F.lit(True)
    for k, word in enumerate(WORDS, 1):
        whole &= (words < k) | F.col(word).isNotNull()
    sums = sums.select("lang", phrase.alias("phrase"), words.alias("words"), "f", whole.alias("whole"))
    return sums.where((F.col("words") == 0) | (F.col("whole") & (F.col("words") > 0) & (F.col("f") >= least))).drop("whole")


def _wide(c: str) -> Column:
    return F.col(c).cast("decimal(38,0)")


def collocations(
    spark: SparkSession, docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, counters: int = COUNTERS
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most, of two to ``MOST`` words.

    ``docs`` has lang (null: ``und``) and text (null: empty); other columns are ignored. A to Z count
    as lower case. Phrases never cross ``.,;:!?`` or a line break. Where a phrase is cut in two, its
    score is two million times its count ``a`` over the counts ``l`` and ``r`` of the parts, rounded
    down; the cut with the lowest score counts, on a tie the first. Phrases that occur less than
    ``least`` times are left out, and those of whose occurrences a longer phrase has ``covered``
    percent or more. Returns (lang, rank, phrase, a, l, r, n, score), where n counts all words of the
    language; ties in score go to the higher count, then to the phrase that is first in byte order.
    """
    counts = stored(spark, phrase_counts(spark, docs, least, counters), "phrases")
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    known = counts.where("words > 0")
    phrases = known.where("words > 1").select("lang", "phrase", F.split("phrase", " ").alias("parts"), F.col("f").alias("a"))

    cut = F.explode(F.sequence(F.lit(1), F.size("parts") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "a", "parts", cut)
    cuts = cuts.withColumns({
        "head": F.array_join(F.slice("parts", F.lit(1), F.col("k")), " "),
        "tail": F.array_join(F.slice("parts", F.col("k") + 1, F.size("parts")), " "),
    })
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
    cuts = cuts.withColumn("wide_a", _wide("a")).withColumn("both", _wide("l") + _wide("r"))
    score = F.expr("cast(2000000 as decimal(10,0)) * cast(a as decimal(28,0)) div both").alias("score")
    lowest = F.min(F.struct(score, "k", "l", "r")).alias("c")
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), lowest)

    size = F.size("parts")
    inner = F.explode(F.expr(
        "flatten(transform(sequence(2, size(parts) - 1), s -> transform(sequence(1, size(parts) - s + 1), i -> array_join(slice(parts, i, s), ' '))))"
    )).alias("phrase")
    longer = phrases.where(size > 2).select("lang", inner, "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_wide("longer") * 100 < _wide("a") * covered)
    )
    best = Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("a"), F.asc("phrase"))
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "c.l", "c.r", "n", "c.score"
    )
