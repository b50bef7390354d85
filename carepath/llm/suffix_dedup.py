"""Removing long strings that occur more than once, byte by byte and exactly.

Every string of ``length`` bytes has an anchor: of the ``ANCHOR``-byte strings inside it, the one
with the smallest hash. Strings in a row that share an anchor form a fragment. Equal strings have
equal anchors, so a fragment whose anchor stands nowhere else repeats nothing, and equal fragments
repeat as a whole: both are told by counting hashes. The other fragments share an anchor, but not
all of their text. Their texts go to shards by anchor. Each shard gets a suffix array, refined as by
Larsson and Sadakane, and Kasai's common prefixes of neighbours, which show the strings that repeat.
The fragments of a frequent anchor fill several shards. These are merged: the strings of each are
looked up in the others by binary search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.storage import stored
from carepath.llm.text_bytes import text_groups

ANCHOR = 128
#: Bytes of text in a shard.
SHARD = 2_000_000
#: Bytes hashed at a time. Positions must fit the lower 24 bits of an anchor's hash.
GROUP = 1 << 18
#: Ranges of hashes among which the strings of frequent anchors are dealt for merging.
RANGES = 4096

KEY = ["key", "key2"]
FRAGMENT = "key long, key2 int, first long, last long, anchor long, fragment long"


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their two parts."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """For every position the eight bytes from there, as one number; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    out = np.empty(len(data) + 8, np.uint64)
    for shift in range(8):
        part = padded[shift : shift + (len(data) + 8 - shift) // 8 * 8].view("<u8")
        out[shift::8][: len(part)] = part
    return out[: len(data)]


def string_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, at least 8 and growing, the hashes of all strings of that many bytes."""
    out, size, h = [], 8, eight_bytes(data)
    h = h[: max(0, len(data) - 7)]
    for wanted in sizes:
        while size < wanted:
            step = min(size, wanted - size)
            h = _joined(h[: max(0, len(h) - step)], h[step:])
            size += step
        out.append(h)
    return out


def _fragments(data: np.ndarray, at: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The fragments of texts, as the first and last start of their strings, the hash of the anchor
    and that of the fragment."""
    starts = len(data) - length + 1
    long = np.diff(at) >= length
    if starts <= 0 or not long.any():
        return (np.empty(0, np.int64),) * 4
    edges = np.zeros(starts + 1, np.int8)
    edges[at[:-1][long]] += 1
    edges[at[1:][long] - length + 1] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    anchors, whole = string_hashes(data, (anchor, length))
    place = np.uint64((1 << 24) - 1)
    least = (anchors & ~place) | np.arange(len(anchors), dtype=np.uint64)
    span, width = 1, length - anchor + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    chosen = (least & place).astype(np.int64)
    new = np.ones(starts, bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | ~inside[:-1]
    first = np.nonzero(new & inside)[0]
    end = np.ones(starts, bool)
    end[:-1] = new[1:] | ~inside[1:]
    last = np.nonzero(end & inside)[0]
    # A fragment is shorter than two strings, so that its first and last string cover it.
    text = _joined(whole[first], whole[last]) + (last - first).astype(np.uint64)
    return first, last, anchors[chosen[first]].view(np.int64), text.view(np.int64)


def _pieces(data: np.ndarray, at: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A long text in pieces that share ``length`` - 1 bytes, so that each string is in one of them."""
    step = 32 * GROUP
    if len(data) <= step:
        yield 0, data, at
        return
    for start in range(0, max(1, len(data) - length + 1), step):
        piece = data[start : start + step + length - 1]
        yield start, piece, np.array([0, len(piece)])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All positions in the order of the text from there. Positions still alike are sorted again by
    the rank of what follows, twice as far each time; the others are left alone."""
    n = len(data)
    words = eight_bytes(data).byteswap()
    order = np.argsort(words)
    rank = np.zeros(n, np.int64)

    def ranked(places: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Give positions in the order of their keys the first slot of their equals; returns those that have equals."""
        new = np.ones(len(keys) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        rank[places] = slots[np.nonzero(new[:-1])[0]][np.cumsum(new[:-1]) - 1] + 1
        alike = ~(new[:-1] & new[1:])
        return places[alike], slots[alike]

    places, slots = ranked(order, words[order], np.arange(n))
    size = 8
    while len(places):
        after = places + size
        follows = np.where(after < n, rank[np.minimum(after, n - 1)], n - after)  # of two that end, the shorter is first
        keys = rank[places] * (n + 1 + size) + size + follows
        by_key = np.argsort(keys)
        places = places[by_key]
        order[slots] = places
        places, slots = ranked(places, keys[by_key], slots)
        size *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, lane: int = 64) -> np.ndarray:
    """For each place in a suffix array, the bytes shared with the place before, ``most`` at most.

    Kasai's method: one position further in the text, at most one byte less is shared. Stretches
    of ``lane`` positions are worked through side by side."""
    n = len(data)
    words = np.concatenate((eight_bytes(data), np.zeros(most + 8, np.uint64)))
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    lanes = np.arange(0, n, lane)
    known = np.zeros(len(lanes), np.int64)
    for step in range(lane):
        here = lanes + step
        here = here[here < n]
        other = before[here]
        known = np.maximum(known[: len(here)] - 1, 0)
        known[other < 0] = 0
        going = np.nonzero((other >= 0) & (known < most))[0]
        while len(going):
            differ = words[here[going] + known[going]] ^ words[other[going] + known[going]]
            lowest = differ & (~differ + np.uint64(1))
            more = np.where(differ == 0, 8, np.frexp(lowest.astype(float))[1] - 1 >> 3)
            known[going] += more
            going = going[(more == 8) & (known[going] < most)]
        known = np.minimum(known, most)
        shared[here] = known
    shared = np.minimum(shared, n - np.maximum(np.arange(n), before))  # zeros after the end are not text
    return shared[order]


def _shard_strings(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the strings of a shard's fragments: the number of their fragment, their start in it, a
    number shared by equal strings, and their place in the shard."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    order = suffix_array(data)
    kind = np.empty(len(data), np.int64)
    kind[order] = np.cumsum(common_prefixes(data, order, length) < length)
    count = sizes - length + 1
    fragment = np.repeat(np.arange(len(texts)), count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    place = starts[fragment] + offset
    return fragment, offset, kind[place], place


def _spans(fragments: pd.DataFrame, fragment: np.ndarray, offset: np.ndarray) -> pd.DataFrame:
    """(key, key2, first, last) of strings given in order, those in a row as one."""
    new = np.ones(len(fragment) + 1, bool)
    new[1:-1] = (np.diff(fragment) != 0) | (np.diff(offset) != 1)
    first, last = np.nonzero(new[:-1])[0], np.nonzero(new[1:])[0]
    rows = fragments.iloc[fragment[first]]
    start = rows["first"].to_numpy()
    return pd.DataFrame({
        "key": rows["key"].to_numpy(), "key2": rows["key2"].to_numpy(),
        "first": start + offset[first], "last": start + offset[last],
    })


def repeated_strings(
    spark: SparkSession, docs: DataFrame, length: int = 400, anchor: int = ANCHOR, shard: int = SHARD
) -> DataFrame:
    """(key, key2, spans): for every different row (doc_id, text) that holds repeats, the ranges
    (first, last) of starts of ``length``-byte strings that also start elsewhere. The keys are
    those of ``keyed``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in KEY]
            for row, data, at in text_groups(batch, GROUP):
                for start, piece, cuts in _pieces(data, at, length):
                    first, last, name, text = _fragments(piece, cuts, length, anchor)
                    doc = np.searchsorted(cuts, first, "right") - 1
                    shift = start - cuts[doc]
                    columns = [k[row + doc] for k in keys] + [first + shift, last + shift, name, text]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*KEY, "first", "last", "anchor", "fragment"])

    found = stored(spark, keyed(docs).mapInArrow(find, FRAGMENT), "fragments")
    different = stored(spark, found.groupBy("anchor", "fragment").agg(
        F.count("*").alias("copies"), *[F.first(c).alias(c) for c in (*KEY, "first", "last")]
    ), "different_fragments")
    whole = found.join(different.where("copies > 1").select("anchor", "fragment"), ["anchor", "fragment"])

    # Fragments that share their anchor with other ones; a third of all may share one anchor.
    per_shard = max(1, shard // (2 * length))
    shared = different.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shared = shared.select("anchor", F.ceil(F.col("n") / per_shard).cast("int").alias("shards"))
    unsure = different.join(shared, "anchor").withColumn("shard", F.pmod(F.xxhash64("fragment"), "shards").cast("int"))
    wanted = F.collect_list(F.struct("anchor", "shards", "shard", "copies", "first", "last"))
    unsure = unsure.groupBy(*KEY).agg(wanted.alias("fragments"))
    parts = keyed(docs).join(unsure, KEY).select(*KEY, F.col("text").cast("binary").alias("text"), F.explode("fragments").alias("f"))
    parts = parts.select(
        *KEY, "f.*", F.substring("text", F.col("f.first").cast("int") + 1, (F.col("f.last") - F.col("f.first")).cast("int") + length).alias("text")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _shards(batches, shard):
            once = rows["copies"].to_numpy() == 1
            fragment, offset, kind, place = _shard_strings(rows["text"].tolist(), length)
            _, at, count = np.unique(kind, return_index=True, return_counts=True)
            again = np.ones(len(kind), bool)
            again[at[count == 1]] = False
            mark = again & once[fragment]
            yield _spans(rows, fragment[mark], offset[mark]).assign(part=-1, strings=None)
            # One of each different string of a frequent anchor, for the other shards.
            at = np.sort(at[(rows["shards"].to_numpy() > 1)[fragment[at]]])
            if len(at):
                data = np.frombuffer(b"".join(rows["text"]), np.uint8)
                run = np.zeros(len(at), STRING)
                run["a"], run["b"] = _two_hashes(data, place[at], length)
                owner = fragment[at]
                run["key"], run["key2"] = rows["key"].to_numpy()[owner], rows["key2"].to_numpy()[owner]
                run["start"] = rows["first"].to_numpy()[owner] + offset[at]
                run["open"] = once[owner] & ~again[at]
                run = np.sort(run, order=["a", "b"])
                part = (run["a"] // np.uint64((1 << 64) // RANGES)).astype(int)
                cuts = np.nonzero(np.diff(part, prepend=-1))[0]
                strings = [s.tobytes() for s in np.split(run, cuts[1:])]
                yield pd.DataFrame({"key": 0, "key2": 0, "first": 0, "last": 0, "part": part[cuts], "strings": strings})

    schema = "key long, key2 int, first long, last long, part int, strings binary"
    dealt = parts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    compared = stored(spark, dealt.mapInPandas(compare, schema), "shards")

    runs = compared.where("part >= 0").repartition("part").sortWithinPartitions("part")
    merged = runs.select("part", "strings").mapInPandas(_merge, "key long, key2 int, first long, last long")
    spans = [*KEY, "first", "last"]
    every = whole.select(*spans).union(compared.where("part < 0").select(*spans)).union(merged)
    return every.groupBy(*spans).agg(F.lit(1)).groupBy(*KEY).agg(F.collect_list(F.struct("first", "last")).alias("spans"))


STRING = np.dtype([("a", "<u8"), ("b", "<u8"), ("key", "<i8"), ("key2", "<i4"), ("start", "<i8"), ("open", "?")])


def _two_hashes(data: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the strings at some places."""
    out = []
    for text in (data, data ^ np.uint8(0x5A)):
        out.append(string_hashes(text, (length,))[0][places])
    return out[0], out[1]


def _shards(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Fragments in shards of about ``size`` bytes; those of one anchor and shard number stay together."""
    rest: list[pd.DataFrame] = []
    held = 0
    for batch in batches:
        ends = np.ones(len(batch), bool)
        ends[:-1] = np.diff(batch["anchor"]) != 0
        ends[:-1] |= np.diff(batch["shard"]) != 0
        sizes = np.cumsum(batch["text"].str.len().to_numpy(dtype=np.int64))
        if rest and len(batch) and held > size and not _same(rest[-1], batch):
            yield pd.concat(rest)
            rest, held = [], 0
        start = 0
        for end in (np.nonzero(ends[:-1])[0] + 1).tolist():
            if held + sizes[end - 1] - (sizes[start - 1] if start else 0) > size:
                yield pd.concat([*rest, batch[start:end]])
                rest, held, start = [], 0, end
        rest.append(batch[start:])
        held += int(sizes[-1] - (sizes[start - 1] if start else 0)) if len(batch) else 0
    if held:
        yield pd.concat(rest)


def _same(before: pd.DataFrame, batch: pd.DataFrame) -> bool:
    return bool((before[["anchor", "shard"]].iloc[-1] == batch[["anchor", "shard"]].iloc[0]).all())


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings of one shard that another one has too, found in the sorted strings of all."""
    def found(runs: list[bytes]) -> pd.DataFrame:
        every = np.frombuffer(b"".join(runs), STRING)
        names = np.sort(every["a"])
        often = np.searchsorted(names, every["a"], "right") - np.searchsorted(names, every["a"], "left") > 1
        every = np.sort(every[often], order=["a", "b"])
        alike = np.zeros(len(every) + 1, bool)
        alike[1:-1] = (every["a"][1:] == every["a"][:-1]) & (every["b"][1:] == every["b"][:-1])
        every = every[(alike[1:] | alike[:-1]) & every["open"]]
        return pd.DataFrame({"key": every["key"], "key2": every["key2"], "first": every["start"], "last": every["start"]})

    part, runs = -1, []
    for batch in batches:
        for number, strings in zip(batch["part"], batch["strings"], strict=True):
            if number != part and runs:
                yield found(runs)
                runs = []
            part = number
            runs.append(strings)
    if runs:
        yield found(runs)


def keyed(docs: DataFrame) -> DataFrame:
    """(key, key2, doc_id, text) with keys made of doc_id and text; a null text counts as empty."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.hash("doc_id", "text").alias("key2"), "doc_id", "text")


def without_repeats(spark: SparkSession, docs: DataFrame, length: int = 400, anchor: int = ANCHOR, shard: int = SHARD) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every row of ``docs`` (doc_id, text).

    A byte is removed if a string of ``length`` bytes over it also starts elsewhere, in any row or
    in the same one, overlaps included. ``removed`` lists the removed ranges (start, end), apart
    from each other; ``kept`` holds the remaining bytes, which may start or end inside a character.
    Texts shorter than ``length`` bytes, empty ones and nulls stay as they are. Rows that repeat a
    doc_id, or have none, are documents of their own, so both copies of a repeated row lose their
    repeats. Other columns are ignored.
    """
    repeats = repeated_strings(spark, docs, length, anchor, shard)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                ranges = []
                for first, last in sorted((s["first"], s["last"]) for s in (spans if spans is not None else ())):
                    if ranges and first <= ranges[-1][1]:
                        ranges[-1][1] = max(ranges[-1][1], last + length)
                    else:
                        ranges.append([first, last + length])
                edges = [0, *(e for r in ranges for e in r), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if ranges else text)
                removed.append([{"start": a, "end": b} for a, b in ranges])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["text"].str.len(), "removed": removed, "kept": kept})

    rows = keyed(docs).join(repeats, KEY, "left").select("doc_id", F.col("text").cast("binary").alias("text"), "spans")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"doc_id {id_type}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
