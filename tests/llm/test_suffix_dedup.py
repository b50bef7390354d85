from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from carepath.llm.suffix_dedup import common_prefixes, suffix_array, without_repeats

SCHEMA = "lang string, text string, doc_id long, key long, spans string"


def cut_by_hand(texts: list[str | None], length: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Kept bytes and removed ranges, from a count of all strings."""
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        edges = np.nonzero(np.diff(gone))[0].tolist()
        out.append((bytes(b for b, g in zip(d, gone[1:-1], strict=True) if not g), list(zip(edges[::2], edges[1::2], strict=True))))
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)

    def words(n: int) -> str:
        return " ".join(rng.choice(["the", "ou", "été", "a", "ning", "xx", "北京"]) + str(rng.randrange(30)) for _ in range(n))

    passage, other = words(40), words(25)
    texts = [words(rng.randrange(40)) + passage[rng.randrange(60) :] + words(rng.randrange(40)) for _ in range(60)]
    texts += [words(5) + other + words(20) + other + words(3), other, other[:-1], "a" * 500, "b" * 99, "ab" * 300]
    texts += [texts[0]] * 5 + [texts[7] + "!", None, "", "x", words(3000), words(20) * 3]
    return texts


@pytest.mark.parametrize(("length", "anchor", "shard"), [(100, 40, 4_000_000), (100, 40, 3_000), (64, 9, 2_000)])
def test_same_as_counting_all_strings(spark, length, anchor, shard):
    texts = made_up_texts()
    rows = [("en", t, None if i % 9 == 0 else i // 2, 1, "x") for i, t in enumerate(texts)]
    got = without_repeats(spark, spark.createDataFrame(rows, SCHEMA), length, anchor, shard).collect()
    want = [(r[2], len((r[1] or "").encode()), kept, gone) for r, (kept, gone) in zip(rows, cut_by_hand(texts, length), strict=True)]
    found = [(r.doc_id, r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed]) for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_no_rows(spark):
    assert without_repeats(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_suffix_array_and_prefixes():
    rng = np.random.default_rng(5)
    for text in (rng.integers(97, 99, 700), np.full(300, 97), np.tile(rng.integers(1, 256, 50), 9), np.zeros(30), np.array([3])):
        data = text.astype(np.uint8)
        whole = data.tobytes()
        order = suffix_array(data).tolist()
        assert order == sorted(range(len(whole)), key=lambda i: whole[i:])
        if not data.all():
            continue  # past the end, prefixes are compared with zeros
        for before, here, shared in zip(order, order[1:], common_prefixes(data, np.array(order), 40)[1:].tolist(), strict=False):
            same = 0
            while same < 40 and max(before, here) + same < len(whole) and whole[before + same] == whole[here + same]:
                same += 1
            assert shared == same
