from __future__ import annotations

import random
import re

import pytest

from carepath.llm.decontamination import benchmark_matches, drop_contaminated

DOCS = "h string, text string, doc_id long, item_id int, words string"
ITEMS = "text string, item_id long, doc_id int"


def shingles(words: list[str], n: int) -> dict[tuple[str, ...], int]:
    grams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    return {g: len("".join(g)) for g in grams}


def plain_matches(docs, items) -> dict[tuple[int, int], float]:
    """Every window of an item's length in every document."""
    split = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    found: dict[tuple[int, int], float] = {}
    for doc_id, text in docs:
        words = split(text)
        for item_id, item in items:
            want = split(item)
            n = min(5, len(want))
            b = shingles(want, n)
            for i in range(len(words)) if want else ():
                a = shingles(words[i : i + len(want)], n)
                s = sum(w for g, w in a.items() if g in b) / max(sum(a.values()), sum(b.values()))
                if s >= 0.8 and s > found.get((doc_id, item_id), 0):
                    found[doc_id, item_id] = s
    return found


def test_finds_what_all_windows_hold(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeßé12", k=rng.randrange(2, 9))) for _ in range(400)]
    say = lambda n: rng.choices(vocabulary, k=n)
    items = [(i, " ".join(say(n))) for i, n in enumerate([3, 5, 6, 15, 30, 38, 50, 59])]
    items += [(20, None), (21, ""), (22, items[4][1].upper() + "!!")]
    docs: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, "short"), (4, " ".join(say(20_000)))]
    for k in range(60):
        words = say(rng.randrange(60))
        passage = (items[k % 8][1] or "").split()
        for _ in range(k // 16):  # made-up changes to the passage
            passage[rng.randrange(len(passage))] = rng.choice(["new", "", "two words", "Other,"])
        docs.append((100 + k, ", ".join(words + passage + say(rng.randrange(60)) + passage * (k % 3 == 0))))
    rows = [("x", t, i, 1, "y") for i, t in docs]
    table = spark.createDataFrame([*rows, rows[9], ("x", items[5][1], None, 1, "y")], DOCS)
    bench = spark.createDataFrame([(t, i, 1) for i, t in [*items, items[3]]] + [("no id", None, 1)], ITEMS)
    want = plain_matches(docs, items)
    assert 20 < len(want)
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(spark, table, bench).collect()}
    assert sorted(want.items()) == sorted(got.items())
    assert got == pytest.approx(want)
    kept = drop_contaminated(spark, table, bench)
    assert kept.columns == table.columns
    ids = [r.doc_id for r in kept.collect()]
    assert None in ids and {i for i in ids if i is not None} == {i for i, _ in docs} - {i for i, _ in want}


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], DOCS), spark.createDataFrame([("some words", 1, 1)], ITEMS)
    assert benchmark_matches(spark, docs, bench).collect() == []
    assert benchmark_matches(spark, docs, bench.limit(0)).collect() == []
