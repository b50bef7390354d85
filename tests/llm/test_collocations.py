from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from carepath.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, rank string, n int"
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def mined_by_hand(docs: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    count: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                count[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        longest = Counter()
        for p, a in f.items():
            if a >= least:
                for k in range(2, len(p)):
                    for i in range(len(p) - k + 1):
                        longest[p[i : i + k]] = max(longest[p[i : i + k]], a)
        rows = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and 100 * longest[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("counters", [29, 6])
def test_same_as_counting_all_phrases(spark, counters):
    rng = random.Random(6)
    words = ["New", "york", "new", "City", "of", "the", "été", "Éa", "北京", "x y", "a.b", "and\x00", "zz"]
    docs = []
    for i in range(300):
        lang = rng.choice(["en", "en", "fr", None, "und"])
        text = "".join(rng.choice(["in New York city", "of the été", rng.choice(words), f"rare{i}"]) + rng.choice([" ", " ", " ", "\t ", ", ", "\r\n", "!"]) for _ in range(rng.randrange(60)))
        docs.append((lang, text))
    docs += [("en", None), ("en", ""), ("fr", " \t"), (None, "the"), ("en", "of the " * 3000), ("de", "kein Wort")] + docs[:9]
    table = spark.createDataFrame([(i % 50, t, lang, "x", 1) for i, (lang, t) in enumerate(docs)], SCHEMA)
    for least, top in ((30, 2000), (5, 7)):
        got = collocations(spark, table, least=least, top=top, counters=counters).collect()
        assert sorted(tuple(r) for r in got) == mined_by_hand(docs, least, top)


def test_no_rows(spark):
    assert collocations(spark, spark.createDataFrame([], SCHEMA)).collect() == []
