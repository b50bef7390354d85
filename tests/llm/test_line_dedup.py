from __future__ import annotations

import random

from carepath.llm.line_dedup import SHORTEST_NEAR, drop_repeated_lines

SCHEMA = "line string, text string, doc_id long, place int"


def within_one(a: str, b: str) -> bool:
    if a == b:
        return True
    if max(len(a), len(b)) < SHORTEST_NEAR or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def plain_dedup(docs: list[tuple[int, str | None]]) -> dict[int, str | None]:
    seen: list[str] = []
    out: dict[int, str | None] = {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        if text is None:
            out[doc_id] = None
            continue
        kept, any_kept = [], False
        for line in text.split("\n"):
            bare = line.strip(" ")
            if not bare:
                kept.append(line)
                continue
            if not any(within_one(bare, s) for s in seen):
                kept.append(line)
                any_kept = True
            seen.append(bare)
        out[doc_id] = "\n".join(kept) if any_kept else ""
    return out


def test_matches_a_plain_version(spark):
    rng = random.Random(8)
    base = ["".join(rng.choices("abcdé 𝄞", k=n)).strip() or "x" for n in (5, 18, 19, 20, 21, 22, 40, 41, 300, 20, 60)]

    def edited(s: str) -> str:
        i, c = rng.randrange(len(s) + 1), rng.choice("abz")
        return rng.choice([s, s[:i] + c + s[i:], s[:i] + s[i + 1 :], s[:i] + c + s[i + 1 :], s[:i] + "zz" + s[i:], f"  {s} "])

    docs: list[tuple[int, str | None]] = [(3, None), (5, ""), (-7, "\n \n"), (2, "aaaaaaaaaaaaaaaaaaaaaaaa\nb\n\nb")]
    for k in range(60):
        docs.append((10 + 3 * k, "\n".join(edited(rng.choice(base)) for _ in range(rng.randrange(1, 6)))))
    docs.append((5000, "\n".join([base[8]] * 3000 + ["a line of its own at the very end"])))
    rng.shuffle(docs)
    rows = [("x", t, i, 1) for i, t in docs]
    table = spark.createDataFrame([*rows, rows[0], ("x", "b\nb", None, 1)], SCHEMA)
    out = drop_repeated_lines(spark, table)
    assert out.columns == table.columns
    found = out.collect()
    assert len(found) == len(rows) + 2
    assert [r.text for r in found if r.doc_id is None] == ["b\nb"]
    assert {r.doc_id: r.text for r in found if r.doc_id is not None} == plain_dedup(docs)


def test_empty_table(spark):
    assert drop_repeated_lines(spark, spark.createDataFrame([], SCHEMA)).collect() == []
