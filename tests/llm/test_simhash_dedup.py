from __future__ import annotations

import random

import numpy as np
import xxhash

from carepath.llm.simhash_dedup import drop_near_duplicates, near_duplicate_groups, simhash

SCHEMA = "text string, doc_id long, fp string, component_id int"


def plain_simhash(text: str | None) -> int:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", low) if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One  Two", "É É É É é", "a b c", "x\x1cy z q r s"]
    for _ in range(12):
        base = rng.choices(words, k=150)
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).title() if rng.random() < 0.3 else " ".join(copy))
    return texts + texts[8:14] + [" ".join(rng.choices(words, k=30_000))]


def test_fingerprints_match_a_plain_version():
    for text in made_up_texts():
        assert simhash(text) == plain_simhash(text)


def brute_groups(prints: list[int], ids: list[int], radius: int) -> dict[int, int]:
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, i in zip(prints, ids):
            for b, j in zip(prints, ids):
                if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_groups_match_brute_force_whatever_the_tile_size(spark):
    texts = made_up_texts()
    ids = [int(i) for i in np.random.default_rng(1).permutation(len(texts)) * 7]
    docs = spark.createDataFrame([(t, i, "x", 1) for t, i in zip(texts, ids)], SCHEMA)
    want = brute_groups([plain_simhash(t) for t in texts], ids, 4)
    assert len(set(want.values())) < len(ids) - 10
    for tile in (2, 65_536):
        rows = near_duplicate_groups(spark, docs, tile=tile).collect()
        assert {r.doc_id: r.component_id for r in rows} == want
        assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == {i: plain_simhash(t) for t, i in zip(texts, ids)}
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == ["text", "doc_id", "fp", "component_id"] or kept.columns == ["doc_id", "text", "fp", "component_id"]
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_empty_table(spark):
    assert near_duplicate_groups(spark, spark.createDataFrame([], SCHEMA)).collect() == []
