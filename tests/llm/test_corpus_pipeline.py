from __future__ import annotations

import random

import corpus_pipeline
from carepath.llm.storage import stored
from tests.llm.test_rule_quality import made_up_documents

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _tables(spark, folder: str, docs: list[tuple[int | None, str | None]]) -> None:
    rows = [(i, t, "en", "x", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 > 0), 0) for i, _ in made_up_documents(300)] if rows else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 8))) for _ in range(n))


#: A made-up benchmark item.
ITEM = _words(1, 40)


def test_each_stage_takes_effect(spark, scratch):
    line, copy = _words(2, 20), _words(3, 200)
    odd = [
        (1001, f"{_words(4, 60)}\n{line}"), (1002, f"{_words(5, 60)}\n{line}"),  # share a line
        (1003, copy), (1004, copy.replace(" ", "  ", 2)),  # near copies, with two more blanks
        (1005, f"{_words(6, 50)} {ITEM} {_words(7, 50)}"),  # holds the item
        (1006, _words(8, 80)), (1006, _words(8, 80)), (None, _words(9, 80)),  # a repeated row, no id
        (1007, None), (1008, ""), (1009, _words(10, 30_000)),
    ]
    _tables(spark, scratch, made_up_documents(300) + odd)
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(spark, stage(spark, docs, scratch), f"test/{name}")
        kept[name] = docs
        assert name == "packing" or docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    texts = {name: [(r.doc_id, r.text) for r in df.collect()] for name, df in kept.items() if name != "packing"}
    ids = {name: [i for i, _ in rows] for name, rows in texts.items()}
    assert not {i for i in range(0, 300, 3)} & set(ids["quality"]) and {1001, 1003, 1005, 1006, 1009, None} <= set(ids["quality"])
    assert sum(line in (t or "") for _, t in texts["lines"]) == 1
    assert 1003 in ids["near_duplicates"] and 1004 not in ids["near_duplicates"]
    assert ids["near_duplicates"].count(1006) == 1 and None in ids["near_duplicates"]
    assert set(ids["near_duplicates"]) - set(ids["benchmark"]) == {1005}
    assert {r.doc_id for r in kept["packing"].select("doc_id").distinct().collect()} == set(ids["benchmark"]) - {None}  # places need an id


def test_empty_tables(spark, scratch):
    _tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
