from __future__ import annotations

import math
import random

import pytest

from carepath.llm.rule_quality import RuleEnsemble, drop_poor_documents, fit_rules, score_documents, with_statistics

SCHEMA = "doc_id long, text string, score int, label string"


def made_up_documents(n: int) -> list[tuple[int, str | None]]:
    """Made-up prose, and junk of symbols and digits for every third document."""
    rng = random.Random(9)
    prose = lambda: " ".join(rng.choice(["the", "old", "house", "stood", "near", "a", "river."]) for _ in range(rng.randrange(20, 80)))
    junk = lambda: " ".join(rng.choice(["$$$", "!!", "%%9", "BUY", "###"]) for _ in range(rng.randrange(5, 80)))
    return [(i, junk() if i % 3 == 0 else prose()) for i in range(n)]


def test_held_out_documents_are_told_apart(spark):
    docs = made_up_documents(400)
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in docs if i % 5], "doc_id long, label int")
    model = fit_rules(spark, table, labels)
    assert model.rules
    scores = {r.doc_id: r.score for r in score_documents(table, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.3) == (i % 3 > 0) for i, _ in docs if i % 5 == 0) >= 78  # of 80

    # The compiled score equals adding up the weights of the rules that hold.
    for row in with_statistics(table).collect():
        total = model.intercept + sum(
            w for w, rule in model.rules if all((row[name] > t) == above for name, above, t in rule)
        )
        assert scores[row.doc_id] == pytest.approx(1 / (1 + math.exp(-total)))
    kept = drop_poor_documents(table, model)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.3}


def test_odd_texts_and_labels(spark):
    rows = [(1, None, 1, "x"), (2, "", 1, "x"), (None, "No id", 1, "x"), (3, "word " * 200_000, 1, "x"), (3, "word", 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    model = RuleEnsemble(0.5, [(2.0, [("stat_length", True, 3.0)])])
    scores = [r.score for r in score_documents(table, model).collect()]
    assert len(scores) == 5 and scores[0] == scores[1] == scores[2] < scores[3]
    for labels, low, high in (([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.9, 1), ([(1, 0), (9, 1), (None, 1), (2, None)], 0, 0.1)):
        model = fit_rules(spark, table, spark.createDataFrame(labels, "doc_id long, label int"))
        assert all(low <= r.score <= high for r in score_documents(table, model).collect())
    assert score_documents(table.limit(0), model).collect() == []
    with pytest.raises(ValueError):
        drop_poor_documents(table.withColumnRenamed("label", "Stat_x"), model)
