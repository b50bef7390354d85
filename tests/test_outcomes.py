"""Studies of readmission and stay against plain computations on made-up encounters."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from carepath.operators import communities, dependencies, shrinkage
from carepath.plans import outcomes, prepare
from tests.sqlcheck import assert_same
from tests.test_stored_inputs import _extract

CODES = {"250": "Diabetes", "428": "Circulatory", "486": "Respiratory", None: None}


def _histories(seed: int, patients: int) -> list[dict]:
    """Made-up encounters; a patient's ones tend to have the same outcome."""
    rng = random.Random(seed)
    rows = []
    for patient in range(patients):
        luck = rng.random()
        for _ in range(rng.choice([1, 1, 2, 3, 5])):
            rows.append({
                "encounter_id": len(rows), "patient_nbr": patient, "age": rng.choice(["[10-20)", "[70-80)", "?"]),
                "diag_1": rng.choice(list(CODES)), "readmitted": "<30" if rng.random() < luck else "NO",
            })
    return rows


def _flag(row: dict) -> int:
    return int(row["readmitted"] == "<30")


def test_ranking_certainty_equals_drawing_patients(spark, scratch):
    rows = _histories(1, 300)
    _extract(spark, rows, scratch)
    got = {r["diag_1_category"]: r for r in outcomes.readmission_ranking_certainty(spark, scratch).collect()}
    known = [r for r in rows if r["diag_1"]]
    names, patients = sorted(c for c in CODES.values() if c), sorted({r["patient_nbr"] for r in known})
    n, k = np.zeros((2, len(patients), len(names)))
    for r in known:
        at = patients.index(r["patient_nbr"]), names.index(CODES[r["diag_1"]])
        n[at] += 1
        k[at] += _flag(r)
    drawn = np.random.default_rng(2).multinomial(len(patients), np.full(len(patients), 1 / len(patients)), 20_000)
    means = (drawn @ k) / (drawn @ n)
    best = np.bincount(means.argmax(axis=1), minlength=len(names)) / len(means)
    assert set(got) == set(names)
    for i, name in enumerate(names):
        low, high = np.quantile(means[:, i], [0.025, 0.975])
        assert got[name]["readmission_rate"] == pytest.approx(k[:, i].sum() / n[:, i].sum())
        assert abs(got[name]["rate_low"] - low) < 0.1 * (high - low) > abs(got[name]["rate_high"] - high)
        assert abs(got[name]["top_chance"] - best[i]) < 0.05


def _likelihood(a: float, b: float, groups: list[tuple[int, int]]) -> float:
    def beta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    return sum(beta(k + a, n - k + b) - beta(a, b) for n, k in groups)


@pytest.mark.parametrize(("a", "b"), [(2.0, 3.0), (40.0, 60.0), (0.3, 2.0)])
def test_prior_is_the_most_likely_one(spark, a, b):
    rng = np.random.default_rng(7)
    sizes = rng.integers(1, 400, 120)
    groups = [(int(n), int(rng.binomial(n, p))) for n, p in zip(sizes, rng.beta(a, b, 120), strict=True)]
    found = shrinkage.beta_prior(spark.createDataFrame(groups, "n bigint, k bigint"))
    best = _likelihood(*found, groups)
    for x, y in ((1.01, 1), (0.99, 1), (1, 1.01), (1, 0.99), (1.01, 1.01), (0.99, 0.99)):
        assert _likelihood(found[0] * x, found[1] * y, groups) < best


def test_specialties_that_differ_by_chance_get_one_rate(spark, scratch, small_dir):
    assert shrinkage.beta_prior(spark.createDataFrame([(10, 5), (20, 10), (4, 2)], "n bigint, k bigint")) is None
    rows = [{"encounter_id": i, "patient_nbr": i, "medical_specialty": s, "readmitted": f}
            for i, (s, f) in enumerate([("A", "NO"), ("A", "<30"), (None, "NO"), (None, ">30")])]
    _extract(spark, rows, scratch)
    got = sorted(map(tuple, outcomes.stabilised_specialty_rates(spark, scratch).collect()), key=str)
    assert got == [("A", 2, 1, 0.5, 0.5), (None, 2, 1, 0.5, 0.5)]


def test_matched_pairs_are_alike(spark, medium_dir):
    pairs = outcomes.matched_insulin_effect(spark, medium_dir).toPandas()
    rows = prepare.prepared_rows(spark, medium_dir).toPandas().set_index("encounter_id")
    ids = pairs["treated_id"].tolist() + pairs["untreated_id"].tolist()
    assert len(ids) == len(set(ids))
    treated, untreated = rows.loc[pairs["treated_id"]], rows.loc[pairs["untreated_id"]]
    assert set(treated["insulin"]) == {"Steady", "Up", "Down"} and set(untreated["insulin"]) == {"No"}
    for c in ("age_group", "diag_1_category"):
        assert treated[c].fillna("-").tolist() == untreated[c].fillna("-").tolist()
    assert treated["readmission_flag"].tolist() == pairs["treated_readmitted"].tolist()
    assert untreated["readmission_flag"].tolist() == pairs["untreated_readmitted"].tolist()
    given = rows[rows["insulin"].isin(["Steady", "Up", "Down", "No"])].fillna({"age_group": "-", "diag_1_category": "-"})
    sides = given.assign(no=given["insulin"] == "No").groupby(["age_group", "diag_1_category", "no"]).size().unstack(fill_value=0)
    assert 2 * len(pairs) >= sides.min(axis=1).sum()
    for c in outcomes.MATCHING_ROUNDS[0]:
        assert abs(treated[c].mean() - untreated[c].mean()) <= 0.1 * rows[c].std()


def test_discharge_outcomes(spark, scratch, small_dir):
    assert_same(outcomes.discharge_outcome_by_stay_day(spark, small_dir), outcomes.DISCHARGE_OUTCOME_BY_STAY_DAY_SQL, small_dir)
    stays = [(1, 1), (1, 11), (2, 99), (2, 1), (3, 12), (3, 11), (None, 1)]
    _extract(spark, [
        {"encounter_id": i, "patient_nbr": i, "age": "[70-80)", "time_in_hospital": d, "discharge_disposition_id": c}
        for i, (d, c) in enumerate(stays)
    ], scratch)
    spark.createDataFrame(
        [(1, "Home", "home"), (11, "Expired", "expired"), (12, "Still a patient", "other")],
        "discharge_disposition_id bigint, description string, category string",
    ).write.parquet(f"{scratch}/discharge_dispositions.parquet")
    got = {(r["stay_day"], r["outcome"]): (r["at_risk"], round(r["chance"], 9)) for r in outcomes.discharge_outcome_by_stay_day(spark, scratch).collect()}
    # Day 1: one of six each. Day 2: four sixths stay, one of four goes home. Day 3: half of a patient less stays, one of two dies.
    assert got == {
        (1, "home"): (6, round(1 / 6, 9)), (1, "expired"): (6, round(1 / 6, 9)), (2, "home"): (4, round(1 / 3, 9)),
        (2, "expired"): (4, round(1 / 6, 9)), (3, "home"): (2, round(1 / 3, 9)), (3, "expired"): (2, round(5 / 12, 9)),
    }


def test_paths_equal_all_subsequences(spark, scratch):
    rows = _histories(3, 150)
    _extract(spark, rows, scratch)
    visits = defaultdict(list)
    for r in rows:
        visits[r["patient_nbr"]].append((CODES[r["diag_1"]], _flag(r)))
    several = [v for v in visits.values() if len(v) > 1]
    held, flagged = Counter(), Counter()
    for v in several:
        known = [x for x in v if x[0]]
        paths = {(tuple(c for c, _ in p), p[-1][1]) for k in range(2, len(known) + 1) for p in combinations(known, k)}
        held.update({p for p, _ in paths})
        flagged.update({p for p, f in paths if f})
    for percent in (1, 10, 100):
        got = {tuple(r["path"]): tuple(r)[1:] for r in outcomes.diagnosis_paths_to_readmission(spark, scratch, percent).collect()}
        assert got == {p: (n, flagged[p], flagged[p] / n) for p, n in held.items() if 100 * n >= percent * len(several)}


def test_expected_encounters_solve_their_equations(spark, scratch):
    rows = _histories(4, 200)
    _extract(spark, rows, scratch)
    got = {(r["age_group"], r["diag_1_category"]): r for r in outcomes.expected_further_encounters(spark, scratch).collect()}
    ages = {"[10-20)": "Young", "[70-80)": "Senior", "?": None}
    states = [(ages[r["age"]], CODES[r["diag_1"]]) for r in rows]
    total, followed = Counter(states), Counter()
    for s, r, after, t in zip(states, rows, rows[1:], states[1:], strict=False):
        if r["patient_nbr"] == after["patient_nbr"]:
            followed[s, t] += 1
    assert {s: r["encounters"] for s, r in got.items()} == total
    for s, r in got.items():
        nexts = {t: n for (u, t), n in followed.items() if u == s}
        assert r["followed"] == sum(nexts.values())
        want = sum(n * (1 + got[t]["expected_further"]) for t, n in nexts.items()) / total[s]
        assert r["expected_further"] == pytest.approx(want)


def test_dependencies_equal_counting_exceptions(spark, scratch):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        town = rng.randrange(40)
        land = None if town == 3 else f"l{town % 5}"
        rows.append((i // 2, town, land, "one", f"l{rng.randrange(5)}" if i % 97 == 0 else land, rng.choice(["a", "a", "b"])))
    names = ["pair", "town", "land", "same", "nearly", "free"]
    table = spark.createDataFrame(rows, "pair int, town int, land string, same string, nearly string, free string")
    count = iter(range(9))
    stored = []

    def store(df):
        path = f"{scratch}/{next(count)}"
        df.write.parquet(path)
        stored.append(spark.read.parquet(path).count())
        return spark.read.parquet(path)

    want = {}
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            groups = defaultdict(Counter)
            for r in rows:
                groups[r[i]][r[j]] += 1
            exceptions = len(rows) - sum(max(c.values()) for c in groups.values())
            others = len(rows) - max(Counter(r[j] for r in rows).values())
            if i != j and others and 10 * exceptions <= others:
                want[a, b] = exceptions, 1 - exceptions / others
    got = {(r[0], r[1]): (r[2], r[3]) for r in dependencies.column_dependencies(table, names, store).collect()}
    assert got == want and ("town", "land") in got and ("town", "nearly") in got
    by_value = dependencies.column_dependencies(table, names, store, wide=30)
    assert {(r[0], r[1]): (r[2], r[3]) for r in by_value.collect()} == want
    assert stored == [len(rows)] * 2  # combinations of values, many times the rows, are never stored


def _modularity(weight: np.ndarray, group: np.ndarray) -> float:
    share = weight / weight.sum()
    degree = share.sum(axis=1)
    return ((share - np.outer(degree, degree)) * (group[:, None] == group)).sum()


@pytest.mark.parametrize("seed", range(4))
def test_no_move_or_merge_improves_the_groups(seed):
    rng = np.random.default_rng(seed)
    nodes, kinds = 40, rng.integers(0, 4, 40)
    weight = np.triu(rng.poisson(np.where(kinds[:, None] == kinds, 2 + seed, 1)), 1)
    weight[:, :5] = weight[:5] = 0
    weight[np.arange(5), np.arange(5) + 5] = 1  # nodes with one neighbour
    x, y = weight.nonzero()
    group = communities.modular_groups(x, y, weight[x, y].astype(float), nodes)
    weight = weight + weight.T
    reached = _modularity(weight, group)
    assert reached > 0
    for node in range(nodes):
        for other in range(group.max() + 2):
            assert _modularity(weight, np.where(np.arange(nodes) == node, other, group)) < reached + 1e-8
    for a, b in combinations(range(group.max() + 1), 2):
        assert _modularity(weight, np.where(group == b, a, group)) < reached + 1e-8


def test_diagnoses_recorded_together_form_a_community(spark, scratch):
    # Made-up encounters: two groups of codes with one link, a repeated code, one that stands alone.
    codes = [("250", "401", "272")] * 3 + [("486", "491", "486")] * 3 + [("250", "486", None), ("V57", "?", "V57")]
    _extract(spark, [dict(encounter_id=i, diag_1=a, diag_2=b, diag_3=c) for i, (a, b, c) in enumerate(codes)], scratch)
    got = {r["code"]: r for r in outcomes.diagnosis_communities(spark, scratch).collect()}
    assert {c: r["encounters"] for c, r in got.items()} == {"250": 4, "401": 3, "272": 3, "486": 4, "491": 3}
    groups = defaultdict(set)
    for r in got.values():
        groups[r["community"]].add(r["code"])
    assert sorted(map(sorted, groups.values())) == [["250", "272", "401"], ["486", "491"]]


def test_communities_of_an_empty_extract(spark, scratch):
    _extract(spark, [], scratch)
    assert outcomes.diagnosis_communities(spark, scratch).count() == 0
