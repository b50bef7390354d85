"""Studies of readmission and stay: how certain a ranking is, what treatment does, what comes next."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.functions import columns as C
from carepath.operators import cleaning, communities, dependencies, matching, resampling, sequences, shrinkage
from carepath.plans.prepare import PREPARED_SQL, prepared_rows
from carepath.plans.workspace import run_dir
from carepath.sources import files
from carepath.sources.tables import load, load_encounters


def _storing(spark: SparkSession, job: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a table into the folder of this run and reads it back."""
    folder, number = run_dir(spark, job), count()

    def store(df: DataFrame) -> DataFrame:
        return spark.read.schema(df.schema).parquet(files.write_parquet(df, f"{folder}/{next(number)}"))

    return store


def readmission_ranking_certainty(spark: SparkSession, data_dir: str, resamples: int = 2000) -> DataFrame:
    """Readmission rate per diagnosis category with a 95 % interval that allows for patients with
    several encounters, and the chance that the category really has the highest rate."""
    rows = prepared_rows(spark, data_dir).where("diag_1_category IS NOT NULL")
    return resampling.resampled_rates(rows, "diag_1_category", "patient_nbr", "readmission_flag", resamples)


def stabilised_specialty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per admitting specialty, as it is and drawn towards the common rate, the more
    the fewer cases the specialty has."""
    rates = prepared_rows(spark, data_dir).groupBy("medical_specialty").agg(
        F.count(F.lit(1)).alias("total_cases"), F.sum("readmission_flag").cast("bigint").alias("readmitted_cases")
    )
    rates = _storing(spark, "stabilised_specialty_rates")(rates)
    prior = shrinkage.beta_prior(rates.select(F.col("total_cases").alias("n"), F.col("readmitted_cases").alias("k")))
    if prior:
        a, b = prior
        stable = (F.col("readmitted_cases") + a) / (F.col("total_cases") + a + b)
    else:
        total = rates.agg(F.sum("readmitted_cases") / F.sum("total_cases")).first()[0]
        stable = F.lit(total).cast("double")
    rate = C.rate(F.col("readmitted_cases"), F.col("total_cases")).alias("readmission_rate")
    return rates.select("medical_specialty", "total_cases", "readmitted_cases", rate, stable.alias("stabilised_rate"))


INSULIN_GIVEN = ("Steady", "Up", "Down")
#: Steps of each measure within which encounters count as alike, from fine to coarse.
MATCHING_ROUNDS = (
    dict(time_in_hospital=2, num_lab_procedures=15, num_procedures=2, num_medications=8, number_diagnoses=3,
         number_outpatient=1, number_emergency=1, number_inpatient=1),
    dict(time_in_hospital=4, num_lab_procedures=30, num_procedures=3, num_medications=15, number_diagnoses=5,
         number_outpatient=2, number_emergency=2, number_inpatient=2),
    dict(time_in_hospital=7, num_lab_procedures=60, num_medications=30, number_outpatient=3, number_emergency=3, number_inpatient=3),
    dict(number_outpatient=5, number_emergency=5, number_inpatient=5),
    {},
)


def matched_insulin_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of an encounter with insulin and one without, of the same age group and diagnosis
    category and with similar stays, procedures and earlier visits, and whether each was readmitted."""
    store = _storing(spark, "matched_insulin_effect")
    insulin = F.col("insulin")
    rows = prepared_rows(spark, data_dir).where(insulin.isin(*INSULIN_GIVEN, "No"))
    rows = store(rows.select(
        "encounter_id", "age_group", "diag_1_category", *MATCHING_ROUNDS[0], (insulin != "No").alias("treated"), "readmission_flag"
    ))
    pairs = matching.matched_pairs(
        rows.drop("readmission_flag"), "encounter_id", "treated", ["age_group", "diag_1_category"], MATCHING_ROUNDS, 0.55, store
    )
    for side in ("treated", "untreated"):
        flags = rows.select(F.col("encounter_id").alias(f"{side}_id"), F.col("readmission_flag").alias(f"{side}_readmitted"))
        pairs = pairs.join(flags, f"{side}_id")
    return pairs.select("treated_id", "untreated_id", "treated_readmitted", "untreated_readmitted")


STILL_A_PATIENT = 12


def discharge_outcome_by_stay_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each discharge outcome by each day of the stay, per age group.

    Outcomes compete: whoever died can no longer go home. Patients without a known outcome count
    as at risk up to the last day on which they were seen.
    """
    known = load(spark, data_dir, "discharge_dispositions").where(
        (F.col("category") != "unknown") & (F.col("discharge_disposition_id") != STILL_A_PATIENT)
    ).select("discharge_disposition_id", F.col("category").alias("outcome"))
    stays = prepared_rows(spark, data_dir).where("time_in_hospital IS NOT NULL").groupBy(
        "age_group", F.col("time_in_hospital").alias("stay_day"), "discharge_disposition_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    stays = stays.join(known, "discharge_disposition_id", "left")

    by_day = Window.partitionBy("age_group").orderBy("stay_day")
    days = stays.groupBy("age_group", "stay_day").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("outcome").isNotNull(), F.col("n")).otherwise(0)).alias("ended"),
        F.collect_list(F.struct("outcome", "n")).alias("ends"),
    )
    days = days.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    stay_on = F.collect_list(1 - F.col("ended") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("staying", F.aggregate(stay_on, F.lit(1.0), lambda s, h: s * h))

    outcomes = stays.where("outcome IS NOT NULL").select("age_group", "outcome").distinct()
    cells = days.join(outcomes, days["age_group"].eqNullSafe(outcomes["age_group"])).drop(outcomes["age_group"])
    of_day = F.aggregate(
        F.filter("ends", lambda e: e["outcome"] == F.col("outcome")), F.lit(0).cast("bigint"), lambda n, e: n + e["n"]
    )
    so_far = Window.partitionBy("age_group", "outcome").orderBy("stay_day").rowsBetween(Window.unboundedPreceding, 0)
    chance = F.sum(F.col("staying") * of_day / F.col("at_risk")).over(so_far)
    return cells.select("age_group", "stay_day", "outcome", "at_risk", chance.alias("chance"))


def diagnosis_paths_to_readmission(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """Courses of diagnosis categories that at least ``percent`` % of the patients with two or more
    encounters went through, and how many of these were readmitted after the last one."""
    visit = F.struct("encounter_id", F.col("diag_1_category").alias("event"), F.col("readmission_flag").alias("flag"))
    patients = prepared_rows(spark, data_dir).groupBy("patient_nbr").agg(F.array_sort(F.collect_list(visit)).alias("visits"))
    known = F.filter("visits", lambda v: v["event"].isNotNull())
    events = F.transform(known, lambda v: F.struct(v["event"].alias("event"), v["flag"].alias("flag")))
    store = _storing(spark, "diagnosis_paths_to_readmission")
    histories = store(patients.where(F.size("visits") > 1).groupBy(events.alias("events")).agg(F.count(F.lit(1)).alias("n")))
    total = histories.agg(F.sum("n")).first()[0] or 0
    found = sequences.frequent_paths(histories, max(1, -(-total * percent // 100)), store)
    if found is None:
        return spark.createDataFrame([], "path array<string>, patients bigint, readmitted_patients bigint, readmission_rate double")
    rate = C.rate(F.col("flagged"), F.col("patients")).alias("readmission_rate")
    return found.select("path", "patients", F.col("flagged").alias("readmitted_patients"), rate)


def expected_further_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many more encounters follow one of a given age group and diagnosis category, if patients
    keep moving between these states as they did so far.

    Age groups and categories are fixed lists, so there are at most 40 states and the transitions
    between them are solved as linear equations.
    """
    state = ("age_group", "diag_1_category")
    in_order = Window.partitionBy("patient_nbr").orderBy("encounter_id")
    steps = prepared_rows(spark, data_dir).select(*state, F.lead(F.struct(*state)).over(in_order).alias("next"))
    moves = steps.groupBy(*state, "next").agg(F.count(F.lit(1)).alias("n")).collect()
    states = sorted({(m["age_group"], m["diag_1_category"]) for m in moves}, key=str)
    place = {s: i for i, s in enumerate(states)}
    counts, encounters = np.zeros((len(states), len(states))), np.zeros(len(states))
    for m in moves:
        here = place[m["age_group"], m["diag_1_category"]]
        encounters[here] += m["n"]
        if m["next"] is not None:
            counts[here, place[tuple(m["next"])]] += m["n"]
    followed = counts.sum(axis=1)
    expected = np.linalg.solve(np.diag(encounters) - counts, followed) if states else followed
    rows = [(*s, int(encounters[i]), int(followed[i]), float(expected[i])) for s, i in place.items()]
    return spark.createDataFrame(
        rows, "age_group string, diag_1_category string, encounters bigint, followed bigint, expected_further double"
    )


def diagnosis_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of diagnosis codes that tend to be recorded for the same encounter, as found in the data.

    Spark counts the pairs of codes over all encounters. The grouping works on these counts, whose
    number depends on the list of codes and not on that of encounters. Codes that only occur alone
    are left out.
    """
    rows = prepared_rows(spark, data_dir).select(F.array("diag_1", "diag_2", "diag_3").alias("codes"))
    counts = communities.co_occurrences(rows, "codes").toArrow().to_pandas()
    alone = counts["x"] == counts["y"]
    pairs, held = counts[~alone], counts[alone].set_index("x")["n"]
    codes = np.unique(np.concatenate([pairs["x"], pairs["y"]]))
    found = []
    if len(codes):
        x, y = np.searchsorted(codes, pairs["x"]), np.searchsorted(codes, pairs["y"])
        group = communities.modular_groups(x, y, pairs["n"].to_numpy(float), len(codes))
        found = [(str(c), int(held[c]), int(g)) for c, g in zip(codes, group)]
    return spark.createDataFrame(found, "code string, encounters bigint, community bigint")


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the encounter extract determine others, with at most a tenth of exceptions."""
    rows = cleaning.drop_repeats(load_encounters(spark, data_dir), "encounter_id")
    columns = [c for c in rows.columns if c != "encounter_id"]
    return dependencies.column_dependencies(rows, columns, _storing(spark, "column_dependencies"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results.

DISCHARGE_OUTCOME_BY_STAY_DAY_SQL = f"""
WITH r AS (
  SELECT age_group, time_in_hospital AS d,
    CASE WHEN discharge_disposition_id <> {STILL_A_PATIENT} AND category <> 'unknown' THEN category END AS outcome
  FROM ({PREPARED_SQL}) LEFT JOIN discharge_dispositions USING (discharge_disposition_id)
  WHERE time_in_hospital IS NOT NULL),
g AS (SELECT age_group, d, count(*) AS n, count(outcome) AS ended FROM r GROUP BY age_group, d),
k AS (SELECT *, sum(n) OVER (PARTITION BY age_group ORDER BY d DESC) AS at_risk FROM g),
s AS (
  SELECT *, coalesce((SELECT product(1 - e.ended / e.at_risk) FROM k e
    WHERE e.age_group IS NOT DISTINCT FROM k.age_group AND e.d < k.d), 1) AS staying FROM k),
o AS (SELECT DISTINCT age_group, outcome FROM r WHERE outcome IS NOT NULL),
c AS (SELECT age_group, d, outcome, count(*) AS n FROM r GROUP BY ALL)
SELECT s.age_group, s.d AS stay_day, o.outcome, CAST(s.at_risk AS BIGINT) AS at_risk,
  sum(s.staying * coalesce(c.n, 0) / s.at_risk) OVER (PARTITION BY s.age_group, o.outcome ORDER BY s.d) AS chance
FROM s JOIN o ON s.age_group IS NOT DISTINCT FROM o.age_group
LEFT JOIN c ON c.age_group IS NOT DISTINCT FROM s.age_group AND c.d = s.d AND c.outcome = o.outcome
"""
