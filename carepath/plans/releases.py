"""Tables that leave the house, and what tells whether stored models still fit the data."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.operators import anonymity, cleaning, drift, merge
from carepath.plans.extracts import PARSED_LINES_SQL, UPSERT_ENCOUNTER_EXTRACTS_SQL, parsed_lines
from carepath.plans.prepare import PREPARED_SQL, prepared_rows
from carepath.plans.workspace import run_dir
from carepath.sources import extracts as X
from carepath.sources import files
from carepath.sources.tables import load_encounters

#: What a released row tells besides age, diagnosis, gender and race.
RELEASED_COLUMNS = ("time_in_hospital", "a1c_result", "insulin", "change", "diabetes_med", "readmitted")
#: Sources of age, diagnosis, gender and race at each level of detail; None withholds the value.
RELEASE_LEVELS = (
    ("age", "diag_1", "gender", "race"),
    ("age", "diag_1_category", "gender", "race"),
    ("age_group", "diag_1_category", "gender", "race"),
    ("age_group", "diag_1_category", "gender", None),
    ("age_group", None, None, None),
)
DESCRIBING = ("age", "diagnosis", "gender", "race")


def anonymous_encounter_release(
    spark: SparkSession, data_dir: str, k: int = 11, out_dir: str | None = None
) -> DataFrame:
    """Encounters for outside research, stored as a table of their own without any number of an
    encounter or patient. Each is told in the most detail that it shares with ``k`` patients or more."""
    out, number = run_dir(spark, "anonymous_encounter_release", out_dir), count(1)
    # The rows on the way still name patients, so they never lie in the folder of the release.
    working = run_dir(spark, "anonymous_encounter_release_levels")

    def store(df: DataFrame) -> DataFrame:
        return spark.read.schema(df.schema).parquet(files.write_parquet(df, f"{working}/{next(number)}"))

    sources = sorted({c for level in RELEASE_LEVELS for c in level if c})
    rows = prepared_rows(spark, data_dir).select("patient_nbr", *sources, *RELEASED_COLUMNS)
    levels = [
        {name: F.col(c) if c else F.lit(None).cast("string") for name, c in zip(DESCRIBING, level, strict=True)}
        for level in RELEASE_LEVELS
    ]
    released = anonymity.released_by_level(rows, "patient_nbr", levels, k, store)
    path = files.write_parquet(released.select("level", *DESCRIBING, *RELEASED_COLUMNS), f"{out}/release")
    return spark.read.parquet(path)


def landed_data_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the encounters that landed in each month, and are not in the bulk extract, differ from
    those in it, column by column. High values call for training the models anew."""
    known = cleaning.dedupe(load_encounters(spark, data_dir))
    landed = merge.latest(merge.line_versions(X.valid_lines(parsed_lines(spark, data_dir))))
    new = landed.join(known.select("encounter_id"), "encounter_id", "left_anti")
    # Days since 1970 in UTC, whatever the time zone of the session.
    day = F.floor(F.unix_micros(F.col(f"{merge.VERSION}.extracted_at")) / F.lit(86_400_000_000)).cast("int")
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), day), "month").alias("month")
    columns = [c for c in S.ENCOUNTER_COLUMNS if c in known.columns and c not in ("encounter_id", "patient_nbr")]
    found = drift.column_drift(new.select(month, *columns), known, "month", columns)
    return found.withColumnRenamed("new_rows", "new_encounters")


def _release_level_sql(number: int, level: tuple[str | None, ...]) -> str:
    values = ", ".join(f"{c or 'NULL::VARCHAR'} AS q{i}" for i, c in enumerate(level))
    return f"""
c{number} AS (SELECT *, {values} FROM l{number - 1}),
g{number} AS (SELECT q0, q1, q2, q3 FROM c{number} GROUP BY ALL HAVING count(DISTINCT patient_nbr) >= 11),
m{number} AS (SELECT c.*, EXISTS (FROM g{number} g WHERE g.q0 IS NOT DISTINCT FROM c.q0 AND g.q1 IS NOT DISTINCT FROM c.q1
  AND g.q2 IS NOT DISTINCT FROM c.q2 AND g.q3 IS NOT DISTINCT FROM c.q3) AS hidden FROM c{number} c),
l{number} AS (SELECT * EXCLUDE (q0, q1, q2, q3, hidden) FROM m{number} WHERE NOT hidden)"""


ANONYMOUS_ENCOUNTER_RELEASE_SQL = (
    f"WITH l0 AS ({PREPARED_SQL}),"
    + ",".join(_release_level_sql(i, level) for i, level in enumerate(RELEASE_LEVELS, 1))
    + " UNION ALL ".join(
        f"\nSELECT {i} AS level, q0 AS age, q1 AS diagnosis, q2 AS gender, q3 AS race, {', '.join(RELEASED_COLUMNS)} FROM m{i} WHERE hidden"
        for i in range(1, len(RELEASE_LEVELS) + 1)
    )
)

_COMPARED = [c for c in S.ENCOUNTER_COLUMNS if c not in ("encounter_id", "patient_nbr")]
_PAIRS = "unnest([" + ", ".join(f"{{'c': '{c}', 'v': CAST({c} AS VARCHAR)}}" for c in _COMPARED) + "])"

LANDED_DATA_DRIFT_SQL = f"""
WITH known AS (SELECT DISTINCT ON (encounter_id) * FROM encounters),
won AS ({PARSED_LINES_SQL}
  SELECT CAST(f[1] AS BIGINT) AS encounter_id, CAST(date_trunc('month', extracted_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM r WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY CAST(f[1] AS BIGINT)
    ORDER BY extracted_at DESC NULLS LAST, received_at DESC NULLS LAST, file_name DESC, line_number DESC) = 1),
fresh AS (SELECT month, m.* FROM ({UPSERT_ENCOUNTER_EXTRACTS_SQL}) m JOIN won USING (encounter_id)
  WHERE encounter_id NOT IN (SELECT encounter_id FROM known)),
size AS (SELECT month, count(*) AS n FROM fresh GROUP BY month),
a AS (SELECT month, x.c, x.v, count(*) AS n FROM (SELECT month, {_PAIRS} AS x FROM fresh) GROUP BY ALL),
b AS (SELECT x.c, x.v, count(*) AS n FROM (SELECT {_PAIRS} AS x FROM known) GROUP BY ALL),
every AS (SELECT month, c, v FROM a UNION SELECT month, c, v FROM b, size),
s AS (SELECT e.month, e.c, size.n, coalesce(a.n, 0) / size.n AS p, coalesce(b.n, 0) / (SELECT count(*) FROM known) AS q
  FROM every e JOIN size USING (month)
  LEFT JOIN a ON a.month = e.month AND a.c = e.c AND a.v IS NOT DISTINCT FROM e.v
  LEFT JOIN b ON b.c = e.c AND b.v IS NOT DISTINCT FROM e.v)
SELECT month, c AS column_name, n AS new_encounters,
  sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 AS drift
FROM s GROUP BY ALL
"""
