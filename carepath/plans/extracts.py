"""Jobs over landed extract lines: ingestion, quarantine, merge into the
encounter table, as-of views and feed monitoring."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.operators import joins, merge
from carepath.plans.workspace import run_dir
from carepath.sources import extracts as X
from carepath.sources import files
from carepath.sources.tables import load, load_encounters


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.parse(load(spark, data_dir, "extract_lines"))


def store_parsed(parsed: DataFrame, out_dir: str) -> dict[str, str]:
    """Write every parsed data line once, split into valid rows and quarantine.

    One pass over the lines writes both outputs: the table is partitioned by
    ``status``, and each side is then read back by partition.
    """
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    path = files.write_parquet(parsed.withColumn("status", status), f"{out_dir}/parsed", ["status"])
    return {"parsed": path}


def _stored_side(spark: SparkSession, parsed_path: str, status: str, cols) -> DataFrame:
    """One side of the stored parse; the filter on ``status`` reads only that partition."""
    return spark.read.parquet(parsed_path).where(F.col("status") == status).select(*cols)


def ingest_extract_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse landed lines into typed encounter rows; invalid lines go to quarantine."""
    out = run_dir(spark, "ingest_extract_lines", out_dir)
    parsed = parsed_lines(spark, data_dir)
    paths = store_parsed(parsed, out)
    return _stored_side(spark, paths["parsed"], "valid", X.INGESTED_COLUMNS)


def quarantine_extract_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Every landed data line that fails validation, with the first reason it fails."""
    out = run_dir(spark, "quarantine_extract_lines", out_dir)
    parsed = parsed_lines(spark, data_dir)
    paths = store_parsed(parsed, out)
    return _stored_side(spark, paths["parsed"], "quarantine", X.QUARANTINE_COLUMNS)


def merged_encounters(encounters: DataFrame, valid: DataFrame, keep_version: bool = False) -> DataFrame:
    """Latest version of every encounter: bulk rows and valid lines in one aggregation."""
    versions = merge.bulk_versions(encounters).unionByName(merge.line_versions(valid))
    return merge.latest(versions, keep_version=keep_version)


def upsert_encounter_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest valid version of each encounter into the stored encounter table.

    The table lives at ``out_dir``/encounters with each row's version key. If it
    exists the landed lines are merged into it; otherwise it starts from the
    bulk extract. Merging the same lines again changes nothing, and merging
    later lines gives the same table as one merge of all lines. Every merge writes
    a new version of the table, ``encounters/v1`` and so on, and the highest
    complete one counts: a run that stops midway leaves the version before it in place.
    """
    out = run_dir(spark, "upsert_encounter_extracts", out_dir)
    parsed = parsed_lines(spark, data_dir)
    paths = store_parsed(parsed, out)
    valid = spark.read.parquet(paths["parsed"]).where(F.col("status") == "valid")
    current, following = files.table_versions(spark, f"{out}/encounters")
    if current:
        versions = merge.stored_versions(spark.read.parquet(current)).unionByName(merge.line_versions(valid))
    else:
        bulk = merge.bulk_versions(load_encounters(spark, data_dir))
        versions = bulk.unionByName(merge.line_versions(valid))
    table = merge.latest_of_stored(versions)
    path = files.write_parquet(table, following)
    return spark.read.parquet(path).select(*S.ENCOUNTER_COLUMNS)


def roll_back_merged_table(
    spark: SparkSession, data_dir: str, table_dir: str, file_name: str, received_at: datetime
) -> DataFrame:
    """Put the merged table of ``upsert_encounter_extracts`` back to how it stood after a delivery.

    Deliveries land in order of ``received_at``, then ``file_name``. Only encounters whose current
    version landed later are worked out again, from the bulk extract and the lines that had landed
    by then; one known from later deliveries alone goes. The result is a new version of the table
    in ``table_dir``, to which later merges apply; the version before it stays in place.
    """
    current, following = files.table_versions(spark, f"{table_dir}/encounters")
    if current is None:
        raise ValueError(f"no merged table in {table_dir}")
    table = spark.read.parquet(current)
    last = F.struct(F.lit(received_at).alias("received_at"), F.lit(file_name).alias("file_name"))
    by_then = F.struct("received_at", "file_name") <= last
    version = F.col(merge.VERSION)
    later = (version["source"] == 1) & (
        F.struct(version["received_at"].alias("received_at"), version["file_name"].alias("file_name")) > last
    )
    undone = joins.broadcast_keys(table.where(later).select("encounter_id"))
    landed = load(spark, data_dir, "extract_lines").where(by_then)
    restored = merged_encounters(
        load_encounters(spark, data_dir).join(undone, "encounter_id", "left_semi"),
        X.valid_lines(X.parse(landed)).join(undone, "encounter_id", "left_semi"),
        keep_version=True,
    )
    path = files.write_parquet(table.where(~later).unionByName(restored), following)
    return spark.read.parquet(path).select(*S.ENCOUNTER_COLUMNS)


def encounter_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Every version of each encounter with the period in which it held, stored as a table.

    The bulk row holds from the start (``valid_from`` NULL), a landed version from its extraction.
    A version that changes nothing adds no row.
    """
    out = run_dir(spark, "encounter_version_history", out_dir)
    valid = X.valid_lines(parsed_lines(spark, data_dir))
    versions = merge.bulk_versions(load_encounters(spark, data_dir)).unionByName(
        merge.line_versions(valid)
    )
    path = files.write_parquet(merge.history(versions), f"{out}/history")
    return spark.read.parquet(path)


AS_OF_DEFAULT = datetime(2026, 7, 1, tzinfo=timezone.utc)


def encounters_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF_DEFAULT
) -> DataFrame:
    """The merged encounter table as it stood at extraction time ``as_of``."""
    valid = X.valid_lines(parsed_lines(spark, data_dir)).where(
        F.col("extracted_at") <= F.lit(as_of)
    )
    return merged_encounters(load_encounters(spark, data_dir), valid)


def readmission_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the merged extracts changed the readmitted label of bulk encounters."""
    valid = X.valid_lines(parsed_lines(spark, data_dir))
    versions = merge.bulk_versions(load_encounters(spark, data_dir)).unionByName(
        merge.line_versions(valid)
    )
    changes = merge.label_changes(versions).where(~F.col("before").eqNullSafe(F.col("after")))
    return changes.groupBy("before", "after").agg(F.count(F.lit(1)).alias("encounters"))


def extract_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: data and bad line counts, delay, lateness and repeated delivery.

    Header rows and parsed data rows are counted in one aggregation per delivery;
    the redelivery flag is a window over that per-delivery table.
    """
    lines = load(spark, data_dir, "extract_lines")
    heads = (
        X.stored_lines(lines)
        .where(F.col("line_number") == 1)
        .select(*X.DELIVERY, "line_number", "extracted_at", F.lit(None).cast("string").alias("reason"))
    )
    data = X.parse(lines).select(*X.DELIVERY, "line_number", "extracted_at", "reason")
    report = heads.unionByName(data).groupBy(*X.DELIVERY).agg(
        F.min("extracted_at").alias("extracted_at"),
        F.count_if(F.col("line_number") > 1).cast("bigint").alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("bad_lines"),
    )
    delay = F.floor(
        (F.unix_micros("received_at") - F.unix_micros("extracted_at")).cast("double") / 1_000_000
    ).cast("bigint")
    first = F.min("received_at").over(Window.partitionBy("file_name"))
    return report.select(
        "file_name",
        "received_at",
        "extracted_at",
        "data_lines",
        "bad_lines",
        delay.alias("delay_seconds"),
        (delay > 86_400).alias("late"),
        (first < F.col("received_at")).alias("redelivery"),
    )


def duplicate_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data line texts found at two or more positions, across files and deliveries."""
    stored = X.stored_lines(load(spark, data_dir, "extract_lines"))
    texts = stored.where(F.col("line_number") > 1).select(
        "file_name", X.without_trailing_cr(F.col("line")).alias("line")
    ).where(F.col("line") != "")
    out = texts.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("file_name").alias("files")
    )
    return out.where(F.col("copies") >= 2)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results.

def _int_ok_sql(i: int, t: str) -> str:
    f = f"f[{i + 1}]"
    return f"({f} IS NULL OR (regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS {t}) IS NOT NULL))"


_INT_OK = " AND ".join(
    _int_ok_sql(i, "BIGINT" if c in S.BIGINT_COLUMNS else "INTEGER")
    for i, c in enumerate(S.ENCOUNTER_COLUMNS)
    if c in S.BIGINT_COLUMNS or c in S.INTEGER_COLUMNS
)

_TYPED = ", ".join(
    f"CAST(f[{i + 1}] AS {'BIGINT' if c in S.BIGINT_COLUMNS else 'INTEGER' if c in S.INTEGER_COLUMNS else 'VARCHAR'}) AS {c}"
    for i, c in enumerate(S.ENCOUNTER_COLUMNS)
)

PARSED_LINES_SQL = f"""
WITH stored AS (
  SELECT file_name, received_at, line_number, min(line) AS line, min(extracted_at) AS extracted_at
  FROM extract_lines GROUP BY file_name, received_at, line_number),
t AS (SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
      FROM stored),
h AS (SELECT file_name, received_at, text = '{S.CSV_HEADER}' AS header_ok FROM t WHERE line_number = 1),
d AS (
  SELECT t.*, h.header_ok,
    list_transform(regexp_extract_all(',' || t.text, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: nullif(CASE WHEN length(x) >= 2 AND prefix(x, '"') AND suffix(x, '"')
                  THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, '')) AS f
  FROM t LEFT JOIN h USING (file_name, received_at) WHERE t.line_number > 1),
r AS (
  SELECT *, CASE WHEN NOT coalesce(header_ok, false) THEN 'bad_header'
    WHEN len(f) <> 50 THEN 'field_count'
    WHEN f[1] IS NULL THEN 'missing_encounter_id'
    WHEN NOT ({_INT_OK}) THEN 'bad_integer' END AS reason
  FROM d)
"""

INGEST_EXTRACT_LINES_SQL = (
    PARSED_LINES_SQL
    + f"SELECT file_name, line_number, extracted_at, received_at, {_TYPED} FROM r WHERE reason IS NULL"
)

QUARANTINE_EXTRACT_LINES_SQL = (
    PARSED_LINES_SQL
    + "SELECT file_name, line_number, received_at, line, reason FROM r WHERE reason IS NOT NULL"
)

_MERGE_SQL = """
, v AS (
  SELECT * FROM (
    SELECT {cols}, 0 AS src, NULL::TIMESTAMPTZ AS e, NULL::TIMESTAMPTZ AS rc, NULL::VARCHAR AS fn,
           NULL::INTEGER AS ln FROM encounters
    UNION ALL
    SELECT {cols}, 1, extracted_at, received_at, file_name, line_number
    FROM (SELECT file_name, line_number, extracted_at, received_at, {typed} FROM r
          WHERE reason IS NULL {line_filter})))
SELECT {cols} FROM v
QUALIFY row_number() OVER (PARTITION BY encounter_id
  ORDER BY src DESC, e DESC NULLS LAST, rc DESC NULLS LAST, fn DESC NULLS LAST, ln DESC NULLS LAST) = 1
"""

_COLS = ", ".join(S.ENCOUNTER_COLUMNS)

UPSERT_ENCOUNTER_EXTRACTS_SQL = PARSED_LINES_SQL + _MERGE_SQL.format(
    cols=_COLS, typed=_TYPED, line_filter=""
)

ENCOUNTERS_AS_OF_SQL = PARSED_LINES_SQL + _MERGE_SQL.format(
    cols=_COLS, typed=_TYPED, line_filter="AND extracted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'"
)

READMISSION_LABEL_CORRECTIONS_SQL = f"""
WITH merged AS ({UPSERT_ENCOUNTER_EXTRACTS_SQL}),
bulk AS (SELECT DISTINCT encounter_id, readmitted FROM encounters)
SELECT b.readmitted AS before, m.readmitted AS after, CAST(count(*) AS BIGINT) AS encounters
FROM bulk b JOIN merged m USING (encounter_id)
WHERE b.readmitted IS DISTINCT FROM m.readmitted
GROUP BY b.readmitted, m.readmitted
"""

EXTRACT_DELIVERY_REPORT_SQL = (
    PARSED_LINES_SQL
    + """
, per AS (SELECT file_name, received_at, min(extracted_at) AS extracted_at,
            CAST(count_if(line_number > 1) AS BIGINT) AS data_lines FROM stored
          GROUP BY file_name, received_at),
bad AS (SELECT file_name, received_at, CAST(count(*) AS BIGINT) AS bad_lines FROM r
        WHERE reason IS NOT NULL GROUP BY file_name, received_at)
SELECT per.file_name, per.received_at, per.extracted_at, per.data_lines,
  coalesce(bad.bad_lines, 0) AS bad_lines,
  CAST(floor((epoch_us(per.received_at) - epoch_us(per.extracted_at)) / 1000000.0) AS BIGINT)
    AS delay_seconds,
  floor((epoch_us(per.received_at) - epoch_us(per.extracted_at)) / 1000000.0) > 86400 AS late,
  min(per.received_at) OVER (PARTITION BY per.file_name) < per.received_at AS redelivery
FROM per LEFT JOIN bad USING (file_name, received_at)
"""
)

DUPLICATE_EXTRACT_LINES_SQL = """
WITH stored AS (
  SELECT file_name, received_at, line_number, min(line) AS line
  FROM extract_lines GROUP BY file_name, received_at, line_number),
t AS (SELECT file_name, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line
      FROM stored WHERE line_number > 1)
SELECT line, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_name) AS BIGINT) AS files
FROM t WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""

ENCOUNTER_VERSION_HISTORY_SQL = PARSED_LINES_SQL + f"""
, v AS (
  SELECT DISTINCT {_COLS}, NULL::TIMESTAMPTZ AS valid_from FROM encounters
  UNION ALL
  SELECT * FROM (
    SELECT {_TYPED}, extracted_at FROM r WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY CAST(f[1] AS BIGINT), extracted_at
      ORDER BY received_at DESC, file_name DESC, line_number DESC) = 1)),
changed AS (
  SELECT * FROM v QUALIFY lag(row({_COLS})) OVER (
    PARTITION BY encounter_id ORDER BY valid_from NULLS FIRST) IS DISTINCT FROM row({_COLS}))
SELECT *, lead(valid_from) OVER o AS valid_to, lead(valid_from) OVER o IS NULL AS is_current
FROM changed WINDOW o AS (PARTITION BY encounter_id ORDER BY valid_from NULLS FIRST)
"""
