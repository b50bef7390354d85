"""Structured Streaming over landed extract lines.

Landed files arrive in a landing folder as Parquet with the ``extract_lines``
columns. A delivery's header and its data lines may come in different
micro-batches, in either order. Each job is a ``foreachBatch`` sink run with a
checkpoint location; stopping and restarting resumes after the last committed batch.

Stops and replays are harmless by construction:

* the encounter table is stored bucketed by ``pmod(xxhash64(encounter_id), B)``;
  a batch adds its own versions to the buckets it touches, in new folders, and then
  switches to these. Readers take the latest version of each encounter (a max over
  version keys does not care how often or in what order a version is seen);
* per-batch outputs (headers, waiting lines, quarantine, parsed positions) are written to
  partitions named by the batch id, so a replayed batch replaces its own output;
* aggregates are recomputed from stored state for the keys a batch touched
  (buckets, days, weeks), never accumulated by adding deltas.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath import schema as S
from carepath.operators import features, merge
from carepath.sources import extracts as X
from carepath.sources import files

EXTRACT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

_BATCH_LINE_SCHEMA = T.StructType([*EXTRACT_LINE_SCHEMA, T.StructField("batch_id", T.LongType())])
_QUARANTINE_SCHEMA = "file_name string, line_number int, received_at timestamp, line string, reason string"
_STATE_SCHEMA = "bucket int, rows_in string, counts_in string"
_COUNTS_SCHEMA = "diag_1_category string, total_cases bigint, readmitted_cases bigint"

# Bucket sizing: enough buckets that one holds about this many encounters, at least the minimum.
ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 16
#: Writes that a bucket consists of at most; the next batch merges them into one.
WRITES_PER_BUCKET = 16


def landed_lines(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed extract lines."""
    reader = spark.readStream.schema(EXTRACT_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_dir)


def run_until_caught_up(
    stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_dir: str, name: str
) -> None:
    """Process everything landed so far, in micro-batches, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store what a micro-batch gives; a replay replaces it."""
    _dynamic_overwrite(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"])


def _write_buckets(df: DataFrame, path: str, buckets: int) -> dict[int, str]:
    """Write rows to a new folder per bucket; returns the name of the write for each bucket."""
    write = f"w{uuid.uuid4().hex}"
    with files.open_folders(df.sparkSession, buckets):
        df.write.partitionBy("bucket").parquet(f"{path}/write={write}")
    names = files.folder_names(df.sparkSession, f"{path}/write={write}")
    return {int(n.removeprefix("bucket=")): write for n in names if n.startswith("bucket=")}


def bucket_of(c: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(c)), F.lit(buckets)).cast("int")


class DeliveryLog:
    """Headers, waiting lines and quarantine of the landed deliveries.

    A data line whose delivery has no header yet counts as ``bad_header`` and waits; when the
    header comes, the line is checked again.
    """

    def __init__(self, root: str):
        self.headers = f"{root}/headers"
        self.waiting = f"{root}/waiting"
        self.quarantine = f"{root}/quarantine"

    def _known_headers(self, spark: SparkSession, received: Column | None = None) -> DataFrame:
        lines = spark.read.schema(_BATCH_LINE_SCHEMA).parquet(self.headers)
        return X.delivery_headers(X.stored_lines(lines if received is None else lines.where(received)))

    def parse(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's data lines as ``extracts.parse`` gives them, with the earlier lines whose
        header this batch brings.

        Of what earlier batches stored, only deliveries from the time span of this batch are read.
        """
        spark = batch.sparkSession
        at = F.unix_micros("received_at")
        span = [F.timestamp_micros(F.lit(t).cast("bigint")) for t in batch.agg(F.min(at), F.max(at)).first()]
        received = F.col("received_at").between(*span)
        heads = batch.where(F.col("line_number") == 1)
        data = batch.where(F.col("line_number") > 1)
        write_batch(heads, self.headers, batch_id)
        known = self._known_headers(spark, received)
        write_batch(data.join(known, list(X.DELIVERY), "left_anti"), self.waiting, batch_id)
        waited = (
            spark.read.schema(_BATCH_LINE_SCHEMA).parquet(self.waiting)
            .where((F.col("batch_id") != batch_id) & received)
            .drop("batch_id")
            .join(heads.select(*X.DELIVERY), list(X.DELIVERY), "left_semi")
        )
        return X.parse(data.unionByName(waited), known)

    def store_invalid(self, parsed: DataFrame, batch_id: int) -> None:
        write_batch(X.invalid_lines(parsed), self.quarantine, batch_id)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Every invalid line landed so far, once, with the first reason it fails."""
        rows = spark.read.schema(_QUARANTINE_SCHEMA).parquet(self.quarantine)
        good = self._known_headers(spark).where("header_ok")
        still_bad = (F.col("reason") != "bad_header") | F.col("header_ok").isNull()
        return (
            rows.join(good, list(X.DELIVERY), "left")
            .where(still_bad)
            .select(*X.QUARANTINE_COLUMNS)
            .dropDuplicates(list(X.POSITION))
        )

    def quarantine_summary(self, spark: SparkSession) -> DataFrame:
        """Quarantined lines per sending system (second part of the file's path) and reason."""
        system = F.get(F.split("file_name", "/"), F.lit(1)).alias("system")
        return self.quarantined(spark).groupBy(system, "reason").agg(F.count(F.lit(1)).alias("lines"))


def stream_quarantine(
    spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int | None = None
) -> DeliveryLog:
    """Bring the quarantine at ``root`` up to date with everything landed so far."""
    log = DeliveryLog(root.rstrip("/"))
    run_until_caught_up(
        landed_lines(spark, landing_dir, files_per_trigger),
        lambda batch, batch_id: log.store_invalid(log.parse(batch, batch_id), batch_id),
        f"{root}/_checkpoint",
        "quarantine",
    )
    return log


# ---------------------------------------------------------------------------
# The merged encounter table, kept current by a stream.


class EncounterTable:
    """Merged encounter table (50 columns + version key) bucketed by encounter_id.

    Every write goes to a new folder, and a small state table written after it names the folders
    that hold each bucket: the bulk rows and what later batches brought, until a batch merges them.
    The latest complete state counts, so a run that stops midway leaves the table as it was.
    Replaced folders stay, for readers that still use them.

    With ``diagnosis_rates`` a per-bucket count of rows and readmissions by
    primary diagnosis category is kept beside it, for every bucket that has none yet.
    """

    def __init__(self, root: str, buckets: int | None = None, diagnosis_rates: bool = False):
        self.root = root.rstrip("/")
        self.table = f"{self.root}/encounters"
        self.rates = f"{self.root}/diagnosis_counts"
        self.states = f"{self.root}/states"
        self.log = DeliveryLog(self.root)
        self.buckets = buckets
        self.diagnosis_rates = diagnosis_rates
        # Per bucket, the writes that hold its rows (joined by commas) and its counts.
        self.rows_in: dict[int, str | None] = {}
        self.counts_in: dict[int, str | None] = {}

    def _restore(self, spark: SparkSession) -> bool:
        """Take up the latest complete state; False where there is none."""
        for number in sorted(map(int, files.folder_names(spark, self.states)), reverse=True):
            if files.path_exists(spark, f"{self.states}/{number}/_SUCCESS"):
                state = spark.read.schema(_STATE_SCHEMA).parquet(f"{self.states}/{number}").collect()
                self.rows_in = {r["bucket"]: r["rows_in"] for r in state}
                self.counts_in = {r["bucket"]: r["counts_in"] for r in state}
                self.buckets = len(state)
                return True
        return False

    def _switch(self, spark: SparkSession) -> None:
        """Count missing diagnosis figures, then make the current folders the table's state."""
        missing = [b for b, w in self.rows_in.items() if w and not self.counts_in.get(b)]
        if self.diagnosis_rates and missing:
            counts = self._bucket_counts(self._latest(spark, missing))
            self.counts_in |= _write_buckets(counts, self.rates, self.buckets)
        rows = [(b, self.rows_in.get(b), self.counts_in.get(b)) for b in range(self.buckets)]
        number = max(map(int, files.folder_names(spark, self.states)), default=0) + 1
        state = spark.createDataFrame(rows, _STATE_SCHEMA).coalesce(1)
        state.write.parquet(f"{self.states}/{number}")

    def _store(self, rows: DataFrame, merged: Collection[int] = ()) -> None:
        """Add rows to their buckets; those of ``merged`` buckets replace what these held."""
        written = _write_buckets(
            rows.withColumn("bucket", bucket_of("encounter_id", self.buckets)), self.table, self.buckets
        )
        for b, write in written.items():
            before = None if b in merged else self.rows_in.get(b)
            self.rows_in[b] = f"{before},{write}" if before else write
        self.counts_in |= dict.fromkeys(written)
        self._switch(rows.sparkSession)

    @staticmethod
    def _read(
        spark: SparkSession, path: str, writes: dict[int, str | None], buckets: Collection[int]
    ) -> DataFrame | None:
        """The given buckets; None when all of them are empty."""
        found = [f"{path}/write={w}/bucket={b}" for b in buckets if writes.get(b) for w in writes[b].split(",")]
        return spark.read.option("basePath", path).parquet(*found) if found else None

    def _latest(self, spark: SparkSession, buckets: Collection[int]) -> DataFrame | None:
        """The latest version of each encounter in the given buckets; None when all of them are empty."""
        rows = self._read(spark, self.table, self.rows_in, buckets)
        if rows is None or not any("," in (self.rows_in.get(b) or "") for b in buckets):
            return rows
        return merge.latest_of_table(rows).withColumn("bucket", bucket_of("encounter_id", self.buckets))

    def bootstrap(self, encounters: DataFrame) -> None:
        """Start from the bulk extract (one row per encounter) unless the table exists.

        The bucket count is fixed here, sized to the bulk extract unless given,
        and every later run uses the same layout. ``encounters`` is read several times: pass stored rows.
        """
        spark = encounters.sparkSession
        if self._restore(spark):
            uncounted = any(w and not self.counts_in.get(b) for b, w in self.rows_in.items())
            if self.diagnosis_rates and uncounted:
                self._switch(spark)
            return
        if self.buckets is None:
            self.buckets = max(MIN_BUCKETS, -(-encounters.count() // ROWS_PER_BUCKET))
        self._store(merge.latest_of_table(encounters.withColumn(merge.VERSION, merge.bulk_version())))

    def _bucket_counts(self, rows: DataFrame) -> DataFrame:
        prepared = features.derive(features.clean(rows.select("bucket", *S.ENCOUNTER_COLUMNS)))
        return prepared.groupBy("bucket", "diag_1_category").agg(
            F.count(F.lit(1)).alias("total_cases"),
            F.sum("readmission_flag").cast("bigint").alias("readmitted_cases"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: quarantine invalid lines, add valid ones to the buckets they touch."""
        spark = batch.sparkSession
        parsed = self.log.parse(batch, batch_id).persist()
        try:
            self.log.store_invalid(parsed, batch_id)
            versions = merge.line_versions(X.valid_lines(parsed))
            bucket = bucket_of("encounter_id", self.buckets).alias("bucket")
            touched = [r["bucket"] for r in versions.select(bucket).distinct().collect()]
            if not touched:
                return
            full = [b for b in touched if (self.rows_in.get(b) or "").count(",") + 1 >= WRITES_PER_BUCKET]
            current = self._read(spark, self.table, self.rows_in, full)
            if current is not None:
                versions = versions.unionByName(merge.stored_versions(current))
            self._store(merge.latest(versions, keep_version=True), merged=full)
        finally:
            parsed.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        self._restore(spark)
        rows = self._latest(spark, self.rows_in)
        if rows is None:
            return spark.createDataFrame([], S.ENCOUNTER_SCHEMA)
        return rows.select(*S.ENCOUNTER_COLUMNS)

    def readmission_rate_by_diagnosis(self, spark: SparkSession) -> DataFrame:
        self._restore(spark)
        counts = self._read(spark, self.rates, self.counts_in, self.counts_in)
        if counts is None:
            counts = spark.createDataFrame([], _COUNTS_SCHEMA)
        out = counts.groupBy("diag_1_category").agg(
            F.sum("total_cases").cast("bigint").alias("total_cases"),
            F.sum("readmitted_cases").cast("bigint").alias("readmitted_cases"),
        )
        return out.withColumn(
            "readmission_rate",
            F.lit(100.0) * F.col("readmitted_cases") / F.col("total_cases"),
        ).orderBy(F.desc("readmission_rate"), F.asc_nulls_first("diag_1_category"))


def stream_encounter_upserts(
    spark: SparkSession,
    landing_dir: str,
    encounters: DataFrame,
    root: str,
    buckets: int | None = None,
    files_per_trigger: int | None = None,
    diagnosis_rates: bool = False,
) -> EncounterTable:
    """Bring the encounter table at ``root`` up to date with everything landed so far.

    Call again after more files land: the stream resumes from its checkpoint.
    """
    table = EncounterTable(root, buckets, diagnosis_rates)
    table.bootstrap(encounters)
    run_until_caught_up(
        landed_lines(spark, landing_dir, files_per_trigger),
        table.apply,
        f"{root}/_checkpoint",
        "encounter_upserts",
    )
    return table


# ---------------------------------------------------------------------------
# Feed volume per extraction day and readmission per extraction week.


def _unix_day(ts: F.Column) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def extraction_day(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(_unix_day(ts))


def _unix_monday(ts: F.Column) -> F.Column:
    # 1970-01-01 (unix day 0) was a Thursday, so Mondays are the days d with (d + 3) % 7 == 0.
    return (F.floor((_unix_day(ts) + F.lit(3)) / F.lit(7)) * 7 - 3).cast("int")


def extraction_week(ts: F.Column) -> F.Column:
    """Monday 00:00 UTC on or before the timestamp."""
    return F.timestamp_seconds(_unix_monday(ts).cast("bigint") * 86_400)


def extraction_week_date(ts: F.Column) -> F.Column:
    """Date of the Monday (UTC) on or before the timestamp."""
    return F.date_from_unix_date(_unix_monday(ts))


class LineLedger:
    """Every landed line position with its kind, stored by extraction day and batch.

    Kinds: 'header', 'valid', 'invalid'. Valid positions carry encounter_id and
    readmitted. Per-day volumes and per-week readmission figures are
    recomputed for the days and weeks a batch touched.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.log = DeliveryLog(self.root)
        self.positions = f"{self.root}/positions"
        self.daily = f"{self.root}/volume_by_day"
        self.weekly = f"{self.root}/readmission_by_week"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = X.stored_lines(batch)
        headers = stored.where(F.col("line_number") == 1).select(
            *X.POSITION, "extracted_at", F.lit("header").alias("kind"),
            F.lit(None).cast("bigint").alias("encounter_id"),
            F.lit(None).cast("string").alias("readmitted"),
        )
        parsed = self.log.parse(batch, batch_id)
        data = parsed.select(
            *X.POSITION, "extracted_at",
            F.when(F.col("reason").isNull(), "valid").otherwise("invalid").alias("kind"),
            "encounter_id", "readmitted",
        )
        rows = (
            headers.unionByName(data)
            .withColumn("day", extraction_day(F.col("extracted_at")))
            .withColumn("batch_id", F.lit(batch_id))
        )
        _dynamic_overwrite(rows, self.positions, ["day", "batch_id"])
        days = [r["day"] for r in spark.read.parquet(self.positions).where(
            F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if not days:
            return
        ledger = spark.read.parquet(self.positions)
        touched_days = ledger.where(F.col("day").isin(days))
        _dynamic_overwrite(self._daily(touched_days), self.daily, ["day"])
        weeks = sorted({_monday_of(d) for d in days})
        week_days = [w + timedelta(days=d) for w in weeks for d in range(7)]
        week_rows = ledger.where(F.col("day").isin(week_days)).withColumn(
            "week", extraction_week_date(F.col("extracted_at"))
        )
        _dynamic_overwrite(self._weekly(week_rows), self.weekly, ["week"])

    @staticmethod
    def _latest(rows: DataFrame, period: str) -> DataFrame:
        """Each position once, as the last batch that checked it found it."""
        found = F.max_by(F.struct("kind", "encounter_id", "readmitted"), "batch_id").alias("found")
        return rows.groupBy(period, *X.POSITION).agg(found).select(period, *X.POSITION, "found.*")

    @staticmethod
    def _daily(rows: DataFrame) -> DataFrame:
        positions = LineLedger._latest(rows, "day")
        return positions.groupBy("day").agg(
            F.countDistinct("file_name").alias("files"),
            F.countDistinct("file_name", "received_at").alias("deliveries"),
            F.count_if(F.col("kind") == "valid").cast("bigint").alias("valid_lines"),
            F.count_if(F.col("kind") == "invalid").cast("bigint").alias("invalid_lines"),
        )

    @staticmethod
    def _weekly(rows: DataFrame) -> DataFrame:
        versions = LineLedger._latest(rows, "week").where(F.col("kind") == "valid")
        out = versions.groupBy("week").agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("encounter_id").alias("encounters"),
            F.avg(
                F.coalesce(F.col("readmitted").isin(*S.READMITTED_VALUES), F.lit(False)).cast("double")
            ).alias(
                "readmitted_share"
            ),
        )
        return out.withColumn(
            "week_start", F.timestamp_seconds(F.unix_date("week").cast("bigint") * 86_400)
        )

    def volume_by_day(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.daily).select(
            "day", "files", "deliveries", "valid_lines", "invalid_lines"
        )

    def readmission_by_week(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.weekly).select(
            "week_start", "versions", "encounters", "readmitted_share"
        )


def _monday_of(day: date) -> date:
    return day - timedelta(days=day.weekday())


def stream_line_ledger(
    spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int | None = None
) -> LineLedger:
    """Bring the line ledger and its day and week figures up to date with what has landed."""
    ledger = LineLedger(root)
    run_until_caught_up(
        landed_lines(spark, landing_dir, files_per_trigger),
        ledger.apply,
        f"{root}/_checkpoint",
        "line_ledger",
    )
    return ledger
