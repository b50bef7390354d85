"""Alerts for rejected extract lines that no sending system has repaired in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources import extracts as X
from carepath.streaming import extract_stream as XS

DAYS_TO_REPAIR = 7

_LINES_SCHEMA = (
    "file_name string, received_at timestamp, line_number int, encounter_id bigint, reason string, batch_id bigint"
)
_ALERT_COLUMNS = ("file_name", "received_at", "line_number", "encounter_id", "reason", "due_at")


def later(ts: Column, days: int) -> Column:
    """The time so many times 24 hours later, whatever the session's time zone."""
    return F.timestamp_micros(F.unix_micros(ts) + days * 86_400_000_000)


def named_encounter(line: Column) -> Column:
    """The encounter that a rejected line is about: its first field, if that is a bigint."""
    first = F.get(X.split_fields(X.without_trailing_cr(line)), F.lit(0))
    return F.when(first.rlike(X.INTEGER_PATTERN), first.try_cast("bigint"))


class RepairAlerts:
    """Alerts at ``root``: rejected lines whose encounter no valid line named until ``due_at``.

    Deliveries land in order of ``received_at``; the lines of one may be spread over batches. An
    alert is raised by the first batch with a delivery received after ``due_at``, and stays. Each
    batch looks only at lines that became due since the one before it, and at the repairs of that
    time. What a batch stores is replaced if it runs again.
    """

    def __init__(self, root: str, days: int = DAYS_TO_REPAIR):
        self.days = days
        self.log = XS.DeliveryLog(root)
        self.lines = f"{root}/lines"
        self.newest = f"{root}/newest"
        self.alerts = f"{root}/alerts"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = self.log.parse(batch, batch_id)
        about = F.when(F.col("reason").isNull(), F.col("encounter_id")).otherwise(named_encounter(F.col("line")))
        lines = parsed.select(*X.POSITION, about.alias("encounter_id"), "reason")
        XS.write_batch(lines.where("encounter_id IS NOT NULL"), self.lines, batch_id)
        XS.write_batch(batch.agg(F.max("received_at").alias("received_at")), self.newest, batch_id)
        XS.write_batch(self._newly_overdue(spark, batch_id), self.alerts, batch_id)

    def _newly_overdue(self, spark: SparkSession, batch_id: int) -> DataFrame:
        newest = spark.read.schema("received_at timestamp, batch_id bigint").parquet(self.newest)
        at = F.unix_micros("received_at")
        before, now = newest.where(F.col("batch_id") <= batch_id).agg(
            F.max(F.when(F.col("batch_id") < batch_id, at)), F.max(at)
        ).first()
        # Lines due from ``before`` on and earlier than ``now``; all their repairs have landed.
        grace = self.days * 86_400_000_000
        first = F.timestamp_micros(F.lit(before - grace)) if before is not None else None
        last = F.timestamp_micros(F.lit(now - grace if now is not None else None).cast("bigint"))
        lines = spark.read.schema(_LINES_SCHEMA).parquet(self.lines).where(F.col("batch_id") <= batch_id)
        if first is not None:
            lines = lines.where(F.col("received_at") >= first)
        # A line may be checked again when its header lands: the last result counts.
        due = lines.where(F.col("received_at") < last).groupBy(*X.POSITION).agg(
            F.max_by(F.struct("encounter_id", "reason"), "batch_id").alias("found")
        )
        due = due.select(*X.POSITION, "found.*", later(F.col("received_at"), self.days).alias("due_at"))
        repairs = lines.where("reason IS NULL").select("encounter_id", F.col("received_at").alias("repaired_at"))
        in_time = F.col("repaired_at").between(F.col("received_at"), F.col("due_at"))
        same = F.col("line.encounter_id") == F.col("repair.encounter_id")
        overdue = due.where("reason IS NOT NULL").alias("line").join(repairs.alias("repair"), same & in_time, "left_anti")
        return overdue.select(*_ALERT_COLUMNS)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every alert raised so far."""
        schema = _LINES_SCHEMA.replace("batch_id", "due_at timestamp, batch_id")
        return spark.read.schema(schema).parquet(self.alerts).select(*_ALERT_COLUMNS)


def stream_overdue_repairs(
    spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int | None = None
) -> RepairAlerts:
    """Bring the alerts at ``root`` up to date with everything landed so far.

    Call again after more deliveries land: the stream resumes from its checkpoint.
    """
    alerts = RepairAlerts(root.rstrip("/"))
    XS.run_until_caught_up(
        XS.landed_lines(spark, landing_dir, files_per_trigger), alerts.apply, f"{root}/_checkpoint", "overdue_repairs"
    )
    return alerts
