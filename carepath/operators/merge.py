"""Merging encounter versions: the latest version of each encounter wins.

A version carries an ordering key ``_version`` = (source, extracted_at,
received_at, file_name, line_number); source is 0 for the bulk extract and 1
for a landed line, so any line beats the bulk row. The merge is one aggregation
on encounter_id with ``max_by``: partial aggregation inside each task, then one
shuffle, so a heavily versioned encounter never gathers in one place. The result
does not depend on the order versions arrive in, which makes reruns and replays
of the same lines change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath import schema as S
from carepath.operators import cleaning

VERSION = "_version"
ROW = "_row"


def _row_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in S.ENCOUNTER_COLUMNS])


def bulk_version() -> F.Column:
    """The version key of bulk rows, which is less than that of any landed line."""
    return F.struct(
        F.lit(0).alias("source"),
        F.lit(None).cast("timestamp").alias("extracted_at"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_number"),
    )


def bulk_versions(encounters: DataFrame) -> DataFrame:
    """Bulk rows as versions that lose to every landed line."""
    return encounters.select("encounter_id", _row_struct().alias(ROW), bulk_version().alias(VERSION))


def line_versions(lines: DataFrame) -> DataFrame:
    """Typed valid extract lines as versions ordered by their extraction and landing."""
    version = F.struct(
        F.lit(1).alias("source"),
        F.col("extracted_at"),
        F.col("received_at"),
        F.col("file_name"),
        F.col("line_number"),
    )
    return lines.select("encounter_id", _row_struct().alias(ROW), version.alias(VERSION))


def stored_versions(table: DataFrame) -> DataFrame:
    """Rows of a stored merged table (50 columns plus ``_version``) as versions."""
    return table.select("encounter_id", _row_struct().alias(ROW), F.col(VERSION))


def latest(versions: DataFrame, keep_version: bool = True) -> DataFrame:
    """One row per encounter_id: the 50 columns of its greatest version."""
    merged = versions.groupBy("encounter_id").agg(
        F.max_by(F.col(ROW), F.col(VERSION)).alias(ROW), F.max(F.col(VERSION)).alias(VERSION)
    )
    return merged.select(*_columns(keep_version))


def _columns(keep_version: bool) -> list[F.Column]:
    return [F.col(f"{ROW}.{c}").alias(c) for c in S.ENCOUNTER_COLUMNS] + [F.col(VERSION)] * keep_version


def latest_of_stored(versions: DataFrame, keep_version: bool = True) -> DataFrame:
    """As ``latest``, for stored versions: only encounters with several are shuffled."""
    once, others = cleaning.split_repeats(versions, "encounter_id")
    return once.select(*_columns(keep_version)).unionByName(latest(others, keep_version))


def latest_of_table(table: DataFrame) -> DataFrame:
    """As ``latest``, for stored rows with a ``_version`` column: only encounters with several are shuffled."""
    once, others = cleaning.split_repeats(table, "encounter_id")
    return once.select(*S.ENCOUNTER_COLUMNS, VERSION).unionByName(latest(stored_versions(others)))


def history(versions: DataFrame) -> DataFrame:
    """The versions of each encounter that changed it, with the time span in which each held.

    Of versions extracted at the same time the greatest counts. One shuffle on encounter_id
    serves the aggregation and both windows.
    """
    row, start = F.col(ROW), F.col("valid_from")
    states = (
        versions.repartition("encounter_id")
        .groupBy("encounter_id", F.col(f"{VERSION}.extracted_at").alias("valid_from"))
        .agg(F.max_by(row, F.col(VERSION)).alias(ROW))
    )
    in_order = Window.partitionBy("encounter_id").orderBy(start.asc_nulls_first())
    changed = states.withColumn("_same", row.eqNullSafe(F.lag(ROW).over(in_order))).where("not _same")
    spans = changed.withColumn("valid_to", F.lead(start).over(in_order))
    return spans.select(
        *[F.col(f"{ROW}.{c}").alias(c) for c in S.ENCOUNTER_COLUMNS],
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


def label_changes(versions: DataFrame, label: str = "readmitted") -> DataFrame:
    """For encounters with a bulk row: the bulk ``label`` (before) and the winning one (after).

    Computed in the same single aggregation as the merge.
    """
    is_bulk = F.col(f"{VERSION}.source") == 0
    merged = versions.groupBy("encounter_id").agg(
        F.max(is_bulk.cast("int")).alias("_has_bulk"),
        F.max_by(F.col(f"{ROW}.{label}"), is_bulk).alias("before"),
        F.max_by(F.col(f"{ROW}.{label}"), F.col(VERSION)).alias("after"),
    )
    return merged.where(F.col("_has_bulk") == 1).select("encounter_id", "before", "after")
