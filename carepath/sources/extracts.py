"""Landed CSV extract lines: parsing, validation and typed encounter versions.

Each stored row of ``extract_lines`` is one line of a landed file
(``file_name``, ``line_number``, ``line``, ``extracted_at``, ``received_at``).
A delivery is one (file_name, received_at); its line 1 is the header.

Parsing stays in Spark's JVM expressions: a regular expression splits the line
into fields (commas inside double quotes do not split), higher-order functions
unquote them, and casts type them. No Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath import schema as S

POSITION = ("file_name", "received_at", "line_number")
DELIVERY = ("file_name", "received_at")

# One field after its leading comma: text up to the next comma outside double quotes. The
# possessive quantifiers keep the match from recursing, whatever the field's length. The line is
# matched with a comma put in front, so every match consumes at least that comma and an empty
# first field is not skipped.
FIELD_PATTERN = r',((?:[^",]++|"(?:[^"]++|"")*+(?:"|\z))*+)'
INTEGER_PATTERN = r"\A-?[0-9]+\z"

REASONS = ("bad_header", "field_count", "missing_encounter_id", "bad_integer")


def without_trailing_cr(c: Column) -> Column:
    """The text with one trailing carriage return removed."""
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def _strip_cr(df: DataFrame, src: str = "line", out: str = "text") -> DataFrame:
    return df.withColumn(out, without_trailing_cr(F.col(src)))


def stored_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, received_at, line_number); stored copies count once.

    A partial aggregate collapses copies inside each task before the shuffle.
    """
    return lines.groupBy(*POSITION).agg(
        F.min("line").alias("line"), F.min("extracted_at").alias("extracted_at")
    )


def _unquote(f: Column) -> Column:
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    lone = F.replace(inner, F.lit('""'), F.lit("")).contains('"')  # the quotes don't enclose the whole field
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2) & ~lone
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def split_fields(text: Column) -> Column:
    """Array of the line's fields, unquoted; empty fields are NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def delivery_headers(lines: DataFrame) -> DataFrame:
    """Per delivery, whether its line 1 is the declared header (one row per delivery)."""
    heads = _strip_cr(lines.where(F.col("line_number") == 1))
    return heads.select(
        *DELIVERY, (F.col("text") == F.lit(S.CSV_HEADER)).alias("header_ok")
    )


def _integer_ok(field: Column, type_name: str) -> Column:
    return field.isNull() | (field.rlike(INTEGER_PATTERN) & field.try_cast(type_name).isNotNull())


def _line_checks(data: DataFrame) -> DataFrame:
    """Split each data line once and check it on its own (header aside).

    Adds ``line_reason`` (field_count, missing_encounter_id, bad_integer or
    NULL) and the 50 typed columns. The split array is referenced many times,
    so it is computed in its own projection; a later filter on the reason sits
    above the header join and cannot be pushed down into (and repeated inside)
    this projection.
    """
    data = data.withColumn("_f", split_fields(F.col("text")))
    f = F.col("_f")
    int_checks = [
        _integer_ok(f[i], "bigint" if name in S.BIGINT_COLUMNS else "int")
        for i, name in enumerate(S.ENCOUNTER_COLUMNS)
        if name in S.BIGINT_COLUMNS or name in S.INTEGER_COLUMNS
    ]
    ints_ok = int_checks[0]
    for check in int_checks[1:]:
        ints_ok = ints_ok & check
    line_reason = (
        F.when(F.size(f) != len(S.ENCOUNTER_COLUMNS), F.lit("field_count"))
        .when(f[0].isNull(), F.lit("missing_encounter_id"))
        .when(~ints_ok, F.lit("bad_integer"))
    )
    checked = data.select(
        "file_name", "line_number", "extracted_at", "received_at", "line", "_f",
        line_reason.alias("line_reason"),
    )
    fields_ok = F.col("line_reason").isNull()
    typed = [
        F.when(fields_ok, f[i].cast(S.ENCOUNTER_SCHEMA[name].dataType)).alias(name)
        for i, name in enumerate(S.ENCOUNTER_COLUMNS)
    ]
    return checked.select(
        "file_name", "line_number", "extracted_at", "received_at", "line", "line_reason", *typed
    )


def parse(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every distinct data line with its typed encounter columns and a ``reason``.

    ``reason`` is NULL for a valid line, else the first failed check of
    bad_header, field_count, missing_encounter_id, bad_integer. Header lines
    (line_number 1) are not returned; typed columns are NULL on invalid lines.
    ``headers`` holds the ``delivery_headers`` where ``lines`` may lack some.
    """
    stored = stored_lines(lines)
    headers = delivery_headers(stored) if headers is None else headers
    data = _line_checks(_strip_cr(stored.where(F.col("line_number") > 1)))
    joined = data.join(headers, list(DELIVERY), "left")
    header_ok = F.coalesce(F.col("header_ok"), F.lit(False))
    reason = F.when(~header_ok, F.lit("bad_header")).otherwise(F.col("line_reason"))
    return joined.select(
        "file_name", "line_number", "extracted_at", "received_at", "line",
        reason.alias("reason"),
        *[F.when(header_ok, F.col(c)).alias(c) for c in S.ENCOUNTER_COLUMNS],
    )


INGESTED_COLUMNS = ("file_name", "line_number", "extracted_at", "received_at", *S.ENCOUNTER_COLUMNS)
QUARANTINE_COLUMNS = ("file_name", "line_number", "received_at", "line", "reason")


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Typed encounter rows of the valid lines, with their file position and times."""
    return parsed.where(F.col("reason").isNull()).select(*INGESTED_COLUMNS)


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """The invalid data lines as stored, with the first reason each fails."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
