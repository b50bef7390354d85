"""Column expressions built only from Spark's built-in functions.

Every builder returns a ``Column``; nothing here touches data, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepath import schema


def nullify(c: str | Column, sentinel: str = schema.UNKNOWN) -> Column:
    """The value, or NULL where it equals ``sentinel`` exactly."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(sentinel), F.lit(None).cast("string")).otherwise(c)


def decode(c: str | Column, mapping: Mapping[object, str]) -> Column:
    """Label of a code from a literal mapping; unmapped and NULL codes give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(
            c == F.lit(code), F.lit(label)
        )
    return expr.otherwise(F.lit(None).cast("string")) if expr is not None else F.lit(None).cast("string")


def row_total(cols: Iterable[str]) -> Column:
    """Sum of integer columns with NULL read as 0."""
    total = None
    for c in cols:
        term = F.coalesce(F.col(c), F.lit(0))
        total = term if total is None else total + term
    return total.cast("int")


def flag(c: str | Column, values: Iterable[str]) -> Column:
    """1 where the value is one of ``values`` exactly, otherwise 0 (NULL included)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(*values), F.lit(1)).otherwise(F.lit(0)).cast("int")


def band_lower_bound(c: str | Column) -> Column:
    """Lower bound of a band written '[a-b)', or NULL when the text has another form."""
    c = F.col(c) if isinstance(c, str) else c
    pattern = r"\A\[([0-9]+)-([0-9]+)\)\z"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1).try_cast("bigint"))


def age_group(c: str | Column, groups=schema.AGE_GROUPS) -> Column:
    """Age group label from the lower bound of the age band (see ``schema.AGE_GROUPS``)."""
    lower = band_lower_bound(c)
    expr = None
    for label, bound in sorted(groups, key=lambda g: -g[1]):
        cond = lower >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def diagnosis_number(c: str | Column) -> Column:
    """The number before any '.' of an ICD-9 code when that text is all digits, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    head = F.substring_index(c, ".", 1)
    return F.when(head.rlike(r"\A[0-9]+\z"), head.try_cast("decimal(38,0)"))


def diagnosis_category(c: str | Column, categories=schema.DIAGNOSIS_CATEGORIES) -> Column:
    """Diagnosis group of a code: NULL stays NULL, unmatched codes are 'Other'."""
    c = F.col(c) if isinstance(c, str) else c
    n = diagnosis_number(c)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for label, ranges in categories:
        cond = None
        for lo, hi in ranges:
            part = n.between(lo, hi) if lo != hi else (n == F.lit(lo))
            cond = part if cond is None else (cond | part)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(schema.OTHER_CATEGORY))


def round_half_up_mean(total: Column, n: Column, digits: int = 2) -> Column:
    """Mean ``total / n`` of non-negative integers rounded half up, computed exactly.

    ``round(avg(x), 2)`` rounds an already-rounded double; integer arithmetic keeps
    the halfway cases exact: floor((2 * 10^d * total + n) / (2n)) / 10^d.
    """
    scale = 10**digits
    num = F.lit(2 * scale).cast("decimal(10,0)") * total.cast("decimal(20,0)") + n.cast("decimal(20,0)")
    den = (F.lit(2) * n).cast("decimal(20,0)")
    # Decimal division rounds its result, so only a multiple of the divisor is divided.
    return F.when(n > 0, ((num - num % den) / den).cast("double") / F.lit(scale))


def rate(part: Column, whole: Column) -> Column:
    """part / whole as a double fraction (NULL when whole is 0)."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))
