"""Column expressions shared by the models, audits and reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first, and weekday names, Monday first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# The same in Spanish, for reports in the shop's own language.
MONTH_NAMES_ES = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]
WEEKDAY_NAMES_ES = ["lunes", "martes", "miércoles", "jueves", "viernes", "sábado", "domingo"]
NAMES = {"en": (MONTH_NAMES, WEEKDAY_NAMES), "es": (MONTH_NAMES_ES, WEEKDAY_NAMES_ES)}

# Start of the first version of every slowly changing dimension row, so that
# sales older than the first snapshot still resolve.
HISTORY_START = "1900-01-01"
UNKNOWN = "Unknown"
UNKNOWN_KEY = -1


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_key(c: str | Column) -> Column:
    """Comparison form of a unique text key: trailing spaces removed, then lower-cased."""
    return F.lower(F.rtrim(col(c)))


def is_blank(c: str | Column) -> Column:
    """True when the text is null or empty after removing leading and trailing spaces (U+0020 only)."""
    return col(c).isNull() | (F.trim(col(c)) == F.lit(""))


def line_amount(quantity: str | Column, unit_price: str | Column) -> Column:
    """Exact line amount ``quantity * unit_price`` as decimal(18,2)."""
    return (col(quantity) * col(unit_price)).cast("decimal(18,2)")


def money_sum(c: str | Column) -> Column:
    """Exact sum of money, typed decimal(38,2) whatever the input precision."""
    return F.sum(col(c)).cast("decimal(38,2)")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(col(c).cast("date"), "month")


def period_start(c: str | Column, grain: str) -> Column:
    """First day of the day, month, quarter or year containing a date."""
    d = col(c).cast("date")
    if grain == "day":
        return d
    if grain in ("month", "quarter", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown grain {grain!r}")


def date_key(c: str | Column) -> Column:
    """The integer yyyyMMdd key of a date."""
    d = col(c).cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(c: str | Column, locale: str = "en") -> Column:
    """Full month name of a date in ``locale`` ('en' or 'es')."""
    return F.element_at(F.array(*[F.lit(m) for m in NAMES[locale][0]]), F.month(col(c)))


def weekday_name(c: str | Column, locale: str = "en") -> Column:
    """Full weekday name of a date in ``locale``; ``weekday()`` is 0 for Monday."""
    return F.element_at(F.array(*[F.lit(d) for d in NAMES[locale][1]]), F.weekday(col(c)) + 1)


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair of columns differs, treating two nulls as equal."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond
