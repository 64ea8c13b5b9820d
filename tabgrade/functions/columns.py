"""Reusable column expressions.

Everything here builds a ``Column`` from built-in Spark SQL functions, so the
expressions stay inside whole-stage code generation and push down where they
can.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabgrade.settings import LABEL, LABEL_MAX, LABEL_MIN, MEASUREMENTS, NULL_MARKERS


def normalized_role(col: str | Column = "role") -> Column:
    """A batch role compared trimmed and case-folded (``' Train '`` -> ``'train'``)."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def present(col: str | Column) -> Column:
    """True when a double value is neither null nor NaN (false, never null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def all_present(columns: Iterable[str] = MEASUREMENTS) -> Column:
    """True when every listed measurement is neither null nor NaN."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & present(name)
    return cond


def valid_label(col: str = LABEL) -> Column:
    """True when the grade can be trained on: an integer within 0..10 (false for null)."""
    return F.coalesce(F.col(col).between(LABEL_MIN, LABEL_MAX), F.lit(False))


def missing_columns(columns: Iterable[str] = MEASUREMENTS) -> Column:
    """Array of the names of null or NaN measurements, in the order given."""
    names = [F.when(~present(n), F.lit(n)) for n in columns]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def to_grade(raw: str | Column, lo: int | Column, hi: int | Column) -> Column:
    """Round a real-valued score to a grade: ``floor(x + 0.5)`` clamped to [lo, hi].

    Halves round up (4.5 -> 5, 4.49 -> 4).  Null and NaN stay null; ``least``
    and ``greatest`` would skip a null, so it is guarded first.
    """
    x = F.col(raw) if isinstance(raw, str) else raw
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    rounded = F.floor(x + F.lit(0.5))
    clamped = F.least(hi_c, F.greatest(lo_c, rounded))
    return F.when(present(x), clamped.cast("int"))


# Delimited-text helpers.

def strip_cr(col: str | Column) -> Column:
    """Drop one trailing carriage return."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "\r$", "")


def trim_blanks(col: str | Column) -> Column:
    """Trim leading and trailing whitespace (blanks and tabs)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_fields(line: str | Column, sep: str | Column) -> Column:
    """Split a line on a literal separator (no quote handling), keeping empty
    fields, after dropping one trailing carriage return; fields are trimmed."""
    sep_c = sep if isinstance(sep, Column) else F.lit(sep)
    pattern = F.concat(F.lit(r"\Q"), sep_c, F.lit(r"\E"))
    parts = F.split(strip_cr(line), pattern, -1)
    return F.transform(parts, lambda f: trim_blanks(f))


def is_blank(line: str | Column) -> Column:
    """True when a line holds only whitespace once its carriage return is dropped."""
    return trim_blanks(strip_cr(line)) == F.lit("")


def normalize_name(raw: str | Column) -> Column:
    """Clean a header name: trim, drop leading/trailing double quotes, trim,
    lower-case, and turn each run of inner blanks into one underscore.

    ``'""""pH""""'`` and ``' PH '`` both become ``'ph'``; ``'fixed acidity'``
    becomes ``'fixed_acidity'``.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    unquoted = F.regexp_replace(trim_blanks(c), r'^"+|"+$', "")
    return F.regexp_replace(F.lower(trim_blanks(unquoted)), r"\s+", "_")


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"


def is_null_marker(field: str | Column) -> Column:
    """True for a field that stands for a missing value: empty, NA or n/a (any case)."""
    c = F.col(field) if isinstance(field, str) else field
    return F.lower(c).isin(*NULL_MARKERS)


def is_decimal(field: str | Column) -> Column:
    """True for a decimal number written with '.' as point (``7.4``, ``0``, ``-3``)."""
    c = F.col(field) if isinstance(field, str) else field
    return F.coalesce(c.rlike(_DECIMAL), F.lit(False))


def is_int32(field: str | Column) -> Column:
    """True for an optionally signed run of digits that fits in 32 bits."""
    c = F.col(field) if isinstance(field, str) else field
    as_long = c.try_cast("bigint")
    return F.coalesce(
        c.rlike(_INTEGER) & as_long.between(-(2 ** 31), 2 ** 31 - 1), F.lit(False))


def parse_decimal(field: str | Column) -> Column:
    """The double value of a decimal field, null for a null marker or anything else."""
    c = F.col(field) if isinstance(field, str) else field
    return F.when(is_decimal(c), c.try_cast("double"))




def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    return F.trunc(utc_date(ts), "month")
