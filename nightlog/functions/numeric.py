"""Lenient number parsing: decimal text becomes a number, anything else null.

Spark's ANSI casts raise on junk such as ``n/a``; these helpers never do. A value
is a number when, blanks (spaces, tabs) at both ends aside, it is an optionally
signed decimal (``12``, ``-0.5``, ``.25``). ``NaN``, ``Infinity`` and exponent
forms are not decimal numbers and give null, and so do numbers too large for the
type. One regular-expression test and one
cast per value keep the generated code small.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t]*\z"
_EDGE_BLANKS = r"^[ \t]+|[ \t]+$"


def strip_blanks(text: Column) -> Column:
    """Remove spaces and tabs at both ends."""
    return F.regexp_replace(text, _EDGE_BLANKS, "")


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def starts_negative(text: Column) -> Column:
    """The text, blanks at its start aside, begins with '-'."""
    return text.rlike(r"^[ \t]*-")


def _finite(text: Column, kind: str) -> Column:
    """Decimal text as a number of type ``kind``, null if it is infinite."""
    number = text.try_cast(kind)
    return F.when(is_decimal(text) & (F.abs(number) != float("inf")), number)


def decimal_double(text: Column) -> Column:
    """Decimal text as a double; null for null and junk."""
    return _finite(text, "double")


def decimal_float(text: Column) -> Column:
    """Decimal text as a 32-bit float (parsed from the text, not via a double)."""
    return _finite(text, "float")
