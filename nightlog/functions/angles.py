"""Sexagesimal angle parsing.

An angle is *usable* when its text splits at ``:`` into exactly three parts that
are all finite decimal numbers (blanks around parts ignored), e.g. ``05:23:34.5``
or ``-29:00:28.1``. Two conventions are offered:

* standard: right ascension is in hours of time (x15 to degrees); the sign of a
  declination comes from the text and applies to the whole angle, so
  ``-00:30:00`` is -0.5 degrees.
* literal: hours are used as degrees and minutes/seconds are added to the signed
  degree part, so ``-29:30:00`` gives -28.5 and ``-00:30:00`` gives +0.5. This
  reproduces archives built with that arithmetic.

Every function exists for whole texts and for texts already split into their
three parts (the science exposure dataset stores the parts as strings).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightlog.functions.numeric import decimal_double, starts_negative


def split_angle(text: Column) -> tuple[Column, Column, Column]:
    """Parts 0, 1, 2 of the text split at ':' (null when absent)."""
    pieces = F.split(text, ":", -1)
    return F.get(pieces, 0), F.get(pieces, 1), F.get(pieces, 2)


def _three_parts(text: Column) -> Column:
    return F.size(F.split(text, ":", -1)) == 3


def _value(parts, first_abs: bool):
    d, m, s = (decimal_double(p) for p in parts)
    first = F.abs(d) if first_abs else d
    # all three must be numbers; null propagation makes the sum null otherwise
    return first + m / 60.0 + s / 3600.0


def ra_from_parts(h: Column, m: Column, s: Column, convention: str = "standard") -> Column:
    hours = _value((h, m, s), first_abs=False)
    return hours * 15.0 if convention == "standard" else hours


def dec_from_parts(d: Column, m: Column, s: Column, convention: str = "standard") -> Column:
    if convention == "standard":
        magnitude = _value((d, m, s), first_abs=True)
        return F.when(starts_negative(d), -magnitude).otherwise(magnitude)
    return _value((d, m, s), first_abs=False)


def right_ascension_degrees(text: Column, convention: str = "standard") -> Column:
    """Right ascension text to degrees; null when unusable."""
    return F.when(_three_parts(text), ra_from_parts(*split_angle(text), convention=convention))


def declination_degrees(text: Column, convention: str = "standard") -> Column:
    """Declination text to signed degrees; null when unusable."""
    return F.when(_three_parts(text), dec_from_parts(*split_angle(text), convention=convention))


def right_ascension_degrees_literal(text: Column) -> Column:
    return right_ascension_degrees(text, "literal")


def declination_degrees_literal(text: Column) -> Column:
    return declination_degrees(text, "literal")


def angle_status(text: Column) -> Column:
    """Why an angle text does or does not parse: ``null``, ``parts`` (not three
    ``:``-separated parts), ``number`` (a part is not a finite decimal) or ``ok``."""
    parts = [decimal_double(p) for p in split_angle(text)]
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(~_three_parts(text), F.lit("parts"))
        .when(parts[0].isNull() | parts[1].isNull() | parts[2].isNull(), F.lit("number"))
        .otherwise(F.lit("ok"))
    )


def angle_usable(text: Column) -> Column:
    return angle_status(text) == "ok"
