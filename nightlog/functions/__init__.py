"""Column -> Column building blocks, all made of Spark's built-in expressions so
that they stay inside whole-stage code generation."""

from nightlog.functions.angles import (
    angle_status,
    angle_usable,
    dec_from_parts,
    ra_from_parts,
    split_angle,
    declination_degrees,
    declination_degrees_literal,
    right_ascension_degrees,
    right_ascension_degrees_literal,
)
from nightlog.functions.galactic import galactic_latitude, galactic_longitude, to_galactic
from nightlog.functions.numeric import decimal_double, decimal_float
from nightlog.functions.sampling import keyed_sample_condition, md5_bucket
from nightlog.functions.text import normalize_word, normalized_words, select_field, tokens
from nightlog.functions.times import (
    iso_date,
    strict_utc_seconds,
    timestamp_ntz_flexible,
    utc_date_of_seconds,
    utc_instant_flexible,
)

__all__ = [
    "angle_status",
    "angle_usable",
    "dec_from_parts",
    "ra_from_parts",
    "split_angle",
    "iso_date",
    "declination_degrees",
    "declination_degrees_literal",
    "right_ascension_degrees",
    "right_ascension_degrees_literal",
    "galactic_latitude",
    "galactic_longitude",
    "to_galactic",
    "decimal_double",
    "decimal_float",
    "keyed_sample_condition",
    "md5_bucket",
    "normalize_word",
    "normalized_words",
    "select_field",
    "tokens",
    "strict_utc_seconds",
    "timestamp_ntz_flexible",
    "utc_date_of_seconds",
    "utc_instant_flexible",
]
