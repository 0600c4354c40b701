"""Time parsing for the observation log. All log times are UTC wall times; the
helpers never depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# template_start after each 'T' is replaced by a space: exactly this shape.
STRICT_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# obs_timestamp: date, 'T' or one space, time, optional fraction of a second.
FLEXIBLE_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_utc_seconds(text: Column) -> Column:
    """Epoch seconds of ``yyyy-MM-dd HH:mm:ss`` (after 'T' -> ' '), read as UTC;
    null when the text has another shape or is not a real time."""
    spaced = F.translate(text, "T", " ")
    instant = F.concat(spaced, F.lit("Z")).try_cast("timestamp")
    return F.when(spaced.rlike(STRICT_TIMESTAMP), F.unix_seconds(instant))


def timestamp_ntz_flexible(text: Column) -> Column:
    """Wall time of ``yyyy-MM-dd[T ]HH:mm:ss[.f]`` as TIMESTAMP_NTZ, else null."""
    return F.when(text.rlike(FLEXIBLE_TIMESTAMP), F.translate(text, "T", " ").try_cast("timestamp_ntz"))


def utc_instant_flexible(text: Column) -> Column:
    """The same text read as a UTC instant (TIMESTAMP), else null."""
    spaced = F.concat(F.translate(text, "T", " "), F.lit("Z"))
    return F.when(text.rlike(FLEXIBLE_TIMESTAMP), spaced.try_cast("timestamp"))


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` as a DATE, else null."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def utc_date_of_seconds(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
