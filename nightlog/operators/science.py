"""From the raw observation log to dated science exposures and galactic rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightlog.functions.angles import dec_from_parts, ra_from_parts, split_angle
from nightlog.functions.galactic import GALACTIC_ROTATION
from nightlog.functions.numeric import decimal_float
from nightlog.functions.times import strict_utc_seconds
from nightlog.schemas import GALACTIC_COLUMNS, SCIENCE_COLUMNS


def is_science() -> Column:
    """Science exposures: category exactly 'SCIENCE' and type exactly 'OBJECT'
    (case and blanks matter). Both are plain equalities, so the scan pushes
    them down to Parquet row-group statistics."""
    return (F.col("category") == "SCIENCE") & (F.col("obs_type") == "OBJECT")


def science_rows(log: DataFrame) -> DataFrame:
    return log.filter(is_science())


def extract_science(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Dated science exposures with split coordinates.

    Keeps science rows whose ``template_start`` (each 'T' read as a space) is
    exactly ``yyyy-MM-dd HH:mm:ss``, read as UTC. Coordinates are split at ':'
    into six strings kept as written (so ``-00`` keeps its sign);
    ``exposition_time`` becomes a 32-bit float, null when it is not a number.
    Rows with bad coordinates or exposure stay, with the columns in ``keep``. Narrow
    transformation: no shuffle.
    """
    ra = split_angle(F.col("right_ascension"))
    dec = split_angle(F.col("declination"))
    return (
        science_rows(log)
        .select(
            *[p.alias(n) for p, n in zip(ra, ["ra_deg", "ra_min", "ra_sec"])],
            *[p.alias(n) for p, n in zip(dec, ["dec_deg", "dec_min", "dec_sec"])],
            F.col("instrument"),
            decimal_float(F.col("exposition_time")).alias("exposition_time"),
            strict_utc_seconds(F.col("template_start")).alias("template_start_unix"),
            *keep,
        )
        .filter(F.col("template_start_unix").isNotNull())
        .select(*keep, *SCIENCE_COLUMNS)
    )


def to_galactic_rows(science: DataFrame, convention: str = "standard", keep: Sequence[str] = ()) -> DataFrame:
    """Galactic longitude/latitude (``gal_ra``/``gal_dec``) of science exposures.

    ``convention='standard'`` reads right ascension in hours and signs the whole
    declination; ``'literal'`` uses hours as degrees and adds minutes to the
    signed degree part. An unusable angle nulls both outputs. Columns in ``keep``
    come first.

    The angles, the rotated unit vector and the final angles are computed in
    three projections, so each parse and each product is evaluated once per
    row and the generated code stays small.
    """
    ra = ra_from_parts(F.col("ra_deg"), F.col("ra_min"), F.col("ra_sec"), convention)
    dec = dec_from_parts(F.col("dec_deg"), F.col("dec_min"), F.col("dec_sec"), convention)
    angles = science.select(ra.alias("_ra"), dec.alias("_dec"), "instrument", "exposition_time", "template_start_unix", *keep)
    alpha, delta = F.radians("_ra"), F.radians("_dec")
    unit = (F.cos(delta) * F.cos(alpha), F.cos(delta) * F.sin(alpha), F.sin(delta))
    vec = angles.select(
        *[(r[0] * unit[0] + r[1] * unit[1] + r[2] * unit[2]).alias(n) for r, n in zip(GALACTIC_ROTATION, "xyz")],
        "instrument",
        "exposition_time",
        "template_start_unix",
        *keep,
    )
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    return vec.select(
        *keep,
        F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0)).alias("gal_ra"),
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("gal_dec"),
        *GALACTIC_COLUMNS[2:],
    )
