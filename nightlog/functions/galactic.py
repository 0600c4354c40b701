"""Equatorial (J2000) to galactic coordinates.

The rotation is the published J2000 equatorial-to-galactic matrix (Hipparcos
catalogue, vol. 1), to eight decimals. Rows give x, y, z of the galactic unit
vector from the equatorial one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equatorial -> galactic rotation matrix, row by row.
GALACTIC_ROTATION = (
    (-0.05487556, -0.87343709, -0.48383502),
    (0.49410943, -0.44482963, 0.74698225),
    (-0.86766615, -0.19807637, 0.45598378),
)


def _rotated(ra_deg: Column, dec_deg: Column):
    alpha = F.radians(ra_deg)
    delta = F.radians(dec_deg)
    v = (F.cos(delta) * F.cos(alpha), F.cos(delta) * F.sin(alpha), F.sin(delta))
    return [row[0] * v[0] + row[1] * v[1] + row[2] * v[2] for row in GALACTIC_ROTATION]


def galactic_longitude(ra_deg: Column, dec_deg: Column) -> Column:
    """Galactic longitude in degrees, wrapped to [0, 360)."""
    x, y, _ = _rotated(ra_deg, dec_deg)
    return F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))


def galactic_latitude(ra_deg: Column, dec_deg: Column) -> Column:
    """Galactic latitude in degrees. ``atan2(z, hypot(x, y))`` stays finite where
    ``asin(z)`` would return NaN for a vector whose norm rounds above one."""
    x, y, z = _rotated(ra_deg, dec_deg)
    return F.degrees(F.atan2(z, F.hypot(x, y)))


def to_galactic(ra_deg: Column, dec_deg: Column) -> tuple[Column, Column]:
    """(longitude, latitude); both null when either input is null."""
    return galactic_longitude(ra_deg, dec_deg), galactic_latitude(ra_deg, dec_deg)
