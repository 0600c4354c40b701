"""Matching a catalogue of sky positions against frames."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.operators.pointing import ARCSEC, band_geometry, separation, unit_vector


def located(rows: DataFrame, name: str) -> DataFrame:
    """``name``, the unit vector ``v`` and the position it stands for: declinations
    within 90 degrees of the equator, right ascensions from 0 to 360."""
    v = F.struct(*(c.alias(k) for c, k in zip(unit_vector(F.col("ra"), F.col("dec")), "xyz")))
    rows = rows.select(name, v.alias("v"))
    return rows.select(
        name,
        "v",
        F.pmod(F.degrees(F.atan2("v.y", "v.x")), F.lit(360.0)).alias("ra"),
        F.degrees(F.atan2(F.col("v.z"), F.hypot("v.x", "v.y"))).alias("dec"),
    )


def in_cells(points: DataFrame, limit_deg: float) -> DataFrame:
    """``points`` (``ra``, ``dec``) with the cell of the sky they lie in (``band``, ``ri``).
    Cells are twice as wide as the limit."""
    h = 2 * limit_deg
    placed = points.withColumn("band", F.floor((F.col("dec") + 90.0) / h))
    n, w = band_geometry(F.col("band"), h)
    return placed.withColumn("ri", F.pmod(F.floor(F.col("ra") / w), n).cast("long"))


def in_cells_around(points: DataFrame, limit_deg: float) -> DataFrame:
    """``points`` once for each of the few cells that a circle of the limit around them
    touches."""
    h = 2 * limit_deg
    margin = limit_deg * (1 + 1e-9) + 1e-10
    bands = F.sequence(F.floor((F.col("dec") - margin + 90.0) / h), F.floor((F.col("dec") + margin + 90.0) / h))
    around = points.select("*", F.explode(bands).alias("band"))
    # Right ascensions that a circle around the point reaches; all of them near a pole.
    ratio = math.sin(math.radians(margin)) / F.cos(F.radians("dec"))
    reach = F.when(ratio >= 1, 360.0).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + 1e-10)
    n, w = band_geometry(F.col("band"), h)
    first, last = F.floor((F.col("ra") - reach) / w), F.floor((F.col("ra") + reach) / w)
    cells = F.sequence(first, F.least(last, first + n - 1))
    return around.select("*", n.alias("_n"), F.explode(cells).alias("ri")).withColumn("ri", F.pmod("ri", "_n").cast("long")).drop("_n")


def crossmatch(targets: DataFrame, frames: DataFrame, limit_deg: float = 60 * ARCSEC) -> DataFrame:
    """Every pair of a target (``target``, ``ra``, ``dec``) and a frame
    (``dataset_id``, ``ra``, ``dec``; degrees) at most ``limit_deg`` apart, with
    ``separation_arcsec``.

    Each target is joined with the frames of the few sky cells that its circle touches.
    """
    placed = in_cells(located(frames, "dataset_id"), limit_deg).select("dataset_id", F.col("v").alias("frame"), "band", "ri")
    around = in_cells_around(located(targets, "target"), limit_deg).select("target", F.col("v").alias("position"), "band", "ri")
    apart = placed.join(around, ["band", "ri"]).withColumn("apart", separation("position", "frame"))
    return apart.where(F.col("apart") <= limit_deg).select("target", "dataset_id", F.round(F.col("apart") * 3600, 3).alias("separation_arcsec"))
