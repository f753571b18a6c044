"""Joins by distance: cells of a grid bring together what may be close, then the exact distance decides."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
#: Rows of a cell that one task compares with its neighbours; a fuller cell is split.
CROWD = 5_000


def great_circle(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance of two positions (degrees) in metres on a sphere."""
    def half_chord(one: Column, other: Column) -> Column:
        return F.pow(F.sin(F.radians(other - one) / 2), F.lit(2))

    square = half_chord(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_chord(lon, other_lon)
    return F.lit(2 * EARTH_RADIUS) * F.asin(F.least(F.sqrt(square), F.lit(1.0)))


def sphere_axes(lat: str, lon: str) -> dict[str, Column]:
    """A position as metres along three axes through the earth's centre.

    No axis differs by more than the distance of two positions, also at the poles and the date line.
    """
    north, east = F.radians(lat), F.radians(lon)
    return {"x": EARTH_RADIUS * F.cos(north) * F.cos(east), "y": EARTH_RADIUS * F.cos(north) * F.sin(east),
            "z": EARTH_RADIUS * F.sin(north)}


def near_pairs(rows: DataFrame, others: DataFrame, reach: Mapping[str, float]) -> DataFrame:
    """Every row of ``rows`` with each of ``others`` that may lie within ``reach`` of it, once per pair.

    ``reach`` gives the largest difference per axis, a numeric column of both tables. All pairs
    within reach are there, and some beyond it, so the caller still checks the distance. The
    other columns of the two tables must have different names; the axes are dropped.
    A row is in one cell of the grid, and each of ``others`` goes to all cells it reaches, at
    most two per axis. The rows of a crowded cell are dealt over several tasks.
    """
    cell = list(reach)
    placed = rows.withColumns({axis: F.floor(F.col(axis) / (2 * far)) for axis, far in reach.items()})
    for axis, far in reach.items():
        others = others.withColumn(axis, F.explode(F.sequence(
            F.floor((F.col(axis) - far) / (2 * far)), F.floor((F.col(axis) + far) / (2 * far)))))
    crowded = (placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / CROWD).alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = placed.join(crowded, cell, "left").withColumn("part", F.pmod(F.xxhash64(*rows.columns), parts)).drop("parts")
    copied = others.join(crowded, cell, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.join(copied.drop("parts"), [*cell, "part"]).drop(*cell, "part")
