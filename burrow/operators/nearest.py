"""Exact nearest neighbours on the globe, without a greatest distance and without comparing all pairs.

Places are points of the unit sphere, so the date line and the poles need no special care.  Space is
cut into cells, each cell into smaller ones, down to some 50 metres.  From the coarsest cells
down, a point keeps only the cells that may still hold its nearest neighbour: those whose contents
begin no farther away than one place already seen.  So a point that lies far from everything
costs hardly more than one in the middle of a city.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from burrow.session import checkpoint_root

EARTH_RADIUS_M = 6371008.8
#: Neighbours at most this much farther away than the nearest count as equally near.
TIE_M = 0.001
LEVELS = 6
_BITS = 3  # each level halves the sides of the cells three times
_AXES = ("x", "y", "z")
_SIDE = 1 << (_BITS * LEVELS)


def usable(lat: Column, lon: Column) -> Column:
    """Whether both coordinates are numbers in their range (NaN is greater than any number)."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def _on_sphere(rows: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return rows.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(level: int) -> Column:
    """The cell of a place at ``level``: its three indices in one number."""
    shift = _BITS * (LEVELS - level)
    index = lambda a: F.shiftright(F.least(F.floor((F.col(a) + 1) / 2 * _SIDE), F.lit(_SIDE - 1)).cast("long"), shift)
    return reduce(lambda code, a: code * F.lit(_SIDE) + index(a), _AXES, F.lit(0).cast("long"))


def _chord(difference) -> Column:
    return F.sqrt(reduce(lambda s, a: s + difference(a) * difference(a), _AXES, F.lit(0.0)))


def _cells(donors: DataFrame, level: int) -> DataFrame:
    """Per cell with a donor: its parent, the box around its donors, and one of them."""
    return donors.groupBy(_cell(level - 1).alias("parent"), _cell(level).alias("child")).agg(
        *[F.min(a).alias(f"low_{a}") for a in _AXES], *[F.max(a).alias(f"high_{a}") for a in _AXES],
        F.min(F.struct(*_AXES)).alias("one"))


def nearest(points: DataFrame, donors: DataFrame, value: str) -> DataFrame:
    """For each distinct place of ``points``, the distance of the nearest donor and its ``value``.

    Both tables have latitude and longitude, all :func:`usable`.  Returns latitude, longitude,
    ``value`` and distance_m; of equally near donors the smallest value counts.  Without donors
    there are no rows.
    """
    checkpoint_root(points.sparkSession)
    # at one place only the smallest value can count
    places = _on_sphere(donors.groupBy("latitude", "longitude").agg(F.min(value).alias(value))).select(
        value, *_AXES, _cell(LEVELS).alias("cell")).checkpoint()
    of_point = Window.partitionBy("latitude", "longitude")
    found = _on_sphere(points.select("latitude", "longitude").distinct()).withColumn("cell", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        c = F.col
        begins = _chord(lambda a: F.greatest(c(f"low_{a}") - c(a), c(a) - c(f"high_{a}"), F.lit(0.0)))
        seen = _chord(lambda a: c(f"one.{a}") - c(a))
        found = (found.join(_cells(places, level), c("cell") == c("parent"))
                 .withColumns({"begins": begins, "seen": F.min(seen).over(of_point)})
                 .where(c("begins") <= c("seen") + 2 * TIE_M / EARTH_RADIUS_M)
                 .select("latitude", "longitude", *_AXES, c("child").alias("cell")))
    there = places.select(value, "cell", *[F.col(a).alias(f"to_{a}") for a in _AXES])
    cross = lambda a, b: F.col(a) * F.col(f"to_{b}") - F.col(b) * F.col(f"to_{a}")
    across = F.sqrt(sum(cross(a, b) * cross(a, b) for a, b in (("x", "y"), ("y", "z"), ("z", "x"))))
    along = sum(F.col(a) * F.col(f"to_{a}") for a in _AXES)
    far = found.join(there, "cell").select("latitude", "longitude", value,
                                           (F.atan2(across, along) * EARTH_RADIUS_M).alias("m"))
    return (far.withColumn("distance_m", F.min("m").over(of_point)).where(F.col("m") <= F.col("distance_m") + TIE_M)
            .groupBy("latitude", "longitude").agg(F.min(value).alias(value), F.min("m").alias("distance_m")))
