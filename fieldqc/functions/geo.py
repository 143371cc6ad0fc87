"""Spherical distance and point-in-polygon tests as native expressions.

Polygons arrive as ``rings``: ``array<array<struct<lon, lat>>>``, outer ring
first and holes after it, each ring closed. The tests run inside whole-stage
code generation through higher-order functions; no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def _edges(ring: Column) -> Column:
    n = F.size(ring)
    return F.arrays_zip(F.slice(ring, 1, n - 1).alias("a"), F.slice(ring, 2, n - 1).alias("b"))


def _ring_state(ring: Column, x: Column, y: Column) -> Column:
    """Struct (crossings, on_edge) of a ray cast to the right of (x, y)."""
    init = F.struct(F.lit(0).alias("k"), F.lit(False).alias("on"))

    def step(acc, e):
        x1, y1 = e["a"]["lon"], e["a"]["lat"]
        x2, y2 = e["b"]["lon"], e["b"]["lat"]
        straddles = (y1 > y) != (y2 > y)
        x_cross = (x2 - x1) * (y - y1) / (y2 - y1) + x1
        crosses = straddles & (x < x_cross)
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        on_seg = ((cross == 0)
                  & (x >= F.least(x1, x2)) & (x <= F.greatest(x1, x2))
                  & (y >= F.least(y1, y2)) & (y <= F.greatest(y1, y2)))
        return F.struct(
            (acc["k"] + F.when(crosses, 1).otherwise(0)).alias("k"),
            (acc["on"] | on_seg).alias("on"))

    return F.aggregate(_edges(ring), init, step)


def _inside_or_on(ring: Column, x: Column, y: Column) -> Column:
    s = _ring_state(ring, x, y)
    return s["on"] | (s["k"] % 2 == 1)


def _strictly_inside(ring: Column, x: Column, y: Column) -> Column:
    s = _ring_state(ring, x, y)
    return (~s["on"]) & (s["k"] % 2 == 1)


def point_in_area(rings: Column, lon: Column, lat: Column) -> Column:
    """True when (lon, lat) is inside the outer ring and outside every hole.

    Points on any ring, hole rings included, count as inside. Null when the
    point or the polygon is null.
    """
    outer = _inside_or_on(rings[0], lon, lat)
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    in_hole = F.exists(holes, lambda h: _strictly_inside(h, lon, lat))
    result = outer & ~in_hole
    return F.when(lon.isNotNull() & lat.isNotNull() & rings.isNotNull(), result)
