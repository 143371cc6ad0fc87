"""Spatial checks on interview GPS points.

District shapes are configuration (one row per district), broadcast after a
row-count check; the point-in-polygon test runs as a native expression on
each interview, so no pairs of points and polygons are formed beyond the one
sampled district per interview.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldqc import presets as P
from fieldqc.functions import haversine_m, point_in_area, squish, strip_ws
from fieldqc.sources.tables import broadcast_bounded

def gps_columns() -> list:
    """The columns of the GPS extract, in order."""
    return ["record_id", "uuid", "officer", "idp_code", "district_name",
            F.col("geopoint_latitude").alias("lat"), F.col("geopoint_longitude").alias("lon"),
            F.col("geopoint_precision").alias("precision"), "pt_sample_lat", "pt_sample_lon",
            "distance_to_site"]


def geo_extract(df: DataFrame) -> DataFrame:
    """Valid, consenting interviews with GPS fix, sample point, distance and officer.

    ``df`` carries ``validity`` and ``officer``.
    """
    ok = df.where((F.col("consent") == "yes") & (F.col("validity") == "Okay"))
    return ok.select(*gps_columns())


def _district_match(c):
    return F.lower(squish(c))


def check_district(df: DataFrame, bounds: DataFrame, district_col: str = "district_name",
                   lon: str = "geopoint_longitude", lat: str = "geopoint_latitude") -> DataFrame:
    """Add ``outside``: the point is not in the sampled district's area.

    Null when a coordinate is null or no district shape matches the name
    (stripped, case ignored).
    """
    shapes = broadcast_bounded(bounds.select(_district_match(F.col("district")).alias("_dk"),
                                             F.col("rings").alias("_rings")))
    j = df.withColumn("_dk", _district_match(F.col(district_col))).join(shapes, "_dk", "left")
    inside = point_in_area(F.col("_rings"), F.col(lon), F.col(lat))
    return j.withColumn("outside", ~inside).drop("_dk", "_rings")


# Grid cells that an area covers on average.
CELLS_PER_AREA = 16


def _cell(c, size):
    return F.floor(c / size)


def area_grid(bounds: DataFrame) -> tuple[DataFrame, float]:
    """A grid over the areas: ``cx, cy`` and the areas whose extent touches the cell, by name; and the cells' size in degrees.

    The size follows from the areas, so that the grid has about
    CELLS_PER_AREA cells for each, whatever their number and extent.
    """
    def extent(f, axis):
        return f(F.transform(F.col("rings")[0], lambda p: p[axis]))

    boxes = bounds.select("district", "region", "rings", extent(F.array_min, "lon").alias("x1"), extent(F.array_max, "lon").alias("x2"),
                          extent(F.array_min, "lat").alias("y1"), extent(F.array_max, "lat").alias("y2")).where(
        "x1 is not null and y1 is not null")
    n, surface, sides = boxes.agg(F.count(F.lit(1)), F.sum(F.expr("(x2 - x1) * (y2 - y1)")), F.sum(F.expr("x2 - x1 + y2 - y1"))).first()
    size = max((surface / (CELLS_PER_AREA * n)) ** 0.5, sides / (CELLS_PER_AREA * n)) if n else 0
    size = size or 1.0
    cells = boxes.withColumn("cx", F.explode(F.sequence(_cell(F.col("x1"), size), _cell(F.col("x2"), size)))).withColumn(
        "cy", F.explode(F.sequence(_cell(F.col("y1"), size), _cell(F.col("y2"), size))))
    # Only areas that overlap share a cell, so its list is short.
    return cells.groupBy("cx", "cy").agg(F.sort_array(F.collect_list(F.struct("district", "region", "rings"))).alias("areas")), size


def find_district(df: DataFrame, bounds: DataFrame, lon: str = "geopoint_longitude", lat: str = "geopoint_latitude") -> DataFrame:
    """Add ``district`` and ``region``: the first area, by name, that holds the point; null where none does.

    A point is only tested against the areas of its grid cell, which are one
    row, so rows are never multiplied. Names recorded in ``df`` play no part.
    """
    grid, size = area_grid(bounds)
    cells = broadcast_bounded(grid.select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), F.col("areas").alias("_areas")))
    placed = df.withColumns({"_cx": _cell(F.col(lon), size), "_cy": _cell(F.col(lat), size)}).join(cells, ["_cx", "_cy"], "left")
    found = F.filter("_areas", lambda a: point_in_area(a["rings"], F.col(lon), F.col(lat)))
    return placed.withColumn("_found", F.get(found, F.lit(0))).withColumns(
        {"district": F.col("_found.district"), "region": F.col("_found.region")}).drop("_cx", "_cy", "_areas", "_found")


def same_name(a, b):
    """Whether two names agree but for case and white space around them; null if either is null."""
    return F.lower(strip_ws(a)) == F.lower(strip_ws(b))


def check_gps_precision(df: DataFrame, limit: float = P.GPS_PRECISION_LIMIT,
                        col: str = "geopoint_precision") -> DataFrame:
    """Add ``imprecise``: precision strictly above ``limit`` metres."""
    return df.withColumn("imprecise", F.col(col) > F.lit(limit))


def check_site_distance(df: DataFrame, limit: float = P.SITE_DISTANCE_LIMIT) -> DataFrame:
    """Add ``metres`` to the sample point and ``too_far`` above ``limit``."""
    m = haversine_m(F.col("geopoint_latitude"), F.col("geopoint_longitude"),
                    F.col("pt_sample_lat"), F.col("pt_sample_lon"))
    return df.withColumns({"metres": m, "too_far": m > F.lit(limit)})


def spatial_verdicts(df: DataFrame) -> DataFrame:
    """Three verdicts and the number of failures; needs the three check flags."""
    def verdict(flag, text):
        return F.when(F.coalesce(F.col(flag), F.lit(False)), F.lit(text)).otherwise(F.lit(P.VERDICT_OK))

    out = df.withColumns({
        "sv1": verdict("outside", P.VERDICT_DISTRICT),
        "sv2": verdict("imprecise", P.VERDICT_PRECISION),
        "sv3": verdict("too_far", P.VERDICT_DISTANCE),
    })
    fails = sum((F.when(F.col(v) != P.VERDICT_OK, 1).otherwise(0) for v in ("sv1", "sv2", "sv3")), F.lit(0))
    return out.withColumn("tot_issues", fails.cast("int"))
