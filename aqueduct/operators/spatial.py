"""Building locations for maps: points, centre, extent and hexagon density grids.

Coordinates are EPSG:4326 degrees (``x`` longitude, ``y`` latitude).  Hexagon
binning happens in Spark: each point is projected to metres around an origin,
converted to pointy-top axial hexagon coordinates and counted per cell, so
the map receives one row per occupied cell instead of every building.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.functions.status import ILLEGAL, LEGAL, NON_USER

# Metres per degree of latitude on the mean Earth sphere.
METRES_PER_DEGREE = 111195.08

ALL_USERS = "All"
MAP_USER_TYPES = (ALL_USERS, LEGAL, ILLEGAL, NON_USER)


def plain_decimal(c: Column) -> Column:
    """A double as its shortest round-trip decimal text, never in exponent form (0 as ``0.0``)."""
    text = c.cast("string")
    sign, first = F.regexp_extract(text, "^-?", 0), F.regexp_extract(text, "^-?([0-9])", 1)
    digits = F.concat(first, F.rtrim(F.regexp_extract(text, r"\.([0-9]+)E", 1), F.lit("0")))
    exponent = F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, "0")
    fraction = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    return F.when(exponent < 0, small).when(exponent >= 0, large).otherwise(text)


def building_points(valid: DataFrame) -> DataFrame:
    """A point per valid building with its zone, dma and user type, plus WKT for GIS tools."""
    wkt = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(),
                 F.concat(F.lit("POINT ("), plain_decimal(F.col("x")), F.lit(" "), plain_decimal(F.col("y")), F.lit(")")))
    return valid.select("row_id", F.col("x").alias("lon"), F.col("y").alias("lat"), "zone", "dma", "user_type",
                        wkt.alias("wkt"))


def map_center(valid: DataFrame) -> DataFrame:
    """Mean longitude and latitude of located valid buildings (every user type)."""
    located = valid.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return located.agg(F.avg("x").alias("lon"), F.avg("y").alias("lat"), F.count(F.lit(1)).alias("buildings"))


def map_extent(valid: DataFrame) -> DataFrame:
    """Bounding box of valid buildings and its width and height in degrees."""
    box = valid.agg(F.min("x").alias("min_lon"), F.max("x").alias("max_lon"),
                    F.min("y").alias("min_lat"), F.max("y").alias("max_lat"))
    return box.select("*", (F.col("max_lon") - F.col("min_lon")).alias("lon_range"),
                      (F.col("max_lat") - F.col("min_lat")).alias("lat_range"))


def hex_cell(x: Column, y: Column, lon0: float, lat0: float, radius_m: float) -> tuple[Column, Column]:
    """Axial ``(q, r)`` of the pointy-top hexagon of circumradius ``radius_m`` holding each point."""
    px = (x - F.lit(lon0)) * F.lit(METRES_PER_DEGREE) * F.lit(math.cos(math.radians(lat0)))
    py = (y - F.lit(lat0)) * F.lit(METRES_PER_DEGREE)
    qf = (F.lit(math.sqrt(3) / 3) * px - py / F.lit(3.0)) / F.lit(float(radius_m))
    rf = (F.lit(2.0 / 3.0) * py) / F.lit(float(radius_m))
    sf = -qf - rf
    q, r, s = F.rint(qf), F.rint(rf), F.rint(sf)
    dq, dr, ds = F.abs(q - qf), F.abs(r - rf), F.abs(s - sf)
    q_fixed = F.when((dq > dr) & (dq > ds), -r - s).otherwise(q)
    r_fixed = F.when((dq > dr) & (dq > ds), r).when(dr > ds, -q - s).otherwise(r)
    return q_fixed.cast("long"), r_fixed.cast("long")


def hex_density(valid: DataFrame, lon0: float, lat0: float, radius_m: float = 50.0, classes: int = 5) -> DataFrame:
    """Buildings per hexagon for all buildings and for each user type, with density classes.

    Each point is counted under ``All`` and under its own type with one
    ``explode``; the per-type minimum and maximum cell counts come from a
    four-row aggregate joined back, not from a window over every cell.
    """
    located = valid.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    q, r = hex_cell(F.col("x"), F.col("y"), lon0, lat0, radius_m)
    types = F.explode(F.array(F.lit(ALL_USERS), F.col("user_type"))).alias("map_type")
    cells = (located.select(q.alias("q"), r.alias("r"), types)
             .where(F.col("map_type").isin(*MAP_USER_TYPES))
             .groupBy("map_type", "q", "r").agg(F.count(F.lit(1)).alias("buildings")))
    bounds = cells.groupBy("map_type").agg(F.min("buildings").alias("lo"), F.max("buildings").alias("hi"))
    density = F.floor(F.lit(float(classes)) * (F.col("buildings") - F.col("lo"))
                      / (F.col("hi") - F.col("lo") + F.lit(1))) + F.lit(1)
    return (cells.join(F.broadcast(bounds), "map_type")
            .select(F.col("map_type").alias("user_type"), "q", "r", "buildings", density.cast("int").alias("density_class")))
