"""Areas on the Earth where points lie close together.

A point is dense if enough points, itself included, lie within a distance of it.  Dense points within that
distance of each other belong to one area, chains included.

Points are placed in space, so the poles and the 180th meridian need no care, and sorted into cubes whose points are
all within the distance of each other.  So each point of a well-filled cube is dense, and all dense points
of a cube are in one area:

* Only points in cubes with few points are compared with those of the cubes around them.
* Areas are the connected components of cubes, not of points.  Two cubes are linked if a dense point of one is near
  one of the other.  One point of each is tried first.  Where that leaves it open, both cubes are cut into
  smaller ones, and only those parts are tried again that may still hold a near pair.

So crowded places cost no more than a few rows per cube, however many points they hold.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.graph import connected_components
from intakeflow.session import materialise

EARTH_KM = 6371.0
TOLERANCE_KM = 1e-6  # pairs whose distance is this close to the limit may count either way
PARTS = 64  # that the points of a cube are dealt into, so that a crowded one is spread over tasks
CUTS = 4  # of each edge, where a cube is cut into smaller ones
AROUND = list(product(range(-2, 3), repeat=3))  # cubes that can hold a point within the distance


def in_space(lat: Column, lon: Column) -> Column:
    """A point on the sphere, in km from the Earth's centre."""
    lat, lon = F.radians(lat), F.radians(lon)
    x, y, z = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return F.struct((x * EARTH_KM).alias("x"), (y * EARTH_KM).alias("y"), (z * EARTH_KM).alias("z"))


def cube(edge: float) -> Column:
    """The cube that ``point`` lies in."""
    return F.struct(*[F.floor(F.col(f"point.{axis}") / edge).alias(axis) for axis in "xyz"])


def length(*sides: Column) -> Column:
    return F.sqrt(reduce(Column.__add__, [side * side for side in sides]))


def apart(one: str, other: str) -> Column:
    """Distance of two points, straight through the Earth."""
    return length(*[F.col(f"{one}.{axis}") - F.col(f"{other}.{axis}") for axis in "xyz"])


def cubes_around(shifts: list[tuple[int, int, int]]) -> Column:
    """One row for each of the cubes that lie so many cubes away from ``cell``."""
    moves = F.expr("array(" + ",".join(f"named_struct('x', {x}L, 'y', {y}L, 'z', {z}L)" for x, y, z in shifts) + ")")
    moved = F.transform(moves, lambda by: F.struct(*[(F.col(f"cell.{axis}") + by[axis]).alias(axis) for axis in "xyz"]))
    return F.explode(moved)


def dense_points(placed: DataFrame, reach: float, least: int) -> DataFrame:
    """The rows of ``placed`` (id, point, cell, part) with at least ``least`` points within reach."""
    parts = placed.groupBy("cell", "part").agg(F.count("id").alias("points"))
    filled = parts.groupBy("cell").agg(F.sum("points").alias("points"))
    known = placed.join(filled, "cell").select("id", "point", "cell", "points")
    lonely = known.filter(F.col("points") < least).select("id", "point", F.col("cell").alias("home"), cubes_around(AROUND).alias("cell"))
    others = placed.select("cell", "part", F.col("point").alias("other"))
    met = lonely.join(parts.select("cell", "part"), "cell").join(others, ["cell", "part"]).filter(apart("point", "other") <= reach)
    near = met.groupBy("id", "point", "home").count().filter(F.col("count") >= least)
    crowded = known.filter(F.col("points") >= least).select("id", "point", "cell")
    return crowded.unionByName(near.select("id", "point", F.col("home").alias("cell")))


def one_of_each(points: DataFrame, name: str) -> DataFrame:
    """Per cube ``name``: one of its points, and how far apart its points can be."""
    sides = [F.max(f"point.{axis}") - F.min(f"point.{axis}") for axis in "xyz"]
    return points.groupBy(name).agg(F.min("point").alias("one"), length(*sides).alias("width"))


def linked_cubes(dense: DataFrame, edge: float, reach: float) -> DataFrame:
    """(hi, lo) for each two cubes with dense points (point, cell) within reach of each other."""
    cubes = one_of_each(dense, "cell")
    after = [shift for shift in AROUND if shift > (0, 0, 0)]  # each pair once, the greater cube as hi
    first = cubes.select(F.col("cell").alias("lo"), F.col("one").alias("lo_one"), F.col("width").alias("lo_width"), cubes_around(after).alias("hi"))
    pairs = first.join(cubes.toDF("hi", "hi_one", "hi_width"), "hi").withColumns({"lo_part": F.col("lo"), "hi_part": F.col("hi")})
    links = []
    while True:
        between, width = apart("lo_one", "hi_one"), F.col("lo_width") + F.col("hi_width")
        tried = pairs.withColumns({"near": between <= reach, "open": width > TOLERANCE_KM}).filter(between <= reach + width)
        tried = materialise(tried.select("hi", "lo", "hi_part", "lo_part", "near", "open"), "cube-pairs")
        links.append(tried.filter("near").select("hi", "lo").distinct())
        left = tried.filter("open").join(links[-1], ["hi", "lo"], "left_anti").select("hi", "lo", "hi_part", "lo_part")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, links)
        whole = left.select(F.explode(F.array("hi_part", "lo_part")).alias("whole")).distinct()
        inside = dense.select("point", cube(edge).alias("whole")).join(whole, "whole", "left_semi")
        edge /= CUTS
        smaller = one_of_each(inside.select("point", F.struct("whole", cube(edge).alias("part")).alias("both")), "both")
        smaller = materialise(smaller.select("both.whole", "both.part", "one", "width"), "smaller-cubes")
        pairs = left
        for side in ("hi", "lo"):
            cut = smaller.toDF(f"{side}_part", f"{side}_new", f"{side}_one", f"{side}_width")
            pairs = pairs.join(cut, f"{side}_part").drop(f"{side}_part").withColumnRenamed(f"{side}_new", f"{side}_part")


def density_areas(points: DataFrame, distance_km: float, least: int) -> DataFrame:
    """Per dense row of ``points`` (id, lat, lon): id, area_id (smallest id of its area) and area_points.

    Ids are unique.  Rows without a position on the Earth take no part; an empty table has no areas.
    """
    reach = 2 * EARTH_KM * sin(distance_km / (2 * EARTH_KM))
    edge = reach / sqrt(3) * (1 - 1e-9)
    valid = points.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    placed = valid.select("id", in_space(F.col("lat"), F.col("lon")).alias("point"))
    placed = placed.withColumns({"cell": cube(edge), "part": F.pmod(F.xxhash64("id"), F.lit(PARTS))})
    dense = materialise(dense_points(materialise(placed, "placed"), reach, least), "dense")
    stars = connected_components(linked_cubes(dense, edge, reach)).toDF("cell", "area")
    cubes = dense.groupBy("cell").agg(F.min("id").alias("first"), F.count("id").alias("points"))
    cubes = cubes.join(stars, "cell", "left").withColumn("area", F.coalesce("area", "cell"))
    areas = cubes.groupBy("area").agg(F.min("first").alias("area_id"), F.sum("points").alias("area_points"))
    return dense.join(cubes.select("cell", "area").join(areas, "area"), "cell").select("id", "area_id", "area_points")
