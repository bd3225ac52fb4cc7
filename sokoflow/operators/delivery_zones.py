"""Dense areas among the places that customers look up for delivery, to plan delivery rounds.

Places are put on a sphere in three dimensions, so that neither poles nor the date line need care, and into a
grid of cubes no wider than the radius from corner to corner. All places of a cube are within the radius of each other.
So a cube with enough places needs no comparing, and all its core places are in one zone. Two cubes are linked if
any two of their core places are close. To tell, boxes around groups of places are compared, and only boxes
between which it stays open are split further: two crowded cubes are never compared place by place.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.functions.text import fold_spaces
from sokoflow.plans.components import connected_components
from sokoflow.plans.materialize import materialize
from sokoflow.sources.tables import read_table

EARTH_KM = 6371.0
RADIUS_KM = 1.0
MIN_PLACES = 5
SPLIT = 4  # parts into which each side of a box is split
AXES = ("x", "y", "z")


def valid_places(replies: DataFrame) -> DataFrame:
    """(seq, lat, lon) of the rows whose coordinates are decimal numbers on the globe."""

    def degrees(text: str, most: int) -> Column:
        t = fold_spaces(F.col(text))
        number = F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.cast("double"))
        return F.when(F.abs(number) <= most, number)

    return replies.select("seq", degrees("lat", 90).alias("lat"), degrees("lon", 180).alias("lon")).filter("lat is not null and lon is not null").distinct()


def _sum(columns) -> Column:
    return reduce(lambda a, b: a + b, columns)


def _near_cells(cells: DataFrame, side: float) -> DataFrame:
    """(cell, other) for all occupied cells that may hold places within the radius of each other, each cell with itself too."""
    around = cells.select("cell", *(F.col(f"cell.{a}").alias(a) for a in AXES))
    for a in AXES:
        around = around.select("cell", *(c for c in AXES if c != a), F.explode(F.sequence(F.col(a) - 2, F.col(a) + 2)).alias(a))
    # Only cubes that the surface of the sphere cuts can hold a place.
    middle = F.sqrt(_sum(((F.col(a) + 0.5) * side) ** 2 for a in AXES))
    around = around.filter(F.abs(middle - EARTH_KM) <= side).select("cell", F.struct(*AXES).alias("other"))
    return around.join(cells.withColumnRenamed("cell", "other"), "other", "left_semi")


def _linked_cells(core: DataFrame, near: DataFrame, side: float, reach: float) -> DataFrame:
    """The pairs (src, dst) of ``near`` cells with two places of ``core`` at most ``reach`` apart."""
    holding = core.select("cell").distinct()
    unclear = near.filter(F.col("cell") < F.col("other")).join(holding, "cell", "left_semi").join(holding.withColumnRenamed("cell", "other"), "other", "left_semi")
    parent = lambda cell: F.struct(*(F.floor(F.col(f"{cell}.{a}") / SPLIT).alias(a) for a in AXES))
    unclear = materialize(unclear.select("cell", "other", parent("cell").alias("in_cell"), parent("other").alias("in_other")), "near_cells")
    found, width = [], side
    while not unclear.isEmpty():
        box = F.struct(*(F.floor(F.col(a) / width).alias(a) for a in AXES))
        edges = [F.struct(F.min(a).alias("lo"), F.max(a).alias("hi")).alias(a) for a in AXES]
        boxes = core.groupBy("cell", box.alias("box")).agg(F.struct(*edges).alias("at")).select("cell", "box", parent("box").alias("in_cell"), "at")
        others = boxes.toDF("other", "other_box", "in_other", "other_at")
        gap = lambda a: F.greatest(F.lit(0.0), F.col(f"at.{a}.lo") - F.col(f"other_at.{a}.hi"), F.col(f"other_at.{a}.lo") - F.col(f"at.{a}.hi"))
        span = lambda a: F.greatest(F.col(f"at.{a}.hi") - F.col(f"other_at.{a}.lo"), F.col(f"other_at.{a}.hi") - F.col(f"at.{a}.lo"))
        compared = unclear.join(boxes, ["cell", "in_cell"]).join(others, ["other", "in_other"]).select(
            "cell", "other", "box", "other_box", (_sum(span(a) ** 2 for a in AXES) <= reach**2).alias("close"), (_sum(gap(a) ** 2 for a in AXES) <= reach**2).alias("possible")
        )
        compared = materialize(compared.filter("possible"), "compared_boxes")
        links = compared.filter("close").select("cell", "other").distinct()
        found.append(links)
        unclear = materialize(compared.join(links, ["cell", "other"], "left_anti").select("cell", "other", F.col("box").alias("in_cell"), F.col("other_box").alias("in_other")), "unclear_boxes")
        width /= SPLIT
    return reduce(DataFrame.unionByName, found, near.limit(0)).toDF("src", "dst")


def delivery_zones(places: DataFrame, radius: float = RADIUS_KM, min_places: int = MIN_PLACES) -> DataFrame:
    """The zone of each of ``places`` (seq, lat, lon): rows (seq, core, zone, zone_places).

    A place with ``min_places`` places within ``radius`` km, itself included, is core. Core places within the radius
    of each other share a zone, named by its lowest core ``seq``; other places join that of the nearest core place within it.
    """
    reach = 2 * EARTH_KM * math.sin(radius / (2 * EARTH_KM))  # the same distance, straight through the sphere
    side = reach / math.sqrt(3) * (1 - 1e-9)
    places = materialize(places, "places")
    lat, lon = F.radians("lat"), F.radians("lon")
    spots = places.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"))
    spots = spots.select("*", (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_KM * F.sin(lat)).alias("z"))
    spots = materialize(spots.withColumn("cell", F.struct(*(F.floor(F.col(a) / side).alias(a) for a in AXES))), "spots")
    cells = spots.groupBy("cell").agg(F.sum("n").alias("held"))
    near = materialize(_near_cells(cells.select("cell"), side), "near_cells")

    def pairs(some: DataFrame, all_of: DataFrame) -> DataFrame:
        """``some`` spots with those of ``all_of`` that are within reach."""
        b = all_of.select(F.col("cell").alias("other"), *(F.col(c).alias(f"other_{c}") for c in ("n", "first", *AXES)))
        apart = _sum((F.col(a) - F.col(f"other_{a}")) ** 2 for a in AXES)
        return some.join(near, "cell").join(b, "other").withColumn("apart", apart).filter(F.col("apart") <= reach**2)

    thin = spots.join(cells.filter(F.col("held") < min_places), "cell", "left_semi")
    counted = pairs(thin, spots).groupBy("lat", "lon").agg((F.sum("other_n") >= min_places).alias("enough"))
    spots = materialize(spots.join(counted, ["lat", "lon"], "left").withColumn("core", F.coalesce("enough", F.lit(True))).drop("enough"), "core_spots")
    core, rest = spots.filter("core"), spots.filter("not core")
    joined = connected_components(_linked_cells(core, near, side, reach))
    nearest = pairs(rest, core).groupBy("lat", "lon").agg(F.min(F.struct("apart", "other_first", "other")).alias("to")).select("lat", "lon", F.col("to.other").alias("home"))
    homes = spots.join(nearest, ["lat", "lon"], "left").withColumn("home", F.when(F.col("core"), F.col("cell")).otherwise(F.col("home")))
    homes = materialize(homes.join(joined.toDF("home", "component"), "home", "left").withColumn("component", F.coalesce("component", "home")), "homes")
    zones = homes.filter("component is not null").groupBy("component").agg(F.min(F.when(F.col("core"), F.col("first"))).alias("zone"), F.sum("n").alias("zone_places"))
    return places.join(homes.join(zones, "component", "left").select("lat", "lon", "core", "zone", "zone_places"), ["lat", "lon"]).select("seq", "core", "zone", "zone_places")


def run_delivery_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_zones(valid_places(read_table(spark, base_dir, "geocode_replies")))
