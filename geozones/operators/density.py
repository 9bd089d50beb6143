"""Areas dense with points, of any number, shape and size.

Two points are near within a radius; a point with enough near points is dense, and chains of near
dense points form a zone.  Points lie on a cubic grid over Earth-centred coordinates whose cells are
so small that all points of a cell are near each other.  A cell with enough points is therefore dense
and of one zone without a comparison, and only points of thinly filled cells are compared one by one.
Whether two cells touch is found from one point of each, then of ever smaller parts of them, so no
two crowded cells are ever multiplied.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geozones.functions.geo import EARTH_RADIUS_M, haversine_m, unit_xyz_m
from geozones.operators.components import connected_components
from geozones.session import write_table

_AXES = ("x", "y", "z")
#: Parts of a cell are split in four along each axis, until they are below the precision of a distance.
_SPLIT = 4
_LEVELS = 18


def _side(radius_m: float) -> float:
    """Cell side whose diagonal stays below the radius, measured along the surface too."""
    return 0.999 * radius_m / math.sqrt(3)


def _cell(radius_m: float, level: int = 0) -> Column:
    """Grid cell of (latitude, longitude), or its part after `level` splits."""
    size = F.lit(float(_SPLIT**level))
    at = unit_xyz_m("latitude", "longitude")
    return F.struct(*[F.floor(v / F.lit(_side(radius_m)) * size).alias(a) for v, a in zip(at, _AXES, strict=True)])


def _reachable(cells: DataFrame, radius_m: float, once: bool = False) -> DataFrame:
    """`cells` repeated with `other`, each further cell that may hold near points; `once`: one way only."""
    steps = [s for s in itertools.product(range(-2, 3), repeat=3) if s > (0, 0, 0) or (s < (0, 0, 0) and not once)]
    step = F.explode(F.array(*[F.struct(*[F.lit(v).alias(a) for v, a in zip(s, _AXES, strict=True)]) for s in steps]))
    other = F.struct(*[(F.col(f"cell.{a}") + F.col(f"_step.{a}")).alias(a) for a in _AXES])
    # Cells that the Earth's surface does not cross are empty.
    side = _side(radius_m)
    centre = sum(F.pow((F.col(f"other.{a}") + 0.5) * side, 2) for a in _AXES)
    crossed = F.abs(F.sqrt(centre) - EARTH_RADIUS_M) <= side
    return cells.withColumn("_step", step).withColumn("other", other).drop("_step").where(crossed)


def _targets(positions: DataFrame, *columns: str) -> DataFrame:
    """`positions` by the name `other` of their cell, with t_latitude and t_longitude."""
    return positions.select(
        F.col("cell").alias("other"), F.col("latitude").alias("t_latitude"), F.col("longitude").alias("t_longitude"), *columns
    )


def _mark_dense(positions: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """`positions` with is_dense.  At most `min_points` - 1 points of a cell look at the cells around it."""
    held = positions.groupBy("cell").agg(F.sum("n").alias("held"))
    counted = write_table(positions.join(held, "cell"))
    few = _reachable(counted.where(F.col("held") < min_points).select("position_id", "latitude", "longitude", "cell"), radius_m)
    near = haversine_m("latitude", "longitude", "t_latitude", "t_longitude") <= radius_m
    around = few.join(_targets(counted, "n"), "other").where(near).groupBy("position_id").agg(F.sum("n").alias("around"))
    total = F.col("held") + F.coalesce("around", F.lit(0))
    return counted.join(around, "position_id", "left").withColumn("is_dense", total >= min_points).drop("held", "around")


def _touching_cells(dense: DataFrame, radius_m: float) -> DataFrame:
    """u, v: pairs of cells, by their `node`, that hold dense points near each other."""

    def parts(level: int, rows: DataFrame) -> DataFrame:
        """One point of every part of the cells, and whether it holds others."""
        whole = F.struct(*[F.floor(F.col(f"part.{a}") / _SPLIT).alias(a) for a in _AXES])
        one = F.min(F.struct("position_id", "latitude", "longitude"))
        found = rows.groupBy("node", _cell(radius_m, level).alias("part")).agg(one.alias("p"), (F.count(F.lit(1)) > 1).alias("more"))
        return found.withColumn("whole", whole)

    def side(found: DataFrame, s: str) -> DataFrame:
        """`found` as side `s` of a pair: its node becomes `s`, other columns end in it."""
        return found.select(F.col("node").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("part", "whole", "p", "more")])

    cells = write_table(parts(0, dense))
    reach = _reachable(cells.select(F.col("node").alias("u"), F.col("part").alias("cell")), radius_m, once=True)
    pairs = reach.select("u", F.col("other").alias("part_v")).join(side(cells, "v"), "part_v").join(side(cells, "u"), "u")
    touching = []
    for level in range(_LEVELS):
        apart = haversine_m("p_u.latitude", "p_u.longitude", "p_v.latitude", "p_v.longitude")
        measured = write_table(pairs.withColumn("apart", apart))
        linked = measured.where(F.col("apart") <= radius_m).select("u", "v").distinct()
        touching.append(linked)
        # No point of a part is farther from the chosen one than the part's diagonal.
        unseen = (F.col("more_u").cast("int") + F.col("more_v").cast("int")) * (radius_m / _SPLIT**level)
        open_ = measured.where((F.col("apart") > radius_m) & (F.col("apart") <= radius_m + unseen))
        open_ = write_table(open_.join(linked, ["u", "v"], "left_anti").select("u", "v", "part_u", "part_v"))
        if open_.isEmpty():
            break
        nodes = open_.select(F.explode(F.array("u", "v")).alias("node")).distinct()
        smaller = write_table(parts(level + 1, dense.join(nodes, "node", "left_semi")))
        pairs = open_.withColumnsRenamed({"part_u": "whole_u", "part_v": "whole_v"})
        for s in ("u", "v"):
            pairs = pairs.join(side(smaller, s), [s, f"whole_{s}"])
    out = touching[0]
    for more in touching[1:]:
        out = out.unionByName(more)
    return out


def density_zones(points: DataFrame, radius_m: float = 500.0, min_points: int = 5) -> DataFrame:
    """element_id, latitude, longitude, is_dense, zone_id of every point.

    A point is dense when at least `min_points` points, itself included, lie within `radius_m`.
    zone_id is the smallest element_id among a zone's dense points; a point that is not dense takes
    the zone of its nearest dense point within the radius (ties to the smaller element_id), or null.
    Positions must be valid; points at one position count each.
    """
    positions = points.groupBy("latitude", "longitude").agg(F.min("element_id").alias("position_id"), F.count(F.lit(1)).alias("n"))
    marked = write_table(_mark_dense(write_table(positions.withColumn("cell", _cell(radius_m))), radius_m, min_points))
    dense = marked.where("is_dense")
    nodes = dense.groupBy("cell").agg(F.min("position_id").alias("node"))
    dense = write_table(dense.join(nodes, "cell"))
    zones = connected_components(_touching_cells(dense, radius_m))
    zone = F.coalesce("component", "node").alias("zone_id")
    dense = write_table(dense.join(zones, "node", "left").select("position_id", "latitude", "longitude", "cell", zone))

    others = marked.where(~F.col("is_dense")).select("position_id", "latitude", "longitude", "cell")
    looked = _reachable(others, radius_m).unionByName(others.withColumn("other", F.col("cell")))
    apart = haversine_m("latitude", "longitude", "t_latitude", "t_longitude").alias("apart")
    target = _targets(dense, F.col("position_id").alias("t_id"), "zone_id")
    nearest = F.min(F.struct("apart", "t_id", "zone_id"))["zone_id"].alias("zone_id")
    edge = looked.join(target, "other").select("position_id", apart, "t_id", "zone_id").where(F.col("apart") <= radius_m)
    placed = dense.select("position_id", "zone_id").unionByName(edge.groupBy("position_id").agg(nearest))
    placed = marked.join(placed, "position_id", "left").select("latitude", "longitude", "is_dense", "zone_id")
    return points.join(placed, ["latitude", "longitude"]).select("element_id", "latitude", "longitude", "is_dense", "zone_id")
