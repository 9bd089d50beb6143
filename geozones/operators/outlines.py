"""Outlines of zones: exact convex hulls, put together from the hulls of parts.

A corner of a set is a corner of every part that holds it, so each task reduces its points to
their corners first and only these are shuffled.  Positions are whole numbers of 1e-7 degrees,
which makes every turn exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.functions.geo import UNITS_PER_DEGREE, to_units

_CORNERS = "cluster int, u long, v long"


def corners(points: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Corners of the convex hull, counter-clockwise from the smallest point; the two ends of points on a line."""
    ordered = sorted(set(points))
    if len(ordered) < 3:
        return ordered

    def chain(way: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
        side: list[tuple[int, int]] = []
        for x, y in way:
            while len(side) > 1:
                (ax, ay), (bx, by) = side[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                side.pop()
            side.append((x, y))
        return side[:-1]

    return chain(ordered) + chain(reversed(ordered))


def _part_corners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, list] = defaultdict(list)
    for batch in batches:
        new = defaultdict(list)
        for cluster, u, v in zip(*[c.to_pylist() for c in batch.columns]):
            new[cluster].append((u, v))
        for cluster, points in new.items():
            found[cluster] = corners(found[cluster] + points)
    rows = [(cluster, u, v) for cluster, points in found.items() for u, v in points]
    columns = zip(*rows) if rows else ((), (), ())
    arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))]
    yield pa.RecordBatch.from_arrays(arrays, ["cluster", "u", "v"])


def _whole_outline(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
    points = corners(zip(table["u"].to_pylist(), table["v"].to_pylist()))
    positions = [[u / UNITS_PER_DEGREE, v / UNITS_PER_DEGREE] for u, v in points]
    return pa.table({"cluster": pa.array([key[0].as_py()], pa.int32()), "positions": pa.array([positions], pa.list_(pa.list_(pa.float64())))})


def zone_outlines(points: DataFrame) -> DataFrame:
    """cluster, positions: the corners (longitude, latitude) around each cluster's points; see `corners`."""
    placed = points.select("cluster", to_units("longitude").alias("u"), to_units("latitude").alias("v"))
    partial = placed.mapInArrow(_part_corners, _CORNERS)
    return partial.groupBy("cluster").applyInArrow(_whole_outline, "cluster int, positions array<array<double>>")


def marker_positions(markers: DataFrame) -> DataFrame:
    """cluster, label, positions of each marker."""
    return markers.select("cluster", "label", F.array(F.array("longitude", "latitude")).alias("positions"))
