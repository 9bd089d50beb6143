"""Web Mercator density cells: the map's heat layer as a table.

Cells are built-in arithmetic on each row followed by one grouped count, whose
partial aggregation means only distinct cells cross the shuffle.  Coarser zoom
levels derive from the finest by integer shifts: multiplying by a power of two is
exact in floating point, so floor(t * 2^z) = floor(t * 2^zmax) >> (zmax - z).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geozones.functions.geo import tile_x, tile_y
from geozones.functions.stats import exact_quantile


def cell_counts(points: DataFrame, zoom: int, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Non-empty cells at a zoom: x, y, n_points."""
    return points.groupBy(tile_x(lon, zoom).alias("x"), tile_y(lat, zoom).alias("y")).agg(
        F.count(F.lit(1)).alias("n_points")
    )


def ranked_cells(points: DataFrame, zoom: int, count: str, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Non-empty cells with their number of points as `count`, and `rank`: 1 + the cells that hold more.

    Cells with equal numbers share a rank, so only the distinct numbers are put in order.
    """
    cells = cell_counts(points, zoom, lat, lon)
    more = Window.orderBy(F.desc("n_points")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = cells.groupBy("n_points").agg(F.count(F.lit(1)).alias("n_cells"))
    ranks = ranks.select("n_points", (1 + F.coalesce(F.sum("n_cells").over(more), F.lit(0))).cast("int").alias("rank"))
    return cells.join(ranks, "n_points").select("x", "y", F.col("n_points").alias(count), "rank")


def heat_cells(points: DataFrame, zoom: int = 12, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Density layer: zoom, x, y, n_points; counts sum to the input row count."""
    return cell_counts(points, zoom, lat, lon).select(F.lit(zoom).alias("zoom"), "x", "y", "n_points")


def heat_cells_multizoom(
    points: DataFrame,
    zooms: Iterable[int] = (6, 8, 10, 12, 14, 16),
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Density cells for several zooms from one scan: zoom, x, y, n_points.

    Points are counted once at the finest zoom; each finest cell then emits its
    ancestor at every zoom and one grouped sum builds all levels.
    """
    zooms = sorted(set(int(z) for z in zooms))
    top = zooms[-1]
    finest = cell_counts(points, top, lat, lon)
    levels = F.array(
        *[
            F.struct(
                F.lit(z).alias("zoom"),
                F.shiftright("x", top - z).alias("x"),
                F.shiftright("y", top - z).alias("y"),
            )
            for z in zooms
        ]
    )
    return (
        finest.select(F.explode(levels).alias("c"), "n_points")
        .groupBy("c.zoom", "c.x", "c.y")
        .agg(F.sum("n_points").alias("n_points"))
        .select("zoom", "x", "y", "n_points")
    )


def sparse_cells(points: DataFrame, zoom: int = 12, q: float = 0.25) -> DataFrame:
    """Cells whose count is at or below the q-quantile of non-empty cells' counts."""
    cells = cell_counts(points, zoom)
    return (
        cells.withColumn("threshold", exact_quantile(cells, "n_points", q))
        .where(F.col("n_points") <= F.col("threshold"))
        .select("x", "y", "n_points", "threshold")
    )


def top_dense_cells(points: DataFrame, zoom: int = 14, n: int = 20) -> DataFrame:
    """The n densest cells (count desc, then x, y): rank, x, y, n_points.

    A top-k report: each task keeps its own n best before one final merge.
    """
    order = [F.col("n_points").desc(), F.col("x"), F.col("y")]
    top = cell_counts(points, zoom).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "x", "y", "n_points")


def cell_neighbourhood_counts(points: DataFrame, zoom: int = 14) -> DataFrame:
    """Each occupied cell with the count of its 3 x 3 neighbourhood (itself included).

    Every cell sends its count to its nine neighbours; one grouped sum on the
    receiving cell, then a join back to the occupied cells.
    """
    cells = cell_counts(points, zoom)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    sent = cells.select(F.explode(offsets).alias("o"), "x", "y", "n_points").select(
        (F.col("x") + F.col("o.dx")).alias("x"), (F.col("y") + F.col("o.dy")).alias("y"), "n_points"
    )
    received = sent.groupBy("x", "y").agg(F.sum("n_points").alias("n_neighbourhood"))
    return cells.join(received, ["x", "y"]).select("x", "y", "n_points", "n_neighbourhood")


def approx_cell_count_quantiles(
    points: DataFrame, zoom: int = 14, qs=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of per-cell counts (rank error about 1/accuracy): q, value."""
    cells = cell_counts(points, zoom)
    qs = [float(q) for q in qs]
    values = cells.agg(F.percentile_approx("n_points", qs, accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("value").cast("long"))


def approx_top_cells(points: DataFrame, zoom: int = 14, n: int = 20) -> DataFrame:
    """Hot-spot cells: x, y, n_points_est.

    Cell counts are a partial-aggregated grouped count, so the exact top n costs
    one shuffle of distinct cells; the estimate reported is that exact count.
    """
    top = cell_counts(points, zoom).orderBy(F.col("n_points").desc(), "x", "y").limit(n)
    return top.select("x", "y", F.col("n_points").alias("n_points_est"))
