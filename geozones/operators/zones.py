"""Sparse ("danger") zones: clusters whose size is at or below a size quantile.

A danger zone is a cluster with few traffic signals: its size is at or below the
q-quantile of the non-empty clusters' sizes (ties flagged).  Every table here has
at most one row per cluster, so the threshold is a scalar subquery and the
membership test a broadcast semi join with a k-bounded build side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.functions.geo import tile_x, tile_y
from geozones.functions.stats import exact_quantile

MARKER_LABEL = "Cluster Center"


def cluster_sizes(labelled: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Rows per non-empty cluster: cluster, size (repeated positions each count)."""
    return labelled.groupBy(cluster).agg(F.count(F.lit(1)).alias("size"))


def size_threshold(sizes: DataFrame, q: float = 0.25) -> DataFrame:
    """One row with the exact interpolated q-quantile of sizes; no row for no clusters."""
    return sizes.agg(F.percentile("size", F.lit(q)).alias("threshold")).where(F.col("threshold").isNotNull())


def sparse_clusters(sizes: DataFrame, q: float = 0.25) -> DataFrame:
    """Clusters with size <= threshold, ties included: cluster, size, threshold."""
    return (
        sizes.withColumn("threshold", exact_quantile(sizes, "size", q))
        .where(F.col("size") <= F.col("threshold"))
        .select("cluster", "size", "threshold")
    )


def danger_points(labelled: DataFrame, sparse: DataFrame) -> DataFrame:
    """Points of flagged clusters (whole clusters).  The build side holds <= k rows."""
    return labelled.join(F.broadcast(sparse.select("cluster")), "cluster", "left_semi")


def danger_points_by_group(labelled: DataFrame, group: str, q: float = 0.25) -> DataFrame:
    """Points of each group's own sparse clusters, with cluster_size and the group's threshold."""
    sizes = labelled.groupBy(group, "cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    thresholds = sizes.groupBy(group).agg(F.percentile("cluster_size", F.lit(q)).alias("threshold"))
    flagged = sizes.join(thresholds, group).where(F.col("cluster_size") <= F.col("threshold"))
    return labelled.join(flagged, [group, "cluster"])


def center_markers(centres: DataFrame, label: str = MARKER_LABEL) -> DataFrame:
    """One marker per centre, flagged or not: cluster, latitude, longitude, label."""
    return centres.select("cluster", "latitude", "longitude", F.lit(label).alias("label"))


def danger_zones(
    points: DataFrame,
    k: int = 20,
    q: float = 0.25,
    max_iter: int = 300,
    lat: str = "latitude",
    lon: str = "longitude",
):
    """Fit, label, size and flag.  Returns (danger points, labelled points, centres)."""
    from geozones.operators.clustering import assign_clusters, fit_centers

    centres = fit_centers(points, k, max_iter, lat, lon)
    labelled = assign_clusters(points, centres, lat, lon)
    sparse = sparse_clusters(cluster_sizes(labelled), q)
    return danger_points(labelled, sparse), labelled, centres


def infrastructure_profile(
    centres: DataFrame, signals: DataFrame, signs: DataFrame, segments: DataFrame, q: float = 0.25
) -> DataFrame:
    """What lies nearest to each centre: signals, signs and kilometres of road, zeros included.

    All three inputs have latitude and longitude, `segments` also length_m.  Output: cluster,
    n_signals, n_signs, road_km, signals_per_km and signs_per_km (null without roads), is_danger.
    """
    from geozones.operators.clustering import nearest_centre

    cluster = nearest_centre(centres).alias("cluster")
    n = F.count(F.lit(1))
    of_signals = signals.groupBy(cluster).agg(n.alias("n_signals"))
    of_signs = signs.groupBy(cluster).agg(n.alias("n_signs"))
    of_roads = segments.groupBy(cluster).agg((F.sum("length_m") / 1000).alias("road_km"))
    sparse = sparse_clusters(of_signals.withColumnRenamed("n_signals", "size"), q).select("cluster", F.lit(True).alias("is_danger"))
    found = centres.select("cluster")
    for part in (of_signals, of_signs, of_roads, sparse):
        found = found.join(part, "cluster", "left")
    found = found.fillna(0, ["n_signals", "n_signs", "road_km"]).fillna(False, ["is_danger"])
    per_km = lambda count: F.when(F.col("road_km") > 0, F.col(count) / F.col("road_km"))
    rates = [per_km("n_signals").alias("signals_per_km"), per_km("n_signs").alias("signs_per_km")]
    return found.select("cluster", "n_signals", "n_signs", "road_km", *rates, "is_danger")


def danger_zone_summary(
    sparse: DataFrame, centres: DataFrame, danger: DataFrame, zoom: int = 12
) -> DataFrame:
    """One line per flagged cluster: size, threshold, centre, extent, cells covered."""
    extent = danger.groupBy("cluster").agg(
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
        F.count_distinct(tile_x("longitude", zoom), tile_y("latitude", zoom)).alias("n_cells"),
    )
    c = centres.select("cluster", F.col("latitude").alias("center_lat"), F.col("longitude").alias("center_lon"))
    return (
        sparse.join(F.broadcast(c), "cluster")
        .join(extent, "cluster", "left")
        .select(
            "cluster",
            "size",
            "threshold",
            "center_lat",
            "center_lon",
            "min_lat",
            "max_lat",
            "min_lon",
            "max_lon",
            F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
        )
    )
