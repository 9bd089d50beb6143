"""Road network measures from current ways and their member nodes.

Way members are resolved with joins on node id (AQE splits a hot node's
partition).  Consecutive members are paired from each way's own member list or
by a join on (way, position), never by gathering a way into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.functions.geo import haversine_m, tile_x, tile_y, valid_position
from geozones.functions.stats import exact_quantile
from geozones.functions.tags import has_tag, tag_value

ROAD_KEY = "highway"


def way_members(current: DataFrame) -> DataFrame:
    """Every entry of every current way's node list, resolved to a current node position.

    Output: way_id, pos, node_id, lat, lon (null when no current node has that id).
    """
    ways = current.where((F.col("element_type") == "way") & F.col("node_refs").isNotNull())
    refs = ways.select(F.col("element_id").alias("way_id"), F.posexplode("node_refs").alias("pos", "node_id"))
    nodes = current.where(F.col("element_type") == "node").select(
        F.col("element_id").alias("node_id"), "lat", "lon"
    )
    return refs.join(nodes, "node_id", "left").select(
        "way_id", F.col("pos").cast("int").alias("pos"), "node_id", "lat", "lon"
    )


def road_ways(current: DataFrame) -> DataFrame:
    """Current ways with a node list and a highway tag: way_id, highway, n_members, node_refs."""
    return current.where(
        (F.col("element_type") == "way") & F.col("node_refs").isNotNull() & has_tag("tags", ROAD_KEY)
    ).select(
        F.col("element_id").alias("way_id"),
        tag_value("tags", ROAD_KEY).alias("highway"),
        F.size("node_refs").cast("int").alias("n_members"),
        "node_refs",
    )


def _segment_rows(pairs: DataFrame) -> DataFrame:
    valid = valid_position("lat1", "lon1") & valid_position("lat2", "lon2")
    return pairs.where(valid).select(
        "way_id", "pos", "lat1", "lon1", "lat2", "lon2", haversine_m("lat1", "lon1", "lat2", "lon2").alias("length_m")
    )


def road_segments(current: DataFrame) -> DataFrame:
    """Segments of current road ways between consecutive members with valid positions.

    Pairs come straight from each way's member list (the list zipped with itself
    shifted by one), so no way is ever gathered into one task; both ends are then
    resolved with joins on node id.  Output: way_id, pos, lat1, lon1, lat2, lon2,
    length_m.  Gaps are not bridged.
    """
    roads = road_ways(current)
    pairs = roads.select(
        "way_id",
        F.posexplode(
            F.arrays_zip(
                F.col("node_refs").alias("a"),
                F.slice("node_refs", 2, F.greatest(F.size("node_refs") - 1, F.lit(1))).alias("b"),
            )
        ).alias("pos", "p"),
        F.size("node_refs").alias("_n"),
    ).where(F.col("pos") < F.col("_n") - 1)
    nodes = current.where(F.col("element_type") == "node").select("element_id", "lat", "lon")
    a = nodes.select(F.col("element_id").alias("_a"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    b = nodes.select(F.col("element_id").alias("_b"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    joined = (
        pairs.select("way_id", F.col("pos").cast("int").alias("pos"), F.col("p.a").alias("_a"), F.col("p.b").alias("_b"))
        .join(a, "_a")
        .join(b, "_b")
    )
    return _segment_rows(joined)


def way_segments(members: DataFrame, roads: DataFrame | None = None) -> DataFrame:
    """Segments from resolved way members (see way_members), optionally only `roads`' ways.

    Consecutive members are paired by an equi-join on (way_id, pos + 1), a key
    that is unique per row, so a long way spreads like any other rows.
    """
    m = members if roads is None else members.join(roads.select("way_id"), "way_id", "left_semi")
    first = m.select("way_id", "pos", F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    second = m.select(
        "way_id", (F.col("pos") - 1).alias("pos"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2")
    )
    return _segment_rows(first.join(second, ["way_id", "pos"]))


def way_lengths(roads: DataFrame, segments: DataFrame) -> DataFrame:
    """Per road way: way_id, highway, n_members, n_segments, length_m (0 when none)."""
    per_way = segments.groupBy("way_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_segments"), F.sum("length_m").alias("length_m")
    )
    return roads.join(per_way, "way_id", "left").select(
        "way_id",
        "highway",
        "n_members",
        F.coalesce("n_segments", F.lit(0)).alias("n_segments"),
        F.coalesce("length_m", F.lit(0.0)).alias("length_m"),
    )


def junction_nodes(current: DataFrame, roads: DataFrame, signals: DataFrame) -> DataFrame:
    """Current nodes with valid positions listed by two or more distinct road ways.

    Output: node_id, lat, lon, n_ways, is_signal.
    """
    pairs = roads.select("way_id", F.explode("node_refs").alias("node_id")).distinct()
    counts = pairs.groupBy("node_id").agg(F.count(F.lit(1)).alias("n_ways")).where(F.col("n_ways") >= 2)
    nodes = current.where((F.col("element_type") == "node") & valid_position("lat", "lon")).select(
        F.col("element_id").alias("node_id"), "lat", "lon"
    )
    flags = signals.select(F.col("element_id").alias("node_id"), F.lit(True).alias("_sig"))
    return (
        counts.join(nodes, "node_id")
        .join(flags, "node_id", "left")
        .select("node_id", "lat", "lon", "n_ways", F.coalesce("_sig", F.lit(False)).alias("is_signal"))
    )


def road_length_cells(segments: DataFrame, signals: DataFrame, zoom: int = 12) -> DataFrame:
    """Road metres and signals per cell; a segment counts in its midpoint's cell.

    Output: x, y, road_m, n_segments, n_signals.
    """
    mid_lat = (F.col("lat1") + F.col("lat2")) / 2
    mid_lon = (F.col("lon1") + F.col("lon2")) / 2
    roads = segments.groupBy(tile_x(mid_lon, zoom).alias("x"), tile_y(mid_lat, zoom).alias("y")).agg(
        F.sum("length_m").alias("road_m"), F.count(F.lit(1)).alias("n_segments")
    )
    sig = signals.groupBy(tile_x("longitude", zoom).alias("x"), tile_y("latitude", zoom).alias("y")).agg(
        F.count(F.lit(1)).alias("n_signals")
    )
    return roads.join(sig, ["x", "y"], "full_outer").select(
        "x",
        "y",
        F.coalesce("road_m", F.lit(0.0)).alias("road_m"),
        F.coalesce("n_segments", F.lit(0)).alias("n_segments"),
        F.coalesce("n_signals", F.lit(0)).alias("n_signals"),
    )


def low_road_cells(cells: DataFrame, q: float = 0.25) -> DataFrame:
    """Cells with roads whose road_m is at or below the q-quantile of such cells."""
    with_roads = cells.where(F.col("road_m") > 0)
    return (
        with_roads.withColumn("threshold", exact_quantile(with_roads, "road_m", q))
        .where(F.col("road_m") <= F.col("threshold"))
        .select("x", "y", "road_m", "n_signals", "threshold")
    )


def dangling_way_refs(current: DataFrame, all_elements: DataFrame) -> DataFrame:
    """Members of current ways naming no node anywhere in the dump: way_id, pos, node_id."""
    ways = current.where((F.col("element_type") == "way") & F.col("node_refs").isNotNull())
    refs = ways.select(F.col("element_id").alias("way_id"), F.posexplode("node_refs").alias("pos", "node_id"))
    known = all_elements.where(F.col("element_type") == "node").select(F.col("element_id").alias("node_id")).distinct()
    return refs.join(known, "node_id", "left_anti").select("way_id", F.col("pos").cast("int").alias("pos"), "node_id")
