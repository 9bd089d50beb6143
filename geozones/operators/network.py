"""Connectivity of the road network: which roads can be reached from which, and how far it is."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geozones.functions.geo import haversine_m, tile_x, tile_y, valid_position
from geozones.functions.tags import has_tag
from geozones.operators.components import connected_components
from geozones.operators.roads import ROAD_KEY, road_ways, way_members
from geozones.session import write_table


def road_network_pieces(roads: DataFrame, lengths: DataFrame, signals: DataFrame) -> DataFrame:
    """Road ways grouped into connected pieces; ways touch where they list the same node id.

    `roads` has way_id and node_refs, `lengths` way_id and length_m, `signals` element_id.
    Output: piece_id (the smallest way_id), n_ways, n_nodes, length_m, n_signals.  Each way at a
    node is linked to the smallest one there, so a node met by very many ways adds one link a way,
    and never a pair of any two.  Null node ids connect nothing.
    """
    listed = write_table(
        roads.select("way_id", F.explode(F.array_distinct("node_refs")).alias("node_id")).where(F.col("node_id").isNotNull())
    )
    nodes = write_table(listed.groupBy("node_id").agg(F.min("way_id").alias("least"), F.count(F.lit(1)).alias("n")))
    links = listed.join(nodes.where("n > 1"), "node_id").where("way_id <> least")
    links = write_table(links.select(F.col("way_id").alias("u"), F.col("least").alias("v")).distinct())
    reached = connected_components(links).withColumnsRenamed({"node": "way_id", "component": "piece_id"})

    def by_piece(rows: DataFrame) -> DataFrame:
        """`rows` with the piece of their way_id; a way that touches no other is its own."""
        return rows.join(reached, "way_id", "left").withColumn("piece_id", F.coalesce("piece_id", "way_id"))

    ways = by_piece(lengths.select("way_id", "length_m")).groupBy("piece_id")
    ways = ways.agg(F.count(F.lit(1)).alias("n_ways"), F.sum("length_m").alias("length_m"))
    # A node's ways all lie in one piece, so its smallest way tells which.
    flags = signals.select(F.col("element_id").alias("node_id"), F.lit(1).alias("signal"))
    placed = by_piece(nodes.withColumnRenamed("least", "way_id").join(flags, "node_id", "left"))
    inside = placed.groupBy("piece_id").agg(F.count(F.lit(1)).alias("n_nodes"), F.count("signal").alias("n_signals"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_nodes", "n_signals")]
    return ways.join(inside, "piece_id", "left").select("piece_id", "n_ways", counts[0], "length_m", counts[1])


#: Road lengths are added as whole nanometres, so that a route's length never depends on the order of adding.
_PER_METRE = 10**9
#: Stops whose routes one task follows at once, more or less.
_BLOCK_STOPS = 1 << 19
#: Zoom of the cells by which lines are put next to their neighbours.
_PLACE_ZOOM = 20
#: Stands for no distance and no signal yet.
_NONE = np.iinfo(np.int64).max


def _place(lat: str, lon: str) -> Column:
    """A number that is close for close positions: the bits of the cell's column and row in turn."""
    x, y = (F.conv(F.bin(tile), 4, 10).cast("long") for tile in (tile_x(lon, _PLACE_ZOOM), tile_y(lat, _PLACE_ZOOM)))
    return x + 2 * y


def road_stops(current: DataFrame, signals: DataFrame) -> DataFrame:
    """Places where a route can start, end or change ways, one row per line: place, along, node_ids, is_signal.

    A line is a run of a road way's members with valid positions, `along` the length of road from the
    way's first member in nanometres, in rising order.  Only signals and nodes listed more than once are
    kept; all others merely add to the lengths between them.  Lines with one stop lead nowhere and are left out.
    """
    listed = road_ways(current).select(F.explode("node_refs").alias("node_id"), F.lit(1).alias("n"), F.lit(False).alias("signal"))
    listed = listed.union(signals.select("element_id", F.lit(2), F.lit(True)))
    kept = listed.groupBy("node_id").agg(F.sum("n").alias("n"), F.max("signal").alias("signal")).where("n > 1")
    road = current.where((F.col("element_type") != "way") | has_tag("tags", ROAD_KEY))
    members = way_members(road).join(kept.drop("n"), "node_id", "left").withColumn("placed", valid_position("lat", "lon"))
    by_way = Window.partitionBy("way_id").orderBy("pos")
    before = [F.lag(c).over(by_way).alias(f"{c}_before") for c in ("lat", "lon", "placed")]
    step = F.when(F.col("placed") & F.col("placed_before"), haversine_m("lat_before", "lon_before", "lat", "lon"))
    steps = members.select("*", *before).withColumn("step", F.coalesce(F.round(step * _PER_METRE).cast("long"), F.lit(0)))
    stops = steps.select(
        "way_id",
        "placed",
        F.count_if(~F.col("placed")).over(by_way).alias("part"),
        F.struct(F.sum("step").over(by_way).alias("along"), "node_id", "signal").alias("stop"),
        _place("lat", "lon").alias("place"),
    ).where("placed AND stop.signal IS NOT NULL")
    lines = stops.groupBy("way_id", "part").agg(F.min("place").alias("place"), F.sort_array(F.collect_list("stop")).alias("stops"))
    # Lines of one cell can lie in several blocks, however many they are.
    place = F.col("place") + F.pmod("way_id", F.lit(256)) / 256
    columns = [F.col(f"stops.{c}").alias(name) for c, name in (("along", "along"), ("node_id", "node_ids"), ("signal", "is_signal"))]
    return write_table(lines.where(F.size("stops") > 1).select(place.alias("place"), *columns))


def _in_blocks(stops: DataFrame, block_stops: int) -> DataFrame:
    """`stops` with the block of each line: lines of neighbouring places, of some `block_stops` stops in all."""
    total = stops.agg(F.sum(F.size("node_ids"))).first()[0] or 0
    n = 2 + total // block_stops
    bounds = stops.approxQuantile("place", [i / n for i in range(1, n)], 0.1 / n)
    splits = [-float("inf"), *sorted(set(bounds) or {0.0}), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="place", outputCol="_block").transform(stops)
    return placed.select(F.col("_block").cast("int").alias("block"), "along", "node_ids", "is_signal")


def _nearest(a: np.ndarray, b: np.ndarray, length: np.ndarray, far: np.ndarray, signal: np.ndarray) -> None:
    """Lower `far` and `signal` of all nodes to their nearest signal over the links a-b, the smaller id on ties."""
    start, end, length = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([length, length])
    order = np.argsort(start, kind="stable")
    end, length = end[order], length[order]
    first = np.searchsorted(start[order], np.arange(len(far) + 1))
    news = np.flatnonzero(far != _NONE)
    while len(news):
        n = first[news + 1] - first[news]
        link = np.repeat(first[news] - np.cumsum(n) + n, n) + np.arange(n.sum())
        node, reach, by = end[link], np.repeat(far[news], n) + length[link], np.repeat(signal[news], n)
        nearer = (reach < far[node]) | ((reach == far[node]) & (by < signal[node]))
        node, reach, by = node[nearer], reach[nearer], by[nearer]
        order = np.lexsort((by, reach, node))
        order = order[np.diff(node[order], prepend=-1) > 0]
        news = node[order]
        far[news], signal[news] = reach[order], by[order]


def _follow(lines: DataFrame, border: DataFrame, everywhere: bool) -> DataFrame:
    """block, node_id, far, signal_id: the nearest signal inside each block, given what is known at its border.

    Of all nodes that a signal reaches, or else of the border's nodes alone, with nulls where none does.
    """

    def run(lines: pa.Table, border: pa.Table) -> pa.Table:
        lists = [lines[name].chunks for name in ("node_ids", "along", "is_signal")]
        ids, along, signals = (pa.chunked_array([c.flatten() for c in chunks]).to_numpy() for chunks in lists)
        line = np.repeat(np.arange(len(lines)), np.concatenate([np.diff(c.offsets) for c in lists[0]]))
        nodes, at = np.unique(ids, return_inverse=True)
        far, signal = np.full(len(nodes), _NONE), np.full(len(nodes), _NONE)
        own = at[signals.astype(bool)]
        far[own], signal[own] = 0, nodes[own]
        asked = np.searchsorted(nodes, border["node_id"].to_numpy())
        known = border["far"].is_valid()
        for values, name in ((far, "far"), (signal, "signal_id")):
            values[asked[known.to_numpy()]] = border[name].filter(known).to_numpy()
        same = line[1:] == line[:-1]
        _nearest(at[:-1][same], at[1:][same], np.diff(along)[same], far, signal)
        asked = np.flatnonzero(far != _NONE) if everywhere else asked
        none = far[asked] == _NONE
        return pa.table(
            {
                "block": pa.repeat(lines["block"][0], len(asked)),
                "node_id": nodes[asked],
                "far": pa.array(far[asked], mask=none),
                "signal_id": pa.array(signal[asked], mask=none),
            }
        )

    known = border.select("block", "node_id", "best.*").groupBy("block")
    return lines.groupBy("block").cogroup(known).applyInArrow(run, "block int, node_id bigint, far bigint, signal_id bigint")


def signal_road_distance(junctions: DataFrame, stops: DataFrame, signals: DataFrame, block_stops: int = _BLOCK_STOPS) -> DataFrame:
    """node_id, distance_m, signal_id: the nearest signal of every junction by road, nulls where no road leads to one.

    All signals spread at once.  A task follows the routes inside a block of neighbouring lines to their
    end, and only distances at nodes that blocks share pass from one to the next.  Then only blocks that
    can be entered nearer than before are searched again, so there are as many turns as a shortest route
    has blocks.  `block_stops` says how large a block is; the result doesn't depend on it.
    """
    lines = _in_blocks(stops, block_stops)
    best = F.when(F.col("far").isNotNull(), F.struct("far", "signal_id"))
    met = lines.select("block", F.explode("node_ids").alias("node_id")).groupBy("node_id").agg(F.collect_set("block").alias("blocks"))
    none = F.lit(None).cast("struct<far:bigint,signal_id:bigint>")
    shared = met.where(F.size("blocks") > 1).select(F.explode("blocks").alias("block"), "node_id", none.alias("own"), none.alias("best"))
    border = behind = write_table(shared)
    while blocks := [row["block"] for row in behind.select("block").distinct().collect()]:
        here = F.col("block").isin(blocks)
        found = _follow(lines.where(here), border.where(here), everywhere=False).select("block", "node_id", best.alias("own"))
        found = found.unionByName(border.where(~here).select("block", "node_id", "own"))
        border = write_table(found.withColumn("best", F.min("own").over(Window.partitionBy("node_id"))))
        behind = border.where("best < own OR own IS NULL AND best IS NOT NULL")
    start = F.struct(F.lit(0).cast("bigint").alias("far"), F.col("element_id").alias("signal_id"))
    reached = _follow(lines, border, everywhere=True).select("node_id", best.alias("best"))
    reached = reached.union(signals.select("element_id", start)).groupBy("node_id").agg(F.min("best").alias("best"))
    distance = (F.col("best.far") / _PER_METRE).alias("distance_m")
    return junctions.select("node_id").join(reached, "node_id", "left").select("node_id", distance, F.col("best.signal_id").alias("signal_id"))
