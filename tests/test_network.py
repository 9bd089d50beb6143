"""Pieces of the road network against a walk over all ways."""

from __future__ import annotations

from collections import defaultdict

from geozones import jobs
from geozones.operators import elements, network, roads
from geozones.sources import tables


def brute_pieces(ways: dict, lengths: dict, signals: set) -> list[tuple]:
    at_node = defaultdict(set)
    for way, refs in ways.items():
        for node in set(refs) - {None}:
            at_node[node].add(way)
    seen, pieces = set(), []
    for way in sorted(ways):
        if way in seen:
            continue
        piece, left = {way}, [way]
        while left:
            for node in set(ways[left.pop()]) - {None}:
                new = at_node[node] - piece
                piece |= new
                left += new
        seen |= piece
        nodes = {n for w in piece for n in ways[w]} - {None}
        pieces.append((way, len(piece), len(nodes), round(sum(lengths[w] for w in piece), 3), len(nodes & signals)))
    return pieces


def rows(df) -> list[tuple]:
    return sorted((r.piece_id, r.n_ways, r.n_nodes, round(r.length_m, 3), r.n_signals) for r in df.collect())


def test_pieces_equal_a_walk(spark, sf001):
    road = roads.road_ways(elements.latest_elements(tables.read_osm_elements(spark, sf001)))
    ways = {r.way_id: r.node_refs for r in road.collect()}
    lengths = {r.way_id: r.length_m for r in jobs.way_lengths(spark, sf001).collect()}
    signals = {r.element_id for r in jobs.signal_points(spark, sf001).collect()}
    found = rows(jobs.road_network_pieces(spark, sf001))
    assert found == brute_pieces(ways, lengths, signals)
    assert sum(r[1] for r in found) == len(ways)


def test_odd_ways(spark):
    ways = {1: [None, None], 2: [10, 11, 10], 3: [11, None], 9: [], 7: [12, 13], 4: [13, 14], 5: [14, 11]} | {100 + k: [50, k + 1000] for k in range(300)}
    road = spark.createDataFrame(list(ways.items()), "way_id long, node_refs array<long>")
    lengths = road.selectExpr("way_id", "1.5D AS length_m")
    signals = spark.createDataFrame([(11,), (50,), (99,)], "element_id long")
    wanted = brute_pieces(ways, dict.fromkeys(ways, 1.5), {11, 50, 99})
    assert rows(network.road_network_pieces(road, lengths, signals)) == wanted
    assert network.road_network_pieces(road.limit(0), lengths.limit(0), signals).count() == 0
