"""Distances by road against a search from every signal at once over all segments."""

from __future__ import annotations

import heapq
from collections import defaultdict

import pytest

from geozones import jobs
from geozones.operators import elements, network
from geozones.session import recorded_tables
from geozones.sources import tables
from tests.brute import haversine


def brute_distances(ways: dict, at: dict, signals: set) -> dict:
    links = defaultdict(list)
    for refs in ways.values():
        for a, b in zip(refs, refs[1:]):
            if a in at and b in at:
                length = haversine(*at[a], *at[b])
                links[a].append((b, length))
                links[b].append((a, length))
    best, queue = {}, [(0.0, s) for s in signals]
    heapq.heapify(queue)
    while queue:
        far, node = heapq.heappop(queue)
        if node not in best:
            best[node] = far
            for other, length in links[node]:
                heapq.heappush(queue, (far + length, other))
    return best


def check(found, best: dict, at: dict):
    for r in found:
        assert (r.distance_m is None) == (r.signal_id is None) == (r.node_id not in best)
        if r.signal_id is not None:
            assert r.distance_m == pytest.approx(best[r.node_id], abs=1e-5)
            assert r.distance_m >= haversine(*at[r.node_id], *at[r.signal_id]) - 1e-5


def test_whole_network(spark, sf001):
    rows = elements.current_roads(tables.read_osm_elements(spark, sf001)).collect()
    at = {r.element_id: (r.lat, r.lon) for r in rows if r.element_type == "node" and r.lat is not None}
    at = {i: p for i, p in at.items() if abs(p[0]) <= 90 and abs(p[1]) <= 180}
    ways = {r.element_id: r.node_refs for r in rows if r.element_type == "way" and r.tags and r.node_refs}
    signals = {r.element_id for r in jobs.signal_points(spark, sf001).collect()}
    found = jobs.signal_road_distance(spark, sf001).collect()
    assert {r.node_id for r in found} == {r.node_id for r in jobs.junction_nodes(spark, sf001).collect()}
    assert any(r.distance_m for r in found)
    check(found, brute_distances(ways, at, signals), at)


def test_loops_gaps_and_detours(spark):
    at = {i: (40 + i % 7 / 1000, -4 + i // 7 / 1000) for i in range(60)}
    # 99 has no position and cuts its way; 3 reaches a signal sooner by a detour over other ways.
    ways = {
        1: [0, 1, 2, 3, 0],
        2: [3, 99, 4, 5],
        3: [5, 5, 6, None, 7],
        4: [3, 40, 59, 8],
        5: [3, 10, 11],
        6: [11, 12, 8],
        7: [20, 21],
        8: [21, 22, 20],
        9: [30],
        10: [30],
    }
    signals = {8, 5, 30, 50}
    nodes = [("node", i, *p, None, None) for i, p in at.items()]
    tags = [("highway", "residential")]
    rows = nodes + [("way", i, None, None, refs, tags) for i, refs in ways.items()]
    schema = "element_type string, element_id long, lat double, lon double, node_refs array<long>, tags array<struct<key:string,value:string>>"
    current = spark.createDataFrame(rows, schema)
    points = spark.createDataFrame([(s,) for s in signals], "element_id long")
    junctions = spark.createDataFrame([(i,) for i in (0, 3, 5, 8, 11, 20, 21, 30)], "node_id long")
    found = network.signal_road_distance(junctions, network.road_stops(current, points), points).collect()
    assert len(found) == 8
    check(found, brute_distances(ways, at, signals), at)
    none = network.signal_road_distance(junctions, network.road_stops(current, points.limit(0)), points.limit(0))
    assert {r.distance_m for r in none.collect()} == {None}


def test_a_route_over_many_ways_takes_few_turns(spark):
    at = {i: (40 + i / 1000, -4.0) for i in range(61)}
    ways = {i: [i, i + 1] for i in range(60)}
    nodes = [("node", i, *p, None, None) for i, p in at.items()]
    rows = nodes + [("way", i, None, None, refs, [("highway", "residential")]) for i, refs in ways.items()]
    schema = "element_type string, element_id long, lat double, lon double, node_refs array<long>, tags array<struct<key:string,value:string>>"
    current = spark.createDataFrame(rows, schema)
    points = spark.createDataFrame([(60,)], "element_id long")
    junctions = spark.createDataFrame([(i,) for i in range(1, 60)], "node_id long")
    best = brute_distances(ways, at, {60})
    with recorded_tables() as made:
        found = network.signal_road_distance(junctions, network.road_stops(current, points), points).collect()
    assert len(found) == 59
    check(found, best, at)
    assert len(made) <= 8
    small = network.signal_road_distance(junctions, network.road_stops(current, points), points, block_stops=20).collect()
    assert sorted(small) == sorted(found)
