"""Zone outlines and the map file."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

from geozones import jobs
from geozones.operators import cells, outlines
from geozones.plans import analysis
from geozones.sources import geojson


def brute_corners(points: set) -> set:
    """Points that lie strictly inside no pair's segment and no three points' triangle."""

    def turn(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def covered(p):
        rest = [q for q in points if q != p]
        for i, a in enumerate(rest):
            for j, b in enumerate(rest[:i]):
                if turn(a, b, p) == 0 and min(a, b) <= p <= max(a, b):
                    return True
                for c in rest[:j]:
                    sides = [turn(a, b, p), turn(b, c, p), turn(c, a, p)]
                    if turn(a, b, c) and (min(sides) >= 0 or max(sides) <= 0):
                        return True
        return False

    return {p for p in points if not covered(p)}


def test_corners_equal_brute_force():
    pick = random.Random(3)
    for size in (2, 3, 6):
        for _ in range(60):
            points = {(pick.randrange(size), pick.randrange(size)) for _ in range(pick.randrange(1, 12))}
            found = outlines.corners(points)
            assert set(found) == brute_corners(points) and found[0] == min(points)
            turns = [(b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]) for a, b, c in zip(found, found[1:], found[2:])]
            assert all(t > 0 for t in turns)


def test_map_file(spark, tmp_dir):
    """An area, points on a line, a single position, and a label that needs escaping; a rerun replaces the file."""
    square = [(0, 40 + a / 4, -3 - b / 4) for a in range(5) for b in range(5)]
    rows = [*square * 2, (1, 40.0, -3.1), (1, 40.1, -3.2), (1, 40.2, -3.3), (2, 41.1234567, -3.7654321), (2, 41.1234567, -3.7654321)]
    danger = spark.createDataFrame(rows, "cluster int, latitude double, longitude double").repartition(5)
    markers = spark.createDataFrame([(0, 40.5, -3.5, 'a "b"'), (3, 41.0, -4.0, "c")], "cluster int, latitude double, longitude double, label string")
    path = f"{tmp_dir}/zones.geojson"
    for _ in range(2):
        analysis.write_zone_map(danger, markers, path)
        with open(path, encoding="utf-8") as f:
            layers = json.load(f)
        assert layers["type"] == "FeatureCollection"
        assert Counter(f["geometry"]["type"] for f in layers["features"]) == {"Point": 3, "LineString": 1, "Polygon": 1}
        found = sorted(tuple(r) for r in geojson.read_positions(spark, path).collect())
        assert found[:2] == [("marker", 0, 'a "b"', 0, -3.5, 40.5), ("marker", 3, "c", 0, -4.0, 41.0)]
        ring = [(-4.0, 40.0), (-3.0, 40.0), (-3.0, 41.0), (-4.0, 41.0)]
        assert [r[3:] for r in found[2:6]] == [(k, *at) for k, at in enumerate(ring)]
        assert [r[1:] for r in found[6:]] == [(1, None, 0, -3.3, 40.2), (1, None, 1, -3.1, 40.0), (2, None, 0, -3.7654321, 41.1234567)]
        danger = danger.where("cluster < 9")
    analysis.write_zone_map(danger.limit(0), markers.limit(0), path)
    assert geojson.read_positions(spark, path).count() == 0


def test_map_of_the_analysis(spark, sf0001):
    rows = jobs.danger_zone_map(spark, sf0001).collect()
    danger = jobs.danger_zones(spark, sf0001).collect()
    points = defaultdict(set)
    for r in danger:
        points[r.cluster].add((round(r.longitude * 1e7), round(r.latitude * 1e7)))
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.pos):
        if r.kind == "zone":
            found[r.cluster].append((round(r.longitude * 1e7), round(r.latitude * 1e7)))
    assert found == {cluster: outlines.corners(at) for cluster, at in points.items()}
    assert sum(r.kind == "marker" and r.label == "Cluster Center" for r in rows) == 20


def test_ranked_cells(spark):
    points = spark.createDataFrame([(40.0, -3.0)] * 3 + [(41.0, -3.0)] * 3 + [(42.0, -3.0)], "latitude double, longitude double")
    found = sorted((r["rank"], r.n) for r in cells.ranked_cells(points, 12, "n").collect())
    assert found == [(1, 3), (1, 3), (3, 1)]


def test_gap_cells_hold_every_gap(spark, sf0001):
    gaps = jobs.signal_coverage_gaps(spark, sf0001).count()
    assert sum(r.n_junctions for r in jobs.signal_gap_cells(spark, sf0001).collect()) == gaps > 0
