"""Density zones against a comparison of all pairs."""

from __future__ import annotations

import random

from geozones import jobs
from geozones.operators.density import density_zones
from tests.brute import haversine


def brute_zones(points: list[tuple], radius: float, least: int) -> list[tuple]:
    near = {p: [(haversine(*p[1:], *q[1:]), q) for q in points if haversine(*p[1:], *q[1:]) <= radius] for p in points}
    dense = {p for p in points if len(near[p]) >= least}
    zone = {}
    for p in sorted(dense):
        left = [] if p in zone else [p]
        while left:
            q = left.pop()
            if q not in zone:
                zone[q] = p[0]
                left += [r for _, r in near[q] if r in dense]
    for p in set(points) - dense:
        around = [(d, q[0], q) for d, q in near[p] if q in dense]
        if around:
            zone[p] = zone[min(around)[2]]
    return sorted((*p, p in dense, zone.get(p)) for p in points)


def frame(spark, points):
    return spark.createDataFrame(points, "element_id long, latitude double, longitude double")


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_signals(spark, sf001):
    points = [tuple(r) for r in jobs.signal_points(spark, sf001).collect()]
    assert rows(jobs.density_zones(spark, sf001)) == brute_zones(points, 500.0, 5)


def test_crowds_that_nearly_touch(spark):
    rng = random.Random(3)
    # Two crowds with a gap just above the radius, one just below it, and lone points between.
    places = [(40.0, -4.0), (40.0072, -4.0), (40.0139, -4.0)]
    points = [(a + rng.uniform(0, 0.0026), b + rng.uniform(0, 0.003)) for a, b in places for _ in range(150)]
    points += [(40.02 + rng.uniform(0, 0.03), -4 + rng.uniform(0, 0.03)) for _ in range(150)]
    points += [(41.0, 180.0)] * 3 + [(41.0, -179.999)] * 2 + [(90.0, 5.0), (90.0, 70.0)] + [(10.0, 10.0)] * 6
    points = [(i, round(a, 7), round(b, 7)) for i, (a, b) in enumerate(points)]
    rng.shuffle(points)
    for radius in (500.0, 520.0):
        assert rows(density_zones(frame(spark, points), radius, 5)) == brute_zones(points, radius, 5)


def test_few_points(spark):
    assert rows(density_zones(frame(spark, []))) == []
    assert rows(density_zones(frame(spark, [(1, 0.0, 0.0)]))) == [(1, 0.0, 0.0, False, None)]
    assert rows(density_zones(frame(spark, [(7, 0.0, 0.0)]), min_points=1)) == [(7, 0.0, 0.0, True, 7)]
