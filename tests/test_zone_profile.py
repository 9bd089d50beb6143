"""Infrastructure of each zone, counted by hand and against other results."""

from __future__ import annotations

from geozones import jobs
from geozones.operators import elements, zones
from geozones.sources import tables


def test_every_item_counts_once(spark, sf0001):
    rows = jobs.zone_infrastructure_profile(spark, sf0001).collect()
    osm = tables.read_osm_elements(spark, sf0001)
    assert sum(r.n_signals for r in rows) == jobs.signal_points(spark, sf0001).count()
    assert sum(r.n_signs for r in rows) == elements.tagged_points(osm, "traffic_sign").count() > 0
    length = jobs.way_lengths(spark, sf0001).selectExpr("sum(length_m) / 1000").first()[0]
    assert abs(sum(r.road_km for r in rows) - length) < 1e-6 * length
    assert {r.cluster for r in rows if r.is_danger} == {r.cluster for r in jobs.sparse_clusters(spark, sf0001).collect()}


def test_zones_without_roads_or_signs(spark):
    at = "latitude double, longitude double"
    centres = spark.createDataFrame([(0, 40.0, -3.0), (1, 41.0, -3.0), (2, 42.0, -3.0)], f"cluster int, {at}")
    signals = spark.createDataFrame([(40.1, -3.0)] * 3 + [(41.1, -3.0)], at)
    signs = spark.createDataFrame([(40.4, -3.0), (40.5, -3.0)], at)  # the second is as near to either centre
    roads = spark.createDataFrame([(40.0, -3.1, 1500.0), (40.1, -3.1, 500.0)], f"{at}, length_m double")
    found = sorted(tuple(r) for r in zones.infrastructure_profile(centres, signals, signs, roads).collect())
    assert found == [(0, 3, 2, 2.0, 1.5, 1.0, False), (1, 1, 0, 0.0, None, None, True), (2, 0, 0, 0.0, None, None, False)]
