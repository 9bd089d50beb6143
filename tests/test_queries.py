"""Queries without reference SQL, checked against brute force or their exact counterparts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from geozones import jobs
from geozones.plans import analysis
from tests.brute import fit_brute_force, haversine


def _flag(points, k=20, q=0.25, max_iter=300):
    """Brute-force danger flags: {index: cluster} of points in sparse clusters."""
    centres = fit_brute_force(points, k, max_iter)
    if not centres:
        return {}, []
    u = np.array([[round(a * 1e7), round(b * 1e7)] for a, b in points], dtype=np.float64)
    c = np.array([[cu * 1e7, cv * 1e7] for _, cu, cv in centres])
    lab = np.argmin(((u[:, None, :] - c[None, :, :]) ** 2).sum(axis=2), axis=1)
    sizes = np.bincount(lab, minlength=len(centres))
    nonempty = np.array([s for s in sizes if s > 0])
    threshold = float(np.quantile(nonempty, q))
    return {i: int(lab[i]) for i in range(len(points)) if sizes[lab[i]] <= threshold}, centres


def test_danger_zones_job_matches_brute_force(spark, sf001):
    readable = jobs.read_extract_docs(spark, sf001)
    pts = analysis.analysis_points(readable).collect()
    flags, _ = _flag([(r.latitude, r.longitude) for r in pts])
    want = sorted((pts[i].id, pts[i].latitude, pts[i].longitude, c) for i, c in flags.items())
    got = sorted(tuple(r) for r in jobs.danger_zones(spark, sf001).collect())
    assert got == want


def test_region_danger_zones_match_per_district_brute_force(spark, sf0001):
    points = jobs.signal_points(spark, sf0001).collect()
    regions = spark.read.parquet(f"{sf0001}/regions.parquet").where(F.col("region_code").startswith("D")).collect()
    want = set()
    for r in regions:
        if None in (r.south, r.west, r.north, r.east):
            continue
        inside = [p for p in points if r.south <= p.latitude <= r.north and r.west <= p.longitude <= r.east]
        flags, _ = _flag([(p.latitude, p.longitude) for p in inside])
        want |= {(r.region_code, inside[i].element_id, c) for i, c in flags.items()}
    got = {(r.region_code, r.element_id, r.cluster) for r in jobs.region_danger_zones(spark, sf0001).collect()}
    assert got == want


def test_approx_counts_within_bounds(spark, sf001):
    osm = spark.read.parquet(f"{sf001}/osm_elements.parquet")
    regions = spark.read.parquet(f"{sf001}/regions.parquet").collect()
    sig = osm.where(
        (F.col("element_type") == "node")
        & F.exists("tags", lambda t: (t["key"] == "highway") & (t["value"] == "traffic_signals"))
    ).select("element_id", "lat", "lon").collect()
    est = {r.region_code: r.n_signals_est for r in jobs.approx_signal_count_per_region(spark, sf001).collect()}
    for r in regions:
        if None in (r.south, r.west, r.north, r.east):
            assert r.region_code not in est
            continue
        exact = len({s.element_id for s in sig if s.lat is not None and s.lon is not None
                     and r.south <= s.lat <= r.north and r.west <= s.lon <= r.east})
        assert abs(est[r.region_code] - exact) <= 0.05 * exact


def test_approx_cells_within_bounds(spark, sf001):
    counts = sorted(r.n_points for r in jobs.cell_neighbourhood_counts(spark, sf001).collect())
    m = len(counts)
    for r in jobs.approx_cell_count_quantiles(spark, sf001).collect():
        ranks = [i for i, c in enumerate(counts) if c == r.value]
        assert ranks, r
        assert min(abs(i - r.q * m) for i in range(ranks[0], ranks[-1] + 2)) <= 0.01 * m + 1
    exact = {(r.x, r.y): r.n_points for r in jobs.top_dense_cells(spark, sf001).collect()}
    c20 = min(exact.values())
    all_cells = {(r.x, r.y): r.n_points for r in jobs.cell_neighbourhood_counts(spark, sf001).collect()}
    top = jobs.approx_top_cells(spark, sf001).collect()
    assert len(top) == len({(r.x, r.y) for r in top}) == min(20, len(all_cells))
    for r in top:
        assert all_cells[(r.x, r.y)] >= 0.99 * c20
        assert abs(r.n_points_est - all_cells[(r.x, r.y)]) <= 0.01 * all_cells[(r.x, r.y)]


def test_approx_nearest_within_50m(spark, sf0001):
    exact = {r.node_id: r.distance_m for r in jobs.nearest_signal(spark, sf0001).collect()}
    approx = jobs.approx_nearest_signal(spark, sf0001).collect()
    signals = {r.element_id: (r.latitude, r.longitude) for r in jobs.signal_points(spark, sf0001).collect()}
    junctions = {r.node_id: (r.lat, r.lon) for r in jobs.junction_nodes(spark, sf0001).collect()}
    assert {r.node_id for r in approx} == set(exact)
    for r in approx:
        assert r.distance_m <= exact[r.node_id] + 50.0
        assert r.distance_m == pytest.approx(haversine(*junctions[r.node_id], *signals[r.signal_id]), abs=1e-6)


def test_district_share_consistent(spark, sf001):
    rows = jobs.district_danger_share(spark, sf001).collect()
    assert len(rows) == 20
    for r in rows:
        assert 0 <= r.n_danger <= r.n_signals
        assert (r.share is None) == (r.n_signals == 0)


def test_reconciliation_sides(spark, sf001):
    rows = jobs.bulk_vs_extract_reconciliation(spark, sf001).collect()
    assert len(rows) == len({r.element_id for r in rows})
    bulk = {r.element_id for r in jobs.signal_points(spark, sf001).collect()}
    assert {r.element_id for r in rows if r.in_bulk} == bulk
    assert all(r.in_extract or r.in_bulk for r in rows)
    assert not any(r.moved and not (r.in_extract and r.in_bulk) for r in rows)


def test_write_results_and_ingest(spark, sf0001):
    counts = {r.table_name: r.n_rows for r in jobs.write_results(spark, sf0001).collect()}
    assert set(counts) == {"labelled", "centres", "heat_cells", "markers"}
    assert counts["centres"] == counts["markers"]
    landed = jobs.ingest_signals(spark, sf0001)
    assert landed.count() == landed.select("element_id").distinct().count()
    assert landed.where(F.col("tags")["highway"] != "traffic_signals").count() == 0


def test_danger_heat_multizoom_counts_every_danger_point(spark, sf001):
    n = jobs.danger_points(spark, sf001).count()
    per_zoom = {}
    for r in jobs.danger_heat_multizoom(spark, sf001).collect():
        per_zoom[r.zoom] = per_zoom.get(r.zoom, 0) + r.n_points
    assert per_zoom == {z: n for z in (6, 8, 10, 12, 14, 16)}


def test_fit_method_switch(spark, sf0001):
    from geozones.operators import clustering

    points = jobs.signal_points(spark, sf0001)
    assert clustering.fit_centers(points, 5, method="mllib").count() <= 5
    with pytest.raises(ValueError):
        clustering.fit_centers(points, 5, method="other")


def test_ingest_extract_with_box(spark, sf0001, tmp_dir):
    from geozones.plans.ingest import ingest_extract

    box = (40.3, -4.1, 40.8, -3.5)
    out = ingest_extract(spark, f"{sf0001}/osm_elements.parquet", tmp_dir, box).collect()
    assert out
    assert all(box[0] <= r.lat <= box[2] and box[1] <= r.lon <= box[3] for r in out)
    assert {r.element_id for r in out} <= {r.element_id for r in jobs.signal_points(spark, sf0001).collect()}


def test_segments_from_member_lists_match_member_join(spark, sf001):
    from geozones.operators import elements, roads

    current = elements.latest_elements(spark.read.parquet(f"{sf001}/osm_elements.parquet"))
    a = sorted(tuple(r) for r in roads.road_segments(current).collect())
    b = sorted(tuple(r) for r in roads.way_segments(roads.way_members(current), roads.road_ways(current)).collect())
    assert a == b and a


def test_sampled_fit_labels_every_point(spark, sf001):
    out = jobs.sampled_fit_centers(spark, sf001).collect()
    ids = {r.element_id for r in jobs.signal_points(spark, sf001).collect()}
    assert {r.element_id for r in out} == ids and len(out) == len(ids)
    assert all(r.cluster is not None and 0 <= r.cluster < 20 for r in out)


def test_incremental_zones_match_brute_force(spark, sf001):
    pts = jobs._incremental_points(spark, sf001).collect()
    flags, _ = _flag([(r.latitude, r.longitude) for r in pts])
    want = sorted((pts[i].element_id, pts[i].latitude, pts[i].longitude, c) for i, c in flags.items())
    got = sorted(tuple(r) for r in jobs.incremental_danger_zones(spark, sf001).collect())
    assert got == want


def test_drift_flags_match_both_sides(spark, sf001):
    before = {r.element_id for r in jobs.danger_points(spark, sf001).collect()}
    after = {r.element_id for r in jobs.incremental_danger_zones(spark, sf001).collect()}
    rows = jobs.danger_zone_drift(spark, sf001).collect()
    assert {r.element_id for r in rows} == before | after
    assert all(r.before == (r.element_id in before) and r.after == (r.element_id in after) for r in rows)


def test_document_flattening_chain(spark, sf001):
    docs = jobs.read_extract_docs(spark, sf001).collect()
    entries = [e for d in docs for e in d.elements]
    assert jobs.explode_elements(spark, sf001).count() == len(entries)
    nodes = [e for e in entries if e.type == "node"]
    assert jobs.project_nodes(spark, sf001).count() == len(nodes)
    assert sorted(
        (r.latitude, r.longitude) for r in jobs.select_coordinates(spark, sf001).collect() if r.latitude is not None
    ) == sorted((e.lat, e.lon) for e in nodes if e.lat is not None)
    current = jobs.current_raw_objects(spark, sf001).collect()
    assert len(current) == len({d.object_path for d in docs})
    latest = {}
    for d in docs:
        key = (d.fetched_at, d.doc_id)
        if d.object_path not in latest or key > latest[d.object_path][0]:
            latest[d.object_path] = (key, d)
    assert {(r.object_path, r.doc_id, r.n_elements) for r in current} == {
        (p, v[1].doc_id, len(v[1].elements)) for p, v in latest.items()
    }

    def key(e):
        return (e.type, e.id, e.lat, e.lon, tuple(e.nodes or ()), tuple(sorted((e.tags or {}).items())))

    want = sorted(key(e) for _, d in latest.values() for e in d.elements)
    assert sorted(key(r) for r in jobs.write_snapshots(spark, sf001).collect()) == want
