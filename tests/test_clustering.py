"""Reproducible k-means: exact agreement with the brute-force rules, and its properties."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geozones import jobs
from geozones.operators import clustering, zones
from tests.brute import fit_brute_force, silhouette_sq


def _frame(spark, pts):
    return spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pts)], "element_id long, latitude double, longitude double"
    )


def _rows(df):
    return [tuple(r) for r in df.orderBy("cluster").collect()]


def test_fit_matches_brute_force_on_signal_points(spark, sf001):
    points = jobs.signal_points(spark, sf001)
    pts = [(r.latitude, r.longitude) for r in points.collect()]
    got = _rows(clustering.fit_centers(points, 20, 300))
    assert got == fit_brute_force(pts, 20, 300)


@pytest.mark.parametrize("k,max_iter", [(8, 5), (3, 300)])
def test_fit_matches_brute_force_small(spark, k, max_iter):
    rnd = random.Random(7)
    pts = [(round(40 + rnd.random(), 7), round(-4 + rnd.random(), 7)) for _ in range(300)]
    pts += pts[:40]  # repeated positions count again
    got = _rows(clustering.fit_centers(_frame(spark, pts), k, max_iter))
    assert got == fit_brute_force(pts, k, max_iter)


def test_fit_independent_of_partitioning(spark, sf001):
    points = jobs.signal_points(spark, sf001).cache()
    results = {
        n: _rows(clustering.fit_centers(points.repartition(n, "element_id"), 20, 300)) for n in (1, 4, 7)
    }
    assert results[1] == results[4] == results[7]


def test_fewer_distinct_points_than_k(spark):
    pts = [(40.1, -3.1), (40.2, -3.2), (40.3, -3.3), (40.3, -3.3)]
    assert clustering.fit_centers(_frame(spark, pts), 20, 300).count() == 3


def test_empty_input_gives_no_centres(spark):
    assert clustering.fit_centers(_frame(spark, []), 20, 300).count() == 0


def test_tie_goes_to_lower_cluster(spark):
    centres = spark.createDataFrame(
        [(0, 40.0, -3.0), (1, 40.0, -2.0)], "cluster int, latitude double, longitude double"
    )
    out = clustering.assign_clusters(_frame(spark, [(40.0, -2.5)]), centres).first()
    assert out.cluster == 0


@pytest.mark.parametrize(
    "sizes,threshold,flagged",
    [([1, 2, 3, 4], 1.75, 1), ([1, 2, 3, 4, 5, 6], 2.25, 2), ([1, 2, 2, 2, 9], 2.0, 4), ([5, 5, 5, 5], 5.0, 4), ([7], 7.0, 1)],
)
def test_size_threshold_and_flags(spark, sizes, threshold, flagged):
    df = spark.createDataFrame(list(enumerate(sizes)), "cluster int, size long")
    assert zones.size_threshold(df, 0.25).first().threshold == pytest.approx(threshold)
    assert zones.sparse_clusters(df, 0.25).count() == flagged


def test_size_threshold_empty(spark):
    df = spark.createDataFrame([], "cluster int, size long")
    assert zones.size_threshold(df, 0.25).count() == 0


def test_danger_points_are_whole_smallest_clusters(spark, sf001):
    labelled = jobs.assign_clusters(spark, sf001).cache()
    sizes = {r.cluster: r.size for r in zones.cluster_sizes(labelled).collect()}
    assert sum(sizes.values()) == labelled.count()
    danger = jobs.danger_points(spark, sf001)
    flagged = {r.cluster for r in danger.select("cluster").distinct().collect()}
    assert flagged
    assert max(sizes[c] for c in flagged) <= min(sizes[c] for c in sizes if c not in flagged or len(flagged) == len(sizes))
    assert danger.count() == sum(sizes[c] for c in flagged)


def test_every_point_has_its_nearest_centre(spark, sf001):
    labelled = jobs.assign_clusters(spark, sf001).collect()
    centres = jobs.fit_centers(spark, sf001).collect()
    for r in labelled[:200]:
        d = [((round(r.latitude * 1e7) - c.latitude * 1e7) ** 2 + (round(r.longitude * 1e7) - c.longitude * 1e7) ** 2, c.cluster) for c in centres]
        assert min(d)[1] == r.cluster


def test_scalable_fit_properties(spark, sf001):
    points = jobs.signal_points(spark, sf001).cache()
    out = clustering.fit_centers_scalable(points, 20, seed=42).collect()
    assert [r.cluster for r in out] == list(range(len(out)))
    assert all(r.size > 0 for r in out)
    assert sum(r.size for r in out) == points.count()
    centres = spark.createDataFrame([(r.cluster, r.latitude, r.longitude) for r in out], "cluster int, latitude double, longitude double")
    means = clustering.assign_clusters(points, centres).groupBy("cluster").agg(
        F.avg("latitude").alias("a"), F.avg("longitude").alias("b")
    ).collect()
    by_id = {r.cluster: r for r in out}
    for m in means:
        assert abs(m.a - by_id[m.cluster].latitude) < 1e-6
        assert abs(m.b - by_id[m.cluster].longitude) < 1e-6


def test_silhouette_matches_pairwise(spark):
    rnd = random.Random(3)
    pts = [(40 + rnd.random() * 0.2 + (i % 3), -3 + rnd.random() * 0.2) for i in range(60)]
    labels = [i % 3 for i in range(60)]
    labels[5] = 1  # a point placed in a far cluster
    df = spark.createDataFrame(
        [(0, a, b, c) for (a, b), c in zip(pts, labels)], "g int, latitude double, longitude double, cluster int"
    )
    got = clustering.silhouette_by_group(df, "g").first().silhouette
    assert got == pytest.approx(silhouette_sq(pts, labels), rel=1e-9, abs=1e-12)


def test_sweep_marks_one_best(spark, sf0001):
    out = jobs.sweep_k(spark, sf0001).collect()
    assert sorted(r.k for r in out) == [5, 10, 15, 20, 25, 30]
    assert sum(r.is_best for r in out) == 1
    best = max(out, key=lambda r: (r.silhouette if r.silhouette is not None else -2, -r.k))
    assert best.is_best


def test_hot_position_holding_a_third_of_rows(spark):
    rnd = random.Random(21)
    pts = [(round(40 + rnd.random(), 7), round(-4 + rnd.random(), 7)) for _ in range(400)]
    pts += [(40.5, -3.5)] * 200  # one position repeated: a third of all rows
    df = _frame(spark, pts).repartition(7)
    got = _rows(clustering.fit_centers(df, 10, 300))
    assert got == fit_brute_force(pts, 10, 300)
    labelled = clustering.assign_clusters(df, clustering.fit_centers(df, 10, 300))
    assert zones.cluster_sizes(labelled).agg(F.sum("size")).first()[0] == 600


@pytest.mark.parametrize("literal_limit", [0, 20_000])
def test_grouped_fit_both_centre_paths(spark, monkeypatch, literal_limit):
    monkeypatch.setattr(clustering, "MAX_LITERAL_CENTRES", literal_limit)
    rnd = random.Random(13)
    groups = {g: [(round(40 + rnd.random(), 7), round(-4 + rnd.random(), 7)) for _ in range(80)] for g in ("a", "b'c")}
    rows = [(g, i, a, b) for g, pts in groups.items() for i, (a, b) in enumerate(pts)]
    df = spark.createDataFrame(rows, "g string, element_id long, latitude double, longitude double")
    out = clustering.fit_centers_by_group(df, "g", 6, 300).collect()
    for g, pts in groups.items():
        got = sorted((r.cluster, r.latitude, r.longitude) for r in out if r.g == g)
        assert got == fit_brute_force(pts, 6, 300)


def test_start_on_a_grid_with_many_equal_distances():
    from geozones.operators.clustering import _extend_from_candidates

    centres = [(0, 0)]
    ties = [[25.0, 3, 4], [25.0, 4, 3], [25.0, 5, 0]]
    assert not _extend_from_candidates(ties, 3, centres, 10)
    assert centres == [(0, 0), (3, 4)]


def test_sweep_inertia_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    points = [(40 + round(a, 4), -3 + round(b, 4)) for a, b in rng.random((60, 2)).tolist()]
    points += points[:25]
    found = clustering.sweep_k(spark.createDataFrame(points, "latitude double, longitude double"), (2, 5)).collect()
    for row in found:
        centres = fit_brute_force(points, row.k, 300)
        nearest = [min((a - u) ** 2 + (b - v) ** 2 for _, u, v in centres) for a, b in points]
        assert row.n_clusters == row.k and math.isclose(row.inertia, sum(nearest), rel_tol=1e-6)


def test_markers(spark):
    centres = spark.createDataFrame([(0, 40.5, -3.25), (1, 41.0, -4.0)], "cluster int, latitude double, longitude double")
    found = sorted(tuple(r) for r in zones.center_markers(centres).collect())
    assert found == [(0, 40.5, -3.25, "Cluster Center"), (1, 41.0, -4.0, "Cluster Center")]


def test_sums_larger_than_64_bits(spark):
    values = [2**62, 2**62 + 5, 2**62 - 1, -7, -(2**40) - 3]
    total = spark.createDataFrame([(v,) for v in values], "v long").agg(clustering._exact_sum(F.col("v")).alias("s")).first()
    assert clustering._whole(total.s) == sum(values)


def test_labels_round_a_position_once_and_not_for_each_centre(spark):
    centres = spark.createDataFrame([(0, 40.0, -3.0), (1, 41.0, -2.0)], "cluster int, latitude double, longitude double")
    label = str(clustering.nearest_centre(centres))
    assert label.lower().count("round(") == 2
    assert "round(" not in label.lower().rsplit("transform(", 1)[1]
