"""Grid-based distance searches against brute force."""

from __future__ import annotations

import random

import pytest

from geozones.operators import proximity
from tests.brute import haversine


def _pts(spark, rows, prefix):
    return spark.createDataFrame(rows, f"{prefix}_id long, {prefix}_lat double, {prefix}_lon double")


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(11)
    targets = [(i, 40 + rnd.random() * 0.05, -3.7 + rnd.random() * 0.05) for i in range(200)]
    targets += [(1000, 40.0, -3.7), (1001, 40.0, -3.7)]  # same position: tie to the smaller id
    queries = [(i, 40 + rnd.random() * 0.05, -3.7 + rnd.random() * 0.05) for i in range(150)]
    queries += [(500, 45.0, 10.0), (501, -33.0, 151.0), (502, 40.0, -3.7)]  # far away, other hemisphere, on a tie
    got = {
        r.q_id: (r.t_id, r.distance_m)
        for r in proximity.nearest_target(_pts(spark, queries, "q"), _pts(spark, targets, "t"), start_side_m=200).collect()
    }
    assert len(got) == len(queries)
    for qid, qa, qo in queries:
        best = min((haversine(qa, qo, ta, to), tid) for tid, ta, to in targets)
        assert got[qid][0] == best[1]
        assert got[qid][1] == pytest.approx(best[0], rel=1e-9, abs=1e-6)


def test_nearest_without_targets_is_empty(spark):
    q = _pts(spark, [(1, 40.0, -3.0)], "q")
    assert proximity.nearest_target(q, _pts(spark, [], "t")).count() == 0


def test_pairs_within_matches_brute_force(spark):
    rnd = random.Random(5)
    pts = [(i, 40 + rnd.random() * 0.0005, -3.7 + rnd.random() * 0.0005) for i in range(120)]
    pts += [(500, 40.0, -3.7), (501, 40.0, -3.7)]
    q = _pts(spark, pts, "q")
    t = _pts(spark, pts, "t")
    got = {(r.q_id, r.t_id) for r in proximity.pairs_within(q, t, 5.0).collect() if r.q_id < r.t_id}
    want = {(a, b) for a, la, lo in pts for b, lb, lob in pts if a < b and haversine(la, lo, lb, lob) <= 5.0}
    assert got == want


def test_remote_query_meets_few_targets_of_a_town(spark):
    town = [(60 * a + b, 40 + a * 0.001, -3.7 + b * 0.001) for a in range(60) for b in range(60)]
    targets = proximity._placed(_pts(spark, town, "t"), "t_lat", "t_lon")
    query = proximity._placed(_pts(spark, [(1, 41.0, -3.0)], "q"), "q_lat", "q_lon")
    near = {r["_t"].t_id for r in proximity._near_remote(query, targets, 200.0).collect()}
    assert min((haversine(41.0, -3.0, la, lo), i) for i, la, lo in town)[1] in near
    assert len(near) < 40
