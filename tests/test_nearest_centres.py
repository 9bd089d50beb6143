"""Nearest centres on Arrow batches against plain loops."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geozones.operators import clustering
from geozones.operators.nearest_centres import GroupCentres, cluster_sums, farthest_positions
from tests.brute import fit_brute_force

CENTRES = {3: [(0, 0), (10, 0), (0, 10)], 7: [(5, 5)]}
POSITIONS = [(u, v) for u in range(0, 12, 2) for v in range(0, 12, 3)]
GROUPS = [[[3], [3, 7], [7, 9], [], None][n % 5] for n in range(len(POSITIONS))]


def _batches(weight: int):
    u, v = np.array(POSITIONS, np.int64).T
    w = np.full(len(u), weight, np.int64)
    groups = pa.array(GROUPS, pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([groups, *map(pa.array, (u, v, w, u * w, v * w))], names=["g", "u", "v", "w", "uw", "vw"])
    return iter([batch.slice(0, 11), batch.slice(11)])


def _nearest(group, u, v):
    return min(((u - a) ** 2 + (v - b) ** 2, i) for i, (a, b) in enumerate(CENTRES[group]))


@pytest.mark.parametrize("weight", [1, 2**59])
def test_sums_of_each_centre(weight):
    found: dict = {}
    for batch in cluster_sums(lambda: GroupCentres(CENTRES), "g")(_batches(weight)):
        for r in batch.to_pylist():
            total = found.setdefault((list(CENTRES)[r["place"]], r["c"]), [0, 0, 0])
            total[:] = [total[0] + r["su"], total[1] + r["sv"], total[2] + r["n"]]
    wanted: dict = {}
    for (u, v), groups in zip(POSITIONS, GROUPS, strict=True):
        for g in set(groups or []) & set(CENTRES):
            total = wanted.setdefault((g, _nearest(g, u, v)[1]), [0, 0, 0])
            total[:] = [total[0] + u * weight, total[1] + v * weight, total[2] + weight]
    assert found == wanted


def test_farthest_positions_of_each_group():
    (batch,) = farthest_positions(lambda: GroupCentres(CENTRES), "g", 4)(_batches(1))
    found = [(list(CENTRES)[r["place"]], r["d"], r["u"], r["v"]) for r in batch.to_pylist()]
    for g in CENTRES:
        members = [p for p, groups in zip(POSITIONS, GROUPS, strict=True) if g in (groups or [])]
        ranked = sorted((-_nearest(g, u, v)[0], u, v) for u, v in members)
        assert sorted((-d, u, v) for place, d, u, v in found if place == g) == ranked[:4]


def test_points_of_many_groups_are_labelled_in_place(spark):
    rng = np.random.default_rng(4)
    rows = [(i, 40 + round(a, 5), -3 + round(b, 5), [[1, 2], [2], [1]][i % 3]) for i, (a, b) in enumerate(rng.random((90, 2)).tolist())]
    points = spark.createDataFrame(rows, "element_id long, latitude double, longitude double, day array<int>")
    centres = clustering.fit_centers_by_membership(points, "day", 5)
    for day in (1, 2):
        own = centres.where(F.col("day") == day).select("cluster", "latitude", "longitude")
        assert sorted(map(tuple, own.collect())) == fit_brute_force([r[1:3] for r in rows if day in r[3]], 5, 300)
    labelled = clustering.assign_clusters_by_membership(points, centres, "day")
    assert labelled.count() == len(rows)
    daily = labelled.select("element_id", F.inline(F.arrays_zip("day", "cluster")))
    wanted = clustering.assign_clusters_by_group(points.withColumn("day", F.explode("day")), centres, "day")
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, wanted.select("element_id", "day", "cluster").collect()))
