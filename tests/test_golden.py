"""Golden values from a published 20-cluster map of traffic signals, and snapshot reader variants."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from geozones.operators import clustering, zones
from geozones.sources import sinks

# Centres of a published 20-cluster map (cluster, latitude, longitude) and each
# cluster's size implied by its mean of seven-decimal coordinates.
CENTRES = [
    (0, 40.40252305032377, -3.685859796484736, 1081),
    (1, 40.63181200694444, -4.104655616666666, 72),
    (2, 40.33223342244898, -3.849763060408163, 245),
    (3, 40.950021516129034, -4.105851402150538, 93),
    (4, 40.441303897357294, -3.6728118390063424, 946),
    (5, 40.32084672109375, -3.746252218359375, 256),
    (6, 40.491914007843135, -3.3739330823529414, 51),
    (7, 40.39576988407767, -3.6114733947572817, 515),
    (8, 40.45057473457944, -3.798659397196262, 107),
    (9, 40.461139840516545, -3.709006668038741, 1239),
    (10, 40.387017389792064, -3.747940044990548, 529),
    (11, 40.200634765217394, -3.4805196913043477, 23),
    (12, 40.651355111538464, -3.7406481153846154, 26),
    (13, 40.26925056819672, -3.793327730819672, 305),
    (14, 40.44568139859375, -3.6278186953125, 640),
    (15, 40.29431252857143, -4.344716928571429, 7),
    (16, 40.49093613428571, -3.680116566122449, 245),
    (17, 40.984296125, -3.6313681, 4),
    (18, 40.839407916666666, -4.397387675, 12),
    (19, 40.35916945052356, -3.6979513191099476, 382),
]
# The four member points of cluster 17 on that map.
CLUSTER_17 = [
    (40.994344, -3.5703989),
    (40.9919361, -3.5714647),
    (40.991472, -3.5715666),
    (40.9594324, -3.8120422),
]


def _centres(spark):
    return spark.createDataFrame([c[:3] for c in CENTRES], "cluster int, latitude double, longitude double")


def test_known_points_join_their_cluster(spark):
    pts = spark.createDataFrame(CLUSTER_17, "latitude double, longitude double")
    labelled = clustering.assign_clusters(pts, _centres(spark)).collect()
    assert {r.cluster for r in labelled} == {17}
    mean = pts.agg(F.avg("latitude"), F.avg("longitude")).first()
    assert mean[0] == pytest.approx(CENTRES[17][1], abs=1e-12)
    assert mean[1] == pytest.approx(CENTRES[17][2], abs=1e-12)


def test_threshold_and_flags_from_sizes(spark):
    sizes = spark.createDataFrame([(c[0], c[3]) for c in CENTRES], "cluster int, size long")
    assert zones.size_threshold(sizes, 0.25).first().threshold == pytest.approx(44.75)
    assert {r.cluster for r in zones.sparse_clusters(sizes, 0.25).collect()} == {11, 12, 15, 17, 18}


def _write(tmp_dir, name, text):
    path = os.path.join(tmp_dir, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


# A small extract document made up for the test.
DOC = {
    "elements": [
        {"type": "node", "id": 1, "lat": 40.42, "lon": -3.70, "tags": {"highway": "traffic_signals"}},
        {"type": "node", "id": 2, "lat": 40.43, "lon": -3.71, "tags": {"traffic_sign": "stop", "name": "O'Donnell"}},
        {"type": "node", "id": 9000000000, "lat": 42.00, "lon": -3.72},
        {"type": "way", "id": 1, "nodes": [1, 2], "tags": {"highway": "residential"}},
    ]
}


def test_snapshot_reader_variants(spark, tmp_dir):
    pretty = _write(tmp_dir, "pretty.json", json.dumps(DOC, indent=2))
    rows = sinks.flatten_snapshots(sinks.read_snapshots(spark, pretty, multiline=True)).collect()
    assert [(r.type, r.id) for r in rows] == [("node", 1), ("node", 2), ("node", 9000000000), ("way", 1)]
    assert rows[3].nodes == [1, 2] and rows[2].tags is None

    empty = _write(tmp_dir, "empty.json", '{"elements": []}\n')
    assert sinks.flatten_snapshots(sinks.read_snapshots(spark, empty)).count() == 0

    untagged = _write(tmp_dir, "untagged.json", '{"elements": [{"type": "node", "id": 5, "lat": 1.0, "lon": 2.0}]}\n')
    assert sinks.flatten_snapshots(sinks.read_snapshots(spark, untagged)).first().tags is None

    cased = _write(tmp_dir, "cased.json", '{"elements": [{"type": "node", "id": 6, "tags": {"fixme": "a", "FIXME": "b"}}]}\n')
    assert sinks.flatten_snapshots(sinks.read_snapshots(spark, cased)).first().tags == {"fixme": "a", "FIXME": "b"}

    quoted = _write(tmp_dir, "quoted.json", "{'elements': [{'type': 'node', 'id': 7, 'tags': {'highway': 'traffic_signals'}}]}\n")
    assert sinks.flatten_snapshots(sinks.read_snapshots(spark, quoted)).first().id == 7

    corrupt = _write(tmp_dir, "corrupt.json", "{'elements': [{'type': 'node', 'id': 8, 'visible': True, 'tags': None}]}\n")
    with pytest.raises(Exception):
        sinks.read_snapshots(spark, corrupt).collect()
