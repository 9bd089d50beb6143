"""Column functions: tiles, boxes, validity, distances, cells."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from geozones.functions.geo import haversine_m, in_box, tile_x, tile_y, valid_position
from geozones.functions.tags import colliding_keys
from geozones.operators import cells
from geozones.sources.schemas import OSM_ELEMENTS
from tests.brute import haversine


def test_tile_of_madrid_centre(spark):
    df = spark.createDataFrame([(40.4168, -3.7038)], "lat double, lon double")
    r = df.select(tile_x("lon", 6), tile_y("lat", 6), tile_x("lon", 12), tile_y("lat", 12)).first()
    assert tuple(r) == (31, 24, 2005, 1544)


def test_tiles_clamp_at_world_edges(spark):
    df = spark.createDataFrame([(89.9, 180.0), (-89.9, -180.0)], "lat double, lon double")
    rows = df.select(tile_x("lon", 4).alias("x"), tile_y("lat", 4).alias("y")).collect()
    assert [tuple(r) for r in rows] == [(15, 0), (0, 15)]


def test_box_edges_and_wrap(spark):
    df = spark.createDataFrame(
        [(40.1, -4.5), (41.1, -3.2), (40.0999999, -4.0), (40.5, float("nan")), (None, -4.0)], "lat double, lon double"
    )
    kept = [r[0] for r in df.select(in_box("lat", "lon", 40.1, -4.5, 41.1, -3.2)).collect()]
    assert kept == [True, True, False, False, False]
    wrap = spark.createDataFrame([(0.0, 175.0), (0.0, -175.0), (0.0, 0.0)], "lat double, lon double")
    assert [r[0] for r in wrap.select(in_box("lat", "lon", -1, 170, 1, -170)).collect()] == [True, True, False]


def test_valid_position(spark):
    rows = [(40.0, -3.0), (None, 1.0), (float("nan"), 1.0), (float("inf"), 1.0), (91.0, 1.0), (10.0, -180.5)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    assert [r[0] for r in df.select(valid_position("lat", "lon")).collect()] == [True, False, False, False, False, False]


def test_haversine_matches_python(spark):
    pairs = [(40.0, -3.0, 40.001, -3.001), (10.0, 179.9, 10.0, -179.9), (0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    for g, p in zip(got, pairs):
        assert g == pytest.approx(haversine(*p), rel=1e-12, abs=1e-9)


def test_multizoom_children_sum_to_parent(spark, sf001):
    from geozones import jobs

    out = jobs.heat_cells_multizoom(spark, sf001).collect()
    by = {(r.zoom, r.x, r.y): r.n_points for r in out}
    zs = sorted({r.zoom for r in out})
    totals = {z: sum(n for (zz, _, _), n in by.items() if zz == z) for z in zs}
    assert len(set(totals.values())) == 1
    for lo, hi in zip(zs, zs[1:]):
        s = hi - lo
        agg = {}
        for (z, x, y), n in by.items():
            if z == hi:
                agg[(x >> s, y >> s)] = agg.get((x >> s, y >> s), 0) + n
        assert agg == {(x, y): n for (z, x, y), n in by.items() if z == lo}


def test_heat_cells_count_every_row(spark):
    df = spark.createDataFrame([(40.4168, -3.7038)] * 3 + [(40.0, -4.0)], "latitude double, longitude double")
    out = cells.heat_cells(df, 12).collect()
    assert sum(r.n_points for r in out) == 4
    assert any((r.x, r.y, r.n_points) == (2005, 1544, 3) for r in out)


def test_only_colliding_tags_are_kept(spark):
    tags = [["Name", "name", "x"], ["name", "name"], ["a", None], [None, None, "É", "é"], [], None]
    rows = [(k, None if t is None else [(key, "v") for key in t]) for k, t in enumerate(tags)]
    df = spark.createDataFrame(rows, "id int, tags array<struct<key:string,value:string>>")
    kept = {r.id: r.kept for r in df.select("id", colliding_keys("tags").alias("kept")).collect()}
    assert {k: [t.key for t in v] for k, v in kept.items() if v is not None} == {0: tags[0], 3: tags[3]}


def test_case_conflicts_of_the_current_version(spark, tmp_path):
    from geozones import jobs

    def row(id_, version, file, keys, visible=True, type_="node"):
        tags = None if keys is None else [(key, "v") for key in keys]
        known = {"element_id": id_, "element_type": type_, "version": version, "source_file": file, "visible": visible, "tags": tags}
        return tuple(known.get(name) for name in OSM_ELEMENTS.names)

    both = ["Name", "name", "NAME", "ref", "REF", "x"]
    rows = [
        *[row(1, 2, "a", both)] * 2, row(1, 1, "a", ["x"]),
        row(2, 1, "a", both), row(2, 2, "a", ["name"]),  # mended since
        row(3, 1, "a", both), row(3, 2, "a", None),
        row(4, 1, "b", both), row(4, 1, "a", ["name"]),  # the first file counts
        row(5, 1, "a", both), row(5, 2, "a", both, visible=False),
        row(1, 1, "a", ["k", "K", None], type_="way"),
        row(None, 1, "a", ["k", "K"]),
    ]
    spark.createDataFrame(rows, OSM_ELEMENTS).write.parquet(f"{tmp_path}/osm_elements.parquet")
    found = jobs.tag_case_conflicts(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {
        ("node", 1, "name", 3), ("node", 1, "ref", 2), ("way", 1, "k", 2), ("node", None, "k", 2)
    }
    assert found.count() == 4
