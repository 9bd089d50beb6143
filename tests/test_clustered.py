"""Element tables laid out by position: same rows as from the whole dump, from few files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from geozones import jobs
from geozones.operators.elements import filter_bbox
from geozones.sources import clustered, tables


def test_regions_read_few_files(spark, sf001):
    dump = tables.read_osm_elements(spark, sf001)
    found = jobs.clustered_elements(spark, sf001).collect()
    boxes = {r.region_id: r for r in tables.read_regions(spark, sf001).dropna(subset=["south"]).collect()}
    assert {r.region_id for r in found} == set(boxes)
    for r in found:
        b = boxes[r.region_id]
        assert r.n_elements == filter_bbox(dump, b.south, b.west, b.north, b.east).count()
        assert r.n_files >= 64 and r.n_files_read <= r.n_files
    assert sum(r.n_files_read for r in found if r.region_code.startswith("D")) <= 4 * found[0].n_files


def test_rewritten_table_keeps_all_rows(spark, sf0001, tmp_dir):
    dump = tables.read_osm_elements(spark, sf0001)
    odd = dump.limit(4).withColumns({"lat": F.lit(float("nan")), "lon": F.lit(3.0)})
    clustered.write_clustered(dump.limit(100), tmp_dir)
    clustered.write_clustered(dump.unionByName(odd), tmp_dir)
    version = clustered.current_index(spark, tmp_dir).first().version
    stored = spark.read.parquet(os.path.join(tmp_dir, "rows", version))
    assert stored.schema.names == dump.schema.names
    key = F.xxhash64(*[F.to_json(F.struct(c)) for c in dump.columns])
    count = lambda df: df.agg(F.count(F.lit(1)), F.sum(key.cast("decimal(38,0)"))).first()
    assert count(stored) == count(dump.unionByName(odd))
    # A box across the antimeridian takes both of its sides.
    wide = (-90.0, -4.0, 90.0, -5.0)
    assert clustered.read_box(spark, tmp_dir, dump.schema, *wide).count() == filter_bbox(dump.unionByName(odd), *wide).count()
    assert clustered.read_box(spark, tmp_dir, dump.schema, 60.0, 60.0, 61.0, 61.0).count() == 0
