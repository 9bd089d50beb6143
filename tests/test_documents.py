"""Raw document parsing, quarantine reasons, current objects, diffs and JSON round trips."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from geozones.operators import documents
from geozones.sources import extracts, sinks
from geozones.sources.schemas import EXTRACT_DOCS

T0 = dt.datetime(2026, 7, 1)

# All bodies below are made up for the test.
GOOD = json.dumps(
    {
        "version": 0.6,
        "elements": [
            {"type": "node", "id": 1, "lat": 40.42, "lon": -3.7, "tags": {"highway": "traffic_signals"}},
            {"type": "node", "id": 2, "lat": 40.43, "lon": -3.71, "tags": {"FIXME": "a", "fixme": "b", "name": "O'Donnell"}},
            {"type": "node", "id": 9000000000, "lat": 42.0, "lon": -3.72},
            {"type": "way", "id": 1, "nodes": [1, 2], "tags": {"highway": "residential"}},
        ],
    }
)
PRETTY = json.dumps({"elements": [{"type": "node", "id": 5, "lat": 40.0, "lon": -3.0}]}, indent=2)
LITERAL = "{'elements': [{'type': 'node', 'id': 7, 'lat': 40.5, 'lon': -3.5, 'tags': {'highway': 'traffic_signals', 'x': None, 'ok': True}}], 'remark': None}"
ESCAPED = '{"elements": [{"type": "node", "id": 8, "lat": 1.0, "lon": 2.0, "tags": {"name": "Caf\\u00e9 \\u00f1"}}]}'
EMPTY = '{"elements": []}'
NO_ELEMENTS = '{"version": 0.6, "remark": "runtime error"}'
LITERAL_NO_ELEMENTS = "{'remark': None}"
TRUNCATED = '{"elements": [{"type": "node", "id": 3, "lat": 4'
HTML = "<html><body>504 Gateway Time-out</body></html>"


def _raw(spark, rows):
    full = [
        (doc_id, path, "D01", T0 + dt.timedelta(days=doc_id), status, "application/json", body)
        for doc_id, path, status, body in rows
    ]
    return spark.createDataFrame(full, EXTRACT_DOCS)


def test_readability_and_reasons(spark):
    raw = _raw(
        spark,
        [
            (1, "p/a", 200, GOOD),
            (1, "p/a", 200, GOOD),
            (2, "p/a", None, PRETTY),
            (3, "p/b", 200, LITERAL),
            (4, "p/b", 200, ESCAPED),
            (5, "p/c", 200, EMPTY),
            (6, "p/c", 200, NO_ELEMENTS),
            (7, "p/c", 200, LITERAL_NO_ELEMENTS),
            (8, "p/d", 200, TRUNCATED),
            (9, "p/d", 504, HTML),
            (10, "p/d", 429, GOOD),
        ],
    )
    parsed = {r.doc_id: r for r in extracts.read_extract_docs(raw).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 5]
    assert [e.id for e in parsed[1].elements] == [1, 2, 9000000000, 1]
    assert parsed[1].elements[1].tags == {"FIXME": "a", "fixme": "b", "name": "O'Donnell"}
    assert parsed[1].elements[2].tags is None
    assert parsed[1].elements[3].nodes == [1, 2]
    assert parsed[3].elements[0].tags == {"highway": "traffic_signals", "x": None, "ok": "true"}
    assert parsed[4].elements[0].tags == {"name": "Café ñ"}
    assert parsed[5].elements == []
    reasons = {r.doc_id: r.reason for r in extracts.quarantine_extract_docs(raw).collect()}
    assert reasons == {6: "no_elements", 7: "no_elements", 8: "unreadable", 9: "http_error", 10: "http_error"}


def test_odd_fields_are_converted_and_trailing_content_is_rejected(spark):
    odd = {"type": "node", "id": "12", "lat": "1.5", "lon": 2, "tags": {"lanes": 2, "oneway": True}}
    bodies = [
        json.dumps({"elements": [odd, {"type": "node", "id": 3.0, "lat": "north", "lon": 4.0, "nodes": "none"}, 7]}),
        json.dumps({"elements": [{"type": "way", "id": 2**70, "nodes": [1, "2", "x"], "tags": []}]}),
        '{"elements": []} trailing',
        '{"elements": []}{"elements": []}',
        '{"elements": []}, {"elements": []}',
        '{"elements": []}}',
        '[{"elements": []}]',
        "null",
        "",
        '{"elements": {"id": 1}}',
        '{"elements": null}',
        ' \n{"elements": []}\n ',
        '{"elements": []}, "x": 1',
        '{"elements": []}], "docs": [{"elements": []}',
        '{"elements": []}]}',
    ]
    raw = _raw(spark, [(i, "p/a", 200, body) for i, body in enumerate(bodies)])
    parsed = {r.doc_id: r.elements for r in extracts.read_extract_docs(raw).collect()}
    assert sorted(parsed) == [0, 1, 11]
    first, second, third = parsed[0]
    assert tuple(first) == ("node", 12, 1.5, 2.0, None, {"lanes": "2", "oneway": "true"})
    assert tuple(second) == ("node", 3, None, 4.0, None, None)
    assert third is None
    assert tuple(parsed[1][0]) == ("way", None, None, None, [1, 2, None], None)
    reasons = {r.doc_id: r.reason for r in extracts.quarantine_extract_docs(raw).collect()}
    assert reasons == {**dict.fromkeys([*range(2, 9), 12, 13, 14], "unreadable"), 9: "no_elements", 10: "no_elements"}


def test_each_body_is_parsed_once_and_not_shuffled(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/extract_docs.parquet")
    plan = extracts.read_extract_docs(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('{"docs":[') == 2  # once for ids landed once, once for the few landed repeatedly
    assert plan.count("Aggregate") == 1
    changes = documents.snapshot_diff(extracts.read_extract_docs(raw))
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert '{"docs":[' not in plan  # compared as parsed and written


def test_current_objects_and_diff(spark):
    a1 = json.dumps({"elements": [{"type": "node", "id": 1, "lat": 1.0, "lon": 1.0}, {"type": "node", "id": 2, "lat": 2.0, "lon": 2.0}]})
    a2 = json.dumps(
        {
            "elements": [
                {"type": "node", "id": 1, "lat": 1.0, "lon": 1.5},
                {"type": "node", "id": 3, "lat": 3.0, "lon": 3.0},
                {"type": "node", "id": 3, "lat": 9.0, "lon": 9.0},
                {"type": "way", "id": 2, "nodes": [1, 3]},
            ]
        }
    )
    raw = _raw(spark, [(1, "p/a", 200, a1), (2, "p/a", 200, a2), (3, "p/a", 200, TRUNCATED), (4, "p/b", 200, a1)])
    readable = extracts.read_extract_docs(raw)
    current = {r.object_path: r.doc_id for r in documents.current_raw_objects(readable).collect()}
    assert current == {"p/a": 2, "p/b": 4}
    diff = {(r.object_path, r.element_id): r.change for r in documents.snapshot_diff(readable).collect()}
    assert diff == {("p/a", 1): "moved", ("p/a", 2): "removed", ("p/a", 3): "added"}
    failed = documents.resume_failed_fetches(extracts.classify_extract_docs(raw)).collect()
    assert [(r.object_path, r.last_doc_id, r.reason) for r in failed] == [("p/a", 3, "unreadable")]
    assert failed[0].last_good_at == T0 + dt.timedelta(days=2)


def test_write_snapshots_round_trip(spark, tmp_dir):
    raw = _raw(spark, [(1, "p/a", 200, GOOD), (2, "p/a", 200, PRETTY), (3, "p/b", 200, LITERAL), (4, "p/c", 200, GOOD)])
    exploded = documents.explode_elements(extracts.read_extract_docs(raw))
    sinks.write_snapshots(exploded, tmp_dir, ["doc_id", "pos"], max_elements=3)
    lines = spark.read.text(tmp_dir).collect()
    assert all(len(json.loads(r.value)["elements"]) <= 3 for r in lines)
    back = sinks.flatten_snapshots(sinks.read_snapshots(spark, tmp_dir))

    def key(r):
        return (r.type, r.id, r.lat, r.lon, tuple(r.nodes or ()), tuple(sorted((r.tags or {}).items())))

    expected = sorted(key(r) for r in exploded.drop("doc_id", "pos").collect())
    assert sorted(key(r) for r in back.collect()) == expected
    sinks.write_snapshots(exploded.where(F.col("doc_id") == 2), tmp_dir, ["doc_id", "pos"], max_elements=3)
    assert sinks.flatten_snapshots(sinks.read_snapshots(spark, tmp_dir)).count() == 1


@pytest.mark.parametrize("line", ['{"elements": []}, "x": 1', '{"elements": []} trailing', "[]", '{"elements": [{"id": "north"}]}'])
def test_reading_snapshots_fails_on_anything_else(spark, tmp_dir, line):
    path = f"{tmp_dir}/docs"
    spark.createDataFrame([('{"elements": []}',), (line,)], "value string").write.text(path)
    with pytest.raises(Exception, match="not one document"):
        sinks.read_snapshots(spark, path).collect()


def test_write_results_rerun_replaces(spark, tmp_dir):
    a = spark.range(5).withColumnRenamed("id", "x")
    b = spark.range(3).withColumnRenamed("id", "x")
    first = {r.table_name: r.n_rows for r in sinks.write_results(spark, {"t": a, "u": b}, tmp_dir).collect()}
    second = {r.table_name: r.n_rows for r in sinks.write_results(spark, {"t": b, "u": b}, tmp_dir).collect()}
    assert first == {"t": 5, "u": 3} and second == {"t": 3, "u": 3}
    assert spark.read.parquet(f"{tmp_dir}/t").count() == 3


def test_ingest_rerun_lands_same_set(spark, sf0001, tmp_dir):
    from geozones.plans.ingest import ingest_signals

    args = (spark, "R00", f"{sf0001}/osm_elements.parquet", f"{sf0001}/regions.parquet", tmp_dir)

    def landed():
        return sorted((r.element_id, r.lat, r.lon, tuple(sorted(r.tags.items()))) for r in ingest_signals(*args).collect())

    once = landed()
    assert once and landed() == once
    lines = spark.read.text(f"{tmp_dir}/R00").collect()
    assert all(len(json.loads(r.value)["elements"]) <= 10_000 for r in lines)
