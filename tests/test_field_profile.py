"""Kinds of written values by field, in both notations of raw documents."""

from __future__ import annotations

import ast
import json
from collections import defaultdict

from geozones import jobs
from geozones.operators.field_profile import extract_field_profile
from geozones.sources import schemas, tables


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_kinds(spark):
    # Bodies made up for this test.
    bodies = [
        '{"elements": [{"id": 1, "lat": 1.0, "lon": 2e1, "Id": "x"}, {"id": 1.0, "id": "7", "tags": {}}, 5, null]}',
        "{'elements': [{'id': 3, 'lat': None, 'nodes': [1], 'new': True, 'tags': 'none'}]}",
        "{'elements': [{'id': 4, 'new': true}]}",
        '{"elements": []}',
        '{"elements": [{"lost": 1}',
    ]
    docs = [(i, "p", "D01", None, None, "json", b) for i, b in enumerate(bodies)]
    docs += docs[:1] + [(9, "p", "D01", None, 504, "json", bodies[0])]
    found = rows(extract_field_profile(spark.createDataFrame(docs, schemas.EXTRACT_DOCS)))
    assert found == {
        ("id", "integer", 3, 3, True),
        ("id", "string", 1, 1, False),
        ("lat", "decimal", 1, 1, True),
        ("lat", "null", 1, 1, True),
        ("lon", "decimal", 1, 1, True),
        ("Id", "string", 1, 1, None),
        ("tags", "object", 1, 1, True),
        ("tags", "string", 1, 1, False),
        ("nodes", "array", 1, 1, True),
        ("new", "boolean", 2, 2, None),
    }
    assert rows(extract_field_profile(spark.createDataFrame([], schemas.EXTRACT_DOCS))) == set()


def test_all_documents(spark, sf001):
    readable = {r.doc_id for r in jobs.read_extract_docs(spark, sf001).select("doc_id").collect()}
    bodies = {r.doc_id: r.body for r in tables.read_extract_docs_table(spark, sf001).collect() if r.doc_id in readable}
    n_elements, docs = defaultdict(int), defaultdict(set)
    for doc, body in bodies.items():
        try:
            parsed = json.loads(body)
        except ValueError:
            parsed = ast.literal_eval(body.strip())
        for element in parsed["elements"]:
            for field, value in element.items():
                n_elements[field, type(value)] += 1
                docs[field, type(value)].add(doc)
    found = sorted((r.field, r.n_elements, r.n_docs) for r in jobs.extract_field_profile(spark, sf001).collect())
    assert found == sorted((k[0], n, len(docs[k])) for k, n in n_elements.items())
