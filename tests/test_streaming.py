"""Streams over a change feed landed in chunks, stopped and restarted midway."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from geozones.operators import elements
from geozones.sources import tables
from geozones.sources.schemas import NODE_CHANGES


def _land_in_chunks(df, arrival, landing, chunks=4):
    key = F.unix_micros(F.col(arrival))
    cuts = [None] + df.select(key.alias("k")).approxQuantile("k", [i / chunks for i in range(1, chunks)], 0.0) + [None]
    parts = []
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (key > F.lit(lo))
        if hi is not None:
            cond = cond & (key <= F.lit(hi))
        parts.append(df.where(cond))
    return [lambda p=p: p.coalesce(1).write.mode("append").parquet(landing) for p in parts]


def test_document_stream_restart_equals_batch(spark, sf001, tmp_dir):
    from geozones.sources import extracts
    from geozones.streaming import documents

    landing, out, ckpt = (os.path.join(tmp_dir, p) for p in ("landing", "out", "ckpt"))
    raw = tables.read_extract_docs_table(spark, sf001)
    writers = _land_in_chunks(raw, "fetched_at", landing)[::-1]  # the oldest documents land last
    for w in writers[:2]:
        w()
    documents.start_document_stream(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    for w in writers[2:]:
        w()
    documents.start_document_stream(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = documents.read_parsed(spark, out)
    assert got.count() == got.select("doc_id").distinct().count()
    want = extracts.read_extract_docs(raw)
    assert sorted(r.doc_id for r in got.collect()) == sorted(r.doc_id for r in want.collect())
    q_got = sorted((r.doc_id, r.reason) for r in documents.read_quarantine(spark, out).collect())
    q_want = sorted((r.doc_id, r.reason) for r in extracts.quarantine_extract_docs(raw).collect())
    assert q_got == q_want
