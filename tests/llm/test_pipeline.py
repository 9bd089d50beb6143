"""Stages of the corpus pipeline on small texts made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from geozones.llm import piece_encoding

SCHEMA = "doc_id long, text string, lang string, source string"


def test_language_stage_keeps_unlabelled_texts(spark):
    rows = [(1, "the river and the stone", None, "a"), (2, "12 34 !!", None, "a"), (3, None, None, "a")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in corpus_pipeline.identify_languages(spark, docs, "").collect()] == rows[:1]


def test_language_stage_fills_missing_languages(spark):
    texts = {"en": "the river and the stone", "fr": "une rivière été über"}
    rows = [(k, f"{text} {k}", lang, "a") for k, (lang, text) in enumerate([*texts.items()] * 4)]
    rows += [(10, texts["en"], None, "a"), (11, texts["fr"], None, "a"), (12, "zwölf Brücken", "de", "a")]
    found = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.doc_id: r.lang for r in found if r.doc_id > 9} == {10: "en", 11: "fr", 12: "de"}


def test_encoded_texts_keep_the_training_order(spark, tmp_path):
    """Also a text cut into chunks, and one that is taken twice."""
    long_text = "river stone " * (piece_encoding.CHUNK_CHARS // 10)
    order = [(5, "a b"), (2, long_text), (9, "c"), (2, long_text), (1, "d e f")]
    rows = [(k, doc_id, text, None, "a") for k, (doc_id, text) in enumerate(order)]
    docs = spark.createDataFrame(rows, f"due long, {SCHEMA}").repartitionByRange(3, "due").sortWithinPartitions("due")
    docs.drop("due").write.parquet(f"{tmp_path}/mixed")
    found = corpus_pipeline.encode_pieces(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").collect()
    chunks = sorted((r.position, r.chunk, r.doc_id) for r in found)
    assert chunks == [(0, 0, 5), (1, 0, 2), (1, 1, 2), (2, 0, 9), (3, 0, 2), (3, 1, 2), (4, 0, 1)]


def test_whole_pipeline(spark, tmp_path):
    """All stages, on columns with names that stages use inside; finished stages leave no working tables."""
    import random

    pick = random.Random(6)
    words = [f"{a}{b}" for a in ("riv", "sto", "clou", "mount", "hou") for b in ("er", "ne", "d", "ain", "se", "ly")]
    texts = {k: " ".join(pick.choices(words, k=60)) for k in range(12)}
    texts |= {20: texts[3], 21: texts[4] + " end", 22: "12 34", 23: None, 24: ""}
    rows = [(k, text, "en" if k % 3 else None, "ab"[k % 2], 0.5, "x", k, "y", "z") for k, text in texts.items()]
    names = "score double, lang_pred string, position int, _row string, _due string"
    docs = spark.createDataFrame(rows, f"{SCHEMA}, {names}")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    made, read = [], docs
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, read, str(tmp_path))
        if k < 4:
            assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{k}")
        read = spark.read.parquet(f"{tmp_path}/{k}")
        made += [path for left in corpus_pipeline._left.values() for path in left]
    kept = spark.read.parquet(f"{tmp_path}/2")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, *range(4, 12), 20]
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == sorted(tuple(r) for r in read.collect())
    assert {r.doc_id for r in found} <= {r.doc_id for r in kept.collect()}
    positions = sorted({r.position for r in found})
    assert positions == list(range(len(positions))) and len(positions) >= 10
    hadoop = spark._jvm.org.apache.hadoop.fs
    exists = lambda p: hadoop.Path(p).getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop.Path(p))
    assert made and not any(map(exists, made))


def test_signs_are_no_letters(spark):
    rows = [(1, "½ ²", None, "a"), (2, "a½", None, "a")]
    found = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert [r.doc_id for r in found] == [2]
