"""Corpus jobs over a folder of tables: functions of (spark, data_dir) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.llm import (
    curriculum,
    exact_dedup,
    host_rules,
    language_kernel,
    merge_encoding,
    minhash_dedup,
    ngram_model,
    piece_encoding,
    repeated_spans as spans,
    secret_scan,
    web_archive,
)
from geozones.llm.row_keys import KEY
from geozones.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each id, from the CRC-32 of its decimal text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def piece_model_file() -> str:
    """The SentencePiece vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's archive record, written and read back through the capture index."""
    return web_archive.archive_and_read(spark.read.parquet(table_path(data_dir, "pages")))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, their places, and how many look live or copied."""
    found = secret_scan.judge_secrets(_documents(spark, data_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = listed(F.filter("spans", lambda s: s["kind"].isin(*secret_scan.KINDS)))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, kind)) for kind in secret_scan.KINDS]
    counts = [n.alias(f"n_{kind}") for n, kind in zip(counts, secret_scan.KINDS, strict=True)]
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed("spans").alias("spans"), "n_live", "n_example")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes its own rules and its host's."""
    return host_rules.judge_documents(_documents(spark, data_dir))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix takes, in the order in which they are due."""
    plan = curriculum.plan_mix(_documents(spark, data_dir)).drop(*KEY)
    return plan.orderBy(F.get("due", 0).asc_nulls_last(), "doc_id")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    docs = _documents(spark, data_dir)
    held_out = fold("doc_id", 7) == 2
    model = ngram_model.learn(docs.where(~held_out))
    scored = ngram_model.score_texts(docs, model, extra={"held_out": held_out})
    return scored.withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence-piece ids of every document, and whether they decode to the same text."""
    return piece_encoding.encode_documents(_documents(spark, data_dir), piece_model_file())


def merge_vocabulary_file() -> str:
    """The vocabulary of ranked merges with word ends in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def merged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's merged tokens and of what they decode to."""
    encoded = merge_encoding.encode_documents(_documents(spark, data_dir), merge_vocabulary_file())
    decoded = merge_encoding.decode_documents(encoded, merge_vocabulary_file())
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85."""
    return minhash_dedup.group_near_copies(_documents(spark, data_dir), words=3, similarity=0.85).drop(*KEY)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur more than once."""
    return spans.remove_repeated(_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return exact_dedup.group_exact_copies(_documents(spark, data_dir)).drop(*KEY)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, data_dir)
    held_out = fold("doc_id", 3) == 1
    model = language_kernel.learn(docs.where(~held_out), "text", "lang", F.xxhash64("doc_id"))
    return language_kernel.identify(docs.withColumn("held_out", held_out), model, extra=("held_out",))
