"""From raw documents to training tokens: five stages, each written before the next reads it.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last keep
the columns of `docs`, whatever they are called.  As a stage begins, the result of the one
before has been written, so the working tables behind that result are removed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geozones.llm import curriculum, exact_dedup, language_kernel, minhash_dedup, piece_encoding
from geozones.llm.queries import piece_model_file
from geozones.session import new_work_dir, recorded_tables, remove_tables
from geozones.sources.tables import table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Working tables of the stage that ran last, by application and data folder.
_left: dict[tuple[str, str], list[str]] = {}


def _clear(spark: SparkSession, data_dir: str) -> None:
    remove_tables(spark, _left.pop((spark.sparkContext.applicationId, data_dir), []))


def _stage(function: Stage) -> Stage:
    """`function`, beginning without the working tables of the stage before."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        _clear(spark, data_dir)
        with recorded_tables() as made:
            result = function(spark, docs, data_dir)
        _left[spark.sparkContext.applicationId, data_dir] = made
        return result

    return run_stage


def _filter_stage(function: Stage) -> Stage:
    """A stage that returns the columns of `docs`; those it doesn't know travel in one, so that no name can clash."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        known = ["doc_id", "text", "lang", "source"]
        others = [c for c in docs.columns if c not in known]
        packed = docs.select(*known, F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("other_columns"))
        result = function(spark, packed, data_dir)
        return result.select(*[F.col(c) if c in known else F.col("other_columns")[c].alias(c) for c in docs.columns])

    return _stage(run_stage)


@_filter_stage
def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null texts and those without a letter, and fill in the language where a document has none.

    Without any labelled text there is nothing to learn from, and languages stay open.
    """
    del spark, data_dir
    model = language_kernel.learn(docs, "text", "lang", F.xxhash64("doc_id"))
    labelled = bool(model[0])
    if not labelled:
        # One language for all still tells texts with letters from those without.
        model = (["any"], np.zeros((language_kernel.BITS, 1), np.float32))
    rows = docs.withColumn("checked", F.col("text"))
    extra = tuple(c for c in docs.columns if c != "doc_id")
    judged = language_kernel.identify(rows, model, "doc_id", "checked", extra).where(F.col("lang_pred") != language_kernel.UNKNOWN)
    if labelled:
        judged = judged.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return judged.select(*docs.columns)


@_filter_stage
def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    del spark, data_dir
    return exact_dedup.drop_exact_copies(docs)


@_filter_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    del spark, data_dir
    return minhash_dedup.drop_near_copies(docs)


@_filter_stage
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by source weight, repeated where a source needs it, in training order."""
    del spark, data_dir
    return curriculum.mix_documents(docs)


def _in_written_order(docs: DataFrame) -> DataFrame:
    """`_place` (doc_id and position) and text of `docs`, read from the files of one sorted write.

    `position` is each row's place in that order, from 0 on.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    rows = docs.select(
        "doc_id", "text", part.alias("_part"), F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at")
    )
    # One row a file; a part cut into several files numbers them in its names.
    before = Window.orderBy("_part", "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_part", "_file").agg(F.count(F.lit(1)).alias("n"))
    starts = files.select("_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    position = (F.col("_start") + F.col("_at")).alias("position")
    return rows.join(F.broadcast(starts), "_file").select(F.struct("doc_id", position).alias("_place"), "text")


@_stage
def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn texts into sentence-piece ids; `position` is each text's place in the training order.

    A document taken several times has a position for each copy, which all its chunks share.
    """
    del spark, data_dir
    encoded = piece_encoding.encode_documents(_in_written_order(docs), piece_model_file(), "_place")
    return encoded.select("_place.*", *[c for c in encoded.columns if c != "_place"])


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    _clear(spark, data_dir)
    return docs
