"""Parse raw landed documents continuously, with a quarantine sink.

The landing table is read as a stream.  The ids of all documents seen are kept as
stream state, so a copy is dropped and a document that lands late is not, however
late either comes.  Each micro-batch is parsed with the
batch reader and written to `parsed/batch_id=N` and `quarantine/batch_id=N` in
overwrite mode: a batch replayed after a restart replaces its own output, so no
doc_id is written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geozones.sources import extracts
from geozones.sources.schemas import EXTRACT_DOCS


def read_landing_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EXTRACT_DOCS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = extracts.write_classified(batch)
        extracts.readable_docs(classified).write.mode("overwrite").parquet(
            os.path.join(out_dir, "parsed", f"batch_id={batch_id}")
        )
        extracts.quarantined_docs(classified, with_body=True).write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine", f"batch_id={batch_id}")
        )

    return write


def start_document_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Process every landed file available now, then stop; rerun to resume."""
    stream = read_landing_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["doc_id"])
    return (
        stream.writeStream.foreachBatch(_write_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The parsed sink: doc_id, object_path, fetched_at, elements."""
    return spark.read.parquet(os.path.join(out_dir, "parsed")).drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine sink: doc_id, object_path, http_status, reason (and the body)."""
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).drop("batch_id")
