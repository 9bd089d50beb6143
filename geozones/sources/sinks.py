"""Writers: bounded JSON extract documents and published result tables.

All writes go through Spark's writer in overwrite mode: a rerun replaces the
earlier copy of the same table and never appends to it.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geozones.sources.extracts import parse_body, whole_document
from geozones.sources.schemas import ELEMENT, ELEMENTS

MAX_ELEMENTS_PER_DOCUMENT = 10_000


def write_snapshots(
    elements: DataFrame,
    path: str,
    key_cols: list[str],
    max_elements: int = MAX_ELEMENTS_PER_DOCUMENT,
) -> int:
    """Write elements as JSON documents, one `{"elements": [...]}` object per line.

    `elements` has the element fields (type, id, lat, lon, nodes, tags) plus
    `key_cols`, which together identify a row.  Rows are spread over hash buckets
    of about half a document each; a row number inside each bucket then cuts it
    into documents of at most `max_elements`, so the bound holds whatever the hash
    balance, and the placement is a pure function of the data, so a retried task
    rebuilds the same documents.  Returns the number of buckets used.
    """
    n = elements.count()
    buckets = max(1, math.ceil(n / max(1, max_elements // 2)))
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(buckets))
    w = Window.partitionBy("_bucket").orderBy(*key_cols)
    element = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ELEMENT.fields])
    docs = (
        elements.withColumn("_bucket", bucket)
        .withColumn("_shard", F.floor((F.row_number().over(w) - 1) / F.lit(max_elements)))
        .groupBy("_bucket", "_shard")
        .agg(F.collect_list(element).alias("elements"))
    )
    docs.select(F.to_json(F.struct("elements")).alias("value")).write.mode("overwrite").text(path)
    return buckets


def read_snapshots(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read landed JSON documents with the declared schema, failing on one that holds anything else.

    Keep `multiline` off for one-document-per-line output; turn it on only when
    each file holds one pretty-printed document.
    """
    body = F.col("value")
    texts = spark.read.text(path, wholetext=multiline).where(F.trim(body) != "")
    document, clean = whole_document(F.col("_j"), body)
    unreadable = F.raise_error(F.concat(F.lit("not one document of the declared types: "), F.left(body, F.lit(200))))
    elements = F.when(clean, document["elements"]).otherwise(unreadable.cast(ELEMENTS))
    return texts.withColumn("_j", parse_body(body)).select(elements.alias("elements"))


def flatten_snapshots(documents: DataFrame) -> DataFrame:
    """One row per element of the read documents: type, id, lat, lon, nodes, tags."""
    return documents.select(F.inline("elements"))


def write_results(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    path: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Publish each table under `<path>/<name>`, replacing its earlier copy.

    Returns (table_name, n_rows), counted from what was read back.
    """
    rows = []
    for name, df in tables.items():
        target = os.path.join(path, name)
        df.write.mode("overwrite").format(fmt).save(target)
        rows.append((name, spark.read.format(fmt).load(target).count()))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(rows, schema)
