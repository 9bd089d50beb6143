"""Ingestion: land a region's current traffic-signal nodes as raw JSON documents.

The selection the fetch function asked a remote service for is a filter over the
bulk dump: current node versions, visible, tagged exactly, inside the region's
box.  The result is written as JSON documents of at most 10,000 elements, one
per line, under `<target>/<region_code>`, replacing the previous copy; the output
reads back with the raw-document reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.functions.geo import in_box
from geozones.functions.tags import has_tag, tags_to_map
from geozones.operators.elements import pick_current
from geozones.sources import schemas, sinks, tables


def select_region_signals(
    elements: DataFrame, box: tuple[float, float, float, float], key: str, value: str
) -> DataFrame:
    """Current, visible node versions tagged key=value exactly and inside the box.

    Output (element fields for landing): type, id, lat, lon, nodes, tags (map).
    """
    nodes = elements.where(F.col("element_type") == "node")
    current = pick_current(nodes, ["element_id"], ["visible", "lat", "lon", "tags"])
    kept = current.where(F.col("visible") & has_tag("tags", key, value) & in_box("lat", "lon", *box))
    return kept.select(
        F.lit("node").alias("type"),
        F.col("element_id").alias("id"),
        "lat",
        "lon",
        F.lit(None).cast("array<bigint>").alias("nodes"),
        tags_to_map("tags").alias("tags"),
    )


def ingest_extract(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    box: tuple[float, float, float, float],
    key: str = "highway",
    value: str = "traffic_signals",
) -> DataFrame:
    """Land the current tagged nodes inside a (south, west, north, east) box at `target_path`.

    The folder is replaced.  Returns the landed elements as read back:
    element_type, element_id, lat, lon, tags.
    """
    elements = spark.read.schema(schemas.OSM_ELEMENTS).parquet(source_path)
    selected = select_region_signals(elements, box, key, value)
    sinks.write_snapshots(selected, target_path, ["id"])
    back = sinks.flatten_snapshots(sinks.read_snapshots(spark, target_path))
    return back.select(
        F.col("type").alias("element_type"), F.col("id").alias("element_id"), "lat", "lon", "tags"
    )


def ingest_signals(
    spark: SparkSession,
    region_code: str,
    source_path: str,
    regions_path: str,
    target_path: str,
    key: str = "highway",
    value: str = "traffic_signals",
) -> DataFrame:
    """Land a named region's signals under `<target_path>/<region_code>` and return them as read back."""
    regions = spark.read.schema(schemas.REGIONS).parquet(regions_path)
    box = tables.region_box(regions, region_code)
    return ingest_extract(spark, source_path, os.path.join(target_path, region_code), box, key, value)
