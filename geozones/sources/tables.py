"""Readers for the input tables, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.sources import schemas

_SCHEMAS = {
    "osm_elements": schemas.OSM_ELEMENTS,
    "node_changes": schemas.NODE_CHANGES,
    "extract_docs": schemas.EXTRACT_DOCS,
    "regions": schemas.REGIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_osm_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "osm_elements")


def read_node_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "node_changes")


def read_extract_docs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_docs")


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regions")


def region_box(regions: DataFrame, region_code: str) -> tuple[float, float, float, float]:
    """(south, west, north, east) of one region; a parameter lookup of a single row."""
    rows = (
        regions.where(F.col("region_code") == region_code)
        .select("south", "west", "north", "east")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"region {region_code!r} must exist exactly once, found {len(rows)}")
    box = tuple(rows[0])
    if any(v is None for v in box):
        raise ValueError(f"region {region_code!r} has no box")
    return (box[0], box[1], box[2], box[3])
