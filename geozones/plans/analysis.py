"""The whole analysis: raw extract objects in, danger zones and map layers out.

run_danger_zones reads the landed raw documents, sets unreadable ones aside,
keeps the latest readable document of every object path, clusters every node
occurrence with a valid position, flags the sparse clusters and publishes:

  quarantine/  unreadable landings with reason and body
  labelled/    every clustered point with its cluster
  centres/     the fitted centres with their sizes
  danger/      the points of flagged clusters
  heat_cells/  zoom-12 cells of the flagged points
  markers/     one marker per centre

Every table is written in overwrite mode, so a rerun replaces all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.operators import cells, documents, outlines, zones
from geozones.session import materialise
from geozones.sources import extracts, geojson, schemas


def analysis_points(readable: DataFrame) -> DataFrame:
    """Node occurrences of the current raw objects with valid positions: id, latitude, longitude."""
    current = documents.current_raw_objects(readable)
    nodes = documents.project_nodes(documents.explode_elements(current))
    return documents.valid_nodes(nodes).select("id", "latitude", "longitude")


def danger_zone_tables(points: DataFrame, k: int = 20, q: float = 0.25, max_iter: int = 300) -> dict:
    """Result tables of the analysis on a point set (id, latitude, longitude)."""
    danger, labelled, centres = zones.danger_zones(points, k, q, max_iter)
    sizes = zones.cluster_sizes(labelled)
    return {
        "labelled": labelled.select("id", "latitude", "longitude", "cluster"),
        "centres": centres.join(sizes, "cluster", "left").select(
            "cluster", "latitude", "longitude", F.coalesce("size", F.lit(0)).alias("size")
        ),
        "danger": danger.select("id", "latitude", "longitude", "cluster"),
        "heat_cells": cells.heat_cells(danger, 12),
        "markers": zones.center_markers(centres),
    }


def run_danger_zones(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    k: int = 20,
    q: float = 0.25,
    max_iter: int = 300,
) -> DataFrame:
    """Run the analysis on landed raw documents (a Parquet table) and publish its tables.

    Returns the flagged points as written: id, latitude, longitude, cluster.
    """
    raw = spark.read.schema(schemas.EXTRACT_DOCS).parquet(raw_path)
    classified = extracts.write_classified(raw)
    extracts.quarantined_docs(classified, with_body=True).write.mode("overwrite").parquet(
        os.path.join(out_path, "quarantine")
    )
    points = materialise(analysis_points(extracts.readable_docs(classified)))
    tables = danger_zone_tables(points, k, q, max_iter)
    for name in ("labelled", "centres", "danger", "heat_cells", "markers"):
        tables[name].write.mode("overwrite").parquet(os.path.join(out_path, name))
    return spark.read.parquet(os.path.join(out_path, "danger"))


def write_zone_map(danger: DataFrame, markers: DataFrame, path: str) -> None:
    """Write one map file: the outline of every danger zone, and a marker on every cluster centre."""
    zones_layer = outlines.zone_outlines(danger).select(
        F.lit("zone").alias("kind"), "cluster", F.lit(None).cast("string").alias("label"), "positions"
    )
    marker_layer = outlines.marker_positions(markers).select(F.lit("marker").alias("kind"), "cluster", "label", "positions")
    geojson.write_features(zones_layer.unionByName(marker_layer), path)
