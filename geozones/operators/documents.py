"""Operators over parsed raw extract documents.

Parsed documents carry their `elements` array.  Selections of whole documents
(latest per object path, last two per path) are computed on slim
(object_path, fetched_at, doc_id) rows with partial aggregation and then joined
back by doc_id, so the large element arrays move at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geozones.functions.geo import valid_position
from geozones.functions.tags import map_tag_value
from geozones.session import write_table
from geozones.sources.extracts import READABLE


def _latest_key() -> Column:
    return F.struct(F.col("fetched_at"), F.col("doc_id"))


def current_raw_objects(readable: DataFrame) -> DataFrame:
    """Per object_path the latest readable document (fetched_at, then doc_id).

    Output: object_path, doc_id, fetched_at, elements.
    """
    winners = readable.groupBy("object_path").agg(F.max(_latest_key()).alias("_k")).select(
        F.col("_k.doc_id").alias("doc_id")
    )
    return readable.join(winners, "doc_id", "left_semi")


def current_raw_object_summary(current: DataFrame) -> DataFrame:
    """object_path, doc_id, fetched_at, n_elements."""
    return current.select(
        "object_path", "doc_id", "fetched_at", F.size("elements").cast("int").alias("n_elements")
    )


def explode_elements(readable: DataFrame) -> DataFrame:
    """One row per array entry: doc_id, pos, type, id, lat, lon, nodes, tags."""
    return readable.select("doc_id", F.posexplode("elements").alias("pos", "e")).select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        "e.type",
        "e.id",
        "e.lat",
        "e.lon",
        "e.nodes",
        "e.tags",
    )


def project_nodes(exploded: DataFrame) -> DataFrame:
    """Node rows of the flattened elements: id, latitude, longitude, tags (repeats stay)."""
    return exploded.where(F.col("type") == "node").select(
        "id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "tags"
    )


def select_coordinates(nodes: DataFrame) -> DataFrame:
    """The two clustering features, every row kept: latitude, longitude."""
    return nodes.select("latitude", "longitude")


def valid_nodes(nodes: DataFrame) -> DataFrame:
    """Node rows with a possible position, as the analysis clusters them."""
    return nodes.where(valid_position("latitude", "longitude"))


def _moved(a_lat: Column, a_lon: Column, b_lat: Column, b_lon: Column) -> Column:
    return ~(a_lat.eqNullSafe(b_lat) & a_lon.eqNullSafe(b_lon))


def snapshot_diff(readable: DataFrame) -> DataFrame:
    """Node changes between each path's last two readable documents.

    Output: object_path, element_id, change ('added', 'removed' or 'moved').  The
    documents are written once as parsed, so that choosing and comparing them
    parses no body again.
    """
    readable = write_table(readable)
    slim = readable.select("object_path", "doc_id", "fetched_at")
    last = slim.groupBy("object_path").agg(F.max(_latest_key()).alias("_last"))
    pairs = (
        slim.join(last, "object_path")
        .where(_latest_key() < F.col("_last"))
        .groupBy("object_path")
        .agg(F.max(_latest_key()).alias("_prev"), F.first("_last").alias("_last"))
    )
    chosen = pairs.select(
        F.explode(F.array("_last.doc_id", "_prev.doc_id")).alias("doc_id"), F.col("_last.doc_id").alias("_last")
    )
    nodes = (
        readable.join(chosen, "doc_id")
        .select("object_path", (F.col("doc_id") == F.col("_last")).alias("is_last"), F.posexplode("elements").alias("pos", "e"))
        .where(F.col("e.type") == "node")
    )

    def first_position(side: Column) -> Column:
        return F.min_by(F.struct("e.lat", "e.lon"), F.when(side, F.col("pos")))

    both = nodes.groupBy("object_path", F.col("e.id").alias("element_id")).agg(
        first_position(F.col("is_last")).alias("a"), first_position(~F.col("is_last")).alias("b")
    )
    change = (
        F.when(F.col("b").isNull(), F.lit("added"))
        .when(F.col("a").isNull(), F.lit("removed"))
        .when(_moved(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")), F.lit("moved"))
    )
    return both.select("object_path", "element_id", change.alias("change")).where(F.col("change").isNotNull())


def extract_signals(current: DataFrame) -> DataFrame:
    """Signal nodes of the current documents, first occurrence per id by (object_path, pos)."""
    exploded = current.select("object_path", F.posexplode("elements").alias("pos", "e")).select(
        "object_path", "pos", "e.type", "e.id", "e.lat", "e.lon", "e.tags"
    )
    signals = exploded.where(
        (F.col("type") == "node") & (map_tag_value("tags", "highway") == "traffic_signals")
    )
    return signals.groupBy("id").agg(
        F.min_by(F.struct("lat", "lon"), F.struct("object_path", "pos")).alias("_p")
    ).select(F.col("id").alias("element_id"), "_p.lat", "_p.lon")


def bulk_vs_extract_reconciliation(extract_side: DataFrame, bulk_signals: DataFrame) -> DataFrame:
    """element_id, in_extract, in_bulk, moved (in both, position differs; null equals null)."""
    a = extract_side.select("element_id", F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), F.lit(True).alias("a"))
    b = bulk_signals.select(
        "element_id", F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"), F.lit(True).alias("b")
    )
    j = a.join(b, "element_id", "full_outer")
    in_a = F.col("a").isNotNull()
    in_b = F.col("b").isNotNull()
    moved = in_a & in_b & _moved(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return j.select("element_id", in_a.alias("in_extract"), in_b.alias("in_bulk"), moved.alias("moved"))


def resume_failed_fetches(classified: DataFrame) -> DataFrame:
    """Paths whose latest landing failed: what to refetch and when it last worked.

    Output: object_path, region_code, last_doc_id, last_fetched_at, reason, last_good_at.
    """
    agg = classified.groupBy("object_path").agg(
        F.max(F.struct("fetched_at", "doc_id", "status", "region_code")).alias("_last"),
        F.max(F.when(F.col("status") == READABLE, F.col("fetched_at"))).alias("last_good_at"),
    )
    return agg.where(F.col("_last.status") != READABLE).select(
        "object_path",
        F.col("_last.region_code").alias("region_code"),
        F.col("_last.doc_id").alias("last_doc_id"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
        F.col("_last.status").alias("reason"),
        "last_good_at",
    )
