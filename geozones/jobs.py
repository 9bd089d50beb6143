"""Table-level jobs: each reads the input tables from a folder and returns a DataFrame.

`data_dir` holds one Parquet table per input (`osm_elements.parquet`,
`extract_docs.parquet`, `node_changes.parquet`, `regions.parquet`).  Jobs that
write (sinks, persistent tables, streams) write under a fresh folder inside the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.functions.geo import valid_position
from geozones.functions.tags import colliding_keys, has_tag
from geozones.operators import cells, changes, clustering, density, documents, elements, field_profile, history, network, proximity, roads, signal_need, zones
from geozones.operators import regions as regions_ops
from geozones.plans import analysis, ingest, node_state
from geozones.session import materialise, new_work_dir, write_table
from geozones.sources import clustered, extracts, geojson, sinks, tables

K = 20
MAX_ITER = 300
Q = 0.25
STUDY_REGION = "R00"


def _osm(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_osm_elements(spark, data_dir)


# ---- bulk dump: selection and reduction -------------------------------------------------


def signal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current traffic-signal nodes with valid coordinates: the point set to cluster."""
    return elements.signal_points(_osm(spark, data_dir))


def filter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk rows of type exactly 'node', all columns."""
    return elements.filter_type(_osm(spark, data_dir), ("node",))


def filter_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk rows tagged highway=traffic_signals exactly."""
    out = elements.filter_tag(_osm(spark, data_dir), "highway", "traffic_signals")
    return out.select("element_id", "element_type", "version", "source_file", "tag_value")


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk rows positioned inside the study box, edges included."""
    box = tables.region_box(tables.read_regions(spark, data_dir), STUDY_REGION)
    out = elements.filter_bbox(_osm(spark, data_dir), *box)
    return out.select("element_id", "element_type", "version", "lat", "lon")


def clustered_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk dump stored by position, and how few of its files each region's box reads."""
    path = new_work_dir(spark, "clustered_elements")
    rows = _osm(spark, data_dir)
    clustered.write_clustered(rows, path)
    return clustered.count_by_region(spark, path, rows.schema, tables.read_regions(spark, data_dir))


def latest_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every element, deleted ones dropped."""
    return elements.latest_elements(_osm(spark, data_dir))


def dedupe_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element version, whatever bulk file delivered it."""
    return elements.dedupe_elements(_osm(spark, data_dir))


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node rows with possible WGS84 positions."""
    nodes = elements.filter_type(_osm(spark, data_dir), ("node",))
    return elements.clean_coordinates(nodes).select(
        "element_id", "version", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")
    )


def select_road_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current road-infrastructure nodes in the study box and the ways touching it."""
    box = tables.region_box(tables.read_regions(spark, data_dir), STUDY_REGION)
    return elements.select_road_features(_osm(spark, data_dir), *box)


def tag_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag key usage on current nodes."""
    return elements.tag_key_profile(elements.current_node_tags(_osm(spark, data_dir)))


def highway_value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of the highway tag on current nodes."""
    return elements.highway_value_variants(elements.current_node_tags(_osm(spark, data_dir)))


def tag_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current elements whose tag keys collide when case is ignored."""
    # Every version takes part in the choice of the current one, but few have tags that matter here.
    versions = _osm(spark, data_dir).withColumn("tags", colliding_keys("tags"))
    current = elements.latest_elements(versions, ["version", "tags"])
    return elements.tag_case_conflicts(current)


# ---- clustering and zones ---------------------------------------------------------------


def fit_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible k = 20 centres of the signal points."""
    return clustering.fit_centers(signal_points(spark, data_dir), K, MAX_ITER)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal points written once to the shared folder, for jobs that read them several times."""
    return materialise(signal_points(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str):
    points = _points(spark, data_dir)
    centres = clustering.fit_centers(points, K, MAX_ITER)
    return clustering.assign_clusters(points, centres), centres


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal points labelled with their nearest fitted centre."""
    labelled, _ = _labelled(spark, data_dir)
    return labelled.select("element_id", "latitude", "longitude", "cluster")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per non-empty cluster."""
    labelled, _ = _labelled(spark, data_dir)
    return zones.cluster_sizes(labelled)


def size_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.25 quantile of cluster sizes."""
    labelled, _ = _labelled(spark, data_dir)
    return zones.size_threshold(zones.cluster_sizes(labelled), Q)


def sparse_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters at or below the size threshold."""
    labelled, _ = _labelled(spark, data_dir)
    return zones.sparse_clusters(zones.cluster_sizes(labelled), Q)


def danger_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal points of the flagged sparse clusters."""
    labelled, _ = _labelled(spark, data_dir)
    sparse = zones.sparse_clusters(zones.cluster_sizes(labelled), Q)
    return zones.danger_points(labelled, sparse).select("element_id", "latitude", "longitude", "cluster")


def center_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One marker per fitted centre."""
    return zones.center_markers(fit_centers(spark, data_dir))


def heat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoom-12 density cells of the danger points."""
    return cells.heat_cells(danger_points(spark, data_dir), 12)


def danger_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reporting line per flagged cluster."""
    labelled, centres = _labelled(spark, data_dir)
    sparse = zones.sparse_clusters(zones.cluster_sizes(labelled), Q)
    return zones.danger_zone_summary(sparse, centres, zones.danger_points(labelled, sparse))


def cluster_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compactness of every non-empty cluster."""
    labelled, centres = _labelled(spark, data_dir)
    return clustering.cluster_spread(labelled, centres)


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points far from their centre relative to their cluster's mean distance."""
    labelled, centres = _labelled(spark, data_dir)
    return clustering.cluster_outliers(labelled, centres, clustering.cluster_spread(labelled, centres))


def density_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal points with the dense area (five signals within 500 m) that each belongs to."""
    return density.density_zones(signal_points(spark, data_dir), 500.0, 5)


def sweep_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette for k in 5..30 and the best k."""
    return clustering.sweep_k(signal_points(spark, data_dir), (5, 10, 15, 20, 25, 30), MAX_ITER)


def fit_centers_scalable(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means|| centres with sizes, polished to a fixed point."""
    return clustering.fit_centers_scalable(signal_points(spark, data_dir), K, seed=42)


def sampled_fit_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres fitted on a 10% sample; every signal point labelled."""
    out = clustering.sampled_fit_centers(signal_points(spark, data_dir), 0.1, 42, K, MAX_ITER)
    return out.select("element_id", "latitude", "longitude", "cluster")


# ---- density cells ----------------------------------------------------------------------


def heat_cells_multizoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal density at zooms 6 to 16 from one scan."""
    return cells.heat_cells_multizoom(signal_points(spark, data_dir), (6, 8, 10, 12, 14, 16))


def sparse_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoom-12 cells at or below the 25th percentile of signal counts."""
    return cells.sparse_cells(signal_points(spark, data_dir), 12, Q)


def top_dense_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty densest zoom-14 cells."""
    return cells.top_dense_cells(signal_points(spark, data_dir), 14, 20)


def cell_neighbourhood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 x 3 smoothed zoom-14 signal counts."""
    return cells.cell_neighbourhood_counts(signal_points(spark, data_dir), 14)


def approx_cell_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of zoom-14 cell counts."""
    return cells.approx_cell_count_quantiles(signal_points(spark, data_dir), 14)


def approx_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty densest zoom-14 cells with count estimates."""
    return cells.approx_top_cells(signal_points(spark, data_dir), 14, 20)


# ---- regions ----------------------------------------------------------------------------


def region_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals inside every named region box."""
    return regions_ops.region_signal_counts(signal_points(spark, data_dir), tables.read_regions(spark, data_dir))


def district_danger_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each district's signals in globally flagged zones."""
    points = _points(spark, data_dir)
    centres = clustering.fit_centers(points, K, MAX_ITER)
    labelled = clustering.assign_clusters(points, centres)
    danger = zones.danger_points(labelled, zones.sparse_clusters(zones.cluster_sizes(labelled), Q))
    return regions_ops.district_danger_share(points, danger, tables.read_regions(spark, data_dir))


def region_danger_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The danger-zone analysis run inside every district on its own."""
    return regions_ops.region_danger_zones(
        signal_points(spark, data_dir), tables.read_regions(spark, data_dir), K, Q, MAX_ITER
    )


def approx_signal_count_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of nodes ever tagged as signals inside each region."""
    rows = elements.filter_tag(
        elements.filter_type(_osm(spark, data_dir), ("node",)), "highway", "traffic_signals"
    )
    return regions_ops.approx_signal_count_per_region(rows, tables.read_regions(spark, data_dir))


# ---- roads ------------------------------------------------------------------------------


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return elements.current_roads(_osm(spark, data_dir))


def way_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current way's members resolved to node positions."""
    return roads.way_members(_current(spark, data_dir))


def _segments(spark: SparkSession, data_dir: str):
    current = _current(spark, data_dir)
    road = roads.road_ways(current)
    return current, road, roads.road_segments(current)


def way_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in metres of every current road way."""
    _, road, seg = _segments(spark, data_dir)
    return roads.way_lengths(road, seg)


def junction_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current nodes shared by two or more road ways."""
    current = _current(spark, data_dir)
    return roads.junction_nodes(current, roads.road_ways(current), signal_points(spark, data_dir))


def road_length_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road metres and signals per zoom-12 cell."""
    _, _, seg = _segments(spark, data_dir)
    return roads.road_length_cells(seg, signal_points(spark, data_dir), 12)


def low_road_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoom-12 cells with little road (at or below the 25th percentile)."""
    return roads.low_road_cells(road_length_cells(spark, data_dir), Q)


def dangling_way_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Way members that name nodes absent from the dump."""
    return roads.dangling_way_refs(_current(spark, data_dir), _osm(spark, data_dir))


def road_network_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected pieces of the road network, with their ways, nodes, length and signals."""
    road = roads.road_ways(_current(spark, data_dir))
    return network.road_network_pieces(road, way_lengths(spark, data_dir), signal_points(spark, data_dir))


def zone_infrastructure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals, signs and road length of every zone."""
    points = _points(spark, data_dir)
    signs = elements.tagged_points(_osm(spark, data_dir), "traffic_sign")
    _, _, seg = _segments(spark, data_dir)
    middle = [((F.col(f"{c}1") + F.col(f"{c}2")) / 2).alias(name) for c, name in (("lat", "latitude"), ("lon", "longitude"))]
    centres = clustering.fit_centers(points, K, MAX_ITER)
    return zones.infrastructure_profile(centres, points, signs, seg.select(*middle, "length_m"), Q)


def signals_per_road_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals per kilometre of road in each district."""
    _, _, seg = _segments(spark, data_dir)
    return regions_ops.signals_per_road_km(signal_points(spark, data_dir), seg, tables.read_regions(spark, data_dir))


def signal_need_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a traffic signal at every junction, by models that have not seen it.

    The model of all junctions and the quality on unseen ones are written beside the scores.
    """
    road = roads.road_ways(_current(spark, data_dir))
    described = write_table(signal_need.describe_junctions(junction_nodes(spark, data_dir), road))
    scored = write_table(signal_need.score_out_of_fold(described))
    out = new_work_dir(spark, "signal_need_scores")
    signal_need.score_quality(scored).write.parquet(os.path.join(out, "quality"))
    if not described.isEmpty():
        signal_need.fit_need_model(described).write().save(os.path.join(out, "model"))
    return scored.select("node_id", (F.col("label") == 1).alias("is_signal"), "score")


def _signal_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_points(spark, data_dir).select(
        F.col("element_id").alias("t_id"), F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon")
    )


def _unsignalled_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    return junction_nodes(spark, data_dir).where(~F.col("is_signal"))


def nearest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest traffic signal of every junction without one."""
    q = _unsignalled_junctions(spark, data_dir).select(
        F.col("node_id").alias("q_id"), F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon")
    )
    out = proximity.nearest_target(q, _signal_targets(spark, data_dir))
    return out.select(F.col("q_id").alias("node_id"), F.col("t_id").alias("signal_id"), "distance_m")


# Side of the thinning grid for the approximate search: a representative is at
# most side * sqrt(3) (43.3 m) from any signal it stands for.
APPROX_SIDE_M = 25.0


def approx_nearest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-signal search over one representative signal per 25 m cell."""
    q = _unsignalled_junctions(spark, data_dir).select(
        F.col("node_id").alias("q_id"), F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon")
    )
    reps = proximity.representatives(_signal_targets(spark, data_dir), APPROX_SIDE_M)
    out = proximity.nearest_target(q, reps)
    return out.select(F.col("q_id").alias("node_id"), F.col("t_id").alias("signal_id"), "distance_m")


def signal_road_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest traffic signal of every junction along the roads, and how far it is."""
    signals = write_table(signal_points(spark, data_dir))
    stops = network.road_stops(_current(spark, data_dir), signals)
    return network.signal_road_distance(junction_nodes(spark, data_dir), stops, signals)


def signal_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy junctions (3+ roads) with no signal within 250 m."""
    busy = _unsignalled_junctions(spark, data_dir).where(F.col("n_ways") >= 3)
    q = busy.select(F.col("node_id").alias("q_id"), F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"))
    near = proximity.pairs_within(q, _signal_targets(spark, data_dir), 250.0).select("q_id").distinct()
    return busy.join(near.withColumnRenamed("q_id", "node_id"), "node_id", "left_anti").select(
        "node_id", "lat", "lon", "n_ways"
    )


def signal_gap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoom-12 cells ranked by their busy junctions without a signal within 250 m."""
    return cells.ranked_cells(signal_coverage_gaps(spark, data_dir), 12, "n_junctions", "lat", "lon")


def close_duplicate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of signal nodes within two metres of each other."""
    t = _signal_targets(spark, data_dir)
    q = t.select(F.col("t_id").alias("q_id"), F.col("t_lat").alias("q_lat"), F.col("t_lon").alias("q_lon"))
    pairs = proximity.pairs_within(q, t, 2.0).where(F.col("q_id") < F.col("t_id"))
    return pairs.select(F.col("q_id").alias("a_id"), F.col("t_id").alias("b_id"), "distance_m")


# ---- data quality -----------------------------------------------------------------------


def coordinate_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible node versions by coordinate problem; problem rows are quarantined."""
    classified = elements.visible_node_versions(_osm(spark, data_dir))
    target = new_work_dir(spark, "coordinate_quality_report")
    classified.where(F.col("problem") != "ok").write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    return elements.coordinate_quality_report(classified)


# ---- raw extract documents --------------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_extract_docs_table(spark, data_dir)


def read_extract_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable landed documents with their elements."""
    return extracts.read_extract_docs(_raw(spark, data_dir))


def quarantine_extract_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable landed documents with the reason; bodies go to a quarantine table."""
    classified = extracts.classify_extract_docs(_raw(spark, data_dir))
    target = new_work_dir(spark, "quarantine_extract_docs")
    extracts.quarantined_docs(classified, with_body=True).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("doc_id", "object_path", "http_status", "reason")


def extract_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that readable documents carry, how they are written, and whether the schema takes them."""
    return field_profile.extract_field_profile(_raw(spark, data_dir))


def current_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest readable document of every object path."""
    return documents.current_raw_object_summary(documents.current_raw_objects(read_extract_docs(spark, data_dir)))


def explode_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of every readable document."""
    return documents.explode_elements(read_extract_docs(spark, data_dir))


def project_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node rows of the readable documents."""
    return documents.project_nodes(explode_elements(spark, data_dir))


def select_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """latitude, longitude of every node row."""
    return documents.select_coordinates(project_nodes(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes added, removed or moved between each path's last two readable fetches."""
    return documents.snapshot_diff(read_extract_docs(spark, data_dir))


def resume_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths whose latest landing failed."""
    return documents.resume_failed_fetches(extracts.classify_extract_docs(_raw(spark, data_dir)))


def bulk_vs_extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of the current raw objects against the bulk dump's signal points."""
    current = documents.current_raw_objects(read_extract_docs(spark, data_dir))
    return documents.bulk_vs_extract_reconciliation(
        documents.extract_signals(current), signal_points(spark, data_dir)
    )


def danger_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis job on the current raw objects, with all result tables written."""
    out = new_work_dir(spark, "danger_zones")
    return analysis.run_danger_zones(spark, tables.table_path(data_dir, "extract_docs"), out, K, Q, MAX_ITER)


def danger_zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The danger zones and all cluster centres as one GeoJSON file, read back by position."""
    out = new_work_dir(spark, "danger_zone_map")
    danger = analysis.run_danger_zones(spark, tables.table_path(data_dir, "extract_docs"), out, K, Q, MAX_ITER)
    path = os.path.join(out, "danger_zones.geojson")
    analysis.write_zone_map(danger, spark.read.parquet(os.path.join(out, "markers")), path)
    return geojson.read_positions(spark, path)


def write_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current raw objects re-sharded into bounded JSON documents and read back."""
    current = documents.current_raw_objects(read_extract_docs(spark, data_dir))
    target = new_work_dir(spark, "write_snapshots")
    sinks.write_snapshots(documents.explode_elements(current), target, ["doc_id", "pos"])
    return sinks.flatten_snapshots(sinks.read_snapshots(spark, target))


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish labelled points, centres, heat cells and markers; report row counts."""
    readable = read_extract_docs(spark, data_dir)
    points = materialise(analysis.analysis_points(readable))
    result = analysis.danger_zone_tables(points, K, Q, MAX_ITER)
    chosen = {
        "labelled": result["labelled"],
        "centres": result["centres"].select("cluster", "latitude", "longitude"),
        "heat_cells": result["heat_cells"],
        "markers": result["markers"],
    }
    return sinks.write_results(spark, chosen, new_work_dir(spark, "write_results"))


def ingest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the study region's signals as JSON documents and read them back."""
    return ingest.ingest_signals(
        spark,
        STUDY_REGION,
        tables.table_path(data_dir, "osm_elements"),
        tables.table_path(data_dir, "regions"),
        new_work_dir(spark, "ingest_signals"),
    )


# ---- change feed ------------------------------------------------------------------------


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_node_changes(spark, data_dir)


def changes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily editing volume by action."""
    return changes.changes_per_day(_changes(spark, data_dir))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that missed their hourly window."""
    return changes.late_change_report(_changes(spark, data_dir))


def apply_node_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live node table after merging the whole change feed into the bulk state."""
    table = new_work_dir(spark, "apply_node_changes")
    return node_state.apply_node_changes(spark, _osm(spark, data_dir), _changes(spark, data_dir), table)


def changes_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node creations and modifications per fitted cluster."""
    centres = materialise(fit_centers(spark, data_dir))
    return changes.changes_per_cluster(_changes(spark, data_dir), centres)


def signals_of(live: DataFrame) -> DataFrame:
    """The traffic signals with valid positions among live nodes."""
    return live.where(
        has_tag("tags", "highway", "traffic_signals") & valid_position("lat", "lon")
    ).select("element_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))


def _incremental_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals_of(changes.apply_changes(_osm(spark, data_dir), _changes(spark, data_dir)))


def incremental_danger_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Danger points recomputed on the node state after the change feed."""
    danger, _, _ = zones.danger_zones(materialise(_incremental_points(spark, data_dir)), K, Q, MAX_ITER)
    return danger.select("element_id", "latitude", "longitude", "cluster")


def danger_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Danger points on the node state at the end of every day of the change feed."""
    return history.danger_zone_history(_osm(spark, data_dir), _changes(spark, data_dir), K, Q, MAX_ITER)


def danger_zone_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals that entered or left the sparse zones over the month's edits."""
    before = danger_points(spark, data_dir).select("element_id", F.lit(True).alias("before"))
    after = incremental_danger_zones(spark, data_dir).select("element_id", F.lit(True).alias("after"))
    both = before.join(after, "element_id", "full_outer")
    return both.select(
        "element_id", F.coalesce("before", F.lit(False)).alias("before"), F.coalesce("after", F.lit(False)).alias("after")
    )


def editor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-editor message volume in the change feed and its share of the feed."""
    return changes.editor_activity(_changes(spark, data_dir))


def danger_heat_multizoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat cells of the danger points at every zoom a map viewer uses (6 to 16)."""
    return cells.heat_cells_multizoom(danger_points(spark, data_dir), (6, 8, 10, 12, 14, 16))


def way_length_by_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres of road per highway value inside each district."""
    _, road, seg = _segments(spark, data_dir)
    return regions_ops.road_km_by_highway(seg, road, tables.read_regions(spark, data_dir))


def cell_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node edits per zoom-12 cell over the feed beside each cell's signal count."""
    return changes.cell_change_activity(_changes(spark, data_dir), signal_points(spark, data_dir), 12)
