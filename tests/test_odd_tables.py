"""Every batch job runs on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from geozones import jobs

BATCH_JOBS = [
    "signal_points", "filter_type", "filter_tag", "filter_bbox", "latest_elements", "dedupe_elements",
    "clean_coordinates", "coordinate_quality_report", "select_road_features", "tag_key_profile",
    "highway_value_variants", "tag_case_conflicts", "danger_points", "heat_cells_multizoom", "sparse_cells",
    "top_dense_cells", "cell_neighbourhood_counts", "region_signal_counts", "way_lengths", "junction_nodes",
    "road_length_cells", "dangling_way_refs", "signal_coverage_gaps", "close_duplicate_signals",
    "read_extract_docs", "quarantine_extract_docs", "current_raw_objects", "snapshot_diff",
    "resume_failed_fetches", "bulk_vs_extract_reconciliation", "changes_per_day", "late_change_report",
    "apply_node_changes", "write_snapshots", "ingest_signals", "extract_field_profile", "density_zones",
    "clustered_elements", "signal_road_distance",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_runs_on_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    df.collect()


def test_signal_points_unique_on_odd_tables(spark, odd_dir):
    df = jobs.signal_points(spark, odd_dir)
    assert df.count() == df.select("element_id").distinct().count()


def test_extract_docs_unique_on_odd_tables(spark, odd_dir):
    df = jobs.read_extract_docs(spark, odd_dir)
    assert df.count() == df.select("doc_id").distinct().count()
