"""Physical plan properties: pushdown, pruning, no Python in the core path, bounded broadcasts."""

from __future__ import annotations

from geozones import jobs
from geozones.operators import clustering, zones


def _plan(df, capsys) -> str:
    df.sparkSession.catalog.clearCache()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_signal_points_is_pushed_down_and_jvm_only(spark, sf001, capsys):
    plan = _plan(jobs.signal_points(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(element_type), EqualTo(element_type,node)]" in plan
    assert "node_refs" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "EvalPython" not in plan


def test_bbox_prunes_columns(spark, sf001, capsys):
    plan = _plan(jobs.filter_bbox(spark, sf001), capsys)
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "tags" not in schema and "node_refs" not in schema and "user_name" not in schema


def test_danger_membership_is_a_broadcast_semi_join(spark, sf001, capsys):
    points = jobs.signal_points(spark, sf001)
    centres = clustering.fit_centers(points, 20, 300)
    labelled = clustering.assign_clusters(points, centres)
    danger = zones.danger_points(labelled, zones.sparse_clusters(zones.cluster_sizes(labelled), 0.25))
    plan = _plan(danger, capsys)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_multizoom_scans_once(spark, sf001, capsys):
    plan = _plan(jobs.heat_cells_multizoom(spark, sf001), capsys)
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1


def test_region_counts_use_an_equi_join(spark, sf001, capsys):
    plan = _plan(jobs.region_signal_counts(spark, sf001), capsys)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_node_positions_travel_without_tags_and_members(spark, sf001, capsys):
    for job in (jobs.way_lengths, jobs.way_members, jobs.select_road_features):
        plan = _plan(job(spark, sf001), capsys)
        nodes = [part for part in plan.split("\n\n") if "Scan parquet" in part and "EqualTo(element_type,node)" in part]
        assert nodes and all("node_refs" not in part for part in nodes)
        if job is not jobs.select_road_features:  # which picks nodes by their tags, and keeps a flag
            assert all("tags" not in part for part in nodes)
