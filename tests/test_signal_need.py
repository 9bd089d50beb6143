"""Scores of junctions: quality on junctions that the model has not seen, and small inputs."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from geozones import jobs
from geozones.operators import signal_need


def test_scores_of_unseen_junctions(spark, sf001):
    scored = jobs.signal_need_scores(spark, os.path.join(os.path.dirname(sf001), "sf0.1"))
    rows = scored.collect()
    assert len({r.node_id for r in rows}) == len(rows) and all(0 <= r.score <= 1 for r in rows)
    quality = signal_need.score_quality(scored.withColumn("label", F.col("is_signal").cast("double"))).first()
    assert quality.ranked_right >= 0.52 and quality.log_loss <= 1.02 * quality.base_log_loss, quality


@pytest.mark.parametrize("labels", [[], [True], [False] * 8, [True, False] * 6])
def test_few_junctions(spark, labels):
    rows = [(k, 40.0, -3.0, 2, label) for k, label in enumerate(labels)]
    junctions = spark.createDataFrame(rows, "node_id long, lat double, lon double, n_ways long, is_signal boolean")
    roads = spark.createDataFrame([("Primary ", [0, 1, None]), (None, [1])], "highway string, node_refs array<long>")
    scored = signal_need.score_out_of_fold(signal_need.describe_junctions(junctions, roads))
    found = scored.collect()
    assert len(found) == len(labels) and all(0 <= r.score <= 1 and not math.isnan(r.score) for r in found)
    assert signal_need.score_quality(scored).first().n_junctions == len(labels)
