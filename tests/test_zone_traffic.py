"""Hourly traffic by zone: restarts, replayed batches, late vehicles and any order give the same totals."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geozones.streaming import zone_traffic

SCHEMA = "node_id long, ts timestamp"


@pytest.mark.parametrize("sum_after", [2, 50])
def test_totals_survive_restarts_and_replays(spark, tmp_dir, monkeypatch, sum_after):
    monkeypatch.setattr(zone_traffic, "SUM_AFTER", sum_after)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up vehicles, some a day late, some without a time or at an unknown junction.
    vehicles = [(k % 4, start + dt.timedelta(minutes=37 * k - 1440 * (k % 5 == 0))) for k in range(60)] + [(1, None), (None, start)]
    zones = spark.createDataFrame([(0, 0), (1, 0), (2, 1)], "node_id long, cluster int")
    landing, counts = f"{tmp_dir}/landing", f"{tmp_dir}/counts"

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        zone_traffic.start_zone_traffic(stream, zones, counts, f"{tmp_dir}/checkpoint").awaitTermination()

    for first in range(0, len(vehicles), 16):
        spark.createDataFrame(vehicles[first : first + 16], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run()
    run()
    wanted = Counter()
    for node, ts in vehicles:
        if ts is not None and node in (0, 1, 2):
            wanted[int(ts.timestamp()) // 3600 * 3600, node // 2] += 1

    def totals() -> dict:
        rows = zone_traffic.read_totals(spark, counts).withColumn("at", F.unix_seconds("window_start"))
        return {(r.at, r.cluster): r.n_vehicles for r in rows.collect()}

    assert totals() == wanted
    # A batch that is run again replaces its own counts.
    again = spark.read.parquet(f"{counts}/kind=batch/batch=1")
    zone_traffic._write(spark.createDataFrame(again.collect(), again.schema), counts, "batch", 1)
    assert totals() == wanted


def test_traffic_beside_signals(spark):
    ts = dt.datetime(2026, 3, 1)
    totals = spark.createDataFrame([(ts, 0, 10), (ts, 1, 6), (ts, 2, 1)], "window_start timestamp, cluster int, n_vehicles long")
    sizes = spark.createDataFrame([(0, 4), (1, 3)], "cluster int, size long")
    found = zone_traffic.zone_traffic(totals, sizes, sizes.where("size = 3")).orderBy("cluster").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 10, 2.5, False), (1, 6, 2.0, True), (2, 1, None, False)]
