"""Vehicles per hour in every zone, from a stream of vehicles passing junctions.

A vehicle counts however late it is reported.  No hour stays open in memory for that: each
micro-batch is counted by itself and its counts are written under its batch id, so a batch
that is run again replaces what it wrote, and totals are sums over batches.  After every
`SUM_AFTER` batches the sums so far are written as one table, from which readers go on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geozones.operators.changes import hour_window_start

#: Batches whose counts are read one by one before they are summed up.
SUM_AFTER = 50
_COUNTS = "window_start timestamp, cluster int, n_vehicles long"


def _write(counts: DataFrame, counts_dir: str, kind: str, batch_id: int) -> None:
    """One file, so that it is there as a whole or not at all."""
    counts.coalesce(1).write.mode("overwrite").parquet(os.path.join(counts_dir, f"kind={kind}", f"batch={batch_id}"))


def read_totals(spark: SparkSession, counts_dir: str, up_to: int | None = None) -> DataFrame:
    """window_start, cluster, n_vehicles over all batches, or those up to one."""
    counts = spark.read.schema(f"{_COUNTS}, kind string, batch long").parquet(counts_dir)
    if up_to is not None:
        counts = counts.where(F.col("batch") <= up_to)
    summed = counts.where("kind = 'sum'").agg(F.max("batch")).first()[0]
    is_new = (F.col("kind") == "batch") & (F.col("batch") > (-1 if summed is None else summed))
    used = counts.where(is_new | ((F.col("kind") == "sum") & (F.col("batch") == F.lit(summed))))
    return used.groupBy("window_start", "cluster").agg(F.sum("n_vehicles").alias("n_vehicles"))


def start_zone_traffic(
    vehicles: DataFrame, junction_zones: DataFrame, counts_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Count every vehicle available now, then stop; start again to go on from there.

    `vehicles` is a stream of (node_id, ts), `junction_zones` has node_id and cluster.  Vehicles
    without a time, or at a junction without a zone, count nowhere.
    """
    spark = vehicles.sparkSession

    def count(batch: DataFrame, batch_id: int) -> None:
        placed = batch.where(F.col("ts").isNotNull()).groupBy(hour_window_start("ts").alias("window_start"), "node_id")
        placed = placed.agg(F.count(F.lit(1)).alias("n")).join(junction_zones, "node_id").where("cluster IS NOT NULL")
        counts = placed.groupBy("window_start", "cluster").agg(F.sum("n").alias("n_vehicles"))
        _write(counts, counts_dir, "batch", batch_id)
        if batch_id % SUM_AFTER == SUM_AFTER - 1:
            _write(read_totals(spark, counts_dir, batch_id), counts_dir, "sum", batch_id)

    writer = vehicles.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def zone_traffic(totals: DataFrame, sizes: DataFrame, sparse: DataFrame) -> DataFrame:
    """Hourly vehicles of each zone beside its traffic signals.

    `sizes` has the signals of each cluster, `sparse` lists the danger zones.  Output: window_start,
    cluster, n_vehicles, vehicles_per_signal (null without signals), is_danger.
    """
    flags = sparse.select("cluster", F.lit(True).alias("is_danger"))
    known = totals.join(sizes.select("cluster", "size"), "cluster", "left").join(flags, "cluster", "left")
    return known.select(
        "window_start",
        "cluster",
        "n_vehicles",
        (F.col("n_vehicles") / F.col("size")).alias("vehicles_per_signal"),
        F.coalesce("is_danger", F.lit(False)).alias("is_danger"),
    )
