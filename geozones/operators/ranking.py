"""Row numbers within groups without putting a whole group in one task.

A window partitioned by a group key sorts each group in a single task.  Here the
rows are sorted globally instead: the range partitioner samples the full sort
key, so a group holding a third of the rows, or one with many ties, spreads over
many partitions.  The sorted table is written once so positions are stable; each
row's global position is its offset within its partition plus the row counts of
the partitions before it, and its rank is that position minus the first position
of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geozones.session import materialise

_PART_BITS = 33


def row_number_within(df: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Adds `name`: 1, 2, ... within each `group` value in `order` (which must be a total order)."""
    ordered = df.orderBy(F.col(group), *order)
    mid = F.monotonically_increasing_id()
    positioned = materialise(
        ordered.select(
            "*",
            F.shiftright(mid, _PART_BITS).alias("_part"),
            (mid - F.shiftleft(F.shiftright(mid, _PART_BITS), _PART_BITS)).alias("_row"),
        )
    )
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    indexed = positioned.join(F.broadcast(offsets), "_part").withColumn("_pos", F.col("_off") + F.col("_row"))
    firsts = indexed.groupBy(group).agg(F.min("_pos").alias("_first"))
    return (
        indexed.join(firsts, group)
        .withColumn(name, (F.col("_pos") - F.col("_first") + 1).cast("int"))
        .drop("_part", "_row", "_off", "_pos", "_first")
    )
