"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.session import write_table


#: Edges per partition; a small graph stays in one, where rounds need no shuffle.
_EDGES_PER_PART = 200_000


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: every node of `edges` (u, v) with the smallest node it can reach.

    Each round hangs a node's larger neighbours, then its smaller ones, onto the
    smallest of them, which turns any component into a star within a few rounds.
    Only minima are grouped, so a node with very many neighbours is no hot group.
    Edges never reach the driver; a round is written to the shared folder.
    """
    parts = 1 + edges.count() // _EDGES_PER_PART
    stars = write_table(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).coalesce(parts).distinct()
    ).coalesce(parts)
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v"))).coalesce(parts)
        larger = (
            both.join(_smallest_neighbours(both), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
            .coalesce(parts)
            .distinct()
        )
        larger = write_table(larger).coalesce(parts)
        smaller = larger.join(_smallest_neighbours(larger), "u")
        stars = write_table(
            smaller.where("v <> least")
            .select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(smaller.select("u", F.col("least").alias("v")))
            .coalesce(parts)
            .distinct()
        ).coalesce(parts)
        row = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
