"""How the signal layer looked on each day of the change feed.

A node's state on a day is decided by the rule of geozones.operators.changes among the bulk
rows and the messages edited up to that day.  It changes only on days with messages for the
node, so a node is kept as a few versions, each with the days on which it holds, and not as
one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geozones.functions.geo import valid_position
from geozones.functions.tags import has_tag
from geozones.operators.changes import bulk_candidates, change_candidates, winner_order
from geozones.operators.clustering import assign_clusters_by_membership, fit_centers_by_membership
from geozones.operators.zones import danger_points_by_group
from geozones.session import materialise, write_table


def utc_day(ts: str) -> Column:
    """Days from 1970-01-01 to the UTC date of `ts`."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def edit_days(changes: DataFrame) -> list[int]:
    """The UTC days on which anything was edited, ascending; at most one value a calendar day."""
    return sorted(r[0] for r in changes.select(utc_day("edited_at")).distinct().collect())


def signals_by_day(elements: DataFrame, changes: DataFrame, days: list[int]) -> DataFrame:
    """Traffic signals with valid positions: element_id, latitude, longitude, and `day`, the days on which they stood so.

    Bulk rows count on every day.  Only a flag travels with a candidate, not its tags, and all
    messages of a day for one node become one row before the days are put in order.
    """
    standing = F.col("live") & has_tag("tags", "highway", "traffic_signals") & valid_position("lat", "lon")
    columns = ["element_id", winner_order().alias("rank"), "lat", "lon", standing.alias("stands")]
    bulk = bulk_candidates(elements).select(F.lit(None).cast("int").alias("since"), *columns)
    edits = change_candidates(changes).select(utc_day("edited_at").alias("since"), *columns)
    version = F.struct("rank", "lat", "lon", "stands")
    best = bulk.unionByName(edits).groupBy("element_id", "since").agg(F.min_by(version, "rank").alias("version"))
    by_day = Window.partitionBy("element_id").orderBy(F.col("since").asc_nulls_first())
    held = best.select(
        "element_id",
        "since",
        F.lead("since").over(by_day).alias("until"),
        F.min("version").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("version"),
    )
    on = F.filter(
        F.array(*[F.lit(d) for d in days]).cast("array<int>"),
        lambda d: (F.col("since").isNull() | (d >= F.col("since"))) & (F.col("until").isNull() | (d < F.col("until"))),
    )
    return (
        held.where("version.stands")
        .select("element_id", F.col("version.lat").alias("latitude"), F.col("version.lon").alias("longitude"), on.alias("day"))
        .where(F.size("day") > 0)
    )


def danger_zone_history(
    elements: DataFrame, changes: DataFrame, k: int = 20, q: float = 0.25, max_iter: int = 300
) -> DataFrame:
    """Danger points of every day with edits, each day clustered by itself in passes that all days share.

    Output: day, element_id, latitude, longitude, cluster.  Cluster ids belong to their day.
    """
    points = materialise(signals_by_day(elements, changes, edit_days(changes)))
    centres = fit_centers_by_membership(points, "day", k, max_iter)
    labelled = write_table(assign_clusters_by_membership(points, centres, "day"))
    daily = labelled.select("element_id", "latitude", "longitude", F.inline(F.arrays_zip("day", "cluster")))
    flagged = danger_points_by_group(daily, "day", q)
    return flagged.select(F.date_from_unix_date("day").alias("day"), "element_id", "latitude", "longitude", "cluster")
