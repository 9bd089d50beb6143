"""Element selection and reduction over the versioned bulk dump.

The dump holds one row per element version as found in a bulk file: repeats,
the same version from neighbouring files, deleted versions and dirty positions.
"Current" means: per (element_type, element_id) the highest version, and among
rows of that version the smallest source_file; dropped when that row is deleted.
The reductions are grouped aggregations with a map-side partial step, so copies
of a hot element collapse before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geozones.functions.geo import in_box, valid_position
from geozones.functions.tags import has_tag, tag_value

# Tag that marks a traffic-signal node.
SIGNAL_KEY = "highway"
SIGNAL_VALUE = "traffic_signals"
# Tag keys of road infrastructure that the documented acquisition selects.
ROAD_FEATURE_KEYS = ("highway", "traffic_signals", "traffic_sign")


def version_order() -> Column:
    """Sort key whose minimum is the current row: highest version, then smallest file."""
    return F.struct((-F.col("version")).alias("neg_version"), F.col("source_file"))


def pick_current(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key, the columns `cols` of the row with the highest version (smallest file on ties)."""
    row = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.min_by(row, version_order()).alias("_row")).select(*keys, "_row.*")


def filter_type(elements: DataFrame, types: Iterable[str] = ("node",), col: str = "element_type") -> DataFrame:
    """Rows whose type equals one of `types` exactly (case-sensitive); all columns kept."""
    return elements.where(F.col(col).isin(list(types)))


def filter_tag(elements: DataFrame, key: str, value: str | None = None, tags: str = "tags") -> DataFrame:
    """Rows whose tags carry `key` (with exactly `value` when given); adds `tag_value`."""
    return elements.where(has_tag(tags, key, value)).withColumn("tag_value", tag_value(tags, key))


def filter_bbox(
    elements: DataFrame,
    south: float,
    west: float,
    north: float,
    east: float,
    lat: str = "lat",
    lon: str = "lon",
) -> DataFrame:
    """Rows positioned inside the box, edges included; wraps when west > east."""
    return elements.where(in_box(lat, lon, south, west, north, east))


def dedupe_elements(elements: DataFrame) -> DataFrame:
    """One row per (element_type, element_id, version), from its smallest source_file.

    Adds n_copies (input rows of the version) and first_file.
    """
    keys = ["element_type", "element_id", "version"]
    cols = ["visible", "lat", "lon", "node_refs", "tags", "changeset_id", "uid", "user_name", "edited_at"]
    row = F.struct(*[F.col(c) for c in cols])
    return (
        elements.groupBy(*keys)
        .agg(
            F.min_by(row, F.col("source_file")).alias("_row"),
            F.count(F.lit(1)).alias("n_copies"),
            F.min("source_file").alias("first_file"),
        )
        .select(*keys, "_row.*", "n_copies", "first_file")
    )


def latest_elements(elements: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current state of every element, deleted ones dropped.

    Output: element_type, element_id, version, lat, lon, node_refs, tags, edited_at
    (or `columns` after the two keys, with version always included).
    """
    cols = columns or ["version", "lat", "lon", "node_refs", "tags", "edited_at"]
    if "version" not in cols:
        cols = ["version"] + cols
    current = pick_current(elements, ["element_type", "element_id"], cols + ["visible"])
    return current.where(F.col("visible")).drop("visible")


def current_roads(elements: DataFrame, key: str = SIGNAL_KEY) -> DataFrame:
    """Current nodes and ways with no more than road measures need.

    Output: element_type, element_id, lat, lon (null for ways), node_refs (null for nodes), tags (of
    ways, the entry of `key` alone; null for nodes).  Nodes and ways are reduced apart, so neither
    tags nor member lists travel with node positions.
    """
    order = ["element_id", "version", "source_file", "visible"]
    nodes = elements.where(F.col("element_type") == "node").select(*order, "lat", "lon")
    tag = F.filter("tags", lambda t: t["key"] == F.lit(key)).alias("tags")
    ways = elements.where(F.col("element_type") == "way").select(*order, "node_refs", tag)
    nodes = pick_current(nodes, ["element_id"], ["visible", "lat", "lon"]).where("visible")
    ways = pick_current(ways, ["element_id"], ["visible", "node_refs", "tags"]).where("visible")
    nodes = nodes.select(F.lit("node").alias("element_type"), "element_id", "lat", "lon")
    ways = ways.select(F.lit("way").alias("element_type"), "element_id", "node_refs", "tags")
    return nodes.unionByName(ways, allowMissingColumns=True)


def signal_points(elements: DataFrame) -> DataFrame:
    """Current traffic-signal nodes with valid positions: element_id, latitude, longitude."""
    return tagged_points(elements, SIGNAL_KEY, SIGNAL_VALUE)


def tagged_points(elements: DataFrame, key: str, value: str | None = None) -> DataFrame:
    """Current nodes that carry a tag and have valid positions: element_id, latitude, longitude.

    Only a flag for the tag travels through the shuffle, not the tag list.
    """
    nodes = elements.where(F.col("element_type") == "node").select(
        "element_id",
        "version",
        "source_file",
        "visible",
        "lat",
        "lon",
        has_tag("tags", key, value).alias("is_tagged"),
    )
    current = pick_current(nodes, ["element_id"], ["visible", "lat", "lon", "is_tagged"])
    return current.where(F.col("visible") & F.col("is_tagged") & valid_position("lat", "lon")).select(
        "element_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")
    )


def clean_coordinates(nodes: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows whose position is a possible WGS84 position; repeats stay."""
    return nodes.where(valid_position(lat, lon))


# Coordinate problem classes, in the order they are tested.
COORDINATE_PROBLEMS = ("null", "nan", "lat_out_of_range", "lon_out_of_range", "ok")


def coordinate_problem(lat: str = "lat", lon: str = "lon") -> Column:
    """First matching coordinate problem of a row, or 'ok'."""
    la, lo = F.col(lat), F.col(lon)
    return (
        F.when(la.isNull() | lo.isNull(), F.lit("null"))
        .when(F.isnan(la) | F.isnan(lo), F.lit("nan"))
        .when(~la.between(-90.0, 90.0), F.lit("lat_out_of_range"))
        .when(~lo.between(-180.0, 180.0), F.lit("lon_out_of_range"))
        .otherwise(F.lit("ok"))
    )


def visible_node_versions(elements: DataFrame) -> DataFrame:
    """Visible node rows, repeats counted, with their coordinate problem."""
    return elements.where((F.col("element_type") == "node") & F.col("visible")).withColumn(
        "problem", coordinate_problem()
    )


def coordinate_quality_report(classified: DataFrame) -> DataFrame:
    """Counts per coordinate problem: problem, n_rows, n_elements."""
    return classified.groupBy("problem").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("element_id").alias("n_elements")
    )


def select_road_features(
    elements: DataFrame,
    south: float,
    west: float,
    north: float,
    east: float,
    keys: Iterable[str] = ROAD_FEATURE_KEYS,
) -> DataFrame:
    """Current road-infrastructure nodes in a box and current ways that touch it.

    A way is selected when it has one of `keys` and at least one member id is a
    current node (tagged or not) inside the box.  Output: element_type,
    element_id, version; each selected element once.
    """
    has_key = F.coalesce(F.exists("tags", lambda t: t["key"].isin(list(keys))), F.lit(False)).alias("has_key")
    order = ["element_id", "version", "source_file", "visible"]
    inside = in_box("lat", "lon", south, west, north, east).alias("inside")
    nodes = elements.where(F.col("element_type") == "node").select(*order, inside, has_key)
    nodes_in_box = pick_current(nodes, ["element_id"], ["version", "visible", "inside", "has_key"]).where("visible AND inside")
    members = F.when(has_key, F.col("node_refs")).alias("members")
    ways = elements.where(F.col("element_type") == "way").select(*order, members)
    ways = pick_current(ways, ["element_id"], ["version", "visible", "members"]).where("visible AND members IS NOT NULL")
    listed = ways.select("element_id", "version", F.explode("members").alias("node_id")).distinct()
    touching = listed.join(nodes_in_box.select(F.col("element_id").alias("node_id")), "node_id", "left_semi")
    selected = [
        nodes_in_box.where("has_key").select(F.lit("node").alias("element_type"), "element_id", "version"),
        touching.select(F.lit("way").alias("element_type"), "element_id", "version").distinct(),
    ]
    return selected[0].unionByName(selected[1])


def current_node_tags(elements: DataFrame) -> DataFrame:
    """Current nodes with non-null tags: element_id, tags."""
    nodes = latest_elements(elements.where(F.col("element_type") == "node"), ["version", "tags"])
    return nodes.where(F.col("tags").isNotNull()).select("element_id", "tags")


def tag_key_profile(node_tags: DataFrame) -> DataFrame:
    """Per tag key: n_nodes, n_values (distinct values), top_value (ties: smallest)."""
    pairs = node_tags.select("element_id", F.inline("tags"))
    per_value = pairs.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy(F.col("key").alias("tag_key")).agg(
        F.sum("n").alias("n_nodes"),
        F.count("value").alias("n_values"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("top_value"),
    )


def normalise_tag_value() -> Column:
    """Pandas UDF: Unicode NFC, surrounding white space removed, lower-cased.

    Built as a closure so Spark ships it to executors by value.
    """

    def normalise(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())

    return F.pandas_udf(normalise, T.StringType())


def highway_value_variants(node_tags: DataFrame, key: str = SIGNAL_KEY) -> DataFrame:
    """Distinct raw values of a tag with their normalised form and node counts.

    Values are counted first, so the Python normaliser sees each distinct value once.
    """
    counts = (
        node_tags.select("element_id", tag_value("tags", key).alias("raw_value"))
        .where(has_tag("tags", key))
        .groupBy("raw_value")
        .agg(F.count(F.lit(1)).alias("n_nodes"))
    )
    return counts.withColumn("normalized", normalise_tag_value()(F.col("raw_value"))).select(
        "raw_value",
        "normalized",
        "n_nodes",
        F.coalesce(F.col("raw_value") == F.col("normalized"), F.lit(False)).alias("is_exact"),
    )


def tag_case_conflicts(current: DataFrame) -> DataFrame:
    """Elements whose tag keys collide when case is ignored.

    Output: element_type, element_id, key_lower, n_keys (distinct keys sharing it).
    """
    keys = current.where(F.col("tags").isNotNull()).select(
        "element_type", "element_id", F.explode(F.col("tags.key")).alias("key")
    )
    return (
        keys.groupBy("element_type", "element_id", F.lower("key").alias("key_lower"))
        .agg(F.countDistinct("key").cast("int").alias("n_keys"))
        .where(F.col("n_keys") >= 2)
    )
