"""Map layers as one GeoJSON file, which map viewers open directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FEATURES = (
    "features array<struct<properties: struct<kind: string, cluster: int, label: string>,"
    " geometry: struct<type: string, coordinates: string>>>"
)


def _feature() -> Column:
    """A feature's JSON: a point, a line of two positions, or the closed ring around an area."""
    at, n = F.col("positions"), F.size("positions")
    ring = F.array(F.concat(at, F.slice(at, 1, 1)))
    kind = F.when(n == 1, "Point").when(n == 2, "LineString").otherwise("Polygon")
    coordinates = F.when(n == 1, F.to_json(F.get(at, 0))).when(n == 2, F.to_json(at)).otherwise(F.to_json(ring))
    properties = F.to_json(F.struct("kind", "cluster", "label"), {"ignoreNullFields": "false"})
    return F.format_string('{"type":"Feature","properties":%s,"geometry":{"type":"%s","coordinates":%s}}', properties, kind, coordinates)


def write_features(features: DataFrame, path: str) -> None:
    """Write kind, cluster, label and positions (longitude, latitude) as a feature collection at `path`.

    Meant for map layers with a few features for each cluster; their text is put together on the
    driver, since a viewer needs one file.  The file of an earlier run is replaced.
    """
    rows = features.where(F.size("positions") > 0).select("kind", "cluster", _feature().alias("feature")).orderBy("kind", "cluster")
    text = ",\n".join(r["feature"] for r in rows.collect())
    spark = features.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(f'{{"type":"FeatureCollection","features":[\n{text}\n]}}\n'.encode())
    finally:
        out.close()


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """kind, cluster, label, pos, longitude, latitude: one row per position, rings without their repeated end."""
    found = spark.read.text(path, wholetext=True).select(F.explode(F.from_json("value", _FEATURES)["features"]).alias("f"))
    text, kind = F.col("f.geometry.coordinates"), F.col("f.geometry.type")
    ring = F.get(F.from_json(text, "array<array<array<double>>>"), 0)
    positions = (
        F.when(kind == "Point", F.array(F.from_json(text, "array<double>")))
        .when(kind == "LineString", F.from_json(text, "array<array<double>>"))
        .otherwise(F.slice(ring, 1, F.size(ring) - 1))
    )
    rows = found.select("f.properties.*", F.posexplode(positions).alias("pos", "at"))
    return rows.select("kind", "cluster", "label", "pos", F.get("at", 0).alias("longitude"), F.get("at", 1).alias("latitude"))
