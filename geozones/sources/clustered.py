"""Element tables laid out by position, so that a box reads few files.

Rows are sorted along a space-filling curve and cut into files of equal size.  An index beside them
holds the bounds of every file, split by coarse tiles, so that a far-off position widens none of
them.  A new write becomes current with its index and replaces the earlier table as a whole.
"""

from __future__ import annotations

import math
import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geozones.functions.geo import in_box

ROWS_PER_FILE = 1_000_000
#: Small tables are cut into so many files all the same.
LEAST_FILES = 128
#: Side in degrees of the tiles that split a file's bounds.
_TILE = 0.25
_CURVE_BITS = 30
_COUNTS = "region_id bigint, region_code string, n_elements bigint, n_files bigint, n_files_read bigint"


def _positioned() -> Column:
    """Whether a row has a position, be it a possible one or not."""
    return F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")


def curve_position() -> Column:
    """Place on a Z-order curve over all of -360 to 360 degrees; null without a position."""

    def spread(c: str) -> Column:
        top = 2**_CURVE_BITS - 1
        step = F.floor((F.col(c) + 360.0) / 720.0 * float(top))
        # Binary digits read in base four leave a free bit after each.
        return F.conv(F.bin(F.greatest(F.lit(0), F.least(F.lit(top), step))), 4, 10).cast("long")

    return F.when(_positioned(), spread("lat") * 2 + spread("lon"))


def write_clustered(elements: DataFrame, path: str) -> None:
    """Write all rows and columns of `elements` (with lat, lon and element_id) as the current table of `path`."""
    spark = elements.sparkSession
    n = elements.agg(F.count(F.lit(1)).alias("rows"), F.count_if(_positioned()).alias("positioned")).first()
    files = max(LEAST_FILES, math.ceil(n["positioned"] / ROWS_PER_FILE))
    # Rows without a position get files of their own, in proportion.
    files = math.ceil(files * n["rows"] / max(1, n["positioned"])) if n["positioned"] else math.ceil(n["rows"] / ROWS_PER_FILE)
    version = f"{time.time_ns():020d}"
    rows = os.path.join(path, "rows", version)
    # The id splits places where very many rows lie.
    order = [curve_position(), F.col("element_id")]
    elements.repartitionByRange(max(1, files), *order).sortWithinPartitions(*order).write.parquet(rows)

    written = spark.read.schema(elements.schema).parquet(rows).where(_positioned())
    tile = [F.floor(F.col(c) / _TILE) for c in ("lat", "lon")]
    bounds = [f(c).alias(f"{n}_{c}") for c in ("lat", "lon") for n, f in (("min", F.min), ("max", F.max))]
    index = written.groupBy(F.col("_metadata.file_name").alias("file"), *tile).agg(*bounds)
    index = index.select(F.lit(version).alias("version"), "file", "min_lat", "max_lat", "min_lon", "max_lon")
    index.coalesce(1).write.mode("append").parquet(os.path.join(path, "index"))


def current_index(spark: SparkSession, path: str) -> DataFrame:
    """version, file, min_lat, max_lat, min_lon, max_lon: bounds of the current table's files, some rows a file."""
    index = spark.read.parquet(os.path.join(path, "index"))
    return index.where(F.col("version") == F.lit(index.agg(F.max("version")).first()[0]))


def files_in_box(index: DataFrame, south: float, west: float, north: float, east: float) -> list[str]:
    """Files, below `rows`, that may hold a position inside the box; the box wraps when west > east."""
    after, before = F.col("max_lon") >= west, F.col("min_lon") <= east
    meets = (F.col("max_lat") >= south) & (F.col("min_lat") <= north) & ((after & before) if west <= east else (after | before))
    return sorted(os.path.join(*r) for r in index.where(meets).select("version", "file").distinct().collect())


def read_files(spark: SparkSession, path: str, files: list[str], schema: StructType) -> DataFrame:
    """Rows of these files of the table alone."""
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(path, "rows", f) for f in files])


def read_box(
    spark: SparkSession, path: str, schema: StructType, south: float, west: float, north: float, east: float
) -> DataFrame:
    """Rows positioned inside the box, edges included, from the files that may hold some."""
    files = files_in_box(current_index(spark, path), south, west, north, east)
    return read_files(spark, path, files, schema).where(in_box("lat", "lon", south, west, north, east))


def count_by_region(spark: SparkSession, path: str, schema: StructType, regions: DataFrame) -> DataFrame:
    """region_id, region_code, n_elements, n_files, n_files_read for every region with a whole box.

    n_files counts the files with positioned rows, n_files_read those read for the region.
    `regions` is a short list of named boxes; each is one scan of its own files.
    """
    edges = ["south", "west", "north", "east"]
    index = current_index(spark, path)
    n_files = index.select("file").distinct().count()
    out = spark.createDataFrame([], _COUNTS)
    for region_id, code, *box in regions.dropna(subset=edges).select("region_id", "region_code", *edges).toLocalIterator():
        files = files_in_box(index, *box)
        rows = read_files(spark, path, files, schema).where(in_box("lat", "lon", *box))
        fixed = [F.lit(v).alias(c) for c, v in (("region_id", region_id), ("region_code", code))]
        sizes = [F.lit(v).cast("bigint").alias(c) for c, v in (("n_files", n_files), ("n_files_read", len(files)))]
        out = out.unionByName(rows.agg(F.count(F.lit(1)).alias("n_elements")).select(*fixed, "n_elements", *sizes))
    return out
