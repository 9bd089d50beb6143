"""Declared schemas.  Every read names its schema, so no inference pass runs."""

from pyspark.sql import types as T

TAG_LIST = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)

OSM_ELEMENTS = T.StructType(
    [
        T.StructField("element_id", T.LongType()),
        T.StructField("element_type", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("visible", T.BooleanType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("node_refs", T.ArrayType(T.LongType())),
        T.StructField("tags", TAG_LIST),
        T.StructField("changeset_id", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

NODE_CHANGES = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("element_type", T.StringType()),
        T.StructField("element_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tags", TAG_LIST),
        T.StructField("changeset_id", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EXTRACT_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("object_path", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("admin_level", T.IntegerType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("west", T.DoubleType()),
        T.StructField("north", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
    ]
)

# One element of a raw extract document: the fields the analysis reads.
ELEMENT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("nodes", T.ArrayType(T.LongType())),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    ]
)
ELEMENTS = T.ArrayType(ELEMENT)

# A raw extract document.  Other top-level fields are metadata and are ignored.
DOCUMENT = T.StructType([T.StructField("elements", ELEMENTS)])
