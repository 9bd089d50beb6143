"""The fields that raw document elements really carry, against the declared schema."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.sources.extracts import READABLE, classify_extract_docs

#: How a value of each declared field may be written.
DECLARED_KINDS = {
    "type": ["string"],
    "id": ["integer"],
    "lat": ["integer", "decimal"],
    "lon": ["integer", "decimal"],
    "nodes": ["array"],
    "tags": ["object"],
}


def _field_counter():
    """Arrow function: elements and documents by field and kind of each batch of bodies.

    Built as a closure so Spark ships it to executors by value.
    """
    import ast
    import json
    from collections import Counter

    names = {"true": True, "false": False, "null": None, "NaN": 0.0, "Infinity": 0.0}

    class Constants(ast.NodeTransformer):
        """The JSON reader also takes single quotes around JSON's own constants."""

        def visit_Name(self, node):
            return ast.Constant(names[node.id]) if node.id in names else node

    def read(body: str):
        try:
            return json.loads(body)
        except ValueError:
            return ast.literal_eval(Constants().visit(ast.parse(body.strip(), mode="eval")))

    def kind(value) -> str:
        if value is None:
            return "null"
        for types, name in (
            (bool, "boolean"),
            (int, "integer"),
            ((float, complex), "decimal"),
            (dict, "object"),
            ((list, tuple, set), "array"),
        ):
            if isinstance(value, types):
                return name
        return "string"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_elements, n_docs = Counter(), Counter()
            for body in batch.column("body").to_pylist():
                found = Counter(
                    (str(field), kind(value))
                    for element in read(body)["elements"]
                    if isinstance(element, dict)
                    for field, value in element.items()
                )
                n_elements.update(found)
                n_docs.update(found.keys())
            rows = [(*key, n, n_docs[key]) for key, n in n_elements.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["field", "kind", "n_elements", "n_docs"])

    return count


def extract_field_profile(raw: DataFrame) -> DataFrame:
    """field, kind, n_elements, n_docs, fits: how often readable documents write a field in which way.

    kind is string, integer, decimal, boolean, object, array or null.  `fits` tells whether the
    declared schema takes such a value as it is; it is null for fields that the schema ignores.
    Spark's readers convert values and don't tell how they were written, so bodies are read in
    Arrow batches, and only counts leave a batch.
    """
    bodies = classify_extract_docs(raw).where(F.col("status") == READABLE).select("body")
    counted = bodies.mapInArrow(_field_counter(), "field string, kind string, n_elements bigint, n_docs bigint")
    fits = F.lit(None).cast("boolean")
    for field, kinds in DECLARED_KINDS.items():
        fits = F.when(F.col("field") == field, F.col("kind").isin(*kinds, "null")).otherwise(fits)
    sums = [F.sum(c).alias(c) for c in ("n_elements", "n_docs")]
    return counted.groupBy("field", "kind").agg(*sums).withColumn("fits", fits)
