"""Raw extract documents: classify, parse with a declared schema, quarantine the rest.

A landed body is readable when the fetch succeeded (status null or 200) and the
body is one JSON object with an `elements` array, or becomes one when read as
Python literal notation (single quotes, None, True, False), which is how some
fetches were stored.  Anything after that object makes a body unreadable; an odd
field does not, it is converted where it can be and null where not.  The JSON
reader runs in the JVM for every row; only bodies that it rejects are handed, in
Arrow batches, to a small Python helper that re-emits JSON for the same schema.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geozones.session import write_table
from geozones.sources.schemas import DOCUMENT, ELEMENTS

_CORRUPT = "_corrupt_record"
# A body is read as the middle one of three array entries.  Those around it carry the body's own
# hash, so no text inside the body can stand in for them, and nothing can follow the body unseen.
_FENCE = "_fence"
_WRAPPED = T.StructType(
    [
        T.StructField("docs", T.ArrayType(T.StructType([*DOCUMENT.fields, T.StructField(_FENCE, T.LongType())]))),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}

# Reasons a landed document is set aside.
HTTP_ERROR = "http_error"
NO_ELEMENTS = "no_elements"
UNREADABLE = "unreadable"
READABLE = "ok"

_NORMALISED = T.StructType([T.StructField("state", T.StringType()), T.StructField("json", T.StringType())])


def _body_normaliser():
    """Pandas UDF: (state, JSON text of the elements) of each body that is not null.

    Built as a closure so Spark ships it to executors by value.
    """
    readable, no_elements, unreadable = READABLE, NO_ELEMENTS, UNREADABLE

    def whole(value):
        """A 64-bit integer, also from "12" or 12.0; else None."""
        try:
            number = int(value) if isinstance(value, (int, str)) else int(value) if value == int(value) else None
        except (TypeError, ValueError, OverflowError):
            return None
        return number if number is not None and -(2**63) <= number < 2**63 else None

    def real(value):
        try:
            return float(value)
        except (TypeError, ValueError, OverflowError):
            return None

    def text(value):
        import json

        return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False, default=str)

    def element(e):
        """The declared fields of one array entry; an entry that is no object has none."""
        if not isinstance(e, dict):
            return None
        nodes, tags = e.get("nodes"), e.get("tags")
        return {
            "type": text(e.get("type")),
            "id": whole(e.get("id")),
            "lat": real(e.get("lat")),
            "lon": real(e.get("lon")),
            "nodes": [whole(n) for n in nodes] if isinstance(nodes, list) else None,
            "tags": {text(k): text(v) for k, v in tags.items() if k is not None} if isinstance(tags, dict) else None,
        }

    def one(body):
        import ast
        import json

        if body is None:
            return None, None
        try:
            obj = json.loads(body)
        except (ValueError, RecursionError):
            try:
                obj = ast.literal_eval(body.strip())
            except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
                return unreadable, None
        if not isinstance(obj, dict):
            return unreadable, None
        elements = obj.get("elements")
        if not isinstance(elements, list):
            return no_elements, None
        return readable, json.dumps([element(e) for e in elements], ensure_ascii=False)

    def normalise(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(b) for b in bodies], columns=["state", "json"])

    return F.pandas_udf(normalise, _NORMALISED)


def parse_body(body: Column) -> Column:
    """`body` parsed between its fences; see `whole_document`."""
    around = F.concat(F.lit(f'{{"{_FENCE}":'), F.xxhash64(body).cast("string"), F.lit("}"))
    return F.from_json(F.concat(F.lit('{"docs":['), around, F.lit(","), body, F.lit(","), around, F.lit("]}")), _WRAPPED, _PARSE_OPTIONS)


def whole_document(parsed: Column, body: Column) -> tuple[Column, Column]:
    """(document, whether `body` is that document in the declared types and nothing else) of `parse_body`."""
    docs, fence = parsed["docs"], F.xxhash64(body)
    fenced = (F.size(docs) == 3) & (F.get(docs, 0)[_FENCE] == fence) & (F.get(docs, 2)[_FENCE] == fence)
    document = F.get(docs, 1)
    return document, F.coalesce(fenced & document.isNotNull() & parsed[_CORRUPT].isNull(), F.lit(False))


def _one_per_id(raw: DataFrame) -> DataFrame:
    """`raw` with one row per doc_id.  Only bodies of ids that were landed repeatedly are shuffled."""
    repeated = write_table(raw.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"))
    key = raw["doc_id"].eqNullSafe(repeated["doc_id"])
    return raw.join(repeated, key, "left_anti").unionByName(
        raw.join(repeated, key, "left_semi").dropDuplicates(["doc_id"])
    )


def classify_extract_docs(raw: DataFrame) -> DataFrame:
    """One row per doc_id with its parse outcome.

    Columns: doc_id, object_path, region_code, fetched_at, http_status,
    content_type, body, status ('ok' or a quarantine reason), elements (null
    unless status is 'ok'), and any others of `raw`.  Copies landed under one doc_id count once.
    """
    fetched = F.col("http_status").isNull() | (F.col("http_status") == 200)
    body = F.when(fetched, F.col("body"))
    parsed = _one_per_id(raw).withColumn("_j", parse_body(body))
    found, clean = whole_document(F.col("_j"), F.col("body"))
    again = F.when(fetched & ~clean, F.coalesce("body", F.lit("")))
    status = (
        F.when(~fetched, F.lit(HTTP_ERROR))
        .when(F.col("_n.state").isNotNull(), F.col("_n.state"))
        .when(found["elements"].isNotNull(), F.lit(READABLE))
        .otherwise(F.lit(NO_ELEMENTS))
    )
    elements = F.when(F.col("_n.state").isNotNull(), F.from_json("_n.json", ELEMENTS)).when(
        fetched, found["elements"]
    )
    # As output of a generator, the outcome is filtered where it stands; Spark would else parse anew for the filter.
    outcome = F.inline(F.array(F.struct(status.alias("status"), elements.alias("elements"))))
    return parsed.withColumn("_n", _body_normaliser()(again)).select(*raw.columns, outcome)


def write_classified(raw: DataFrame) -> DataFrame:
    """`classify_extract_docs`, written once for jobs that use both outcomes; readable documents keep no body."""
    classified = classify_extract_docs(raw)
    return write_table(classified.withColumn("body", F.when(F.col("status") != READABLE, F.col("body"))))


def readable_docs(classified: DataFrame) -> DataFrame:
    """Readable documents: doc_id, object_path, fetched_at, elements."""
    return classified.where(F.col("status") == READABLE).select("doc_id", "object_path", "fetched_at", "elements")


def quarantined_docs(classified: DataFrame, with_body: bool = False) -> DataFrame:
    """Unreadable documents with the reason: doc_id, object_path, http_status, reason[, body]."""
    cols = ["doc_id", "object_path", "http_status", F.col("status").alias("reason")]
    if with_body:
        cols += ["region_code", "fetched_at", "content_type", "body"]
    return classified.where(F.col("status") != READABLE).select(*cols)


def read_extract_docs(raw: DataFrame) -> DataFrame:
    """Readable landed documents, parsed with the declared element schema."""
    return readable_docs(classify_extract_docs(raw))


def quarantine_extract_docs(raw: DataFrame) -> DataFrame:
    """Landed documents that cannot be read, with the reason, for refetching."""
    return quarantined_docs(classify_extract_docs(raw))
