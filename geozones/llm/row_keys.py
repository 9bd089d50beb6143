"""Join keys that find a row again without carrying its text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geozones.session import write_table

KEY = ["doc_key", "text_key"]
ROW = "_row"


def row_key(id_col: str, text_col: str) -> list[Column]:
    """doc_key, text_key: two 64-bit keys of a row, never null.

    Rows with a null id are told apart by their texts; rows repeated with the
    same id and text share one key.
    """
    return [
        F.xxhash64(F.col(id_col).isNull(), F.col(id_col)).alias("doc_key"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"),
    ]


def numbered(docs: DataFrame) -> DataFrame:
    """`docs` written once with a number of its own for each row, which tells rows repeated in full apart."""
    return write_table(docs.withColumn(ROW, F.monotonically_increasing_id()))


def with_rows_of(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str, how: str) -> DataFrame:
    """`docs` joined with `chosen` on the row keys; only the columns of `docs` and those new in `chosen` stay."""
    doc_key, text_key = row_key(id_col, text_col)
    keyed = docs.withColumns({"_doc_key": doc_key, "_text_key": text_key})
    renamed = chosen.withColumnsRenamed({"doc_key": "_doc_key", "text_key": "_text_key"})
    return keyed.join(renamed, ["_doc_key", "_text_key"], how).drop("_doc_key", "_text_key")
