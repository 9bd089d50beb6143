"""Exact deduplication by deterministic block naming.

Texts are cut into fixed-size blocks of UTF-8 bytes.  Equal blocks get one
name, then adjacent names are paired and each distinct pair is named again,
until every text is down to a single name.  A name says where its content stands
first, in three integers: the row's two keys and the place in the text.  So names stand
for whole contents, never for digests, and a task that is run again gives the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geozones.llm.row_keys import KEY, ROW, numbered, row_key
from geozones.session import materialise

#: Bytes per block.  Long enough to keep few rows per text, short enough to sort.
BLOCK_BYTES = 4096
#: Stands beside the last block of an odd number.
_NOTHING = "named_struct('doc_key', 0L, 'text_key', 0L, 'at', -1)"


def text_identities(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """doc_key, text_key, n_blocks, name: one row per distinct (id, text) pair.

    Two texts are equal exactly when (n_blocks, name) are equal.  A null text
    counts as empty; an empty text is one empty block.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    data = text.cast("binary")
    n_blocks = F.greatest(F.lit(1), F.ceil(F.octet_length(data) / block_bytes)).cast("int")
    blocks = docs.select(
        *row_key(id_col, text_col),
        n_blocks.alias("n_blocks"),
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), n_blocks - 1),
                lambda k: F.substring(data, k * block_bytes + 1, F.lit(block_bytes)),
            )
        ).alias("at", "content"),
    )
    level = materialise(
        _named(blocks, ["content"]).select(*KEY, "n_blocks", F.col("n_blocks").alias("n"), "at", "name")
    )
    done = []
    longest = level.agg(F.max("n")).first()[0] or 0
    while longest > 1:
        done.append(level.where("n = 1"))
        side = F.col("at") % 2
        pairs = (
            level.where("n > 1")
            .groupBy(*KEY, "n_blocks", "n", F.floor(F.col("at") / 2).cast("int").alias("half"))
            .agg(
                F.max(F.when(side == 0, F.col("name"))).alias("first"),
                F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.expr(_NOTHING)).alias("second"),
            )
        )
        level = materialise(
            _named(pairs.withColumnRenamed("half", "at"), ["first", "second"]).select(
                *KEY, "n_blocks", F.ceil(F.col("n") / 2).cast("int").alias("n"), "at", "name"
            )
        )
        longest = (longest + 1) // 2
    for part in done:
        level = level.unionByName(part)
    return level.select(*KEY, "n_blocks", "name").distinct()


def _named(rows: DataFrame, content: list[str]) -> DataFrame:
    """`rows` with `name`, which equal contents share and different ones never do.

    The name is the smallest place that holds the content.  The aggregation combines
    copies before its shuffle, and the join back has one row per content on one side,
    so a block that a third of all texts share can be split.
    """
    return rows.join(rows.groupBy(*content).agg(F.min(F.struct(*KEY, "at")).alias("name")), content)


def _judged(docs: DataFrame, id_col: str, text_col: str, block_bytes: int, row: Column) -> DataFrame:
    """The columns of `group_exact_copies` and the number `row`, by which one of several rows with the largest id stays."""
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    rows = docs.select(F.col(id_col), *row_key(id_col, text_col), digest.alias("text_sha256"), row.alias(ROW))
    named = materialise(rows.join(text_identities(docs, id_col, text_col, block_bytes), KEY))
    groups = named.groupBy("n_blocks", "name").agg(
        F.max(F.struct(F.col(id_col).alias("id"), F.col(ROW).alias("row"))).alias("keep"),
        F.count(F.lit(1)).alias("group_size"),
    )
    kept = F.col(ROW) == F.col("keep.row")
    return named.join(groups, ["n_blocks", "name"]).select(
        id_col, F.col("keep.id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256", *KEY, ROW
    )


def group_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """id, keep_id, group_size, kept, text_sha256 and the row keys: one row per input row.

    One row with the largest id of each group of equal texts stays, also where rows
    repeat that id; a null id stays only in a group without any other.  An empty
    table gives an empty result.
    """
    return _judged(docs, id_col, text_col, block_bytes, F.monotonically_increasing_id()).drop(ROW)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of `docs` for each distinct text, with all its columns."""
    rows = numbered(docs)
    dropped = _judged(rows, id_col, text_col, BLOCK_BYTES, F.col(ROW)).where("NOT kept").select(ROW)
    return rows.join(dropped, ROW, "left_anti").drop(ROW)
