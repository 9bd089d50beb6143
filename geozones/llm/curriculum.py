"""Mixing sources to target weights along a training curriculum.

Every source gets a share of the training tokens by weight.  Its weight may move
over time: integrating the schedule gives the tokens demanded up to any moment,
and inverting that tells when each document is due.  Documents are then sorted
by that moment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geozones.llm.row_keys import KEY, row_key, with_rows_of
from geozones.session import materialise

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: How far each weight falls (positive) or rises over training: 0.5 starts at 1.5 and ends at 0.5 times its mean.
RAMPS = (0.5, 0.0, -0.5)
#: No source is repeated more often than this.
MOST_PASSES = 3
_BUCKET_ROWS = 4096


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[float] = RAMPS, most: int = MOST_PASSES
) -> DataFrame:
    """source, source_no, n_docs, source_size, ramp, target: how many words each source gives.

    Targets share the size of all sources by weight.  A source's target stops at
    `most` times its size and the excess goes to the others by weight, until none
    is above: with sources ordered by how early they fill up, the common level is
    that of the first source that does not.  The windows run over one row a source.
    """
    pick = lambda values: F.element_at(F.array(*map(F.lit, map(float, values))), F.col("source_no") % len(values) + 1)
    sources = (
        sizes.groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumns({"weight": pick(weights), "ramp": pick(ramps), "cap": F.col("source_size") * float(most)})
    )
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.col("full")) / F.col("open")
    return (
        sources.withColumns(
            {
                "full": F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
                "open": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
                "turn": F.row_number().over(order),
            }
        )
        .withColumn("level", level)
        .withColumn("turn", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("turn")))
        .withColumn("level", F.min_by("level", "turn").over(every))
        .withColumn("target", F.least(F.col("cap"), F.col("level") * F.col("weight")))
        .select("source", "source_no", "n_docs", "source_size", "ramp", "target")
    )


def due_time(share: Column, ramp: Column) -> Column:
    """When `share` of a source's tokens is used up, from 0 to 1.

    With a weight of 1 + ramp * (1 - 2t) the tokens used by t are
    (1 + ramp) * t - ramp * t^2 of all; this solves for t.
    """
    top = 1 + ramp
    root = F.sqrt(F.greatest(top * top - 4 * ramp * share, F.lit(0.0)))
    return F.when(ramp == 0, share).otherwise(2 * share / (top + root))


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    ramps: Sequence[float] = RAMPS,
    most: int = MOST_PASSES,
) -> DataFrame:
    """id, size, source_size, target, taken, due and the row keys: one row per input row.

    A source's documents lie in a fixed random order on a line as long as its
    words; its target covers the line from the start, once or several times.  A
    document is taken as often as its middle is covered, so each source misses its
    target by less than a document.  `due` lists the moment of each copy.  Null
    texts have no words; rows without a source form one source, the last.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+"))
    sizes = materialise(
        docs.select(
            F.col(id_col), *row_key(id_col, text_col), F.col(source_col).alias("source"), words.cast("long").alias("size")
        )
    )
    sources = materialise(source_targets(sizes, weights, ramps, most))
    # The line's order: spread ids evenly, then cut the line into buckets that one task can sum up.
    place = (F.xxhash64("doc_key", "text_key") / F.lit(2.0**64)) + 0.5
    buckets = F.ceil(F.col("n_docs") / _BUCKET_ROWS)
    placed = (
        sizes.withColumnRenamed("source", "_source")
        .join(sources, F.col("_source").eqNullSafe(F.col("source")))
        .drop("source", "_source")
        .withColumn("place", place)
        .withColumn("bucket", F.least(F.floor(F.col("place") * buckets), buckets - 1))
    )
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("source_no", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_start"))
    )
    inside = (
        Window.partitionBy("source_no", "bucket")
        .orderBy("place", *KEY)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = F.col("bucket_start") + F.col("inside") - F.col("size")
    covered = (F.col("target") - F.col("start") - F.col("size") / 2) / F.col("source_size")
    copies = F.when(F.col("source_size") > 0, F.least(F.greatest(F.floor(covered) + 1, F.lit(0)), F.lit(most)))
    offsets = F.filter(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: k < F.col("copies"))
    share = lambda k: F.least((k * F.col("source_size") + F.col("start")) / F.col("target"), F.lit(1.0))
    return (
        placed.withColumn("inside", F.sum("size").over(inside))
        .join(starts, ["source_no", "bucket"])
        .withColumn("start", start)
        .withColumn("copies", F.coalesce(copies, F.lit(0)))
        .select(
            id_col,
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            F.transform(offsets, lambda k: due_time(share(k), F.col("ramp"))).alias("due"),
            *KEY,
        )
    )


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows that the mix takes, repeated as often as it takes them, in training order.

    Columns are those of `docs`.  Rows repeated with the same id and text are
    taken as often as the first of them.
    """
    plan = plan_mix(docs, id_col, text_col, source_col).where("size(due) > 0")
    due = plan.groupBy(*KEY).agg(F.min("due").alias("_due"))
    taken = with_rows_of(docs, due, id_col, text_col, "inner")
    return taken.withColumn("_due", F.explode("_due")).orderBy("_due", id_col).drop("_due")
