"""Which junctions look as if they had traffic signals, learned from those that do.

A junction is described by the roads that meet there and by how dense the network is around it,
never by its own tags.  Each junction's score comes from a model fitted on the others: junctions
are dealt into folds by a hash of their id, and each fold is scored by the model of the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.functions.geo import tile_x, tile_y

#: Road classes told apart, from the most to the least important.
ROAD_CLASSES = ("motorway", "trunk", "primary", "secondary", "tertiary", "unclassified", "residential", "service")
#: Zoom levels of the cells in which junctions are counted.
ZOOMS = (10, 12, 14, 16)
FOLDS = 5
_INPUTS = ["ways", *[f"meets_{c}" for c in ROAD_CLASSES], *[f"near_{z}" for z in ZOOMS]]


def describe_junctions(junctions: DataFrame, roads: DataFrame) -> DataFrame:
    """node_id, label and the model's inputs.

    `junctions` has node_id, lat, lon, n_ways and is_signal, `roads` highway and node_refs.
    """
    at = roads.select(F.trim(F.lower("highway")).alias("highway"), F.explode(F.array_distinct("node_refs")).alias("node_id"))
    meets = [F.count(F.when(F.col("highway") == c, 1)).cast("double").alias(f"meets_{c}") for c in ROAD_CLASSES]
    found = junctions.join(at.groupBy("node_id").agg(*meets), "node_id", "left")
    for zoom in ZOOMS:
        x, y = tile_x("lon", zoom).alias("x"), tile_y("lat", zoom).alias("y")
        near = junctions.groupBy(x, y).agg(F.log1p(F.count(F.lit(1))).alias(f"near_{zoom}"))
        found = found.withColumns({"x": x, "y": y}).join(near, ["x", "y"]).drop("x", "y")
    ways = F.log1p("n_ways").alias("ways")
    return found.select("node_id", F.col("is_signal").cast("double").alias("label"), ways, *_INPUTS[1:]).fillna(0.0)


def fit_need_model(described: DataFrame) -> PipelineModel:
    """A logistic model of whether a described junction has a signal; save it with its `write` method."""
    inputs = VectorAssembler(inputCols=_INPUTS, outputCol="inputs")
    return Pipeline(stages=[inputs, LogisticRegression(featuresCol="inputs", regParam=1e-3, maxIter=50)]).fit(described)


def score_junctions(model: PipelineModel, described: DataFrame) -> DataFrame:
    """node_id, label and score, the probability of a signal."""
    score = F.get(vector_to_array("probability"), 1).alias("score")
    return model.transform(described).select("node_id", "label", score)


def score_out_of_fold(described: DataFrame, folds: int = FOLDS) -> DataFrame:
    """node_id, label and score of every junction, each from the model of the other folds.

    Where the other folds hold no junction there is nothing to learn from, and the score is 0.5.
    """
    fold = F.pmod(F.xxhash64("node_id"), F.lit(folds))
    scored = None
    for k in range(folds):
        train, rest = described.where(fold != k), described.where(fold == k)
        known = not train.isEmpty()
        part = score_junctions(fit_need_model(train), rest) if known else rest.select("node_id", "label", F.lit(0.5).alias("score"))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def score_quality(scored: DataFrame) -> DataFrame:
    """One row: n_junctions, ranked_right (share of signal and other pairs in the right order), log_loss, base_log_loss.

    base_log_loss is that of giving every junction the overall share of signals.
    """
    p = F.least(F.greatest("score", F.lit(1e-6)), F.lit(1 - 1e-6))
    loss = -F.avg(F.when(F.col("label") == 1, F.log(p)).otherwise(F.log(1 - p)))
    share = F.least(F.greatest(F.avg("label"), F.lit(1e-6)), F.lit(1 - 1e-6))
    base = -(F.avg("label") * F.log(share) + (1 - F.avg("label")) * F.log(1 - share))
    ranked = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored) if not scored.isEmpty() else None
    ranked = F.lit(ranked).cast("double").alias("ranked_right")
    return scored.agg(F.count(F.lit(1)).alias("n_junctions"), loss.alias("log_loss"), base.alias("base_log_loss")).select("*", ranked)
