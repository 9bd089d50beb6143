"""Row numbers within groups match a window's, also for a hot group full of ties."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from geozones.operators.ranking import row_number_within


def test_matches_window_with_hot_group(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.randint(0, 5), float(rnd.randint(0, 50))) for i in range(3000)]
    rows += [(10_000 + i, 7, 1.0) for i in range(1500)]  # one group, one value: a third of the rows
    df = spark.createDataFrame(rows, "id long, g int, d double").repartition(6)
    order = [F.col("d").desc(), F.col("id")]
    got = {(r.id, r.rank) for r in row_number_within(df, "g", order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r.id, r.rank) for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want
