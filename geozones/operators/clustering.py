"""Reproducible distributed k-means and cluster diagnostics.

Deterministic method (the default):

1. Positions become integers in 1e-7 degree units, and identical positions are
   merged into one weighted row (map-side first, so a position repeated a
   billion times is one row).  That table is cached for the fit.
2. Farthest-first start: the smallest (lat, lon) point, then repeatedly the
   point farthest from its nearest chosen centre, ties to the smallest
   (lat, lon), until k centres or a zero distance.  Each step is one global
   max-aggregate.
3. Lloyd passes: every point goes to the nearest centre (ties to the lower id);
   each centre moves to the integer sum of its members divided by their count.
   Each pass is one grouped aggregate whose shuffle carries at most k rows per
   partition.  Integer sums make the result independent of row order and
   partitioning.  A centre without members stays.  Stops when nothing moves.

Only the k centres ever reach the driver.  Several independent fits (one per
district, or one per k of a sweep) run in the same passes when the points carry
a group column, or a list of all the groups that they belong to; their centres
travel with each pass, and its tasks compare whole Arrow batches with them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geozones.functions.geo import UNITS_PER_DEGREE, to_units
from geozones.operators import nearest_centres
from geozones.operators.nearest_centres import FARTHEST, SUMS, GroupCentres, cluster_sums, farthest_positions, nearest_of_groups
from geozones.session import write_table

# The functions of a pass travel with it, so a fit also runs where executors don't have this package.
cloudpickle.register_pickle_by_value(nearest_centres)

# Largest centre table (groups x k) that is broadcast to the points.
MAX_BROADCAST_CENTRES = 200_000
# Largest number of centres (groups x k) that travel within a pass's function; more are broadcast.
MAX_LITERAL_CENTRES = 20_000
# Weighted positions that one task of a pass takes at least.
_TASK_ROWS = 10_000
_GROUP = "_g"
# Large whole numbers are summed as two parts, the lower of so many bits, so that neither sum overflows.
_LOW_BITS = 20

CENTRES_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)


def _weighted_units(points: DataFrame, lat: str, lon: str, group: str | None) -> DataFrame:
    g = F.col(group) if group else F.lit(0)
    return (
        points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .select(g.alias(_GROUP), to_units(lat).alias("u"), to_units(lon).alias("v"))
        .groupBy(_GROUP, "u", "v")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def _exact_sum(value: Column) -> Column:
    """struct(high, low), the sum of 64-bit integers in two parts; see `_whole`."""
    low = value.bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return F.struct(F.sum(F.shiftright(value, _LOW_BITS)).alias("high"), F.sum(low).alias("low"))


def _whole(parts) -> int:
    return (parts["high"] << _LOW_BITS) + parts["low"]


def _sq(u: Column, v: Column, cu, cv) -> Column:
    du = u.cast("double") - (cu if isinstance(cu, Column) else F.lit(float(cu)))
    dv = v.cast("double") - (cv if isinstance(cv, Column) else F.lit(float(cv)))
    return du * du + dv * dv


def _double_sql(x: float) -> str:
    """Exact SQL double literal (shortest round-trip text with the D suffix)."""
    return f"{float(x)!r}D"


def _centre_array(centres: list[tuple[float, float]]) -> Column:
    """Centres as one array-of-struct literal, built JVM-side from one SQL expression.

    Spark passes a complex literal to generated code by reference, so passes with
    new centre values reuse the compiled code instead of compiling it again.
    """
    items = ", ".join(
        f"named_struct('id', {i}, 'u', {_double_sql(cu)}, 'v', {_double_sql(cv)})" for i, (cu, cv) in enumerate(centres)
    )
    return F.expr(f"array({items})")


def _nearest_in(cs: Column, lat: Column | str, lon: Column | str) -> Column:
    """struct(d, id) of the nearest of the centres `cs` (id, u, v); ties to the lower id.

    The position is bound to a variable, so that it is rounded once and not once a centre.
    """
    place = F.struct(to_units(lat).alias("u"), to_units(lon).alias("v"))
    return F.transform(
        F.array(place),
        lambda p: F.array_min(
            F.transform(cs, lambda c: F.struct(_sq(p["u"], p["v"], c["u"], c["v"]).alias("d"), c["id"].alias("id")))
        ),
    )[0]


def _sq_py(u: float, v: float, cu: float, cv: float) -> float:
    """The same double arithmetic as `_sq`, in the same order."""
    du = float(u) - float(cu)
    dv = float(v) - float(cv)
    return du * du + dv * dv


def _extend_from_candidates(cands: list, limit: int, centres: list, k: int) -> bool:
    """Add as many farthest-first centres as one pass's top candidates prove.

    `cands` holds the `limit` points farthest from their nearest centre, as
    [distance, u, v].  Adding a centre only lowers distances, so while the best
    updated candidate is strictly farther than the last candidate's old distance
    no point outside the list can beat it, and the step is exact.  The first
    candidate is the farthest point itself, ties included, so every pass adds at
    least one centre.  Returns True
    when the group is finished (k centres, or no point left away from a centre).
    """
    complete = len(cands) < limit
    bound = min((c[0] for c in cands), default=0.0)
    proven = True
    while True:
        if not cands:
            return True
        best = max(cands, key=lambda c: (c[0], -c[1], -c[2]))
        if best[0] == 0:
            return True
        if not (complete or proven or best[0] > bound):
            return False
        proven = False
        cu, cv = best[1], best[2]
        centres.append((cu, cv))
        if len(centres) >= k:
            return True
        for c in cands:
            c[0] = min(c[0], _sq_py(c[1], c[2], cu, cv))


class _Fitter:
    """Holds the cached weighted points and runs passes for every active group."""

    # Candidates returned per farthest-first pass, shared among the active groups.
    TOP_CANDIDATES = 2048
    # Spark cuts a ranked group within each partition, before its shuffle, up to this rank.
    MOST_RANKS = 1000

    def __init__(self, wp: DataFrame, grouped: bool = True, groups: list | None = None):
        self.wp = wp.coalesce(1 + wp.count() // _TASK_ROWS)
        self.spark: SparkSession = wp.sparkSession
        listed = isinstance(wp.schema[_GROUP].dataType, T.ArrayType)
        self.spread = wp.withColumn(_GROUP, F.explode(_GROUP)) if listed else wp
        if groups is not None:
            self.groups = groups
        elif grouped:
            self.groups = [r[0] for r in self.spread.select(_GROUP).distinct().collect()]
        else:
            self.groups = [0] if not wp.isEmpty() else []
        self.single = len(self.groups) == 1

    def _centres_of(self, centres: dict, active: set) -> tuple[list, Callable[[], GroupCentres]]:
        """The active groups in order, and how a task gets at their centres."""
        own = {g: centres[g] for g in self.groups if g in active}
        if sum(map(len, own.values())) <= MAX_LITERAL_CENTRES:
            return list(own), lambda: GroupCentres(own)
        sent = self.spark.sparkContext.broadcast(own)
        return list(own), lambda: GroupCentres(sent.value)

    def initial_centres(self, k_of: dict) -> dict:
        firsts = self.spread.groupBy(_GROUP).agg(F.min(F.struct("u", "v")).alias("m")).collect()
        centres = {r[_GROUP]: [(r["m"]["u"], r["m"]["v"])] for r in firsts}
        active = {g for g in centres if k_of[g] > 1}
        while active:
            limit = self.TOP_CANDIDATES
            if not self.single:
                limit = min(self.MOST_RANKS, max(64, self.TOP_CANDIDATES // len(active)))
            groups, held = self._centres_of(centres, active)
            far = self.wp.select(_GROUP, "u", "v").mapInArrow(farthest_positions(held, _GROUP, limit), FARTHEST)
            order = [F.col("d").desc(), F.col("u"), F.col("v")]
            if self.single:
                top = far.orderBy(*order).limit(limit)
            else:
                rank = F.row_number().over(Window.partitionBy("place").orderBy(*order))
                top = far.withColumn("_r", rank).where(F.col("_r") <= limit)
            cands: dict = {g: [] for g in active}
            for r in top.collect():
                cands[groups[r["place"]]].append([r["d"], r["u"], r["v"]])
            for g in list(active):
                if _extend_from_candidates(cands[g], limit, centres[g], k_of[g]):
                    active.discard(g)
        return centres

    def lloyd(self, centres: dict, max_iter: int, tol_units: float = 0.0) -> dict:
        """Lloyd passes; exact integer sums, centre = sum / count rounded once to double.

        A group stops when no centre moves, or when every centre moves less than
        `tol_units` (Euclidean, in 1e-7 degree units).
        """
        valued = self.wp.select(
            _GROUP, "u", "v", "w", (F.col("u") * F.col("w")).alias("uw"), (F.col("v") * F.col("w")).alias("vw")
        )
        active = set(centres)
        for _ in range(max_iter):
            if not active:
                break
            groups, held = self._centres_of(centres, active)
            sums = valued.mapInArrow(cluster_sums(held, _GROUP), SUMS).groupBy("place", "c")
            sums = sums.agg(_exact_sum(F.col("su")).alias("su"), _exact_sum(F.col("sv")).alias("sv"), F.sum("n").alias("n"))
            moved = {g: list(centres[g]) for g in active}
            for r in sums.collect():
                n = r["n"]
                moved[groups[r["place"]]][r["c"]] = (float(Fraction(_whole(r["su"]), n)), float(Fraction(_whole(r["sv"]), n)))
            for g in list(active):
                shift = max(math.hypot(a[0] - b[0], a[1] - b[1]) for a, b in zip(moved[g], centres[g]))
                centres[g] = moved[g]
                if shift == 0 or shift < tol_units:
                    active.discard(g)
        return centres


def _centres_frame(spark: SparkSession, centres: dict, group: str | None, group_type=None) -> DataFrame:
    rows = [
        ((g,) if group else ()) + (i, cu / UNITS_PER_DEGREE, cv / UNITS_PER_DEGREE)
        for g, cs in centres.items()
        for i, (cu, cv) in enumerate(cs)
    ]
    fields = list(CENTRES_SCHEMA.fields)
    if group:
        fields = [T.StructField(group, group_type)] + fields
    return spark.createDataFrame(rows, T.StructType(fields))


def fit_centers(
    points: DataFrame,
    k: int = 20,
    max_iter: int = 300,
    lat: str = "latitude",
    lon: str = "longitude",
    method: str = "deterministic",
    seed: int = 42,
) -> DataFrame:
    """k-means centres: cluster, latitude, longitude (degrees).

    method='deterministic' (default) is reproducible across row orders and
    partitionings; every row counts, repeats included; fewer than k centres come
    back when there are fewer distinct positions, and no rows for no points.
    method='mllib' is the randomised scalable fit (see fit_centers_scalable).
    """
    if method == "mllib":
        return fit_centers_scalable(points, k, seed, lat, lon).select("cluster", "latitude", "longitude")
    if method != "deterministic":
        raise ValueError(f"unknown method {method!r}")
    return fit_centers_by_group(points, None, k, max_iter, lat, lon)


def _materialise(wp: DataFrame) -> DataFrame:
    """Cache the weighted positions for the passes.

    Their lineage is one aggregate over the points; callers whose points come
    from a long computation write those points to the shared folder first (see
    geozones.session.materialise), so a lost cache block is rebuilt cheaply.
    """
    return wp.persist(StorageLevel.MEMORY_AND_DISK)


def fit_centers_by_group(
    points: DataFrame,
    group: str | None,
    k: int | dict = 20,
    max_iter: int = 300,
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Independent reproducible fits for every value of `group`, run in shared passes.

    `k` may be one number or a dict from group value to k.  Output: [group,]
    cluster, latitude, longitude.
    """
    wp = _materialise(_weighted_units(points, lat, lon, group))
    try:
        centres = _fit(_Fitter(wp, grouped=group is not None), k, max_iter)
    finally:
        wp.unpersist()
    gtype = points.schema[group].dataType if group else None
    return _centres_frame(points.sparkSession, centres, group, gtype)


def _fit(fitter: _Fitter, k: int | dict, max_iter: int) -> dict:
    if not fitter.groups:
        return {}
    start = fitter.initial_centres({g: (k[g] if isinstance(k, dict) else k) for g in fitter.groups})
    return fitter.lloyd(start, max_iter)


def fit_centers_by_membership(
    points: DataFrame, groups: str, k: int = 20, max_iter: int = 300, lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """Like `fit_centers_by_group` for points that each belong to all groups listed in the array column `groups`.

    Points that share position and groups are merged and kept once; only the tasks of a
    pass spread them over their groups.  Output: `groups` (now one value), cluster, latitude, longitude.
    """
    merged = _materialise(_weighted_units(points, lat, lon, groups))
    try:
        centres = _fit(_Fitter(merged), k, max_iter)
    finally:
        merged.unpersist()
    return _centres_frame(points.sparkSession, centres, groups, points.schema[groups].dataType.elementType)


def _broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_CENTRES) -> DataFrame:
    """Broadcast hint only when the (small, per-cluster) table is measured to fit the bound."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def _collect_centres(centres: DataFrame, limit: int = MAX_BROADCAST_CENTRES) -> list:
    rows = centres.select("cluster", "latitude", "longitude").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} centres; assign with a grouped join instead")
    return sorted(rows, key=lambda r: r["cluster"])


def nearest_centre(centres: DataFrame, lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """Column: id of the nearest centre by squared distance in 1e-7 degree units.

    Ties go to the lower cluster id.  The (at most MAX_BROADCAST_CENTRES) centres
    are inlined as literals, so the expression is compiled with the projection.
    """
    rows = _collect_centres(centres)
    if not rows:
        return F.lit(None).cast("int")
    cs = _centre_array(
        [(r["latitude"] * UNITS_PER_DEGREE, r["longitude"] * UNITS_PER_DEGREE) for r in rows]
    )
    ids = F.array(*[F.lit(int(r["cluster"])) for r in rows])
    return F.element_at(ids, _nearest_in(cs, lat, lon)["id"] + 1).cast("int")


def assign_clusters(
    points: DataFrame, centres: DataFrame, lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """Points with `cluster`, the id of their nearest centre (no shuffle)."""
    return points.withColumn("cluster", nearest_centre(centres, lat, lon))


def assign_clusters_by_group(
    points: DataFrame, centres: DataFrame, group: str, lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """Grouped assignment: each point to the nearest centre of its own group."""
    cs = centres.groupBy(group).agg(
        F.collect_list(
            F.struct(
                F.col("cluster").alias("id"),
                (F.col("latitude") * UNITS_PER_DEGREE).alias("u"),
                (F.col("longitude") * UNITS_PER_DEGREE).alias("v"),
            )
        ).alias("_cs")
    )
    near = _nearest_in(F.col("_cs"), lat, lon)
    return points.join(_broadcast_if_small(cs), group, "left").withColumn("cluster", near["id"].cast("int")).drop("_cs")


def assign_clusters_by_membership(
    points: DataFrame, centres: DataFrame, groups: str, lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """Points with `cluster`, a list of the nearest centre in each group of the array column `groups`, in its order.

    `centres` is what `fit_centers_by_membership` gives.
    """
    own: dict = {}
    for r in centres.orderBy(groups, "cluster").collect():
        own.setdefault(r[groups], []).append((r["latitude"] * UNITS_PER_DEGREE, r["longitude"] * UNITS_PER_DEGREE))
    placed = points.select("*", to_units(lat).alias("u"), to_units(lon).alias("v"))
    schema = T.StructType([*points.schema.fields, T.StructField("cluster", T.ArrayType(T.IntegerType()))])
    return placed.mapInArrow(nearest_of_groups(lambda: GroupCentres(own), groups, "cluster"), schema)


def fit_centers_scalable(
    points: DataFrame,
    k: int = 20,
    seed: int = 42,
    lat: str = "latitude",
    lon: str = "longitude",
    tol_degrees: float = 1e-7,
    max_iter: int = 1000,
) -> DataFrame:
    """Randomised scalable k-means (k-means|| start, MLlib), then exact Lloyd polishing.

    MLlib's fit is not reproducible across partitionings.  Its centres are polished
    with the same exact passes as the deterministic method until every centre moves
    less than `tol_degrees`; empty centres are dropped and ids renumbered.
    Output: cluster, latitude, longitude, size.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    clean = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    spark = points.sparkSession
    empty = spark.createDataFrame([], T.StructType(list(CENTRES_SCHEMA.fields) + [T.StructField("size", T.LongType())]))
    n_distinct = clean.select(lat, lon).distinct().limit(k + 1).count()
    if n_distinct == 0:
        return empty
    vectors = VectorAssembler(inputCols=[lat, lon], outputCol="_features").transform(clean.select(lat, lon))
    model = KMeans(
        k=min(k, max(n_distinct, 2)), seed=seed, featuresCol="_features", maxIter=max_iter, tol=tol_degrees,
        initMode="k-means||",
    ).fit(vectors)
    start = [(float(c[0]) * UNITS_PER_DEGREE, float(c[1]) * UNITS_PER_DEGREE) for c in model.clusterCenters()]
    wp = _materialise(_weighted_units(clean, lat, lon, None))
    try:
        fitter = _Fitter(wp, grouped=False)
        centres = fitter.lloyd({fitter.groups[0]: start}, max_iter, tol_units=tol_degrees * UNITS_PER_DEGREE)
    finally:
        wp.unpersist()
    fitted = _centres_frame(spark, centres, None)
    sizes = assign_clusters(clean, fitted, lat, lon).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    kept = fitted.join(sizes, "cluster").withColumn(
        "cluster", (F.row_number().over(Window.orderBy("cluster")) - 1).cast("int")
    )
    return kept.select("cluster", "latitude", "longitude", "size")


def sampled_fit_centers(
    points: DataFrame,
    fraction: float = 0.1,
    seed: int = 42,
    k: int = 20,
    max_iter: int = 300,
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Fit on a Bernoulli sample of the points, then label every point.

    Sampling is the feature here: it trades exactness for a fit cost that does not
    grow with the input.  Falls back to all points when the sample is empty.
    """
    sample = points.sample(withReplacement=False, fraction=fraction, seed=seed)
    centres = fit_centers(sample, k, max_iter, lat, lon)
    if centres.isEmpty():
        centres = fit_centers(points, k, max_iter, lat, lon)
    return assign_clusters(points, centres, lat, lon)


def _cluster_stats(labelled: DataFrame, group: str, lat0: float, lon0: float, w: Column) -> DataFrame:
    x = F.col("latitude") - F.lit(lat0)
    y = F.col("longitude") - F.lit(lon0)
    return labelled.groupBy(group, "cluster").agg(
        F.sum(w).alias("n"),
        F.sum(w * x).alias("sx"),
        F.sum(w * y).alias("sy"),
        F.sum(w * (x * x + y * y)).alias("q"),
    )


def silhouette_by_group(labelled: DataFrame, group: str, weight: str | None = None) -> DataFrame:
    """Mean silhouette per group with squared Euclidean distance in degrees.

    A row counts as often as its `weight` says, once without one.

    The mean squared distance from a point p to the members of cluster c is
    (n_c |p|^2 - 2 p . S_c + Q_c) / n_c, so one aggregate per cluster replaces the
    pairwise sum; the point's own zero term drops out of its own cluster.
    Output: group, silhouette (null with fewer than two clusters).
    """
    ref = labelled.agg(F.min("latitude").alias("a"), F.min("longitude").alias("b")).first()
    if ref is None or ref["a"] is None:
        return labelled.select(group, F.lit(None).cast("double").alias("silhouette")).limit(0)
    lat0, lon0 = ref["a"], ref["b"]
    w = F.col(weight) if weight else F.lit(1)
    stats = _cluster_stats(labelled, group, lat0, lon0, w)
    per_group = stats.groupBy(group).agg(
        F.collect_list(F.struct("cluster", "n", "sx", "sy", "q")).alias("_st"), F.count(F.lit(1)).alias("_m")
    )
    x = F.col("latitude") - F.lit(lat0)
    y = F.col("longitude") - F.lit(lon0)
    pts = labelled.join(_broadcast_if_small(per_group), group).select(
        group, "cluster", "_st", "_m", x.alias("x"), y.alias("y"), w.alias("_w")
    )

    def total_sq(s):
        t = s["n"] * (F.col("x") * F.col("x") + F.col("y") * F.col("y")) - F.lit(2.0) * (
            F.col("x") * s["sx"] + F.col("y") * s["sy"]
        ) + s["q"]
        return F.greatest(t, F.lit(0.0))

    own = F.filter("_st", lambda s: s["cluster"] == F.col("cluster"))[0]
    others = F.filter("_st", lambda s: s["cluster"] != F.col("cluster"))
    a = F.when(own["n"] > 1, total_sq(own) / (own["n"] - 1))
    b = F.array_min(F.transform(others, lambda s: total_sq(s) / s["n"]))
    s = (
        F.when(own["n"] <= 1, F.lit(0.0))
        .when(F.greatest(a, b) == 0, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return (
        pts.select(group, "_m", "_w", s.alias("s"))
        .groupBy(group)
        .agg(F.when(F.max("_m") >= 2, F.sum(F.col("_w") * F.col("s")) / F.sum("_w")).alias("silhouette"))
    )


def sweep_k(
    points: DataFrame,
    ks=(5, 10, 15, 20, 25, 30),
    max_iter: int = 300,
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Fit every k in one set of shared passes and score it.

    Equal positions are merged before they are copied for each k, and the start for the largest k
    holds that of every smaller one.  Output: k, n_clusters, inertia (degrees squared), silhouette,
    is_best (highest silhouette, ties to the smaller k).
    """
    ks = sorted({int(k) for k in ks})
    merged = write_table(_weighted_units(points, lat, lon, None))
    listed = merged.withColumn(_GROUP, F.array(*[F.lit(k) for k in ks]))
    replicated = listed.withColumn(_GROUP, F.explode(_GROUP))
    single = _Fitter(merged, grouped=False)
    start = single.initial_centres({0: max(ks)})[0] if single.groups else []
    fitted = _Fitter(listed, groups=ks).lloyd({k: start[:k] for k in ks}, max_iter) if start else {}
    centres = _centres_frame(points.sparkSession, fitted, "k", T.IntegerType())
    positions = replicated.select(
        F.col(_GROUP).alias("k"),
        (F.col("u") / UNITS_PER_DEGREE).alias("latitude"),
        (F.col("v") / UNITS_PER_DEGREE).alias("longitude"),
        "w",
    )
    labelled = assign_clusters_by_group(positions, centres, "k")
    with_centre = labelled.join(
        _broadcast_if_small(centres.withColumnRenamed("latitude", "clat").withColumnRenamed("longitude", "clon")),
        ["k", "cluster"],
    )
    dx = F.col("latitude") - F.col("clat")
    dy = F.col("longitude") - F.col("clon")
    inertia = with_centre.groupBy("k").agg(F.sum(F.col("w") * (dx * dx + dy * dy)).alias("inertia"))
    n_clusters = centres.groupBy("k").agg(F.count(F.lit(1)).cast("int").alias("n_clusters"))
    sil = silhouette_by_group(labelled, "k", "w")
    ks_df = points.sparkSession.createDataFrame([(k,) for k in ks], "k int")
    scored = (
        ks_df.join(n_clusters, "k", "left")
        .join(inertia, "k", "left")
        .join(sil, "k", "left")
        .select(
            "k",
            F.coalesce("n_clusters", F.lit(0)).alias("n_clusters"),
            F.coalesce("inertia", F.lit(0.0)).alias("inertia"),
            "silhouette",
        )
    )
    best = F.row_number().over(Window.orderBy(F.col("silhouette").desc_nulls_last(), F.col("k")))
    return scored.withColumn("is_best", best == 1)


def cluster_spread(labelled: DataFrame, centres: DataFrame) -> DataFrame:
    """Compactness per non-empty cluster: size, inertia, mean/max distance, extent."""
    c = F.broadcast(centres.select("cluster", F.col("latitude").alias("clat"), F.col("longitude").alias("clon")))
    d2 = F.pow(F.col("latitude") - F.col("clat"), 2) + F.pow(F.col("longitude") - F.col("clon"), 2)
    return (
        labelled.join(c, "cluster")
        .withColumn("_d2", d2)
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.sum("_d2").alias("inertia"),
            F.avg(F.sqrt("_d2")).alias("mean_dist"),
            F.max(F.sqrt("_d2")).alias("max_dist"),
            F.min("latitude").alias("min_lat"),
            F.max("latitude").alias("max_lat"),
            F.min("longitude").alias("min_lon"),
            F.max("longitude").alias("max_lon"),
        )
    )


def cluster_outliers(
    labelled: DataFrame, centres: DataFrame, spread: DataFrame, factor: float = 3.0
) -> DataFrame:
    """Points farther than `factor` x their cluster's mean distance from the centre.

    Output: element_id, cluster, dist, ratio, rank (1 = farthest, ties to the
    smaller element_id).
    """
    c = F.broadcast(
        centres.select("cluster", F.col("latitude").alias("clat"), F.col("longitude").alias("clon")).join(
            spread.select("cluster", "mean_dist"), "cluster"
        )
    )
    dist = F.sqrt(F.pow(F.col("latitude") - F.col("clat"), 2) + F.pow(F.col("longitude") - F.col("clon"), 2))
    far = (
        labelled.join(c, "cluster")
        .withColumn("dist", dist)
        .where((F.col("mean_dist") > 0) & (F.col("dist") > F.lit(factor) * F.col("mean_dist")))
        .withColumn("ratio", F.col("dist") / F.col("mean_dist"))
    )
    from geozones.operators.ranking import row_number_within

    ranked = row_number_within(
        far.select("element_id", "cluster", "dist", "ratio"), "cluster", [F.col("dist").desc(), F.col("element_id")]
    )
    return ranked.select("element_id", "cluster", "dist", "ratio", "rank")
