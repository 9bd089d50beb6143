"""Distance searches between point sets without pairwise products.

Points are placed on a cubic grid over Earth-centred coordinates (metres).  The
straight-line distance never exceeds the great-circle distance, so two points
within r metres along the surface lie in the same or adjacent cells of a grid
of side r: one side is keyed by its cell, the other is sent to its 27
neighbouring cells, and an equi-join on the cell key produces only nearby
candidates, which the exact haversine test then filters.  Poles and the
antimeridian need no special case.

Nearest-neighbour search takes cells so small that they hold few targets; a query is settled
once its best candidate is no farther than the cell side (no unseen point can be closer).
Remote queries first look for any occupied cell, in cells that grow fourfold, then follow only
those cells down that can hold something nearer, so none meets all targets of a town.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.functions.geo import EARTH_RADIUS_M, haversine_m, unit_xyz_m
from geozones.session import write_table

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
_CELL = ["_cx", "_cy", "_cz"]
#: Targets that share a cell with a target, on average, when the search starts.
_CELL_TARGETS = 4.0
#: How much wider each next cell of the nearest-neighbour search is.
_GROWTH = 4
#: Metres by which a cell may lie beyond the best distance and still be searched, far above rounding.
_MARGIN_M = 1.0


def _cell(lat: str, lon: str, side_m: float):
    x, y, z = unit_xyz_m(lat, lon)
    s = F.lit(float(side_m))
    return F.floor(x / s), F.floor(y / s), F.floor(z / s)


def _keyed(df: DataFrame, lat: str, lon: str, side_m: float) -> DataFrame:
    cx, cy, cz = _cell(lat, lon, side_m)
    return df.withColumn("_cx", cx).withColumn("_cy", cy).withColumn("_cz", cz)


def _spread(df: DataFrame, lat: str, lon: str, side_m: float) -> DataFrame:
    cx, cy, cz = _cell(lat, lon, side_m)
    offs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in _OFFSETS])
    return df.select("*", F.explode(offs).alias("_o")).select(
        *[F.col(c) for c in df.columns],
        (cx + F.col("_o.a")).alias("_cx"),
        (cy + F.col("_o.b")).alias("_cy"),
        (cz + F.col("_o.c")).alias("_cz"),
    )


def _candidates(q: DataFrame, t: DataFrame, qa: str, qo: str, ta: str, to: str, side: float, spread_queries: bool) -> DataFrame:
    """Query/target rows sharing a cell key, one side sent to its 27 neighbouring cells.

    The smaller side is the one replicated, so the shuffle carries 27 copies of
    the fewer rows.
    """
    if spread_queries:
        left, right = _spread(q, qa, qo, side), _keyed(t, ta, to, side)
    else:
        left, right = _keyed(q, qa, qo, side), _spread(t, ta, to, side)
    return left.join(right, ["_cx", "_cy", "_cz"]).drop("_cx", "_cy", "_cz")


def pairs_within(
    queries: DataFrame,
    targets: DataFrame,
    radius_m: float,
    q_cols=("q_id", "q_lat", "q_lon"),
    t_cols=("t_id", "t_lat", "t_lon"),
    spread_queries: bool | None = None,
) -> DataFrame:
    """All (query, target) pairs with haversine distance <= radius_m.

    `queries` and `targets` carry (id, lat, lon) under the given column names.
    The side to replicate is the smaller one unless `spread_queries` says.
    Output: the query and target columns plus distance_m.
    """
    qi, qa, qo = q_cols
    ti, ta, to = t_cols
    side = max(float(radius_m), 1e-3)
    q = queries.select(qi, qa, qo)
    t = targets.select(ti, ta, to)
    if spread_queries is None:
        spread_queries = q.count() <= t.count()
    j = _candidates(q, t, qa, qo, ta, to, side, spread_queries).withColumn("distance_m", haversine_m(qa, qo, ta, to))
    return j.where(F.col("distance_m") <= F.lit(float(radius_m))).select(qi, qa, qo, ti, ta, to, "distance_m")


def _placed(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """`df` with its Earth-centred coordinates _x, _y, _z in metres."""
    return df.select("*", *[c.alias(n) for n, c in zip(("_x", "_y", "_z"), unit_xyz_m(lat, lon), strict=True)])


def _in_cells(df: DataFrame, side: float) -> DataFrame:
    return df.select("*", *[F.floor(F.col(n) / F.lit(side)).alias(c) for n, c in zip(("_x", "_y", "_z"), _CELL, strict=True)])


def _around(rows: DataFrame, *columns) -> DataFrame:
    """For every cell the list `_near` of `columns` of the rows in it and its 26 neighbours."""
    offsets = F.array(*[F.struct(*[F.lit(o).alias(c) for o, c in zip(offset, _CELL, strict=True)]) for offset in _OFFSETS])
    sent = rows.select(*_CELL, F.struct(*columns).alias("_row"), F.explode(offsets).alias("_o"))
    return sent.groupBy(*[(F.col(c) + F.col(f"_o.{c}")).alias(c) for c in _CELL]).agg(F.collect_list("_row").alias("_near"))


def _straight_m(point):
    """Straight-line distance of a row's own position to `point`."""
    return F.sqrt(sum((F.col(n) - point[n]) * (F.col(n) - point[n]) for n in ("_x", "_y", "_z")))


def _gap_m(cell, side: float):
    """Straight-line distance of a row's own position to the nearest corner, edge or face of `cell`."""
    gaps = [
        F.greatest(F.lit(0.0), cell[c] * F.lit(side) - F.col(n), F.col(n) - (cell[c] + 1) * F.lit(side))
        for n, c in zip(("_x", "_y", "_z"), _CELL, strict=True)
    ]
    return F.sqrt(sum(g * g for g in gaps))


def _start_side(targets: DataFrame, side: float) -> float:
    """`side` halved until a target shares its cell with few others, or cells are a metre wide."""
    while side > 1.0:
        n = _in_cells(targets, side).groupBy(*_CELL).agg(F.count(F.lit(1)).cast("double").alias("n"))
        if n.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] <= _CELL_TARGETS:
            break
        side /= 2.0
    return side


def _reachable(side: float):
    """The cells in `_near` that can hold a target as near as `_reach`, one row each."""
    kept = F.filter("_near", lambda c: _gap_m(c, side) <= F.col("_reach") + F.lit(_MARGIN_M))
    return F.inline(F.transform(kept, lambda c: F.struct(*[c[n].alias(n) for n in _CELL])))


def _near_remote(pending: DataFrame, targets: DataFrame, side: float) -> DataFrame:
    """Rows of `pending`, which have no target within `side`, beside the few targets that may be their nearest."""
    own = pending.columns
    levels = []
    while side < 2.0 * EARTH_RADIUS_M and not pending.isEmpty():
        side *= _GROWTH
        # One target stands for its cell: the nearest is no farther than it.
        one = F.min(F.struct("_x", "_y", "_z")).alias("_one")
        cells = write_table(_in_cells(targets, side).groupBy(*_CELL).agg(one).select(*_CELL, "_one.*"))
        seen = _in_cells(pending, side).join(_around(cells, *_CELL, "_x", "_y", "_z"), _CELL, "left")
        seen = write_table(seen.select(*own, "_near", F.array_min(F.transform("_near", _straight_m)).alias("_reach")))
        bounded = F.coalesce(F.col("_reach") <= F.lit(side), F.lit(False))
        levels.append((side, cells, seen.where(bounded).select(*own, "_reach", _reachable(side))))
        pending = seen.where(~bounded).select(*own)
    if not levels:
        return pending.select(*own, F.lit(None).cast(targets.schema).alias("_t"))
    side, _, held = levels.pop()
    while levels:
        side, cells, reached = levels.pop()
        outer = [F.floor(F.col(c) / F.lit(_GROWTH)).alias(c) for c in _CELL]
        inner = cells.select(*outer, F.struct(*_CELL, "_x", "_y", "_z").alias("_c"))
        inside = held.join(inner, _CELL).where(_gap_m(F.col("_c"), side) <= F.col("_reach") + F.lit(_MARGIN_M))
        nearer = F.least(F.min("_reach"), F.min(_straight_m(F.col("_c")))).alias("_reach")
        found = inside.groupBy(*own).agg(nearer, F.collect_list("_c").alias("_near"))
        held = write_table(found.select(*own, "_reach", _reachable(side)).unionByName(reached))
    beside = _in_cells(targets, side).select(*_CELL, F.struct(*targets.columns).alias("_t"))
    return held.join(beside, _CELL).where(_straight_m(F.col("_t")) <= F.col("_reach") + F.lit(_MARGIN_M))


def nearest_target(
    queries: DataFrame,
    targets: DataFrame,
    start_side_m: float = 500.0,
    q_cols=("q_id", "q_lat", "q_lon"),
    t_cols=("t_id", "t_lat", "t_lon"),
) -> DataFrame:
    """Nearest target of every query by haversine distance; ties to the smaller target id.

    Exact.  No targets, no rows.  Output: q_id, t_id, distance_m.  `start_side_m` is the widest
    cell to begin with; where targets are dense the search begins with smaller ones.
    """
    qi, qa, qo = q_cols
    ti, ta, to = t_cols

    def measured(target):
        return F.struct(haversine_m(qa, qo, target[ta], target[to]).alias("d"), target[ti].alias("t"))

    t = write_table(_placed(targets.groupBy(ta, to).agg(F.min(ti).alias(ti)), ta, to).where("_x IS NOT NULL"))
    if t.isEmpty():
        return queries.sparkSession.createDataFrame([], f"{qi} bigint, {ti} bigint, distance_m double")
    side = _start_side(t, float(start_side_m))
    q = _placed(queries.select(qi, qa, qo), qa, qo)
    seen = _in_cells(q, side).join(_around(_in_cells(t, side), ti, ta, to), _CELL, "left")
    seen = write_table(seen.select(*q.columns, F.array_min(F.transform("_near", measured)).alias("_best")))
    settled = F.coalesce(F.col("_best.d") <= F.lit(side), F.lit(False))
    remote = _near_remote(seen.where(~settled).select(*q.columns), t, side)
    best = seen.where(settled).select(qi, "_best").unionByName(remote.select(qi, measured(F.col("_t")).alias("_best")))
    best = best.groupBy(qi).agg(F.min("_best").alias("_best"))
    return best.select(qi, F.col("_best.t").alias(ti), F.col("_best.d").alias("distance_m"))


def representatives(targets: DataFrame, side_m: float, t_cols=("t_id", "t_lat", "t_lon")) -> DataFrame:
    """One target per grid cell of side `side_m` (the smallest id): a thinned target set.

    Any target is within the cell diagonal (side * sqrt(3) in chord length) of
    its cell's representative.
    """
    ti, ta, to = t_cols
    keyed = _keyed(targets.select(ti, ta, to), ta, to, side_m)
    return keyed.groupBy("_cx", "_cy", "_cz").agg(F.min(F.struct(ti, ta, to)).alias("_r")).select("_r.*")
