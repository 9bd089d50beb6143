"""Nearest centres of weighted positions, in bulk on Arrow batches.

Helpers for functions that run inside Spark tasks.  A position belongs to one group or to all
groups that its row lists, and each group has centres of its own.  Rows are spread over their
groups only here, a slice at a time, so neither a shuffle nor a cached table holds them so.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Positions compared at once, few enough to stay in a processor's cache.
_SLICE = 1 << 14
Centres = dict[object, list[tuple[float, float]]]


class GroupCentres:
    """The centres of several groups as one array, padded where a group has fewer than others."""

    def __init__(self, centres: Centres) -> None:
        self.groups = list(centres)
        self._at = np.full((2, max(map(len, centres.values()), default=0), len(centres)), np.inf)
        for place, own in enumerate(centres.values()):
            self._at[:, : len(own), place] = np.array(own, float).reshape(-1, 2).T

    def members(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each row and group of it that has centres here: the row and the group's place in `groups`."""
        if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
            rows, column = pc.list_parent_indices(column).to_numpy(), pc.list_flatten(column)
        else:
            rows = np.arange(len(column))
        places = self.places(column)
        known = places >= 0
        return (rows, places) if known.all() else (rows[known], places[known])

    def places(self, values: pa.Array) -> np.ndarray:
        """The place of each value in `groups`, -1 for others."""
        return pc.fill_null(pc.index_in(values, value_set=pa.array(self.groups, values.type)), -1).to_numpy()

    def nearest(self, u: np.ndarray, v: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance and number of each position's nearest centre; ties go to the lower number."""
        least, near = np.full(len(u), np.inf), np.zeros(len(u), np.int32)
        for lo in range(0, len(u), _SLICE):
            part = slice(lo, lo + _SLICE)
            pu, pv, at = u[part].astype(float), v[part].astype(float), places[part]
            for number, (cu, cv) in enumerate(zip(*self._at, strict=True)):
                du, dv = (pu - cu, pv - cv) if len(cu) == 1 else (pu - cu[at], pv - cv[at])
                d = du * du + dv * dv
                np.copyto(near[part], number, where=d < least[part])
                np.minimum(least[part], d, out=least[part])
        return least, near


def _numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


SUMS = "place int, c int, su long, sv long, n long"


def cluster_sums(centres: Callable[[], GroupCentres], group: str):
    """Sums of uw, vw and w over the positions nearest to each centre, several rows a centre (SUMS).

    Values so large that a batch of them might not fit 64 bits are handed on one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = centres()
        for batch in batches:
            u, v, w, uw, vw = _numbers(batch, "u", "v", "w", "uw", "vw")
            rows, places = held.members(batch.column(group))
            near = held.nearest(u[rows], v[rows], places)[1]
            most = (1 << 62) // max(1, len(u))
            fits = ((np.abs(uw) < most) & (np.abs(vw) < most))[rows]
            bins = near.astype(np.int64) * len(held.groups) + places
            keys, at = np.unique(bins[fits], return_inverse=True)
            keys = np.concatenate([keys, bins[~fits]])
            sums = []
            for values in (uw, vw, w):
                total = np.zeros(len(keys) - int((~fits).sum()), np.int64)
                np.add.at(total, at, values[rows[fits]])
                sums.append(np.concatenate([total, values[rows[~fits]]]))
            which = [(keys % len(held.groups)).astype(np.int32), (keys // len(held.groups)).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in which + sums], names=["place", "c", "su", "sv", "n"])

    return run


FARTHEST = "place int, d double, u long, v long"


def farthest_positions(centres: Callable[[], GroupCentres], group: str, limit: int):
    """The `limit` positions of each group farthest from their nearest centres, ties to the smallest (u, v) (FARTHEST)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = centres()
        floor = np.zeros(len(held.groups))
        best = [np.zeros(0, np.int32), np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            u, v = _numbers(batch, "u", "v")
            rows, places = held.members(batch.column(group))
            u, v = u[rows], v[rows]
            d = held.nearest(u, v, places)[0]
            far = d >= floor[places]
            found = [np.concatenate([a, b[far]]) for a, b in zip(best, (places, d, u, v), strict=True)]
            order = np.lexsort((found[3], found[2], -found[1], found[0]))
            places = found[0][order]
            rank = np.arange(len(places)) - np.searchsorted(places, places)
            best = [a[order[rank < limit]] for a in found]
            last = order[rank == limit - 1]
            floor[found[0][last]] = found[1][last]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in best], names=["place", "d", "u", "v"])

    return run


def nearest_of_groups(centres: Callable[[], GroupCentres], group: str, name: str):
    """Batches with u and v replaced by the list `name`: the nearest centre in each group that the row lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = centres()
        for batch in batches:
            u, v = _numbers(batch, "u", "v")
            lists = batch.column(group)
            rows, places = pc.list_parent_indices(lists).to_numpy(), held.places(pc.list_flatten(lists))
            known = places >= 0
            near = np.zeros(len(places), np.int32)
            near[known] = held.nearest(u[rows[known]], v[rows[known]], places[known])[1]
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy()])
            labels = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(near, mask=~known))
            kept = batch.drop_columns(["u", "v"])
            yield pa.RecordBatch.from_arrays([*kept.columns, labels], names=[*kept.schema.names, name])

    return run
