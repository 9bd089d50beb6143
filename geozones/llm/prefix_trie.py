"""The trie of conversation prefixes: how many conversations begin alike, and what sharing saves.

Every distinct beginning of a conversation is a node, known by a digest of its turns.  Counts
are summed up the trie in shards that hold whole conversations, so no shard grows with the
number of conversations that share a beginning.  A shard numbers its distinct digests with a
minimal perfect hash, keeps all counts in flat arrays at those slots, and adds each depth to
the one above it through the slots of the parents; Spark then adds up what shards say of the
same node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geozones.llm.text_arrays import mix
from geozones.session import write_table

#: The two 64-bit halves of a node's digest, and of its parent's.
NODE = ["node_a", "node_b"]
_PARENT = ["parent_a", "parent_b"]
#: Rows of one shard.
_SHARD_ROWS = 1 << 18
_WORDS = r"[^\x20\x09-\x0D]+"


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys: slots 0 to n-1, each checked against its key.

    Keys that fall on a place of their own stay there; those that collide try again on a smaller
    level.  A key's slot is the number of places taken before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        keys = np.unique(keys, axis=0)
        self._levels: list[np.ndarray] = []
        slots, left, taken = np.empty(len(keys), np.int64), np.arange(len(keys)), 0
        while len(left):
            places = self._places(keys[left], len(self._levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            rank = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self._levels.append(rank)
            here = rank[places]
            slots[left[here >= 0]] = here[here >= 0]
            left, taken = left[here < 0], taken + int(alone.sum())
        self.keys = np.empty_like(keys)
        self.keys[slots] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key, -1 for keys that the table does not hold."""
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, rank in enumerate(self._levels):
            here = rank[self._places(keys[left], level, len(rank))]
            slots[left[here >= 0]] = here[here >= 0]
            left = left[here < 0]
        held = slots >= 0
        held[held] = (self.keys[slots[held]] == keys[held]).all(axis=1)
        return np.where(held, slots, -1)


def _shard_sums(table: pa.Table, carried: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Sums over what a shard holds below each of its nodes, and what is left for the next shard's first row."""
    columns = [c.to_numpy() for c in table.columns]
    depth, values = columns[4], np.stack(columns[5:7], axis=1)
    values[0] += carried
    nodes, parents = (np.stack(columns[k : k + 2], axis=1).view(np.uint64) for k in (0, 2))
    slots = SlotTable(nodes)
    at = slots.find(nodes)
    n = len(slots.keys)
    parent_slot, depth_at, sums = np.full(n, -1), np.zeros(n, np.int64), np.zeros((n, 2), np.int64)
    parent_slot[at], depth_at[at] = np.where(depth > 0, slots.find(parents), -1), depth
    np.add.at(sums, at, values)
    order = np.argsort(-depth_at, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth_at[order])) + 1):
        level = level[parent_slot[level] >= 0]
        np.add.at(sums, parent_slot[level], sums[level])
    # Only a conversation that goes on in the next shard has a node whose parent is not here.
    open_end = (parent_slot < 0) & (depth_at > 0)
    keys = slots.keys.view(np.int64)
    arrays = [keys[:, 0].copy(), keys[:, 1].copy(), sums[:, 0].copy(), sums[:, 1].copy()]
    return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], [*NODE, "n_leaves", "saved_tokens"]), sums[open_end].sum(axis=0)


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by conversation, deepest first."""
    held, carried = [], np.zeros(2, np.int64)
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _SHARD_ROWS:
            sums, carried = _shard_sums(pa.Table.from_batches(held), carried)
            yield sums
            held = []
    if sum(b.num_rows for b in held):
        yield _shard_sums(pa.Table.from_batches(held), carried)[0]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, from the root at 0 on: the digests of node and parent, and the last turn's words.

    `turns` has conv_id, turn, role and text.  Turns count by `turn`, null first, then by role and
    text digest; null roles and texts are empty.  `conversations` may list ids without turns.
    Rows without a conv_id belong to no conversation and are left out.
    """
    turns = turns.where(F.col("conv_id").isNotNull())
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(
        "conv_id",
        F.lit(1).alias("_is_turn"),
        F.col("turn").alias("_turn"),
        role.alias("_role"),
        F.xxhash64(role, text).alias("_a"),
        F.xxhash64(F.lit(1), role, text).alias("_b"),
        F.regexp_count(text, F.lit(_WORDS)).cast("long").alias("words"),
    )
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where(F.col("conv_id").isNotNull()))
    ids = ids.distinct()
    turn_type = turns.schema["turn"].dataType
    roots = ids.select(
        "conv_id", F.lit(0).alias("_is_turn"), F.lit(None).cast(turn_type).alias("_turn"), F.lit("").alias("_role"),
        F.lit(0).cast("long").alias("_a"), F.lit(0).cast("long").alias("_b"), F.lit(0).cast("long").alias("words"),
    )
    path = Window.partitionBy("conv_id").orderBy("_is_turn", F.col("_turn").asc_nulls_first(), "_role", "_a", "_b")
    placed = said.unionByName(roots).withColumn("depth", (F.row_number().over(path) - 1).cast("long"))

    def at_place(*parts: Column | str) -> Column:
        return F.when(F.col("depth") > 0, F.xxhash64(*parts, "depth")).otherwise(0)

    placed = placed.withColumns({"_a": at_place("_a", "_b"), "_b": at_place(F.lit(1), "_b", "_a")})
    # A turn's hash covers its place, so the digest of a beginning is the sum without carry of its turns'.
    down = path.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = {node: F.bit_xor(part).over(down) for node, part in zip(NODE, ("_a", "_b"))}
    parents = {parent: F.col(node).bitwiseXOR(F.col(part)) for parent, node, part in zip(_PARENT, NODE, ("_a", "_b"))}
    last = F.lead(F.lit(True), 1, False).over(path)
    paths = placed.withColumns(nodes | {"is_end": ~last}).withColumns(parents)
    return paths.select("conv_id", "depth", *NODE, *_PARENT, "words", "is_end")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie of all beginnings of conversations; see `conversation_paths` for the input.

    nodes: NODE, conv_id (the smallest that begins so), depth, parent_conv_id (null at the root), n_convs,
    n_children, n_leaves (childless nodes below or at the node), saved_tokens (words that need not be
    stored again below or at the node, since further conversations share them).
    ends: NODE and conv_id of every conversation, at the node where it ends.
    Without any conversation both are empty.  Equal conversations share all nodes.
    """
    paths = write_table(conversation_paths(turns, conversations))
    nodes = paths.groupBy(*NODE).agg(
        *[F.max(c).alias(c) for c in (*_PARENT, "depth", "words")], F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    )
    nodes = write_table(nodes)
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(n) for p, n in zip(_PARENT, NODE)]).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = write_table(nodes)

    # A node's own part lies on the path of its smallest conversation alone.
    own = nodes.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    rows = paths.join(own, ["conv_id", "depth"], "left").select(
        "conv_id", *NODE, *_PARENT, "depth", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("saved", F.lit(0)).alias("saved")
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth")).drop("conv_id")
    schema = ", ".join(f"{c} long" for c in (*NODE, "n_leaves", "saved_tokens"))
    sums = rows.mapInArrow(_sum_shards, schema).groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    # Last, so that Spark can split the children of a node that has very many.
    parents = nodes.select(*[F.col(n).alias(p) for p, n in zip(_PARENT, NODE)], F.col("conv_id").alias("parent_conv_id"))
    whole = write_table(nodes.join(sums, NODE)).withColumns({p: F.when(F.col("depth") > 0, F.col(p)) for p in _PARENT})
    whole = whole.join(parents, _PARENT, "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return whole.select(*NODE, *columns), paths.where("is_end").select(*NODE, "conv_id")
