"""Near-duplicate documents by one-permutation MinHash.

One hash per shingle fills all bins of a signature; empty bins borrow from
others by fixed random orders (optimal densification).  Bands of bins put texts
into buckets.  Buckets are cut into blocks of bounded size, whose tasks compare
the full shingle sets of all their texts and pass on one tree of links for each
group they find, so that what leaves a block grows with its texts and not with
their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.llm.row_keys import KEY, ROW, numbered, row_key
from geozones.llm.segment_filter import build_filter
from geozones.llm.text_arrays import RangeHasher, mix, text_blocks, word_bounds
from geozones.operators.components import connected_components
from geozones.session import write_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands of bins.  Texts of similarity 0.8 share a band with a chance of 0.99995.
BANDS, BAND_BINS = 25, 5
#: Texts and shingles in a part of a bucket; the texts of two parts are compared together.
PART_TEXTS, PART_SHINGLES = 1_000, 1 << 20
#: Shingles that a block's texts are compared by at once.
_SLICE = 2_048
_BINS = BANDS * BAND_BINS
_U = np.uint64


def _borrow_orders() -> np.ndarray:
    """For each bin the order in which it looks for a filled one, itself first."""
    rng = np.random.default_rng(11)
    orders = np.array([rng.permutation(_BINS) for _ in range(_BINS)])
    own = np.arange(_BINS)
    at = (orders == own[:, None]).argmax(1)
    orders[own, at] = orders[:, 0]
    orders[:, 0] = own
    return orders


_ORDERS = _borrow_orders()
_SALTS = mix(np.arange(1, _BINS + 1, dtype=np.uint64))


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles of `words` lower-cased words.

    A text with fewer words has its whole sequence as the only shingle; one
    without words has none.
    """
    for first, last, data, offsets in text_blocks(column):
        starts, ends, before = word_bounds(data, offsets)
        hashes = RangeHasher(data, lower=True)(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        n = max(0, len(hashes) - words + 1)
        rolled = np.zeros(n, np.uint64)
        for k in range(words):
            rolled = mix(rolled + hashes[k : k + n])
        for row in range(last - first):
            lo, hi = before[row], before[row + 1]
            if hi - lo >= words:
                yield np.unique(rolled[lo : hi - words + 1])
            elif hi > lo:
                whole = np.zeros(1, np.uint64)
                for h in hashes[lo:hi]:
                    whole = mix(whole + h)
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One bucket hash per band of a non-empty sorted shingle set."""
    bins = ((shingles >> _U(32)) * _U(_BINS)) >> _U(32)
    first = np.ones(len(bins), bool)
    first[1:] = bins[1:] != bins[:-1]
    signature = np.zeros(_BINS, np.uint64)
    filled = np.zeros(_BINS, bool)
    at = bins[first].astype(np.int64)
    signature[at] = shingles[first]
    filled[at] = True
    source = _ORDERS[np.arange(_BINS), filled[_ORDERS].argmax(1)]
    return mix((mix(signature[source]) * _SALTS).reshape(BANDS, BAND_BINS).sum(1) + _SALTS[:BANDS])


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_hashes(shingles).view(np.int64) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_key"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["doc_key", "text_key", "n_shingles", "node", "bands"],
            )

    return run


def _sets(words: int, chosen: Broadcast):
    """key, set of the rows whose key is in the filter `chosen`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pa.array(chosen.value.holds(batch.column("key").to_numpy().view(np.uint64))))
            sets = [s.tobytes() for s in shingle_sets(rows.column("text"), words)]
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(sets, pa.binary())], names=["key", "set"])

    return run


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the distinct sets share."""
    n = len(sets)
    _, column, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(n), [len(s) for s in sets]), held_by > 1
    here = shared[column]
    owner, column = owner[here], (np.cumsum(shared) - 1)[column[here]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts, n_columns = np.zeros((n, n), np.float32), int(shared.sum())
    for first in range(0, n_columns, _SLICE):
        lo, hi = np.searchsorted(column, (first, first + _SLICE))
        holds = np.zeros((n, min(_SLICE, n_columns - first)), np.float32)
        holds[owner[lo:hi], column[lo:hi] - first] = 1
        counts += holds @ holds.T
    return counts


def _links(percent: int):
    """The groups of a block's texts that links make, each as links from its first text to the others."""

    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in table["set"].to_pylist()]
        sizes, counts = np.array([len(s) for s in sets]), _shared_counts(sets)
        first = np.full(len(sets), -1)
        for start in range(len(sets)):
            if first[start] >= 0:
                continue
            first[start], reached = start, [start]
            while reached:
                at = reached.pop()
                shared = counts[at].astype(np.int64)
                near = np.flatnonzero((first < 0) & (100 * shared >= percent * (sizes[at] + sizes - shared)))
                first[near] = start
                reached.extend(near.tolist())
        others = np.flatnonzero(first != np.arange(len(sets)))
        nodes = table["node"].combine_chunks()
        return pa.table({"u": nodes.take(pa.array(first[others])), "v": nodes.take(pa.array(others))})

    return run


def _blocks(classes: DataFrame) -> DataFrame:
    """bucket, low, high, node: the blocks of texts to compare, which bring any two texts of a bucket together.

    Buckets of the same texts count once.  A large bucket is dealt into parts, and each two
    parts make a block.
    """
    held = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    texts = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"texts_{seed}") for seed in (1, 2)]
    shared = held.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"), *texts)
    parts = F.greatest(F.ceil(F.col("n") / PART_TEXTS), F.ceil(F.col("size") / PART_SHINGLES)).cast("int")
    chosen = write_table(
        shared.where("n > 1")
        .groupBy("n", "size", "texts_1", "texts_2")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", parts.alias("parts"))
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    return write_table(
        held.join(chosen, "bucket")
        .withColumn("part", part)
        .select("bucket", "node", "part", F.explode(others).alias("other"))
        .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node")
    )


def linked_groups(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """node, component: the groups that links of at least `percent` similarity make of different shingle sets.

    Holds every text that shares a bucket with another.  Any two texts of a bucket are compared
    on their full sets, in one pass over blocks of bounded size.
    """
    blocks = _blocks(classes)
    chosen = write_table(blocks.select("node").distinct().join(classes.select("node", F.xxhash64(*KEY).alias("key")), "node"))
    # Only texts that share a bucket leave the place where they are read; a filter finds them.
    held = docs.sparkSession.sparkContext.broadcast(build_filter(chosen.select("key")))
    keyed = docs.select(*row_key("id", "text"), "text").select(F.xxhash64(*KEY).alias("key"), "text")
    sets = keyed.mapInArrow(_sets(words, held), "key bigint, set binary").dropDuplicates(["key"])
    sets = write_table(sets.join(chosen, "key").select("node", "set"))
    links = blocks.join(sets, "node").groupBy("bucket", "low", "high")
    links = write_table(links.applyInArrow(_links(percent), "u binary, v binary").distinct())
    groups = connected_components(links)
    return chosen.select("node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def group_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """id, n_shingles, component_id, kept and the row keys: one row per distinct (id, text).

    Texts are linked when the Jaccard similarity of their shingle sets is at least
    `similarity`; component_id is the smallest id reachable over links, and one
    row with that id is kept.  Texts with equal sets form one class before buckets are built,
    so copies cost one comparison.  Null and wordless texts are linked with none.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = write_table(
        docs.select(*row_key("id", "text"), "text").mapInArrow(
            _signatures(words),
            "doc_key bigint, text_key bigint, n_shingles bigint, node binary, bands array<bigint>",
        )
    )
    classes = write_table(
        signed.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min(F.struct(*KEY)).alias("k"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
        .select("node", "k.*", "bands", "n_shingles")
    )
    components = linked_groups(docs, classes, words, round(100 * similarity))
    ids = docs.select(F.col("id"), *row_key("id", "text")).distinct()
    rows = (
        signed.drop("bands")
        .dropDuplicates(KEY)
        .join(ids, KEY)
        .join(components, "node", "left")
        .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    )
    rows = write_table(rows)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", *KEY))
    smallest = rows.where("component IS NOT NULL").groupBy("component").agg(first.alias("first"))
    component = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("first.id"))
    is_first = F.struct(*KEY) == F.struct(*[F.col(f"first.{k}").alias(k) for k in KEY])
    kept = F.col("component").isNull() | is_first
    return (
        rows.join(smallest, "component", "left")
        .withColumn("component_id", component)
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            "component_id",
            kept.alias("kept"),
            *KEY,
        )
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of `docs` for each (id, text) that `group_near_copies` keeps, with all its columns."""
    rows = numbered(docs)
    kept = group_near_copies(rows, id_col, text_col).where("kept").select(*KEY)
    keyed = rows.select(ROW, *row_key(id_col, text_col))
    stay = keyed.groupBy(*KEY).agg(F.min(ROW).alias(ROW)).join(kept, KEY).select(ROW)
    return rows.join(keyed.select(ROW).join(stay, ROW, "left_anti"), ROW, "left_anti").drop(ROW)
