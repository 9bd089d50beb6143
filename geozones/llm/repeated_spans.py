"""Removing long passages that occur more than once in a corpus.

A byte goes if it lies in any string of a given length that also starts somewhere else.
Sorting every suffix would move each byte position through several shuffles.  Instead a
few positions are sampled so that equal strings always share one, and the work recurses on
names, the hashes of byte ranges around them:

1. All strings around one sampled position get a common name; where that name repeats,
   all of them do.
2. Where only the sampled core repeats, they are split into blocks, which are named anew.
3. What is still open is named string by string.

At each level equal names meet in one aggregation.  Of equal ranges only one goes down a
level, so a passage that a third of all documents share costs no more than a rare one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.llm.segment_filter import SegmentFilter, build_filter
from geozones.llm.text_arrays import RangeHasher, mix, text_blocks
from geozones.session import write_table

#: Bytes of a repeated string.
LENGTH = 400
#: Strings per block at the second level.
BLOCK = 32
_U = np.uint64
_ROWS = "row bigint, first int, last int, core bigint, name bigint"


def _sampled(hasher: RangeHasher, n: int, length: int) -> np.ndarray:
    """For every start of a string in n bytes, the sampled position inside it.

    That is the leftmost place of the smallest hash of length / 4 bytes, so it depends on
    nothing but the string itself.
    """
    gram = length // 4
    width = length - gram + 1
    at = np.arange(n - gram + 1)
    keys = (hasher(at, at + gram) & ~_U(0xFFFFFFFF)) | at.astype(np.uint64)
    padded = np.full(-(-len(keys) // width) * width, ~_U(0))
    padded[: len(keys)] = keys
    ahead = np.minimum.accumulate(padded.reshape(-1, width), axis=1).ravel()
    behind = np.minimum.accumulate(padded.reshape(-1, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - length + 1
    return (np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & _U(0xFFFFFFFF)).astype(np.int64)


def _ticket(row: np.ndarray, first: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Hash of one particular range, as `_open_tickets` makes it from its columns."""
    return mix(row.view(np.uint64) ^ mix(name + first.astype(np.uint64)))


def _ranges(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, length: int, filters: list[SegmentFilter]) -> list:
    """row, first, last, core, name of the ranges of string starts at the level below `filters`."""
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 5
    hasher = RangeHasher(data)
    place = _sampled(hasher, len(data), length)
    text = np.repeat(np.arange(len(keys)), np.diff(offsets))[: len(place)]
    inside = np.arange(len(place)) + length <= offsets[text + 1]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    first, last = first[inside[first]], last[inside[first]]
    place = place[first]
    core = hasher(place, place + length // 4)
    name = hasher(first, last + length)
    for size, chosen in zip((BLOCK, 1), filters, strict=False):
        own = text[first]
        go_on = chosen.holds(_ticket(keys[own], first - offsets[own], name))
        first, last, place = first[go_on], last[go_on], place[go_on]
        # Blocks are counted from the sampled position, so that they match between equal strings.
        low, high = (first - place) // size, (last - place) // size
        back = np.repeat(np.arange(len(first)), high - low + 1)
        block = np.arange(len(back)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[back]
        begin = place[back] + block * size
        first, last, place = np.maximum(first[back], begin), np.minimum(last[back], begin + size - 1), place[back]
        # The core is what all strings of a whole block share, wherever the block was cut off.
        core = mix(hasher(begin + size - 1, begin + length) + block.astype(np.uint64))
        name = hasher(first, last + length)
    own = text[first]
    return [keys[own], first - offsets[own], last - offsets[own], core.view(np.int64), name.view(np.int64)]


def _level(length: int, filters: list):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [f.value for f in filters]
        for batch in batches:
            if held:  # most texts have nothing to look into
                rows = batch.column("row").to_numpy().view(np.uint64)
                batch = batch.filter(pa.array(held[-1].holds(mix(rows))))
            keys = batch.column("row").to_numpy()
            for a, b, data, offsets in text_blocks(batch.column("text")):
                row, first, last, core, name = _ranges(data, offsets, keys[a:b], length, held)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row),
                        pa.array(first.astype(np.int32)),
                        pa.array(last.astype(np.int32)),
                        pa.array(core),
                        pa.array(name),
                    ],
                    names=["row", "first", "last", "core", "name"],
                )

    return run


def _make_tickets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each range to look into, and one of the text that it is in."""
    for batch in batches:
        row, first, name = (batch.column(c).to_numpy() for c in ("row", "first", "name"))
        tickets = np.append(_ticket(row, first, name.view(np.uint64)), np.unique(mix(row.view(np.uint64))))
        yield pa.RecordBatch.from_arrays([pa.array(tickets.view(np.int64))], names=["ticket"])


def _settle(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(row, first, last) of ranges that repeat as a whole, and tickets of those to look into.

    Ranges are written as they are found, since finding them costs far more than reading them
    twice; most of their cores occur once and are dropped.  A core is open if it has several
    names and one of them occurs once.  One range of each of its names goes on,
    since equal ones hold equal strings.
    """
    ranges = write_table(ranges)
    # The chosen cores are written, so that Spark can split a core that very many ranges have when it joins them.
    shared = write_table(ranges.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core"))
    ranges = write_table(ranges.join(shared, "core"))
    names = write_table(
        ranges.groupBy("core", "name").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first")).alias("one"))
    )
    repeated = ranges.join(names.where("n > 1").select("core", "name"), ["core", "name"]).select("row", "first", "last")
    open_cores = write_table(
        names.groupBy("core")
        .agg(F.count(F.lit(1)).alias("names"), F.min("n").alias("n"))
        .where("names > 1 AND n = 1")
        .select("core")
    )
    tickets = names.join(open_cores, "core").select("one.*", "name")
    return repeated, tickets.mapInArrow(_make_tickets, "ticket bigint")


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """row, first, last: ranges of starts, each of a string of `length` bytes that also starts elsewhere.

    `texts` has a 64-bit `row` and a `text`.
    """
    found, filters = [], []
    for level in range(3):
        ranges = texts.select("row", "text").mapInArrow(_level(length, list(filters)), _ROWS)
        repeated, tickets = _settle(ranges)
        found.append(repeated)
        if level < 2:
            filters.append(texts.sparkSession.sparkContext.broadcast(build_filter(write_table(tickets))))
    return found[0].unionByName(found[1]).unionByName(found[2])


def _cut(length: int, with_text: bool):
    """What is left of each text without the bytes under its ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                removed = n_spans = 0
                if spans.is_valid and len(spans):
                    edges = np.zeros(len(data) + 1, np.int64)
                    np.add.at(edges, spans.values.field("first").to_numpy(), 1)
                    np.add.at(edges, spans.values.field("last").to_numpy() + length, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    removed, n_spans = int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum())
                    data = data[~gone]
                kept = data.tobytes()
                results.append((len(kept) + removed, removed, n_spans, hashlib.sha256(kept).hexdigest(), kept))
            n_bytes, removed, n_spans, digest, kept = zip(*results, strict=True) if results else [()] * 5
            columns = {
                "n_bytes": pa.array(n_bytes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(n_spans, pa.int64()),
                "kept_sha256": pa.array(digest, pa.string()),
            }
            if with_text:
                columns["kept_text"] = pa.array([k.decode(errors="replace") for k in kept], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns.values()], names=["id", *columns])

    return run


def remove_repeated(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, with_text: bool = False
) -> DataFrame:
    """id, n_bytes, n_removed, n_spans, kept_sha256 (and kept_text): one row per input row.

    Matches never cross texts, and overlapping ones all count.  Null texts are empty;
    texts shorter than `length` stay whole.  Rows repeated in full repeat each other.  A cut
    inside a character leaves bytes that `kept_text` shows as replacement signs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(id_col).isNull(), F.col(id_col), text).alias("row"), text.alias("text")
    )
    spans = repeated_ranges(texts, length).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return (
        texts.join(spans, "row", "left")
        .select("id", "text", "spans")
        .mapInArrow(_cut(length, with_text), schema + (", kept_text string" if with_text else ""))
        .withColumnRenamed("id", id_col)
    )
