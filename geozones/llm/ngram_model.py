"""Language-model scoring from a log-frequency Bloom filter.

Counts of words and word pairs are quantised on a log scale, and the filter holds
one entry for every level that an n-gram reaches.  A count is read back by probing
level after level until one is missing.  The filter grows with the corpus and keeps
every n-gram, however rare.  While it is small it goes to every worker, and interpolated
probabilities are computed from it where the texts are; a larger one stays a table of
segments, to which blocks of texts send their n-grams, and the exact counts of words
answer the same questions.  Both ways give the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geozones.llm.segment_filter import BITS_PER_ENTRY, SegmentFilter
from geozones.llm.text_arrays import RangeHasher, mix, text_blocks, word_bounds
from geozones.session import materialise, write_table

#: Up to this size the filter is sent to every worker, beyond it n-grams are sent to the filter.
FILTER_BYTES = 1 << 26
#: Text per block that looks up its n-grams together.
_BLOCK_BYTES = 1 << 24
#: So many bytes of questions are answered together.
_ASKED_BYTES = 1 << 20
#: Beside a small filter, so many of the most frequent words are looked up on the workers, the others by a join.
COMMON_WORDS = 1 << 16
#: Token occurrences per bucket when n-grams are counted.
_BUCKET_TOKENS = 1 << 21
_U = np.uint64
_END = _U(0x5851F42D4C957F2D)
_PAIR = _U(0xD6E8FEB86659FD93)
_LEVELS = 128


def _level(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2, then one more for each factor of sqrt(2)."""
    return np.where(counts > 1, np.floor(2 * np.log2(counts) + 1e-9), 1).astype(np.int64)


def _value(levels: np.ndarray) -> np.ndarray:
    """The smallest count of a level, 0 for level 0."""
    return np.where(levels > 1, 2.0 ** (levels / 2), levels)


def _entry(grams: np.ndarray, level: int) -> np.ndarray:
    """The hash that says `grams` reach `level`; its top bits stay those of the n-gram."""
    low = _U(0xFFFFFFFF)
    return (grams & ~low) | (mix(grams + _U(level)) & low)


def token_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(token hashes, tokens before each row) by blocks of texts: lower-cased words, then one end per text."""
    for _, _, data, offsets in text_blocks(column):
        starts, ends, before = word_bounds(data, offsets)
        words = RangeHasher(data, lower=True)(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        yield np.insert(words, before[1:], _END), before + np.arange(len(before))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before; a text's first token follows an end."""
    before = np.concatenate([[_END], tokens[:-1]])
    return mix(before * _PAIR + tokens)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [t for t, _ in token_blocks(batch.column("text"))]
        if tokens:
            words, counts = np.unique(np.concatenate(tokens), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _distinct(grams: np.ndarray) -> np.ndarray:
    """The different n-grams in order; for hashes a sort takes far less time than `np.unique`."""
    grams = np.sort(grams)
    first = np.ones(len(grams), bool)
    first[1:] = grams[1:] != grams[:-1]
    return grams[first]


def _by_bucket(grams: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The buckets of sorted `grams`, in order, and where each lies."""
    buckets, first = np.unique(grams >> _U(64 - bits), return_index=True)
    yield from zip(buckets.tolist(), map(slice, first, [*first[1:], len(grams)]), strict=True)


def _short(grams: np.ndarray, bits: int) -> np.ndarray:
    """`grams` without the bits that nobody needs to tell a bucket's n-grams apart."""
    return grams >> _U(max(0, 24 - bits)) << _U(max(0, 24 - bits))


def _pack(grams: np.ndarray, bits: int) -> bytes:
    """Five bytes for each short n-gram of one bucket."""
    return (grams << _U(bits) >> _U(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack(packed: bytes, bucket: int, bits: int) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return (wide.view("<u8").ravel() << _U(24) >> _U(bits)) | _U(bucket << (64 - bits))


def _deal_grams(bits: int):
    """Counted words and pairs of each batch as packed arrays, one row per bucket of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [_short(g, bits) for t, _ in token_blocks(batch.column("text")) for g in (t, _pairs(t))]
            if not grams:
                continue
            found, counts = np.unique(np.concatenate(grams), return_counts=True)
            rows = []
            for bucket, at in _by_bucket(found, bits):
                part, n = found[at], counts[at]
                often = n > 1
                rows.append((bucket, _pack(part[~often], bits), _pack(part[often], bits), n[often].astype(np.uint32).tobytes()))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.binary()] * 3], strict=True)],
                names=["bucket", "once", "often", "n"],
            )

    return run


def _join(column: pa.ChunkedArray) -> bytes:
    return b"".join(column.to_pylist())


def _fill_segment(bits: int):
    """The filter segment of a bucket, as large as its n-grams and their levels need."""

    def run(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        once, often = (_unpack(_join(table[c]), bucket, bits) for c in ("once", "often"))
        grams = np.concatenate([once, often])
        counts = np.concatenate([np.ones(len(once), np.int64), np.frombuffer(_join(table["n"]), np.uint32).astype(np.int64)])
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        grams, totals = grams[first], np.add.reduceat(counts, first)
        levels = _level(totals)
        held = SegmentFilter(0, max(64, int(levels.sum()) * BITS_PER_ENTRY // 8), np.zeros(0, np.uint8))
        entries = np.concatenate([_entry(grams[levels >= level], level) for level in range(1, int(levels.max()) + 1)])
        return pa.table(
            {
                "bucket": table["bucket"][:1],
                "segment": pa.array([held.fill_segment(entries)], pa.binary()),
                "again": pa.array([int((totals - 1).sum())], pa.int64()),
            }
        )

    return run


@dataclass
class NgramModel:
    """What scoring needs: exact word counts, and the filter of quantised counts, whole or as a table."""

    words: DataFrame
    n_tokens: int
    n_words: int
    known_share: float
    bucket_bits: int
    segments: DataFrame
    filter: dict[int, bytes] | None


def _levels(segment: bytes | None, grams: np.ndarray) -> np.ndarray:
    """The level of n-grams of one bucket, 0 for unknown ones, from probes of rising levels until one fails."""
    levels = np.zeros(len(grams), np.uint8)
    if segment is None:
        return levels
    held = SegmentFilter(0, len(segment), np.frombuffer(segment, np.uint8))
    open_ = np.arange(len(grams))
    for level in range(1, _LEVELS):
        open_ = open_[held.holds(_entry(grams[open_], level))]
        if not len(open_):
            break
        levels[open_] = level
    return levels


def learn(texts: DataFrame, filter_bytes: int = FILTER_BYTES) -> NgramModel:
    """Count words and pairs of the `text` column of all rows and build the filter.

    An empty table gives a model that knows no word.  Null texts count as empty,
    that is as one end.  `filter_bytes` only decides how scoring reaches the filter.
    """
    texts = texts.select("text")
    words = materialise(texts.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    bits = max(4, math.ceil(math.log2(total["n"] / _BUCKET_TOKENS + 1)))
    segments = write_table(
        texts.mapInArrow(_deal_grams(bits), "bucket int, once binary, often binary, n binary")
        .groupBy("bucket")
        .applyInArrow(_fill_segment(bits), "bucket int, segment binary, again bigint")
    )
    sums = segments.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (F.octet_length("segment"), F.col("again"))]).first()
    segments = segments.select("bucket", "segment")
    full = None
    if sums[0] <= filter_bytes:
        full = {row["bucket"]: bytes(row["segment"]) for row in segments.toLocalIterator()}
    # Repeats of pairs only: those of words are known from their exact counts.
    again = sums[1] - (total["n"] - total["words"])
    return NgramModel(words, total["n"], total["words"], again / max(1, total["n"]), bits, segments, full)


def _scores(model: NgramModel):
    """Function of (tokens before each text, levels of tokens, levels of pairs) that gives each text's score."""
    floor = model.n_tokens + model.n_words + 1
    # Leaving one occurrence out, so many n-grams are known from the rest of the corpus.
    trust = min(0.9, model.known_share)

    def run(before: np.ndarray, word_levels: np.ndarray, pair_levels: np.ndarray) -> np.ndarray:
        word, pair = (_value(levels.astype(np.int64)) for levels in (word_levels, pair_levels))
        previous = np.concatenate([[0.0], word[:-1]])
        previous[before[:-1]] = word[before[1:] - 1]
        likely = np.divide(pair, previous * math.sqrt(2), out=np.zeros(len(pair)), where=previous > 0)
        chance = trust * np.minimum(likely, 1) + (1 - trust) * (word + 1) / floor
        return np.add.reduceat(np.log10(chance), before[:-1])

    return run


def _score_here(model: NgramModel, rows: DataFrame, schema: str) -> DataFrame:
    """Scores by the filter that every worker holds."""
    shared, scores, bits = rows.sparkSession.sparkContext.broadcast(model.filter), _scores(model), model.bucket_bits

    def levels(grams: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(_short(grams, bits), return_inverse=True)
        found = [_levels(shared.value.get(bucket), distinct[at]) for bucket, at in _by_bucket(distinct, bits)]
        return np.concatenate(found)[back]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens, found = [np.zeros(0, np.int64)], [np.zeros(0)]
            for tokens, before in token_blocks(batch.column("text")):
                n_tokens.append(np.diff(before))
                found.append(scores(before, levels(tokens), levels(_pairs(tokens))))
            columns = [*batch.columns[:-1], pa.array(np.concatenate(n_tokens)), pa.array(np.concatenate(found))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "n_tokens", "score"])

    return rows.mapInArrow(run, schema)


def _places(held: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where each of `asked` belongs in the sorted `held`; searched in order, which walks through `held` once."""
    ordered, back = np.unique(asked, return_inverse=True)
    return np.searchsorted(held, ordered)[back]


def _score_by_segments(model: NgramModel, rows: DataFrame, schema: str) -> DataFrame:
    """Both scores from tables dealt by bucket: each block of texts asks every bucket once for its distinct words and pairs."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.col("row_key"), F.lit(math.ceil((size + 1) / _BLOCK_BYTES))).alias("block")
    blocks = rows.select(block, "*").drop("row_key").groupBy("block")
    bits, scores = model.bucket_bits, _scores(model)
    floor = math.log10(model.n_tokens + model.n_words + 1)
    types = {"block": pa.int64(), "bucket": pa.int32(), "n": pa.list_(pa.int64()), "word_levels": pa.binary(), "pair_levels": pa.binary()}
    answers = pa.schema(list(types.items()))

    def distinct(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens = [t for t, _ in token_blocks(texts["text"])]
        return _distinct(np.concatenate(tokens)), _distinct(np.concatenate([_short(_pairs(t), bits) for t in tokens]))

    def ask(texts: pa.Table) -> pa.Table:
        words, pairs = distinct(texts)
        buckets = np.arange(1 << bits, dtype=np.uint64)
        word_at, pair_at = (np.append(np.searchsorted(g, buckets << _U(64 - bits)), len(g)) for g in (words, pairs))
        return pa.table(
            {
                "block": pa.repeat(texts["block"][0], len(buckets)),
                "bucket": pa.array(buckets.astype(np.int32)),
                "words": pa.ListArray.from_arrays(pa.array(word_at, pa.int32()), pa.array(words.view(np.int64))),
                "pairs": pa.array([_pack(pairs[i:j], bits) for i, j in pairwise(pair_at)], pa.binary()),
            }
        )

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        segment = next((s.as_py() for s in held["segment"] if s.is_valid), None)
        counted = held.filter(held["word"].is_valid())
        known, n = counted["word"].to_numpy().view(np.uint64), counted["n"].to_numpy()
        order = np.argsort(known)
        known, n = np.append(known[order], _U(0)), np.append(n[order], 0)
        found = []
        # Many blocks at once: what it takes to probe the levels is then hardly for each block.
        for some in asked.to_batches(max_chunksize=max(1, _ASKED_BYTES * len(asked) // max(1, asked.nbytes))):
            words, pairs = some["words"].flatten().to_numpy().view(np.uint64), some["pairs"].to_pylist()
            at = np.searchsorted(known[:-1], words)
            word_at = np.append(0, np.cumsum(some["words"].value_lengths().to_numpy()))
            pair_at = np.append(0, np.cumsum([len(packed) // 5 for packed in pairs]))
            of_words = _levels(segment, _short(words, bits))
            of_pairs = _levels(segment, _unpack(b"".join(pairs), some["bucket"][0].as_py(), bits))
            columns = [
                some["block"],
                some["bucket"],
                pa.ListArray.from_arrays(pa.array(word_at, pa.int32()), pa.array(np.where(known[at] == words, n[at], 0))),
                pa.array([of_words[i:j].tobytes() for i, j in pairwise(word_at)], pa.binary()),
                pa.array([of_pairs[i:j].tobytes() for i, j in pairwise(pair_at)], pa.binary()),
            ]
            found.append(pa.RecordBatch.from_arrays(columns, schema=answers))
        return pa.Table.from_batches(found, answers)

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        words, pairs = distinct(texts)
        found = found.sort_by("bucket")
        n = found["n"].combine_chunks().flatten().to_numpy()
        word_levels, pair_levels = (np.frombuffer(_join(found[c]), np.uint8) for c in ("word_levels", "pair_levels"))
        logs, columns = np.log10(n + 1), []
        for tokens, before in token_blocks(texts["text"]):
            at = _places(words, tokens)
            own = scores(before, word_levels[at], pair_levels[_places(pairs, _short(_pairs(tokens), bits))])
            n_known, base = (np.add.reduceat(x[at], before[:-1]) for x in ((n > 0).astype(np.int64), logs))
            columns.append((np.diff(before), own, n_known, base - np.diff(before) * floor))
        kept = texts.drop_columns(["block", "text"])
        for name, column in zip(("n_tokens", "score", "n_known", "base_score"), zip(*columns, strict=True), strict=True):
            kept = kept.append_column(name, pa.array(np.concatenate(column)))
        return kept

    bucket = F.shiftrightunsigned("word", 64 - bits).cast("int").alias("bucket")
    held = model.segments.unionByName(model.words.select(bucket, "word", "n"), allowMissingColumns=True)
    asked = blocks.applyInArrow(ask, "block bigint, bucket int, words array<bigint>, pairs binary")
    found = (
        asked.groupBy("bucket")
        .cogroup(held.groupBy("bucket"))
        .applyInArrow(answer, "block bigint, bucket int, n array<bigint>, word_levels binary, pair_levels binary")
    )
    return blocks.cogroup(found.groupBy("block")).applyInArrow(score, schema)


def _look_up(common):
    """Sums over each text's frequent words as one row, and each rarer word as a row to join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs = common.value
        for batch in batches:
            keys, first = batch.column("row_key").to_numpy(), 0
            for tokens, before in token_blocks(batch.column("text")):
                own = keys[first : first + len(before) - 1]
                first += len(own)
                at = np.minimum(np.searchsorted(words, tokens), max(0, len(words) - 1))
                known = words[at] == tokens if len(words) else np.zeros(len(tokens), bool)
                part = np.add.reduceat(np.where(known, logs[at] if len(words) else 0.0, 0.0), before[:-1])
                n_known = np.add.reduceat(known.astype(np.int64), before[:-1])
                rest = ~known
                owner = np.repeat(own, np.diff(before))[rest]
                none = np.zeros(len(owner))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([own, owner])),
                        # A text's own row looks up its key, which is no word's hash, so that these rows spread too.
                        pa.array(np.concatenate([own, tokens[rest].view(np.int64)])),
                        pa.array(np.concatenate([part, none])),
                        pa.array(np.concatenate([n_known, none.astype(np.int64)])),
                        pa.array(np.concatenate([np.zeros(len(own), bool), np.ones(len(owner), bool)])),
                    ],
                    names=["row_key", "word", "part", "n_known", "rare"],
                )

    return run


def score_texts(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text", extra: dict[str, Column] | None = None) -> DataFrame:
    """id, `extra`, n_tokens, score, n_known, base_score: one row per input row.

    `score` is the model's log10 probability of the text and its end.  `base_score`
    takes words as independent, with exact counts and one added to each; n_known
    counts the tokens that occur in the training texts.  Null texts are empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(F.col(id_col).isNull(), F.col(id_col), text).alias("row_key")
    rows = docs.select(F.col(id_col), *[c.alias(n) for n, c in (extra or {}).items()], key, text.alias("text"))
    typed = lambda *dropped: "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.drop(*dropped).schema)
    if model.filter is None:
        return _score_by_segments(
            model, rows, f"{typed('row_key', 'text')}n_tokens bigint, score double, n_known bigint, base_score double"
        )
    scored = _score_here(model, rows, f"{typed('text')}n_tokens bigint, score double")
    top = model.words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    words = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    common = docs.sparkSession.sparkContext.broadcast((words[order], np.log10(top["n"].to_numpy()[order] + 1)))
    looked = rows.select("row_key", "text").mapInArrow(
        _look_up(common), "row_key bigint, word bigint, part double, n_known bigint, rare boolean"
    )
    counted = F.coalesce("n", F.lit(0))
    base = (
        looked.join(model.words, "word", "left")
        .groupBy("row_key")
        .agg(
            F.sum(F.col("part") + F.when(F.col("rare"), F.log10(counted + 1)).otherwise(0)).alias("logs"),
            F.sum(F.col("n_known") + (F.col("rare") & (counted > 0)).cast("int")).alias("n_known"),
            F.count_if(~F.col("rare")).alias("copies"),
        )
    )
    floor = math.log10(model.n_tokens + model.n_words + 1)
    return (
        scored.join(base, "row_key")
        .withColumn("n_known", (F.col("n_known") / F.col("copies")).cast("long"))
        .withColumn("base_score", F.col("logs") / F.col("copies") - F.col("n_tokens") * floor)
        .drop("row_key", "logs", "copies")
    )
