"""Language identification with a string kernel.

Two texts are as similar as the character n-grams of one to four bytes that they
share, presence only.  A bounded sample of labelled texts is mapped onto a few of
its own members (Nystroem landmarks), and ridge regression separates each language
from the rest in that space.  The kernel is linear in the presence vectors, so the
landmarks fold into one weight matrix, and whole batches of texts are scored by a
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geozones.llm.text_arrays import text_blocks

#: Labelled texts to learn from: at most about this many in all, spread evenly over the languages.
SAMPLE_TEXTS = 2000
LANDMARKS = 256
RIDGE = 1e-3
#: Presence bits of a text.  n-grams that fall on the same bit count as one.
BITS = 1 << 15
ORDERS = (1, 2, 3, 4)
UNKNOWN = "und"

_FOLD = np.full(256, 32, np.uint32)
_FOLD[0x80:] = np.arange(0x80, 0x100)
for _c in range(ord("a"), ord("z") + 1):
    _FOLD[_c] = _FOLD[_c - 32] = _c


def presence_vectors(column: pa.Array) -> Iterator[np.ndarray]:
    """For groups of texts, the 0/1 rows of n-grams present, scaled to length 1 (all 0 for an empty text).

    Letters are folded to lower case and everything else in ASCII counts as a blank.
    """
    for first, last, data, offsets in text_blocks(column, 1 << 18):
        folded = _FOLD[data]
        rows = np.repeat(np.arange(last - first, dtype=np.int64), np.diff(offsets)) * BITS
        present = np.zeros((last - first) * BITS, np.float32)
        gram = np.zeros(len(folded), np.uint32)
        for n in range(1, max(ORDERS) + 1):
            # gram[i] covers n bytes from i on; the last n - 1 of a text would reach into the next one.
            gram = gram[: len(folded) - n + 1] * np.uint32(0x01000193) + folded[n - 1 :] + np.uint32(n)
            whole = rows[: len(gram)] == rows[n - 1 :]
            spread = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS.bit_length() + 1)
            present[(rows[: len(gram)] + spread)[whole]] = 1
        present = present.reshape(last - first, BITS)
        yield present / np.maximum(np.sqrt(present.sum(1, keepdims=True)), 1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.packbits(row > 0).tobytes() for rows in presence_vectors(batch.column("text")) for row in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("place"), pa.array(rows, pa.binary())], names=["lang", "place", "bits"]
        )


def learn(labelled: DataFrame, text_col: str, lang_col: str, order: Column) -> tuple[list[str], np.ndarray]:
    """Languages and their weights per presence bit, from a sample fixed by `order`, a 64-bit hash.

    Each language gives its first texts by `order`, so the sample is the same on
    every run and holds every language.  Only texts that a share of the hash's range
    lets through are looked at, about four times as many as are needed, and of
    these presence bits alone travel, 4 KB a text.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), order.alias("place")
    )
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return [], np.zeros((BITS, 0), np.float32)
    each = max(4, SAMPLE_TEXTS // len(languages))
    last = {lang: min(2**63 - 1, int(2**64 * 4 * (each + 16) / n) - 2**63) for lang, n in counts.items()}
    limits = F.create_map(*[F.lit(x) for pair in last.items() for x in pair])
    near = usable.where(F.col("place") <= F.element_at(limits, F.col("lang")))
    packed = near.mapInArrow(_pack, "lang string, place long, bits binary")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "bits"))
    sample = packed.withColumn("rank", rank).where(F.col("rank") <= each).collect()
    sample.sort(key=lambda r: (r["lang"], r["rank"]))
    packed = [np.frombuffer(r["bits"], np.uint8) for r in sample]

    def vectors(part: list[np.ndarray]) -> np.ndarray:
        rows = np.unpackbits(np.stack(part), axis=1).astype(np.float32)
        return rows / np.maximum(np.sqrt(rows.sum(1, keepdims=True)), 1)

    targets = np.array([[r["lang"] == lang for lang in languages] for r in sample], np.float64)
    chosen = np.random.default_rng(5).permutation(len(packed))[:LANDMARKS]
    landmarks = vectors([packed[k] for k in chosen])
    # A few texts at a time are unpacked, so that the sample stays small in memory.
    near = np.concatenate([vectors(packed[k : k + 64]) @ landmarks.T for k in range(0, len(packed), 64)])
    near = near.astype(np.float64)
    # Regularised least squares in the landmarks' space: (K'K + ridge * n * K_mm) a = K'y.
    system = near.T @ near + RIDGE * len(packed) * near[chosen] + 1e-6 * len(packed) * np.eye(len(chosen))
    return languages, (landmarks.T @ np.linalg.solve(system, near.T @ targets)).astype(np.float32)


def identify(
    docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text", extra: tuple[str, ...] = ()
) -> DataFrame:
    """id, the `extra` columns, lang_pred and score: one row per input row.

    score is the regression value of the best language, cut to 0..1.  Texts that are
    null or have no letter are `und` with score 0, as is everything if the model has
    no language.
    """
    languages, weights = model
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept = docs.select(F.col(id_col), *extra, F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            best, score = np.full(len(text), len(languages)), np.zeros(len(text))
            if languages:
                values = np.concatenate([rows @ shared.value for rows in presence_vectors(text)] or [np.zeros((0, 1))])
                known = np.fromiter((any(map(str.isalpha, t.as_py() or "")) for t in text), bool, len(text))
                best = np.where(known, values.argmax(1), best)
                score = np.where(known, np.clip(values.max(1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                names=[*batch.schema.names[:-1], "lang_pred", "score"],
            )

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.drop("_text").schema)
    return kept.mapInArrow(run, f"{schema}lang_pred string, score double")
