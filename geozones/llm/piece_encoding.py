"""Encoding texts into sentence pieces and back, giant texts in parallel chunks.

The best segmentation maximises the summed scores of its pieces.  A text of any
length is cut into chunks of equal size; what a chunk does to the ways of crossing
its borders is a small matrix under (max, +).  Products of these matrices are
associative, and tell for every border where the best segmentation cuts next to it.
Each chunk is then segmented by itself between its two cuts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.llm.row_keys import KEY, row_key

#: Characters per chunk.  Shorter texts are encoded in one go.
CHUNK_CHARS = 1 << 15
#: Characters that the vocabulary's own encoder gets at once; its sums are exact up to here.
_SPAN = 400
_SPACE = "▁"


class PieceModel:
    """Pieces with their scores, read from the bytes of a SentencePiece model file."""

    def __init__(self, data: bytes) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        model.ParseFromString(data)
        normal = [p for p in model.pieces if p.type == p.NORMAL]
        lowest = min((p.score for p in normal if p.score > -1e6), default=0.0)
        for p in normal:  # placeholders for "never" would swallow all differences between other paths
            p.score = max(p.score, lowest - 1)
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.ids = {p.piece: (k, p.score) for k, p in enumerate(model.pieces) if p.type == p.NORMAL}
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(model.pieces) if p.type == p.BYTE}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary has no byte pieces, so it can't hold every text")
        self.unknown = min(s for _, s in self.ids.values()) - 10
        self.longest = max(map(len, self.ids))
        self.texts = [p.piece.replace(_SPACE, " ").encode() for p in model.pieces]
        for value, k in self.bytes.items():
            self.texts[k] = bytes([value])
        #: Whether no piece holds a space after another character, so that texts can be cut before spaces.
        self.cut_at_spaces = not any(_SPACE in p.lstrip(_SPACE) for p in self.ids)

    def steps(self, text: str, at: int) -> Iterator[tuple[int, float]]:
        """(length, score) of the pieces that `text` has at `at`; an unknown character is a piece of its own."""
        single = False
        for n in range(1, min(self.longest, len(text) - at) + 1):
            found = self.ids.get(text[at : at + n])
            if found:
                single |= n == 1
                yield n, found[1]
        if not single:
            yield 1, self.unknown

    def cut_after(self, text: str, at: int) -> int:
        """The first place from `at` on that no piece spans, or -1."""
        while self.cut_at_spaces and 0 < (at := text.find(" ", at)):
            if text[at - 1] != " ":
                return at
            at += 1
        return -1

    def cut_before(self, text: str, at: int) -> int:
        """The last place up to `at` that no piece spans, or -1."""
        while self.cut_at_spaces and 0 < (at := text.rfind(" ", 0, at + 1)):
            if text[at - 1] != " ":
                return at
            at -= 1
        return -1

    def transfer(self, text: str, inside: int) -> np.ndarray:
        """Best scores from entering after a characters to leaving b characters past `inside`.

        `text` runs on past the border as far as a piece can.  If the chunk can be cut
        somewhere, only what lies before the first and after the last cut matters; the
        middle adds the same to every entry and is left out.
        """
        first = self.cut_after(text, self.longest)
        last = self.cut_before(text, inside - 1)
        if 0 < first <= last:
            head = self._paths(text[:first], first)[:, :1]
            tail = self._paths(text[last:], inside - last)[:1]
            return head + tail
        return self._paths(text, inside)

    def _paths(self, text: str, inside: int) -> np.ndarray:
        width = self.longest
        text = text.replace(" ", _SPACE)
        best = np.full((inside + width, width), -np.inf)
        best[np.arange(width), np.arange(width)] = 0
        for at in range(inside):
            for n, score in self.steps(text, at):
                np.maximum(best[at + n], best[at] + score, out=best[at + n])
        return best[inside:].T

    def _long_span(self, text: str) -> list[int]:
        """Segmentation of a text without cuts, by exact sums."""
        text = text.replace(" ", _SPACE)
        best, back = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
        for at in range(len(text)):
            for n, score in self.steps(text, at):
                if best[at] + score > best[at + n]:
                    best[at + n], back[at + n] = best[at] + score, at
        ids, end = [], len(text)
        while end:
            piece = text[back[end] : end]
            found = self.ids.get(piece)
            ids += [found[0]] if found else [self.bytes[b] for b in reversed(piece.encode())]
            end = back[end]
        return ids[::-1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text.  The sign that stands for a space in pieces is written as bytes."""
        spans, owners, long_spans = [], [], {}
        for k, text in enumerate(texts):
            for part, between in _parts(text):
                if between:
                    long_spans[len(spans)] = [self.bytes[b] for b in _SPACE.encode()]
                    spans.append("")
                    owners.append(k)
                at = 0
                while at < len(part):
                    end = len(part) if len(part) - at <= _SPAN else self.cut_before(part, at + _SPAN)
                    if end <= at:
                        end = self.cut_after(part, at + 1)
                        end = len(part) if end < 0 else end
                    if end - at > _SPAN:
                        long_spans[len(spans)] = self._long_span(part[at:end])
                    spans.append("" if len(spans) in long_spans else part[at:end])
                    owners.append(k)
                    at = end
        found = self.encoder.encode(spans, num_threads=1) if spans else []
        for k, ids in long_spans.items():
            found[k] = ids
        edges = np.searchsorted(owners, np.arange(len(texts) + 1))
        return [
            np.fromiter(chain.from_iterable(found[a:b]), np.int32) for a, b in zip(edges[:-1], edges[1:], strict=True)
        ]

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 bytes of the text that `ids` stand for."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))


def _parts(text: str) -> Iterator[tuple[str, bool]]:
    """The text between signs that stand for spaces, and whether such a sign comes before."""
    for k, part in enumerate(text.split(_SPACE)):
        yield part, k > 0


@lru_cache(maxsize=2)
def _model(data: bytes) -> PieceModel:
    return PieceModel(data)


def then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The transfer matrix of two neighbouring stretches: their product under (max, +)."""
    return (first[:, :, None] + second[None, :, :]).max(1)


def border_cuts(matrices: list[np.ndarray]) -> list[int]:
    """How far past each chunk's start the best segmentation has its first cut, with a 0 for the end."""
    rest = [matrices[-1]]
    for matrix in matrices[-2::-1]:
        rest.append(then(matrix, rest[-1][:, :1]))
    rest.reverse()
    cuts = [0]
    for k, matrix in enumerate(matrices[:-1]):
        cuts.append(int((matrix[cuts[-1]] + rest[k + 1][:, 0]).argmax()))
    return [*cuts, 0]


def _cut_chunks(size: int, longest: int):
    """Rows of long texts as rows of chunks, each with the characters after it that a piece could reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py()
                starts = range(0, len(text), size)
                for at in range(0, len(starts), 64):
                    own = starts[at : at + 64]
                    same = pa.array([row] * len(own), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(c.take(same) for c in batch.columns[:-1]),
                            pa.array([s // size for s in own], pa.int32()),
                            pa.array([min(size, len(text) - s) for s in own], pa.int32()),
                            pa.array([text[s : s + size + longest] for s in own], pa.string()),
                        ],
                        names=[*batch.schema.names[:-1], "chunk", "inside", "text"],
                    )

    return run


def encode_documents(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """id, chunk, ids, n_ids, exact: the piece ids of every text, one row per chunk in order.

    Texts of up to `chunk_chars` characters are one chunk.  `exact` says that the ids
    decode to the very characters they were made from.  A null text counts as empty
    and has no ids.  The vocabulary file is read where the job is planned.
    """
    with open(model_file, "rb") as f:
        data = f.read()
    model = _model(data)
    shared = docs.sparkSession.sparkContext.broadcast(data)
    longest = model.longest
    rows = docs.select(F.col(id_col).alias("id"), *row_key(id_col, text_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    is_long = F.length("text") > chunk_chars
    keys = "doc_key bigint, text_key bigint"
    chunks = rows.where(is_long).mapInArrow(
        _cut_chunks(chunk_chars, longest), f"id {kind}, {keys}, chunk int, inside int, text string"
    )

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(shared.value)
        for batch in batches:
            found = [
                pieces.transfer(text.as_py(), inside.as_py()).tobytes()
                for text, inside in zip(batch.column("text"), batch.column("inside"), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in (*KEY, "chunk")), pa.array(found, pa.binary())], names=[*KEY, "chunk", "m"]
            )

    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        chunk = table["chunk"].to_numpy()
        own = np.flatnonzero(np.diff(chunk, prepend=-1))  # rows repeated in full have the same chunks
        table = table.take(own)
        cuts = border_cuts([np.frombuffer(m, np.float64).reshape(longest, -1) for m in table["m"].to_pylist()])
        return table.drop(["m"]).append_column("enter", pa.array(cuts[:-1], pa.int32())).append_column(
            "leave", pa.array(cuts[1:], pa.int32())
        )

    cuts = (
        chunks.mapInArrow(transfer, f"{keys}, chunk int, m binary")
        .groupBy(*KEY)
        .applyInArrow(choose, f"{keys}, chunk int, enter int, leave int")
    )
    between = F.substring("text", F.col("enter") + 1, F.col("inside") + F.col("leave") - F.col("enter"))
    long_rows = chunks.join(cuts, [*KEY, "chunk"]).select("id", "chunk", between.alias("text"))
    short_rows = rows.where(~is_long).select("id", F.lit(0).alias("chunk"), "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column("text").to_pylist()
                ids = pieces.encode(texts)
                exact = [pieces.decode(i) == t.encode() for i, t in zip(ids, texts, strict=True)]
                sizes = np.array([len(i) for i in ids], np.int64)
                edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("chunk"),
                        pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(ids))),
                        pa.array(sizes),
                        pa.array(exact, pa.bool_()),
                    ],
                    names=["id", "chunk", "ids", "n_ids", "exact"],
                )

    return (
        short_rows.unionByName(long_rows)
        .mapInArrow(encode, f"id {kind}, chunk int, ids array<int>, n_ids bigint, exact boolean")
        .withColumnRenamed("id", id_col)
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """`encoded` with `text` in place of `ids`: the characters of each chunk."""
    with open(model_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())
    rows = encoded.select(*[c for c in encoded.columns if c != "ids"], "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(shared.value)
        for batch in batches:
            texts = [pieces.decode(i.values.to_numpy()).decode() for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string())], names=[*batch.schema.names[:-1], "text"]
            )

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.drop("ids").schema)
    return rows.mapInArrow(decode, f"{schema}text string")
