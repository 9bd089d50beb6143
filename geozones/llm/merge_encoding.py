"""Encoding texts with a vocabulary of ranked merges, and decoding them again.

Merging a word's symbols pair by pair, lowest rank first, always ends in the one row of tokens
in which every two neighbours leave the border between them alone.  So the merges need not be
played through: an Aho-Corasick automaton finds the longest token at every place of a word, a
table of compatible pairs accepts or rejects it beside the token before, and a rejected token
gives way to the next shorter one.  A place without any acceptable token is never tried again,
which keeps the search linear in the word's length.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters handled at once; longer texts are cut before white space.
_PART_CHARS = 1 << 20
#: Runs between spaces, words and pairs, of each kind, remembered by one Python worker before it starts afresh.
_REMEMBERED = 1 << 18
#: Bytes of results per Arrow batch.
_BATCH_BYTES = 1 << 23
#: What the last character of a word adds to its code, so that it differs from the same one inside a word.
_LAST = 256
#: Blocks without letters of recent Unicode versions, where libraries of different age split words alike.
_SETTLED = re.compile("[\0-\u052f\u2000-\u206f\u2100-\ua6ff]*")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and all others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class _Remembered(dict):
    """Results of `compute` by argument; cleared when full."""

    def __init__(self, compute) -> None:
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class MergeModel:
    """Tokens and merges of a byte-level vocabulary with a mark at word ends, read from a tokenizer file's bytes."""

    def __init__(self, data: bytes) -> None:
        import ahocorasick
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(data)
        vocab, mark = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if not mark or not split["invert"]:
            raise ValueError("the vocabulary needs a mark at word ends and a pattern for its words")
        self._library = Tokenizer.from_str(data.decode())
        self._byte_of = _byte_of_character()
        self._words = regex.compile(split["pattern"]["Regex"]).findall
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")").split

        form_of = {k: self._form(token, mark) for token, k in vocab.items()}
        n = 1 + max([*form_of, *self._special.values()])
        self._size, self._left, self._right = [0] * n, [None] * n, [None] * n
        #: Rank of the merge that makes a token; single characters come before all merges.
        self._rank = [-1] * n
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            token, pair = vocab[left + right], (vocab[left], vocab[right])
            self._rank[token], self._rank_of_pair[pair] = rank, rank
            self._left[token], self._right[token] = pair
        id_of = {form: k for k, form in form_of.items()}
        self._longest = ahocorasick.Automaton()
        self._shorter: list[int | None] = [None] * n
        for form, k in id_of.items():
            self._size[k] = len(form)
            self._longest.add_word(form, k)
            self._shorter[k] = next((id_of[form[:m]] for m in range(len(form) - 1, 0, -1) if form[:m] in id_of), None)
        self._longest.make_automaton()
        self._fits = _Remembered(self._compatible)
        self._of_word = _Remembered(self._encode_word)
        self._encoded = _Remembered(self._encode_run)

    def _form(self, token: str, mark: str) -> str:
        """A token as one character per byte, with the last of a word told apart."""
        ends_word = token.endswith(mark) and token != mark
        codes = [self._byte_of[c] for c in (token.removesuffix(mark) if ends_word else token)]
        codes[-1] += _LAST * ends_word
        return "".join(map(chr, codes))

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging the characters of both tokens together leaves the border between them alone.

        What touches the border grows on either side, lower ranks first.  The border goes as soon as
        the two parts that touch it could merge before either is merged with its own neighbour; of
        equal ranks the merge further left comes first.
        """
        left, right = pair
        lefts, rights = [(left, np.inf)], [(right, np.inf)]
        while self._right[left] is not None:
            lefts.append((self._right[left], self._rank[left]))
            left = self._right[left]
        while self._left[right] is not None:
            rights.append((self._left[right], self._rank[right]))
            right = self._left[right]
        while lefts and rights:
            (a, a_until), (b, b_until) = lefts[-1], rights[-1]
            across = self._rank_of_pair.get((a, b), np.inf)
            if across < a_until and across <= b_until and across < np.inf:
                return False
            (lefts if a_until <= b_until else rights).pop()
        return True

    def _encode_word(self, word: str) -> bytes:
        data = word.encode("utf-8", "surrogatepass").decode("latin-1")
        data = data[:-1] + chr(ord(data[-1]) + _LAST)
        tokens = [token for _, token in self._longest.iter_long(data)]
        fits = self._fits
        for pair in pairwise(tokens):
            if not fits[pair]:
                tokens = self._search(data)
                break
        return array("I", tokens).tobytes()

    def _search(self, data: str) -> list[int]:
        """The tokens of a word whose longest ones don't fit together."""
        size, shorter, fits, longest = self._size, self._shorter, self._fits, {}
        for end, token in self._longest.iter(data):  # later matches with the same start are longer
            longest[end + 1 - size[token]] = token
        tokens, at, closed, token = [], 0, set(), longest[0]
        while True:
            end = at + size[token]
            if end not in closed and (not tokens or fits[tokens[-1], token]):
                tokens.append(token)
                if end == len(data):
                    return tokens
                at, token = end, longest[end]
                continue
            while shorter[token] is None:
                closed.add(at)
                token = tokens.pop()
                at -= size[token]
            token = shorter[token]

    def _split(self, text: str) -> list[str]:
        if _SETTLED.fullmatch(text):
            # A capital sigma becomes the same small letter at every place.
            return self._words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        text = self._library.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_run(self, run: str) -> bytes:
        found = []
        if run.isalpha() and run.isascii():
            return self._of_word[run.lower()]
        for k, piece in enumerate(self._special_split(run)):
            if k % 2:
                found.append(self._special[piece].to_bytes(4, "little"))
            else:
                found += [self._of_word[word] for word in self._split(piece)]
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Ids of a text's tokens as little-endian unsigned 32-bit integers."""
        encoded = self._encoded
        # Words never reach across a space or a line's end, and runs between them repeat often.
        return b"".join([b"".join([encoded[run] for run in part.replace("\n", " ").split(" ")]) for part in _parts(text)])


class TokenTexts:
    """The texts of all tokens in one row of bytes, each followed by a space, and a table of where each begins."""

    def __init__(self, data: bytes) -> None:
        spec = json.loads(data)
        texts = {k: token for token, k in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        written = [f"{texts.get(k, '')} ".encode() for k in range(1 + max(texts))]
        self._texts = np.frombuffer(b"".join(written), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(t) for t in written])])

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts in UTF-8, with a space between any two."""
        tokens, found = np.frombuffer(ids, "<u4"), []
        for first in range(0, len(tokens), _PART_CHARS):
            part = tokens[first : first + _PART_CHARS]
            starts = self._offsets[part]
            sizes = self._offsets[part + 1] - starts
            ends = np.cumsum(sizes)
            found.append(self._texts[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)].tobytes())
        return b"".join(found)[:-1]


def _parts(text: str) -> Iterator[str]:
    """`text` in parts of bounded size, each but the first beginning with white space where there is any."""
    first = 0
    while len(text) - first > _PART_CHARS:
        cut = re.compile(r"[ \n]").search(text, first + _PART_CHARS)
        if cut is None:
            break
        yield text[first : cut.start()]
        first = cut.start()
    yield text[first:]


@lru_cache(maxsize=2)
def _encoder(data: bytes) -> MergeModel:
    return MergeModel(data)


@lru_cache(maxsize=2)
def _decoder(data: bytes) -> TokenTexts:
    return TokenTexts(data)


def _converted(rows: DataFrame, vocabulary_file: str, converter, kept: int, kind: pa.DataType, column: str) -> DataFrame:
    """The first `kept` columns of `rows`, and its last one sent through what `converter` makes of the vocabulary."""
    with open(vocabulary_file, "rb") as f:
        data = f.read()
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:kept]]
    names = [*rows.columns[:kept], column.split()[0]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = converter(data)
        for batch in batches:
            first, held, size = 0, [], 0
            for k, value in enumerate(batch.columns[-1]):
                held.append(convert(value.as_py()))
                size += len(held[-1])
                if size >= _BATCH_BYTES or k + 1 == batch.num_rows:
                    same = [c.slice(first, len(held)) for c in batch.columns[:kept]]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(held, pa.binary()).cast(kind)], names)
                    first, held, size = k + 1, [], 0

    return rows.mapInArrow(run, ", ".join([*fields, column]))


def encode_documents(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, `n_tokens`, and `ids`, its tokens as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens.  Special tokens written out in a text count as such.
    Repeated rows are encoded each for itself; other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    encoded = _converted(rows, vocabulary_file, lambda data: _encoder(data).encode, 1, pa.binary(), "_ids binary")
    return encoded.select(F.col("_id").alias(id_col), (F.length("_ids") / 4).cast("long").alias("n_tokens"), F.col("_ids").alias("ids"))


def decode_documents(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """The rows of `encode_documents` with `text`, the vocabulary's own spelling of their tokens, joined by spaces."""
    rows = encoded.select("*", F.col("ids").alias("_ids"))
    return _converted(rows, vocabulary_file, lambda data: _decoder(data).decode, len(encoded.columns), pa.string(), "text string")
