"""The merge encoder against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from geozones.llm import merge_encoding


@pytest.fixture(scope="module")
def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts() -> list[str]:
    pick = random.Random(3)
    letters = "aAbeintshor ĿéßΣσ<|>'12́Å漢字😀İ\x85\xa0\x1c\0\n"
    texts = ["".join(pick.choices(letters, k=pick.randrange(60))) for _ in range(3000)]
    special = "x<|endoftext|>y <|startoftext|><|endof"
    return [*texts, special, "a" * 5000, "that's they'll WE'RE", "", " \n", "the river and the stone " * 60_000]


def test_same_tokens_as_the_library(vocabulary_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_file)
    with open(vocabulary_file, "rb") as f:
        data = f.read()
    model, texts_of = merge_encoding.MergeModel(data), merge_encoding.TokenTexts(data)
    texts = odd_texts()
    for text, wanted in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = model.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == wanted.ids, repr(text[:80])
        assert texts_of.decode(ids).decode() == library.decode(wanted.ids, skip_special_tokens=False)


def test_every_token_is_its_own_encoding(vocabulary_file):
    """Merging a token's characters gives that token, which the search relies on."""
    with open(vocabulary_file, "rb") as f:
        model = merge_encoding.MergeModel(f.read())
    pairs = [(a, b) for a, b in zip(model._left, model._right) if a is not None]
    for token, (left, right) in enumerate(zip(model._left, model._right)):
        if left is not None:
            rank = model._rank_of_pair.pop((left, right))
            assert model._compatible((left, right)), token
            model._rank_of_pair[left, right] = rank
    assert len(pairs) > 40_000


def test_documents(spark, vocabulary_file):
    rows = [(1, "Hello river", "x"), (2, None, "y"), (2, "", None), (None, "Hello river", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = merge_encoding.encode_documents(docs, vocabulary_file)
    assert [(r.doc_id, r.n_tokens, len(r.ids)) for r in encoded.collect()] == [(1, 2, 8), (2, 0, 0), (2, 0, 0), (None, 2, 8)]
    decoded = merge_encoding.decode_documents(encoded, vocabulary_file).collect()
    assert [(r.doc_id, r.text) for r in decoded] == [(1, "hello</w> river</w>"), (2, ""), (2, ""), (None, "hello</w> river</w>")]
    assert merge_encoding.encode_documents(docs.limit(0), vocabulary_file).count() == 0
