"""Language-model scores against plain counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from geozones.llm import ngram_model

SCHEMA = "doc_id long, text string"


def tokens(text: str | None) -> list[str]:
    return [w.lower() for w in (text or "").split()] + ["\n"]


def quantised(count: int) -> float:
    """The largest of 1, 2, 2.83, 4, 5.66, 8 ... up to the count."""
    return 2 ** (math.floor(2 * math.log2(count) + 1e-9) / 2) if count > 1 else count


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(5)
    words = [f"Word{int(rng.paretovariate(0.7)) % 900}" for _ in range(6000)]
    rows = [(i, " ".join(words[i * 40 : i * 40 + rng.randrange(1, 60)])) for i in range(120)]
    return rows + [(200, None), (201, ""), (202, " ".join(words)), (203, rows[3][1]), (204, rows[3][1])]


def test_scores_equal_plain_counts(spark, texts):
    train, all_texts = texts[::2], spark.createDataFrame(texts, SCHEMA)
    words, pairs = Counter(), Counter()
    for _, text in train:
        own = tokens(text)
        words.update(own)
        pairs.update(zip(["\n", *own], own))
    n, v = sum(words.values()), len(words)
    trust = min(0.9, (sum(pairs.values()) - len(pairs)) / n)

    def chance(before: str, word: str) -> float:
        known = quantised(words[before])
        likely = min(1, quantised(pairs[before, word]) / known / math.sqrt(2)) if known else 0
        return trust * likely + (1 - trust) * (quantised(words[word]) + 1) / (n + v + 1)

    model = ngram_model.learn(spark.createDataFrame(train, SCHEMA))
    assert (model.n_tokens, model.n_words, round(model.known_share, 9)) == (n, v, round(trust, 9))
    found = {r.doc_id: r for r in ngram_model.score_texts(all_texts, model).collect()}
    assert len(found) == len(texts)
    close = 0
    for doc, text in texts:
        own, row = tokens(text), found[doc]
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in words for w in own))
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (n + v + 1)) for w in own))
        score = sum(math.log10(chance(a, b)) for a, b in zip(["\n", *own], own))
        # The filter takes about one absent n-gram in 150 for present.
        close += abs(row.score - score) < 0.05 * len(own)
    assert close > 0.9 * len(texts)


def test_filter_as_a_table_gives_the_same_scores(spark, texts, monkeypatch):
    monkeypatch.setattr(ngram_model, "_BUCKET_TOKENS", 100)
    monkeypatch.setattr(ngram_model, "_BLOCK_BYTES", 3000)
    docs = spark.createDataFrame(texts + texts[:1], SCHEMA)
    known = docs.where("doc_id % 2 = 0")
    scored = [ngram_model.score_texts(docs, ngram_model.learn(known, most)) for most in (1 << 26, 0)]
    scores = [
        sorted((r.doc_id, r.n_tokens, round(r.score, 6), r.n_known, round(r.base_score, 6)) for r in found.collect()) for found in scored
    ]
    assert scores[0] == scores[1] and len(scores[0]) == len(texts) + 1
    assert ngram_model.score_texts(docs.limit(0), ngram_model.learn(known, 0)).count() == 0
    nothing = ngram_model.learn(known.limit(0), 0)
    assert ngram_model.score_texts(docs, nothing).count() == len(texts) + 1
    assert ngram_model.score_texts(docs.limit(0), nothing).count() == 0


def test_a_large_filter_answers_for_word_counts_too(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA)
    plan = ngram_model.score_texts(docs, ngram_model.learn(docs, 0))._jdf.queryExecution().optimizedPlan().toString()
    # Occurrences of words are not sent one by one to be joined with their counts.
    assert "FlatMapCoGroupsInArrow" in plan and "Join" not in plan
