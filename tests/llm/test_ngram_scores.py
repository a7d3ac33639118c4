from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from promokit.llm import ngram_scores, ngram_trie
from promokit.llm.ngram_trie import DISCOUNT, TrieLevel, elias_fano, elias_fano_get, restored
from tests.llm.corpus import documents, odd_rows, sentence


def plain_scores(rows, order):
    """Scores by counting all n-grams in dictionaries; every third id is held out."""
    texts = [(i, ["<start>", *(t or "").lower().split(), "\n"]) for i, t in rows]
    grams, totals, followers = Counter(), Counter(), Counter()

    def context(words, at, n):
        return n, tuple(words[max(0, at + 2 - n):at + 1])

    for doc_id, words in texts:
        if doc_id % 3:
            for at, word in enumerate(words[1:]):
                for n in range(1, order + 1):
                    before = context(words, at, n)
                    followers[before] += (before, word) not in grams
                    grams[before, word] += 1
                    totals[before] += 1
    tokens, kinds = totals[1, ()], followers[1, ()]
    for doc_id, words in texts:
        base = score = 0.0
        for at, word in enumerate(words[1:]):
            chance = (grams[(1, ()), word] + 1) / (tokens + kinds + 1)
            base += math.log10(chance)
            for n in range(2, order + 1):
                before = context(words, at, n)
                if totals[before]:
                    chance = (max(grams[before, word] - DISCOUNT, 0) + DISCOUNT * followers[before] * chance) / totals[before]
            score += math.log10(chance)
        yield doc_id, len(words) - 1, base, score


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_a_plain_model(spark, order):
    rng = random.Random(order)
    rows = [*odd_rows(), *((20 + i, sentence(rng, rng.randrange(60), 30)) for i in range(120))]
    docs = documents(spark, rows, extra=True).repartition(3, "doc_id")
    found = ngram_scores.score_texts(docs, F.col("doc_id") % 3 == 0, order=order).collect()
    got = sorted((r.doc_id, r.n_tokens, r.base_score, r.score) for r in found)
    for (doc_id, tokens, base, score), own in zip(sorted(plain_scores(rows, order)), got, strict=True):
        assert own[:2] == (doc_id, tokens)
        assert own[2] == pytest.approx(base) and own[3] == pytest.approx(score, abs=2e-4 * tokens)


def test_level_can_be_memory_mapped(tmp_path):
    rng = np.random.default_rng(1)
    contexts, words = rng.integers(0, 50, 4000, dtype=np.uint64), rng.integers(0, 90, 4000).astype(np.uint32)
    level = TrieLevel.build(contexts, words, np.ones(4000, np.uint32))
    level.save(str(tmp_path / "level"))
    mapped = TrieLevel.open(str(tmp_path / "level"))
    assert isinstance(mapped.successors, np.memmap)
    asked = np.arange(60, dtype=np.uint64).repeat(100), np.tile(np.arange(100, dtype=np.uint32), 60)
    seen, backoff = (restored(codes) for codes in mapped.query(*asked))
    sums = seen.reshape(60, 100).sum(axis=1) + backoff.reshape(60, 100)[:, 0]
    assert np.allclose(sums, 1, atol=1e-3)


def test_elias_fano_returns_every_value():
    for values in ([0], [0, 0, 0], [5, 5, 9, 1000, 100_000], np.sort(np.random.default_rng(2).integers(0, 1 << 40, 3000))):
        values = np.array(values)
        assert np.array_equal(elias_fano_get(elias_fano(values), np.arange(len(values))), values)


def test_no_documents_and_no_training(spark):
    assert ngram_scores.score_texts(documents(spark, []), F.lit(False)).count() == 0
    row = ngram_scores.score_texts(documents(spark, [(1, "a b")]), F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)


def test_default_model_tells_contexts_of_two_words_apart(spark):
    """After "b" alone, "c" and "d" are equally likely; the word before "b" decides."""
    rows = [(i, text) for i in range(1, 40, 3) for text in ("a b c", "x b d")] + [(0, "a b c"), (3, "a b d")]
    found = ngram_scores.score_texts(documents(spark, rows), F.col("doc_id") % 3 == 0).collect()
    score = {r.doc_id: r.score for r in found if r.held_out}
    assert score[0] > score[3] + 1


def test_tiny_probabilities_are_not_rounded_to_zero():
    """As after a context that was seen billions of times with few successors."""
    tiny = ngram_trie.restored(ngram_trie.quantise(np.array([0.0, 1e-30, 1.5 / 8e9, 2.0**-32, 1.0])))
    assert tiny[0] == 0 and (tiny[1:] > 0).all() and tiny[-1] == 1
