from __future__ import annotations

import random

import numpy as np

from promokit.llm import decontamination
from promokit.llm.fm_index import FMIndex
from tests.llm.corpus import documents, odd_rows, sentence


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    for symbols, length in [(3, 200), (6, 500), (40, 300), (4, 1), (3, 0)]:
        text = rng.integers(1, symbols, length)
        text = np.concatenate([text, text[: length // 2]])
        index = FMIndex(text, symbols, sample=4)
        phrases = np.zeros((60, 5), np.int64)
        lengths = rng.integers(1, 6, 60)
        for row, size in zip(phrases, lengths):
            row[5 - size:] = rng.integers(1, symbols, size)
        low, high = index.search(phrases, lengths)
        for row, size, a, b in zip(phrases, lengths, low, high):
            phrase = row[5 - size:].tolist()
            places = [i for i in range(len(text) - size + 1) if text[i:i + size].tolist() == phrase]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == places


def expected(text, items, size=13):
    words = decontamination.words_of(text)
    hit, names = [False] * len(words), set()
    for name, item in items:
        item_words = decontamination.words_of(item)
        for i in range(max(1, len(item_words) - size + 1)):
            phrase = item_words[i:i + size]
            for at in range(len(words) - len(phrase) + 1):
                if phrase and words[at:at + len(phrase)] == phrase:
                    hit[at:at + len(phrase)] = [True] * len(phrase)
                    names.update([name] if name else [])
    return len(words), sum(hit), sorted(names)


def test_passages_match_a_plain_search(spark, monkeypatch):
    rng = random.Random(4)
    items = [(f"item{i}", sentence(rng, rng.choice([3, 13, 40]))) for i in range(12)]
    items += [("item1", "a second row of item1"), (None, items[3][1]), ("none", None), ("empty", "...")]
    texts = [None, "", *(sentence(rng, 50) for _ in range(10))]
    for _ in range(40):
        source = rng.choice(items[:13])[1].upper().split()
        cut = rng.randrange(max(1, len(source) - 12))
        texts.append(f"{sentence(rng, 20)}, {'-'.join(source[cut:cut + rng.choice([5, 13, 20, 99])])}. {sentence(rng, 9)}")
    docs = documents(spark, list(enumerate(texts)), extra=True).drop("passages")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for words_in_block in (2_000_000, 60):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", words_in_block)
        for row in decontamination.mark_passages(docs, benchmark).collect():
            found = row.passages
            assert (found.n_words, found.n_hit, list(found["items"])) == expected(texts[row.doc_id], items)
            assert sum(s.stop - s.start for s in found.spans) == found.n_hit


def test_texts_are_searched_in_shards_of_bounded_size(monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 100)
    rng = random.Random(2)
    items = [(f"item{i}", sentence(rng, 20)) for i in range(5)]
    texts = [None, "", *(f"{sentence(rng, rng.randrange(60))} {rng.choice(items)[1]}" for _ in range(40)), None]
    shards = list(decontamination.shards(texts))
    assert max(sum(map(len, shard)) for shard in shards) < 100 + 80
    phrases = decontamination.Phrases([(name, decontamination.words_of(text)) for name, text in items], 13)
    found = [(len(words), sum(b - a for a, b in spans), sorted(names)) for shard in shards
             for words, (spans, names) in zip(shard, decontamination.find_phrases(shard, phrases))]
    assert found == [expected(text, items) for text in texts]


def test_odd_rows_and_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id string, text string")
    found = decontamination.mark_passages(documents(spark, odd_rows()), nothing)
    assert [r.passages.n_hit for r in found.collect()] == [0] * 9
    assert found.filter(decontamination.contaminated()).count() == 0
    assert decontamination.mark_passages(documents(spark, []), nothing).count() == 0
