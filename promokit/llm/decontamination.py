"""Find passages of benchmark items in training documents.

Every 13 consecutive words of an item, or the whole of a shorter item, are a
test phrase. Some documents at a time become a shard with an FM-index of its
own, in which all phrases are searched at once. Overlapping occurrences merge
into spans to remove.

A word that no item has cannot be inside an occurrence, so such words only
separate the indexed text, and stretches between them that are shorter than the
shortest phrase are left out of it.

Items are taken in blocks of bounded size. One block is broadcast at a time,
and what it finds is merged with the spans of the blocks before.

Defined results: a null text has no words and no hits; an item without words
has no phrase; a phrase of an item without id counts its words as hit but names
no item; rows that repeat an item id are one item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.llm.fm_index import FMIndex
from promokit.llm.tables import read_corpus

PHRASE_WORDS = 13
# A document is contaminated when at least this share of its words, in percent, is hit.
MIN_PERCENT = 5
# Item words from which a block of items is closed.
BLOCK_WORDS = 2_000_000
# Document words from which a shard is closed; a worker holds one shard at a time.
SHARD_WORDS = 250_000

# ASCII letters in lower case, digits and all other characters' bytes; other ASCII becomes a space.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_OTHER = 1


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class Phrases:
    """The different test phrases of a block of items, as word numbers from 2 on."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], size: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, words in items:
            ids = [self.numbers.setdefault(word, len(self.numbers) + 2) for word in words]
            for i in range(max(1, len(ids) - size + 1)):
                owners.setdefault(tuple(ids[i:i + size]), set()).update([item_id] if item_id is not None else [])
        owners.pop((), None)
        self.items = [sorted(names) for names in owners.values()]
        self.lengths = np.array([len(phrase) for phrase in owners], np.int64)
        self.rows = np.zeros((len(owners), size), np.int64)
        for row, phrase in zip(self.rows, owners):
            row[size - len(phrase):] = phrase


def find_phrases(texts: list[list[bytes]], phrases: Phrases) -> Iterator[tuple[list[tuple[int, int]], set[str]]]:
    """Merged spans (first word, word after the last) and item ids found in each text of a shard."""
    get = phrases.numbers.get
    numbers = [np.fromiter(map(get, words, repeat(_OTHER)), np.int64, len(words)) for words in texts]
    starts = np.cumsum([0, *(len(n) + 1 for n in numbers)])
    shard = np.full(starts[-1], _OTHER)
    for start, ids in zip(starts, numbers):
        shard[start:start + len(ids)] = ids
    edges = np.flatnonzero(np.diff(np.concatenate([[False], shard != _OTHER, [False]]).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    long = ends - begins >= (phrases.lengths.min() if len(phrases.lengths) else 1)
    keep = np.zeros(len(shard) + 1, np.int64)
    keep[begins[long]] += 1
    keep[np.minimum(ends[long] + 1, len(shard))] -= 1
    places = np.flatnonzero(np.cumsum(keep)[:-1] > 0)

    index = FMIndex(shard[places], len(phrases.numbers) + 2)
    low, high = index.search(phrases.rows, phrases.lengths)
    times = high - low
    which = np.repeat(np.arange(len(times)), times)
    rows = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + low[which]
    first = places[index.locate(rows)]
    marks = np.zeros(len(shard) + 1, np.int64)
    np.add.at(marks, first, 1)
    np.add.at(marks, first + phrases.lengths[which], -1)
    hit = np.concatenate([[False], np.cumsum(marks)[:-1] > 0, [False]])
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    begins, ends = edges[::2], edges[1::2]

    text_of = np.searchsorted(starts, first, side="right") - 1
    items: list[set[str]] = [set() for _ in texts]
    for text, phrase in np.unique(np.stack([text_of, which], axis=1), axis=0).tolist():
        items[text].update(phrases.items[phrase])
    cuts = np.searchsorted(begins, starts)
    for i, start in enumerate(starts[:-1]):
        part = slice(cuts[i], cuts[i + 1])
        yield list(zip((begins[part] - start).tolist(), (ends[part] - start).tolist())), items[i]


def shards(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """The texts' words in shards of bounded size, exceeded by no more than one text."""
    shard, words = [], 0
    for text in texts:
        shard.append(words_of(text))
        words += len(shard[-1])
        if words >= SHARD_WORDS:
            yield shard
            shard, words = [], 0
    if shard:
        yield shard


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _item_blocks(items: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[Phrases]:
    """The items' phrases in blocks of bounded size; at least one block."""
    block, words = [], 0
    for item_id, text in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        block.append((item_id, words_of(text)))
        words += len(block[-1][1])
        if words >= BLOCK_WORDS:
            yield Phrases(block, size)
            block, words = [], -1
    if words >= 0:
        yield Phrases(block, size)


RESULT_TYPE = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: int, stop: int>>>"


def mark_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", out_col: str = "passages",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with a struct column of the benchmark passages in each whole text.

    It holds the numbers of words and of hit words, the ids of the items found
    and the merged spans of hit words.
    """
    found = F.lit(None).cast(RESULT_TYPE)
    for block in _item_blocks(items, item_id_col, item_text_col, phrase_words):
        found = _search(docs.sparkSession, block)(F.col(text_col), found)
    return docs.withColumn(out_col, found)


def _search(spark: SparkSession, block: Phrases):
    shared = spark.sparkContext.broadcast(block)

    @F.arrow_udf(RESULT_TYPE)
    def passages(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        found = ((len(own), *hits) for shard in shards(text.as_py() for text in texts)
                 for own, hits in zip(shard, find_phrases(shard, shared.value)))
        for (n_words, spans, items), old in zip(found, before):
            if old := old.as_py():
                spans = merge_spans(spans + [(s["start"], s["stop"]) for s in old["spans"]])
                items = items.union(old["items"])
            rows.append({"n_words": n_words, "n_hit": sum(b - a for a, b in spans), "items": sorted(items),
                         "spans": [{"start": a, "stop": b} for a, b in spans]})
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                                         ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]))

    return passages


def contaminated(passages: str = "passages", min_percent: int = MIN_PERCENT) -> Column:
    """Whether enough of a document's words are benchmark passages."""
    hit, words = F.col(f"{passages}.n_hit"), F.col(f"{passages}.n_words")
    return (hit > 0) & (100 * hit >= min_percent * words)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how much of it and which benchmark items it repeats."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    marked = mark_passages(docs, read_corpus(spark, base_dir, "benchmark")).drop("text")
    return marked.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "passages.items"), 256).alias("items_sha256"), contaminated().alias("contaminated"))
