"""How quality filters act on each other, for every order in which they could run.

Each document gets a mask of the filters that it fails. Everything about any
order of the filters follows from how many documents have each mask, so one
pass over the texts is enough and 2^n counts per part of the corpus remain.

The last filter removes repeated texts, which needs all documents together. A
counting Bloom filter keeps most of them out of the shuffle: every task counts
the cells that its texts' digests fall on, the counts are added up, and a text
with a cell that no other text falls on is unique for certain. Only the others
are grouped by the SHA-256 of their whole text to find the smallest id of each.
With more documents than the cells can tell apart, more texts take that way; the
result is always the same.

Defined results: a null text counts as empty, and empty texts equal each other;
a null part is named by an empty string; a null id is never the smallest while
there is another, rows that repeat an id and its text do not count as repeats of
each other; labels without a document and null labels change nothing; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.llm.tables import broadcast_if_small, durable, read_corpus

# The filters' letters; each stands for a bit of the mask, the first for the lowest.
FILTERS = "ABCDE"
LEAST_WORDS = 200
# Least share of different words, and greatest share of capital letters, in percent.
LEAST_DISTINCT = 50
MOST_CAPITALS = 2
SYMBOLS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Bytes of UTF-8 that do not begin a character.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Cells of the counting Bloom filter; one bit of each is sent to every executor (16 MB).
CELLS = 1 << 27
HASHES = 4
# Cells that are added up together in one task.
SLICE = 1 << 21


def text_faults(text: bytes) -> int:
    """The mask of the filters A to D that a UTF-8 text fails.

    A: too few words; B: too few different words; C: too many capital letters;
    D: symbols that prose does not have.
    """
    words = text.split()
    characters = len(text.translate(None, CONTINUATION_BYTES))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS * characters) << 2
            | (SYMBOLS.search(text) is not None) << 3)


def _faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() for text in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), batch.column("part"), pa.array([text_faults(t) for t in texts], pa.int32()),
            pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["id", "part", "mask", "digest"])


def cells_of(digests: pa.Array, cells: int) -> np.ndarray:
    """The cells (hash, text) that texts fall on, taken from different bytes of their digests."""
    words = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)
    return (words[:, :HASHES].T % np.uint64(cells)).astype(np.int64)


def repeated_cells(digests: DataFrame, cells: int = CELLS) -> np.ndarray:
    """One bit per cell of a counting Bloom filter: whether more than one row of ``digests`` falls on it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A text that falls on one cell twice counts once.
            found = np.sort(cells_of(batch.column("digest"), cells), axis=0)
            again = np.concatenate([np.zeros((1, found.shape[1]), bool), found[1:] == found[:-1]])
            cell, number = np.unique(found[~again], return_counts=True)
            cuts = np.flatnonzero(np.diff(cell // SLICE, prepend=-1))
            parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(cell)])]
            yield pa.RecordBatch.from_arrays([
                pa.array([int(cell[p.start]) // SLICE for p in parts], pa.int32()),
                pa.array([(cell[p] % SLICE).astype("<u4").tobytes() for p in parts], pa.binary()),
                pa.array([np.minimum(number[p], 2).astype(np.uint8).tobytes() for p in parts], pa.binary())],
                ["slice", "cells", "counts"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, cell, count in zip(*(batch.column(i) for i in range(3))):
                total = totals.setdefault(number.as_py(), np.zeros(SLICE, np.uint8))
                cell = np.frombuffer(cell.as_buffer(), "<u4")
                total[cell] = np.minimum(total[cell] + np.frombuffer(count.as_buffer(), np.uint8), 2)
        for number, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()),
                                              pa.array([np.packbits(total > 1).tobytes()], pa.binary())], ["slice", "bits"])

    slices = -(-cells // SLICE)
    sketch = (digests.select("digest").mapInArrow(counted, "slice int, cells binary, counts binary")
              .repartition(slices, "slice").mapInArrow(merged, "slice int, bits binary"))
    bits = np.zeros((slices, SLICE // 8), np.uint8)
    for row in sketch.toLocalIterator():
        bits[row.slice] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _perhaps_repeated(spark: SparkSession, bits: np.ndarray, cells: int) -> Column:
    """Whether all cells of a digest are shared, so that its text may occur more than once."""
    shared = spark.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def repeated(digests: pa.Array) -> pa.Array:
        found = cells_of(digests, cells)
        return pa.array((shared.value[found >> 3] >> (7 - (found & 7)).astype(np.uint8) & 1).all(axis=0))

    return repeated("digest")


def filter_faults(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
                  cells: int = CELLS) -> DataFrame:
    """``(id, part, mask)`` per document: the filters it fails as bits, in the order of ``FILTERS``."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = durable(rows.mapInArrow(_faults, rows.select("id", "part").schema.add("mask", "integer").add("digest", "binary")))
    perhaps = _perhaps_repeated(docs.sparkSession, repeated_cells(found, cells), cells)
    firsts = (found.filter(perhaps).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
              .filter("copies > 1").select("digest", "first"))
    repeats = F.coalesce(~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    return found.join(broadcast_if_small(firsts), "digest", "left").select(
        "id", "part", F.col("mask").bitwiseOR(F.when(repeats, 16).otherwise(0)).alias("mask"))


def order_steps(faults: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What each filter does at each step of every possible order, per part.

    ``faults`` comes from :func:`filter_faults`; ``labels`` has 0 or 1 in
    ``quality`` and ``toxic`` for some ids. See :func:`filter_interactions`
    for the columns.
    """
    marks = labels.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    masks = (faults.join(marks, F.col("id") == F.col("labelled"), "left").groupBy("part", "mask")
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))

    steps, bit = [], {letter: 1 << i for i, letter in enumerate(FILTERS)}
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            steps.append(f"('{''.join(order)}', {step}, {before}, {bit[letter]})")
            before |= bit[letter]
    orders = F.expr(f"inline(array({', '.join(f'struct{s}' for s in steps)})) as (filter_order, step, before, own)")

    def total(of: str, where) -> Column:
        return F.aggregate(F.filter("masks", where), F.lit(0).cast("long"), lambda s, m: s + m[of])

    before, own = F.col("before"), F.col("own")

    def fails(m, bits):
        return m["mask"].bitwiseAND(bits) != 0

    def removed(m):
        return fails(m, own) & ~fails(m, before)

    # Of all orders, a filter comes first among the k that a document fails in one out of k.
    share = F.aggregate(F.filter("masks", lambda m: fails(m, own)), F.lit(0).cast("long"), lambda s, m: s + (
        m["n"] * F.lit(factorial(len(FILTERS))) / F.bit_count(m["mask"])).cast("long"))
    return parts.select("part", "masks", orders).select(
        "part", "filter_order", "step",
        total("n", lambda m: ~fails(m, before.bitwiseOR(own))).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda m: fails(m, own) & fails(m, before)).alias("redundant"),
        total("n", lambda m: m["mask"] == own).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        share.alias("shapley"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, order of the five filters and step, what the filter of that step does.

    ``kept`` documents remain after the step and ``removed`` go in it;
    ``redundant`` ones fail its filter but are gone already; ``unique_fails``
    fail no other filter. ``good_lost`` and ``toxic_lost`` are the removed ones
    labelled so. ``shapley`` is what the filter removes, summed over all orders.
    """
    faults = filter_faults(read_corpus(spark, base_dir, "documents"))
    return order_steps(faults, read_corpus(spark, base_dir, "labels"))
