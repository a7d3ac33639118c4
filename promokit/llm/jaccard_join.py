"""Similarity join of documents on their word shingles, with PartEnum signatures.

Two documents are linked when the Jaccard similarity of their sets of distinct
word shingles reaches a threshold. Sets of similar size can only be that
similar if they differ in few elements. The hashed shingle domain is cut into
ranges, three adjacent ones forming a group, and there are enough groups that
at least one holds at most one of the differing elements. That group minus the
right one of its three ranges is identical in both sets. So every set emits,
for each group, the three signatures that leave one range out, and similar
sets share a signature. Sets of a few elements would leave most ranges empty;
they take every element as a range and leave out as many as may differ. Sizes
are cut into bands, each with its own number of groups; a set takes part in its
own band and in all larger ones where a partner may be.

The signatures only find candidates. Sizes and counts of elements by hash range
give an exact upper bound of the similarity, and the surviving pairs are
compared element by element. Sets that share signatures meet in common places
for that, so that a set travels once to a place and not once for each pair.

To keep groups of near copies from turning into all their pairs, a set is first
compared only with the one that it shares most signatures with, among the least
sets of its signatures. Links found so far are merged into components, and only
sets that share a signature but are still in different components are compared
further. Of these, a set with so many elements that no other one has that it
cannot be similar to any set it meets is left out at once, before there are
pairs. The others are first compared with a central set each, one with few
elements of its own: near copies differ least from the text they were made of,
so that this merges most of their group. Elements that only one set has also
sharpen the bound for the pairs that remain. No link between components is
lost, and identical sets are handled as one.

Defined results: a null text, and one without words, has an empty set and no
links; documents with fewer words than a shingle have their whole word sequence
as one element.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.llm.tables import broadcast_if_small, by_ids, durable, read_corpus
from promokit.operators.components import components

SHINGLE_WORDS = 5
# Least similarity of linked documents, in percent.
SIMILARITY = 80
# Ratio between the largest and the smallest set size of a band.
BAND_RATIO = 1.25
# Bands whose sets may differ in up to so many elements take every element as a range of its own.
FEW_DIFFERENT = 2
# Hash ranges in which the elements of a set are counted, up to 127 each, for the similarity bound.
COUNT_RANGES = 64
# Different words whose hashes a worker remembers before it starts afresh.
MAX_WORDS = 100_000
# Elements, 8 bytes each, of the sets that are compared in one place.
PLACE_ELEMENTS = 1 << 17
# Partners with which a set is compared at a time.
PARTNERS = 64
# Hashes that a worker gathers before it passes them on.
GATHERED = 1 << 18
# Elements that are searched together for those that only one set has.
SEARCHED = 1 << 19

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIXER
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_words = WordHashes()


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text, A-Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(_words) > MAX_WORDS:
        _words.clear()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    shingles = np.full(count, size, np.uint64)
    for i in range(size):
        shingles = shingles * _MULTIPLIER + hashes[i:i + count]
    return np.unique(mix(shingles))


def most_different(sizes, similarity: int):
    """The most elements by which two sets of ``sizes`` elements together (a number or an array) may differ when linked."""
    return (100 - similarity) * sizes // (100 + similarity)


@functools.lru_cache(maxsize=None)
def band_limits(band: int) -> tuple[int, int]:
    """The smallest and the largest set size of a band."""
    low = 1 if band == 0 else band_limits(band - 1)[1] + 1
    return low, max(low, int(low * BAND_RATIO))


@functools.lru_cache(maxsize=None)
def band_groups(band: int, similarity: int) -> tuple[int, np.ndarray]:
    """Spare groups of a band beyond those its sets' differences can spoil, and the limits of all hash ranges."""
    different = most_different(2 * band_limits(band)[1], similarity)
    spare = 1 + different // 32 if different else 0
    ranges = 3 * (different // 2 + 1 + spare)
    return spare, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)


def _without_few(mixed: np.ndarray, few: int) -> np.ndarray:
    """Sums of ``mixed`` values with up to ``few`` (0 to 2) of them left out."""
    sums = [mixed.sum(keepdims=True, dtype=np.uint64)]
    if few > 0:
        sums.append(sums[0] - mixed)
    if few > 1:
        first, second = np.triu_indices(len(mixed), 1)
        sums.append(sums[0] - mixed[first] - mixed[second])
    return np.concatenate(sums)


def signatures(elements: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """PartEnum signatures of a non-empty sorted set.

    A signature of no elements says little, as many sets share it. It is left
    out unless so many groups of this set are nearly empty that the differences
    to a partner of some size could spoil all others. A smaller partner has
    fewer groups, and only those count that both have.
    """
    size, band, found = len(elements), 0, []
    while band_limits(band)[1] < size:
        band += 1
    mixed = mix(elements * _MULTIPLIER)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed)])
    largest = 100 * size // similarity
    for number in count(band):
        low, high = band_limits(number)
        if number > band and largest < low:
            break
        different = most_different(size + min(high, largest), similarity)
        if most_different(2 * high, similarity) <= FEW_DIFFERENT:
            found.append(mix(_without_few(mixed, different) + mix(np.uint64([number << 40]) * _MULTIPLIER)))
            continue
        spare, limits = band_groups(number, similarity)
        groups = min((len(limits) + 1) // 3, different // 2 + 1 + spare)
        partners = np.arange(low if number > band else -(-similarity * size // 100), min(high, largest) + 1)
        theirs = most_different(partners + np.minimum(high, 100 * partners // similarity), similarity) // 2 + 1 + spare
        cuts = np.concatenate([[0], np.searchsorted(elements, limits), [size]])[:3 * groups + 1]
        parts = (sums[cuts[1:]] - sums[cuts[:-1]]).reshape(groups, 3)
        counts = np.diff(cuts).reshape(groups, 3)
        left = parts.sum(axis=1, keepdims=True, dtype=np.uint64) - parts
        filled = counts.sum(axis=1, keepdims=True) > counts
        place = np.arange(3 * groups, dtype=np.uint64).reshape(groups, 3) + np.uint64(number << 40)
        signs = mix(left + mix(place * _MULTIPLIER))
        to_spoil = np.concatenate([[0], np.cumsum(filled.all(axis=1).astype(int) + filled.any(axis=1))])
        enough = to_spoil[np.minimum(groups, theirs)] > most_different(size + partners, similarity)
        found.append(signs[filled] if enough.all() else signs.ravel())
    return np.concatenate(found)


FEATURE_SCHEMA = ("bucket int, doc_id long, set_key long, size int, counts array<tinyint>, "
                  "signatures binary, members binary")


def _features(buckets: int, words: int, similarity: int):
    """Per document its set's key and size; per different set its element counts; signatures by bucket."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emitted: set[int] = set()
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            keys, sizes, counts, signs, owners, payload, gathered = [], [], [], [], [], [], 0
            for text in batch.column("text"):
                elements = shingle_set(text.as_py(), words)
                key = xxhash.xxh3_64_intdigest(elements.tobytes())
                keys.append(key)
                sizes.append(len(elements))
                if not len(elements) or key in emitted:
                    counts.append(None)
                    continue
                emitted.add(key)
                ranges = np.bincount((elements >> np.uint64(58)).astype(np.int64), minlength=COUNT_RANGES)
                counts.append(np.minimum(ranges, 127).astype(np.int8))
                signs.append(signatures(elements, similarity))
                owners.append(np.full(len(signs[-1]), key, np.uint64))
                gathered += len(signs[-1])
                if gathered >= GATHERED:
                    payload += _by_bucket(signs, owners, buckets)
                    signs, owners, gathered = [], [], 0
            keys = np.array(keys, np.uint64).view(np.int64)
            payload += _by_bucket(signs, owners, buckets)
            pad = [None] * len(payload)
            yield pa.RecordBatch.from_arrays([
                pa.array([*(int(k) % buckets for k in keys), *(p[0] for p in payload)], pa.int32()),
                pa.array(ids + pad, pa.int64()), pa.array(keys.tolist() + pad, pa.int64()),
                pa.array(sizes + pad, pa.int32()), pa.array(counts + pad, pa.list_(pa.int8())),
                pa.array([None] * len(ids) + [p[1] for p in payload], pa.binary()),
                pa.array([None] * len(ids) + [p[2] for p in payload], pa.binary()),
            ], ["bucket", "doc_id", "set_key", "size", "counts", "signatures", "members"])

    return rows


def _by_bucket(signs: list[np.ndarray], owners: list[np.ndarray], buckets: int) -> list[tuple[int, bytes, bytes]]:
    """Signatures and the sets they belong to, packed into one row per bucket."""
    if not signs:
        return []
    signs, owners = np.concatenate(signs), np.concatenate(owners)
    bucket = (signs % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    signs, owners = signs[order], owners[order]
    return [(i, signs[a:b].tobytes(), owners[a:b].tobytes())
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]


COLLISION_SCHEMA = "doc_id long, set_key long, size int, counts array<tinyint>, signature long, pivot long"


def _collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass document rows on; for signatures that several sets share, one row per set and the least of them."""
    names = ["doc_id", "set_key", "size", "counts", "signature", "pivot"]
    signs, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for batch in batches:
        packed = batch.column("signatures").is_valid()
        for row in batch.filter(packed).select(["signatures", "members"]).to_pylist():
            signs.append(np.frombuffer(row["signatures"], np.uint64))
            owners.append(np.frombuffer(row["members"], np.int64))
        docs = batch.filter(batch.column("signatures").is_null())
        nothing = pa.nulls(len(docs), pa.int64())
        yield pa.RecordBatch.from_arrays([*(docs.column(n) for n in names[:4]), nothing, nothing], names)
    signs, owners = np.concatenate(signs), np.concatenate(owners)
    order = np.argsort(signs)
    same = signs[order][1:] == signs[order][:-1]
    shared = np.concatenate([same, [False]])[:len(order)] | np.concatenate([[False], same])[:len(order)]
    order = order[shared]
    order = order[np.lexsort((owners[order], signs[order]))]
    signs, owners = signs[order], owners[order]
    if not len(signs):
        return
    first = np.concatenate([[True], signs[1:] != signs[:-1]])
    distinct = first | np.concatenate([[True], owners[1:] != owners[:-1]])
    signs, owners, first = signs[distinct], owners[distinct], first[distinct]
    starts = np.flatnonzero(first)
    pivots = np.repeat(owners[starts], np.diff(np.append(starts, len(signs))))
    for a in range(0, len(signs), 1 << 18):
        part = slice(a, a + (1 << 18))
        empty = [pa.nulls(len(signs[part]), t) for t in (pa.int64(), pa.int32(), pa.list_(pa.int8()))]
        yield pa.RecordBatch.from_arrays([empty[0], pa.array(owners[part]), *empty[1:],
                                          pa.array(signs[part].view(np.int64)), pa.array(pivots[part])], names)


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0), lambda s, v: s + v)


def _may_link(similarity: int) -> Column:
    """Whether two sets' sizes, element counts and numbers of uncounted own elements (``_a``, ``_b``) leave the similarity possible."""
    apart = _total(F.zip_with("counts_a", "counts_b", lambda a, b: F.abs(a - b))) + F.col("own_a") + F.col("own_b")
    return apart * (100 + similarity) <= (F.col("size_a") + F.col("size_b")) * (100 - similarity)


def _sides(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    return tuple(sets.select(F.col("set_key").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in sets.columns
                                                             if c != "set_key")) for side in "ab")


def _nearest(shared: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Each set with the one pivot that it shares most signatures with, if they may be similar: (a, b, cell), a < b."""
    most = (shared.groupBy("set_key", "pivot").agg(F.count("*").alias("n"))
            .groupBy("set_key").agg(F.max_by("pivot", F.struct("n", "pivot")).alias("pivot")))
    pairs = most.select(F.least("set_key", "pivot").alias("a"), F.greatest("set_key", "pivot").alias("b")).distinct()
    side_a, side_b = _sides(sets.select("set_key", "size", "counts", "own", "place"))
    return pairs.join(side_a, "a").join(side_b, "b").filter(_may_link(similarity)).select("a", "b", _cell())


def _labelled(sets: DataFrame, merged: DataFrame) -> DataFrame:
    """``sets`` with the ``component`` that each is in; one without links is its own."""
    return sets.join(merged, F.col("set_key") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "set_key")).drop("node")


def _placed(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """The ``sets`` that share signatures, each with the place where it is compared.

    Sets with the same least pivot have one place, or several if they are many.
    """
    sets = durable(sets.join(shared.groupBy("set_key").agg(F.min("pivot").alias("label")), "set_key"))
    parts = F.ceil(F.sum("size") / PLACE_ELEMENTS)
    large = broadcast_if_small(sets.groupBy("label").agg(parts.alias("parts")).filter("parts > 1"))
    part = F.pmod(F.xxhash64("set_key"), F.coalesce("parts", F.lit(1)))
    return sets.join(large, "label", "left").withColumn("place", F.xxhash64("label", part)).drop("label", "parts")


def _cell() -> Column:
    """Where the sets of a pair meet."""
    return F.xxhash64(F.least("place_a", "place_b"), F.greatest("place_a", "place_b")).alias("cell")


def _elements(words: int):
    """Keys and elements of the texts' sets."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), words).tobytes() for text in batch.column("text")]
            keys = np.array([xxhash.xxh3_64_intdigest(elements) for elements in found], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(found, pa.binary())],
                                             ["set_key", "elements"])

    return sets


def _element_buckets(buckets: int, words: int):
    """The elements of the texts' sets, packed like signatures; half a hash is enough within a bucket."""

    def packed(sets: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
        rows = _by_bucket(sets, owners, buckets)
        halves = [(np.frombuffer(row[1], np.uint64) >> np.uint64(32)).astype(np.uint32).tobytes() for row in rows]
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.int32()), pa.array(halves, pa.binary()),
                                           pa.array([row[2] for row in rows], pa.binary())], ["bucket", "elements", "members"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, owners, gathered = [], [], 0
        for batch in batches:
            for text in batch.column("text"):
                sets.append(shingle_set(text.as_py(), words))
                owners.append(np.full(len(sets[-1]), xxhash.xxh3_64_intdigest(sets[-1].tobytes()), np.uint64))
                gathered += len(sets[-1])
                if gathered >= GATHERED:
                    yield packed(sets, owners)
                    sets, owners, gathered = [], [], 0
        yield packed(sets, owners)

    return rows


def _single_owners(buckets: int):
    """Which elements of a bucket only one set has: the set and the hash range of each, packed by set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        elements, owners = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for batch in batches:
            for row in batch.to_pylist():
                elements.append(np.frombuffer(row["elements"], np.uint32))
                owners.append(np.frombuffer(row["members"], np.int64))
        elements, owners = np.concatenate(elements), np.concatenate(owners)
        order = np.argsort(elements, kind="stable")
        elements, owners = elements[order], owners[order]
        starts = np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1]])[:len(elements)])
        if len(starts):
            single = starts[np.minimum.reduceat(owners, starts) == np.maximum.reduceat(owners, starts)]
            ranges = (elements[single] >> np.uint32(26)).astype(np.uint8)
            packed = _by_bucket([owners[single].view(np.uint64)], [ranges], buckets)
            yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in packed], pa.int32()),
                                              pa.array([row[1] for row in packed], pa.binary()),
                                              pa.array([row[2] for row in packed], pa.binary())], ["bucket", "members", "ranges"])

    return rows


def _own_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the sets of a bucket, how many elements of their own they have in each hash range."""
    owners, ranges = [np.empty(0, np.int64)], [np.empty(0, np.uint8)]
    for batch in batches:
        for row in batch.to_pylist():
            owners.append(np.frombuffer(row["members"], np.int64))
            ranges.append(np.frombuffer(row["ranges"], np.uint8))
    keys, which = np.unique(np.concatenate(owners), return_inverse=True)
    counts = np.bincount(which * COUNT_RANGES + np.concatenate(ranges), minlength=len(keys) * COUNT_RANGES)
    cuts = np.arange(0, len(counts) + 1, COUNT_RANGES, dtype=np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int32)))],
                                     ["set_key", "alone"])


def _with_own(docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """``sets`` with elements that no other of them has told apart.

    ``common`` is at most how many elements a set shares with any other.
    ``own`` elements are no longer in its ``counts``; ranges whose count is cut off keep theirs.
    """
    buckets = 1 + (sets.agg(F.sum("size")).first()[0] or 0) // SEARCHED
    texts = by_ids(docs, sets.select("doc_id"), "doc_id", "left_semi").select("text")
    packed = texts.mapInArrow(_element_buckets(buckets, words), "bucket int, elements binary, members binary")
    single = packed.repartitionById(buckets, F.col("bucket")).mapInArrow(
        _single_owners(buckets), "bucket int, members binary, ranges binary")
    alone = single.repartitionById(buckets, F.col("bucket")).mapInArrow(_own_counts, "set_key long, alone array<int>")
    found = sets.join(alone, "set_key", "left").withColumn(
        "alone", F.coalesce("alone", F.array_repeat(F.lit(0), COUNT_RANGES)))
    found = found.withColumn("common", F.col("size") - _total(F.col("alone"))).withColumn(
        "alone", F.zip_with("alone", "counts", lambda own, all_: F.when(all_ < 127, own).otherwise(0)))
    return found.withColumns({"own": _total(F.col("alone")),
                              "counts": F.zip_with("counts", "alone", lambda all_, own: all_ - own)}).drop("alone")


def _compared(similarity: int):
    """Links among the pairs of each cell, whose sets come before its pairs."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, sets = None, {}
        for batch in batches:
            cells, left = batch.column("cell").to_numpy(), batch.column("a").to_numpy()
            right = batch.column("b").fill_null(0).to_numpy()
            is_pair = batch.column("elements").is_null().to_numpy(zero_copy_only=False)
            new = (np.diff(cells) != 0) | (np.diff(left) != 0) | ~is_pair[1:]
            starts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(cells)]]) if len(cells) else []
            linked = np.zeros(len(cells), bool)
            for start, end in zip(starts[:-1], starts[1:]):
                if cells[start] != cell:
                    cell, sets = cells[start], {}
                if not is_pair[start]:
                    sets[left[start]] = np.frombuffer(batch.column("elements")[start].as_py(), np.uint64)
                    continue
                own = sets[left[start]]
                for a in range(start, end, PARTNERS):
                    part = slice(a, min(end, a + PARTNERS))
                    others = [sets[b] for b in right[part]]
                    sizes, joined = np.array([len(o) for o in others]), np.concatenate(others)
                    same = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
                    common = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes) - sizes)
                    linked[part] = 100 * common >= similarity * (len(own) + sizes - common)
            yield pa.RecordBatch.from_arrays([pa.array(left[linked]), pa.array(right[linked])], ["a", "b"])

    return links


def _verified(docs: DataFrame, pairs: DataFrame, sets: DataFrame, words: int, similarity: int) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b, cell) of set keys whose sets are similar enough.

    A set is sent once to each cell that compares it, not once for each pair.
    """
    pairs = durable(pairs)
    wanted = broadcast_if_small(pairs.select("cell", F.explode(F.array("a", "b")).alias("set_key")).distinct())
    owners = wanted.select("set_key").distinct().join(sets.select("set_key", "doc_id"), "set_key")
    whole = by_ids(docs, owners.select("doc_id"), "doc_id", "left_semi").select("text")
    whole = whole.mapInArrow(_elements(words), "set_key long, elements binary").join(wanted, "set_key")
    rows = whole.select("cell", F.col("set_key").alias("a"), F.lit(None).cast("long").alias("b"), "elements").unionAll(
        pairs.select("cell", "a", "b", F.lit(None).cast("binary")))
    return (rows.repartition("cell").sortWithinPartitions("cell", F.col("elements").isNull(), "a")
            .mapInArrow(_compared(similarity), "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The component of linked documents that each document belongs to.

    Returns ``(doc_id, n_shingles, component_id)``, one row per input row; a
    component is named by its smallest document id, ids being integers.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    features = docs.mapInArrow(_features(buckets, words, similarity), FEATURE_SCHEMA)
    found = durable(features.repartitionById(buckets, F.col("bucket")).mapInArrow(_collisions, COLLISION_SCHEMA))
    documents = found.filter("signature is null").select("doc_id", "set_key", "size")
    sets = (found.filter("counts is not null").groupBy("set_key", "size", "counts")
            .agg(F.min("doc_id").alias("doc_id"), F.lit(0).alias("own")))
    shared = found.filter("signature is not null").select("signature", "set_key", "pivot")
    sets = durable(_placed(sets, shared))

    near = _nearest(shared.filter("set_key != pivot"), sets, similarity)
    links = durable(_verified(docs, near, sets, words, similarity))

    labelled = _labelled(sets, components(links))
    placed = shared.select("signature", "set_key").join(labelled.select("set_key", "component", "size"), "set_key")
    split = (placed.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("set_key")).alias("members"), F.min("size").alias("least")).filter("low != high")
        # Of the signatures that the very same sets share, one is enough.
        .groupBy("members", "n", "least").agg(F.min("signature").alias("signature")))
    placed = durable(placed.join(split.select("signature", "least"), "signature"))
    labelled = durable(labelled.join(placed.select("set_key").distinct(), "set_key", "left_semi"))
    labelled = durable(_with_own(docs, labelled, words).drop("doc_id"))
    # The smallest partner that a set may have leaves it the most elements of its own.
    partner = F.greatest(100 * F.col("least"), similarity * F.col("size"))
    placed = durable(placed.join(labelled.select("set_key", "common"), "set_key").filter(
        100 * (100 + similarity) * F.col("common") >= similarity * (100 * F.col("size") + partner)))

    central = placed.groupBy("signature").agg(
        F.min(F.struct(F.col("size") - F.col("common"), "set_key", "component")).alias("central"))
    central = placed.join(central, "signature").filter("component != central.component").select(
        "set_key", F.col("central.set_key").alias("pivot"))
    closer = _verified(docs, _nearest(central, labelled, similarity), sets, words, similarity)
    links = durable(links.union(closer))

    labelled = durable(_labelled(labelled.drop("component"), components(links)))
    placed = placed.select("signature", "set_key").join(labelled.select("set_key", "component"), "set_key")
    pivots = placed.groupBy("signature").agg(
        F.min("set_key").alias("pivot"), F.min("component").alias("low"), F.max("component").alias("high"))
    met = (placed.join(pivots.filter("low != high").select("signature", "pivot"), "signature")
           .select("pivot", "set_key").distinct().join(labelled, "set_key"))
    left, right = _sides(met)
    apart = (F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b"))
    enough = F.least("common_a", "common_b") * (100 + similarity) >= similarity * (F.col("size_a") + F.col("size_b"))
    far = left.join(right, F.col("pivot_a") == F.col("pivot_b")).filter(apart & enough & _may_link(similarity))
    far = far.select("a", "b", _cell()).distinct().join(near.select("a", "b"), ["a", "b"], "left_anti")
    merged = components(links.union(_verified(docs, far, sets, words, similarity)))

    named = _labelled(documents.groupBy("set_key").agg(F.min("doc_id").alias("least")), merged)
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("set_key", "component_id")
    return documents.join(named, "set_key").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with only the document of the smallest id left of each component, all columns unchanged."""
    found = similar_documents(docs, id_col, text_col, words, similarity)
    return by_ids(docs, found.filter("doc_id != component_id").select("doc_id"), id_col, "left_anti")


def document_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, its number of shingles and the component of near duplicates it is in."""
    return similar_documents(read_corpus(spark, base_dir, "documents"))
