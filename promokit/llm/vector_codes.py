"""Product quantisation of embeddings in whole numbers, with a GNAT to find the nearest codebook entries.

Vectors are scaled to integers and cut into equal parts. Every part position
has a codebook of ``ENTRIES`` entries, which are moved to the mean of the parts
they are nearest to in a few rounds, as in k-means. A vector's code names the
nearest entry of each part.

The nearest entries are found with a Geometric Near-neighbour Access Tree over
the codebook. A node has a few split points, all other entries are children of
the split point nearest to them, and each split point keeps the least and the
greatest distance to each other's children. A query measures its distance to
the split points first; where the triangle inequality then shows that all
children of one are farther than the best entry so far, they are passed over as
a whole. Distances for this are floating-point numbers rounded to the safe
side, and only strictly farther children are passed over, so entries that tie
are always compared, by their exact integer distances. All queries of an Arrow
batch go down the tree together.

Defined results: rows whose vector is null or holds a null or non-finite
component are dropped; ties go to the lower entry; entries without parts stay as
they are; rows that repeat an id are coded each; with fewer vectors than entries
the codebook is smaller; an empty table gives an empty result. A vector of
another length than the rest, one that cannot be cut into equal parts, and
scaled components beyond ``LARGEST`` are errors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.llm.tables import broadcast_if_small, durable, read_corpus

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Split points of a tree node; nodes of up to twice as many entries are leaves.
SPLITS = 4
# Greatest absolute value of a scaled component, so that squared distances and sums fit into 64 bits.
LARGEST = 1 << 26


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of integer vectors to one point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def _below(values: np.ndarray) -> np.ndarray:
    return np.nextafter(values, -np.inf)


def _above(values: np.ndarray) -> np.ndarray:
    return np.nextafter(values, np.inf)


@dataclass
class Node:
    """Entries of one subtree: split points with their children and the distance ranges, or a plain leaf."""

    splits: list[int]
    children: list["Node | None"]
    # Bounds of the distances from split point i to the children of split point j.
    nearest: np.ndarray
    farthest: np.ndarray


def build_tree(entries: np.ndarray, members: list[int] | None = None) -> Node:
    """The tree over the rows ``members`` of ``entries``, by default over all."""
    members = list(range(len(entries))) if members is None else members
    if len(members) <= 2 * SPLITS:
        return Node(members, [None] * len(members), np.empty((0, 0)), np.empty((0, 0)))
    # Split points far from each other: each next one is the member farthest from those chosen.
    points = entries[members]
    splits = [0]
    apart = squared_distances(points, points[0])
    while len(splits) < SPLITS and apart.max() > 0:
        splits.append(int(apart.argmax()))
        apart = np.minimum(apart, squared_distances(points, points[splits[-1]]))
    distances = np.stack([squared_distances(points, points[s]) for s in splits])
    owner = distances.argmin(axis=0)
    roots = np.sqrt(distances.astype(np.float64))
    nearest = np.full((len(splits), len(splits)), np.inf)
    farthest = np.full((len(splits), len(splits)), -np.inf)
    children: list[Node | None] = []
    for j in range(len(splits)):
        own = [i for i in np.flatnonzero(owner == j) if i not in splits]
        if own:
            nearest[:, j] = _below(roots[:, own].min(axis=1))
            farthest[:, j] = _above(roots[:, own].max(axis=1))
        # Entries equal to a split point cannot be told apart by distance; they are compared one by one.
        alike = len(own) == len(members) - len(splits) and len(splits) == 1
        below = [members[i] for i in own]
        children.append(None if not own else Node(below, [None] * len(below), np.empty((0, 0)), np.empty((0, 0)))
                        if alike else build_tree(entries, below))
    return Node([members[s] for s in splits], children, nearest, farthest)


def _search(node: Node, rows: np.ndarray, parts: np.ndarray, entries: np.ndarray,
            best: np.ndarray, entry: np.ndarray) -> None:
    """Compare the queries ``rows`` with a subtree and update their best squared distance and entry."""
    measured = np.empty((len(node.splits), len(rows)), np.int64)
    for i, split in enumerate(node.splits):
        measured[i] = found = squared_distances(parts[rows], entries[split])
        closer = (found < best[rows]) | ((found == best[rows]) & (split < entry[rows]))
        best[rows[closer]], entry[rows[closer]] = found[closer], split
    if not any(node.children):
        return
    roots = np.sqrt(measured.astype(np.float64))
    low, high = _below(roots), _above(roots)
    for j, child in enumerate(node.children):
        if child is not None:
            # The children are at least this far away, whatever the rounding.
            away = np.maximum(_below(low - node.farthest[:, j, None]), _below(node.nearest[:, j, None] - high))
            near = away.max(axis=0) <= _above(np.sqrt(best[rows].astype(np.float64)))
            if near.any():
                _search(child, rows[near], parts, entries, best, entry)


def nearest_entries(parts: np.ndarray, entries: np.ndarray, tree: Node) -> tuple[np.ndarray, np.ndarray]:
    """For each integer vector the index of its nearest entry, the lowest of equals, and the squared distance."""
    best = np.full(len(parts), np.iinfo(np.int64).max)
    entry = np.full(len(parts), len(entries))
    _search(tree, np.arange(len(parts)), parts, entries, best, entry)
    return entry, best


def integer_vectors(vectors: DataFrame, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``vectors`` with whole-number vectors in ``vector_col``; rows without a full, finite vector are dropped."""
    column = F.col(vector_col).cast("array<double>")
    usable = column.isNotNull() & (F.size(column) > 0) & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.forall(column, lambda x: F.abs(x) <= LARGEST / scale)
    scaled = F.transform(column, lambda x: F.floor(x * scale).cast("int"))
    checked = F.when(fits, scaled).otherwise(F.raise_error(F.lit(f"components beyond {LARGEST / scale} cannot be coded")))
    return vectors.filter(F.coalesce(usable, F.lit(False))).withColumn(vector_col, checked)


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    """A batch's vectors as rows of 64-bit integers."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths != length).any():
        raise ValueError(f"vectors must all have {length} components")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, length)


def _assigned(matrix: np.ndarray, books: np.ndarray, trees: list[Node]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per part position the nearest entry of every row and its squared distance."""
    width = books.shape[2]
    for part, (entries, tree) in enumerate(zip(books, trees)):
        yield part, *nearest_entries(np.ascontiguousarray(matrix[:, part * width:(part + 1) * width]), entries, tree)


def first_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """Codebooks (part, entry, component) made of the vectors ``(id, vector)`` with the smallest ids."""
    rows = vectors.orderBy("id", "vector").limit(entries).collect()
    if not rows:
        return np.empty((parts, 0, 0), np.int64)
    first = np.array([row.vector for row in rows], np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components cannot be cut into {parts} equal parts")
    return first.reshape(len(first), parts, -1).transpose(1, 0, 2)


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry at the rounded-down mean of the parts nearest to it."""
    trees = [build_tree(entries) for entries in books]
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            matrix = _matrix(batch.column("vector"), parts * width)
            for part, entry, _ in _assigned(matrix, books, trees):
                members[part] += np.bincount(entry, minlength=entries)
                np.add.at(total[part], entry, matrix[:, part * width:(part + 1) * width])
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
            pa.array(total.reshape(-1, width)[used].ravel()), pa.array(np.repeat(members.ravel()[used], width))],
            ["entry", "component", "total", "members"])

    found = (vectors.select("vector").mapInArrow(sums, "entry long, component long, total long, members long")
             .groupBy("entry", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members")))
    moved = books.reshape(-1, width).copy()
    for row in found.collect():  # one number for each component of the codebooks
        moved[row.entry, row.component] = row.total // row.members
    return moved.reshape(books.shape)


def codebooks_digest(books: np.ndarray) -> str:
    """Lowercase hex SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded(vectors: DataFrame, books: np.ndarray, vector_col: str = "vector") -> DataFrame:
    """``vectors`` with ``code`` (two hex digits per part) and ``error`` in place of the integer vector.

    Columns that already have these names are replaced.
    """
    trees = [build_tree(entries) for entries in books]
    schema = vectors.drop(vector_col, "code", "error").schema.add("code", "string").add("error", "long")
    length = books.shape[0] * books.shape[2]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(vector_col), length)
            names, error = np.empty((len(matrix), len(books)), np.uint8), np.zeros(len(matrix), np.int64)
            for part, entry, distance in _assigned(matrix, books, trees):
                names[:, part] = entry
                error += distance
            kept = [batch.column(name) for name in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array([name.tobytes().hex() for name in names], pa.string()), pa.array(error)], schema.names)

    return vectors.mapInArrow(codes, schema)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and code each of them.

    Returns ``vectors`` with ``code`` and ``error`` (the squared distance to what the code stands for) in place of
    the vector, and the codebooks as an array (part, entry, component).
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits, so there are 1 to 256 entries")
    whole = durable(integer_vectors(vectors, vector_col, scale))
    plain = whole.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    books = first_codebooks(plain, parts, entries)
    for _ in range(rounds if books.size else 0):
        books = refined(plain, books)
    return coded(whole, books, vector_col), books


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code all embeddings; ``label_error`` is the error summed over the vectors of the same label."""
    vectors = read_corpus(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    codes, books = compress_vectors(vectors)
    codes = durable(codes)
    labels = broadcast_if_small(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
