from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from promokit.llm import vector_codes
from tests.llm.corpus import CLASHING


def vectors(spark, rows, kind="double"):
    schema = f"vec_id long, embedding array<{kind}>, label int, {CLASHING}, code string, error long".replace(
        "id long, digest", "id long, vector string, digest", 1)
    return spark.createDataFrame([(*row, *[None] * 11) for row in rows], schema)


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = [(i, [math.floor(4096 * x) for x in vector]) for i, vector, _ in rows
            if vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    width = len(kept[0][1]) // parts
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(parts)]) for i, v in sorted(kept)]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups: dict[int, list] = {}
            for _, v in cut:
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if e in groups else entry
                        for e, entry in enumerate(book)]
    found = []
    for i, v in cut:
        best = [nearest(v[p], book) for p, book in enumerate(books)]
        found.append((i, "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best)))
    return sorted(found), books


def odd_vectors(seed=4, length=16):
    """Vectors on a coarse grid, so that many distances tie, with repeated and unusable rows."""
    rng = random.Random(seed)
    rows = [(i, [rng.randrange(-3, 4) / 8 for _ in range(length)], rng.choice([0, 1, None])) for i in range(400)]
    rows += [(i, rows[i][1], 5) for i in range(30)] + [(1000 + i, rows[7][1], 7) for i in range(200)]
    return rows + [(-5, None, 1), (-4, [math.nan] * length, 1), (-3, [None] + [0.0] * (length - 1), 1),
                   (-2, [math.inf] + [0.0] * (length - 1), 2)]


def test_codes_match_plain_comparison(spark):
    rows = odd_vectors()
    codes, books = vector_codes.compress_vectors(vectors(spark, rows))
    expected, expected_books = plain_codes(rows)
    assert books.tolist() == expected_books
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == expected


@pytest.mark.parametrize("count, spread", [(1, 5), (9, 1), (16, 3), (64, 40), (256, 4000), (256, 2)])
def test_tree_finds_the_lowest_nearest_entry(count, spread):
    rng = np.random.default_rng(count + spread)
    entries = rng.integers(-spread, spread + 1, (count, 6))
    queries = np.concatenate([rng.integers(-2 * spread, 2 * spread + 1, (3000, 6)), entries])
    entry, distance = vector_codes.nearest_entries(queries, entries, vector_codes.build_tree(entries))
    every = ((queries[:, None] - entries) ** 2).sum(axis=2)
    assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_tree_passes_over_far_entries(monkeypatch):
    rng = np.random.default_rng(1)
    entries = (rng.integers(-50, 50, (16, 1, 4)) * 1000 + rng.integers(-5, 5, (16, 16, 4))).reshape(-1, 4)
    measured = []
    plain = vector_codes.squared_distances
    tree = vector_codes.build_tree(entries)
    monkeypatch.setattr(vector_codes, "squared_distances", lambda v, p: measured.append(len(v)) or plain(v, p))
    vector_codes.nearest_entries(entries, entries, tree)
    assert sum(measured) < len(entries) ** 2 / 3


def test_query_sums_errors_by_label(spark, tmp_path):
    rows = odd_vectors(9)
    vectors(spark, rows, "float").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    expected, books = plain_codes(rows)
    assert sorted((r.vec_id, r.code, r.error) for r in found) == expected
    flat = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(flat.encode()).hexdigest()}
    errors = {(i, code): error for i, code, error in expected}
    sums: dict = {}
    for i, vector, label in rows[:630]:
        sums[label] = sums.get(label, 0) + next(e for (j, _), e in errors.items() if j == i)
    assert {r.label_error for r in found} == set(sums.values())


def test_few_and_no_vectors(spark):
    few = [(i, [i / 4] * 8, None) for i in range(3)]
    codes, books = vector_codes.compress_vectors(vectors(spark, few))
    assert books.shape == (8, 3, 1) and sorted((r.code, r.error) for r in codes.collect()) == [
        (f"{e:02x}" * 8, 0) for e in range(3)]
    codes, books = vector_codes.compress_vectors(vectors(spark, [(1, None, 1)]))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(vectors(spark, [(1, [0.5] * 9, 1)]))
