from __future__ import annotations

import hashlib

from promokit.llm import exact_copies
from tests.llm.corpus import documents, odd_rows


def test_groups_match_plain_grouping(spark):
    rows = [(i, f"text {i % 7}" if i % 3 else "hot") for i in range(300)] + [(900, None), (901, "")]
    groups: dict[str, list[int]] = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for support in (0.5, 1e-4):
        found = exact_copies.copy_groups(documents(spark, rows, extra=True), support=support).collect()
        assert len(found) == len(rows)
        texts = dict(rows)
        for row in found:
            members = groups[texts[row.id] or ""]
            assert (row.keep_id, row.group_size, row.kept) == (max(members), len(members), row.id == max(members))
            assert row.digest == hashlib.sha256((texts[row.id] or "").encode()).hexdigest()


def test_drop_copies_keeps_one_row_and_all_columns(spark):
    docs = documents(spark, odd_rows() + [(None, "word"), (None, "only without id")], extra=True)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 3, 5, 6, 7, 8]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert exact_copies.copy_groups(docs).count() == 0
    assert exact_copies.drop_copies(docs).count() == 0
