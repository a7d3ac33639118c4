from __future__ import annotations

import random
import re
from itertools import permutations

from promokit.llm import filter_audit
from tests.llm.corpus import CLASHING


def faults(text: str) -> set[str]:
    """The filters A to D that a text fails, word by word and character by character."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    found = {"A"} if len(words) < 200 else set()
    found |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
    found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
    return found | ({"D"} if re.search(r"[#$%&*|]", text) else set())


def simulated(rows, labels):
    """Every order applied to every document in turn."""
    first: dict[str, int] = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failed = [(part or "", faults(text or "") | ({"E"} if doc_id > first[text or ""] else set()), labels.get(doc_id, (0, 0)))
              for doc_id, text, part in rows]
    found, shares = {}, {}
    for part in {p for p, _, _ in failed}:
        own = [(f, label) for p, f, label in failed if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                shares[part, letter] = shares.get((part, letter), 0) + len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for f, _ in own) - len(gone), sum(f == {letter} for f, _ in own),
                    sum(label[0] == 1 for _, label in gone), sum(label[1] == 1 for _, label in gone)]
    return {key: (*value, shares[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def tables(spark, rows, labels):
    docs = spark.createDataFrame([(*row, *[None] * 8) for row in rows],
                                 f"doc_id long, text string, source string, {CLASHING}, mask int".replace(", block int", ""))
    return docs, spark.createDataFrame([(i, *label) for i, label in labels.items()], "doc_id long, quality int, toxic int")


def odd_documents(seed=3):
    rng = random.Random(seed)
    rows = [(1, None, "a"), (2, "", None), (3, " \t\n", "a"), (4, "ÄÖÜ " * 300, "b"), (5, "x" * 300_000, "b")]
    for i in range(10, 260):
        words = rng.choice([5, 199, 200, 230])
        text = " ".join(f"w{rng.randrange(rng.choice([60, 5000]))}" for _ in range(words))
        text += rng.choice(["", "", " A" * 9, " #", "\x1c漢字 x", " |"])
        rows.append((i, text, rng.choice(["a", "b", None])))
    rows += [(1000 + i, rows[rng.randrange(60)][1], "hot") for i in range(150)]
    return rows, {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in rows[::2]} | {99999: (1, 1)}


def test_all_orders_match_a_simulation(spark):
    rows, labels = odd_documents()
    docs, marks = tables(spark, rows, labels)
    expected = simulated(rows, labels)
    for cells in (1 << 22, 64):  # with few cells hardly a text is cleared early
        found = filter_audit.order_steps(filter_audit.filter_faults(docs, cells=cells), marks).collect()
        assert len(found) == len(expected) == 4 * 120 * 5
        assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == expected


def test_unique_texts_are_cleared_and_repeats_never(spark):
    digests = spark.range(3000).selectExpr("id % 2900 as text").selectExpr("text", "unhex(sha2(string(text), 256)) as digest")
    bits = filter_audit.repeated_cells(digests, 1 << 20)
    perhaps = {r.text for r in digests.filter(filter_audit._perhaps_repeated(spark, bits, 1 << 20)).collect()}
    assert set(range(100)) <= perhaps and len(perhaps) < 110


def test_repeated_ids_and_empty_tables(spark):
    docs, labels = tables(spark, [(1, "x", "a"), (1, "x", "a"), (None, "x", "a"), (None, "y", "a"), (None, "y", "a")], {1: (1, 0)})
    masks = sorted((r.id or 0, r.mask >> 4) for r in filter_audit.filter_faults(docs, cells=1 << 21).collect())
    assert masks == [(0, 0), (0, 0), (0, 1), (1, 0), (1, 0)]
    assert filter_audit.order_steps(filter_audit.filter_faults(docs.limit(0)), labels).count() == 0
