from __future__ import annotations

from promokit.llm.quoted_replies import conversations, latest_writers

SCHEMA = "mailbox string, message_id long, role string, text string"
# Mails made up for the tests.
MAILS = [
    ("a", 1, "user", "How do I return an order?"),
    ("a", 2, "shop", "> How do I  return an order?\nWith the label in the parcel."),
    ("a", 5, "user", "Thanks, and how long does it take?\n\n> With the label in the parcel.\n>> How do I return an order?"),
    ("a", 7, "user", "I have lost the label.\n> with the label in the PARCEL."),
    ("a", 9, "shop", "Not found.\n> A mail that nobody kept\n> > With the label in the parcel."),
    ("b", 3, "user", "How do I return an order?"),
    ("b", 4, "user", None), ("b", 6, "user", ""), ("b", 8, "user", "> only a quote that matches nothing"),
]


def test_replies_are_linked_and_ordered(spark):
    rows = conversations(spark.createDataFrame(MAILS, SCHEMA)).collect()
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in rows}
    assert found == {
        1: (1, 0, None, "How do I return an order?"), 2: (1, 1, 1, "With the label in the parcel."),
        5: (1, 2, 2, "Thanks, and how long does it take?"), 7: (1, 2, 2, "I have lost the label."),
        9: (1, 2, 2, "Not found."), 3: (3, 0, None, "How do I return an order?"), 4: (4, 0, None, ""),
        6: (6, 0, None, ""), 8: (8, 0, None, "")}


def test_long_thread_and_common_lines(spark):
    """Sixty answers in a row, each with a signature line that all mails share."""
    sign = "Kind regards from the service team"
    mails = [("a", i, "user", f"answer number {i} of this thread\n{sign}"
              + (f"\n> answer number {i - 1} of this thread\n> {sign}" if i else "")) for i in range(60)]
    rows = conversations(spark.createDataFrame(mails, SCHEMA)).collect()
    assert sorted((r.message_id, r.depth, r.conversation_id) for r in rows) == [(i, i, 0) for i in range(60)]


def test_repeated_text_is_answered_where_it_was_written_last(spark):
    """Every fourth message says the same."""
    texts = ["Thanks a lot for the quick help" if i % 4 == 0 else f"message number {i}" for i in range(400)]
    mails = [("a", i, "user", text + (f"\n> {texts[i - 1]}" if i else "")) for i, text in enumerate(texts)]
    rows = conversations(spark.createDataFrame(mails, SCHEMA)).collect()
    assert sorted((r.message_id, r.depth, r.parent_id) for r in rows[1:]) == [(i, i, i - 1) for i in range(1, 400)]


def test_mailboxes_may_use_the_same_ids(spark):
    """Two threads of equal ids, the second with an answer less far down, and mails without a mailbox."""
    mails = [(box, i, box, f"{box} says {i}" + (f"\n> {box} says {parent}" if i else ""))
             for box in ("a", "b") for i, parent in enumerate([0, 0, 1 if box == "a" else 0])]
    mails += [(None, 0, "none", "first"), (None, 1, "none", "second\n> first")]
    rows = conversations(spark.createDataFrame(mails, SCHEMA)).collect()
    assert sorted((r.role, r.message_id, r.conversation_id, r.depth, r.text) for r in rows) == [
        ("a", 0, 0, 0, "a says 0"), ("a", 1, 0, 1, "a says 1"), ("a", 2, 0, 2, "a says 2"),
        ("b", 0, 0, 0, "b says 0"), ("b", 1, 0, 1, "b says 1"), ("b", 2, 0, 1, "b says 2"),
        ("none", 0, 0, 0, "first"), ("none", 1, 1, 0, "second")]


def test_latest_writer_is_carried_between_parts(spark):
    """One text that is written by every tenth message and quoted by the others."""
    marks = spark.range(5000).selectExpr("'a' box", "7L hash", "id", "id % 10 = 3 written")
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")
    try:
        found = latest_writers(marks).collect()
    finally:
        spark.conf.unset(joined)
    assert len({r.part for r in found}) > 1
    assert {r.id: r.parent for r in found} == {i: (i - 3) // 10 * 10 + 3 for i in range(4, 5000) if i % 10 != 3}


def test_empty_table(spark):
    assert conversations(spark.createDataFrame([], SCHEMA)).count() == 0
