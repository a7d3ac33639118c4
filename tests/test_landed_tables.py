"""Jobs run again on the tables they wrote, and streams over tables stored as folders."""

from __future__ import annotations

import datetime as dt

import pytest

from promokit.functions import clock
from promokit.functions.exact import object_members, repeated_names
from promokit.plans import  publish, streams
from promokit.session import shared_dir
from tests.conftest import order_doc, topic_rows, ts


@pytest.fixture
def folder_table(spark):
    """An order topic stored as a folder of three files whose records do not arrive in order."""
    days = {1: [3, 20], 2: [9, 4], 3: [3, 5]}
    rows = [(part, 10 * part + i, ts(day), order_doc(f"C-{day}", ["542", "723"]))
            for part, own in days.items() for i, day in enumerate(own)]
    rows += [(1, 10, ts(3), order_doc("C-3", ["542", "723"])), (2, 99, ts(7), b"%%%")]
    base_dir = shared_dir(spark, "folder_table")
    topic_rows(spark, rows).repartition(3).write.parquet(f"{base_dir}/order_topic.parquet")
    return base_dir


def _rows(df, *columns):
    return sorted(tuple(map(str, row)) for row in df.select(*columns).collect())


def test_published_records_are_read_back(spark, folder_table):
    path = shared_dir(spark, "published")
    found = publish.write_keyed_records(spark, folder_table, path=path)
    assert found.count() == spark.read.parquet(path).count() == 7


def test_unusual_documents_do_not_fail(spark):
    """Half a surrogate pair and very deep nesting, both made up."""
    assert object_members('{"a": {"b": "\\ud800x", "c": 9.90}}', ["a"]) == {"b": "�x", "c": "9.90"}
    deep = '{"a": {"b": ' + "[" * 100_000 + "]" * 100_000 + "}}"
    assert object_members(deep, ["a"]) is None and repeated_names(deep) == []


def test_created_at_must_end_with_its_offset(spark):
    texts = spark.createDataFrame([("2026-03-03T09:00:00Z",), ("2026-03-03T09:00:00Z\n",)], "t string")
    assert [r[0] is None for r in texts.select(clock.created_instant(texts.t)).collect()] == [False, True]
