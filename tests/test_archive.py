"""The compacted archive of stored order files."""

from __future__ import annotations

import base64
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from promokit.plans import archive, feeds
from promokit.sources.tables import ARCHIVE_SCHEMA
from tests import feed_model
from tests.conftest import order_doc, ts


def read(text: str):
    """The payload of one text, or None if it is no order."""
    payload, reason = feed_model.decode(text.encode())
    for candidate in ([payload] if reason is None else []) + [text]:
        if feed_model.parse(candidate)[1] is None:
            return candidate
    return None


def compacted(rows):
    """(orders by path and line, number of unreadable texts), reading each file from top to bottom."""
    files = defaultdict(dict)
    for row in rows:
        files[row["path"]][row["line_no"]] = (row["content"] or "").strip(" \t\r")
    orders, unreadable = {}, 0
    for path, lines in files.items():
        texts, going_on = [], False
        for line_no, text in sorted(lines.items()):
            is_order = read(text) is not None
            if going_on and not is_order and 1 <= len(text) <= 76:
                texts[-1][1] += text
            else:
                texts.append([line_no, text])
            going_on = not is_order and len(text) == 76
        for line_no, text in texts:
            payload = read(text)
            unreadable += payload is None
            if payload is not None:
                orders[path, line_no] = payload
    return orders, unreadable


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_compacted_archive(spark, data_dir, tmp_path, scale):
    base = f"{data_dir}/{scale}"
    orders, unreadable = compacted(pq.read_table(f"{base}/order_archive.parquet").to_pylist())
    found = archive.compact_archive(archive.read_archive(spark, base), str(tmp_path / "archive")).collect()
    assert len(found) == len(orders) > 0 and {(r.path, r.line_no): r.payload for r in found} == orders
    assert all(r.day == r.stored_at.date() for r in found)
    assert spark.read.parquet(str(tmp_path / "archive/unreadable")).count() == unreadable
    accepted = {(r.path, r.line_no) for r in feeds.archive_decode(spark, base).where("reason is null").collect()}
    assert accepted <= orders.keys()


def test_broken_up_orders(spark, tmp_path):
    """Made-up files: wrapped orders one after another, one that ends on a full line, and an order sent as JSON."""
    def wrapped(size):
        text = base64.b64encode(json.dumps(order_doc("p", pad="x")).ljust(size).encode()).decode()
        return [text[i:i + 76] for i in range(0, len(text), 76)]

    plain = json.dumps(order_doc("q"))
    lines = [*wrapped(150), *wrapped(171), "", *wrapped(140), plain, "A" * 76, plain, "  ", None]
    rows = [("f", i, line and f" {line}\t\r", ts(3)) for i, line in enumerate(lines, 1)]
    found = archive.compact_archive(spark.createDataFrame(rows * 2, ARCHIVE_SCHEMA), str(tmp_path / "archive")).collect()
    orders, _ = compacted([dict(zip(("path", "line_no", "content"), row)) for row in rows])
    assert {(r.path, r.line_no): r.payload for r in found} == orders and len(found) == len(orders) == 5
