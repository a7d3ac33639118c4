"""Customer profiles and creation-time layouts on small feeds; all orders are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from promokit.plans import profiles
from promokit.session import shared_dir
from tests.conftest import order_doc, topic_rows, ts


def _stored(spark, rows) -> str:
    base_dir = shared_dir(spark, "profiles")
    topic_rows(spark, rows).write.parquet(f"{base_dir}/order_topic.parquet")
    return base_dir


def _doc(customer, email, grand, number):
    doc = order_doc(customer, ["1"], order_number=number, totals={"grand": grand})
    doc["customer"]["email"] = email
    return doc


def test_each_order_counts_once_and_the_latest_contact_stays(spark):
    first, second = _doc("C-1", "old@example.com", 10, "1"), _doc("C-1", None, 2.5, "2")
    rows = [(0, 1, ts(3), first), (0, 1, ts(3), first), (1, 5, ts(9), first), (0, 2, ts(4), second),
            (0, 3, ts(5), _doc("C-2", "b@example.com", None, "3")), (0, 4, ts(6), _doc("", "c@example.com", 1, "4"))]
    found = {r.customer_key: tuple(r)[1:] for r in profiles.customer_profiles(spark, _stored(spark, rows)).collect()}
    assert found == {"C-1": (2, Decimal("12.50"), ts(3), ts(4), "old@example.com", None, None),
                     "C-2": (1, Decimal("0.00"), ts(5), ts(5), "b@example.com", None, None)}


def test_layouts_need_the_whole_text(spark):
    texts = {"2026-03-01T10:00:00Z": "iso_offset", "2026-03-01T10:00:00+05:30": "iso_offset",
             "2026-03-01T10:00:00.5Z": "iso_fraction_offset", "2026-03-01T10:00:00": "iso_no_offset",
             "2026-03-01T10:00:00.123": "iso_no_offset", "03/01/2026 10:00": "us", None: "missing",
             "2026-03-01T10:00:00Z\n": "other", "": "other", "2026-03-01t10:00:00Z": "other"}
    rows = [(0, i, ts(3), order_doc(created_at=text)) for i, text in enumerate(texts)]
    found = {r.layout: r.orders for r in profiles.created_at_formats(spark, _stored(spark, rows)).collect()}
    assert found == {name: list(texts.values()).count(name) for name in set(texts.values())}
    assert {r.day for r in profiles.created_at_formats(spark, _stored(spark, rows)).collect()} == {dt.date(2026, 3, 3)}
