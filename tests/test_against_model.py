"""Whole-table checks on the odd tables (nulls, repeats, dirty payloads) against the plain-Python model."""

from __future__ import annotations

from collections import Counter

import pytest

from promokit.plans import extract, promotion
from tests import feed_model


@pytest.fixture(scope="module")
def odd(data_dir):
    base = f"{data_dir}/odd"
    return base, feed_model.orders(f"{base}/order_topic.parquet")


@pytest.mark.parametrize("emit", ["all", "first"])
def test_promotion(spark, odd, emit):
    base, rows = odd
    fn = promotion.promo_orders if emit == "all" else promotion.promo_first
    got = Counter((r.topic_partition, r.record_offset, r.customer_key, r.day) for r in fn(spark, base).collect())
    assert got == Counter(feed_model.promotion(rows, emit=emit))


def test_totals_exact_text(spark, odd):
    base, rows = odd
    want = Counter()
    for r in rows:
        totals = r["doc"].get("totals")
        if isinstance(totals, dict):
            for name, value in totals.items():
                text = None if value is None else (value if isinstance(value, str) else feed_model.json_text(value))
                want[(r["part"], r["off"], name, text)] += 1
    got = Counter(tuple(r) for r in extract.extract_object(spark, base).collect())
    assert got == want
