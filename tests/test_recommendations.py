"""Product recommendations against a plain computation over all customers."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from promokit.operators.pairs import sku_pairs
from promokit.plans import recommendations
from tests import feed_model


def expected(bought: set[tuple[str, str]], top: int = 5):
    baskets = defaultdict(set)
    for customer, sku in bought:
        baskets[customer].add(sku)
    buyers = Counter(sku for _, sku in bought)
    both = Counter(pair for skus in baskets.values() for pair in permutations(skus, 2))
    for customer, skus in baskets.items():
        scores = {other: round(math.fsum(both[sku, other] / math.sqrt(buyers[sku] * buyers[other]) for sku in skus), 9)
                  for other in buyers.keys() - skus}
        best = sorted((-score, other.encode()) for other, score in scores.items() if score > 0)[:top]
        for rank, (score, other) in enumerate(best, 1):
            yield customer, rank, other.decode(), pytest.approx(-score, abs=2e-9)


def test_recommendations_of_the_odd_orders(spark, data_dir):
    base = f"{data_dir}/odd"
    rows = feed_model.orders(f"{base}/order_topic.parquet")
    bought = {(row["key"], sku) for row in rows if row["key"] not in ("", "null") for sku in row["skus"]}
    found = [tuple(r) for r in recommendations.product_recommendations(spark, base).collect()]
    assert sorted(found) == sorted(expected(bought), key=lambda r: r[:2]) and found


def test_ties_repeats_and_lone_products(spark):
    """Made-up purchases: equal baskets, a product nobody combines, and one customer with most products."""
    chance = random.Random(5)
    bought = [(f"c{chance.randrange(40)}", f"s{int(chance.random() ** 2 * 30)}") for _ in range(150)]
    bought += [("all", f"s{i}") for i in range(25)] + [("lone", "only")] + [("twin1", "s1"), ("twin2", "s1")] * 2 + [("é", "Ä"), ("é", "s1")]
    found = [tuple(r) for r in recommendations.recommend(spark.createDataFrame(bought, "customer_key string, sku string")).collect()]
    assert sorted(found) == sorted(expected(set(bought)), key=lambda r: r[:2])
    assert not any(customer == "lone" for customer, *_ in found)


def test_pairs_do_not_depend_on_blocks(spark):
    groups = spark.createDataFrame([(1, [f"s{i:02}" for i in range(11)]), (2, ["a"]), (3, ["a", "b"])], "id int, skus array<string>")
    found = {block: sorted(tuple(r) for r in sku_pairs(groups, ["id"], block).collect()) for block in (3, 256)}
    assert found[3] == found[256] and len(found[3]) == 56


def test_scores_are_added_up_where_the_basket_is(spark):
    bought = spark.createDataFrame([(f"c{i}", f"s{i * j % 7}") for i in range(20) for j in range(4)], "customer_key string, sku string")
    result = recommendations.recommend(bought)
    assert result.collect()
    assert not re.search(r"hashpartitioning\(basket#\w+, sku#", result._jdf.queryExecution().executedPlan().toString())
