"""The promotion rule in batch: fixture scenarios, a property test and the plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from promokit.operators import orders as ops
from promokit.operators import rule
from promokit.plans import promotion as promotion_plans
from promokit.plans import publish
from promokit.plans.promotion import promotion
from tests import model
from tests.conftest import order_doc, topic_rows, ts

# (orders as (customer, day, time, skus), expected positions for emit all, for emit first)
SCENARIOS = {
    "R1": ([("c", 1, 0, ["X", "A"]), ("c", 1, 1, ["B"])], [2], [2]),
    "R2": ([("c", 1, 0, ["B"]), ("c", 1, 1, ["A"])], [2], [2]),
    "R3": ([("c", 1, 0, ["A", "B"])], [1], [1]),
    "R4": ([("c", 1, 0, ["A"]), ("c", 1, 1, ["A"])], [], []),
    "R5": ([("c", 1, 0, ["A"]), ("c", 1, 1, ["B"]), ("c", 1, 2, ["X"]), ("c", 1, 3, ["A"])], [2, 3, 4], [2]),
    "R6": ([("c", 1, 0, ["X"]), ("c", 1, 1, ["A"]), ("c", 1, 2, ["B"])], [3], [3]),
    "R7": ([("c1", 1, 0, ["A"]), ("c2", 1, 1, ["B"])], [], []),
    "R8": ([("c", 1, "end", ["A"]), ("c", 2, "start", ["B"])], [], []),
    "R9": ([("c", 1, 0, ["A", "B"]), ("c", 2, 1, ["X"]), ("c", 2, 2, ["B"]), ("c", 2, 3, ["A"])], [1, 4], [1, 4]),
    "R10": ([("c", 1, 0, ["A"]), ("c", 1, 1, ["B"]), ("c", 1, 2, [])], [2, 3], [2]),
    "R11": ([("c", 1, 0, ["A"]), ("c", 1, 1, ["B"]), ("c", 1, 2, ["B"])], [2, 3], [2]),
    "R12": ([("c", 1, 0, ["A0"]), ("c", 1, 1, ["B"])], [], []),
}


def when(day: int, t) -> dt.datetime:
    if t == "end":
        return ts(day, 23, 59, 59, 999_000)
    if t == "start":
        return ts(day, 0)
    return ts(day, 10, int(t))


def scenario_rows(name: str, orders):
    """One topic row per order; each scenario's customers are its own."""
    return [(0, i, when(day, t), order_doc(f"{name}-{c}", skus)) for i, (c, day, t, skus) in enumerate(orders)]


def positions(df, name: str):
    return sorted(r.record_offset + 1 for r in df.collect() if r.customer_key.startswith(f"{name}-"))


@pytest.fixture(scope="module")
def all_scenarios(spark):
    rows = []
    for name, (orders, _, _) in SCENARIOS.items():
        rows += [(hash(name) % 7, off, t, doc) for _, off, t, doc in scenario_rows(name, orders)]
    return topic_rows(spark, rows)


@pytest.mark.parametrize("emit", ["all", "first"])
def test_scenarios(spark, all_scenarios, emit):
    out = promotion(all_scenarios, "A", "B", emit=emit).cache()
    try:
        for name, (_, expect_all, expect_first) in SCENARIOS.items():
            assert positions(out, name) == (expect_all if emit == "all" else expect_first), name
    finally:
        out.unpersist()


def test_duplicates_count_twice_and_first_keeps_one(spark):
    doc_a, doc_b = order_doc("dup", ["A"]), order_doc("dup", ["B"])
    rows = [(0, 0, ts(3, 9), doc_a), (0, 1, ts(3, 10), doc_b), (0, 1, ts(3, 10), doc_b)]
    topic = topic_rows(spark, rows)
    assert promotion(topic, "A", "B").count() == 2
    first = promotion(topic, "A", "B", emit="first").collect()
    assert [(r.topic_partition, r.record_offset) for r in first] == [(0, 1)]


def test_payload_passes_through_unchanged(spark):
    # Indented text with a non-ASCII name, made up for the test.
    text = '{\n  "customer": {"customerNumber": "x", "first_name": "Zoë"},\n  "products": [{"sku": "A"}, {"sku": "B"}]\n}'
    topic = topic_rows(spark, [(0, 0, ts(2), __import__("base64").b64encode(text.encode()))])
    assert promotion(topic, "A", "B").first().payload == text


order_strategy = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(1, 2), st.integers(0, 5),
              st.lists(st.sampled_from(["A", "B", "X"]), max_size=3), st.booleans()),
    min_size=1, max_size=14)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(order_strategy)
def test_matches_sequential_model(spark, orders):
    rows, expected_input = [], []
    for i, (key, day, minute, skus, redeliver) in enumerate(orders):
        when_ = ts(day, 8, minute)
        doc = order_doc(key, skus)
        copies = 2 if redeliver else 1
        for _ in range(copies):
            rows.append((i % 3, i, when_, doc))
            expected_input.append({"key": key, "day": day, "pos": (when_, i, i % 3), "skus": skus})
    topic = topic_rows(spark, rows)
    for emit in ("all", "first"):
        got = sorted((r.record_ts, r.record_offset, r.topic_partition)
                     for r in promotion(topic, "A", "B", emit=emit).collect())
        want = model.qualifying(expected_input, emit)
        if emit == "first":
            want = sorted(set(want))
        assert got == want, emit


def test_batch_plan_has_no_window_python_or_repeated_parse(spark, all_scenarios):
    plan = promotion(all_scenarios, "A", "B")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "Python" not in plan
    optimized = promotion(all_scenarios, "A", "B")._jdf.queryExecution().optimizedPlan().toString()
    branches = optimized.count("LogicalRDD") or optimized.count("Relation")
    assert optimized.count("parseJson") == branches


def test_running_flags_and_state(spark, all_scenarios):
    o = ops.rule_input(all_scenarios, "A", "B")
    flags = {(r.customer_key, r.record_offset): (r.seen_a, r.seen_b) for r in rule.running_flags(o).collect()}
    assert flags[("R5-c", 0)] == (True, False)
    assert flags[("R5-c", 1)] == (True, True)
    assert flags[("R2-c", 0)] == (False, True)
    state = {r.customer_key + str(r.day): r for r in rule.group_state(o).collect()}
    r9 = state["R9-c2026-03-02"]
    assert r9.first_a_ts > r9.first_b_ts and r9.qualified_ts == r9.first_a_ts and r9.orders == 3
    assert r9.expires_at == ts(3, 0)


# Queries that pass whole orders through the rule.
WHOLE_ORDERS = [
    publish.build_output_records,
    publish.output_records_raw,
    promotion_plans.promo_first,
    promotion_plans.promo_orders,
    promotion_plans.promo_orders_tz,
    promotion_plans.promo_single_sku,
    promotion_plans.promo_event_time,
    promotion_plans.promo_missing_key_reject,
]


@pytest.mark.parametrize("query", WHOLE_ORDERS)
def test_orders_are_never_broadcast(spark, tmp_path, query):
    """Every order here completes a pair of its own, so that the completed pairs outweigh the planner's estimate of the orders."""
    skus = ["542", "723", "KT-220-RED", "KT-221-BLU"]
    rows = [(0, i, ts(2), order_doc(f"c{i}", skus, created_at="2026-03-02T10:00:00Z")) for i in range(300)]
    topic_rows(spark, rows).write.parquet(str(tmp_path / "order_topic.parquet"))
    result = query(spark, str(tmp_path))
    assert len(result.collect()) == 300
    assert "BuildLeft" not in result._jdf.queryExecution().executedPlan().toString()
