"""The day-by-day corrections of the promotion by creation time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from promokit.plans import corrections, promotion
from promokit.sources.tables import read_order_topic
from tests.conftest import order_doc, topic_rows, ts


def entry(row):
    return row.customer_key, row.day, row.topic_partition, row.record_offset, row.created_ts


def test_adds_less_removes_are_the_promotion_by_creation_time(spark, data_dir):
    base = f"{data_dir}/odd"
    changes = corrections.promo_corrections_job(spark, base).collect()
    current = {}
    for row in sorted(changes, key=lambda r: (r.run_day, r.change == "add")):
        key = row.customer_key, row.day
        if row.change == "remove":
            assert current.pop(key) == entry(row)
        else:
            assert key not in current
            current[key] = entry(row)
    first = promotion.event_time_promotion(read_order_topic(spark, base), emit="first").collect()
    assert set(current.values()) == {entry(row) for row in first} and first


def test_late_orders_replace_completing_ones_and_runs_can_be_repeated(spark, tmp_path):
    """Made-up orders of 3 March, of which some arrive on the 4th and 5th."""
    def order(offset, arrived, hour, skus, created=3):
        return 0, offset, arrived, order_doc("p", skus, created_at=f"2026-03-{created:02}T{hour:02}:00:00Z")

    topic = topic_rows(spark, [
        order(1, ts(3, 9), 9, ["542"]), order(2, ts(3, 15), 15, ["723"]), order(2, ts(3, 15), 15, ["723"]),
        order(3, ts(4, 8), 12, ["723"]), order(4, ts(4, 9), 20, ["542", "723"]), order(5, ts(5, 8), 8, ["542"]),
        order(6, ts(5, 9), 7, ["723", "542"], created=5), (0, 7, ts(5, 10), order_doc("p", ["542", "723"]))])
    orders = corrections.watched_by_creation(topic)

    def run(day, version):
        return corrections.publish_day(orders.where(F.col("run_day") == day), str(tmp_path), day, version)

    days = [dt.date(2026, 3, d) for d in (3, 4, 5)]
    version = None
    for day in [days[0], days[1], days[1], days[2], days[2]]:
        version = run(day, version)
    found = corrections.published_changes(spark, str(tmp_path), version).collect()
    assert sorted((r.run_day.day, r.change, r.day.day, r.record_offset) for r in found) == [
        (3, "add", 3, 2), (4, "add", 3, 3), (4, "remove", 3, 2), (5, "add", 5, 6)]
    assert corrections.published_changes(spark, str(tmp_path), run(days[0], None)).count() == 1


def test_no_orders(spark, tmp_path):
    topic_rows(spark, []).write.parquet(f"{tmp_path}/order_topic.parquet")
    found = corrections.promo_corrections_job(spark, str(tmp_path))
    assert found.columns == list(corrections.CHANGE_COLUMNS) and found.count() == 0
