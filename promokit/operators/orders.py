"""Order-level columns: customer key, SKU list and watched-SKU flags, day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promokit.functions import clock, jsondoc
from promokit.operators import decode

# Arrival order of topic records; identical redeliveries tie and are interchangeable.
ARRIVAL = ("record_ts", "record_offset", "topic_partition")


def with_customer_key(orders: DataFrame, doc: str = "doc") -> DataFrame:
    """Add ``customer_key`` (never null) and ``key_source``."""
    keyed = orders.withColumn("_cn", jsondoc.customer_member(F.col(doc)))
    return keyed.withColumns({
        "customer_key": jsondoc.customer_key(F.col("_cn")),
        "key_source": jsondoc.key_source(F.col("_cn")),
    }).drop("_cn")


def with_skus(orders: DataFrame, doc: str = "doc") -> DataFrame:
    """Add ``skus``: the product SKUs as text, in array order."""
    return orders.withColumn("skus", jsondoc.sku_list(F.col(doc)))


def with_flags(orders: DataFrame, sku_a: str | Column, sku_b: str | Column) -> DataFrame:
    """Add ``has_a`` / ``has_b``: the order holds the watched SKU (exact text)."""
    if "skus" not in orders.columns:
        orders = with_skus(orders)
    return orders.withColumns({
        "has_a": jsondoc.contains_sku(F.col("skus"), sku_a),
        "has_b": jsondoc.contains_sku(F.col("skus"), sku_b),
    })


def with_day(orders: DataFrame, tz: str | Column = "UTC", ts: str = "record_ts", name: str = "day") -> DataFrame:
    """Add the local calendar ``day`` of ``ts`` in zone ``tz``."""
    return orders.withColumn(name, clock.local_day(F.col(ts), tz))


def with_created(orders: DataFrame, doc: str = "doc") -> DataFrame:
    """Add ``created_text`` (string created_at or null), ``created_ts`` and ``offset_minutes``."""
    text = jsondoc.string_member(F.col(doc), "created_at")
    orders = orders.withColumn("created_text", text)
    return orders.withColumns({
        "created_ts": clock.created_instant(F.col("created_text")),
        "offset_minutes": clock.created_offset_minutes(F.col("created_text")),
    })


def accepted_orders(records: DataFrame, value: str = "record_value", mentioning=None) -> DataFrame:
    """Records that became a JSON order object, with ``payload`` and the parsed ``doc``."""
    return decode.accepted(decode.decode_records(records, value, mentioning))


def topic_orders(topic: DataFrame, mentioning=None) -> DataFrame:
    """Accepted orders of a topic with their key: the common input of the order queries."""
    return with_customer_key(accepted_orders(topic, mentioning=mentioning))


def rule_input(topic: DataFrame, sku_a: str, sku_b: str, tz: str = "UTC", watched_only: bool = False) -> DataFrame:
    """Accepted, keyed, flagged and dated orders, ready for the promotion rule.

    ``watched_only`` keeps just the orders holding a watched SKU and skips
    parsing the payloads that cannot hold one; it feeds the rule's
    per-group summary.
    """
    orders = topic_orders(topic, mentioning=[sku_a, sku_b] if watched_only else None)
    flagged = with_day(with_flags(orders, sku_a, sku_b), tz)
    return flagged.where(F.col("has_a") | F.col("has_b")) if watched_only else flagged
