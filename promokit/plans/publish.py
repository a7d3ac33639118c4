"""Output records of the promotion: the shop's JSON-string values, raw values, and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promokit.operators import orders as ops
from promokit.operators import records, rule
from promokit.plans.promotion import DEFAULT_SKUS
from promokit.session import shared_dir
from promokit.sources.tables import land, read_landed, read_order_topic


# What output records are made of, and the arrival order that places them.
HIT_COLUMNS = (*ops.ARRIVAL, "customer_key", "key_source", "day", "payload")


def promotion_hits(topic: DataFrame, sku_a: str = DEFAULT_SKUS[0], sku_b: str = DEFAULT_SKUS[1],
                   tz: str = "UTC") -> DataFrame:
    """Qualifying orders with what their output records need."""
    watched = ops.rule_input(topic, sku_a, sku_b, tz, watched_only=True)
    return rule.qualifying(ops.rule_input(topic, sku_a, sku_b, tz), "all", watched=watched, columns=HIT_COLUMNS)


def build_output_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed records of qualifying orders, the payload as a JSON string literal."""
    hits = promotion_hits(read_order_topic(spark, base_dir))
    return records.output_records(hits).select("key", "value")


def output_records_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed records of qualifying orders, the payload bytes unchanged."""
    hits = promotion_hits(read_order_topic(spark, base_dir))
    return records.output_records(hits, "raw").select("key", "value")


def keyed_topic(topic: DataFrame, partitions: int = 12) -> DataFrame:
    """Output records placed on topic partitions: one partition per key, arrival order kept."""
    out = records.output_records(promotion_hits(topic))
    placed = records.assign_partitions(out, partitions, ops.ARRIVAL)
    return placed.select("key", "value", "topic_partition", "record_offset")


def write_keyed_records(spark: SparkSession, base_dir: str, partitions: int = 12, path: str | None = None) -> DataFrame:
    """Publish the output topic to a stored table, by default a fresh one, and read the records back."""
    path = path or shared_dir(spark, "keyed_records")
    return read_landed(spark, path, land(keyed_topic(read_order_topic(spark, base_dir), partitions), path))
