"""Profiles of the order feed: who the customers are, and how producers write creation times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.operators import orders as ops
from promokit.plans.extract import parsed_orders
from promokit.plans.quality import resent_orders
from promokit.sources.tables import read_order_topic

_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
_FRACTION = r"\.\d{1,9}"
_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})"
CREATED_AT_LAYOUTS = {
    "iso_offset": _ISO + _OFFSET,
    "iso_fraction_offset": _ISO + _FRACTION + _OFFSET,
    "iso_no_offset": f"{_ISO}(?:{_FRACTION})?",
    "us": r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}",
}
# Keys that orders of different people share because they name no customer.
POOLED_KEYS = ("", "null")


def created_at_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders per UTC day and layout of their created_at text."""
    orders = ops.with_day(ops.with_created(ops.accepted_orders(read_order_topic(spark, base_dir))))
    text = F.col("created_text")
    layout = F.when(text.isNull(), "missing")
    for name, pattern in CREATED_AT_LAYOUTS.items():
        layout = layout.when(text.rlike(rf"\A(?:{pattern})\z"), name)
    return orders.groupBy("day", layout.otherwise("other").alias("layout")).agg(F.count(F.lit(1)).alias("orders"))


def customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer key: true order count and spend, first and last order, latest contact details.

    Repeated deliveries and re-sent orders count once. Orders are narrowed to
    the profile's columns before they are compared, and every aggregate
    combines on the map side, so a customer with very many orders is no hot spot.
    """
    position = ["topic_partition", "record_offset"]
    orders = parsed_orders(ops.accepted_orders(read_order_topic(spark, base_dir)))
    orders = (orders.where(~F.col("customer_key").isin(*POOLED_KEYS))
              .select(*position, "record_ts", "customer_key", "grand_total", "email", "city", "country_code")
              .dropDuplicates(position)
              .join(resent_orders(spark, base_dir).select(*position), position, "left_anti"))
    arrival = F.struct(*ops.ARRIVAL)
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), arrival)).alias(c) for c in ("email", "city", "country_code")]
    spend = F.coalesce(F.sum("grand_total"), F.lit(0)).cast("decimal(22,2)").alias("spend")
    return orders.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"), spend, F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"), *latest)
