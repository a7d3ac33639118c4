"""Promotion queries over the order topic: the rule, its variants and its state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.functions import clock
from promokit.operators import orders as ops
from promokit.operators import rule
from promokit.session import shared_dir
from promokit.sources.tables import land, read_order_topic

# The shop's original watched pair.
DEFAULT_SKUS = ("542", "723")
PROMO_COLUMNS = ("topic_partition", "record_offset", "record_ts", "customer_key", "day", "payload")


def promotion(topic: DataFrame, sku_a: str = DEFAULT_SKUS[0], sku_b: str = DEFAULT_SKUS[1],
              tz: str = "UTC", emit: str = "all", missing_key: str = "pool") -> DataFrame:
    """Qualifying orders of a topic, payload passed through unchanged.

    ``missing_key='pool'`` lets orders without a usable customer number share
    the key ''; ``'reject'`` leaves out orders whose key is missing or a
    container (see :func:`missing_key_rejects`).
    """
    orders = ops.rule_input(topic, sku_a, sku_b, tz)
    watched = ops.rule_input(topic, sku_a, sku_b, tz, watched_only=True)
    if missing_key == "reject":
        orders = orders.where(~F.col("key_source").isin("missing", "container"))
        watched = watched.where(~F.col("key_source").isin("missing", "container"))
    elif missing_key != "pool":
        raise ValueError("missing_key must be 'pool' or 'reject'")
    return rule.qualifying(orders, emit, watched=watched, columns=PROMO_COLUMNS)


def missing_key_rejects(topic: DataFrame) -> DataFrame:
    """Accepted orders without a usable customer number, with reason 'no_customer'."""
    return (ops.topic_orders(topic).where(F.col("key_source").isin("missing", "container"))
            .select("topic_partition", "record_offset", "record_ts", "payload",
                    F.lit("no_customer").alias("reason")))


def promo_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order from the moment its customer has bought SKUs 542 and 723 on a UTC day."""
    return promotion(read_order_topic(spark, base_dir))


def promo_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the order that completes the pair, once per customer and day."""
    return promotion(read_order_topic(spark, base_dir), emit="first")


def promo_orders_tz(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule for KT-220-RED and KT-221-BLU with days at local midnight in America/Chicago."""
    return promotion(read_order_topic(spark, base_dir), "KT-220-RED", "KT-221-BLU", "America/Chicago")


def promo_single_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both watched SKUs equal: every order from the first one holding 542 that day."""
    return promotion(read_order_topic(spark, base_dir), "542", "542")


def promo_missing_key_reject(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule without the pooled '' key: orders lacking a customer number are set aside
    (written with reason 'no_customer') instead of completing each other's pairs."""
    topic = read_order_topic(spark, base_dir)
    land(missing_key_rejects(topic), shared_dir(spark, "no_customer"))
    return promotion(topic, missing_key="reject")


def exactly_once(topic: DataFrame, **rule_args) -> DataFrame:
    """The rule with each topic position decided once.

    Copies at one position are identical, so they never change a group's
    flags; deciding on all rows and keeping one row per position gives the
    same result as collapsing copies first, while the shuffle moves only the
    qualifying positions instead of every raw record.
    """
    hits = promotion(topic, **rule_args).select("topic_partition", "record_offset", "record_ts", "customer_key", "day")
    return hits.dropDuplicates(["topic_partition", "record_offset"])


def promo_exactly_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule with each topic position decided once, so redeliveries count once."""
    return exactly_once(read_order_topic(spark, base_dir))


def running_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted order: has the customer ordered 542 / 723 so far that UTC day."""
    topic = read_order_topic(spark, base_dir)
    orders = ops.rule_input(topic, *DEFAULT_SKUS)
    watched = ops.rule_input(topic, *DEFAULT_SKUS, watched_only=True)
    return rule.running_flags(orders, watched=watched).select(
        "topic_partition", "record_offset", "customer_key", "day", "seen_a", "seen_b")


def customer_day_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer-day that saw a watched SKU: first A, first B, completion and expiry."""
    orders = ops.rule_input(read_order_topic(spark, base_dir), *DEFAULT_SKUS)
    return rule.group_state(orders)


def day_boundaries_in(topic: DataFrame, tz: str) -> DataFrame:
    """Accepted orders with their local day and the instants that start and end it."""
    orders = ops.with_day(ops.topic_orders(topic), tz)
    return orders.select(
        "topic_partition", "record_offset", "record_ts", "day",
        clock.day_start(F.col("day"), tz).alias("day_start"),
        clock.day_end(F.col("day"), tz).alias("day_end"),
    )


def day_boundaries(spark: SparkSession, base_dir: str, tz: str = "America/Chicago") -> DataFrame:
    """Local calendar day of each accepted order and its half-open bounds in ``tz``."""
    return day_boundaries_in(read_order_topic(spark, base_dir), tz)


def time_to_qualify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per completed customer-day: time from the first watched SKU to completion."""
    orders = ops.rule_input(read_order_topic(spark, base_dir), *DEFAULT_SKUS)
    pos = rule.position()
    firsts = rule.first_positions(orders.where(F.col("has_a") | F.col("has_b")))
    done = (firsts.where(F.col("first_a").isNotNull() & F.col("first_b").isNotNull())
            .select(*rule.GROUP,
                    F.least(F.col("first_a.record_ts"), F.col("first_b.record_ts")).alias("started_ts"),
                    F.greatest("first_a", "first_b").alias("qualify_at")))
    before = (rule.matching(orders, done.select(*rule.GROUP, "qualify_at"), pos < F.col("qualify_at"))
              .groupBy(*rule.GROUP).agg(F.count(F.lit(1)).alias("orders_before")))
    return (done.join(before, list(rule.GROUP), "left")
            .select(*rule.GROUP, "started_ts",
                    F.col("qualify_at.record_ts").alias("qualified_ts"),
                    clock.seconds_between(F.col("qualify_at.record_ts"), F.col("started_ts")).alias("seconds"),
                    F.coalesce(F.col("orders_before"), F.lit(0)).cast("long").alias("orders_before")))


def pair_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: customer-days with only A, only B or both, and all accepted orders."""
    orders = ops.rule_input(read_order_topic(spark, base_dir), *DEFAULT_SKUS)
    groups = orders.groupBy(*rule.GROUP).agg(
        F.bool_or("has_a").alias("a"), F.bool_or("has_b").alias("b"),
        F.count(F.lit(1)).alias("n"))
    return groups.groupBy("day").agg(
        F.count_if(F.col("a") & ~F.col("b")).alias("a_only"),
        F.count_if(F.col("b") & ~F.col("a")).alias("b_only"),
        F.count_if(F.col("a") & F.col("b")).alias("both"),
        F.sum("n").alias("orders"),
    )


def event_time_promotion(topic: DataFrame, sku_a: str = DEFAULT_SKUS[0], sku_b: str = DEFAULT_SKUS[1],
                         emit: str = "all") -> DataFrame:
    """The rule on creation time: UTC day of ``created_ts``, ordered by creation then arrival.

    Orders whose created_at cannot be read take no part.
    """
    def creation_orders(mentioning=None):
        o = ops.with_created(ops.with_flags(ops.topic_orders(topic, mentioning=mentioning), sku_a, sku_b))
        return ops.with_day(o.where(F.col("created_ts").isNotNull()), "UTC", ts="created_ts")

    orders = creation_orders()
    watched = creation_orders([sku_a, sku_b]).where(F.col("has_a") | F.col("has_b"))
    order = ("created_ts", "record_ts", "record_offset", "topic_partition")
    return rule.qualifying(orders, emit, order=order, watched=watched).select(*PROMO_COLUMNS, "created_ts")


def promo_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule on each order's creation time, so late orders count on the day they were placed."""
    return event_time_promotion(read_order_topic(spark, base_dir))


def promo_clock_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer-days that qualify under only one clock: arrival or creation."""
    topic = read_order_topic(spark, base_dir)
    arrival = promotion(topic).select("customer_key", "day").distinct().withColumn("clock", F.lit("arrival"))
    creation = (event_time_promotion(topic).select("customer_key", "day").distinct()
                .withColumn("clock", F.lit("creation")))
    both = arrival.unionByName(creation)
    return (both.groupBy("customer_key", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.first("clock").alias("clock"))
            .where(F.col("n") == 1).drop("n"))


def repeat_qualifiers(spark: SparkSession, base_dir: str, min_days: int = 2) -> DataFrame:
    """Customer keys that qualify for the 542 / 723 promotion on at least ``min_days`` UTC days.

    A customer completing the pair day after day may be gaming the
    promotion; ``days`` and ``orders`` show how often and how much.
    """
    hits = promotion(read_order_topic(spark, base_dir))
    per_day = hits.groupBy("customer_key", "day").agg(F.count(F.lit(1)).alias("n"))
    return (per_day.groupBy("customer_key")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("n").alias("orders"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .where(F.col("days") >= min_days))
