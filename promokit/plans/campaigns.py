"""Every campaign of the campaigns table over the order topic in one job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promokit.functions import clock
from promokit.operators import orders as ops
from promokit.operators.campaigns import campaign_hits, watched_orders
from promokit.plans.profiles import POOLED_KEYS
from promokit.sources.tables import durable, read_campaigns, read_order_topic


def campaign_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualifying (campaign, order) rows: campaign, local day, customer key and arrival position."""
    orders = ops.with_skus(ops.topic_orders(read_order_topic(spark, base_dir)))
    return campaign_hits(orders, read_campaigns(spark, base_dir), columns=())


def promo_campaigns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each campaign's qualifying orders: campaign, position, customer key and local day."""
    return campaign_rows(spark, base_dir).select(
        "campaign_id", "topic_partition", "record_offset", "customer_key", "day")


def promo_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign and local day: qualified customers and emitted orders."""
    hits = promo_campaigns_job(spark, base_dir)
    per_customer = hits.groupBy("campaign_id", "day", "customer_key").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.groupBy("campaign_id", "day").agg(
        F.count(F.lit(1)).alias("qualified_customers"), F.sum("n").alias("emitted_orders"))


def campaign_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders qualifying under more than one campaign at once."""
    hits = promo_campaigns_job(spark, base_dir).select("campaign_id", "topic_partition", "record_offset").distinct()
    return (hits.groupBy("topic_partition", "record_offset")
            .agg(F.count(F.lit(1)).alias("campaigns"), F.array_sort(F.collect_list("campaign_id")).alias("campaign_ids"))
            .where(F.col("campaigns") >= 2))


def campaign_pair_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign and local day: customer-days that bought only A, only B, or both watched SKUs.

    Shows, for every campaign at once, how close customers come to the pair;
    customer-days without any watched SKU are not counted.
    """
    orders = ops.with_skus(ops.topic_orders(read_order_topic(spark, base_dir)))
    held = watched_orders(orders, read_campaigns(spark, base_dir))
    groups = held.groupBy("campaign_id", "customer_key", "day").agg(
        F.bool_or("is_a").alias("a"), F.bool_or("is_b").alias("b"))
    return groups.groupBy("campaign_id", "day").agg(
        F.count_if(F.col("a") & ~F.col("b")).alias("a_only"),
        F.count_if(F.col("b") & ~F.col("a")).alias("b_only"),
        F.count_if(F.col("a") & F.col("b")).alias("both"))


# Instants at which some time zone can begin a day fall on whole quarters of an hour.
QUARTER_HOUR = 900


def customer_days(orders: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Days on which customers ordered, per ``time_zone`` in ``zones``, with the customer's next such day.

    Orders are first reduced to the quarters of an hour in which a customer
    ordered, which lie on one local day in every zone. A window then holds a
    customer's days and not the orders.
    """
    quarter = F.timestamp_seconds(F.floor(F.unix_timestamp("record_ts") / QUARTER_HOUR) * QUARTER_HOUR)
    quarters = orders.select("customer_key", quarter.alias("quarter")).distinct()
    spread = quarters.withColumn("time_zone", F.explode(F.array(*map(F.lit, zones))))
    days = spread.select("time_zone", "customer_key", clock.local_day(F.col("quarter"), F.col("time_zone")).alias("day")).distinct()
    later = Window.partitionBy("time_zone", "customer_key").orderBy("day")
    return days.withColumn("next_day", F.lead("day").over(later))


def campaign_return_rate(spark: SparkSession, base_dir: str, within: int = 7) -> DataFrame:
    """How often customers order again within ``within`` days of buying both watched products, or only one.

    Days are local to the campaign. Those too close to the end of the topic to
    be followed up are left out, and so are orders that name no customer.
    """
    orders = ops.with_skus(ops.topic_orders(read_order_topic(spark, base_dir))).select(*ops.ARRIVAL, "customer_key", "skus")
    orders, campaigns = durable(orders), read_campaigns(spark, base_dir)
    newest = orders.agg(F.max("record_ts")).first()[0]
    known = orders.where(~F.col("customer_key").isin(*POOLED_KEYS))
    bought = watched_orders(known, campaigns).groupBy("campaign_id", "time_zone", "customer_key", "day").agg(
        F.when(F.bool_or("is_a") & F.bool_or("is_b"), "both").otherwise("one").alias("bought"))
    last = clock.local_day(F.lit(newest).cast("timestamp"), F.col("time_zone"))
    bought = bought.where(F.date_diff(last, F.col("day")) >= within)
    zones = [row.time_zone for row in campaigns.select("time_zone").distinct().collect()]
    followed = bought.join(customer_days(known, zones), ["time_zone", "customer_key", "day"])
    returned = F.count_if(F.date_diff("next_day", "day") <= within)
    return followed.groupBy("campaign_id", "bought").agg(
        F.count(F.lit(1)).alias("customer_days"), returned.alias("returned"),
        (returned / F.count(F.lit(1))).alias("return_rate"))
