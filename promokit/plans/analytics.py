"""Product and customer analytics over accepted orders, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.functions import clock, jsondoc
from promokit.operators import orders as ops
from promokit.operators.pairs import BLOCK, sku_pairs
from promokit.plans import promotion
from promokit.plans.quality import keyed_days, payload_sizes
from promokit.sources.tables import read_order_topic

# Relative standard deviation of the HyperLogLog++ distinct counts (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def sku_lines(topic: DataFrame) -> DataFrame:
    """One row per object product element with a SKU: UTC day, sku, quantity, and whether the
    element is the first with that SKU in its order (to count each order row once)."""
    o = ops.accepted_orders(topic)
    o = o.select("record_ts", F.transform(jsondoc.products(F.col("doc")), jsondoc.sku_text).alias("skus"),
                 jsondoc.products(F.col("doc")).alias("p"))
    e = o.select("record_ts", "skus", F.posexplode("p").alias("pos", "e"))
    e = e.where(jsondoc.kind(F.col("e")) == "object").withColumn("sku", jsondoc.sku_text(F.col("e")))
    e = e.where(F.col("sku").isNotNull())
    qty = jsondoc.integer_as(F.try_variant_get(F.col("e"), "$.quantity", "variant"), "long")
    return e.select(clock.local_day(F.col("record_ts")).alias("day"), "sku",
                    F.coalesce(qty, F.lit(0)).alias("quantity"),
                    (F.array_position("skus", F.col("sku")) == F.col("pos") + 1).alias("first_in_order"))


def sku_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and SKU: product lines, units and order rows mentioning it."""
    lines = sku_lines(read_order_topic(spark, base_dir))
    return lines.groupBy("day", "sku").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.count_if("first_in_order").alias("orders"))


def sku_pair_cooccurrence(spark: SparkSession, base_dir: str, min_days: int = 3, block: int = BLOCK) -> DataFrame:
    """SKU pairs bought by one customer on one UTC day in at least ``min_days`` customer-days.

    Exact pruning first: a pair can reach ``min_days`` only if each SKU alone
    does, so groups keep only such SKUs before pairs are formed.
    """
    o = keyed_days(read_order_topic(spark, base_dir))
    held = (o.select("customer_key", "day", F.explode(jsondoc.sku_list(F.col("doc"))).alias("sku"))
            .distinct())
    frequent = held.groupBy("sku").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_days).select("sku")
    kept = held.join(frequent, "sku")
    groups = kept.groupBy("customer_key", "day").agg(F.array_sort(F.collect_list("sku")).alias("skus"))
    pairs = sku_pairs(groups, ["customer_key", "day"], block)
    per_customer = pairs.groupBy("sku_1", "sku_2", "customer_key").agg(F.count(F.lit(1)).alias("d"))
    return (per_customer.groupBy("sku_1", "sku_2")
            .agg(F.sum("d").alias("customer_days"), F.count(F.lit(1)).alias("customers"))
            .where(F.col("customer_days") >= min_days))


def approx_daily_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customer keys per UTC day (HyperLogLog++)."""
    o = keyed_days(read_order_topic(spark, base_dir))
    return o.groupBy("day").agg(
        F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double").alias("customers_est"))


def approx_distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct order numbers per UTC day (HyperLogLog++)."""
    o = ops.with_day(ops.accepted_orders(read_order_topic(spark, base_dir)))
    num = jsondoc.string_member(F.col("doc"), "order_number")
    return (o.select("day", num.alias("order_number")).where(F.col("order_number").isNotNull())
            .groupBy("day").agg(F.approx_count_distinct("order_number", DISTINCT_RSD).cast("double")
                                .alias("orders_est")))


def approx_payload_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile payload size per UTC day."""
    s = payload_sizes(read_order_topic(spark, base_dir))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return s.groupBy("day").agg(q.alias("q")).select(
        "day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_qualifying_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct qualifying customers per UTC day for the 542 / 723 promotion."""
    hits = promotion.promotion(read_order_topic(spark, base_dir))
    return hits.groupBy("day").agg(
        F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double").alias("customers_est"))


def approx_top_skus(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """SKUs making up at least ``min_share`` of all product lines, with their line counts.

    Per-SKU counts combine map-side, so the shuffle carries one row per SKU
    and task instead of one per line; the counts are exact.
    """
    lines = sku_lines(read_order_topic(spark, base_dir))
    total = lines.agg(F.count(F.lit(1)))
    per_sku = lines.groupBy("sku").agg(F.count(F.lit(1)).cast("double").alias("lines_est"))
    return per_sku.where(F.col("lines_est") >= total.scalar() * F.lit(min_share))
