"""Products to show a customer, learned from what the same people buy."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promokit.operators import orders as ops
from promokit.operators.pairs import sku_pairs
from promokit.plans.profiles import POOLED_KEYS
from promokit.session import shared_dir
from promokit.sources.tables import durable, landed, read_order_topic

# Scores are compared after rounding, so that the order of additions does not decide a tie.
SCORE_DECIMALS = 9
# Baskets whose scores one task adds up in memory; a basket can have a score for every SKU.
TASK_BASKETS = 1000


def likeness(baskets: DataFrame) -> DataFrame:
    """``(sku, other, likeness)`` for every two SKUs that a customer bought, in both directions.

    ``baskets`` holds different sorted arrays ``skus`` and how many
    ``customers`` bought exactly these. The likeness is the cosine between the
    two products' customers.
    """
    buyers = baskets.select(F.explode("skus").alias("sku"), "customers").groupBy("sku").agg(F.sum("customers").alias("n"))
    both = sku_pairs(baskets, ["basket", "customers"]).groupBy("sku_1", "sku_2").agg(F.sum("customers").alias("both"))
    both = both.join(buyers.select(F.col("sku").alias("sku_1"), F.col("n").alias("n_1")), "sku_1")
    both = both.join(buyers.select(F.col("sku").alias("sku_2"), F.col("n").alias("n_2")), "sku_2")
    cosine = F.col("both") / F.sqrt(F.col("n_1").cast("double") * F.col("n_2"))
    return both.select(F.inline(F.array(
        F.struct(F.col("sku_1").alias("sku"), F.col("sku_2").alias("other"), cosine.alias("likeness")),
        F.struct(F.col("sku_2").alias("sku"), F.col("sku_1").alias("other"), cosine.alias("likeness")))))


def recommend(bought: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` SKUs for each customer of ``bought`` (customer_key, sku; repeats do not matter).

    A SKU's score is the sum of its likeness to all that the customer has
    bought. Customers who bought the same products get the same answer, so it
    is worked out once for each different basket.
    """
    spark = bought.sparkSession
    customers = durable(bought.groupBy("customer_key").agg(F.array_sort(F.collect_set("sku")).alias("skus")))
    baskets = durable(customers.groupBy("skus").agg(F.count("*").alias("customers")))
    baskets = baskets.withColumn("basket", F.monotonically_increasing_id())
    owned = baskets.select("basket", F.explode("skus").alias("sku"))
    # A SKU is also listed with itself, without a likeness, to tell what a basket already holds.
    itself = owned.select("sku", F.col("sku").alias("other"), F.lit(None).cast("double").alias("likeness")).distinct()
    alike = landed(likeness(baskets).unionAll(itself), shared_dir(spark, "likeness"))
    # While the likenesses are few enough to be broadcast, a basket's scores are added up where the basket is.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(baskets.count() / TASK_BASKETS))
    added = owned.repartition(tasks, "basket").join(alike, "sku").select("basket", F.col("other").alias("sku"), "likeness")
    scores = added.groupBy("basket", "sku").agg(
        F.round(F.sum("likeness"), SCORE_DECIMALS).alias("score"), F.count_if(F.isnull("likeness")).alias("owned"))
    best = Window.partitionBy("basket").orderBy(F.desc("score"), "sku")
    ranked = scores.where("owned = 0 and score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return (customers.join(baskets.select("skus", "basket"), "skus").select("customer_key", "basket")
            .join(ranked, "basket").select("customer_key", "rank", "sku", "score"))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five products to show each customer in the next mail; orders without a customer number take no part."""
    orders = ops.with_skus(ops.topic_orders(read_order_topic(spark, base_dir)))
    named = orders.where(~F.col("customer_key").isin(*POOLED_KEYS))
    return recommend(named.select("customer_key", F.explode("skus").alias("sku")))
