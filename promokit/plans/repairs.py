"""Rejected records that can still be read, and what they change in the promotion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.functions import codec
from promokit.operators import decode, rule
from promokit.operators import orders as ops
from promokit.plans.ingest import rejects
from promokit.plans.promotion import DEFAULT_SKUS, PROMO_COLUMNS
from promokit.session import shared_dir
from promokit.sources.tables import land, landed, read_order_topic

RECORD = ("topic_partition", "record_offset", "record_ts", "record_value")


def repaired_orders(topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders among the records that are not base64, with how they were repaired, and the records that stay rejected.

    ``not_encoded`` records hold the JSON object itself; in ``white_space`` ones
    the base64 text is broken by spaces, tabs or line ends.
    """
    bad = decode.decode_base64_column(topic).where("reason = 'bad_base64'").select(*RECORD)
    plain = decode.classify_documents(bad.withColumns({
        "payload": codec.utf8_text(F.col("record_value")), "reason": F.lit(None).cast("string")}))
    joined = F.translate(codec.as_text(F.col("record_value")), " \t\r\n", "")
    rest = decode.rejected(plain).select(*RECORD, joined.alias("joined"))
    closed_up = decode.decode_records(rest, "joined").drop("joined")
    orders = decode.accepted(plain).withColumn("repair", F.lit("not_encoded")).unionByName(
        decode.accepted(closed_up).withColumn("repair", F.lit("white_space")))
    return orders.drop("reason"), decode.rejected(closed_up).select(*RECORD, F.lit("bad_base64").alias("reason"))


def added_by_repairs(topic: DataFrame, repaired: DataFrame, sku_a: str = DEFAULT_SKUS[0],
                     sku_b: str = DEFAULT_SKUS[1]) -> DataFrame:
    """Orders that qualify for the promotion only once the ``repaired`` ones take part.

    Only the customer-days of repaired orders can change. For these, the
    position that completes the pair is found without and with the repaired
    orders, and accepted orders between the two are added.
    """
    groups, at = repaired.select(*rule.GROUP).distinct(), rule.position()
    watched = ops.rule_input(topic, sku_a, sku_b, watched_only=True).join(groups, list(rule.GROUP), "left_semi")
    columns = [*rule.GROUP, *ops.ARRIVAL, "has_a", "has_b"]
    both = watched.select(*columns, F.lit(False).alias("new")).unionAll(repaired.select(*columns, F.lit(True).alias("new")))

    def first(flag: str, old_only: bool) -> Column:
        return F.min(F.when(F.col(flag) & ~F.col("new") if old_only else F.col(flag), at))

    done = both.groupBy(*rule.GROUP).agg(
        *(first(f"has_{s}", old).alias(f"{'old' if old else 'now'}_{s}") for s in "ab" for old in (True, False)))
    done = done.where("now_a is not null and now_b is not null").select(
        *rule.GROUP, F.greatest("now_a", "now_b").alias("now_at"),
        F.when(F.col("old_a").isNotNull() & F.col("old_b").isNotNull(), F.greatest("old_a", "old_b")).alias("old_at"))
    accepted = ops.with_day(ops.topic_orders(topic)).select(*PROMO_COLUMNS, F.lit(None).cast("string").alias("repair"))
    orders = accepted.unionByName(repaired.select(*PROMO_COLUMNS, "repair"))
    added = F.col("repair").isNotNull() | F.col("old_at").isNull() | (at < F.col("old_at"))
    return rule.matching(orders, done, (at >= F.col("now_at")) & added)


def reject_replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair rejected records that are still readable, replay them, and list the orders this adds to the promotion.

    Records that cannot be repaired are written to a quarantine table with their reason.
    """
    topic = read_order_topic(spark, base_dir)
    orders, rest = repaired_orders(topic)
    orders = ops.with_day(ops.with_flags(ops.with_customer_key(orders), *DEFAULT_SKUS))
    repaired = landed(orders.select(*PROMO_COLUMNS, "has_a", "has_b", "repair"), shared_dir(spark, "repaired"))
    land(rejects(topic).where("reason != 'bad_base64'").select(*RECORD, "reason").unionAll(rest), shared_dir(spark, "quarantine"))
    return added_by_repairs(topic, repaired)
