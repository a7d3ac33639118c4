"""Many promotions in one pass: one rule per campaign row, campaigns independent.

Each campaign names two SKUs, a time zone and an emit mode. The plan never
pairs every order with every campaign:

1. the orders' SKUs are joined on equality to the campaigns' watched SKUs,
   so only orders holding a watched SKU meet their campaigns;
2. per (campaign, customer_key, local day) the first positions holding A
   and B are aggregated, as in the single rule;
3. completed groups are joined back to orders on (customer_key, UTC date):
   a local day overlaps at most three UTC dates, so each order meets only
   the completed groups of its own customer around its own time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promokit.functions import clock
from promokit.operators.orders import ARRIVAL
from promokit.operators.rule import one_per_group, position

GROUP = ("campaign_id", "customer_key", "day")


def watched_skus(campaigns: DataFrame) -> DataFrame:
    """(campaign_id, sku, is_a, is_b, time_zone): one row per watched SKU of a campaign."""
    a = campaigns.select("campaign_id", F.col("sku_a").alias("sku"), F.lit(True).alias("is_a"),
                         (F.col("sku_b") == F.col("sku_a")).alias("is_b"), "time_zone")
    b = campaigns.where(F.col("sku_b") != F.col("sku_a")).select(
        "campaign_id", F.col("sku_b").alias("sku"), F.lit(False).alias("is_a"), F.lit(True).alias("is_b"),
        "time_zone")
    return a.unionByName(b)


def watched_orders(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(campaign, order) rows for orders holding a SKU the campaign watches, with the local ``day``."""
    held = (orders.select("customer_key", *ARRIVAL, F.explode(F.array_distinct("skus")).alias("sku"))
            .join(watched_skus(campaigns), "sku"))
    return held.withColumn("day", clock.local_day(F.col("record_ts"), F.col("time_zone")))


def campaign_hits(orders: DataFrame, campaigns: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Qualifying (campaign, order) rows with ``campaign_id`` and the campaign's local ``day``.

    ``orders`` holds accepted keyed orders with ``skus`` and the arrival
    columns; ``campaigns`` holds campaign_id, sku_a, sku_b, time_zone and
    emit_mode ('all' or 'first'). The campaigns table is a parameter table:
    the planner broadcasts it when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    ``columns`` names the order columns to return besides the key and the
    arrival columns; all are returned by default.
    """
    pos = position(ARRIVAL)
    firsts = watched_orders(orders, campaigns).groupBy(*GROUP, "time_zone").agg(
        F.min(F.when(F.col("is_a"), pos)).alias("first_a"),
        F.min(F.when(F.col("is_b"), pos)).alias("first_b"))
    done = firsts.where(F.col("first_a").isNotNull() & F.col("first_b").isNotNull()).select(
        *GROUP, F.greatest("first_a", "first_b").alias("qualify_at"),
        clock.day_start(F.col("day"), F.col("time_zone")).alias("day_start"),
        clock.day_end(F.col("day"), F.col("time_zone")).alias("day_end"))
    done = done.join(campaigns.select("campaign_id", "emit_mode"), "campaign_id")
    last_instant = F.col("day_end") - F.expr("INTERVAL 1 MICROSECOND")
    done = done.withColumn("utc_day", F.explode(F.sequence(F.to_date("day_start"), F.to_date(last_instant))))
    if columns is not None:
        orders = orders.select(*dict.fromkeys(["customer_key", *ARRIVAL, *columns]))
    probe = orders.withColumn("utc_day", F.to_date("record_ts"))
    joined = probe.join(done, ["customer_key", "utc_day"])
    inside = (F.col("record_ts") >= F.col("day_start")) & (F.col("record_ts") < F.col("day_end"))
    all_rows = joined.where(inside & (F.col("emit_mode") == "all") & (pos >= F.col("qualify_at")))
    first_rows = one_per_group(
        joined.where(inside & (F.col("emit_mode") == "first") & (pos == F.col("qualify_at"))), GROUP)
    cols = [c for c in joined.columns if c not in ("utc_day", "qualify_at", "day_start", "day_end", "emit_mode")]
    return all_rows.select(*cols).unionByName(first_rows.select(*cols))
