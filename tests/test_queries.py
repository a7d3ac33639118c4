"""Query functions over the small and odd tables: expected-result SQL and cross-checks."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from promokit.plans import analytics, campaigns, extract, feeds, promotion, publish, quality
from promokit.plans.quality import DEDUPE_REDELIVERIES_SQL, OUT_OF_ORDER_RECORDS_SQL, PARTITION_SKEW_SQL, RESENT_ORDERS_SQL

SQL_CHECKS = {
    "partition_skew": (quality.partition_skew, PARTITION_SKEW_SQL),
    "dedupe_redeliveries": (quality.dedupe_redeliveries, DEDUPE_REDELIVERIES_SQL),
    "out_of_order_records": (quality.out_of_order_records, OUT_OF_ORDER_RECORDS_SQL),
    "resent_orders": (quality.resent_orders, RESENT_ORDERS_SQL),
}


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW order_topic AS SELECT * FROM '{base_dir}/order_topic.parquet'")
    rows = con.execute(sql).fetchall()
    return sorted(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r) for r in rows)


def normalize(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else (bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
                         for v in r))
    return sorted(out)


@pytest.mark.parametrize("name", sorted(SQL_CHECKS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_against_expected_sql(spark, data_dir, name, scale):
    fn, sql = SQL_CHECKS[name]
    base = f"{data_dir}/{scale}"
    got = normalize(tuple(r) for r in fn(spark, base).collect())
    want = normalize(duck_rows(base, sql))
    assert got == want


def test_rule_laws(spark, data_dir):
    base = f"{data_dir}/odd"
    orders = promotion.promo_orders(spark, base)
    first = promotion.promo_first(spark, base)
    single = promotion.promo_single_sku(spark, base)
    state = promotion.customer_day_state(spark, base)
    cols = ["topic_partition", "record_offset", "customer_key", "day"]
    assert first.select(*cols).exceptAll(orders.select(*cols)).count() == 0
    assert first.count() == state.where(F.col("qualified_ts").isNotNull()).count()
    assert orders.select(*cols).exceptAll(single.select(*cols)).count() == 0
    funnel = promotion.pair_funnel(spark, base).agg(F.sum("both")).first()[0]
    assert funnel == state.where(F.col("qualified_ts").isNotNull()).count()
    once = promotion.promo_exactly_once(spark, base)
    assert once.count() == orders.select("topic_partition", "record_offset").distinct().count()
    rejected_keys = promotion.promo_missing_key_reject(spark, base).where(F.col("customer_key") != "")
    assert rejected_keys.select(*cols).exceptAll(orders.where(F.col("customer_key") != "").select(*cols)).count() == 0


def test_records_and_sources(spark, data_dir):
    base = f"{data_dir}/odd"
    recs = publish.build_output_records(spark, base)
    assert recs.count() == promotion.promo_orders(spark, base).count()
    assert recs.where(F.col("key").isNull() != F.col("value").isNull()).count() == 0
    placed = publish.write_keyed_records(spark, base)
    per_key = placed.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("topic_partition").alias("p"))
    assert per_key.where(F.col("p") > 1).count() == 0
    summary = campaigns.promo_daily_summary(spark, base).where(F.col("campaign_id") == 1)
    direct = promotion.promo_orders(spark, base).groupBy("day").agg(
        F.countDistinct("customer_key").alias("qualified_customers"), F.count(F.lit(1)).alias("emitted_orders"))
    assert summary.select("day", "qualified_customers", "emitted_orders").exceptAll(direct).count() == 0
    assert feeds.gzip_roundtrip(spark, base).where(~F.col("same")).count() == 0
    sources = feeds.promo_all_sources(spark, base)
    assert sources.where(F.col("source") == "topic").count() >= promotion.promo_orders(spark, base).count()


def test_single_path_laws(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    fields = extract.order_fields(spark, base)
    value = extract.extract_value(spark, base)
    joined = fields.join(value, ["topic_partition", "record_offset"])
    assert joined.where(F.col("carrier") != F.col("value")).count() == 0
    obj = extract.extract_object(spark, base).groupBy("topic_partition", "record_offset").count()
    assert obj.count() > 0
    top = analytics.approx_top_skus(spark, base).collect()
    assert all(r.lines_est > 0 for r in top)


def test_members_are_read_once(spark, data_dir):
    """Reading a payload's members is the costly step, so no filter may repeat it."""
    members = extract.extract_object(spark, f"{data_dir}/sf0.001")
    assert members._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_campaign_funnel_matches_single_funnel(spark, data_dir):
    base = f"{data_dir}/odd"
    one = campaigns.campaign_pair_funnel(spark, base).where(F.col("campaign_id") == 1).select("day", "a_only", "b_only", "both")
    single = promotion.pair_funnel(spark, base).where((F.col("a_only") + F.col("b_only") + F.col("both")) > 0)
    assert one.exceptAll(single.select("day", "a_only", "b_only", "both")).count() == 0
    assert single.select("day", "a_only", "b_only", "both").exceptAll(one).count() == 0
    repeat = promotion.repeat_qualifiers(spark, base)
    assert repeat.where(F.col("days") < 2).count() == 0
    assert repeat.agg(F.sum("orders")).first()[0] <= promotion.promo_orders(spark, base).count()


def test_each_campaign_equals_the_single_rule(spark, data_dir):
    base = f"{data_dir}/odd"
    topic = spark.read.parquet(f"{base}/order_topic.parquet")
    hits = campaigns.promo_campaigns_job(spark, base).cache()
    try:
        for c in spark.read.parquet(f"{base}/promo_campaigns.parquet").collect():
            single = promotion.promotion(topic, c.sku_a, c.sku_b, c.time_zone, c.emit_mode)
            cols = ["topic_partition", "record_offset", "customer_key", "day"]
            mine = hits.where(F.col("campaign_id") == c.campaign_id).select(*cols)
            assert mine.exceptAll(single.select(*cols)).count() == 0, c.campaign_name
            assert single.select(*cols).exceptAll(mine).count() == 0, c.campaign_name
    finally:
        hits.unpersist()
