"""Data-quality checks on the order topic: repeats, skew, clocks, keys and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promokit.functions import clock, codec, exact, jsondoc
from promokit.operators import decode
from promokit.operators import orders as ops
from promokit.operators.sequence import previous_row
from promokit.sources.tables import read_order_topic

POSITION = ["topic_partition", "record_offset"]
TOPIC_COLUMNS = ["topic", "topic_partition", "record_offset", "record_ts", "record_key", "record_value"]


def positions(rows: DataFrame) -> DataFrame:
    """One row per topic position; rows sharing a position are identical copies.

    Apply it to narrow per-row results rather than to raw records: the copies
    give identical results, and the shuffle then moves only those columns.
    """
    return rows.dropDuplicates(POSITION)


# Expected-result SQL (DuckDB dialect, table order_topic): one row per topic position with its copies.
DEDUPE_REDELIVERIES_SQL = """
SELECT any_value(topic) AS topic, topic_partition, record_offset, any_value(record_ts) AS record_ts,
       any_value(record_key) AS record_key, any_value(record_value) AS record_value, count(*) AS copies
FROM order_topic
GROUP BY topic_partition, record_offset
"""


def dedupe_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per topic position with the number of delivered copies."""
    t = read_order_topic(spark, base_dir)
    return t.groupBy(*POSITION).agg(
        *[F.any_value(c).alias(c) for c in TOPIC_COLUMNS if c not in POSITION],
        F.count(F.lit(1)).alias("copies"),
    ).select(*TOPIC_COLUMNS, "copies")


# Expected-result SQL: positions repeating an earlier position's value bytes, with the original.
RESENT_ORDERS_SQL = """
WITH p AS (
  SELECT DISTINCT topic_partition, record_offset, record_ts, record_value
  FROM order_topic WHERE record_value IS NOT NULL),
r AS (
  SELECT *, first_value(topic_partition) OVER w AS original_partition,
         first_value(record_offset) OVER w AS original_offset,
         first_value(record_ts) OVER w AS original_ts, row_number() OVER w AS rn
  FROM p
  WINDOW w AS (PARTITION BY record_value ORDER BY record_ts, record_offset, topic_partition
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT topic_partition, record_offset, record_ts, original_partition, original_offset, original_ts,
       (epoch_us(record_ts) - epoch_us(original_ts)) / 1e6 AS delay_seconds
FROM r WHERE rn > 1
"""


def resent_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions whose value bytes repeat an earlier position's (the producer re-sent the order).

    Values are grouped by their SHA-256 digest, so the shuffles move 32-byte
    digests instead of whole payloads.
    """
    t = read_order_topic(spark, base_dir).where(F.col("record_value").isNotNull())
    p = positions(t.select(*POSITION, "record_ts", F.unhex(F.sha2(F.col("record_value"), 256)).alias("digest")))
    pos = F.struct("record_ts", "record_offset", "topic_partition")
    first = p.groupBy("digest").agg(F.min(pos).alias("orig"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return (p.join(first, "digest").where(pos != F.col("orig"))
            .select(*POSITION, "record_ts",
                    F.col("orig.topic_partition").alias("original_partition"),
                    F.col("orig.record_offset").alias("original_offset"),
                    F.col("orig.record_ts").alias("original_ts"),
                    clock.seconds_between(F.col("record_ts"), F.col("orig.record_ts")).alias("delay_seconds")))


# Expected-result SQL: positions whose time runs behind the previous position of their partition.
OUT_OF_ORDER_RECORDS_SQL = """
WITH p AS (SELECT DISTINCT topic_partition, record_offset, record_ts FROM order_topic),
l AS (
  SELECT *, lag(record_offset) OVER w AS prev_offset, lag(record_ts) OVER w AS prev_ts
  FROM p WINDOW w AS (PARTITION BY topic_partition ORDER BY record_offset))
SELECT topic_partition, record_offset, record_ts, prev_offset, prev_ts,
       (epoch_us(prev_ts) - epoch_us(record_ts)) / 1e6 AS behind_seconds
FROM l WHERE record_ts < prev_ts
"""


def out_of_order_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions whose record time is earlier than the previous position's in the same partition."""
    p = positions(read_order_topic(spark, base_dir).select(*POSITION, "record_ts"))
    prev = previous_row(p, ["topic_partition"], "record_offset", ["record_ts"])
    return (prev.where(F.col("record_ts") < F.col("prev_record_ts"))
            .select(*POSITION, "record_ts",
                    F.col("prev_record_offset").alias("prev_offset"),
                    F.col("prev_record_ts").alias("prev_ts"),
                    clock.seconds_between(F.col("prev_record_ts"), F.col("record_ts")).alias("behind_seconds")))


def key_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders whose producer key is null or differs from the payload's customer key."""
    o = ops.topic_orders(read_order_topic(spark, base_dir))
    text = codec.utf8_text(F.col("record_key"))
    return positions(o.where(F.col("record_key").isNull() | (text != F.col("customer_key")))
                     .select(*POSITION, text.alias("record_key_text"), "customer_key",
                             F.when(F.col("record_key").isNull(), "null_key").otherwise("different").alias("kind")))


# Expected-result SQL: per partition, records, null keys, distinct keys and the largest key's share.
PARTITION_SKEW_SQL = """
WITH per_key AS (
  SELECT topic_partition, record_key, count(*) AS n FROM order_topic GROUP BY topic_partition, record_key)
SELECT topic_partition,
       CAST(sum(n) AS BIGINT) AS records,
       CAST(coalesce(sum(n) FILTER (WHERE record_key IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE record_key IS NOT NULL) AS distinct_keys,
       CAST(coalesce(max(n) FILTER (WHERE record_key IS NOT NULL), 0) AS BIGINT) AS top_key_records,
       CAST(coalesce(max(n) FILTER (WHERE record_key IS NOT NULL), 0) AS DOUBLE) / sum(n) AS top_key_share
FROM per_key
GROUP BY topic_partition
"""


def partition_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, null keys, distinct keys and the largest key's share."""
    t = read_order_topic(spark, base_dir)
    per_key = t.groupBy("topic_partition", "record_key").agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("record_key").isNotNull()
    return per_key.groupBy("topic_partition").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(keyed).alias("distinct_keys"),
        F.coalesce(F.max(F.when(keyed, F.col("n"))), F.lit(0)).cast("long").alias("top_key_records"),
    ).withColumn("top_key_share", F.col("top_key_records") / F.col("records"))


def keyed_days(topic: DataFrame) -> DataFrame:
    """Accepted orders with customer key and UTC day."""
    return ops.with_day(ops.topic_orders(topic))


def customer_day_counts(orders: DataFrame) -> DataFrame:
    """Per (customer_key, day): orders (copies included), distinct records, first and last time."""
    per_pos = orders.groupBy("customer_key", "day", *POSITION).agg(
        F.count(F.lit(1)).alias("n"), F.min("record_ts").alias("lo"), F.max("record_ts").alias("hi"))
    return per_pos.groupBy("customer_key", "day").agg(
        F.sum("n").alias("orders"), F.count(F.lit(1)).alias("records"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))


def customer_day_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders per customer key and UTC day: the load each keyed state sees."""
    return customer_day_counts(keyed_days(read_order_topic(spark, base_dir)))


def top_customers(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` customer keys with the most accepted orders, and their share."""
    o = ops.topic_orders(read_order_topic(spark, base_dir))
    total = o.agg(F.count(F.lit(1)))
    counts = o.groupBy("customer_key").agg(F.count(F.lit(1)).alias("orders"))
    top = counts.orderBy(F.col("orders").desc(), F.col("customer_key").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("customer_key").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_key", "orders",
                      (F.col("orders") / total.scalar()).alias("share"))


def hot_customers(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customer keys carrying at least ``min_share`` of all accepted orders."""
    o = keyed_days(read_order_topic(spark, base_dir))
    total = o.agg(F.count(F.lit(1)))
    per_day = o.groupBy("customer_key", "day").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_day.groupBy("customer_key").agg(F.sum("n").alias("orders"), F.count(F.lit(1)).alias("days"))
    share = F.col("orders") / total.scalar()
    return (per_key.withColumn("share", share).where(F.col("share") >= F.lit(min_share))
            .select("customer_key", "orders", "share", "days"))


def payload_sizes(topic: DataFrame) -> DataFrame:
    """Decoded payloads with UTC day and UTF-8 byte size."""
    d = decode.decode_base64_column(topic).where(F.col("reason").isNull())
    return d.select(clock.local_day(F.col("record_ts")).alias("day"),
                    F.octet_length("payload").cast("long").alias("size"))


def payload_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: number, min, max, total and mean size of decoded payloads."""
    s = payload_sizes(read_order_topic(spark, base_dir))
    return s.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), F.min("size").alias("min_bytes"), F.max("size").alias("max_bytes"),
        F.sum("size").alias("total_bytes"), (F.sum("size") / F.count(F.lit(1))).alias("avg_bytes"))


def order_number_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order numbers carried by at least two different payload texts."""
    o = ops.topic_orders(read_order_topic(spark, base_dir))
    o = positions(o.select(*POSITION, jsondoc.string_member(F.col("doc"), "order_number").alias("order_number"),
                           F.sha2(F.col("payload"), 256).alias("digest"), "customer_key")
                  .where(F.col("order_number").isNotNull()))
    return (o.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("digest").alias("payloads"),
        F.count_distinct("customer_key").alias("customers"))
        .where(F.col("payloads") >= 2))


# Leading or trailing characters with the Unicode White_Space property.
EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def customer_key_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer keys that differ only in letter case or surrounding white space."""
    o = ops.topic_orders(read_order_topic(spark, base_dir)).where(~F.col("customer_key").isin("", "null"))
    per_key = o.groupBy("customer_key").agg(F.count(F.lit(1)).alias("orders"))
    per_key = per_key.withColumn("normalized", F.lower(F.regexp_replace("customer_key", EDGE_WHITE_SPACE, "")))
    variants = per_key.groupBy("normalized").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)
    return per_key.join(variants, "normalized").select("normalized", "customer_key", "orders", "variants")


def invalid_utf8_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions whose decoded bytes are not valid UTF-8, with the number of bad sequences."""
    t = read_order_topic(spark, base_dir)
    d = decode.decode_records(t).where(F.col("reason").isNull() | F.col("reason").isin("bad_json", "not_object"))
    raw = codec.base64_bytes(codec.as_text(F.col("record_value")))
    bad = codec.invalid_utf8_sequences(raw)
    return positions(d.select(*POSITION, bad.alias("bad_sequences"), F.col("reason").isNull().alias("accepted"))
                     .where(F.col("bad_sequences") > 0))


def created_positions(topic: DataFrame) -> DataFrame:
    """Accepted orders at distinct positions with a readable creation instant (narrow columns)."""
    o = ops.with_created(ops.accepted_orders(topic))
    return positions(o.where(F.col("created_ts").isNotNull()).select(*POSITION, "record_ts", "created_ts"))


def late_orders(spark: SparkSession, base_dir: str, min_lag_seconds: float = 3600.0) -> DataFrame:
    """Orders that reached the topic more than ``min_lag_seconds`` after they were created."""
    o = created_positions(read_order_topic(spark, base_dir))
    lag = clock.seconds_between(F.col("record_ts"), F.col("created_ts"))
    return (o.select(*POSITION, "record_ts", "created_ts", lag.alias("lag_seconds"),
                     (F.to_date("record_ts") != F.to_date("created_ts")).alias("day_changed"))
            .where(F.col("lag_seconds") > F.lit(min_lag_seconds)))


def event_vs_arrival_day(spark: SparkSession, base_dir: str, tz: str = "Australia/Brisbane") -> DataFrame:
    """Per (arrival day, creation day) pair that differ in ``tz``: the number of positions."""
    o = created_positions(read_order_topic(spark, base_dir))
    o = o.select(clock.local_day(F.col("record_ts"), tz).alias("arrival_day"),
                 clock.local_day(F.col("created_ts"), tz).alias("created_day"))
    return (o.where(F.col("arrival_day") != F.col("created_day"))
            .groupBy("arrival_day", "created_day").agg(F.count(F.lit(1)).alias("records")))


def repeated_member_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects, at any depth, that repeat a member name, per accepted position."""
    o = ops.accepted_orders(read_order_topic(spark, base_dir))
    r = o.select(*POSITION, F.explode(exact.repeated_member_names(F.col("payload"))).alias("r"))
    return r.select(*POSITION, "r.path", "r.name", "r.occurrences").dropDuplicates(POSITION + ["path", "name"])
