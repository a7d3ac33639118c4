"""The compressed order topic and the stored order files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.functions import codec, gzip_codec
from promokit.operators import decode, records, rule
from promokit.operators import orders as ops
from promokit.plans.ingest import decoded_payloads
from promokit.plans.promotion import DEFAULT_SKUS
from promokit.session import shared_dir
from promokit.sources.tables import land, read_archive, read_gz_topic, read_landed, read_order_topic

# Arrival order of stored lines.
ARCHIVE_ARRIVAL = ("stored_at", "path", "line_no")


def decode_gzip_column(df: DataFrame, value: str = "record_value") -> DataFrame:
    """Add ``payload`` (base64, gunzip, UTF-8, line breaks removed) and ``reason``
    (null_value, bad_base64, bad_gzip or null)."""
    text = codec.as_text(F.col(value))
    ok = codec.base64_accepted(text)
    staged = df.withColumn("_gz", F.when(ok, codec.base64_bytes(text)))
    staged = decode.pin(staged, "_raw", gzip_codec.gunzip(F.col("_gz")))
    reason = (F.when(F.col(value).isNull(), "null_value").when(~ok, "bad_base64")
              .when(F.col("_raw").isNull(), "bad_gzip"))
    payload = F.regexp_replace(codec.utf8_text(F.col("_raw")), r"[\r\n]", "")
    return staged.withColumns({"payload": F.when(reason.isNull(), payload), "reason": reason}).drop("_gz", "_raw")


def gzip_feed(topic: DataFrame) -> DataFrame:
    """Every record of a compressed topic with its payload or its reason."""
    d = decode_gzip_column(topic)
    return d.select("topic_partition", "record_offset", "record_ts", "payload", "reason")


def decode_gzip_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compressed order topic decoded: base64, gunzip, UTF-8, line terminators removed.

    The decoded records and the failures (with their reason) land in two
    tables; the result is both, read back.
    """
    root = shared_dir(spark, "gzip_feed")
    decoded = gzip_feed(read_gz_topic(spark, base_dir)).persist()
    try:
        ok = land(decoded.where(F.col("reason").isNull()), f"{root}/payloads")
        bad = land(decoded.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    finally:
        decoded.unpersist()
    return read_landed(spark, f"{root}/payloads", ok).unionByName(read_landed(spark, f"{root}/quarantine", bad))


def compressed_payloads(topic: DataFrame) -> DataFrame:
    """Decoded payloads of a topic with their gzip bytes (null for an empty payload)."""
    p = decoded_payloads(topic)
    return p.select("topic_partition", "record_offset", "payload", gzip_codec.gzip_text(F.col("payload")).alias("gz"))


def compress_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every decoded order payload gzip-compressed for export, as raw bytes."""
    return compressed_payloads(read_order_topic(spark, base_dir)).select("topic_partition", "record_offset", "gz")


def gzip_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads re-encoded in the compressed feed's format and decoded back, with agreement."""
    c = compressed_payloads(read_order_topic(spark, base_dir)).where(F.octet_length("payload") > 0)
    feed = c.select("topic_partition", "record_offset", F.col("payload").alias("original"),
                    codec.standard_base64(F.col("gz")).cast("binary").alias("record_value"))
    back = decode_gzip_column(feed)
    return back.select("topic_partition", "record_offset", F.col("payload").alias("roundtrip"),
                       F.coalesce(F.col("payload") == F.regexp_replace("original", r"[\r\n]", ""),
                                  F.lit(False)).alias("same"))


def gz_orders(topic: DataFrame) -> DataFrame:
    """Accepted, keyed orders of a compressed topic."""
    d = decode.classify_documents(decode_gzip_column(topic))
    return ops.with_customer_key(decode.accepted(d))


def gz_promotion_records(topic: DataFrame, sku_a: str = DEFAULT_SKUS[0], sku_b: str = DEFAULT_SKUS[1]) -> DataFrame:
    """Keyed records of the promotion over a compressed topic."""
    o = ops.with_day(ops.with_flags(gz_orders(topic), sku_a, sku_b))
    return records.output_records(rule.qualifying(o)).select("key", "value")


def gz_rejects(topic: DataFrame) -> DataFrame:
    """Records of a compressed topic that fail base64, gzip or JSON, with their reason."""
    d = decode.rejected(decode.classify_documents(decode_gzip_column(topic)))
    return d.select("topic_partition", "record_offset", "record_ts", "record_value", "reason")


def gz_feed_promo_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The promotion over the compressed topic: rejects quarantined, keyed records published."""
    root = shared_dir(spark, "gz_promo")
    topic = read_gz_topic(spark, base_dir)
    land(gz_rejects(topic), f"{root}/quarantine")
    schema = land(gz_promotion_records(topic), f"{root}/topic")
    return read_landed(spark, f"{root}/topic", schema)


def archive_lines(archive: DataFrame) -> DataFrame:
    """Every stored line with its payload or its reason (no trimming)."""
    return decode.decode_records(archive, "content")


def archive_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored order lines decoded into payloads, failures with a reason."""
    d = archive_lines(read_archive(spark, base_dir))
    return d.select("path", "line_no", "stored_at",
                    F.when(F.col("reason").isNull(), F.col("payload")).alias("payload"), "reason")


def archive_promotion(archive: DataFrame, sku_a: str = DEFAULT_SKUS[0], sku_b: str = DEFAULT_SKUS[1]) -> DataFrame:
    """The promotion over stored lines, the file's write time as the clock."""
    def lines(mentioning=None):
        o = ops.with_customer_key(ops.accepted_orders(archive, "content", mentioning))
        return ops.with_day(ops.with_flags(o, sku_a, sku_b), ts="stored_at")

    watched = lines([sku_a, sku_b]).where(F.col("has_a") | F.col("has_b"))
    hits = rule.qualifying(lines(), order=ARCHIVE_ARRIVAL, watched=watched)
    return hits.select("path", "line_no", "stored_at", "customer_key", "day", "payload")


def archive_replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored order files replayed through the promotion as a backfill.

    Undecodable lines land in a quarantine table with their reason; the
    qualifying lines land in a hits table partitioned by day.
    """
    root = shared_dir(spark, "archive_replay")
    archive = read_archive(spark, base_dir)
    bad = decode.rejected(archive_lines(archive)).select("path", "line_no", "stored_at", "content", "reason")
    land(bad, f"{root}/quarantine")
    schema = land(archive_promotion(archive), f"{root}/hits", ("day",))
    return read_landed(spark, f"{root}/hits", schema)


def all_source_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders of the topic, the compressed topic and the archive as one input."""
    topic = ops.topic_orders(read_order_topic(spark, base_dir)).select(
        F.lit("topic").alias("source"), F.lit(0).alias("source_rank"), "topic_partition",
        F.col("record_offset").alias("position"), F.lit(None).cast("string").alias("path"),
        F.col("record_ts").alias("time"), "customer_key", "doc")
    gz = gz_orders(read_gz_topic(spark, base_dir)).select(
        F.lit("gz").alias("source"), F.lit(1).alias("source_rank"), "topic_partition",
        F.col("record_offset").alias("position"), F.lit(None).cast("string").alias("path"),
        F.col("record_ts").alias("time"), "customer_key", "doc")
    arch = ops.with_customer_key(decode.accepted(archive_lines(read_archive(spark, base_dir)))).select(
        F.lit("archive").alias("source"), F.lit(2).alias("source_rank"), F.lit(None).cast("int").alias("topic_partition"),
        F.col("line_no").cast("long").alias("position"), "path",
        F.col("stored_at").alias("time"), "customer_key", "doc")
    return topic.unionByName(gz).unionByName(arch)


def promo_all_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The promotion once over all three sources: SKUs from any source complete the pair."""
    o = ops.with_day(ops.with_flags(all_source_orders(spark, base_dir), *DEFAULT_SKUS), ts="time")
    order = ("time", "source_rank", "_partition", "_path", "position")
    o = o.withColumns({"_partition": F.coalesce(F.col("topic_partition"), F.lit(0)),
                       "_path": F.coalesce(F.col("path"), F.lit(""))})
    hits = rule.qualifying(o, order=order)
    return hits.select("source", "topic_partition", "position", "path", "customer_key", "day")
