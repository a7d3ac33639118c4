"""Streaming queries over a stored topic table read as a stream.

Each function streams the stored records of ``base_dir`` through a
checkpointed query until they are consumed and returns the table the query
maintained, read back. Their results do not depend on the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.session import shared_dir
from promokit.sources.tables import table_files
from promokit.streaming import jobs


def stream_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of rejected records by UTC day and reason, updated in place."""
    root = shared_dir(spark, "stream_reject_counts")
    stream = jobs.stored_topic_stream(spark, table_files(base_dir, "order_topic"))
    jobs.running_counts(jobs.reject_counts_stream(stream), f"{root}/counts", f"{root}/checkpoint", ["day", "reason"])
    return jobs.current_rows(spark, f"{root}/counts", ["day", "reason"]).select("day", "reason", "records")


def stream_customer_day_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per customer-day order counts, distinct records and first / last time."""
    root = shared_dir(spark, "stream_customer_day_orders")
    keys = ["customer_key", "day"]
    s1 = jobs.stored_topic_stream(spark, table_files(base_dir, "order_topic"))
    jobs.running_counts(jobs.customer_day_stream(s1), f"{root}/orders", f"{root}/checkpoint_orders", keys)
    s2 = jobs.stored_topic_stream(spark, table_files(base_dir, "order_topic"))
    jobs.running_counts(jobs.customer_day_positions_stream(s2), f"{root}/records", f"{root}/checkpoint_records", keys)
    orders = jobs.current_rows(spark, f"{root}/orders", keys)
    recs = jobs.current_rows(spark, f"{root}/records", keys)
    return orders.join(recs, keys, "left").select(
        "customer_key", "day", "orders", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "first_ts", "last_ts")


def gz_stream_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compressed topic decoded as a stream into a payload table and a quarantine table."""
    root = shared_dir(spark, "gz_stream_decode")
    stream = jobs.stored_topic_stream(spark, table_files(base_dir, "order_topic_gz"))
    (jobs.gzip_decode_stream(stream).writeStream
     .foreachBatch(jobs.split_sink(f"{root}/payloads", f"{root}/quarantine"))
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    cols = ["topic_partition", "record_offset", "record_ts", "payload", "reason"]
    return spark.read.parquet(f"{root}/payloads").select(*cols).unionByName(
        spark.read.parquet(f"{root}/quarantine").select(*cols))
