"""Declared schemas and readers of the order feeds.

Every reader applies the declared schema instead of inferring one, so a
scan reads only the columns a plan needs and a drifting file fails loudly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from promokit.session import configure, shared_dir

# One delivered record of an order topic (plain or gzip feed).
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
])

# One line of a stored order file.
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("content", T.StringType()),
    T.StructField("stored_at", T.TimestampType()),
])

# Promotion parameters, one campaign per row.
CAMPAIGN_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("sku_a", T.StringType()),
    T.StructField("sku_b", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("emit_mode", T.StringType()),
])

# Columns that identify a stored row; spreading by them is deterministic across retries.
SPREAD_KEYS = {
    "order_topic": ("topic_partition", "record_offset"),
    "order_topic_gz": ("topic_partition", "record_offset"),
    "order_archive": ("path", "line_no"),
}

SCHEMAS = {
    "order_topic": TOPIC_SCHEMA,
    "order_topic_gz": TOPIC_SCHEMA,
    "order_archive": ARCHIVE_SCHEMA,
    "promo_campaigns": CAMPAIGN_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def table_files(base_dir: str, name: str) -> str:
    """Pattern for a streaming source that finds table ``name`` as one file or as a folder of part files."""
    return os.path.join(base_dir, f"{{{name}.parquet}}")


def spread(df: DataFrame, keys: tuple[str, ...], min_partitions: int | None = None) -> DataFrame:
    """Hash-spread a scan that yields fewer partitions than the cluster has cores.

    Decoding and parsing payloads is CPU work per row; a table stored as a
    few large row groups would otherwise decode in a few tasks. A scan that
    already has enough splits is returned unchanged, so large inputs never
    pay for the extra exchange. Plans that read the table twice reuse the
    one exchange.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema (small scans spread over the cores)."""
    configure(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    keys = SPREAD_KEYS.get(name)
    return spread(df, keys) if keys else df


def read_order_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_topic")


def read_gz_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_topic_gz")


def read_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_archive")


def read_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "promo_campaigns")


def land(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> T.StructType:
    """Write ``df`` as a new parquet table at ``path`` (never replacing one); returns its schema."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.schema


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a table written by :func:`land` (also when it holds no rows)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def landed(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new table at ``path`` and read from there, so that the planner knows its true size."""
    return read_landed(df.sparkSession, path, land(df, path))


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept on the cluster's shared storage.

    Later steps read the stored rows, so a lost executor costs a re-read and
    not a re-computation. The files go to ``spark.checkpoint.dir``; a session
    without that setting gets a folder below its table warehouse.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)
