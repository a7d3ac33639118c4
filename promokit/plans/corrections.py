"""The promotion by creation time, kept correct from day to day while late orders arrive."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.operators import orders as ops
from promokit.operators import rule
from promokit.plans.promotion import DEFAULT_SKUS
from promokit.session import shared_dir
from promokit.sources.tables import land, landed, read_landed, read_order_topic

CREATION_ORDER = ("created_ts", *ops.ARRIVAL)
RUN_SCHEMA = "run_day date, day date, run string"
CHANGE_COLUMNS = ("run_day", "change", "customer_key", "day", "topic_partition", "record_offset", "created_ts")
CHANGE_SCHEMA = ("run_day date, change string, customer_key string, day date, topic_partition int, record_offset long, "
                 "created_ts timestamp")


def watched_by_creation(topic: DataFrame, sku_a: str = DEFAULT_SKUS[0], sku_b: str = DEFAULT_SKUS[1]) -> DataFrame:
    """Orders with a watched SKU and a readable creation time: their ``day`` by creation, ``run_day`` by arrival."""
    orders = ops.with_created(ops.with_flags(ops.topic_orders(topic, mentioning=[sku_a, sku_b]), sku_a, sku_b))
    orders = orders.where("created_ts is not null and (has_a or has_b)")
    dated = ops.with_day(ops.with_day(orders, ts="created_ts"), name="run_day")
    return dated.select("run_day", *rule.GROUP, *CREATION_ORDER, "has_a", "has_b")


def publish_day(orders: DataFrame, root: str, run_day: dt.date, version: str | None = None) -> str:
    """Publish how the orders that arrived on ``run_day`` change the list of completing orders.

    A run stores where it first saw the watched SKUs, by creation day, and reads
    what earlier runs stored for the days that it touches. ``version`` names
    the table of the runs so far; the new one is returned. A repeated run takes
    the place of its first attempt, so nothing is published twice. Runs go in
    the order of their days.
    """
    spark = orders.sparkSession
    # One row for each run and each creation day that it touched.
    runs = [tuple(row) for row in spark.read.schema(RUN_SCHEMA).parquet(version).collect()] if version else []
    run = f"{run_day}-{uuid.uuid4().hex[:8]}"
    firsts = rule.first_positions(orders, order=CREATION_ORDER)
    firsts.withColumn("part", F.col("day")).write.partitionBy("part").parquet(f"{root}/firsts/{run}")
    new = read_landed(spark, f"{root}/firsts/{run}", firsts.schema)
    days = {row.day for row in new.select("day").distinct().collect()}
    known = [f"{root}/firsts/{name}/part={day}" for earlier, day, name in runs if earlier < run_day and day in days]
    both = new.withColumn("new", F.lit(True))
    if known:
        both = both.unionByName(spark.read.schema(firsts.schema).parquet(*known).withColumn("new", F.lit(False)))
    land(_changes(both).select(F.lit(run_day).alias("run_day"), *CHANGE_COLUMNS[1:]), f"{root}/changes/{run}")

    runs = [row for row in runs if row[0] != run_day] + [(run_day, day, run) for day in sorted(days)]
    version = f"{root}/versions/{run}"
    spark.createDataFrame(runs, RUN_SCHEMA).coalesce(1).write.parquet(version)
    return version


def _changes(firsts: DataFrame) -> DataFrame:
    """Entries to add and to remove, given first positions with and without the ``new`` ones."""

    def completed(known: Column) -> Column:
        a, b = (F.min(F.when(known, F.col(name))) for name in ("first_a", "first_b"))
        return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))

    lists = firsts.groupBy(*rule.GROUP).agg(completed(~F.col("new")).alias("old"), completed(F.lit(True)).alias("now"))
    changed = lists.where(F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("old")))
    entry = F.explode(F.array(F.struct(F.lit("remove").alias("change"), F.col("old").alias("at")),
                              F.struct(F.lit("add").alias("change"), F.col("now").alias("at")))).alias("entry")
    return changed.select(*rule.GROUP, entry).where("entry.at is not null").select(*rule.GROUP, "entry.change", "entry.at.*")


def published_changes(spark: SparkSession, root: str, version: str | None) -> DataFrame:
    """All changes published by the runs of ``version``."""
    runs = spark.read.schema(RUN_SCHEMA).parquet(version).select("run").distinct().collect() if version else []
    if not runs:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(*(f"{root}/changes/{row.run}" for row in runs))


def promo_corrections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each day of arrivals, the completing orders it adds to the promotion by creation time, and those it replaces."""
    root = shared_dir(spark, "corrections")
    orders = landed(watched_by_creation(read_order_topic(spark, base_dir)), f"{root}/orders")
    version = None
    for day in sorted(row.run_day for row in orders.select("run_day").distinct().collect()):
        version = publish_day(orders.where(F.col("run_day") == day), root, day, version)
    return published_changes(spark, root, version)
