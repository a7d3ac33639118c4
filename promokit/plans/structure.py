"""What the order documents look like inside: every member path with its value types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.operators import orders as ops
from promokit.session import shared_dir
from promokit.sources.tables import durable, landed, read_order_topic

POSITION = ("topic_partition", "record_offset")
# Levels of nesting taken apart in one pass; documents that go deeper take further passes.
LEVELS = 6
NODES = "array<struct<path:string,type:string,value:variant>>"


def _type(value: Column) -> Column:
    """JSON type of a VARIANT, from a cast for containers so that their contents are not read."""
    scalar = F.schema_of_variant(value)
    return (F.when(F.try_variant_get(value, "$", "map<string,variant>").isNotNull(), "object")
            .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), "array")
            .when(scalar == "STRING", "string").when(scalar == "BOOLEAN", "boolean").when(scalar == "VOID", "null")
            .otherwise("number"))


def _inside(node: Column) -> Column:
    """The values directly inside a container, with their paths."""
    prefix = F.coalesce(F.concat(node["path"], F.lit(".")), F.lit(""))
    members = F.transform(F.map_entries(F.try_variant_get(node["value"], "$", "map<string,variant>")),
                          lambda e: F.struct(F.concat(prefix, e["key"]).alias("path"), e["value"].alias("value")))
    elements = F.transform(F.try_variant_get(node["value"], "$", "array<variant>"),
                           lambda v: F.struct(F.concat(node["path"], F.lit("[]")).alias("path"), v.alias("value")))
    return F.coalesce(members, elements)


def member_types(docs: DataFrame, doc: str = "doc", day: str = "day", copies: str = "copies") -> DataFrame:
    """Every (path, type) inside the documents, with how often and on which days it occurs.

    Documents are taken apart level by level until nothing is left, at any
    depth. A row that stands for one of several ``copies`` of a document counts
    as that fraction. Only counts per path leave a task, combined there.
    """
    root = F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit("object").alias("type"), F.col(doc).alias("value")))
    left = docs.select(F.col(day).alias("day"), F.col(copies).alias("copies"), root.cast(NODES).alias("nodes"),
                       F.array().cast("array<struct<path:string,type:string>>").alias("known"))
    found = None
    while left is not None:
        names = []
        for level in range(LEVELS):
            inner = F.flatten(F.transform("nodes", _inside))
            left = left.withColumn("inner", inner).withColumn(f"level{level}", F.transform("inner", lambda n: F.struct(
                n["path"].alias("path"), _type(n["value"]).alias("type"), n["value"].alias("value"))))
            left = left.withColumn("nodes", F.filter(f"level{level}", lambda n: n["type"].isin("object", "array")))
            names.append(F.transform(f"level{level}", lambda n: F.struct(n["path"].alias("path"), n["type"].alias("type"))))
        left = left.select("day", "copies", "nodes", "known", F.concat(*names).alias("types"))
        first = F.array_except("types", "known")
        marked = F.concat(F.transform("types", lambda t: F.struct(t.alias("of"), F.lit(0).alias("first"))),
                          F.transform(first, lambda t: F.struct(t.alias("of"), F.lit(1).alias("first"))))
        counted = left.select("day", "copies", F.explode(marked).alias("t")).groupBy("t.of", "copies").agg(
            F.count_if(F.col("t.first") == 0).alias("occurrences"), F.sum("t.first").alias("orders"),
            F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        deeper = durable(left.where(F.size("nodes") > 0).select(
            "day", "copies", "nodes", F.array_distinct(F.concat("known", "types")).alias("known")))
        found = counted if found is None else found.unionAll(counted)
        left = None if deeper.isEmpty() else deeper

    def whole(column: str) -> Column:
        return F.sum(F.expr(f"{column} div copies")).alias(column)

    return found.groupBy("of", "copies").agg(
        *(F.sum(c).alias(c) for c in ("occurrences", "orders")), F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day")).groupBy("of.path", "of.type").agg(
        whole("occurrences"), whole("orders"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def payload_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every member path and value type of the accepted orders, to notice when producers change the format.

    Records delivered more than once count once. The few repeated positions are
    stored first, so that the planner knows their size and need not shuffle the
    payloads to find them.
    """
    topic = read_order_topic(spark, base_dir)
    copies = topic.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = landed(copies, shared_dir(spark, "repeated_positions"))
    orders = ops.with_day(ops.accepted_orders(topic)).select(*POSITION, "day", "doc")
    return member_types(orders.join(copies, list(POSITION), "left").fillna(1, ["copies"]))
