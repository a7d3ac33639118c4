"""Typed, fail-soft field extraction from accepted orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.functions import exact, jsondoc
from promokit.operators import orders as ops
from promokit.sources.tables import read_order_topic

MONEY = "decimal(12,2)"
# Exact sums before rounding to cents.
WIDE = "decimal(38,10)"


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.accepted_orders(read_order_topic(spark, base_dir))


def product_elements(orders: DataFrame) -> DataFrame:
    """One typed row per object element of ``products`` (a JSON array), with its index."""
    exploded = orders.select("topic_partition", "record_offset", "record_ts",
                             F.posexplode(jsondoc.products(F.col("doc"))).alias("position", "e"))
    e = F.col("e")

    def field(name: str):
        return F.try_variant_get(e, "$." + name, "variant")

    return (exploded.where(jsondoc.kind(e) == "object")
            .select("topic_partition", "record_offset", "record_ts", F.col("position").cast("int").alias("position"),
                    jsondoc.sku_text(e).alias("sku"),
                    F.when(jsondoc.kind(field("item_name")) == "string", field("item_name").cast("string")).alias("item_name"),
                    F.when(jsondoc.kind(field("sku_name")) == "string", field("sku_name").cast("string")).alias("sku_name"),
                    jsondoc.integer_as(field("quantity"), "int").alias("quantity"),
                    jsondoc.number_as(field("weight"), "double").alias("weight"),
                    jsondoc.number_as(field("sale_price"), MONEY).alias("sale_price"),
                    jsondoc.number_as(field("subtotal"), MONEY).alias("subtotal"),
                    jsondoc.number_as(field("sales_tax_collected"), MONEY).alias("sales_tax_collected")))


def extract_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product element of every accepted order as a typed row."""
    return product_elements(_orders(spark, base_dir)).drop("record_ts")


def extract_value(spark: SparkSession, base_dir: str, path: str = "shipping.method.carrier") -> DataFrame:
    """One scalar field of every accepted order as text, '' on any failure."""
    o = _orders(spark, base_dir)
    return o.select("topic_partition", "record_offset", jsondoc.value_text(F.col("doc"), path).alias("value"))


def extract_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product SKUs of every accepted order as a list of strings, empty on failure."""
    o = _orders(spark, base_dir)
    return o.select("topic_partition", "record_offset", jsondoc.sku_list(F.col("doc")).alias("skus"))


def extract_object(spark: SparkSession, base_dir: str, path: str = "totals") -> DataFrame:
    """The members of one object of every accepted order as (name, value) rows, values as written.

    The members are exploded where they are read: exploding a column of them
    lets the optimizer add a filter that reads every payload a second time.
    """
    members = exact.members_exact(F.col("payload"), path)
    return _orders(spark, base_dir).select("topic_partition", "record_offset", F.explode(members).alias("name", "value"))


def order_fields(spark: SparkSession, base_dir: str,
                 texts: Sequence[tuple[str, str]] = (("status", "status"), ("carrier", "shipping.method.carrier")),
                 object_path: str = "totals") -> DataFrame:
    """Several named fields per accepted order in one pass, each with its fail-soft default."""
    o = ops.with_customer_key(_orders(spark, base_dir))
    doc = F.col("doc")
    return o.select(
        "topic_partition", "record_offset",
        *[jsondoc.value_text(doc, path).alias(name) for name, path in texts],
        jsondoc.sku_list(doc).alias("skus"),
        F.coalesce(exact.members_exact(F.col("payload"), object_path),
                   F.create_map().cast("map<string,string>")).alias(object_path.split(".")[-1]),
        "customer_key",
    )


def parsed_orders(orders: DataFrame) -> DataFrame:
    """Accepted, keyed orders as a flat typed table for analysts."""
    doc = F.col("doc")
    prods = jsondoc.products(doc)
    return ops.with_customer_key(orders).select(
        "topic_partition", "record_offset", "record_ts",
        jsondoc.string_member(doc, "order_number").alias("order_number"),
        jsondoc.string_member(doc, "created_at").alias("created_at"),
        jsondoc.string_member(doc, "status").alias("status"),
        "customer_key",
        jsondoc.string_member(doc, ("customer", "email")).alias("email"),
        jsondoc.string_member(doc, ("shipping", "address", "city")).alias("city"),
        jsondoc.string_member(doc, ("shipping", "address", "country_code")).alias("country_code"),
        jsondoc.string_member(doc, ("shipping", "method", "carrier")).alias("carrier"),
        jsondoc.string_member(doc, ("payment_details", "status")).alias("payment_status"),
        F.when(prods.isNotNull(), F.size(prods)).otherwise(F.lit(0)).cast("int").alias("product_count"),
        jsondoc.decimal_member(doc, ("totals", "items"), MONEY).alias("items_total"),
        jsondoc.decimal_member(doc, ("totals", "grand"), MONEY).alias("grand_total"),
    )


def parse_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted order as one flat typed row."""
    return parsed_orders(_orders(spark, base_dir))


def normalize_created_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """created_at as an instant with its written offset; null where the text cannot be read."""
    o = ops.with_created(_orders(spark, base_dir))
    return o.select("topic_partition", "record_offset", "created_text", "created_ts", "offset_minutes")


def order_totals_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders whose totals disagree with their product lines or with each other."""
    o = _orders(spark, base_dir)
    doc = F.col("doc")
    zero = F.lit(0).cast(WIDE)

    def subtotal(e):
        value = jsondoc.number_as(F.try_variant_get(e, "$.subtotal", "variant"), WIDE)
        return F.coalesce(F.when(jsondoc.kind(e) == "object", value), zero)

    items_sum = F.coalesce(
        F.aggregate(jsondoc.products(doc), zero, lambda acc, e: (acc + subtotal(e)).cast(WIDE)), zero)

    def num(name: str):
        return jsondoc.decimal_member(doc, ("totals", name), WIDE)

    parts = (F.coalesce(num("items"), zero) + F.coalesce(num("shipping"), zero)
             + F.coalesce(num("additional shipping"), zero) + F.coalesce(num("tax"), zero))
    t = o.select("topic_partition", "record_offset",
                 jsondoc.string_member(doc, "order_number").alias("order_number"),
                 num("items").alias("items"), num("grand").alias("grand"),
                 items_sum.alias("items_sum"), parts.alias("parts"))
    bad = ((F.col("items").isNotNull() & (F.abs(F.col("items") - F.col("items_sum")) > F.lit(0.005)))
           | (F.col("grand").isNotNull() & (F.abs(F.col("grand") - F.col("parts")) > F.lit(0.005))))
    return t.where(bad).select(
        "topic_partition", "record_offset", "order_number",
        F.col("items").cast(MONEY).alias("items_total"),
        F.col("grand").cast(MONEY).alias("grand_total"),
        F.col("items_sum").cast(MONEY).alias("items_sum"))
