"""The promotion seen per person: orders linked across customer numbers, and the mailing list."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.functions import jsondoc
from promokit.operators import orders as ops
from promokit.operators import rule
from promokit.operators.campaigns import campaign_hits
from promokit.operators.components import components
from promokit.plans.profiles import POOLED_KEYS
from promokit.plans.promotion import DEFAULT_SKUS
from promokit.session import shared_dir
from promokit.sources.tables import durable, land, read_campaigns, read_order_topic

# A node of the graph of people is a customer number or an address; numbers sort before addresses.
NUMBER, ADDRESS = "0", "1"


def with_person(orders: DataFrame) -> DataFrame:
    """Add ``person``: the least customer number, or else the address, of everyone an order is connected with.

    Orders belong together if they share a ``customer_key`` or an ``email``,
    also through any chain of other orders. Orders with neither have no person.
    """
    number = F.when(~F.col("customer_key").isin(*POOLED_KEYS), F.concat(F.lit(NUMBER), "customer_key"))
    address = F.concat(F.lit(ADDRESS), "email")
    links = orders.select(number.alias("a"), address.alias("b")).where("a is not null and b is not null")
    merged = durable(components(links, hubs=True))
    nodes = orders.withColumn("node", F.coalesce(number, address)).join(merged, "node", "left")
    return nodes.withColumn("person", F.expr("substring(coalesce(component, node), 2)")).drop("node", "component")


def promo_person_job(spark: SparkSession, base_dir: str, sku_a: str = DEFAULT_SKUS[0],
                     sku_b: str = DEFAULT_SKUS[1]) -> DataFrame:
    """The promotion per person and UTC day, for people who order under several numbers or addresses.

    Payloads are read once, into a narrow table of what the rule and the links
    need. Orders with neither a number nor an address are written to a table of
    their own.
    """
    orders = ops.rule_input(read_order_topic(spark, base_dir), sku_a, sku_b)
    orders = durable(orders.select(*ops.ARRIVAL, "customer_key", jsondoc.email_address(F.col("doc")).alias("email"),
                                   "day", "has_a", "has_b"))
    named = with_person(orders)
    land(named.where("person is null").select(*ops.ARRIVAL), shared_dir(spark, "no_person"))
    columns = ("topic_partition", "record_offset", "person", "customer_key", "day")
    return rule.qualifying(named.where("person is not null"), group=("person", "day"), columns=columns)


def earned_mails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each address at most once per campaign and local day, with the arrival position and customer of its order."""
    orders = ops.with_skus(ops.topic_orders(read_order_topic(spark, base_dir)))
    orders = orders.where(~F.col("customer_key").isin(*POOLED_KEYS)).withColumns({
        "email": jsondoc.email_address(F.col("doc")),
        "first_name": jsondoc.string_member(F.col("doc"), ("customer", "first_name"))})
    campaigns = read_campaigns(spark, base_dir).withColumn("emit_mode", F.lit("first"))
    hits = durable(campaign_hits(orders, campaigns, columns=("email", "first_name")))
    land(hits.where("email is null").drop("email", "first_name"), shared_dir(spark, "no_address"))
    earned = F.struct(*ops.ARRIVAL, "customer_key", "first_name")
    mails = hits.where("email is not null").groupBy("campaign_id", "day", "email").agg(F.min(earned).alias("order"))
    return mails.select("campaign_id", "day", "email", "order.*")


def promo_mailing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each address at most once per campaign and local day, with the order that earned the mail.

    That is the order which completed the pair of its customer, the first one
    in arrival order where several customers share the address. Completing
    orders without an address are written to a table of their own.
    """
    return earned_mails(spark, base_dir).select("campaign_id", "day", "email", "customer_key", "first_name",
                                                "topic_partition", "record_offset")


def _spaced(wait: int):
    """Decide sorted mails one after another; only the last mail sent is remembered."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address = last = None
        for batch in batches:
            sent, before = [], []
            for email, at in zip(batch.column("email").to_pylist(), batch.column("at").to_pylist()):
                if email != address:
                    address, last = email, None
                before.append(last)
                sent.append(last is None or at - last >= wait)
                if sent[-1]:
                    last = at
            yield batch.append_column("sent", pa.array(sent, pa.bool_())).append_column("last", pa.array(before, pa.int64()))

    return decide


def schedule_mails(mails: DataFrame, wait: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Mark which ``mails`` (campaign_id, day, email, mail_ts) are ``sent`` if an address rests for ``wait`` after each.

    The mails of an address are decided by ``mail_ts``, then ``campaign_id``;
    one that is not sent does not prolong the rest. Whether a mail is sent
    depends on all before it, so each address is read in order by one task,
    which holds one batch of rows at a time.
    """
    rows = mails.select("campaign_id", "day", "email", F.unix_micros("mail_ts").alias("at"))
    rows = rows.repartition("email").sortWithinPartitions("email", "at", "campaign_id", "day")
    decided = rows.mapInArrow(_spaced(wait // dt.timedelta(microseconds=1)),
                              "campaign_id long, day date, email string, at long, sent boolean, last long")
    return decided.select("campaign_id", "day", "email", F.timestamp_micros("at").alias("mail_ts"), "sent",
                          F.timestamp_micros("last").alias("last_sent_ts"))


def promo_mail_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which promotion mails go out when no address may get two within seven days, whatever the campaign."""
    return schedule_mails(earned_mails(spark, base_dir).withColumnRenamed("record_ts", "mail_ts"))
