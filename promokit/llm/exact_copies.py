"""Exact deduplication of texts, with frequent texts split off by a heavy-hitter sketch.

A text copied millions of times would send all its rows to one shuffle
partition. A Misra-Gries pass over the SHA-256 digests (``freqItems``) names
every digest that holds more than ``support`` of the rows, at most
``1 / support`` of them. A second pass counts these candidates exactly. The
verified winners are small by construction, so they are broadcast and settle
their copies on the map side. All other digests, whose groups are bounded by
``support``, take an ordinary shuffle.

Defined results: a null text counts as the empty text; the largest id of a
group stays and a null id only stays where the group has no other; rows that
repeat both id and text belong to one group, and :func:`drop_copies` keeps one
of them; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promokit.llm.tables import durable, read_corpus

# Share of all rows from which a digest is split off; the sketch keeps 1 / SUPPORT counters.
SUPPORT = 1e-4


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text's UTF-8 bytes; null counts as the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def frequent_digests(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Exact count and largest id of the frequent digests of ``(id, digest)`` rows.

    Returns ``(digest, keep_id, group_size)`` with at most ``1 / support``
    rows: every digest above that share of the rows and perhaps some below.
    """
    candidates = digests.select("digest").freqItems(["digest"], support)
    candidates = candidates.select(F.explode("digest_freqItems").alias("digest"))
    return (digests.join(F.broadcast(candidates), "digest")
            .groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
            .filter("group_size > 1"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = SUPPORT) -> DataFrame:
    """The group of equal texts that each row belongs to.

    Returns ``(id, digest, keep_id, group_size, kept)``, one row per input row.
    """
    digests = durable(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")))
    winners = F.broadcast(frequent_digests(digests, support))
    frequent = digests.join(winners, "digest").select("id", "digest", "keep_id", "group_size")
    group = Window.partitionBy("digest")
    rest = digests.join(winners, "digest", "left_anti").select(
        "id", "digest", F.max("id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size"))
    return frequent.unionAll(rest).withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = SUPPORT) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns unchanged."""
    packed = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
                         F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    winners = frequent_digests(durable(packed.select("id", "digest")), support).select("digest", "keep_id")
    left = (packed.join(F.broadcast(winners), "digest", "left")
            .filter(F.col("keep_id").isNull() | (F.col("id") == F.col("keep_id"))))
    rank = F.row_number().over(Window.partitionBy("digest").orderBy(F.desc_nulls_last("id")))
    return left.withColumn("rank", rank).filter("rank = 1").select("row.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the group of identical texts it belongs to and the document that stays."""
    groups = copy_groups(read_corpus(spark, base_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.col("digest").alias("text_sha256"))
