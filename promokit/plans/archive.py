"""The many small stored order files merged into one clean archive by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promokit.functions import codec
from promokit.operators import decode
from promokit.operators.sequence import previous_row
from promokit.session import shared_dir
from promokit.sources.tables import land, landed, read_archive, read_landed

# Line length at which mail-style encoders break base64 text.
WRAP = 76
ARCHIVE_COLUMNS = ("day", "path", "line_no", "stored_at", "payload")


def read_texts(texts: DataFrame) -> DataFrame:
    """Add ``payload`` and ``reason`` (null for orders) to rows with a ``text`` that is base64 or the JSON order itself.

    No JSON object is valid base64, so each text can be read in one way only.
    """
    encoded = codec.base64_accepted(F.col("text"))
    payload = F.when(encoded, codec.utf8_text(codec.base64_bytes(F.col("text")))).otherwise(F.col("text"))
    read = decode.classify_documents(texts.withColumns({"payload": payload, "reason": F.lit(None).cast("string")}))
    reason = F.when(F.col("reason").isNotNull() & ~encoded, "bad_base64").otherwise(F.col("reason"))
    return read.withColumn("reason", reason).drop("doc")


def rejoined(lines: DataFrame) -> DataFrame:
    """Texts that were broken into lines of ``WRAP`` characters, whole again; other unreadable lines stay as they are.

    ``lines`` are all lines of :func:`read_texts`. A full line that is no order
    continues with the next line of its file, unless that one is an order,
    empty or longer.
    """
    size = F.length("text")
    marked = lines.select("path", "line_no", (F.col("reason").isNotNull() & (size == WRAP)).alias("full"))
    after = previous_row(marked, ["path"], "line_no", ["full"]).where("prev_full").select("path", "line_no", "prev_full")
    pieces = lines.where("reason is not null").join(after, ["path", "line_no"], "left")
    begins = F.col("prev_full").isNull() | ~size.between(1, WRAP)
    in_file = Window.partitionBy("path").orderBy("line_no")
    pieces = pieces.withColumn("first_line", F.max(F.when(begins, F.col("line_no"))).over(in_file))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    texts = pieces.groupBy("path", "first_line").agg(F.min("stored_at").alias("stored_at"), parts.alias("parts"))
    return texts.select("path", F.col("first_line").alias("line_no"), "stored_at", F.array_join("parts.text", "").alias("text"))


def compact_archive(archive: DataFrame, root: str) -> DataFrame:
    """Write every order of stored files once to ``<root>/orders``, by day, and what stays unreadable to ``<root>/unreadable``.

    Files that were stored twice count once. White space around a line is
    dropped. Each day gets as few files as the session's advisory partition
    size allows.
    """
    lines = archive.dropDuplicates(["path", "line_no"]).select(
        "path", "line_no", "stored_at", F.btrim(F.coalesce("content", F.lit("")), F.lit(" \t\r")).alias("text"))
    lines = landed(read_texts(lines), f"{root}/lines")
    joined = landed(read_texts(rejoined(lines)), f"{root}/rejoined")
    orders = lines.where("reason is null").unionByName(joined.where("reason is null"))
    orders = orders.withColumn("day", F.to_date("stored_at")).select(*ARCHIVE_COLUMNS)
    schema = land(orders.hint("rebalance", "day"), f"{root}/orders", ("day",))
    land(joined.where("reason is not null").drop("payload"), f"{root}/unreadable")
    return read_landed(archive.sparkSession, f"{root}/orders", schema)


def archive_compact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean archive of all stored orders: repeated files once, broken-up orders whole again."""
    return compact_archive(read_archive(spark, base_dir), shared_dir(spark, "archive"))
