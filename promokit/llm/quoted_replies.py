"""Conversations from messages that quote what they answer.

Lines that begin with ``>`` are quotes, one sign per level. A message's own
lines, and each line alone, are hashed after normalising case and white space,
and so are its quotes level by level. A quote belongs to the latest message
before it in the same mailbox that wrote its text; the lowest quote level that
finds a message names the one answered. Following these links gives each message
its conversation and its depth in it, and the text that remains has no quotes.

Writers and quoters of a text are sorted together, and the latest writer is
carried along them and from one part of the sorted rows to the next. So a line
that very many messages share makes neither all their pairs nor one large task.

Defined results: a null text is empty; a message whose quotes match nothing
starts a conversation; a message only answers messages with a smaller id, so
there are no circles; rows that repeat an id stay, with the same place. Ids count
within their mailbox, so mailboxes may use the same ones; messages without a
mailbox are not linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promokit.llm.tables import durable

# Characters from which a single line is enough to recognise a message.
MIN_LINE = 20


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _lines(text: Column) -> Column:
    """The lines of a text as (level, text without quote signs)."""
    def parsed(line: Column) -> Column:
        signs = F.regexp_extract(line, r"^((?:> ?)*)", 1)
        return F.struct(F.length(F.regexp_replace(signs, " ", "")).alias("level"),
                        F.regexp_replace(line, r"^(?:> ?)+", "").alias("text"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parsed)


def _at_level(level: Column) -> Column:
    return F.transform(F.filter("lines", lambda line: line.level == level), lambda line: line.text)


def _hashes(lines: Column) -> Column:
    """Hashes of all lines together (rank 0) and of every long enough line alone (rank 1)."""
    whole = F.filter(F.array(_normal(F.array_join(lines, " "))), lambda t: t != "")
    single = F.filter(F.transform(lines, _normal), lambda t: F.length(t) >= MIN_LINE)
    return F.concat(F.transform(whole, lambda t: F.struct(F.lit(0).alias("rank"), F.xxhash64(t).alias("hash"))),
                    F.transform(single, lambda t: F.struct(F.lit(1).alias("rank"), F.xxhash64(t).alias("hash"))))


def latest_writers(marks: DataFrame) -> DataFrame:
    """The quoting rows of ``marks`` with the latest earlier message that wrote their text as ``parent``.

    Needs columns ``box``, ``hash``, ``id`` and ``written``, which tells writers from quoters.
    """
    text = ["box", "hash"]
    parts = durable(marks.repartitionByRange(*text, "id").withColumn("part", F.spark_partition_id()))
    writer = F.max(F.when(F.col("written"), F.col("id")))
    # Only the first and last text of a part can go on in another one.
    edges = (parts.groupBy("part").agg(F.array(F.min(F.struct(*text)), F.max(F.struct(*text))).alias("edges"))
             .select(F.explode("edges").alias("edge")).select("edge.*").distinct())
    earlier = Window.partitionBy(*text).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (parts.join(F.broadcast(edges), text, "left_semi").groupBy("part", *text).agg(writer.alias("latest"))
               .select("part", *text, F.max("latest").over(earlier).alias("carried")).filter("carried is not null"))
    # A message's quotes sort before its own lines, so it does not answer itself.
    within = Window.partitionBy("part", *text).orderBy("id", "written")
    return (parts.withColumn("latest", writer.over(within)).filter("not written")
            .join(F.broadcast(carried), ["part", *text], "left")
            .withColumn("parent", F.coalesce("latest", "carried")).filter("parent is not null"))


def reply_links(messages: DataFrame) -> DataFrame:
    """``(box, id, parent)`` for every message that quotes an earlier one; needs columns ``box``, ``id`` and ``lines``."""
    messages = messages.filter("box is not null")
    written = (messages.select("box", "id", F.explode(_hashes(_at_level(F.lit(0)))).alias("h"))
               .select("box", "id", "h.hash", F.lit(True).alias("written")))
    levels = F.array_distinct(F.filter(F.transform("lines", lambda line: line.level), lambda level: level > 0))
    quoted = (messages.select("box", "id", "lines", F.explode(levels).alias("level"))
              .select("box", "id", "level", F.explode(_hashes(_at_level(F.col("level")))).alias("h"))
              .select("box", "id", "level", "h.rank", "h.hash", F.lit(False).alias("written")))
    found = latest_writers(written.unionByName(quoted, allowMissingColumns=True))
    # The message answered wrote all the lines quoted, so none of their latest writers is before it.
    return (found.groupBy("box", "id").agg(F.min(F.struct("level", "rank", "parent")).alias("best"))
            .select("box", "id", "best.parent"))


def reply_depths(links: DataFrame) -> DataFrame:
    """``(box, id, root, depth)`` of every linked message, doubling the distance looked back in each step."""
    waiting = durable(links.select("box", "id", F.col("parent").alias("root"), F.lit(1).alias("depth")))
    known, finished = waiting, waiting.limit(0)
    while not waiting.isEmpty():
        above = known.select("box", F.col("id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        step = durable(waiting.join(above, ["box", "root"], "left"))
        finished = finished.union(step.filter("higher is null").select("box", "id", "root", "depth"))
        waiting = step.filter("higher is not null").select(
            "box", "id", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth"))
        known = finished.union(waiting)
    return finished


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text",
                  box_col: str = "mailbox", role_col: str = "role") -> DataFrame:
    """Messages in reply order: ``(mailbox, conversation_id, depth, message_id, parent_id, role, text)``.

    A conversation is named by its mailbox and first message. The result is
    sorted by mailbox, conversation, depth and message, and ``text`` holds a
    message's own lines.
    """
    parsed = durable(messages.select(F.col(box_col).alias("box"), F.col(id_col).alias("id"),
                                     F.col(role_col).alias("role"), _lines(F.col(text_col)).alias("lines")))
    links = durable(reply_links(parsed))
    placed = parsed.join(links, ["box", "id"], "left").join(reply_depths(links), ["box", "id"], "left")
    ordered = placed.select(
        F.col("box").alias("mailbox"), F.coalesce("root", "id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.col("id").alias("message_id"), F.col("parent").alias("parent_id"), "role",
        F.regexp_replace(F.array_join(_at_level(F.lit(0)), "\n"), r"\A\s+|\s+\z", "").alias("text"))
    keys = ["mailbox", "conversation_id", "depth", "message_id"]
    return ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)
