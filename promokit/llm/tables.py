"""Reading corpus tables and picking their rows for the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.sources.tables import durable


# Most ids (8 bytes each) that are sent to every executor to pick rows; more are joined by shuffling.
BROADCAST_IDS = 1_000_000


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The corpus table ``name`` stored at ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` computed once, and marked for broadcast if it has at most ``BROADCAST_IDS`` rows; its rows must be short."""
    df = durable(df)
    return F.broadcast(df) if df.count() <= BROADCAST_IDS else df


def by_ids(docs: DataFrame, ids: DataFrame, id_col: str, how: str) -> DataFrame:
    """The rows of ``docs`` whose id is (``left_semi``) or is not (``left_anti``) in the one column of ``ids``.

    A counted, small set of ids is broadcast, so that the texts are not shuffled.
    """
    ids = broadcast_if_small(ids.toDF("picked_id"))
    return docs.join(ids, docs[id_col] == ids["picked_id"], how)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` already has such a column in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
