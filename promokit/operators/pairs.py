"""Pairs of products that were bought together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256


def sku_pairs(groups: DataFrame, keep: Sequence[str], block: int = BLOCK) -> DataFrame:
    """``(*keep, sku_1, sku_2)`` with ``sku_1 < sku_2`` for each group's sorted array ``skus`` of different SKUs.

    An array is cut into blocks of ``block`` SKUs, and every two blocks become a
    row of their own, so the pairs of one large group spread over many tasks.
    """
    blocks = F.ceil(F.size("skus") / F.lit(block)).cast("int")
    units = groups.where(F.size("skus") >= 2).select(*keep, "skus", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("i"))
    units = units.select(*keep, "skus", "i", F.explode(F.sequence(F.col("i"), blocks - 1)).alias("j"))
    units = units.select(*keep, "i", "j", F.slice("skus", F.col("i") * block + 1, block).alias("left"),
                         F.slice("skus", F.col("j") * block + 1, block).alias("right"))
    units = units.repartition(*keep, "i", "j")
    pairs = units.select(*keep, "right", F.explode("left").alias("sku_1"))
    return pairs.select(*keep, "sku_1", F.explode("right").alias("sku_2")).where("sku_1 < sku_2")
