"""Previous-row lookups that stay parallel on huge, few-keyed sequences.

A window ``partitionBy(topic_partition).orderBy(record_offset)`` would put a
whole topic partition, a twelfth of all data, in one task. Instead, offsets
are cut into fixed-width buckets: ``lag`` runs inside each bucket (bounded
work per task) and the first row of a bucket takes the last row of the
nearest earlier non-empty bucket, found on the small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def previous_row(df: DataFrame, keys: Sequence[str], order: str, carry: Sequence[str],
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for ``c`` in ``carry``: the row just before, per ``keys``.

    ``order`` must be an integral column unique within ``keys``.
    """
    keys = list(keys)
    b = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    rows = df.withColumn("_bucket", b)
    last = F.struct(F.col(order).alias("o"), *[F.col(c).alias(c) for c in carry])
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    local = rows.withColumn("_prev", F.lag(last).over(w))
    summary = rows.groupBy(*keys, "_bucket").agg(F.max(last).alias("_last"))
    sw = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(*keys, "_bucket", F.lag("_last").over(sw).alias("_carry"))
    joined = local.join(summary, keys + ["_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.withColumns({f"prev_{order}": prev["o"], **{f"prev_{c}": prev[c] for c in carry}}) \
        .drop("_bucket", "_prev", "_carry")
