"""Session settings the library relies on.

* ``spark.sql.session.timeZone`` is pinned to UTC so that every conversion to a
  local calendar day names its zone explicitly.
* ``spark.sql.variant.allowDuplicateKeys`` lets the JSON parser accept objects
  that repeat a member name; the last occurrence wins, as in the order
  producers' own parser.
* Adaptive execution stays on: the batch rule relies on it to broadcast the
  per customer-day summary when it is measured small and to split skewed join
  partitions otherwise.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session (idempotent)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app: str = "promokit", **conf: str) -> SparkSession:
    """Create or reuse a session with the library settings applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming checkpoints or write tables put
    them here. Without ``spark.checkpoint.dir`` the session's table warehouse
    (``spark.sql.warehouse.dir``) is used; both name storage the cluster
    shares, and the library never picks a machine-local folder itself.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to shared storage")
    path = os.path.join(base, "promokit", *parts, uuid.uuid4().hex[:12])
    return path
