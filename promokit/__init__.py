"""promokit: order-feed analytics and the daily two-product promotion on Spark.

The library decodes feeds of base64 (optionally gzip-compressed) JSON orders,
sets bad records aside with a reason, extracts typed fields fail-soft, and
decides which orders qualify for a promotion: once a customer has bought both
watched products on one calendar day, that order and every later order of the
customer that day are published as keyed records. The same rule runs as a
batch job (an aggregate plus a join, skew-proof) and as a stateful Structured
Streaming query.
"""

from promokit.session import configure, build_session

__all__ = ["configure", "build_session"]
