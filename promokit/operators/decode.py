"""Decode delivered records into order documents, with a reason for every reject.

Reasons, the first that applies:

* ``null_value``: the record has no value;
* ``bad_base64``: the value fails the strict base64 test;
* ``bad_json``: the decoded text does not start with one complete JSON value;
* ``not_object``: that value is not a JSON object.

The decoded text (``payload``) is kept for ``bad_json`` and ``not_object``
rows so a quarantine table shows what arrived. Accepted orders carry the
parsed document in ``doc`` (a VARIANT).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promokit.functions import codec, jsondoc

REASONS = ("null_value", "bad_base64", "bad_json", "not_object")


def decode_base64_column(df: DataFrame, value: str = "record_value", pinned: bool = False) -> DataFrame:
    """Add ``payload`` (decoded UTF-8 text) and ``reason`` (null_value, bad_base64 or null).

    ``pinned`` evaluates the decode exactly once even when later filters
    test the payload (see :func:`pin`).
    """
    text = codec.as_text(F.col(value))
    ok = codec.base64_accepted(text)
    reason = F.when(F.col(value).isNull(), "null_value").when(~ok, "bad_base64")
    payload = F.when(ok, codec.utf8_text(codec.base64_bytes(text)))
    if pinned:
        return pin(df, "payload", payload).withColumn("reason", reason)
    return df.withColumns({"payload": payload, "reason": reason})


def pin(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` evaluated exactly once per row.

    Filters on later columns are pushed below plain projections by the
    optimizer, which would re-evaluate an expensive expression such as a JSON
    parse. Producing the value from a one-element generator keeps it above
    any such filter, so the expression runs once.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def classify_documents(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse ``payload`` into ``doc`` and extend ``reason`` with bad_json and not_object."""
    parsed = pin(df, "doc", jsondoc.parse_document(F.col(payload)))
    text = F.col(payload)
    reason = F.coalesce(
        F.col("reason"),
        F.when(text.isNotNull() & F.col("doc").isNull() & ~jsondoc.starts_with_scalar(text), "bad_json")
        .when(text.isNotNull() & ~jsondoc.is_object_text(text), "not_object"),
    )
    return parsed.withColumn("reason", reason)


def mentions_any(payload: Column, texts) -> Column:
    """True unless the text certainly holds none of ``texts`` as a JSON string or number.

    Without a backslash escape in the text, a JSON string or number equal to
    one of ``texts`` appears in it literally; text with any escape is kept.
    """
    cond = payload.contains("\\")
    for t in texts:
        cond = cond | payload.contains(t)
    return cond


def decode_records(records: DataFrame, value: str = "record_value", mentioning=None) -> DataFrame:
    """Every record with ``payload``, ``doc`` and ``reason`` (null for accepted orders).

    With ``mentioning`` (a list of texts), records whose decoded text cannot
    hold any of them as a JSON value are dropped before the JSON parse.
    """
    if not mentioning:
        return classify_documents(decode_base64_column(records, value))
    decoded = decode_base64_column(records, value, pinned=True)
    return classify_documents(decoded.where(mentions_any(F.col("payload"), mentioning)))


def accepted(decoded: DataFrame) -> DataFrame:
    """Records that became a JSON order object."""
    return decoded.where(F.col("reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    """Records set aside, with their reason."""
    return decoded.where(F.col("reason").isNotNull())
