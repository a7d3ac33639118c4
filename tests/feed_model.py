"""A plain-Python reading of an order feed, used as the expected result for whole-table tests.

It decodes records one by one with the standard library, the way a single
consumer would, and is deliberately independent of the Spark code.
"""

from __future__ import annotations

import base64
import collections
import datetime as dt
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq

BASE64 = re.compile(r"\A[A-Za-z0-9+/]*={0,2}\Z")


class Raw(str):
    """A non-integer JSON number kept as written."""


def _no_constants(name):
    raise ValueError(name)


DECODER = json.JSONDecoder(parse_float=Raw, parse_constant=_no_constants)


def base64_ok(text: str) -> bool:
    if not BASE64.match(text) or "\n" in text:
        return False
    return len(text) % 4 == 0 if text.endswith("=") else len(text) % 4 != 1


def decode(value: bytes | None):
    """(payload, reason) of one record value."""
    if value is None:
        return None, "null_value"
    try:
        text = value.decode("ascii")
    except UnicodeDecodeError:
        return None, "bad_base64"
    if not base64_ok(text):
        return None, "bad_base64"
    return base64.b64decode(text + "=" * (-len(text) % 4)).decode("utf-8", "replace"), None


def parse(payload: str):
    """(document, reason) of a decoded payload."""
    try:
        doc, _ = DECODER.raw_decode(payload.lstrip(" \t\n\r"))
    except ValueError:
        return None, "bad_json"
    return (doc, None) if isinstance(doc, dict) else (None, "not_object")


def json_text(x):
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (int, Raw, str)):
        return str(x)
    return None


def float_text(x: float) -> str:
    """The shortest digits of a 64-bit float, with an exponent from 10^7 up and below 10^-3."""
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        return repr(x)
    digits, exponent = f"{Decimal(repr(x)).normalize():E}".split("E")
    return f"{digits if '.' in digits else digits + '.0'}E{int(exponent)}"


def customer_key(doc):
    c = doc.get("customer")
    if isinstance(c, dict) and "customerNumber" in c:
        n = c["customerNumber"]
        if n is None:
            return "null", "null"
        if isinstance(n, (dict, list)):
            return "", "container"
        if isinstance(n, bool):
            return json_text(n), "boolean"
        if isinstance(n, str) and not isinstance(n, Raw):
            return n, "string"
        return (float_text(float(n)) if isinstance(n, Raw) else str(n)), "number"
    return "", "missing"


def skus(doc):
    out = []
    products = doc.get("products")
    if isinstance(products, list):
        for e in products:
            if isinstance(e, dict) and "sku" in e:
                s = e["sku"]
                if s is None or isinstance(s, (bool, dict, list)):
                    continue
                out.append(json_text(s))
    return out


def records(path: str):
    t = pq.read_table(path, columns=["topic_partition", "record_offset", "record_ts", "record_value"]).to_pylist()
    return [(r["topic_partition"], r["record_offset"], r["record_ts"].replace(tzinfo=None), r["record_value"]) for r in t]


def orders(path: str):
    out = []
    for part, off, ts, value in records(path):
        payload, reason = decode(value)
        if reason:
            continue
        doc, reason = parse(payload)
        if reason:
            continue
        key, source = customer_key(doc)
        out.append(dict(part=part, off=off, ts=ts, payload=payload, doc=doc, key=key, source=source, skus=skus(doc)))
    return out


def promotion(rows, a="542", b="723", emit="all"):
    """(partition, offset, key, UTC day) of the qualifying rows, walking each group in arrival order."""
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r["key"], r["ts"].date())].append(r)
    out = []
    for (key, day), rs in groups.items():
        rs.sort(key=lambda r: (r["ts"], r["off"], r["part"]))
        seen_a = seen_b = done = False
        for r in rs:
            seen_a |= a in r["skus"]
            seen_b |= b in r["skus"]
            if seen_a and seen_b:
                if emit == "all" or not done:
                    out.append((r["part"], r["off"], key, day))
                done = True
    return out


def rejects(path: str):
    out = []
    for part, off, _, value in records(path):
        payload, reason = decode(value)
        if reason is None:
            _, reason = parse(payload)
        if reason:
            out.append((part, off, reason))
    return out


def utc_naive(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=None)
