"""The compressed feed: gzip members, line terminators and the round trip."""

from __future__ import annotations

import base64
import gzip

from promokit.functions.gzip_codec import deflate, inflate_members
from promokit.plans.feeds import decode_gzip_column
from tests.conftest import topic_rows, ts


def test_inflate_members():
    one = gzip.compress(b"ab", mtime=0)
    two = one + gzip.compress(b"cd", mtime=0)
    assert inflate_members(one) == b"ab"
    assert inflate_members(two) == b"abcd"
    assert inflate_members(one[: len(one) // 2]) is None
    assert inflate_members(one + b"junk") is None
    assert inflate_members(b'{"a":1}') is None
    assert inflate_members(b"") is None
    assert deflate("") is None and inflate_members(deflate("é")) == "é".encode()


def test_decode_gzip_column(spark):
    doc = '{\r\n  "a": 1,\n  "b": "x"\r}'
    values = {
        0: base64.b64encode(gzip.compress(doc.encode(), mtime=0)),
        1: None,
        2: b"not base64!",
        3: base64.b64encode(doc.encode()),
        4: base64.b64encode(gzip.compress(doc.encode(), mtime=0)[:20]),
    }
    topic = topic_rows(spark, [(0, k, ts(1), v) for k, v in values.items()])
    got = {r.record_offset: (r.payload, r.reason) for r in decode_gzip_column(topic).collect()}
    assert got == {0: ('{  "a": 1,  "b": "x"}', None), 1: (None, "null_value"), 2: (None, "bad_base64"),
                   3: (None, "bad_gzip"), 4: (None, "bad_gzip")}
