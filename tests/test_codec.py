"""Base64 acceptance, UTF-8 repair and decode reasons."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from promokit.functions import codec
from promokit.operators import decode
from tests.conftest import b64, topic_rows, ts

CASES = [
    ("eyJhIjoxfQ==", True), ("eyJhIjoxfQ", True), ("", True), ("YQ", True), ("abc", True),
    ("a", False), ("ab=", False), ("a===", False), ("abcd==", False), ("eyJh IjoxfQ==", False),
    ("eyJh\nIjoxfQ==", False), ("eyJhIjoxfQ==\n", False), ("{\"a\":1}", False), ("Zm9v!", False),
]


@pytest.mark.parametrize("text,ok", CASES)
def test_base64_acceptance(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(codec.base64_accepted(F.col("t"))).first()[0] is ok


def test_utf8_repair_and_sequence_count(spark):
    samples = [b"a\xffb", b"\xe2\x82A", b"\xf0\x9f\x98", b"\xed\xa0\x80", b"\xc0\xaf", "� ok".encode(),
               "�".encode() + b"\xff", "é€\U0001f600".encode()]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    rows = df.select(codec.utf8_text(F.col("b")).alias("t"), codec.invalid_utf8_sequences(F.col("b")).alias("n")).collect()
    for raw, row in zip(samples, rows):
        assert row.t == raw.decode("utf-8", "replace")
        assert row.n == raw.decode("utf-8", "replace").count("�") - raw.decode("utf-8", "ignore").count("�")


def test_reasons(spark):
    # Payloads made up for the test, including deliberately broken ones.
    values = {
        0: None, 1: b"not base64!", 2: b64('{"a":1'), 3: b64("{'a':1}"), 4: b64("[1,2]"), 5: b64(""),
        6: b64('{"a":1} {"b":2}'), 7: b64('  \n{"a":1} trailing'), 8: b64("null"), 9: b64('{"a":NaN}'),
        10: b64('"text"'), 11: b64('{"a":01}'), 12: b'{"a":1}', 13: b64('6:24:53Z"'), 14: b64("truex"),
        15: b64("-x"), 16: b64('"a\\qb"'),
    }
    topic = topic_rows(spark, [(0, k, ts(1), v) for k, v in values.items()])
    got = {r.record_offset: r.reason for r in decode.decode_records(topic).collect()}
    assert got == {0: "null_value", 1: "bad_base64", 2: "bad_json", 3: "bad_json", 4: "not_object", 5: "bad_json",
                   6: None, 7: None, 8: "not_object", 9: "bad_json", 10: "not_object", 11: "bad_json",
                   12: "bad_base64", 13: "not_object", 14: "not_object", 15: "bad_json", 16: "bad_json"}


def test_unpadded_and_invalid_utf8_decode(spark):
    raw = '{"n":"a'.encode() + b"\xff" + '"}'.encode()
    value = b64(raw).rstrip(b"=")
    topic = topic_rows(spark, [(0, 0, ts(1), value)])
    row = decode.decode_records(topic).first()
    assert row.reason is None and row.payload == '{"n":"a�"}'
