"""Customer keys, SKU matching and fail-soft extraction from order documents."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from promokit.functions import exact, jsondoc
from promokit.operators import decode
from promokit.operators import orders as ops
from tests.conftest import b64, topic_rows, ts


def accepted(spark, docs):
    rows = [(0, i, ts(1), b64(d if isinstance(d, str) else json.dumps(d))) for i, d in enumerate(docs)]
    return decode.accepted(decode.decode_records(topic_rows(spark, rows)))


def test_customer_keys(spark):
    docs = [
        {"customer": {"customerNumber": " Ab-1 "}}, {"customer": {"customerNumber": 12}},
        {"customer": {"customerNumber": 1.5}}, {"customer": {"customerNumber": True}},
        {"customer": {"customerNumber": None}}, {"customer": {"customerNumber": {}}},
        {"customer": {"customerNumber": [1]}}, {"customer": {}}, {}, {"customer": "x"},
        '{"customer": {"customerNumber": "old"}, "customer": {"customerNumber": "new"}}',
    ]
    got = [(r.customer_key, r.key_source) for r in ops.with_customer_key(accepted(spark, docs))
           .orderBy("record_offset").collect()]
    assert got == [(" Ab-1 ", "string"), ("12", "number"), ("1.5", "number"), ("true", "boolean"),
                   ("null", "null"), ("", "container"), ("", "container"), ("", "missing"), ("", "missing"),
                   ("", "missing"), ("new", "string")]


def test_number_keys_are_written_as_floats(spark):
    texts = {"9.90": "9.9", "0.0": "0.0", "1e2": "100.0", "12345678.5": "1.23456785E7", "0.0001": "1.0E-4", "1e400": "Infinity",
             "0.001": "0.001", "9999999.5": "9999999.5", "1E7": "1.0E7", "-2.50": "-2.5", "12345678": "12345678", "7": "7"}
    docs = [f'{{"customer": {{"customerNumber": {n}}}}}' for n in texts]
    keys = [r.customer_key for r in ops.with_customer_key(accepted(spark, docs)).orderBy("record_offset").collect()]
    assert keys == list(texts.values())


def test_deeply_nested_members_keep_the_others(spark):
    text = '{"totals": {"deep": %s1.50%s, "grand": 9.90}}' % ("[" * 900, "]" * 900)
    members = exact.object_members(text, ["totals"])
    assert members["grand"] == "9.90" and members["deep"] == "[" * 900 + "1.50" + "]" * 900
    twice = '{"a": %s{"k": 1, "k": 2}%s}' % ("[" * 900, "]" * 900)
    assert exact.repeated_names(twice) == [("a" + "[0]" * 900, "k", 2)]


def test_email_addresses(spark):
    emails = [" Ann.É@Example.test\u3000", "", "\u2003 ", None, 7, "x@example.test"]
    o = accepted(spark, [{"customer": {"email": e}} for e in emails] + [{}]).orderBy("record_offset")
    found = [r[0] for r in o.select(jsondoc.email_address(F.col("doc"))).collect()]
    assert found == ["ann.é@example.test", None, None, None, None, "x@example.test", None]


def test_sku_matching(spark):
    docs = [
        {"products": [{"sku": "542"}]}, {"products": [{"sku": 542}]}, {"products": [{"sku": "542 "}]},
        {"products": [{"sku": "5420"}, {"sku": "0542"}, {"sku": "542-01"}]}, {"products": {"sku": "542"}},
        {"products": ["542", {"sku": None}, {"x": 1}]}, '{"products": [{"sku": 542.0}]}', {"products": None}, {},
    ]
    o = ops.with_flags(accepted(spark, docs), "542", "723").orderBy("record_offset")
    assert [r.has_a for r in o.collect()] == [True, True, False, False, False, False, False, False, False]
    skus = [r.skus for r in o.collect()]
    assert skus[1] == ["542"] and skus[3] == ["5420", "0542", "542-01"] and skus[5] == [] and skus[6] == ["542.0"]


def test_value_text_and_typed_members(spark):
    docs = [
        {"shipping": {"method": {"carrier": "Fast"}}, "status": "ok", "totals": {"items": 9.5}},
        {"shipping": {"method": {"carrier": None}}, "status": 3},
        {"shipping": {"method": {"carrier": {"a": 1}}}},
        {"shipping": [{"method": 1}]},
        {"shipping": {"method": {"carrier": 7}}, "totals": {"items": "9.50", "grand": 10.005}},
    ]
    o = accepted(spark, docs).orderBy("record_offset").select(
        jsondoc.value_text(F.col("doc"), "shipping.method.carrier").alias("v"),
        jsondoc.string_member(F.col("doc"), "status").alias("s"),
        jsondoc.decimal_member(F.col("doc"), ("totals", "items")).alias("items"),
        jsondoc.decimal_member(F.col("doc"), ("totals", "grand")).alias("grand"))
    rows = o.collect()
    assert [r.v for r in rows] == ["Fast", "", '{"a":1}', "", "7"]
    assert [r.s for r in rows] == ["ok", None, None, None, None]
    assert str(rows[0]["items"]) == "9.50" and rows[4]["items"] is None and str(rows[4].grand) == "10.01"


def test_exact_member_text():
    text = '  {"totals": {"items": 9.90, "g": 36, "additional shipping": 0, "n": null, "s": "x", "g": 37}} tail'
    assert exact.object_members(text, ["totals"]) == {
        "items": "9.90", "g": "37", "additional shipping": "0", "n": None, "s": "x"}
    assert exact.object_members('{"totals": [1]}', ["totals"]) is None
    assert exact.object_members("{bad", ["totals"]) is None


def test_repeated_member_names():
    text = '{"a": 1, "a": 2, "p": [{"s": 1, "s": 2, "s": 3}], "c": {"x": {"k": 1, "k": 2}}}'
    assert sorted(exact.repeated_names(text)) == [("", "a", 2), ("c.x", "k", 2), ("p[0]", "s", 3)]


def test_elements_with_filter_and_string_lists(spark):
    docs = [{"products": [{"sku": "542", "q": 1}, {"sku": "7"}, 3, {"sku": 542}], "tags": ["a", 1, None, {"x": 1}]},
            {"products": {"sku": "542"}, "tags": "a"}]
    o = accepted(spark, docs).orderBy("record_offset")
    doc = F.col("doc")
    rows = o.select(
        F.size(jsondoc.elements(doc, "products")).alias("n"),
        F.size(jsondoc.elements(doc, "products", where=lambda e: jsondoc.sku_text(e) == "542")).alias("hits"),
        jsondoc.string_list(doc, "tags").alias("tags"),
        jsondoc.string_list(doc, "products", "sku").alias("skus")).collect()
    assert [(r.n, r.hits, r.tags, r.skus) for r in rows] == [(4, 2, ["a", "1"], ["542", "7", "542"]), (0, 0, [], [])]
