"""Jobs that look across customers, documents and rejects, against a plain reading of the odd tables."""

from __future__ import annotations

import base64
import datetime as dt
import json
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from promokit.operators import orders as ops
from promokit.operators.components import components
from promokit.plans import campaigns, people, promotion, repairs, structure
from tests import feed_model
from tests.conftest import b64, order_doc, topic_rows, ts


@pytest.fixture(scope="module")
def odd(data_dir):
    base = f"{data_dir}/odd"
    return base, feed_model.orders(f"{base}/order_topic.parquet"), pq.read_table(f"{base}/promo_campaigns.parquet").to_pylist()


def email(doc):
    customer = doc.get("customer")
    text = customer.get("email") if isinstance(customer, dict) else None
    return (text.strip().lower() or None) if type(text) is str else None


def number(row):
    return row["key"] if row["key"] not in ("", "null") else None


def persons(rows):
    """Each row's person, by joining sets of numbers and addresses one order after another."""
    group: dict = {}
    for row in rows:
        nodes = [n for n in (("0", number(row)), ("1", email(row["doc"]))) if n[1] is not None]
        merged = set(nodes).union(*(group.get(n, ()) for n in nodes))
        group.update(dict.fromkeys(merged, merged))
    for row in rows:
        nodes = [n for n in (("0", number(row)), ("1", email(row["doc"]))) if n[1] is not None]
        yield min(group[nodes[0]], key=lambda n: (n[0], n[1].encode()))[1] if nodes else None


@pytest.mark.parametrize("hubs", [False, True])
def test_components_of_chains_stars_and_texts(spark, hubs):
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(70)] + [("hub", f"leaf{i}") for i in range(90)] + [("x", "x")]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a string, b string"), hubs).collect()}
    assert found == {**{f"c{i:03}": "c000" for i in range(71)}, **{n: "hub" for n in ["hub", *(f"leaf{i}" for i in range(90))]}}


def test_promotion_per_person(spark, odd):
    base, rows, _ = odd
    named = [{**row, "key": person, "own": row["key"]} for row, person in zip(rows, persons(rows)) if person is not None]
    expected = Counter(feed_model.promotion(named))
    found = people.promo_person_job(spark, base).collect()
    assert Counter((r.topic_partition, r.record_offset, r.person, r.day) for r in found) == expected
    plain = {(part, off) for part, off, key, _ in feed_model.promotion(rows) if key not in ("", "null")}
    assert plain and plain <= {(r.topic_partition, r.record_offset) for r in found}


def test_people_are_linked_through_chains(spark):
    """Made-up customers who share numbers and addresses pairwise."""
    def order(n, key, address, skus):
        return (0, n, ts(3, 9, n), {**order_doc(key, skus), "customer": {"customerNumber": key, "email": address}})

    topic = topic_rows(spark, [order(1, "b", "one@x.test", ["542"]), order(2, "c", " ONE@x.test", []), order(3, "c", "two@x.test", []),
                               order(4, None, "two@x.test", ["723"]), order(5, "a", "three@x.test", ["723"]), order(6, None, None, [])])
    orders = ops.topic_orders(topic).withColumn("email", people.jsondoc.email_address(F.col("doc")))
    found = {r.record_offset: r.person for r in people.with_person(orders).collect()}
    assert found == {1: "b", 2: "b", 3: "b", 4: "b", 5: "a", 6: None}


def local_day(row, campaign):
    return row["ts"].replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(campaign["time_zone"])).date()


def test_mailing_list(spark, odd):
    base, rows, table = odd
    expected = {}
    for c in table:
        days = [{**row, "ts": dt.datetime.combine(local_day(row, c), dt.time()), "at": (row["ts"], row["off"], row["part"])} for row in rows]
        seen = defaultdict(set)
        for row in sorted(days, key=lambda r: r["at"]):
            group = seen[row["key"], row["ts"]]
            done = {"a", "b"} <= group
            group |= {s for s in "ab" if c[f"sku_{s}"] in row["skus"]}
            if not done and {"a", "b"} <= group and number(row) and email(row["doc"]):
                name = row["doc"]["customer"].get("first_name")
                expected.setdefault((c["campaign_id"], row["ts"].date(), email(row["doc"])), (
                    row["key"], name if type(name) is str else None, row["part"], row["off"]))
    found = people.promo_mailing_job(spark, base).collect()
    assert len(found) == len(expected) > 0 and {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_mail_schedule(spark, odd):
    base, _, _ = odd
    mails = people.earned_mails(spark, base).collect()
    expected, last = {}, {}
    for m in sorted(mails, key=lambda m: (m.record_ts, m.campaign_id)):
        before = last.get(m.email)
        sent = before is None or m.record_ts - before >= dt.timedelta(days=7)
        expected[m.campaign_id, m.day, m.email] = (m.record_ts, sent, before)
        if sent:
            last[m.email] = m.record_ts
    found = people.promo_mail_schedule(spark, base).collect()
    assert len(found) == len(mails) and {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_mails_to_one_address_are_a_week_apart(spark):
    """Made-up mails: exactly a week later counts, and mails that were not sent do not prolong the wait."""
    times = [(2, ts(1)), (1, ts(1)), (1, ts(7)), (1, ts(8, 11, 59, 59, 999_999)), (3, ts(8)), (1, ts(14)), (2, ts(16))]
    mails = spark.createDataFrame([(c, at.date(), "a@x.test", at) for c, at in times], "campaign_id long, day date, email string, mail_ts timestamp")
    found = people.schedule_mails(mails).where("sent").orderBy("mail_ts").collect()
    assert [(r.campaign_id, r.mail_ts, r.last_sent_ts) for r in found] == [(1, ts(1), None), (3, ts(8), ts(1)), (2, ts(16), ts(8))]
    assert people.schedule_mails(mails.limit(0)).count() == 0


def test_return_rate(spark, odd):
    base, rows, table = odd
    expected = {}
    for c in table:
        held, days = defaultdict(set), defaultdict(set)
        for row in rows:
            day = local_day(row, c)
            days[row["key"]].add(day)
            held[row["key"], day] |= {c[s] for s in ("sku_a", "sku_b")} & set(row["skus"])
        last = max(max(d) for d in days.values())
        for (key, day), skus in held.items():
            if key not in ("", "null") and skus and (last - day).days >= 7:
                counts = expected.setdefault((c["campaign_id"], "both" if len(skus) == len({c["sku_a"], c["sku_b"]}) else "one"), [0, 0])
                counts[0] += 1
                counts[1] += any(day + dt.timedelta(days=i) in days[key] for i in range(1, 8))
    found = {(r.campaign_id, r.bought): (r.customer_days, r.returned, r.return_rate) for r in campaigns.campaign_return_rate(spark, base).collect()}
    assert found == {key: (n, back, back / n) for key, (n, back) in expected.items()}


def values(node, path=None):
    """(path, type) of everything inside a document."""
    inside = [(f"{path}.{k}" if path is not None else k, v) for k, v in node.items()] if isinstance(node, dict) else [
        (f"{path}[]", v) for v in node]
    for where, v in inside:
        kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "object" if isinstance(v, dict)
                else "array" if isinstance(v, list) else "string" if type(v) is str else "number")
        yield where, kind
        if isinstance(v, (dict, list)):
            yield from values(v, where)


def profile(rows):
    found = defaultdict(lambda: [0, set(), set()])
    for row in {(r["part"], r["off"]): r for r in rows}.values():
        for key in values(row["doc"]):
            found[key][0] += 1
            found[key][1].add((row["part"], row["off"]))
            found[key][2].add(row["ts"].date())
    return {key: (n, len(at), min(days), max(days)) for key, (n, at, days) in found.items()}


def test_structure_of_the_odd_orders(spark, odd):
    base, rows, _ = odd
    found = {(r.path, r.type): tuple(r)[2:] for r in structure.payload_structure(spark, base).collect()}
    assert found == profile(rows)


def test_structure_at_any_depth(spark, tmp_path):
    """Made-up documents that are nested deeply, repeat a position, and have names that read like paths."""
    deep = '{"a": %s{"b": [1, null, {}]}%s, "a[][][][][][][][].b": true}' % ("[" * 40, "]" * 40)
    docs = [deep, '{"a.b": 1, "a": {"b": 2, "": [[], {"x y": "z"}]}, "a": {"b": 3}}', '{"": {"": 0}}', deep, "{}"]
    rows = [(0, i % 4, ts(2 + i % 4), b64(d)) for i, d in enumerate(docs[:4])] + [(0, 1, ts(3), b64(docs[1]))] * 2
    topic_rows(spark, rows).write.parquet(f"{tmp_path}/order_topic.parquet")
    found = {(r.path, r.type): tuple(r)[2:] for r in structure.payload_structure(spark, str(tmp_path)).collect()}
    assert found == profile(feed_model.orders(f"{tmp_path}/order_topic.parquet"))


def test_repairs_add_what_a_full_replay_adds(spark, odd):
    base, rows, _ = odd
    fixed = []
    for part, off, when, value in feed_model.records(f"{base}/order_topic.parquet"):
        if feed_model.decode(value)[1] != "bad_base64":
            continue
        for repair, text in (("not_encoded", value.decode("utf-8", "replace")),
                             ("white_space", feed_model.decode(value.translate(None, b" \t\r\n"))[0])):
            doc, reason = feed_model.parse(text) if text is not None else (None, "bad")
            if reason is None:
                key, source = feed_model.customer_key(doc)
                fixed.append(dict(part=part, off=off, ts=when, doc=doc, key=key, skus=feed_model.skus(doc), repair=repair))
                break
    assert {row["repair"] for row in fixed} == {"not_encoded", "white_space"}
    added = Counter(feed_model.promotion(rows + fixed)) - Counter(feed_model.promotion(rows))
    found = repairs.reject_replay_job(spark, base).collect()
    assert Counter((r.topic_partition, r.record_offset, r.customer_key, r.day) for r in found) == added
    how = {(row["part"], row["off"]): row["repair"] for row in fixed}
    assert all(r.repair == how.get((r.topic_partition, r.record_offset)) for r in found)


def test_repaired_order_completes_a_pair_for_accepted_ones(spark):
    raw = json.dumps(order_doc("p", ["542"]))
    broken = base64.encodebytes(json.dumps(order_doc("p", ["723"])).encode())
    topic = topic_rows(spark, [(0, 0, ts(3, 8), order_doc("p", ["723"])), (0, 1, ts(3, 9), raw.encode()), (0, 2, ts(3, 10), order_doc("p")),
                               (0, 3, ts(3, 11), order_doc("p", ["542"])), (0, 4, ts(3, 12), broken), (0, 5, ts(3, 13), b"'{")])
    orders, rest = repairs.repaired_orders(topic)
    orders = ops.with_day(ops.with_flags(ops.with_customer_key(orders), "542", "723"))
    found = repairs.added_by_repairs(topic, orders).orderBy("record_offset").collect()
    assert [(r.record_offset, r.repair) for r in found] == [(1, "not_encoded"), (2, None), (4, "white_space")]
    assert [(r.record_offset, r.reason) for r in rest.collect()] == [(5, "bad_base64")]
    assert {r.record_offset for r in promotion.promotion(topic).collect()} == {3}
