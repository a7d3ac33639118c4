from __future__ import annotations

import re

from pyspark.sql import functions as F

from promokit.llm import surrogates
from tests.llm.corpus import documents, odd_rows

# Names, numbers and secrets are made up for the tests.
TEXTS = [
    "Mr. John Smith met Mrs Smith and MR SMITH. Call +1 (788) 555-2942 or +1 788-555-2942, mail a.b@shop.com, A.B@SHOP.COM.",
    "Card 4111 1111 1111 1111 = 4111-1111-1111-1111, host 10.0.0.1, token = \"b44e15e09fd311c3cf3163b66d5a9875b883d8ce\"",
    "Госпожа Анна Иванова",
    "Version 2.0, CC BY-NC 4.0, 12 March 2026, 3.14159",
]


def test_replacements_keep_kind_layout_and_identity(spark):
    rows = surrogates.replace_personal_data(documents(spark, list(enumerate(TEXTS)), extra=True), "key").collect()
    new = {r.doc_id: r.text for r in rows}
    first = re.fullmatch(r"Mr\. ([\w-]+) (\w+) met Mrs (\w+) and MR (\w+)\. Call (\+\d \(\d{3}\) \d{3}-\d{4}) or "
                         r"(\+\d \d{3}-\d{3}-\d{4}), mail (\S+@\S+), (\S+@\S+)\.", new[0])
    assert first and first[1] in surrogates.MALE_NAMES
    assert first[2] == first[3] == first[4].capitalize() != "Smith"
    assert re.sub(r"\D", "", first[5]) == re.sub(r"\D", "", first[6]) != "17885552942"
    assert first[7].upper() == first[8]
    second = re.fullmatch(r"Card ([\d ]{19}) = ([\d-]{19}), host ([\d.]+), token = \"([0-9a-f]{40})\"", new[1])
    assert second and second[1].replace(" ", "") == second[2].replace("-", "") != "4111" * 4
    assert re.fullmatch(r"Госпожа [А-Я][а-я-]+ [А-Я][а-я]+", new[2]) and "Иванова" not in new[2]
    assert new[3] == TEXTS[3]


def test_later_mentions_without_a_title_get_the_same_surrogates(spark):
    """Names made up for the test; the second text has no title, so its words stay."""
    texts = ["Smith-Lane wrote. Mr John Smith called. Smith said: SMITH's and John Smith's smith is no Smithson. "
             "Mrs Smith-Lane's car, Smith@shop.com", "Smith said"]
    rows = surrogates.replace_personal_data(documents(spark, list(enumerate(texts))), "key").collect()
    new = {r.doc_id: r.text for r in rows}
    found = re.fullmatch(r"(\w+) wrote\. Mr (\w+) (\w+) called\. (\w+) said: (\w+)'s and (\w+) (\w+)'s smith is no "
                         r"Smithson\. Mrs (\w+)'s car, \S+@\S+", new[0])
    assert found and found[1] == found[8] != found[3] and found[2] == found[6] != "John"
    assert found[3] == found[4] == found[5].capitalize() == found[7] != "Smith" and found[5].isupper()
    assert new[1] == texts[1]


def test_different_values_stay_different(spark):
    names = spark.range(3000).select(F.lit("surname").alias("kind"), F.concat(F.lit("name"), "id").alias("value"))
    given = spark.range(300).select(F.lit("female").alias("kind"), F.concat(F.lit("name"), "id").alias("value"))
    assigned = surrogates.assign(names.union(given), "key").collect()
    assert len(assigned) == 3300 == len({(r.kind, r.surrogate.lower()) for r in assigned})


def test_odd_rows(spark):
    docs = documents(spark, odd_rows() + [(9, "x@y.zz"), (9, "x@y.zz")], extra=True)
    found = surrogates.replace_personal_data(docs, "key").collect()
    assert {r.doc_id: r.text for r in found if r.doc_id < 9} == dict(odd_rows())
    mails = [r for r in found if r.doc_id == 9]
    assert len(mails) == 2 and len({r.text for r in mails}) == 1 and mails[0].text != "x@y.zz"
    assert surrogates.replace_personal_data(documents(spark, []), "key").count() == 0
