from __future__ import annotations

import base64
import datetime as dt
import hashlib
import mmap
from urllib.parse import urlparse

import zstandard
from pyspark.sql import functions as F

from promokit.llm import warc_bundles
from tests.llm.corpus import CLASHING

SCHEMA = f"page_id long, url string, html string, {CLASHING}"
DATE = dt.datetime(2026, 3, 1)


def pages(spark, rows):
    return spark.createDataFrame([(*row, *[None] * 8) for row in rows], SCHEMA)


def expected(rows, least_bytes=0):
    """Each page's record by comparing it with all others."""
    found = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        largest = max((i for i, _, other in rows if i is not None and (other or "") == (html or "")), default=None)
        revisit = len(payload) >= least_bytes and page_id != largest
        found.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                      "revisit" if revisit else "response", largest if revisit else None))
    return sorted(found, key=str)


def stored(spark, path):
    rows = warc_bundles.read_records(spark, path).collect()
    return sorted(((r.id and int(r.id), r.payload_bytes, r.payload_digest, r.record_type,
                    r.refers_to and int(r.refers_to)) for r in rows), key=str), rows


def test_records_come_back_as_written(spark, tmp_path):
    rows = [(i, f"http://example.test/{i}?q=ä b", f"<p>page {i % 40}\r\n\r\nWARC/1.1</p>") for i in range(300)]
    rows += [(400, None, None), (401, "line\r\nbreak", ""), (402, "u", "\x00ü漢" * 400_000), (403, "u", "x"), (403, "u", "x"),
             (None, "u", "only"), (None, "u", "x")]
    for least in (0, 5):
        path = f"{tmp_path}/bundles-{least}"
        warc_bundles.write_bundles(pages(spark, rows).repartition(3), path, least_bytes=least, date=DATE)
        found, records = stored(spark, path)
        assert found == expected(rows, least)
    texts = {(row[0], (row[2] or "").encode()) for row in rows}
    assert all((r.id and int(r.id), bytes(r.payload)) in texts for r in records if r.payload is not None)


def test_one_record_is_read_through_its_place(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_bundles, "FRAME_BYTES", 2000)
    writer = warc_bundles.BundleWriter()
    written = [warc_bundles.warc_record(f"id {i}", "u", b"%d" % i * 50, None, "2026-03-01T00:00:00Z") for i in range(99)]
    for i, record in enumerate(written):
        writer.add(f"id {i}", record)
    file = tmp_path / "one.warc.zst"
    file.write_bytes(writer.finish())
    with file.open("rb") as opened, mmap.mmap(opened.fileno(), 0, access=mmap.ACCESS_READ) as data:
        bundle = warc_bundles.Bundle(data)
        assert bundle.frame_count > 5
        places = {record_id: place for record_id, *place in bundle.places()}
        assert len(places) == 99 and bundle.record(*places["id 57"])["payload"] == b"57" * 50
    # Other tools see one plain WARC file.
    plain = zstandard.ZstdDecompressor().stream_reader(file.read_bytes(), read_across_frames=True).read()
    assert plain == b"".join(written)


def test_small_bundles_and_their_places(spark, tmp_path):
    rows = [(i, "u", hashlib.sha512(b"%d" % i).hexdigest() * 20) for i in range(200)]
    warc_bundles.write_bundles(pages(spark, rows).coalesce(1), f"{tmp_path}/b", bundle_bytes=1, date=DATE)
    places = warc_bundles.record_places(spark, f"{tmp_path}/b")
    assert places.select(F.count_distinct("path"), F.count_distinct("id")).first() == (1, 200)
    place = places.filter("id = '123'").first()
    with open(urlparse(place.path).path, "rb") as file:
        bundle = warc_bundles.Bundle(file.read())
    assert bundle.record(place.frame, place.offset, place.length)["payload"].decode() == rows[123][2]


def test_empty_table(spark, tmp_path):
    warc_bundles.write_bundles(pages(spark, []), f"{tmp_path}/b")
    assert warc_bundles.read_records(spark, f"{tmp_path}/b").count() == 0
