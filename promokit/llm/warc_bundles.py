"""Web pages in WARC archives that are compressed with Zstandard and still seekable.

Records are grouped into frames of about ``FRAME_BYTES`` that are compressed on
their own, so a record is read by decompressing one frame. Two skippable frames
follow, which other Zstandard tools pass over: a list that maps each record id
to its frame, offset and length there, and a seek table with the sizes of all
frames in the common seekable format. Decompressing a whole bundle gives a plain
WARC file.

Pages with the same payload are stored once: the one with the largest id is a
``response`` record and the others are ``revisit`` records that refer to it.

Spark writes the bundles through its text writer, one row per file, so that only
finished tasks are committed, on any storage. The writer ends each row with a
line separator; the last three bytes of a seek table are valid UTF-8 and serve
as that separator.

Defined results: a null page counts as an empty one, a null URL is left out of
its record; rows that repeat the stored id are all responses; a null id is
smaller than any other and is read back as null; an empty table gives an
archive without records.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.llm.tables import broadcast_if_small, read_corpus
from promokit.session import shared_dir

# Uncompressed size from which a frame is closed, and compressed size from which a bundle is.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 32 << 20

# Magic numbers of the Zstandard seekable format, and one that marks the list of records.
SEEK_TABLE = 0x184D2A5E
SEEK_TABLE_END = 0x8F92EAB1
RECORD_LIST = 0x184D2A50

RECORD_ID = "<urn:record:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters that a header value keeps; all others are written as escapes.
HEADER_SAFE = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in base 32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _named(record_id: str | None) -> str:
    return RECORD_ID.format(quote(record_id or "", safe=""))


def _id_of(name: str | None) -> str | None:
    return unquote(name[len("<urn:record:"):-1]) or None if name else None


def warc_record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload or, with ``refers_to``, a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _named(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=HEADER_SAFE),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else _named(refers_to),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value is not None), "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _headers(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """The header lines that begin at ``start`` and where the block after them begins."""
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}, end + 4


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of uncompressed WARC data; a response whose payload does not fit its digest is an error."""
    at = 0
    while at < len(data):
        headers, block = _headers(data, at)
        http, payload_at = _headers(data, block)
        at = block + int(headers["content-length"]) + 4
        payload = data[payload_at:at - 4] if headers["warc-type"] == "response" else None
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        if payload is not None and payload_digest(payload) != digest:
            raise ValueError(f"record {headers['warc-record-id']} is damaged")
        yield {"id": _id_of(headers["warc-record-id"]), "url": headers.get("warc-target-uri"),
               "record_type": headers["warc-type"], "refers_to": _id_of(headers.get("warc-refers-to")),
               "payload_digest": digest, "payload_bytes": int(http["content-length"]), "payload": payload}


class BundleWriter:
    """Collects records into frames and finishes them as one bundle."""

    def __init__(self):
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.places: list[str] = []
        self.open: list[bytes] = []
        self.open_bytes = self.packed_bytes = 0

    def add(self, record_id: str | None, record: bytes) -> None:
        self.places.append(f"{len(self.frames)} {self.open_bytes} {len(record)} {quote(record_id or '', safe='')}")
        self.open.append(record)
        self.open_bytes += len(record)
        if self.open_bytes >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            self._append(self.compressor.compress(b"".join(self.open)), self.open_bytes)
            self.open, self.open_bytes = [], 0

    def _append(self, frame: bytes, size: int) -> None:
        self.frames.append(frame)
        self.sizes.append((len(frame), size))
        self.packed_bytes += len(frame)

    def finish(self) -> bytes:
        """The bundle's bytes."""
        self._close_frame()
        places = self.compressor.compress("\n".join(self.places).encode())
        self._append(struct.pack("<II", RECORD_LIST, len(places)) + places, 0)
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, SEEK_TABLE_END)
        return b"".join([*self.frames, struct.pack("<II", SEEK_TABLE, len(table)), table])


class Bundle:
    """Random access to the records of a bundle, given as bytes or as a memory-mapped file."""

    def __init__(self, data):
        self.data = data
        count, _, magic = struct.unpack("<IBI", data[-9:])
        if magic != SEEK_TABLE_END:
            raise ValueError("not a seekable bundle")
        sizes = list(struct.iter_unpack("<II", data[-9 - 8 * count:-9]))
        self.starts = [0]
        for packed, _ in sizes:
            self.starts.append(self.starts[-1] + packed)
        self.frame_count = count - 1

    def frame(self, number: int) -> bytes:
        """The uncompressed records of one frame."""
        return zstandard.ZstdDecompressor().decompress(self.data[self.starts[number]:self.starts[number + 1]])

    def places(self) -> Iterator[tuple[str | None, int, int, int]]:
        """``(record id, frame, offset, length)`` of every record."""
        packed = self.data[self.starts[-2] + 8:self.starts[-1]]
        for line in zstandard.ZstdDecompressor().decompress(packed).decode().splitlines():
            frame, offset, length, name = line.split(" ")
            yield unquote(name) or None, int(frame), int(offset), int(length)

    def record(self, frame: int, offset: int, length: int) -> dict:
        """The record at a place, for which only its frame is decompressed."""
        return next(parse_records(self.frame(frame)[offset:offset + length]))


def write_bundles(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_bytes: int = 0, bundle_bytes: int = BUNDLE_BYTES, date: dt.datetime | None = None) -> None:
    """Write every page as a record into bundles in the new folder ``path``.

    Pages with equal payloads of at least ``least_bytes`` are stored once.
    ``date`` is when the pages were fetched, by default now.
    """
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                         F.unhex(F.sha2(html, 256)).alias("digest"))
    stored = (pages.filter(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.max("id").alias("stored_id"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("stored_id")), F.col("stored_id"))
    records = pages.join(broadcast_if_small(stored), "digest", "left").select(
        F.col("id").cast("string"), "url", "html", refers_to.cast("string").alias("refers_to"))

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            # The text writer adds the last three bytes.
            return pa.RecordBatch.from_arrays([pa.array([writer.finish()[:-3]], pa.binary())], ["bundle"])

        writer = BundleWriter()
        for batch in batches:
            for record_id, url, payload, target in zip(*(batch.column(i) for i in range(4))):
                record_id = record_id.as_py()
                writer.add(record_id, warc_record(record_id, url.as_py(), payload.as_buffer().to_pybytes(),
                                                  target.as_py(), date))
                if writer.packed_bytes >= bundle_bytes:
                    yield packed()
                    writer = BundleWriter()
        if writer.places:
            yield packed()

    separator = struct.pack("<I", SEEK_TABLE_END)[1:].decode()
    (records.mapInArrow(bundles, "bundle binary").select(F.col("bundle").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", separator).text(path))


def _stored_bundles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the bundles in ``path``, one frame at a time in memory.

    Columns: ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and, with
    ``payloads``, the ``payload`` of responses.
    """
    schema = ("id string, url string, record_type string, refers_to string, payload_digest string, "
              "payload_bytes long" + ", payload binary" * payloads)
    names = [field.split()[0] for field in schema.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                bundle = Bundle(memoryview(content.as_buffer()))
                for number in range(bundle.frame_count):
                    rows = list(parse_records(bundle.frame(number)))
                    arrays = [pa.array([row[name] for row in rows],
                                       {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(name, pa.string()))
                              for name in names]
                    yield pa.RecordBatch.from_arrays(arrays, names)

    return _stored_bundles(spark, path).mapInArrow(records, schema)


def record_places(spark: SparkSession, path: str) -> DataFrame:
    """Where each record lies: ``id``, ``path`` of its bundle, ``frame``, ``offset`` and ``length`` in that frame."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                found = list(Bundle(memoryview(content.as_buffer())).places())
                ids, *numbers = zip(*found) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.string()), pa.array([file] * len(found), pa.string()),
                     *(pa.array(n, pa.int64()) for n in numbers)], ["id", "path", "frame", "offset", "length"])

    return _stored_bundles(spark, path).mapInArrow(places, "id string, path string, frame long, offset long, length long")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    path = shared_dir(spark, "warc_bundles")
    write_bundles(read_corpus(spark, base_dir, "pages"), path)
    return read_records(spark, path, payloads=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
