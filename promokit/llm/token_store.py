"""Token ids as bit-packed binary blocks on shared storage.

Documents are put in id order, encoded, and stored as one long sequence of
token ids. Every id takes the fewest bits that hold the vocabulary. A block
holds whole documents, at least ``block_ids`` ids unless its part of the table
ends, and records where it starts; numpy unpacks a block at once, and a range
of ids is found from the starts without reading other blocks.

The store is a Parquet table, so that Spark writes it in parallel and commits
only finished tasks. Columns: ``part`` (its order among the parts written),
``start`` (ids before the block within its part), ``n_ids``, ``bits``,
``payload`` (the packed ids), ``doc_ids`` and ``doc_lengths`` (the documents in
the block and their numbers of ids).

Defined results: a null text counts as empty; each document ends with
``end_id``, so none is without ids; null ids come first and rows that repeat an
id are ordered by their text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import batched, chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promokit.llm.tables import read_corpus
from promokit.session import shared_dir
from promokit.sources.tables import land

BLOCK_IDS = 1 << 16
# Words whose ids a worker remembers before it starts afresh.
MAX_WORDS = 800_000
# Texts whose new words go to the tokenizer in one call.
TEXTS_AT_ONCE = 128

STORE_SCHEMA = ("part int, start long, n_ids long, bits int, payload binary, "
                "doc_ids array<long>, doc_lengths array<long>")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    flags = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(flags, bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of a packed block, reading only their bytes."""
    if bits in (8, 16, 32):
        width = bits // 8
        return np.frombuffer(payload, f"<u{width}", stop - start, start * width).astype(np.uint32)
    first = start * bits // 8
    data = np.frombuffer(payload, np.uint8, -(-stop * bits // 8) - first, first)
    skip = start * bits - first * 8
    flags = np.unpackbits(data, bitorder="little")[skip:skip + (stop - start) * bits].reshape(-1, bits)
    wide = np.packbits(np.pad(flags, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little")
    return wide.view("<u4").ravel().astype(np.uint32)


class WordEncoder:
    """Token ids of texts by the tokenizers library, each different word encoded once.

    The tokenizer drops white space, ignores case and never joins characters
    across white space, so the ids of a text are those of its words in turn.
    Words are cut at ASCII white space, with A-Z in lower case; the rest is left
    to the tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian 32-bit integers; new words of all texts are encoded together."""
        split = [text.lower().split() for text in texts]
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(split)))
        if len(self.known) + len(new) > MAX_WORDS:
            self.known.clear()
            new = set(chain.from_iterable(split))
        texts = [word.decode() for word in new]
        for word, coded in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.known[word] = np.array(coded.ids, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON definition, built once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text in id order and write the packed blocks as a new table at ``path``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    vocabulary = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
    bits = (max(vocabulary, end_id + 1) - 1).bit_length()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(shared.value), TaskContext.get().partitionId()
        start, size, coded, doc_ids = 0, 0, [], []

        def block() -> pa.RecordBatch:
            payload = pack(np.frombuffer(b"".join(coded), "<u4"), bits)
            row = [part, start, size, bits, payload, list(doc_ids), [len(ids) // 4 for ids in coded]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()),
                     pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                              ["part", "start", "n_ids", "bits", "payload", "doc_ids", "doc_lengths"])

        for batch in batches:
            for rows in batched(zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary())), TEXTS_AT_ONCE):
                for (doc_id, _), ids in zip(rows, encoder.encode([text.as_py() or b"" for _, text in rows])):
                    coded.append(ids + end)
                    doc_ids.append(doc_id)
                    size += len(coded[-1]) // 4
                    if size >= block_ids:
                        yield block()
                        start, size, coded, doc_ids = start + size, 0, [], []
        if coded:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    land(ordered.mapInArrow(blocks, STORE_SCHEMA), path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The store's blocks, with ``first``: the ids of the whole store before the block.

    Only one row per part written takes part in the running total.
    """
    stored = spark.read.schema(STORE_SCHEMA).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return stored.join(bases, "part").withColumn("first", F.col("base") + F.col("start")).drop("base")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` in the whole sequence, ``n_tokens`` and ``ids``.

    ``ids`` holds the unpacked token ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"], row["bits"], 0, row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + starts),
                     pa.array(row["doc_lengths"], pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return read_blocks(spark, path).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The token ids at positions ``start`` to ``stop`` of the whole sequence, from the blocks that hold them."""
    blocks = (read_blocks(spark, path).filter((F.col("first") < stop) & (F.col("first") + F.col("n_ids") > start))
              .orderBy("first").select("first", "n_ids", "bits", "payload").collect())
    return np.concatenate([np.empty(0, np.uint32), *(
        unpack(b.payload, b.bits, max(0, start - b.first), min(b.n_ids, stop - b.first)) for b in blocks)])


def stored_document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None,
                           end_id: int = 2) -> DataFrame:
    """Write all documents' token ids to a bit-packed store, read it back and report each document's place.

    ``tokenizer_dir`` holds the tokenizer's definition; it defaults to the environment's ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = shared_dir(spark, "token_store")
    write_token_store(read_corpus(spark, base_dir, "documents"), path, tokenizer_path, end_id)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
