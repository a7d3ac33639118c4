"""Byte-level BPE token ids of whole texts, and the bytes back from the ids.

The tiktoken library encodes with the merge ranks of a local file, read once
and sent to the workers. Its split pattern always begins a new match where
white space follows another character, so a long text is cut at such places
and encoded part by part with the ids of the whole. A run of white space too
long for the library's pattern engine is one match by itself (all but the last
character if a word follows) and is encoded as a single piece.

Defined results: a null text counts as empty and gives no ids; null ids decode
to no bytes; a column of the same name as an output column is replaced.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.llm.tables import read_corpus

# The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters that \s stands for in the pattern: Unicode's White_Space property.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Characters after which a long text is cut at the next safe place.
PART_CHARS = 200_000
# White-space runs from this length on bypass the pattern.
LONG_RUN = 100_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The library's encoder for the content of a rank file, built once per worker process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``part_chars`` characters, cut only where a match must begin."""
    boundary = re.compile(f"(?<=[^{WHITE_SPACE}])[{WHITE_SPACE}]")
    start = 0
    while len(text) - start > part_chars:
        cut = boundary.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoder: tiktoken.Encoding, text: str, part_chars: int = PART_CHARS, long_run: int = LONG_RUN) -> list[int]:
    """Token ids of a whole text of any length."""
    if len(text) <= min(part_chars, long_run):
        return encoder.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    for run in re.finditer(f"[{WHITE_SPACE}]{{{long_run},}}", text):
        for part in safe_parts(text[start:run.start()], part_chars):
            ids += encoder.encode_ordinary(part)
        start = run.end() - (run.end() < len(text))
        ids += encoder._encode_single_piece(text[run.start():start].encode())
    for part in safe_parts(text[start:], part_chars):
        ids += encoder.encode_ordinary(part)
    return ids


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text as an array column."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = encoding(ranks.value)
        ids = [np.array(encode(encoder, text.as_py() or ""), np.int32) for text in texts]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))

    return docs.withColumn(ids_col, token_ids(text_col))


def decode_ids(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each row's token ids stand for."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def token_bytes(ids: pa.Array) -> pa.Array:
        encoder = encoding(ranks.value)
        return pa.array([encoder.decode_bytes(row.values.to_pylist()) if row.is_valid else b"" for row in ids],
                        pa.binary())

    return docs.withColumn(bytes_col, token_bytes(ids_col))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digest of every document's token ids and of the text decoded from them.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment's ``TOKENIZER_DIR``.
    """
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, ranks_path).drop("text"), ranks_path)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
