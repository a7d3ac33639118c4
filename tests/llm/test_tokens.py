from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from promokit.llm import byte_bpe, token_store
from promokit.session import shared_dir
from tests.llm.corpus import documents, odd_rows

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")


def test_parts_encode_like_the_whole_text():
    encoder = byte_bpe.encoding(byte_bpe.read_ranks(RANKS))
    for text in ["It's  a test,\n\n with   runs\tand 1234 numbers'll   ", "   lead", "x" * 50, "a  b   c", "\n \n"]:
        for size in range(1, 12):
            assert byte_bpe.encode(encoder, text * 3, size, size + 1) == encoder.encode_ordinary(text * 3)


def test_ids_decode_to_the_text(spark):
    docs = documents(spark, odd_rows(), extra=True)
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS)
    for row in coded.collect():
        assert bytes(row.decoded) == (row.text or "").encode()
        assert bool(row.token_ids) == bool(row.text)
    assert byte_bpe.encode_texts(documents(spark, []), RANKS).count() == 0


def test_very_long_white_space():
    encoder = byte_bpe.encoding(byte_bpe.read_ranks(RANKS))
    ids = byte_bpe.encode(encoder, "a" + " " * 3_000_000 + "b")
    assert encoder.decode_bytes(ids) == b"a" + b" " * 3_000_000 + b"b"


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packing_is_exact_and_random_access_works(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    payload = token_store.pack(ids, bits)
    assert len(payload) == -(-1001 * bits // 8)
    for start, stop in [(0, 1001), (0, 0), (500, 501), (333, 1000)]:
        assert np.array_equal(token_store.unpack(payload, bits, start, stop), ids[start:stop])


def test_store_round_trip(spark):
    path = shared_dir(spark, "test_token_store")
    definition = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = odd_rows() + [(20 + i, f"Some WORDS\x1c{i} Σίσυφος, don't") for i in range(30)]
    token_store.write_token_store(documents(spark, rows), path, definition, end_id=2, block_ids=50)
    tokenizer = Tokenizer.from_file(definition)
    tokenizer.encode_special_tokens = True
    sequence, expected = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, len(sequence), len(ids), np.array(ids, "<u4").tobytes()))
        sequence += ids
    found = sorted((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in token_store.read_documents(spark, path).collect())
    assert found == expected
    assert token_store.read_range(spark, path, 5, 175).tolist() == sequence[5:175]


def test_empty_store(spark):
    path = shared_dir(spark, "test_token_store")
    token_store.write_token_store(documents(spark, []), path, os.path.join(TOKENIZERS, "word_bpe_49k.json"), 2)
    assert token_store.read_documents(spark, path).count() == 0
