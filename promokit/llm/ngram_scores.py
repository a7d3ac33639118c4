"""Score texts with an n-gram language model learned from the corpus itself.

The model covers every training document and grows with them, so no machine
holds it whole. Documents are read in blocks. A block sends each of its
different n-grams once, with its count in training documents, to the shard of
the n-gram's first word. A shard adds up the counts of all blocks, builds its
levels of the trie and answers each block in the order of its request. A
context is itself an n-gram that the block has sent to the same shard, so a
request only says how many n-grams continue each one of the level before, and a
context's backoff is answered once. Every shard also tells every block how many
training words it holds, which add up to the size of the corpus. The block then
puts the probabilities of its words together:

    p(w | context) = p_n(w | context) + backoff(context) * p(w | shorter context)

down to single words, whose counts get one added. A text's score is the sum of
the decimal logarithms over its words and its end.

Blocks must come out alike when a lost task is run again, so the documents have
to come from a stored table.

Defined results: a null text is empty and consists of its end only; ids may
repeat; without training documents every word has the same probability.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.llm.jaccard_join import mix
from promokit.llm.ngram_trie import TrieLevel, restored
from promokit.llm.tables import read_corpus

# Longest n-grams of the model.
ORDER = 3
_START = np.uint64(0x243F6A8885A308D3)
_END = b"\n"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _packed(values: np.ndarray) -> bytes:
    """An array compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(dtype).ravel()


def _numbered(texts: list[bytes], shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all texts with their ends, the texts' lengths, and the hash of each number's word.

    Numbers follow the shards of the words, so n-grams in the order of their
    numbers are in the order of their shards.
    """
    vocabulary: dict[bytes, int] = defaultdict()
    vocabulary.default_factory = vocabulary.__len__
    numbers = []
    for text in texts:
        words = text.lower().split()
        words.append(_END)
        numbers.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    order = np.argsort(hashes % np.uint64(shards), kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place[np.concatenate(numbers)], np.array([len(n) for n in numbers]), hashes[order]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and each key's place among them; ``np.unique`` takes twice the memory."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    places = np.empty(len(order), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return keys[new], places


def _ngrams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For n = 2 to ``order``: the different n-grams as (context, word), and which of them ends at each token.

    A context is 0 before a text's first word, else 1 + the number of the
    (n-1)-gram that ends at the token before.
    """
    starts = np.cumsum(lengths) - lengths
    size, ending = int(tokens.max()) + 1, tokens
    for _ in range(2, order + 1):
        keys = np.zeros(len(tokens), np.int64)
        keys[1:] = ending[:-1]
        keys[1:] += 1
        keys[starts] = 0
        keys *= size
        keys += tokens
        keys, ending = _distinct(keys)
        context, word = np.divmod(keys, size)
        del keys
        yield context, word, ending


ROW_SCHEMA = ("shard int, block long, level int, doc_ids array<long>, held_out array<boolean>, lengths array<int>, "
              "tokens binary, heads binary, runs binary, words binary, counts binary")
ANSWER_SCHEMA = ("shard int, block long, level int, doc_ids array<long>, held_out array<boolean>, lengths array<int>, "
                 "tokens binary, first binary, second binary, training long, distinct long")


def _arrow(rows: list[dict], schema: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
             "array<boolean>": pa.list_(pa.bool_()), "array<int>": pa.list_(pa.int32())}
    fields = [field.split(" ") for field in schema.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, types[kind]) for name, kind in fields]))


def _requests(shards: int, order: int):
    """A block's words, and its different n-grams with their training counts for each shard."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(b for b in batches if len(b)):
            block = (TaskContext.get().partitionId() << 32) + number
            texts = [text.as_py() or b"" for text in batch.column("text").cast(pa.binary())]
            held_out = batch.column("held_out").to_pylist()
            tokens, lengths, hashes = _numbered(texts, shards)
            training = np.repeat(~np.array(held_out, bool), lengths)
            yield _arrow([{"shard": block % shards, "block": block, "level": 0, "held_out": held_out,
                           "doc_ids": batch.column("doc_id").to_pylist(), "lengths": lengths.tolist(),
                           "tokens": _packed(tokens.astype(np.uint32))}], ROW_SCHEMA)

            shard_of = np.concatenate([[0], (hashes % np.uint64(shards)).astype(np.int64)])
            limits = np.searchsorted(shard_of[1:], np.arange(shards + 1))
            counts = np.bincount(tokens, training, len(hashes)).astype(np.uint32)
            yield _arrow([{"shard": s, "block": block, "level": 1, "heads": _packed(hashes[a:b]),
                           "counts": _packed(counts[a:b])}
                          for s, (a, b) in enumerate(zip(limits, limits[1:]))], ROW_SCHEMA)

            for level, (context, word, ending) in enumerate(_ngrams(tokens, lengths, order), 2):
                counts = np.bincount(ending, training, len(word)).astype(np.uint32)
                runs = np.bincount(context, minlength=len(shard_of)).astype(np.uint32)
                contexts = np.searchsorted(shard_of, np.arange(shards + 1))
                shard_of_gram = shard_of[context]
                limits = np.searchsorted(shard_of_gram, np.arange(shards + 1))
                requests = []
                for s, (a, b) in enumerate(zip(limits, limits[1:])):
                    if b > a:
                        requests.append({
                            "shard": s, "block": block, "level": level,
                            "runs": _packed(runs[contexts[s]:contexts[s + 1]]), "counts": _packed(counts[a:b]),
                            "words": _packed(hashes[word[a:b]].astype(np.uint32))})
                yield _arrow(requests, ROW_SCHEMA)
                shard_of = np.concatenate([[0], shard_of_gram])

    return rows


def _contexts(shard: int, grams: np.ndarray | None) -> np.ndarray:
    """Hashes of a block's contexts in a shard: its n-grams of the level before, in the first shard after a text's start."""
    grams = np.empty(0, np.uint64) if grams is None else grams
    return grams if shard else np.concatenate([[_START], grams])


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a shard's levels from all requests, then answer each request; pass the blocks' words on."""
    by_level: dict[int, list[dict]] = defaultdict(list)
    for batch in batches:
        for row in batch.to_pylist():
            if row["level"] == 0:
                yield _arrow([row], ANSWER_SCHEMA)
            else:
                by_level[row["level"]].append(row)
    # Per block, the hashes of the n-grams of the level before.
    known: dict[int, np.ndarray] = {}
    for level, rows in sorted(by_level.items()):
        counts = np.concatenate([_unpacked(row["counts"], np.uint32) for row in rows])
        if level == 1:
            heads = [_unpacked(row["heads"], np.uint64) for row in rows]
            known = {row["block"]: h for row, h in zip(rows, heads)}
            _, word = np.unique(np.concatenate(heads), return_inverse=True)
            sums = np.bincount(word, counts).astype(np.int64)
            first = sums[word]
            totals = {"training": int(sums.sum()), "distinct": int(np.count_nonzero(sums))}
            sizes = [len(h) for h in heads]
        else:
            runs = [_unpacked(row["runs"], np.uint32) for row in rows]
            contexts = np.concatenate([np.repeat(_contexts(row["shard"], known.get(row["block"])), r)
                                       for row, r in zip(rows, runs)])
            parts = [_unpacked(row["words"], np.uint32) for row in rows]
            words, sizes = np.concatenate(parts), [len(p) for p in parts]
            first, second = TrieLevel.build(contexts, words, counts).query(contexts, words)
            grams = np.split(mix(contexts * _MULTIPLIER + words), np.cumsum(sizes)[:-1])
            known = {row["block"]: g for row, g in zip(rows, grams)}
        ends = np.cumsum(sizes)
        for i, (row, a, b) in enumerate(zip(rows, ends - sizes, ends)):
            answer = {"shard": row["shard"], "block": row["block"], "level": level, "first": _packed(first[a:b])}
            if level == 1:
                answer.update(totals)
            else:
                used = runs[i][runs[i] > 0].astype(np.int64)
                answer["second"] = _packed(second[a:b][np.cumsum(used) - used])
            yield _arrow([answer], ANSWER_SCHEMA)


# Tokens whose probabilities are put together at a time.
_PIECE = 1 << 18

SCORE_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                "score double")


def _block_scores(order: int):
    """Scores of a block's documents from its words and the shards' answers."""

    def scores(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: (row["level"], row["shard"]))
        own = rows[0]
        train_tokens, train_words = (sum(row[name] for row in rows if row["level"] == 1) for name in ("training", "distinct"))
        tokens, lengths = _unpacked(own["tokens"], np.uint32).view(np.int32), np.array(own["lengths"])

        def answer(level: int, name: str, dtype: type) -> np.ndarray:
            return np.concatenate([_unpacked(row[name], dtype) for row in rows if row["level"] == level])

        counts = answer(1, "first", np.int64)[tokens]
        base = (counts + 1) / (train_tokens + train_words + 1)
        chance = base.copy()
        for level, (context, _, ending) in enumerate(_ngrams(tokens, lengths, order), 2):
            seen, backoff = answer(level, "first", np.uint16), answer(level, "second", np.uint16)
            backoff = backoff[np.cumsum(np.diff(context, prepend=context[0]) != 0, dtype=np.int32)]
            for start in range(0, len(tokens), _PIECE):
                piece = slice(start, start + _PIECE)
                chance[piece] *= restored(backoff[ending[piece]])
                chance[piece] += restored(seen[ending[piece]])
        starts = np.cumsum(lengths) - lengths
        return pa.table({
            "doc_id": pa.array(own["doc_ids"], pa.int64()), "held_out": pa.array(own["held_out"], pa.bool_()),
            "n_tokens": pa.array(lengths, pa.int64()), "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "train_tokens": pa.array([train_tokens] * len(lengths), pa.int64()),
            "base_score": np.add.reduceat(np.log10(base), starts), "score": np.add.reduceat(np.log10(chance), starts)})

    return scores


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = ORDER) -> DataFrame:
    """Log10 probability of every whole text, the model being learned from the rows not ``held_out``.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)``; ``base_score`` is that of single words alone.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    requests = rows.mapInArrow(_requests(shards, order), ROW_SCHEMA)
    answers = requests.repartitionById(shards, F.col("shard")).mapInArrow(_answers, ANSWER_SCHEMA)
    return answers.groupBy("block").applyInArrow(_block_scores(order), SCORE_SCHEMA)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability of every document under a model of six sevenths of them."""
    docs = read_corpus(spark, base_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
