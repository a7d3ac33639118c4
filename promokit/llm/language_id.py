"""Language identification by compression.

Text of a language compresses best after more text of that language. For each
language, a sample of labelled texts becomes a raw-content zstandard
dictionary. A text is compressed with every dictionary in turn, block by block
so that its later parts cannot live on its earlier ones, and gets the language
with the smallest total. If the second best is hardly larger, the text is
rejected.

Defined results: a null text, and a text without any letter, get the language
``und`` with score and margin 0 and are rejected; equal sizes go to the first
language by name with margin 0; without labelled rows every text is ``und``.
"""

from __future__ import annotations

import functools

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.llm.tables import read_corpus

# Bound of the training sample: whole texts of each language.
TEXTS_PER_LANGUAGE = 64
# Compression level and bytes of a text compressed at a time.
LEVEL = 5
BLOCK_BYTES = 2048
# Share by which the second-best size must exceed the best for a text to be accepted.
MIN_MARGIN = 0.002
UNKNOWN = "und"

# Bytes of ASCII characters that are no letters; they say little about the language.
_NO_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def letters(text: str) -> bytes:
    """The text in lower case, with everything that is no letter turned into single spaces."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_NO_LETTERS).split())


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  texts: int = TEXTS_PER_LANGUAGE) -> dict[str, bytes]:
    """A dictionary's content for every language label, from a bounded sample of its rows.

    The sample is the same in every run: texts fall into ``texts`` buckets by
    their hash, and the smallest hash of each bucket is taken.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    rows = rows.withColumn("hash", F.xxhash64("text"))
    chosen = rows.groupBy("lang", F.pmod("hash", F.lit(texts)).alias("bucket")).agg(F.min("hash").alias("hash"))
    sample = (rows.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"], "left_semi")
              .select("lang", "hash", "text").dropDuplicates(["lang", "hash"]).orderBy("lang", "hash").collect())
    parts: dict[str, list[bytes]] = {}
    for row in sample:
        parts.setdefault(row.lang, []).append(letters(row.text))
    return {lang: b" ".join(texts) for lang, texts in parts.items()}


@functools.lru_cache(maxsize=2)
def compressors(languages: tuple[tuple[str, bytes], ...], level: int) -> dict[str, zstandard.ZstdCompressor]:
    """One compressor per language, built once per worker process."""
    made = {}
    for lang, content in languages:
        # The library reads a dictionary of under 8 bytes as none.
        primed = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level=level)
        made[lang] = zstandard.ZstdCompressor(level=level, dict_data=primed, write_content_size=False,
                                              write_checksum=False, write_dict_id=False)
    return made


def classify(text: str | None, by_language: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, float]:
    """Language, score and margin of one text.

    The margin is the share by which the second-best size exceeds the best;
    the score maps it to 0.5 (no difference) up to 1.
    """
    if not text or not by_language or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, 0.0
    data = letters(text)
    sizes = sorted((sum(len(c.compress(data[i:i + BLOCK_BYTES])) for i in range(0, len(data), BLOCK_BYTES)), lang)
                   for lang, c in by_language.items())
    margin = sizes[1][0] / max(sizes[0][0], 1) - 1 if len(sizes) > 1 else 1.0
    return sizes[0][1], min(1.0, 0.5 + margin), margin


def identify(docs: DataFrame, languages: dict[str, bytes], text_col: str = "text", out_col: str = "language",
             min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with a struct column ``(lang, score, margin, accepted)`` for each whole text."""
    model = docs.sparkSession.sparkContext.broadcast(tuple(sorted(languages.items())))

    @F.arrow_udf("struct<lang: string, score: double, margin: double, accepted: boolean>")
    def language(texts: pa.Array) -> pa.Array:
        by_language = compressors(model.value, LEVEL)
        found = [classify(text.as_py(), by_language) for text in texts]
        columns = list(zip(*found)) or [(), (), ()]
        accepted = [lang != UNKNOWN and margin >= min_margin for lang, _, margin in found]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
             pa.array(columns[2], pa.float64()), pa.array(accepted, pa.bool_())],
            names=["lang", "score", "margin", "accepted"])

    return docs.withColumn(out_col, language(text_col))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept out of training: a quarter of all ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text", "lang")
    languages = fit_languages(docs.filter(~held_out()))
    return (identify(docs.select("doc_id", "text"), languages)
            .select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                    "language.score", "language.margin", "language.accepted"))
