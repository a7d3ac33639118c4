"""Base64 and UTF-8 decoding of order payloads, as JVM column expressions.

A record value is accepted as base64 when it holds only the standard
alphabet followed by at most two ``=``, contains no white space or line
breaks, and has a length that is a multiple of 4 when padded (otherwise a
length that is not 1 modulo 4, since unpadded input is allowed). The decoded
bytes are read as UTF-8 with every maximal invalid byte sequence replaced by
one U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string match of the standard base64 alphabet with optional padding.
BASE64_TEXT = r"\A[A-Za-z0-9+/]*={0,2}\z"


def as_text(value: Column) -> Column:
    """Binary record bytes viewed as text (no copy, no validation)."""
    return value.cast("string")


def base64_accepted(text: Column) -> Column:
    """True when ``text`` passes the strict base64 test above; null for null."""
    n = F.length(text)
    return text.rlike(BASE64_TEXT) & F.when(text.endswith("="), n % 4 == 0).otherwise(n % 4 != 1)


def utf8_text(data: Column) -> Column:
    """Bytes read as UTF-8, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def base64_bytes(text: Column) -> Column:
    """Decoded bytes of text that passed :func:`base64_accepted`."""
    return F.try_to_binary(text, F.lit("base64"))


def invalid_utf8_sequences(data: Column) -> Column:
    """Number of maximal invalid UTF-8 sequences in ``data``.

    Genuine U+FFFD characters already in the bytes are first swapped for an
    ASCII byte (which ends an invalid sequence just as they do), so every
    U+FFFD left after repair stands for one invalid sequence.
    """
    fixed = F.make_valid_utf8(F.replace(data.cast("string"), F.lit("\ufffd"), F.lit("?")))
    return (F.length(fixed) - F.length(F.replace(fixed, F.lit("\ufffd"), F.lit("")))).cast("long")


def standard_base64(data: Column) -> Column:
    """Standard base64 text of ``data`` on one line (Spark's encoder may break lines)."""
    return F.regexp_replace(F.base64(data), r"[\r\n]", "")
