"""gzip for payload columns, as Arrow-batched pandas UDFs.

Spark has no gzip column function, so these run in the Python worker, one
Arrow batch at a time, over partitions Spark schedules. Everything around
them (base64, UTF-8 repair, line-break removal) stays on the JVM.
"""

from __future__ import annotations

import gzip
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# zlib window setting that accepts exactly the gzip container (RFC 1952).
GZIP_WBITS = 31


def inflate_members(data: bytes | None) -> bytes | None:
    """Inflated bytes of one or more complete gzip members and nothing else; None otherwise.

    Empty input, data that is not gzip, a cut-off member and trailing bytes
    that do not form another complete member all give None.
    """
    if not data:
        return None
    out = []
    rest = data
    while rest:
        d = zlib.decompressobj(GZIP_WBITS)
        try:
            out.append(d.decompress(rest))
            out.append(d.flush())
        except zlib.error:
            return None
        if not d.eof:
            return None
        rest = d.unused_data
    return b"".join(out)


def deflate(text: str | None) -> bytes | None:
    """One gzip member of the UTF-8 bytes of ``text``; None for null or empty text."""
    if not text:
        return None
    return gzip.compress(text.encode("utf-8"), mtime=0)


@F.pandas_udf(T.BinaryType())
def _gunzip(data: pd.Series) -> pd.Series:
    return data.map(lambda b: None if b is None else inflate_members(bytes(b)))


@F.pandas_udf(T.BinaryType())
def _gzip(texts: pd.Series) -> pd.Series:
    return texts.map(deflate)


def gunzip(data: Column) -> Column:
    """Inflated bytes of a gzip column (see :func:`inflate_members`)."""
    return _gunzip(data)


def gzip_text(text: Column) -> Column:
    """gzip of the UTF-8 bytes of a text column; null for null or ''."""
    return _gzip(text)


# Ship this module's code with the UDFs, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
