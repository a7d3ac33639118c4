"""Member texts exactly as written, for the few outputs that need them.

The VARIANT parser keeps numeric values but not their spelling (``9.90``
comes back as ``9.9``). Where an output must show a number exactly as the
producer wrote it, this Arrow-batched helper re-reads the payload in the
Python worker with numbers kept as their source text. It runs only in the
plans that need it, on accepted orders, one Arrow batch at a time.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Number(str):
    """A JSON number kept as its source text."""


class _Written(str):
    """A piece of JSON text that is ready as it is."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


_WS = " \t\n\r"


def first_value(text: str, object_pairs_hook=None):
    """The first JSON value of ``text`` (leading white space skipped, trailing text ignored).

    Numbers stay as their source text; NaN and Infinity are rejected.
    """
    decoder = json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant,
                               object_pairs_hook=object_pairs_hook)
    value, _ = decoder.raw_decode(text.lstrip(_WS))
    return value


def compact(value) -> str:
    """Compact JSON text of a decoded value, numbers as written; values may be nested to any depth."""
    written, waiting = [], [value]
    while waiting:
        value = waiting.pop()
        if isinstance(value, (_Number, _Written)):
            written.append(value)
        elif isinstance(value, (list, dict)):
            pieces = [_Written("[" if isinstance(value, list) else "{")]
            for member in value:
                pieces.append(_Written("," if len(pieces) > 1 else ""))
                if isinstance(value, dict):
                    pieces.append(_Written(json.dumps(member, ensure_ascii=False) + ":"))
                    member = value[member]
                pieces.append(member)
            pieces.append(_Written("]" if isinstance(value, list) else "}"))
            waiting.extend(reversed(pieces))
        else:
            written.append(json.dumps(value, ensure_ascii=False))
    return "".join(written)


def member_text(value):
    """A member value as text: strings as is, JSON null as None, anything else as JSON text."""
    if value is None:
        return None
    if isinstance(value, str) and not isinstance(value, _Number):
        return value
    return compact(value)


def whole_text(text: str | None) -> str | None:
    """``text`` with half surrogate pairs, which no UTF-8 text can hold, as replacement characters."""
    return text if text is None else re.sub("[\ud800-\udfff]", "\ufffd", text)


def object_members(text: str | None, path: Sequence[str]) -> dict | None:
    """Members of the object at ``path`` as name -> text; None when it is not an object or nested too deeply."""
    if text is None:
        return None
    try:
        node = first_value(text)
    except (ValueError, RecursionError):
        return None
    for step in path:
        if not isinstance(node, dict) or step not in node:
            return None
        node = node[step]
    if not isinstance(node, dict):
        return None
    return {whole_text(k): whole_text(member_text(v)) for k, v in node.items()}


def members_exact(payload: Column, path: str | Sequence[str]) -> Column:
    """``map<string,string>`` of the object at ``path``, values as written; null if not an object."""
    steps = tuple(path.split(".")) if isinstance(path, str) else tuple(path)

    @F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
    def _members(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: object_members(t, steps))

    return _members(payload)


def repeated_names(text: str | None) -> list[tuple[str, str, int]]:
    """(path, name, occurrences) for every object of the document that repeats a member name.

    ``path`` joins the member names leading to the object with '.', array
    indexes as ``[n]``; '' is the top level.
    """
    if text is None:
        return []
    found: list[tuple[str, str, int]] = []

    try:
        root = first_value(text, object_pairs_hook=_Pairs)
    except (ValueError, RecursionError):
        return []

    waiting = [(root, "")]
    while waiting:
        node, path = waiting.pop()
        if isinstance(node, _Pairs):
            counts = Counter(name for name, _ in node)
            found.extend((whole_text(path), whole_text(name), n) for name, n in counts.items() if n > 1)
            waiting.extend((value, name if path == "" else f"{path}.{name}") for name, value in node)
        elif isinstance(node, list):
            waiting.extend((value, f"{path}[{i}]") for i, value in enumerate(node))
    return found


class _Pairs(list):
    """An object's members in source order, repeats kept."""


REPEATS_TYPE = T.ArrayType(T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("occurrences", T.LongType()),
]))


@F.pandas_udf(REPEATS_TYPE)
def repeated_member_names(texts: pd.Series) -> pd.Series:
    """Per payload, the objects that repeat a member name (see :func:`repeated_names`)."""
    return texts.map(lambda t: [{"path": p, "name": n, "occurrences": c} for p, n, c in repeated_names(t)])


# Ship this module's code with the UDFs, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
