"""Fail-soft extraction from JSON order documents, as JVM column expressions.

A payload is parsed once into a VARIANT (``try_parse_json``): the first
complete JSON value after optional white space is read and any text after it
is ignored; invalid JSON gives null. With duplicate member names the last
occurrence counts (see :mod:`promokit.session`). Every helper below reads the
parsed document and returns a typed column with a documented default instead
of failing, so one odd order never stops a job.

Paths are given as sequences of member names, e.g. ``("shipping", "method",
"carrier")``; names may contain spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading white space allowed before a JSON value, then the start of an object.
OBJECT_START = r"\A[ \t\n\r]*\{"
# Text starting with a complete scalar JSON value: a number (at least its integer part) or a literal.
SCALAR_START = r"\A[ \t\n\r]*(-?[0-9]|true|false|null)"
# White space of any script at the start or end of a text.
WHITE_SPACE_AROUND = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
# Integers too long for a 64-bit value come back as scale-0 decimals.
BIG_INTEGER_TYPE = r"^DECIMAL\((19|[23][0-9]),0\)$"


def parse_document(payload: Column) -> Column:
    """VARIANT of the first JSON value of ``payload``; null if it is not valid JSON."""
    return F.try_parse_json(payload)


def is_object_text(payload: Column) -> Column:
    """For text that parsed, true when its first value is an object."""
    return payload.rlike(OBJECT_START)


def starts_with_scalar(payload: Column) -> Column:
    """True when the text starts with a complete number or literal.

    The parser wants white space or a separator after a top-level number or
    literal (``6:24`` or ``truex`` fail), yet such text still starts with one
    complete JSON value, which is not an object.
    """
    return payload.rlike(SCALAR_START)


def json_path(path: str | Sequence[str]) -> str:
    """Variant path of a member-name sequence (or a dotted string)."""
    steps = path.split(".") if isinstance(path, str) else list(path)
    return "$" + "".join("['" + s.replace("'", "\\'") + "']" for s in steps)


def member(doc: Column, path: str | Sequence[str]) -> Column:
    """The VARIANT at ``path``: SQL null when a step is missing or not an object."""
    return F.try_variant_get(doc, json_path(path), "variant")


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT: string, integer, number, boolean, null, object, array.

    SQL null (a missing member) gives SQL null.
    """
    t = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None))
            .when(t == "STRING", "string")
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(BIG_INTEGER_TYPE), "integer")
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "number")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .otherwise("other"))


def _number_text(value: Column) -> Column:
    # Non-integer numbers were written with a fraction or exponent; keep one.
    s = value.cast("string")
    return F.when(s.rlike("[.eE]"), s).otherwise(F.concat(s, F.lit(".0")))


def scalar_text(value: Column, k: Column | None = None) -> Column:
    """JSON text of a scalar: strings as is, numbers and booleans as JSON text.

    JSON null, containers and missing values give SQL null.
    """
    k = kind(value) if k is None else k
    return (F.when(k.isin("string", "integer", "boolean"), value.cast("string"))
            .when(k == "number", _number_text(value)))


def value_text(doc: Column, path: str | Sequence[str]) -> Column:
    """Member at ``path`` as text, never null.

    Strings as is, numbers and booleans as JSON text, objects and arrays as
    compact JSON; '' when a step is missing or not an object, or for JSON null.
    """
    v = member(doc, path)
    k = kind(v)
    return (F.when(k.isin("object", "array"), F.to_json(v))
            .otherwise(F.coalesce(scalar_text(v, k), F.lit(""))))


def email_address(doc: Column) -> Column:
    """``customer.email`` in lower case and without white space around it; null if it is no string or empty."""
    text = F.lower(F.regexp_replace(string_member(doc, ("customer", "email")), WHITE_SPACE_AROUND, ""))
    return F.when(text != "", text)


def string_member(doc: Column, path: str | Sequence[str]) -> Column:
    """Member at ``path`` when it is a JSON string, else null."""
    v = member(doc, path)
    return F.when(kind(v) == "string", v.cast("string"))


def decimal_member(doc: Column, path: str | Sequence[str], dtype: str = "decimal(12,2)") -> Column:
    """Member at ``path`` when it is a JSON number, as a decimal (half up), else null."""
    return number_as(member(doc, path), dtype)


def number_as(value: Column, dtype: str) -> Column:
    """A VARIANT holding a JSON number cast to ``dtype``; null for anything else."""
    return F.when(kind(value).isin("integer", "number"), F.try_variant_get(value, "$", dtype))


def integer_as(value: Column, dtype: str = "int") -> Column:
    """A VARIANT holding a JSON integer cast to ``dtype``; null for anything else."""
    return F.when(kind(value) == "integer", F.try_variant_get(value, "$", dtype))


def customer_member(doc: Column) -> Column:
    """``customer.customerNumber`` as a VARIANT (SQL null when absent)."""
    return member(doc, ("customer", "customerNumber"))


def key_source(number: Column) -> Column:
    """Where the customer key came from: string, number, boolean, null, container or missing."""
    k = kind(number)
    return (F.when(number.isNull(), "missing")
            .when(k == "string", "string")
            .when(k.isin("integer", "number"), "number")
            .when(k == "boolean", "boolean")
            .when(k == "null", "null")
            .otherwise("container"))


def customer_key(number: Column) -> Column:
    """Partitioning key of an order from its ``customerNumber`` VARIANT; never null.

    A string gives itself unchanged, an integer its decimal text, another
    number the shortest text of its 64-bit float (9.90 gives '9.9', 12345678.5
    gives '1.23456785E7'; the sign of a zero is not kept), a boolean
    'true'/'false', JSON null the text 'null'; an object or array, a missing
    member or a missing/non-object ``customer`` give ''.
    """
    k = kind(number)
    return (F.when(k == "null", F.lit("null"))
            .when(k == "number", F.try_variant_get(number, "$", "double").cast("string"))
            .otherwise(F.coalesce(scalar_text(number, k), F.lit(""))))


def products(doc: Column) -> Column:
    """``products`` as an array of VARIANT elements; null unless it is a JSON array."""
    return F.try_variant_get(doc, "$.products", "array<variant>")


def elements(doc: Column, path: str | Sequence[str], where=None) -> Column:
    """Elements of the JSON array at ``path`` as VARIANTs, in order; empty when it is not an array.

    ``where`` is an optional element filter, a function from an element
    column to a boolean column, e.g. ``lambda e: sku_text(e) == "542"``.
    """
    arr = F.coalesce(F.try_variant_get(doc, json_path(path), "array<variant>"), F.array().cast("array<variant>"))
    return F.filter(arr, where) if where is not None else arr


def string_list(doc: Column, path: str | Sequence[str], field: str | None = None) -> Column:
    """Texts at ``path``: its string and number elements, or with ``field`` that member of each
    object element. Strings as is, numbers as JSON text; other values are skipped. Never null."""
    def text(e):
        v = F.try_variant_get(e, json_path(field), "variant") if field else e
        k = kind(v)
        return F.when(k.isin("string", "integer", "number"), scalar_text(v, k))

    return F.filter(F.transform(elements(doc, path), text), lambda s: s.isNotNull())


def sku_text(element: Column) -> Column:
    """The ``sku`` of one product element as text: string as is, number as JSON text, else null."""
    v = F.try_variant_get(element, "$.sku", "variant")
    k = kind(v)
    return F.when(k.isin("string", "integer", "number"), scalar_text(v, k))


def sku_list(doc: Column) -> Column:
    """SKUs of the object elements of ``products`` in array order; never null, no nulls."""
    return string_list(doc, "products", "sku")


def contains_sku(skus: Column, sku: str | Column) -> Column:
    """True when the SKU list holds ``sku`` exactly; never null."""
    target = sku if isinstance(sku, Column) else F.lit(sku)
    return F.coalesce(F.array_contains(skus, target), F.lit(False))
