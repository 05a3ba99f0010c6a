"""Strict JSON handling built from Spark's variant parser.

``try_parse_json`` rejects single quotes, bare words, NaN, leading zeros and raw control
characters, but it stops after the first value and ignores what follows.  Parsing the
text wrapped as ``[text]`` and checking that ``[text,0]`` holds exactly two elements
closes that gap: trailing text either breaks the first parse or closes the array early
in the second, so together they accept exactly one RFC 8259 value with white space
around it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds a record value can have.
EMPTY, MALFORMED, NULL_VALUE, OBJECT, NOT_OBJECT = "empty", "malformed", "null", "object", "not_object"


def utf8_text(binary: Column) -> Column:
    """Bytes read as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def is_blank(text: Column) -> Column:
    """NULL, empty or only white space."""
    return text.isNull() | ~text.rlike(r"\S")


def wrapped_parse(text: Column) -> Column:
    """The text parsed as the single element of a JSON array (a variant), or NULL."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def is_one_value(text: Column, wrapped: Column) -> Column:
    """True when ``text`` is exactly one JSON value (``wrapped`` is ``wrapped_parse``)."""
    return (wrapped.isNotNull()
            & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
            & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2))


def json_kind(text: Column, wrapped: Column) -> Column:
    """One of empty, malformed, null, object or not_object."""
    return (F.when(is_blank(text), F.lit(EMPTY))
            .when(~is_one_value(text, wrapped), F.lit(MALFORMED))
            .when(F.is_variant_null(F.try_variant_get(wrapped, "$[0]", "variant")), F.lit(NULL_VALUE))
            .when(text.rlike(r"^[ \t\r\n]*\{"), F.lit(OBJECT))
            .otherwise(F.lit(NOT_OBJECT)))


def json_path(name: str) -> str:
    """A variant path to a top-level field of the wrapped document."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$[0]['{escaped}']"


SCALARS = ["STRING", "BIGINT", "BOOLEAN", "DOUBLE", "FLOAT", "DECIMAL"]


def variant_type(value: Column) -> Column:
    """Spark's name of a variant value's type without what the type holds (BIGINT, STRING,
    DECIMAL, OBJECT, ...)."""
    return F.substring_index(F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1)


def typed(wrapped: Column, path: str, kind: str) -> Column:
    """The value at ``path`` if it has JSON type ``kind``, else NULL.

    ``kind`` is string, bigint, boolean or scalar (any scalar, kept as text)."""
    sub = F.try_variant_get(wrapped, path, "variant")
    if kind == "scalar":
        return F.when(variant_type(sub).isin(SCALARS), F.try_variant_get(wrapped, path, "string"))
    if kind in ("string", "bigint", "boolean"):
        return F.when(F.schema_of_variant(sub) == kind.upper(), F.try_variant_get(wrapped, path, kind))
    raise ValueError(f"unknown JSON field kind {kind!r}")


def field_mistyped(wrapped: Column, name: str, kind: str) -> Column:
    """True when a declared field is present, not null and of another JSON type."""
    def other_than(path: str, *good: str) -> Column:
        # The type stands once in the condition, as Spark may look it up anew for each mention.
        return F.coalesce(~variant_type(F.try_variant_get(wrapped, path, "variant")).isin("VOID", *good), F.lit(False))

    path = json_path(name)
    if kind == "pair":
        return other_than(path, "OBJECT") | other_than(f"{path}['old']", "BIGINT") | other_than(f"{path}['new']", "BIGINT")
    return other_than(path, *(SCALARS if kind == "scalar" else [kind.upper()]))
