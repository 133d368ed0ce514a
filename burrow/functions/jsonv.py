"""Helpers over VARIANT values parsed from JSON text.

A key that is absent reads as SQL NULL; a key holding JSON ``null`` reads as a variant null.
Keeping the two apart is what lets validation tell "missing" from "explicitly null".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_KINDS = ("string", "number", "boolean", "null", "object", "array")


def key_path(key: str) -> str:
    """A variant path selecting a top-level key, safe for colons and spaces."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as a variant; SQL NULL when the key is absent."""
    return F.try_variant_get(v, key_path(key), "variant")


def fields(v: Column, keys: list[str]) -> Column:
    """A struct of the values under ``keys``, as :func:`field` gives them, found in one pass.

    Null when the value isn't an object.
    """
    names = ", ".join(f"`{k}`: variant" for k in keys)
    return F.try_variant_get(v, "$", f"struct<{names}>")


def kind(v: Column) -> Column:
    """JSON kind of a variant: string, number, boolean, null, object or array; null if absent.

    Objects are told by a cast, because naming the type of a record names those of all its fields.
    """
    return F.when(F.try_variant_get(v, "$", "struct<>").isNotNull(), "object").otherwise(
        kind_of(v, F.schema_of_variant(v)))


def kind_of(v: Column, t: Column) -> Column:
    """:func:`kind` of a variant whose type ``t`` is known, as ``schema_of_variant`` names it."""
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_integral_kind(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT")


def as_string(v: Column) -> Column:
    """The text of a JSON string value; null for every other kind."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """The value of a JSON number as double; null for every other kind."""
    t = F.schema_of_variant(v)
    is_num = ~t.isin("STRING", "BOOLEAN", "VOID") & ~t.startswith("OBJECT") & ~t.startswith("ARRAY")
    return F.when(is_num, F.try_variant_get(v, "$", "double"))
