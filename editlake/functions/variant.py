"""Typed access to loosely typed JSON held as Spark VARIANT values.

A change record is parsed once with ``with_json`` (null for invalid JSON and for
objects that repeat a key).  Each key is then read as a sub-variant so
that an absent key (SQL null), a JSON null (variant null) and a typed value
can be told apart; ``schema_of_variant`` names the JSON type of a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def with_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the column ``name`` with the parsed JSON of the column ``text``; null unless it is one JSON value.

    The parser ignores what follows a complete value.  The text is therefore
    parsed inside an object that ends with the text's own checksum, which is
    only read when nothing in the text closed the object early.  ``explode``
    keeps Spark from copying the parse into later filters and columns.
    """
    wrapped = F.concat(F.lit('{"v":['), F.col(text), F.lit('],"end":'), F.crc32(F.col(text)).cast("string"), F.lit("}"))
    whole = df.select("*", F.explode(F.array(F.try_parse_json(wrapped))).alias("_whole"))
    alone = ((F.try_variant_get("_whole", "$.end", "bigint") == F.crc32(F.col(text)))
             & F.try_variant_get("_whole", "$.v[1]", "variant").isNull())
    return whole.withColumn(name, F.when(alone, F.try_variant_get("_whole", "$.v[0]", "variant"))).drop("_whole")


def key(v: Column, name: str) -> Column:
    """Sub-variant at top-level key ``name``; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column, type_name: Column | None = None) -> Column:
    t = json_type(v) if type_name is None else type_name
    return F.coalesce(F.startswith(t, F.lit("OBJECT")), F.lit(False))


def is_present(sub: Column) -> Column:
    """The key exists, whatever its value (JSON null included)."""
    return sub.isNotNull()


def has_value(sub: Column) -> Column:
    """The key exists and its value is not JSON null."""
    return sub.isNotNull() & ~F.is_variant_null(sub)


def is_string(sub: Column, type_name: Column | None = None) -> Column:
    t = json_type(sub) if type_name is None else type_name
    return t == F.lit("STRING")


def is_integer(sub: Column, type_name: Column | None = None) -> Column:
    t = json_type(sub) if type_name is None else type_name
    return t.isin(*_INTEGER_TYPES)


def as_string(sub: Column) -> Column:
    return F.try_variant_get(sub, "$", "string")


def as_long(sub: Column) -> Column:
    return F.try_variant_get(sub, "$", "bigint")


def truthy(sub: Column, type_name: Column | None = None) -> Column:
    """Python-style truthiness of a JSON value; absent and null are false.

    Empty strings, zero, false, empty lists and empty objects are false;
    every other value is true.  ``type_name`` may pass a precomputed
    ``schema_of_variant`` of ``sub``.
    """
    t = json_type(sub) if type_name is None else type_name
    return F.coalesce(
        F.when(~has_value(sub), F.lit(False))
        .when(t == "STRING", F.length(as_string(sub)) > 0)
        .when(t == "BOOLEAN", F.try_variant_get(sub, "$", "boolean"))
        .when(F.startswith(t, F.lit("ARRAY")),
              F.array_size(F.try_variant_get(sub, "$", "array<variant>")) > 0)
        .when(F.startswith(t, F.lit("OBJECT")), t != F.lit("OBJECT<>"))
        .otherwise(F.try_variant_get(sub, "$", "double") != 0),
        F.lit(False))
