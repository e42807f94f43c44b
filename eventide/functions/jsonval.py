"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` parses once per row inside the JVM; field types then come
from ``schema_of_variant``, which tells a JSON number from a quoted one and an
explicit ``null`` (``VOID``) from an absent key (SQL NULL). No Python worker
and no second parse per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGRAL_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def parse(text: Column) -> Column:
    """The JSON document of a string column, null when the text isn't exactly one JSON value.

    The parser stops after the first value, so the text must also parse inside
    an array, which rules out text after it, and as a field, which rules out a
    second value behind a comma.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(alone, F.try_parse_json(text))


def _path(name: str) -> str:
    return "$." + name


def is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<"), F.lit(False))


def field_type(doc: Column, name: str) -> Column:
    """JSON type of a top-level field: null when absent, ``VOID`` when null."""
    return F.schema_of_variant(F.variant_get(doc, _path(name), "variant"))


def present(doc: Column, name: str) -> Column:
    """True when the field exists and is not JSON null."""
    t = field_type(doc, name)
    return F.coalesce(t != "VOID", F.lit(False))


def is_string(doc: Column, name: str) -> Column:
    return F.coalesce(field_type(doc, name) == "STRING", F.lit(False))


def is_integral(doc: Column, name: str) -> Column:
    return F.coalesce(field_type(doc, name).rlike(_INTEGRAL_PATTERN), F.lit(False))


def is_number(doc: Column, name: str) -> Column:
    return F.coalesce(field_type(doc, name).rlike(_NUMBER_PATTERN), F.lit(False))


def get(doc: Column, name: str, dtype: str) -> Column:
    """A field cast to ``dtype``; null when absent, JSON null or not castable."""
    return F.try_variant_get(doc, _path(name), dtype)


def keys(text: Column) -> Column:
    """Top-level keys of a JSON object string, null when it is not an object."""
    return F.when(is_object(parse(text)), F.json_object_keys(text))
