"""JSON helpers over Spark's Variant type.

Bodies are parsed once with `try_parse_json` (null when the text is not JSON).
Variant keeps JSON types, so an integer, a numeric string and a JSON null stay
distinguishable, and an object that repeats a key keeps the last value (see
`marketlake.session.REQUIRED_CONF`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+$"
# Variant holds values up to 128 MiB; no smaller body is checked for having met that limit.
LARGE_BYTES = 64 << 20


def parse(body: Column) -> Column:
    """The body as a variant, null when it is not JSON. Fails on valid JSON too large for a variant."""
    valid = F.json_object_keys(body).isNotNull() | F.json_array_length(body).isNotNull()
    too_large = (F.octet_length(body) > LARGE_BYTES) & valid
    return F.coalesce(F.try_parse_json(body), F.when(too_large, F.raise_error(F.lit("JSON body too large to parse"))))


def as_object(v: Column) -> Column:
    """The variant as map<string, variant>; null unless it is a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The variant as array<variant>; null unless it is a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>")


def field(v: Column, name: str) -> Column:
    """The raw variant at key `name`; SQL null when the key is absent."""
    return F.variant_get(v, f"$.{name}" if name.isidentifier() else f"$['{name}']", "variant")


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def integer(v: Column) -> Column:
    """The value when it is a JSON integer that fits a bigint, else null."""
    return F.when(json_type(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def integer_field(v: Column, name: str) -> Column:
    return integer(field(v, name))


def digits_to_long(text: Column) -> Column:
    """Digit-only text as a bigint; null for anything else or an overflow."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def id_value(v: Column) -> Column:
    """An id given as a JSON integer or as digit text; null otherwise."""
    as_text = F.when(json_type(v) == "STRING", F.variant_get(v, "$", "string"))
    return F.coalesce(integer(v), digits_to_long(as_text))
