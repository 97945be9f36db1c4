"""Helpers for JSON text held in string columns.

Parsing goes through VARIANT (``try_parse_json``), which keeps JSON types, rejects invalid text
(returning null) and stays inside whole-stage code generation.  The type of a parsed document is
read from the first non-blank character of its text, which is exact once the text parsed: a valid
JSON text that starts with ``{`` is an object, ``[`` an array, ``"`` a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VARIANT_MAP = "map<string,variant>"


def parse(text: Column) -> Column:
    """VARIANT of a JSON text; null for null, empty or invalid text.

    The parser ignores what follows a complete value.  The text is therefore parsed as the first of
    two list elements, and counts only if the second is the number that was put there."""
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.variant_get(pair, "$[0]", "variant"))


def first_char(text: Column) -> Column:
    """First character of ``text`` after JSON white space."""
    return F.regexp_extract(text, r"^[ \t\r\n]*(.)", 1)


def json_kind(text: Column, parsed: Column | None = None) -> Column:
    """One of 'object', 'array', 'string', 'number', 'boolean', 'null', or SQL NULL when the text
    is null or not valid JSON."""
    parsed = parse(text) if parsed is None else parsed
    c = first_char(text)
    return (
        F.when(parsed.isNull(), F.lit(None).cast("string"))
        .when(c == "{", "object")
        .when(c == "[", "array")
        .when(c == '"', "string")
        .when(c.isin("t", "f"), "boolean")
        .when(c == "n", "null")
        .otherwise("number")
    )


def as_object(parsed: Column) -> Column:
    """``map<string,variant>`` of a parsed JSON object; null when it is not an object."""
    return parsed.try_cast(VARIANT_MAP)


def member_kind(value: Column) -> Column:
    """Kind of a VARIANT member value: 'string', 'null', 'object', 'array', 'boolean', 'number';
    SQL NULL when the member is absent."""
    s = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", "string")
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def string_member(parsed: Column, name: str) -> Column:
    """Text of the member ``name`` of a parsed object when that member is a JSON string, else null."""
    member = F.try_variant_get(parsed, f'$["{name}"]', "variant")
    return F.when(F.schema_of_variant(member) == "STRING", member.cast("string"))


def variant_text(value: Column) -> Column:
    """A VARIANT value as text: a string as itself, other scalars in JSON form, objects and arrays
    as JSON text, JSON null as SQL NULL."""
    return value.cast("string")


def to_json_keep_nulls(col: Column) -> Column:
    """JSON text of a struct or map that writes null members instead of dropping them."""
    return F.to_json(col, {"ignoreNullFields": "false"})


def quoted(text: Column) -> Column:
    """A string as a JSON string literal, quotes included (for example ``"12x7"``)."""
    return F.to_json(text.cast("variant"))


def strip_bom(text: Column) -> Column:
    """Removes one leading byte-order mark."""
    return F.regexp_replace(text, "^\ufeff", "")
