"""Type-strict reading of JSON text through Spark's VARIANT type.

Bodies arrive as raw text from remote services. ``parse`` turns bad text into null, and
``schema_of_variant`` exposes the JSON type of a member, so checks such as "the number 0, not the
string 0" stay exact. Each check looks its member up as few times as it can: Spark evaluates every
mention of a member anew.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_END = "end of text"
_FALSY = r'^(null|false|""|-?0(\.0*)?([eE].*)?)$'  # as JSON text


def parse(text: Column) -> Column:
    """VARIANT of the text, or null when it is not exactly one JSON value.

    The parser stops after the first value, so the text is read as the first of two array elements: the
    second is only found in its place when nothing but white space follows the value.
    """
    pair = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))))
    # Through an array, so that the text is parsed once and callers' expressions stay small.
    whole = F.filter(pair, lambda v: F.try_variant_get(v, "$[1]", "string") == _END)
    return F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant")


def member(v: Column, name: str) -> Column:
    """A top-level member as VARIANT (null when missing or when ``v`` is not an object)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT: object, array, string, number, boolean or null; SQL null if absent."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(~F.schema_of_variant(v).rlike("^(OBJECT|ARRAY|STRING$|BOOLEAN$|VOID$)"), F.lit(False))


def string_member(v: Column, name: str) -> Column:
    """A member's value when it is a JSON string, else null."""
    return string_value(member(v, name))


def string_value(m: Column) -> Column:
    """The text of a VARIANT that is a JSON string, else null."""
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def number_equals(v: Column, name: str, value: float) -> Column:
    """True when the member is a JSON number equal to ``value`` (strings never match)."""
    m = member(v, name)
    return F.coalesce(is_number(m) & (F.try_variant_get(m, "$", "double") == value), F.lit(False))


def is_true(v: Column, name: str) -> Column:
    """True when the member is the boolean true (the string "true" is not)."""
    m = member(v, name)
    return F.coalesce((F.schema_of_variant(m) == "BOOLEAN") & F.try_variant_get(m, "$", "boolean"), F.lit(False))


def truthy(v: Column, name: str) -> Column:
    """JavaScript truthiness of a member: missing, null, false, 0 and the empty string are falsy."""
    return F.coalesce(~F.to_json(member(v, name)).rlike(_FALSY), F.lit(False))


def truthy_string(v: Column, name: str) -> Column:
    """A member's string value when it is a non-empty JSON string, else null."""
    s = string_member(v, name)
    return F.when(s != "", s)


def as_json_text(v: Column) -> Column:
    """JSON text of a VARIANT member, null when missing."""
    return F.when(v.isNotNull(), F.to_json(v))


def minify(text: Column) -> Column:
    """Remove insignificant white space outside string literals; keys keep their order, numbers their spelling."""
    return F.regexp_replace(text, r'("(?:[^"\\]++|\\.)*+")|[ \t\n\r]+', "$1")
