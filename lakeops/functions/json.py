"""Strict JSON parsing and run-time JSON type names on variant columns.

``try_parse_json`` stops after the first JSON value, so '{"a":1} x' would
parse. A record is accepted only if it is exactly one value: wrapped as
``[src]`` it must be a one-element array, and wrapped as ``{"k":src}`` it
must still parse (together these reject any trailing text). Duplicate keys
are rejected by the parser itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS_THEN_BRACE = r"^[ \t\n\r]*\{"

# All that stands between two numbers of one kind: strings, other text without digits, and numbers of other kinds.
_STRING_OR_OTHER = r'"(?:[^"\\]++|\\.)*+"|[^"0-9]++'
_BEFORE_FRACTION = rf"(?s)\G(?<before>(?:{_STRING_OR_OTHER}|[0-9]++(?:\.[0-9]++)?+[eE][+-]?+[0-9]++|[0-9]++(?!\.))*+)"
_BEFORE_INTEGER = rf"(?s)\G(?<before>(?:{_STRING_OR_OTHER}|[0-9]++[.eE][0-9.eE+-]*+)*+)"


def parse_wrapped(src: Column) -> Column:
    """``src`` parsed as the element of an array and as the member of an object, from which ``sole_object`` takes it."""
    return F.struct(
        F.try_parse_json(F.concat(F.lit("["), src, F.lit("]"))).alias("array"),
        F.try_parse_json(F.concat(F.lit('{"k":'), src, F.lit("}"))).alias("member"),
    )


def sole_object(src: Column, wrapped: Column) -> Column:
    """The parsed variant if ``src`` is exactly one JSON object (RFC 8259), else NULL."""
    array = wrapped["array"]
    ok = (
        src.rlike(_WS_THEN_BRACE)
        & array.isNotNull()
        & wrapped["member"].isNotNull()
        & F.try_variant_get(array, "$[1]", "variant").isNull()
    )
    return F.when(ok, F.try_variant_get(array, "$[0]", "variant"))


def strict_object(src: Column) -> Column:
    """``sole_object`` in one expression."""
    return sole_object(src, parse_wrapped(src))


def with_plain_numbers(src: Column) -> Column:
    """Valid JSON text with each integer replaced by 1 and each number with a fraction only by 0.5.

    A parsed number no longer tells how it was written: 1.0 becomes an integer, and an integer of 40 digits a
    double. The replaced ones keep their kind, so ``json_type_name`` is right for every value of this text.
    """
    fractions = F.regexp_replace(src, F.lit(_BEFORE_FRACTION + r"[0-9]++\.[0-9]++"), F.lit("${before}0.5"))
    return F.regexp_replace(fractions, F.lit(_BEFORE_INTEGER + r"[0-9]++"), F.lit("${before}1"))


def as_object(v: Column) -> Column:
    """Members of an object as map<string, variant>; NULL for any other value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """Elements of an array as array<variant>; NULL for any other value."""
    return F.try_variant_get(v, "$", "array<variant>")


def json_type_name(v: Column) -> Column:
    """OBJECT, ARRAY, VARCHAR, INTEGER, DECIMAL, DOUBLE, BOOLEAN or NULL_VALUE.

    Integers are numbers without fraction or exponent (BIGINT or a scale-0
    decimal), DECIMAL has a fraction only, DOUBLE has an exponent. To name
    numbers as they were written, parse the text ``with_plain_numbers``.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(as_object(v).isNotNull(), F.lit("OBJECT"))
        .when(as_array(v).isNotNull(), F.lit("ARRAY"))
        .when(F.is_variant_null(v), F.lit("NULL_VALUE"))
        .when(s == "STRING", F.lit("VARCHAR"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("INTEGER"))
        .when(s.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("INTEGER"))
        .when(s.startswith("DECIMAL"), F.lit("DECIMAL"))
        .when(s.isin("DOUBLE", "FLOAT"), F.lit("DOUBLE"))
        .when(s == "BOOLEAN", F.lit("BOOLEAN"))
        .otherwise(s)
    )


def is_json_number(v: Column) -> Column:
    return json_type_name(v).isin("INTEGER", "DECIMAL", "DOUBLE")


def is_json_text(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"
