"""Strict JSON field access over VARIANT values.

Records are parsed once into a VARIANT and each field is read with an exact JSON type check:
a string field accepts only JSON strings and an integer field only JSON integers, so ``"5"``
is not the number 5 and ``5`` is not the text "5". Field names are matched exactly, including
names that contain dots such as ``id.resp_h``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType

# VARIANT type names that hold a JSON integer (Spark stores 1.0 as a DECIMAL, not an integer).
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_object(text: Column) -> Column:
    """The text as a VARIANT when it is one well-formed JSON object, else NULL.

    The first non-blank character must be ``{`` and nothing may follow the object. The parser
    ignores what follows a value, so the text is parsed as the first of exactly two elements of
    an array; the second is a hash of the text, which no text can end with by itself. Arrays, scalars, truncated text, invalid UTF-8 and NULL all give NULL.
    """
    usable = text.rlike(r"\A[ \t\r\n]*\{") & F.is_valid_utf8(text)
    end = F.xxhash64(text)
    pair = F.when(usable, F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]"))))
    alone = (F.try_variant_get(pair, "$[1]", "bigint") == end) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def field(obj: Column, name: str) -> Column:
    """The raw VARIANT value of a top-level field (NULL when absent)."""
    return F.try_variant_get(obj, _path(name), "variant")


def json_kind(value: Column) -> Column:
    """The JSON type of a VARIANT value as Spark names it (STRING, BIGINT, OBJECT<...>, ...)."""
    return F.schema_of_variant(value)


def string_field(obj: Column, name: str) -> Column:
    """A field that is a JSON string, taken exactly; NULL when absent or of another type."""
    value = field(obj, name)
    return F.when(json_kind(value) == "STRING", F.variant_get(value, "$", "string"))


def integer_field(obj: Column, name: str) -> Column:
    """A field that is a JSON integer that fits a long; NULL otherwise (strings, decimals, null)."""
    value = field(obj, name)
    return F.when(json_kind(value).isin(*INTEGER_KINDS), F.variant_get(value, "$", "bigint"))


def digit_text_or_integer(obj: Column, name: str) -> Column:
    """A field given either as a JSON integer or as a JSON string of ASCII digits, as a long."""
    value = field(obj, name)
    kind = json_kind(value)
    as_text = F.variant_get(value, "$", "string")
    return (F.when(kind.isin(*INTEGER_KINDS), F.variant_get(value, "$", "bigint"))
             .when((kind == "STRING") & as_text.rlike(r"\A[0-9]+\z"), as_text.try_cast("bigint")))


def typed_field(obj: Column, name: str, data_type: DataType) -> Column:
    """Read a field by the type declared for it in a decoding schema."""
    if isinstance(data_type, StringType):
        return string_field(obj, name)
    if isinstance(data_type, LongType):
        return integer_field(obj, name)
    raise ValueError(f"unsupported JSON field type {data_type!r} for {name!r}")
