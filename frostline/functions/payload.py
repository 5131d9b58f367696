"""The reading payload codec: JSON text in binary message values.

A message value is the UTF-8 bytes of one JSON object with the five reading
fields. Decoding is permissive: a payload that cannot be read as one JSON
object (null, empty, not UTF-8, truncated, an array, the text ``null``)
decodes to a row of five nulls, a field of the wrong type becomes null on its
own, names are case-sensitive and extra fields are ignored. Encoding writes
every field, nulls included, so decoding inverts it exactly.

All of it is built from Spark's own JSON expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostline.schema import READING_COLUMNS, READING_SCHEMA

CORRUPT = "_corrupt_record"
# Strict JSON apart from NaN and infinities: no single-quoted strings.
_CORRUPT_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
_TYPED_SCHEMA = T.StructType(READING_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
# Parsing against no fields at all flags only malformed text, never a field of the wrong type.
_SHAPE_SCHEMA = T.StructType([T.StructField(CORRUPT, T.StringType())])
_JSON_SPACE = " \t\r\n"

NULL_PAYLOAD = "null_payload"
NOT_UTF8 = "not_utf8"
NOT_JSON_OBJECT = "not_json_object"


def payload_text(value: Column) -> Column:
    """The payload bytes as text; invalid UTF-8 is detected separately."""
    return value.cast("string")


def _nothing_follows(text: Column, trimmed: Column) -> Column:
    """Whether a text that starts with a JSON object ends with it.

    Spark's parser stops after the first object. If the only closing brace is
    the last character, nothing can follow; otherwise the text must also parse
    as the one element of an array and as the value of a field.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    valued = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), _SHAPE_SCHEMA, _CORRUPT_OPTIONS)
    alone = (F.size(listed) == 1) & valued[CORRUPT].isNull()
    return F.when(F.instr(trimmed, "}") == F.length(trimmed), F.lit(True)).otherwise(F.coalesce(alone, F.lit(False)))


def _is_one_object(text: Column, typed: Column) -> Column:
    trimmed = F.trim(text, F.lit(_JSON_SPACE))
    shape_ok = F.from_json(text, _SHAPE_SCHEMA, _CORRUPT_OPTIONS)[CORRUPT].isNull()
    braces = trimmed.startswith(F.lit("{")) & trimmed.endswith(F.lit("}"))
    # The typed parse flags wrong-typed fields too; only then is the shape-only parse needed.
    parsed_ok = F.when(typed.isNull(), F.lit(False)).when(
        typed[CORRUPT].isNull(), F.lit(True)
    ).otherwise(shape_ok)
    return braces & parsed_ok & _nothing_follows(text, trimmed)


def payload_problem(value: Column) -> Column:
    """Why a payload is not one JSON object (a reason string), or null when it is."""
    text = payload_text(value)
    typed = F.from_json(text, _TYPED_SCHEMA, _CORRUPT_OPTIONS)
    return (
        F.when(value.isNull(), F.lit(NULL_PAYLOAD))
        .when(~F.is_valid_utf8(text), F.lit(NOT_UTF8))
        .when(~_is_one_object(text, typed), F.lit(NOT_JSON_OBJECT))
    )


def decode_payload(value: Column) -> Column:
    """The five reading fields of a payload as a struct; all fields null for a bad payload."""
    text = payload_text(value)
    typed = F.from_json(text, _TYPED_SCHEMA, _CORRUPT_OPTIONS)
    good = value.isNotNull() & F.is_valid_utf8(text) & _is_one_object(text, typed)
    raw_value = typed["value"]
    # Spark reads the strings "NaN" and "Infinity" as numbers; only unquoted ones are numbers here.
    quoted_special = (F.isnan(raw_value) | (F.abs(raw_value) == F.lit(float("inf")))) & text.rlike(
        r'"value"\s*:\s*"'
    )
    fields = [
        F.when(good, typed[c]).alias(c) if c != "value"
        else F.when(good & ~F.coalesce(quoted_special, F.lit(False)), raw_value).alias(c)
        for c in READING_COLUMNS
    ]
    return F.struct(*fields)


def decoded_columns(value: Column) -> list[Column]:
    """The decoded payload as five top-level columns, ready for ``select``."""
    decoded = decode_payload(value)
    return [decoded[c].alias(c) for c in READING_COLUMNS]


def payload_fields(value: Column) -> Column:
    """The top-level fields of a payload that is one JSON object, as ``kind:name`` texts, each once.

    Kinds are string, number, boolean, null, object and array. Every string of
    the payload, names included, is marked with an ``s`` before parsing, which
    tells a string from other values with the same text afterwards.
    """
    marked = F.regexp_replace(payload_text(value), r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"', '"s$1"')
    fields = F.map_entries(F.from_json(marked, "map<string,string>", {"allowSingleQuotes": "false"}))

    def kind_and_name(field: Column) -> Column:
        raw = field["value"]
        kind = (
            F.when(raw.isNull(), "null")
            .when(raw.startswith("s"), "string")
            .when(raw.startswith("{"), "object")
            .when(raw.startswith("["), "array")
            .when(raw.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.concat(kind, F.lit(":"), F.substring(field["key"], 2, 2**31 - 1))

    return F.array_distinct(F.transform(fields, kind_and_name))


def encode_reading(*columns: str) -> Column:
    """One JSON object per row as UTF-8 bytes, writing nulls as JSON nulls."""
    names = list(columns) or READING_COLUMNS
    text = F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})
    if "value" in names:
        # Spark quotes NaN and infinities; write them as bare JSON-extension numbers instead.
        special = F.isnan("value") | (F.abs("value") == F.lit(float("inf")))
        text = F.when(
            F.coalesce(special, F.lit(False)),
            F.regexp_replace(text, r'"value":"(NaN|Infinity|-Infinity)"', '"value":$1'),
        ).otherwise(text)
    return text.cast("binary")
