"""Decoding and encoding of event payloads.

A payload is a UTF-8 JSON object carrying the event fields.  Decoding uses a
declared schema, never inference: absent, null or mistyped fields are null, a
JSON number in a string field becomes its text as sent, unknown fields are ignored.
A value that is null, empty, not UTF-8, not JSON or not a JSON object decodes
to all-null fields, so that such records stay visible as rows when wanted.

Nearly all payloads hold only texts, nulls and flags.  One regular expression
recognizes them as valid, and from_json reads them exactly.  Only the others take
the slower way that tells types apart, since from_json turns any value into text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.functions.schema import EVENT_FIELDS, EVENT_SCHEMA

NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"


def payload_text(value: Column | str = "value") -> Column:
    """The payload as text; binary values are read as UTF-8."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


_SPACE = r"[ \t\n\r]*+"
_TEXT = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+"'
# Everything up to the next number that is not inside a text, and that number.
_UP_TO_NUMBER = r'(?s)\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def is_plain(text: Column, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """True when the text is a JSON object of texts, nulls and flags, with no flag in a string field of the schema."""
    strings = "|".join(f.name for f in schema.fields if isinstance(f.dataType, T.StringType))
    flag = rf'"(?!(?:{strings})")\w++"{_SPACE}:{_SPACE}(?:true|false)'
    pair = f"(?:{_TEXT}{_SPACE}:{_SPACE}(?:{_TEXT}|null)|{flag})"
    whole = rf"\A{_SPACE}\{{{_SPACE}(?:{pair}{_SPACE}(?:,{_SPACE}{pair}{_SPACE})*+)?+\}}{_SPACE}\z"
    return F.coalesce(F.is_valid_utf8(text) & text.rlike(whole), F.lit(False))


def is_one_document(text: Column) -> Column:
    """True when the text is one JSON document with nothing before or after it.

    Put into an array it must be the only element, and put into an object the only value: each test overlooks what
    follows the bracket that closes it.
    """
    alone = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & (F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1))
    return F.coalesce(F.is_valid_utf8(text) & alone, F.lit(False))


def _is_other_object(text: Column) -> Column:
    fields = F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return is_one_document(text) & fields.isNotNull()


def is_json_object(text: Column) -> Column:
    """True when the text is valid UTF-8 holding one complete JSON object, with double quotes."""
    return F.when(is_plain(text), True).otherwise(_is_other_object(text))


def quoted_numbers(text: Column) -> Column:
    """JSON with every number as a text of the same characters."""
    return F.regexp_replace(text, _UP_TO_NUMBER, '$1"$2"')


def payload_problem(value: Column | str = "value") -> Column:
    """Why a payload cannot be decoded into an event, or null when it can.

    ``null_value``: no value; ``not_json``: empty, not UTF-8 or not one complete
    JSON document; ``not_object``: valid JSON whose top level is not an object.
    """
    raw = F.col(value) if isinstance(value, str) else value
    text = payload_text(raw)
    valid_json = is_one_document(text) & F.try_parse_json(text).isNotNull()
    return (F.when(raw.isNull(), F.lit(NULL_VALUE))
            .when(is_json_object(text), F.lit(None).cast("string"))
            .when(valid_json, F.lit(NOT_OBJECT))
            .otherwise(F.lit(NOT_JSON)))


def decode_event(text: Column, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """Struct of the event fields, all null unless the text is a JSON object."""
    return F.when(is_json_object(text), decode_object(text, schema))


def _decoded_exactly(text: Column, schema: T.StructType) -> Column:
    """An array of one struct: the event fields, with only texts and numbers in string fields."""
    typed = T.StructType([T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType) for f in schema.fields])

    def only_texts(fields: Column) -> Column:
        return F.struct(*[
            (F.when(F.schema_of_variant(fields[f.name]) == "STRING", F.try_variant_get(fields[f.name], "$", "string"))
             if isinstance(f.dataType, T.StringType) else fields[f.name]).alias(f.name) for f in schema.fields])

    return F.transform(F.array(F.from_json(quoted_numbers(text), typed)), only_texts)


def decode_object(text: Column, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """Struct of the event fields of text already known to hold a JSON object."""
    return F.when(is_plain(text, schema), F.from_json(text, schema)).otherwise(_decoded_exactly(text, schema)[0])


def decode_if_object(text: Column, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """An array of one struct of the event fields, or null unless the text is a JSON object.

    ``inline`` turns it into rows, which skips other texts and decodes the rest after a single test of each.
    """
    return (F.when(is_plain(text, schema), F.array(F.from_json(text, schema)))
            .when(_is_other_object(text), _decoded_exactly(text, schema)))


def event_fields(struct_col: str, fields: list[str] = EVENT_FIELDS) -> list[Column]:
    return [F.col(f"{struct_col}.{name}").alias(name) for name in fields]


def encode_event(fields: list[str]) -> Column:
    """UTF-8 JSON object of ``fields`` with explicit nulls, as bytes."""
    payload = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return F.encode(payload, "UTF-8")


def encode_key(col: str = "tenant_id") -> Column:
    """Record key: the column as UTF-8 bytes, or null when it is null or empty."""
    return F.encode(F.nullif(F.col(col), F.lit("")), "UTF-8")
