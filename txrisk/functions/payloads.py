"""Encode and parse JSON message payloads. Parsing rejects malformed JSON but tolerates missing or mistyped fields."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from txrisk.functions.columns import ColumnOrName, as_column, is_true, reusable

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "problem"}

# The field name is random so that a payload cannot spoof its envelope.
_FRAME_NAME = f"f{secrets.token_hex(12)}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_DIGITS = r"-?\d[\d.eE+-]*+"
_NUMBER = rf"{_DIGITS}|-?Infinity|NaN"
# Matches numbers that Spark may have normalized when parsing them into a string field.
_NORMALIZED_NUMBER = r'(?m)^(?:-?\d+\.\d+(?:E-?\d+)?|0|"-?Infinity")$'
# Infinity literals that Spark accepts but the wire format does not.
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")


def _parse_framed(text: Column, schema: StructType) -> Column:
    """Parse the JSON text inside an envelope: an array holding the payload followed by a sentinel.

    ``from_json`` stops reading after the first value and ignores trailing content. Inside the envelope,
    trailing content makes the array malformed, closes it early or displaces the sentinel.
    """
    element_schema = StructType([*schema, StructField(_FRAME_NAME, BooleanType())])
    envelope_schema = (
        StructType()
        .add(_FRAME_NAME, ArrayType(element_schema))
        .add("problem", StringType())
    )
    envelope_json = concat(
        lit(f'{{"{_FRAME_NAME}":['), text, lit(f',{{"{_FRAME_NAME}":true}}]}}')
    )
    return from_json(envelope_json, envelope_schema, _JSON_OPTIONS)


def _decode_utf8(payload: ColumnOrName) -> Column:
    return try_validate_utf8(as_column(payload).cast("string"))


def _extract_fields(parsed: ColumnOrName) -> Column:
    return get(as_column(parsed)[_FRAME_NAME], 0)


def _field_names_of_type(schema: StructType, data_type: DataType) -> list[str]:
    return [field.name for field in schema if field.dataType == data_type]


@reusable
def parse_payload(payload: ColumnOrName, schema: StructType) -> Column:
    """Parse UTF-8 JSON bytes into an intermediate struct for :func:`payload_record` and :func:`is_mistyped`."""
    return _parse_framed(_decode_utf8(payload), schema)


@reusable
def parse_spelling(
    payload: ColumnOrName, parsed: ColumnOrName, schema: StructType
) -> Column:
    """Reparse the fields as strings to recover the original numeric literals.

    Returns null except for the few payloads whose literals may have been altered. Spark normalizes a number
    when it reads it as a string, so unquoted numbers are quoted first.
    """
    raw_json = as_column(payload).cast("string")
    string_values = concat_ws(
        "\n",
        *(
            _extract_fields(parsed)[name]
            for name in _field_names_of_type(schema, StringType())
        ),
    )
    needs_reparse = (
        string_values.rlike(_NORMALIZED_NUMBER)
        | raw_json.contains("INF")
        | raw_json.contains("+Inf")
    )
    quoted_json = regexp_replace(
        raw_json, rf'\G((?:{_STRING}|(?!{_NUMBER})[^"])*+)({_NUMBER})', '$1"$2"'
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*schema.names, "problem")]
    )
    return when(
        needs_reparse,
        from_json(
            quoted_json,
            string_schema,
            _JSON_OPTIONS | {"allowNonNumericNumbers": "false"},
        ),
    )


@reusable
def payload_record(
    payload: ColumnOrName,
    parsed: ColumnOrName,
    spelling: ColumnOrName,
    schema: StructType,
) -> Column:
    """Return the payload's fields as a struct, or null if the payload is not exactly one well-formed JSON object.

    Missing and mistyped fields become null without affecting the others. Spark marks both type mismatches and
    syntax errors as corrupt records, so those few payloads are reparsed without typed fields to tell them apart.
    """
    parsed, spelling = as_column(parsed), as_column(spelling)
    values = {name: _extract_fields(parsed)[name] for name in schema.names}
    for name in _field_names_of_type(schema, StringType()):
        values[name] = when(
            spelling[name].rlike(rf"\A{_DIGITS}\z"), spelling[name]
        ).otherwise(values[name])
    for name in _field_names_of_type(schema, DoubleType()):
        values[name] = when(
            ~is_true(spelling[name].isin(*_NONSTANDARD_INFINITIES)), values[name]
        )

    untyped = _parse_framed(
        _decode_utf8(payload), StructType().add("any", StringType())
    )
    has_valid_syntax = (
        parsed["problem"].isNull() | untyped["problem"].isNull()
    ) & spelling["problem"].isNull()
    is_single_object = (
        _extract_fields(parsed).isNotNull() & get(parsed[_FRAME_NAME], 1)[_FRAME_NAME]
    )
    return when(
        is_single_object & has_valid_syntax,
        struct(*(value.alias(name) for name, value in values.items())),
    )


@reusable
def is_mistyped(
    parsed: ColumnOrName, spelling: ColumnOrName, schema: StructType
) -> Column:
    """Check whether a well-formed payload has a type mismatch in a numeric field, such as the string ``"12.5"``."""
    has_type_mismatch = as_column(parsed)["problem"].isNotNull()
    for name in _field_names_of_type(schema, DoubleType()):
        has_type_mismatch |= is_true(
            as_column(spelling)[name].isin(*_NONSTANDARD_INFINITIES)
        )
    return has_type_mismatch


def is_blank(payload: ColumnOrName) -> Column:
    """Check whether the payload is null, empty or only whitespace."""
    return ~is_true(as_column(payload).cast("string").rlike(r"\S"))


def encode_payload(*fields: ColumnOrName) -> Column:
    """Serialize the fields as a UTF-8 JSON object, preserving field order and including nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
