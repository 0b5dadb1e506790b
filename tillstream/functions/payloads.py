"""Strict parsing of JSON payloads. These expressions never raise on malformed input."""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# JSON has no literals for non-finite numbers, so serialisers write their names, often in quotes.
_QUOTED_NON_FINITE = ('"NaN"', '"Infinity"', '"-Infinity"')

# Producers can't predict this sentinel, so a payload can't close or spoof the envelope that wraps it.
_SENTINEL = f"seal{secrets.token_hex(8)}"

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_PREFIX = "s"

# Maps a value's first character to its JSON type, after strings have been prefixed with _STRING_PREFIX.
_JSON_TYPE_BY_FIRST_CHAR = {
    _STRING_PREFIX: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, or return null if they aren't valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_json_strict(text: Column, schema: StructType | MapType | ArrayType) -> Column:
    """Parse `text` with `schema`, returning null unless it is exactly one well-formed JSON value of that type."""
    is_array = isinstance(schema, ArrayType)
    is_struct = isinstance(schema, StructType)

    def is_sentinel(item: Column) -> Column:
        return (F.get(item, 0) if is_array else item[_SENTINEL]) == _SENTINEL

    def extract_if_valid(parsed: Column) -> Column:
        first, value, last = (F.get(parsed["items"], index) for index in range(3))
        has_sentinels = (
            (F.size(parsed["items"]) == 3) & is_sentinel(first) & is_sentinel(last)
        )
        # On error, reparse with an empty schema to distinguish invalid syntax from a type mismatch.
        well_formed = (
            parsed["error"].isNull()
            | _parse_with_sentinels(text, StructType())["error"].isNull()
        )
        return F.when(
            has_sentinels & well_formed,
            value.dropFields(_SENTINEL) if is_struct else value,
        )

    item_schema = (
        StructType([*schema, StructField(_SENTINEL, StringType())])
        if is_struct
        else schema
    )
    # `transform` binds the parse result to a lambda variable, so it is evaluated once rather than per reference.
    return F.transform(
        F.array(_parse_with_sentinels(text, item_schema)), extract_if_valid
    )[0]


def _parse_with_sentinels(text: Column, schema: DataType) -> Column:
    """Parse `text` between two sentinels in an `items` array; `error` is set on a parse error.

    On its own, `from_json` ignores anything after the first closing brace and continues past a malformed
    string. The envelope forces it to consume all of the text to reach the second sentinel.
    """
    envelope_schema = (
        StructType().add("items", ArrayType(schema)).add("error", StringType())
    )
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}
    sentinel = json.dumps(
        [_SENTINEL] if isinstance(schema, ArrayType) else {_SENTINEL: _SENTINEL}
    )
    return F.from_json(
        F.concat(F.lit(f'{{"items":[{sentinel},'), text, F.lit(f",{sentinel}]}}")),
        envelope_schema,
        options,
    )


def parse_json_array(text: Column) -> Column:
    """Return the array's elements as strings, or null unless `text` is exactly one JSON array."""
    return parse_json_strict(text, ArrayType(StringType()))


def with_member(object_json: Column, name: str, value: Column) -> Column:
    """Append a member to a non-empty JSON object string, overriding any member with the same name."""
    member_and_brace = F.substr(
        F.to_json(F.struct(value.alias(name)), {"ignoreNullFields": "false"}), F.lit(2)
    )
    return F.concat(F.regexp_replace(object_json, r"\}\s*\z", ","), member_and_brace)


def to_wire_schema(schema: StructType) -> StructType:
    """Return the schema used to parse payloads of `schema` before `cast_member` is applied.

    Non-string members are read as variants. A typed read skips values of the wrong type, which would
    keep the earlier value of a duplicate key; with variants the last value is always kept.
    """
    return StructType(
        [
            (
                field
                if field.dataType == StringType()
                else StructField(field.name, VariantType())
            )
            for field in schema
        ]
    )


def cast_member(member: Column, target_type: DataType) -> Column:
    """Cast a member parsed with `to_wire_schema` to `target_type`, or return null on a JSON type mismatch."""
    if isinstance(target_type, StringType):
        return member
    if isinstance(target_type, DoubleType):
        text = F.to_json(member)
        return F.coalesce(
            F.when(~text.startswith('"'), text).try_cast(target_type),
            F.when(text.isin(*_QUOTED_NON_FINITE), member.try_cast(target_type)),
        )
    if isinstance(target_type, IntegralType):
        return F.when(
            F.schema_of_variant(member) == "BIGINT", member.try_cast(target_type)
        )
    if isinstance(target_type, BooleanType):
        return F.when(
            F.schema_of_variant(member) == "BOOLEAN", member.try_cast(target_type)
        )
    raise ValueError(
        f"payload members can't be declared as {target_type.simpleString()}"
    )


def parse_members(text: Column) -> Column:
    """Parse an object of unknown schema into a map with `parse_json_strict`; see `member_name` and `member_type`.

    Every string is prefixed first, since a map of strings can't otherwise distinguish "5" from 5.
    """
    prefixed = F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_PREFIX}$1"')
    return parse_json_strict(prefixed, MapType(StringType(), StringType()))


def deduplicate_members(members: Column) -> Column:
    """Return the (key, value) entries of a parsed map, keeping only the last entry for each key."""
    keys = F.map_keys(members)
    entries = F.map_entries(members)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def member_name(prefixed_name: Column) -> Column:
    return F.substr(prefixed_name, F.lit(len(_STRING_PREFIX) + 1))


def member_type(prefixed_value: Column) -> Column:
    """Return the JSON type of a value parsed by `parse_members`."""
    first_char = F.substring(prefixed_value, 1, 1)
    json_type = F.when(prefixed_value.isNull(), "null")
    for char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(first_char == char, type_name)
    return json_type.otherwise("number")
