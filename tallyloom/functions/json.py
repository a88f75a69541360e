"""Strict JSON parsing and null-preserving JSON serialization.

`from_json` alone is too permissive for validation: it coerces numbers to strings, a single object
to an array and a missing key to null, and it ignores any content after the first value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tallyloom.functions.numbers import parse_integer

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def _listed(item: str) -> str:
    return rf"{_WHITESPACE}(?:{item}{_WHITESPACE}(?:,{_WHITESPACE}{item}{_WHITESPACE})*+)?+"


_RECORD = (
    r"\{" + _listed(rf"{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_NUMBER}|null)") + r"\}"
)
_RECORDS_BODY = rf"\A{_WHITESPACE}\[{_listed(_RECORD)}\]{_WHITESPACE}\z"


def parse_strict_object(text: Column, keys: Sequence[str]) -> Column:
    """Extract `keys` as variants, or return null if the text is not exactly one JSON object.

    A field is SQL null only if its key is missing. The text is parsed between two sentinel objects
    containing its hash, so trailing content either breaks the syntax or shifts the second sentinel.
    """
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)
    schema = f"items array<struct<{fields_ddl}, _seal: int>>, _corrupt_record string"
    text_hash = F.hash(text)
    sentinel = concat(lit('{"_seal":'), text_hash.cast("string"), lit("}"))
    wrapped = concat(
        lit('{"items":['), concat_ws(",", sentinel, text, sentinel), lit("]}")
    )

    def unwrap(parsed: Column) -> Column:
        first, last = (get(parsed["items"], index)["_seal"] for index in (0, 2))
        is_valid = (
            parsed["_corrupt_record"].isNull() & (first == text_hash) & (last == first)
        )
        return when(is_valid, get(parsed["items"], 1))

    return transform(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap)[0]


def parse_flat_object(text: Column, schema: str) -> Column:
    """Parse a single JSON object with no nesting or type errors, as a fast path.

    A null result only means the caller must fall back to `parse_strict_object`, which is three
    times slower. String fields accept any value as its JSON text, so check them with
    `is_unambiguous_string`.
    """
    parsed = from_json(text, f"{schema}, _corrupt_record string", _STRICT_JSON_OPTIONS)
    valid_records = F.filter(
        array(parsed), lambda value: value["_corrupt_record"].isNull()
    )
    ends_at_first_closing_brace = (
        concat(substring_index(text, "}", 1), lit("}")) == text
    )
    return when(
        text.startswith("{") & ends_at_first_closing_brace, get(valid_records, 0)
    )


def is_unambiguous_string(field: Column) -> Column:
    """Check that a `parse_flat_object` string field cannot have been coerced from another type."""
    return (
        (F.ascii(field) > ord("9"))
        & ~field.startswith("[")
        & ~field.isin("true", "false")
    )


def as_string(value: Column) -> Column:
    """Extract a JSON string from a variant, or return null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Extract a quoted or unquoted 64-bit integer, or return null for other values like `1.0`."""
    unquoted = when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
    return coalesce(unquoted, parse_integer(as_string(value)))


def as_number(value: Column) -> Column:
    """Extract a JSON number as a double, or return null for other values like `"1"` or `true`."""
    not_string_or_bool = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(not_string_or_bool, value.try_cast("double"))


def is_records_body(body: Column) -> Column:
    """Check for a JSON array, possibly empty, of objects containing only numbers and nulls."""
    return coalesce(body.rlike(_RECORDS_BODY), lit(False))


def parse_records(body: Column, field_names: Sequence[str]) -> Column:
    """Parse a body into an array of structs, or return null if it fails `is_records_body`."""
    return when(is_records_body(body), parse_validated_records(body, field_names))


def parse_validated_records(body: Column, field_names: Sequence[str]) -> Column:
    """Like `parse_records`, but for a body that has already been validated."""
    record_schema = StructType(
        [StructField(name, DoubleType()) for name in field_names]
    )
    return from_json(body, ArrayType(record_schema))


def to_json_string(value: Column) -> Column:
    """Serialize a struct or array to JSON, preserving column order and null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
