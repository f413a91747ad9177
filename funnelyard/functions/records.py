"""Strict reading of single CSV and JSON records.

`from_csv` and `from_json` alone are forgiving: they pass stray quotes, ignore trailing text and turn
numbers into strings. These expressions tell such records apart so that a load can refuse them.
"""

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    concat,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    split,
    struct,
    substr,
    transform,
    validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, StringType, StructType

from funnelyard.functions import ColumnOrName, as_column

NUMBER_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"

# Possessive quantifiers keep matching linear, and off the stack, however long a field is.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'{_QUOTED_FIELD_PATTERN}|[^",]*+'
_VALID_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_FIELD_PATTERN}|")++'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE_PATTERN = r"[ \t]*+"
_PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
# For each column type that JSON records may have: the variant's kind, and how a plain value is written.
_JSON_TYPES = {
    StringType(): ("STRING", _PLAIN_STRING_PATTERN),
    BooleanType(): ("BOOLEAN", "true|false"),
}


def is_blank(line: ColumnOrName) -> Column:
    """True for a line of a file that holds nothing but spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def decode_file_content(content: ColumnOrName) -> Column:
    """The bytes of a file as text, without a byte order mark. Invalid UTF-8 stops the job."""
    text = validate_utf8(as_column(content).cast("string"))
    return ltrim(text, lit("\N{BYTE ORDER MARK}"))


def split_csv_records(text: ColumnOrName) -> Column:
    """The non-blank records of a CSV text, header first. A line break inside quotes ends no record."""
    return F.filter(
        regexp_extract_all(text, lit(_RECORD_PATTERN), 0),
        lambda record: ~is_blank(record),
    )


def split_csv_fields(record: ColumnOrName) -> Column:
    """The fields of a CSV record without their quoting; null if a quote is stray or unclosed."""
    record = as_column(record)
    as_written = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_VALID_RECORD_PATTERN), transform(as_written, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def get_field(fields: ColumnOrName, position: int) -> Column:
    """One of a record's fields, counted from 0; null if it is empty or absent."""
    return nullif(get(fields, position), lit(""))


def try_cast_field(text: ColumnOrName, kind: DataType) -> Column:
    """Convert a field, or give null. A plain cast would also take `yes` for a flag and `NaN` for an amount."""
    text = as_column(text)
    if kind == BooleanType():
        return when(lower(text).isin("true", "false"), text.try_cast(kind))
    if kind == DoubleType():
        return when(text.rlike(NUMBER_PATTERN), text.try_cast(kind))
    return text


def is_json_object(line: ColumnOrName) -> Column:
    """True if a line is exactly one standard JSON object.

    The line is parsed as the first element of an array that ends in a seal. Trailing text displaces the
    seal, and as its name is random, no line can forge it.
    """
    seal = f"seal_{uuid.uuid4().hex}"
    sealed = concat(lit("["), line, lit(f',{{"{seal}":true}}]'))
    intact = array(
        *(struct(lit(value).cast("boolean").alias(seal)) for value in (None, True))
    )
    return from_json(
        sealed, f"array<struct<{seal}: boolean>>", _STRICT_JSON_OPTIONS
    ).eqNullSafe(intact)


def get_json_type(value: Column) -> Column:
    """STRING, BOOLEAN, BIGINT and so on for a variant; null for a JSON null or an absent field."""
    return when(~is_variant_null(value), schema_of_variant(value))


def parse_json_record(line: ColumnOrName, schema: StructType) -> Column:
    """A line's `values` by a schema of texts and flags, and the names of the `mistyped` ones; null if malformed.

    Nearly every line has only the expected fields with plain values of the right type. A pattern
    recognizes those; only the rest are read as variants, which cost several times as much. Of a repeated
    field the last counts.
    """
    members = "|".join(
        f'"{re.escape(field.name)}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_JSON_TYPES[field.dataType][1]}|null)'
        for field in schema
    )
    member = f"{_WHITESPACE_PATTERN}(?:{members}){_WHITESPACE_PATTERN}"
    is_plain = as_column(line).rlike(rf"\A\{{{member}(?:,{member})*+\}}\z")
    plain = struct(
        from_json(line, schema).alias("values"),
        array().cast("array<string>").alias("mistyped"),
    )

    def examine(fields: Column, texts: Column) -> Column:
        def is_mistyped(name: str, kind: str) -> Column:
            # A value that no variant can hold, such as an object that repeats a key, shows only as text.
            as_expected = when(
                get_json_type(fields[name]) == kind, fields[name].cast("string")
            )
            return ~texts[name].eqNullSafe(as_expected)

        values = [
            texts[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
        odd = [
            when(is_mistyped(field.name, _JSON_TYPES[field.dataType][0]), field.name)
            for field in schema
        ]
        return struct(
            struct(*values).alias("values"),
            array_compact(array(*odd)).alias("mistyped"),
        )

    def parsed_as(kind: str) -> Column:
        return array(
            from_json(line, ", ".join(f"`{name}` {kind}" for name in schema.names))
        )

    # Passing the parsed line through one-element arrays keeps it from being parsed again for each field.
    examined = zip_with(parsed_as("variant"), parsed_as("string"), examine)[0]
    return when(is_plain, plain).when(is_json_object(line), examined)


def blank_json_strings(line: ColumnOrName) -> Column:
    """A JSON line with its plain string values emptied. Its fields, their kinds and its validity stay the same."""
    up_to_value = r'(?:[^"]++|"(?:[^"\\]++|\\.)*+"\s*+:)*+'
    return regexp_replace(line, rf"\G({up_to_value}){_PLAIN_STRING_PATTERN}", '$1""')
