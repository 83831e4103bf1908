"""Strict validation and parsing of CSV lines and their field values.

Spark's CSV parser is fast but permissive. It cannot distinguish a short line from a malformed one, ignores unclosed
quotes, and accepts " 7" and "7f" as numbers. Each line is therefore validated here and parsed only if it passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    from_csv,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from stormledger.functions.text import is_full_match

# Spark options for RFC 4180 quoting. By default, Spark treats backslashes and NUL characters as escapes.
QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Required format for each column type. Strings are unconstrained.
VALUE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "timestamp": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)",
}

# Fast path: values matching these patterns need no cast to check for overflow or invalid dates.
_PLAIN_PATTERNS = {
    "string": r'[^,"]*+',
    "bigint": r"\d{0,18}+",
    "double": r"(?:\d++(?:\.\d++)?+)?+",
    "timestamp": "",
}

# A field is quoted only if it starts with a quote. Inside it, a literal quote is escaped by doubling.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'


def rejection_reason(line: Column, schema: StructType) -> Column:
    """Return why the line fails validation against `schema`, or null if valid. Missing trailing fields are allowed.

    Reasons are checked in this order: 'empty', 'unclosed_quote', 'too_many_fields', 'bad_value'.
    Nearly all lines match a single fast-path regex; only the rest are split into fields.
    """
    return (
        when(line == "", "empty")
        .when(_is_plain_record(line, schema), None)
        .when(has_unclosed_quote(line), "unclosed_quote")
        .when(size(split_fields(line)) > len(schema), "too_many_fields")
        .when(first_invalid_column(line, schema).isNotNull(), "bad_value")
    )


def first_invalid_column(line: Column, schema: StructType) -> Column:
    """Return the name of the first column whose value is invalid for its type, or null if all are valid."""

    def is_invalid(text: Column, type_name: Column) -> Column:
        return (text != "") & ~coalesce(
            *(
                when(type_name == name, is_valid_for_type(text, name))
                for name in VALUE_PATTERNS
            )
        )

    invalid_flags = zip_with(
        split_fields(line), lit(_get_type_names(schema)), is_invalid
    )
    return get(lit(schema.names), array_position(invalid_flags, True).cast("int") - 1)


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a line that has no `rejection_reason` into a struct. Empty and missing fields become null."""
    return from_csv(line, schema.toDDL(), QUOTING)


def is_valid_for_type(text: Column, type_name: str) -> Column:
    """Check that the text is well-formed and in range for the type. Timestamps must be a valid date and time."""
    is_well_formed = is_full_match(text, VALUE_PATTERNS[type_name])
    return when(is_well_formed, text.try_cast(type_name).isNotNull()).otherwise(False)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field."""
    return line.contains('"') & ~is_full_match(line, rf"{_FIELD}(?:,{_FIELD})*+")


def split_raw_fields(line: Column) -> Column:
    """Split the line into an array of fields, preserving quotes. Lines without quotes use a simple comma split."""
    return when(line.contains('"'), _match_fields(line)).otherwise(split(line, ","))


def split_fields(line: Column) -> Column:
    """Split the line like `split_raw_fields`, then unquote each field."""
    return when(line.contains('"'), transform(_match_fields(line), _unquote)).otherwise(
        split(line, ",")
    )


def _match_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"))


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(
        is_full_match(field, _QUOTED), replace(content, lit('""'), lit('"'))
    ).otherwise(field)


def _is_plain_record(line: Column, schema: StructType) -> Column:
    unquoted_patterns = [_PLAIN_PATTERNS[name] for name in _get_type_names(schema)]
    optionally_quoted_patterns = [
        f'(?>"{pattern}"|{pattern})' for pattern in unquoted_patterns
    ]
    return is_full_match(
        line, f"{','.join(unquoted_patterns)}|{','.join(optionally_quoted_patterns)}"
    )


def _get_type_names(schema: StructType) -> list[str]:
    type_names = [field.dataType.simpleString() for field in schema]
    if unsupported := set(type_names) - set(_PLAIN_PATTERNS):
        raise ValueError(
            f"CSV columns must be {', '.join(_PLAIN_PATTERNS)}; got {', '.join(sorted(unsupported))}."
        )
    return type_names
