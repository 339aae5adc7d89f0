"""Helpers for reading variant columns, which preserve the JSON type of every value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from raillake.functions.numbers import JSON_NUMBER

# Prefix for a number escaped as a string. Unicode reserves this noncharacter for internal use.
_NUMBER_MARKER = "\ufdd0#"
# Tokens that a variant preserves verbatim: punctuation, keywords, strings and integers that fit in 64 bits.
_SAFE_JSON_PATTERN = (
    r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]{1,18}+(?![0-9.eE]))*+'
)


def escape_numbers(text: Column) -> Column:
    """Escape JSON numbers that a variant would reformat, such as ``7.50`` or ``1e400``, as prefixed strings."""
    return F.regexp_replace(
        text,
        rf"\G({_SAFE_JSON_PATTERN})({JSON_NUMBER})(?=\s*+[,}}\]])",
        f'$1"{_NUMBER_MARKER}$2"',
    )


def unescape_numbers(text: Column) -> Column:
    """Reverse :func:`escape_numbers` in JSON text or in the text of a single value."""
    unescaped = F.regexp_replace(
        text, f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
    )
    return F.when(text.contains(_NUMBER_MARKER), unescaped).otherwise(text)


def is_json_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string, excluding escaped numbers."""
    return (F.schema_of_variant(value) == "STRING") & ~variant_to_text(
        value
    ).startswith(_NUMBER_MARKER)


def is_json_object(value: Column) -> Column:
    """Check whether a variant holds a JSON object."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def variant_to_text(value: Column) -> Column:
    """Convert a variant to text: strings are unescaped, JSON null becomes null, and other values become JSON."""
    return F.try_variant_get(value, "$", "string")
