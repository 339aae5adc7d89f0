"""Helpers that evaluate expensive column expressions only once, including strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ENVELOPE_SCHEMA = "items array<map<string,variant>>, unparsed string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for filters that reference it.

    Spark pushes a filter below a projection by inlining the projected expressions, which evaluates
    them again. It cannot do this with the output of a generator.
    """
    return df.withColumn(output_col, F.explode_outer(F.array(expr)))


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse the JSON object in ``input_col`` into a map of variants in ``output_col``.

    The map preserves fields as written, including duplicate keys. It is null unless the input is exactly
    one well-formed object. Spark's parser ignores anything after the first value, so the input is wrapped
    in an array and followed by a sentinel, which is the second element only if there is no trailing content.

    Also configures the session to keep the last value of duplicate nested keys, as other JSON parsers do.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(input_col).cast("string")
    envelope = F.concat(
        F.lit('{"items":['), F.col(input_col), F.lit(',{"'), sentinel, F.lit('":0}]}')
    )
    items = F.col("_envelope.items")
    is_valid = (
        F.isnull("_envelope.unparsed")
        & (F.size(items) == 2)
        & F.map_contains_key(F.get(items, 1), sentinel)
    )
    parsed = with_column_no_pushdown(
        df, "_envelope", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn(output_col, F.when(is_valid, F.get(items, 0))).drop(
        "_envelope"
    )
