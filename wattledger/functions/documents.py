"""JSON parsing that rejects invalid syntax but tolerates schema mismatches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    explode_outer,
    get_json_object,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
ESCAPED_SURROGATE_PAIR_PATTERN = r"\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}"

# Randomly generated so that it cannot collide with the contents of an input document.
SENTINEL = uuid.uuid4().hex


def with_parsed_json(df: DataFrame, json_text: Column | str, schema: str) -> DataFrame:
    """Add a `document` column containing `json_text` parsed with `schema`.

    The document is null unless the text is exactly one valid JSON value of the schema's top-level
    type. A nested value of the wrong type becomes null without affecting its siblings.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the text
    # in an array and require the sentinel to be the second element. The explode prevents
    # downstream filters from re-evaluating the parse.
    envelope = try_parse_json(concat(lit("["), json_text, lit(f',"{SENTINEL}"]')))
    is_single_value = try_variant_get("_envelope", "$[1]", "string") == SENTINEL
    return (
        df.withColumn("_envelope", explode_outer(array(envelope)))
        .withColumn(
            "document",
            when(is_single_value, try_variant_get("_envelope", "$[0]", schema)),
        )
        .drop("_envelope")
    )


def extract_variant_string(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def quote_numbers(json_text: Column | str) -> Column:
    """Quote every number in valid JSON so that parsing preserves literals such as `1.50`."""
    return regexp_replace(json_text, STRING_OR_NUMBER_PATTERN, '"$1$2"')


def unescape_surrogates(json_text: Column) -> Column:
    """Decode escaped surrogate pairs (characters above U+FFFF) in JSON written by Spark."""

    def decode_token(token: Column) -> Column:
        character = get_json_object(concat(lit('["'), token, lit('"]')), "$[0]")
        return when(token.rlike(ESCAPED_SURROGATE_PAIR_PATTERN), character).otherwise(
            token
        )

    tokens = regexp_extract_all(
        json_text, lit(rf"{ESCAPED_SURROGATE_PAIR_PATTERN}|\\.|[^\\]+"), 0
    )
    unescaped = array_join(transform(tokens, decode_token), "")
    return when(json_text.contains("\\uD"), unescaped).otherwise(json_text)
