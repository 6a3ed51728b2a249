"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Word separators as a regex character class body: space, and tab through carriage return.
WHITESPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the document text as valid UTF-8, or an empty string if it is null."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def row_as_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def uniform(key: str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) per `key` that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2**53
