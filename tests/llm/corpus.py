"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ("ka", "lo", "mi", "su", "te", "ra")
INTERNAL_COLUMN_NAMES = (
    *"row key size shard slot score tokens draw probability keep_id text_sha256".split(),
    *"component_id piece length offset node digest wanted fold weight total_before".split(),
    "dotted.name",
)


def generate_text(
    rng: Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a text of `num_words` random words, each with two to four syllables."""
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


LONG_TEXT = generate_text(Random(0), 120_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, None, 0),
    (3, " \t\r\n", "en", "web", 4),
    (4, "12 345 !?", "de", "books", 9),
    (5, "one repeated row of text", "en", "web", 24),
    (5, "one repeated row of text", "en", "web", 24),
    (6, "one  repeated\nrow of text", "en", None, 25),
    (7, LONG_TEXT, "fi", "books", len(LONG_TEXT)),
    (8, "x" * 70_000, None, "web", 70_000),
    (-9, "Größe 東京 \U0001f600 <|endoftext|> nul\0", "de", "web", 29),
    (None, "a text without an id", "en", "books", 20),
]


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))
