"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. All but the last only filter rows and
preserve every input column, including extra ones. No stage truncates long texts, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattledger.llm import mixing
from wattledger.llm.exact_dedup import drop_exact_duplicates
from wattledger.llm.jaccard_join import drop_near_duplicates
from wattledger.llm.language_id import fit_language_model, filter_by_language
from wattledger.llm.packing import build_sequences, split_into_pieces, pack_pieces
from wattledger.llm.queries import read_table
from wattledger.llm.tokenization import (
    MODEL_TOKENIZER,
    MULTILINGUAL_TOKENIZER,
    TokenizerFile,
)
from wattledger.session import apply_defaults, materialised, create_session_builder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled rows and drop texts with no confident prediction.

    Texts that are null or contain no letters are dropped. Rows are not dropped for having a null
    `lang` or for being duplicates.
    """
    apply_defaults(spark)
    return filter_by_language(
        docs, fit_language_model(docs, TokenizerFile.read(MULTILINGUAL_TOKENIZER))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    apply_defaults(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component.

    Two texts match if the Jaccard similarity of their 5-word shingles is at least 0.8. Null and
    blank texts never match. Rows with the same id are kept or dropped together, and rows with a
    null id are always kept.
    """
    apply_defaults(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, upweighting rare sources, languages and topics.

    A null source or language is its own category, and a null or empty text counts as one word.
    Rows with the same id use the same random draw.
    """
    apply_defaults(spark)
    marginals = mixing.tempered_marginals(mixing.classify_topic())
    return mixing.sample_to_targets(docs, marginals, mixing.word_count(), keep=0.5)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and offset in a 2048-token sequence.

    A null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    """
    apply_defaults(spark)
    return pack_pieces(split_into_pieces(docs, TokenizerFile.read(MODEL_TOKENIZER)))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir)
    return docs


@materialised
def _apply_stage(docs: DataFrame, stage: Stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write one row per sequence. The output directory must not exist."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = create_session_builder("corpus-pipeline").getOrCreate()
    build_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
