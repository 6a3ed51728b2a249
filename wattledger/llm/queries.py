"""Entry points that run the corpus operators with production settings on `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, unhex

from wattledger.llm import mixing
from wattledger.llm.exact_dedup import mark_duplicates
from wattledger.llm.jaccard_join import similar_documents
from wattledger.llm.language_id import fit_language_model, identify_languages
from wattledger.llm.lm_scoring import cross_entropy_difference
from wattledger.llm.neighbours import nearest_neighbours
from wattledger.llm.packing import split_into_pieces, pack_pieces
from wattledger.llm.sharding import build_group_links, shard_documents
from wattledger.llm.tokenization import (
    MODEL_TOKENIZER,
    MULTILINGUAL_TOKENIZER,
    TokenizerFile,
)
from wattledger.llm.toxicity import fit_toxicity_model, score_toxicity
from wattledger.session import apply_defaults, materialise

# DuckDB SQL equivalent of `exact_copies`.
EXACT_COPIES_SQL = r"""
WITH digests AS (
  SELECT doc_id,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""

# DuckDB SQL equivalent of `near_copy_groups`.
NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents
), words AS (
  SELECT doc_id, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) AS place
  FROM split
), shingles AS (
  SELECT DISTINCT doc_id,
         concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
  FROM words
  WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(total - 3, 0)
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id)
  GROUP BY doc_id
), shared AS (
  SELECT a.doc_id, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
  GROUP BY ALL
), links AS (
  SELECT shared.doc_id, other
  FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reached AS (
  SELECT doc_id, doc_id AS node FROM documents
  UNION
  SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = node
)
SELECT doc_id, n_shingles,
       (SELECT min(node) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the session settings that the query plans rely on and read a corpus Parquet table."""
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    metadata_df = materialise(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (length(text_bytes).cast("long") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            unhex(sha2(text_bytes, 256)).alias("digest"),
        )
    )
    links = build_group_links(metadata_df, "digest")
    return shard_documents(
        metadata_df.drop("digest"), links, col("size"), shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` 25% of labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores_df = score_toxicity(documents, model)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def tempered_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents for a sample of half the corpus's words, upweighting rare categories."""
    metadata_df = materialise(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            "lang",
            mixing.classify_topic().alias("topic"),
            mixing.word_count().alias("tokens"),
        )
    )
    return mixing.mark_sample(
        metadata_df, mixing.tempered_marginals(col("topic")), col("tokens")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack pieces into 2048-token sequences, replacing each piece's token ids with a checksum."""
    documents = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(documents, TokenizerFile.read(MODEL_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` 20%."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_language_model(
        documents.filter(~is_held_out), TokenizerFile.read(MULTILINGUAL_TOKENIZER)
    )
    return identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates and count their links (3-word shingles, Jaccard similarity >= 0.9)."""
    return similar_documents(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference to the high-quality set; lower is more similar."""
    target_df = read_table(spark, data_dir, "labels").filter(col("quality") == 1)
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), target_df)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, count=20
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, returning each document's canonical id and duplicate group size."""
    return mark_duplicates(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
