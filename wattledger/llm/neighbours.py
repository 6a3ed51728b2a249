"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

Each hash table's buckets are partitioned into cells of bounded size. Vectors are cogrouped by cell
with the queries that probe their buckets, and those candidates are scored exactly. The top results
are then merged across cells and tables. To handle skew, an oversized cell is split into a grid of
vector partitions by query partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    transform,
    xxhash64,
)

from wattledger.llm.batches import to_list_array
from wattledger.llm.reranking import Reranker
from wattledger.llm.stable_hashing import HashTables, tune_hash_tables
from wattledger.operators.relational import first_per_key, top_n_per_key, anti_join
from wattledger.session import materialise, materialised

# Target number of vector components per side (queries or vectors) in one partition of a cell.
VALUES_PER_CELL = 1 << 21

CELL_KEYS = ["table", "cell"]
GRID_KEYS = [*CELL_KEYS, "vector_part", "query_part"]


@materialised
def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = 20,
    recall: float = 0.95,
    tables: int = 8,
    max_probes: int = 32,
    tuning_queries: int = 200,
    values_per_cell: int = VALUES_PER_CELL,
) -> DataFrame:
    """Return each query's `count` approximate nearest vectors as `query_id, rank, vec_id, score`.

    Both inputs need `vec_id` and `embedding` columns. The score is the double-precision inner
    product, ties are broken by the smaller id, and a query never matches its own id. The hash
    functions and probes are tuned to reach `recall` against an exhaustive search on a sample of at
    most `tuning_queries` queries. Queries with too few candidates fall back to exhaustive search.

    Rows are dropped if the id is null, or if the vector is null, all zeros, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first. Shorter
    vectors are zero-padded. Other columns are ignored, and empty input produces empty output.
    """
    queries = materialise(_clean_vectors(queries))
    # Identical vectors have equal scores, so only those with the smallest ids can be in the top k.
    vectors = materialise(
        top_n_per_key(_clean_vectors(vectors), ["embedding"], ["vec_id"], count + 1)
    )
    max_size = F.max(size("embedding"))
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    num_vectors, dimensions, max_norm = (
        vectors.agg(F.count("*"), max_size, F.max(norm)).fillna(1).first()
    )
    reranker = Reranker(
        count, max(dimensions, queries.agg(max_size).fillna(1).first()[0])
    )
    index = _LshIndex(
        vectors, num_vectors, max(values_per_cell // reranker.dimensions, 1), reranker
    )
    exhaustive_tables = HashTables(max_norm)

    sample_df = materialise(queries.orderBy(xxhash64("vec_id")).limit(tuning_queries))
    ground_truth_df = index.search(sample_df, exhaustive_tables).join(
        sample_df.toDF("query_id", "query"), "query_id"
    )
    pairs = (
        vectors.join(materialise(ground_truth_df), "vec_id")
        .select("query", "embedding")
        .toArrow()
    )
    limits = HashTables(max_norm, tables=tables, probes=max_probes)
    tuned_tables = (
        tune_hash_tables(*map(reranker.matrix, pairs.columns), limits, recall)
        if len(pairs)
        else exhaustive_tables
    )

    results_df = materialise(index.search(queries, tuned_tables))
    complete_ids_df = results_df.filter(col("rank") == count).select(
        col("query_id").alias("vec_id")
    )
    fallback_queries_df = materialise(anti_join(queries, complete_ids_df, ["vec_id"]))
    if fallback_queries_df.isEmpty():
        return results_df
    complete_df = results_df.join(
        complete_ids_df.toDF("query_id"), "query_id", "left_semi"
    )
    return complete_df.unionByName(index.search(fallback_queries_df, exhaustive_tables))


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    projected_df = valid_df.select(col("vec_id").cast("long"), "embedding")
    return first_per_key(projected_df, ["vec_id"], ["embedding"])


@dataclass(frozen=True)
class _LshIndex:
    vectors: DataFrame
    rows: int
    rows_per_part: int
    reranker: Reranker

    def search(self, queries: DataFrame, tables: HashTables) -> DataFrame:
        """Return each query's nearest neighbours among the vectors in the buckets it probes."""
        reranker = self.reranker
        vector_cells_df = self._route(
            self.vectors, lambda matrix: tables.buckets(matrix)[..., None]
        )
        query_cells_df = self._route(queries, tables.probe_order)
        num_parts = ceil(F.count("*") / self.rows_per_part)
        grid_df = materialise(
            vector_cells_df.groupBy(*CELL_KEYS)
            .agg(num_parts.alias("vector_parts"))
            .join(
                query_cells_df.groupBy(*CELL_KEYS).agg(num_parts.alias("query_parts")),
                CELL_KEYS,
            )
        )

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            return df.join(grid_df, CELL_KEYS).select(
                *CELL_KEYS,
                pmod(xxhash64("vec_id"), f"{salt_col}s").alias(salt_col),
                explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(
                    replica_col
                ),
                "vec_id",
                "embedding",
                "buckets",
            )

        return (
            salt_and_replicate(query_cells_df, "query_part", "vector_part")
            .groupBy(*GRID_KEYS)
            .cogroup(
                salt_and_replicate(
                    vector_cells_df, "vector_part", "query_part"
                ).groupBy(*GRID_KEYS)
            )
            .applyInArrow(
                lambda query_table, vector_table: reranker.search_cell(
                    query_table, vector_table
                ),
                "query_id long, vec_ids array<long>, scores array<double>",
            )
            .repartition("query_id")
            .sortWithinPartitions("query_id")
            .mapInArrow(
                reranker.merge, "query_id long, rank int, vec_id long, score double"
            )
        )

    def _route(
        self, df: DataFrame, bucket_fn: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Explode each vector into one row per `table` and `cell` containing any of its buckets."""
        to_matrix = self.reranker.matrix

        def hash_batch(embeddings: pa.Array) -> pa.Array:
            keys = bucket_fn(to_matrix(embeddings))
            num_vectors, num_tables, num_probes = keys.shape
            keys_by_table = to_list_array(
                keys.ravel(), np.full(num_vectors * num_tables, num_probes)
            )
            return to_list_array(keys_by_table, np.full(num_vectors, num_tables))

        keys = arrow_udf(hash_batch, "array<array<long>>")("embedding")
        hashed_df = materialise(df.select("vec_id", "embedding", keys.alias("keys")))
        # Size the cells to be half full on average, so that few need splitting.
        num_cells = lit(2 * self.rows // self.rows_per_part + 1)
        cells = transform("buckets", lambda bucket: pmod(xxhash64(bucket), num_cells))
        return hashed_df.select(
            "vec_id", "embedding", posexplode("keys").alias("table", "buckets")
        ).withColumn("cell", explode(array_distinct(cells)))
