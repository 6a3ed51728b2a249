"""Test the multi-probe LSH probe order, and nearest-neighbour recall against brute force."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal
from tests.llm.corpus import create_df
from wattledger.llm.neighbours import nearest_neighbours
from wattledger.llm.stable_hashing import HashTables, lift_queries, tune_hash_tables
from wattledger.session import settings

SCHEMA = "vec_id long, embedding array<float>"


def validate_and_measure_recall(vectors: np.ndarray, neighbours_df, k: int) -> float:
    """Validate the ranking and scores of each query's neighbours, and return mean recall@k."""
    rows_by_query = {}
    for row in neighbours_df.sort("query_id", "rank").collect():
        rows_by_query.setdefault(row.query_id, []).append(row)
    assert list(rows_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        expected_ranking = sorted({(-scores[row.vec_id], row.vec_id) for row in rows})
        assert [(-row.score, row.vec_id) for row in rows] == expected_ranking
        assert [row.rank for row in rows] == list(range(1, k + 1))
        hits += len(
            set(np.argsort(-scores, kind="stable")[:k]) & {r.vec_id for r in rows}
        )
    return hits / k / len(rows_by_query)


def search(spark, vectors: np.ndarray, k: int, **options):
    vectors_df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    return nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k, **options
    )


def test_probes_buckets_in_order_of_squared_boundary_distance():
    query = np.random.default_rng(10).normal(size=(1, 6))
    tables = HashTables(width=0.7, functions=5, probes=40)
    projections = [
        tables._project(lift_queries(query), hash_index) for hash_index in range(5)
    ]
    positions, multipliers = (
        np.concatenate(part).ravel() for part in zip(*projections)
    )
    perturbations = np.array(list(product((-1, 0, 1), repeat=5)))
    costs = np.square(
        np.select(
            [perturbations < 0, perturbations > 0], [positions % 1, 1 - positions % 1]
        )
    ).sum(axis=1)
    expected = (
        np.floor(positions).astype(np.int64) + perturbations[np.argsort(costs)[:40]]
    ) @ multipliers
    assert tables.probe_order(query).ravel().tolist() == expected.tolist()


def test_tuning_reaches_recall_with_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(11)
    vectors = np.repeat(rng.normal(size=(300, 32)), 5, axis=0)
    vectors += rng.normal(0, 0.2, vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tuned = tune_hash_tables(
        vectors[:750:5], vectors[1:750:5], HashTables(tables=8, probes=32), recall=0.95
    )
    probed_buckets = tuned.probe_order(vectors[750::5])
    indexed_buckets = tuned.buckets(vectors)
    is_candidate = (probed_buckets[:, None] == indexed_buckets[None, :, :, None]).any(
        axis=(2, 3)
    )
    assert (
        tuned.probes > 1
        and is_candidate[:, 751::5].diagonal().mean() >= 0.9
        and is_candidate.mean() < 0.02
    )


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_recall_with_equal_and_unequal_norms_in_split_cells(spark, spread):
    rng = np.random.default_rng(12)
    directions = rng.normal(size=(3000, 16))
    scales = (
        rng.lognormal(0, spread, (3000, 1))
        / np.linalg.norm(directions, axis=1)[:, None]
    )
    vectors = (directions * scales).astype(np.float32)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        neighbours_df = search(
            spark, vectors, 10, tuning_queries=50, values_per_cell=16 * 140
        )
    assert validate_and_measure_recall(vectors, neighbours_df, 10) >= 0.9


def test_breaks_ties_by_smallest_id_for_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(13).normal(size=(900, 8)).astype(np.float32)
    vectors[::3] = 2 * vectors[0] / np.abs(vectors[0]).mean()
    neighbours_df = search(spark, vectors, 5)
    assert validate_and_measure_recall(vectors, neighbours_df, 5) >= 0.9
    for query_id, expected in ((0, [3, 6, 9, 12, 15]), (840, [0, 3, 6, 9, 12])):
        ranked_df = neighbours_df.filter(col("query_id") == query_id).sort("rank")
        assert [row.vec_id for row in ranked_df.collect()] == expected


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (2, [-3, 1]), (-3, [2])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    df = create_df(
        spark, SCHEMA, [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 4)]
    )
    df = df.withColumns({name: lit("extra") for name in ("score", "rank", "position")})
    expected = [(1, 1, -3, 2.0), (1, 2, 2, -3.0), (2, 1, 1, -3.0), (2, 2, -3, -6.0)]
    assert_rows_equal(
        nearest_neighbours(df, df), [*expected, (-3, 1, 1, 2.0), (-3, 2, 2, -6.0)]
    )


def test_empty_queries_or_vectors_return_no_rows(spark):
    df = create_df(spark, SCHEMA, [(1, [1, 0])])
    for queries_df, vectors_df in ((df, df.limit(0)), (df.limit(0), df)):
        assert nearest_neighbours(queries_df, vectors_df).isEmpty()
