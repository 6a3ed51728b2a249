"""Exact scoring of the candidates in a cell of hash buckets, and top-k merging across cells."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattledger.llm.batches import (
    segment_ids,
    concat_ranges,
    iter_key_runs,
    to_list_array,
)

# Maximum number of scores that a task computes or buffers at a time.
MAX_SCORES_PER_BLOCK = 1 << 20

# Parallel arrays of queries, vectors and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
EMPTY_HITS = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


@dataclass(frozen=True)
class Reranker:
    """Selects the `count` largest inner products per query, for vectors of size `dimensions`."""

    count: int
    dimensions: int

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert embeddings to a zero-padded float64 matrix with one row per vector."""
        values, lengths = _flatten(embeddings)
        matrix = np.zeros((len(lengths), self.dimensions))
        matrix[np.arange(self.dimensions) < lengths[:, None]] = values
        return matrix

    def search_cell(self, query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        """Return one row per query with its top candidates from the `buckets` it probes."""
        queries = self.matrix(query_table["embedding"])
        vectors = self.matrix(vector_table["embedding"])
        query_ids = query_table["vec_id"].to_numpy()
        vec_ids = vector_table["vec_id"].to_numpy()
        # Matrix multiplication rounding varies by position, so use it only to shortlist candidates.
        tolerance = (
            1e-12
            * np.linalg.norm(queries, axis=1)
            * np.abs(vectors).sum(axis=1).max(initial=0)
        )
        top_scores = np.full((len(queries), self.count), np.finfo(float).min / 2)
        shortlist, num_buffered = [EMPTY_HITS], 0

        def rescore() -> Hits:
            query_idx, vector_idx, approx_scores = map(np.concatenate, zip(*shortlist))
            is_candidate = approx_scores >= (top_scores[:, 0] - tolerance)[query_idx]
            query_idx = query_idx[is_candidate]
            vector_idx = vector_idx[is_candidate]
            exact_scores = np.zeros(len(query_idx))
            for query_components, vector_components in zip(
                queries.T.copy(), vectors.T.copy()
            ):
                exact_scores += (
                    query_components[query_idx] * vector_components[vector_idx]
                )
            top_idx, _ = self._top(query_idx, vec_ids[vector_idx], exact_scores)
            return query_idx[top_idx], vector_idx[top_idx], exact_scores[top_idx]

        for query_rows, vector_rows in _iter_candidate_blocks(
            query_table["buckets"], vector_table["buckets"]
        ):
            scores = queries[query_rows] @ vectors[vector_rows].T
            scores[query_ids[query_rows, None] == vec_ids[vector_rows]] = -np.inf
            merged = np.partition(
                np.hstack([top_scores[query_rows], scores]), -self.count, axis=1
            )
            top_scores[query_rows] = merged[:, -self.count :]
            row, column = np.nonzero(
                scores >= (top_scores[query_rows, 0] - tolerance[query_rows])[:, None]
            )
            shortlist.append(
                (query_rows[row], vector_rows[column], scores[row, column])
            )
            num_buffered += len(row)
            if num_buffered > MAX_SCORES_PER_BLOCK:
                shortlist, num_buffered = [rescore()], 0

        query_idx, vector_idx, exact_scores = rescore()
        matched_idx, counts = np.unique(query_idx, return_counts=True)
        columns = [
            query_ids[matched_idx],
            to_list_array(vec_ids[vector_idx], counts),
            to_list_array(exact_scores, counts),
        ]
        return pa.table(columns, ["query_id", "vec_ids", "scores"])

    def merge(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge and rank candidates from rows sorted by query. A query may span several batches."""
        column_names = ["query_id", "rank", "vec_id", "score"]
        ranked, pending_hits = None, EMPTY_HITS
        for batch in batches:
            vec_ids, counts = _flatten(batch["vec_ids"])
            query_ids = np.repeat(batch["query_id"].to_numpy(), counts)
            batch_hits = (query_ids, vec_ids, _flatten(batch["scores"])[0])
            hits = [np.concatenate(pair) for pair in zip(pending_hits, batch_hits)]
            top_idx, ranks = self._top(*hits)
            query_ids, vec_ids, scores = (column[top_idx] for column in hits)
            ranked = pa.record_batch(
                [query_ids, ranks.astype(np.int32), vec_ids, scores], column_names
            )
            split_idx = np.searchsorted(query_ids, query_ids[-1])
            yield ranked[:split_idx]
            ranked, pending_hits = ranked[split_idx:], (
                query_ids[split_idx:],
                vec_ids[split_idx:],
                scores[split_idx:],
            )
        if ranked is not None:
            yield ranked

    def _top(
        self, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each query's top distinct hits, in order, and their 1-based ranks."""
        order = np.lexsort((vec_ids, -scores, query_ids))
        is_duplicate = (np.diff(query_ids[order]) == 0) & (np.diff(vec_ids[order]) == 0)
        order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
        ranks = concat_ranges(1, np.unique(query_ids[order], return_counts=True)[1])
        return order[ranks <= self.count], ranks[ranks <= self.count]


def _iter_candidate_blocks(
    query_buckets: pa.ChunkedArray, vector_buckets: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and vector row indices that share a bucket, in blocks of bounded pair count."""
    query_keys, counts = _flatten(query_buckets)
    vector_keys, _ = _flatten(vector_buckets)
    query_rows = segment_ids(counts)[np.argsort(query_keys)]
    vector_rows = np.argsort(vector_keys)
    query_keys, vector_keys = np.sort(query_keys), vector_keys[vector_rows]
    for bucket in iter_key_runs(vector_keys):
        lo, hi = (
            np.searchsorted(query_keys, vector_keys[bucket.start], side)
            for side in ("left", "right")
        )
        step = max(MAX_SCORES_PER_BLOCK // (bucket.stop - bucket.start), 1)
        for start in range(lo, hi, step):
            yield query_rows[start : min(start + step, hi)], vector_rows[bucket]


def _flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
