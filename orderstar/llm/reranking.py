"""Exact reranking of the candidates that share a bucket with a query within one cell.

Each bucket is scored against the queries that probe it by matrix multiplication. This is fast, but
rounding varies between rows, so it is only used to build a shortlist. The shortlist is then
rescored so that identical vectors tie exactly. Each query has a score threshold that rises as
better candidates are found, so most candidates are pruned with a single comparison.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderstar.llm.batches import lengths_to_offsets

# 2 MB of scores, small enough to stay in the CPU cache until they are compared.
PAIR_BATCH_SIZE = 2**18
SCORING_BATCH_SIZE = 1024


class BucketedVectors(NamedTuple):
    """Vectors with their ids and the buckets that each one belongs to or probes."""

    ids: np.ndarray
    vectors: np.ndarray
    buckets: pa.ListArray


def find_top_k_candidates(
    rows: BucketedVectors,
    queries: BucketedVectors,
    k: int,
    pair_batch_size: int = PAIR_BATCH_SIZE,
) -> pa.ListArray:
    """Return ``cost, vec_id`` for the top ``k`` rows in each query's probed buckets.

    Self-matches are excluded. Cost is the negated inner product. Lists are sorted by cost, then id.
    """
    shortlist = _TopKBuffer(rows, queries, k)
    for bucket_rows, bucket_queries in _match_buckets(rows, queries):
        vectors = rows.vectors[bucket_rows].T
        step = max(1, pair_batch_size // len(bucket_rows))
        for start in range(0, len(bucket_queries), step):
            query_idx = bucket_queries[start : start + step]
            shortlist.offer(
                query_idx,
                bucket_rows,
                queries.vectors.take(query_idx, axis=0) @ vectors,
            )
    query_idx, row_idx, scores = shortlist.best()
    top_k = pa.StructArray.from_arrays([-scores, rows.ids[row_idx]], ["cost", "vec_id"])
    return pa.ListArray.from_arrays(
        query_idx.searchsorted(np.arange(len(queries.ids) + 1)), top_k
    )


class _Pairs(NamedTuple):
    """Parallel arrays of query indices (``askers``), row indices (``met``) and inner products."""

    askers: np.ndarray
    met: np.ndarray
    scores: np.ndarray

    def take(self, selection: np.ndarray) -> "_Pairs":
        return _Pairs(*[column[selection] for column in self])

    def ranks(self) -> np.ndarray:
        """Return each pair's zero-based rank within its query. Pairs must be sorted by query."""
        return (
            np.arange(len(self.askers))
            - lengths_to_offsets(np.bincount(self.askers))[self.askers]
        )


class _TopKBuffer:
    """A buffer of top-``k`` candidate pairs, holding a small multiple of ``k`` per query."""

    def __init__(self, rows: BucketedVectors, queries: BucketedVectors, k: int):
        self.rows, self.queries, self.k = rows, queries, k
        max_abs_value = max(rows.vectors.max(initial=0), -rows.vectors.min(initial=0))
        rounding_error = 4 * rows.vectors.shape[1] * np.finfo(float).eps * max_abs_value
        self.slack = rounding_error * np.abs(queries.vectors).sum(axis=1)
        self.floors = np.full(len(queries.ids), -np.inf)
        self.wanted = k * len(queries.ids)
        self._hold(_Pairs(np.zeros(0, int), np.zeros(0, int), np.zeros(0)))

    def offer(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        """Buffer the pairs in a bucket's query-by-row ``scores`` that reach the query threshold."""
        # Use k + 1 because one row may be the query itself.
        if len(row_idx) > (top_n := self.k + 1):
            is_unset = np.isneginf(self.floors[query_idx])
            self._raise_floors(
                query_idx[is_unset], np.partition(scores[is_unset], -top_n)[:, -top_n]
            )
        hits = np.flatnonzero(~(scores < self.floors[query_idx, None]))
        query_pos, row_pos = np.divmod(hits, len(row_idx))
        self.parts.append(
            _Pairs(query_idx[query_pos], row_idx[row_pos], scores.take(hits))
        )
        self.size += len(hits)
        if self.size > 3 * self.wanted:
            self._hold(self._thinned())
            if self.size > 2 * self.wanted:
                self._hold(self.best())

    def best(self) -> _Pairs:
        """Return each query's top ``k`` pairs, ordered by exact score descending, then by id."""
        pairs = self._thinned()
        for start in range(0, len(pairs.met), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            vectors = self.rows.vectors[pairs.met[batch]]
            query_idx = pairs.askers[batch]
            pairs.scores[batch] = np.einsum(
                "ij,ij->i", vectors, self.queries.vectors[query_idx]
            )
        pairs = pairs.take(
            np.lexsort((self.rows.ids[pairs.met], -pairs.scores, pairs.askers))
        )
        return pairs.take(pairs.ranks() < self.k)

    def _thinned(self) -> _Pairs:
        """Deduplicate pairs and prune to each query's top ``k``, allowing for rounding error."""
        pairs = _Pairs(*map(np.concatenate, zip(*self.parts)))
        pair_keys = pairs.askers * len(self.rows.ids) + pairs.met
        order = pair_keys.argsort()
        pairs = pairs.take(order[np.diff(pair_keys[order], prepend=-1) > 0])
        pairs = pairs.take(self.rows.ids[pairs.met] != self.queries.ids[pairs.askers])
        # Sorting (query, rank) packed into one integer is several times faster than a two-key sort.
        by_score = (-pairs.scores).argsort()
        count = len(pairs.met)
        score_ranks = np.sort(pairs.askers[by_score] * count + np.arange(count)) % max(
            count, 1
        )
        pairs = pairs.take(by_score[score_ranks])
        kth_best = pairs.take(pairs.ranks() == self.k - 1)
        self._raise_floors(kth_best.askers, kth_best.scores)
        return pairs.take(~(pairs.scores < self.floors[pairs.askers]))

    def _raise_floors(self, query_idx: np.ndarray, scores: np.ndarray) -> None:
        self.floors[query_idx] = np.fmax(
            self.floors[query_idx], scores - self.slack[query_idx]
        )

    def _hold(self, pairs: _Pairs) -> None:
        self.parts, self.size = [pairs], len(pairs.met)


def _match_buckets(
    rows: BucketedVectors, queries: BucketedVectors
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return row and query indices per probed bucket, largest first to raise thresholds early."""
    rows_by_bucket = dict(_group_by_shared_bucket(rows.buckets, queries.buckets))
    query_groups = _group_by_shared_bucket(queries.buckets, rows.buckets)
    matches = [
        (rows_by_bucket[bucket], query_idx) for bucket, query_idx in query_groups
    ]
    return sorted(matches, key=lambda match: -len(match[0]))


def _group_by_shared_bucket(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bucket found on both sides with the indices of the ``left`` lists that have it."""
    is_shared = pc.is_in(left.flatten(), pc.unique(right.flatten()))
    buckets = left.flatten().filter(is_shared).to_numpy()
    order = buckets.argsort()
    parent_idx = left.value_parent_indices().filter(is_shared).to_numpy()[order]
    keys, starts = np.unique(buckets[order], return_index=True)
    for key, (start, end) in zip(
        keys.tolist(), pairwise([*starts.tolist(), len(parent_idx)])
    ):
        yield key, parent_idx[start:end]
