"""Exact top-k search using no-random-access aggregation (NRA; Fagin, Lotem and Naor, PODS 2001).

Within a candidate block, each dimension is a list sorted by component value. Query weights can be positive or
negative, so each list is scanned inwards from both ends, and all unread values lie between the two cursors.
This gives a lower and an upper bound on every score. A query terminates once no candidate outside its top k
has an upper bound that reaches the k-th best lower bound. Exact scores are then computed only for the top k.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from tickloom.kernels import register_pickle_by_value
from tickloom.llm.vectors import (
    Blocks,
    cell,
    select_finite_vectors,
    matrices,
    search_blocks,
)

register_pickle_by_value(__name__)

# Number of (query, candidate) score bounds held in memory per batch.
_BOUNDS_PER_BATCH = 2**19


class SortedLists:
    """Sorted access to the columns of an integer matrix, tracking bounds on each component.

    `least` and `most` hold the lower and upper bounds, which are equal once the component has been read.
    """

    def __init__(self, matrix: np.ndarray):
        self._rows = np.argsort(matrix, axis=0)
        self._values = np.take_along_axis(matrix, self._rows, axis=0)
        self.least = np.empty_like(matrix)
        self.most = np.empty_like(matrix)
        self.depth = 0

    def read_on(self) -> None:
        """Read half of the remaining entries in each list and update the bounds."""
        size = len(self._values)
        self.depth += max(1, (size - 2 * self.depth) // 4)
        unread = slice(self.depth, size - self.depth)
        for bound, cursor in (
            (self.least, self.depth - 1),
            (self.most, size - self.depth),
        ):
            sorted_bounds = self._values.copy()
            sorted_bounds[unread] = sorted_bounds[cursor]
            np.put_along_axis(bound, self._rows, sorted_bounds, axis=0)


def _choose_exact_dtype(candidates: np.ndarray, queries: np.ndarray) -> type:
    """Return `float`, which multiplies fastest, if it represents every bound exactly; else `object` (Python ints)."""
    score_bound = (
        np.abs(queries.astype(float)).sum(axis=1).max()
        * np.abs(candidates.astype(float)).max()
    )
    return float if (score_bound + 1) * len(candidates) < 2**51 else object


def nra_top_k(
    candidates: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top-k candidate row indices (unordered) and the scan depth at which it terminated."""
    num_candidates = len(candidates)
    k = min(k, num_candidates)
    dtype = _choose_exact_dtype(candidates, queries)
    lists = SortedLists(candidates.astype(dtype))
    # Scale the scores so that subtracting the row number breaks ties in favour of the earlier row.
    weights = queries.astype(dtype) * num_candidates
    row_numbers = np.arange(num_candidates)
    top_indices = np.empty((len(queries), k), int)
    depths = np.zeros(len(queries), int)
    batch_size = max(1, _BOUNDS_PER_BATCH // num_candidates)
    while len(active_queries := np.flatnonzero(depths == 0)):
        lists.read_on()
        bound_sums = (lists.most + lists.least).T
        bound_widths = (lists.most - lists.least).T
        for batch in np.split(
            active_queries, range(batch_size, len(active_queries), batch_size)
        ):
            midpoint = weights[batch] @ bound_sums - row_numbers
            radius = np.abs(weights[batch]) @ bound_widths
            kth_lower = np.partition(midpoint - radius, num_candidates - k, axis=1)[
                :, [num_candidates - k]
            ]
            can_qualify = midpoint + radius >= kth_lower
            converged = can_qualify.sum(axis=1) == k
            top_indices[batch[converged]] = np.nonzero(can_qualify[converged])[
                1
            ].reshape(-1, k)
            depths[batch[converged]] = lists.depth
    return top_indices, depths


def _search_block(k: int, found: pa.Table, asked: pa.Table) -> pa.Table:
    candidates, queries = matrices(found, asked)
    # Fetch one extra result, since the top k may include a self-match.
    top_indices, _ = nra_top_k(candidates, queries, k + 1)
    weights = queries.astype(_choose_exact_dtype(candidates, queries))
    scores = np.stack(
        [(weights * candidates[rows]).sum(axis=1) for rows in top_indices.T], axis=1
    )
    query_ids, vec_ids = np.broadcast_arrays(
        cell(asked, "ids")[:, None], cell(found, "ids")[top_indices]
    )
    not_self = query_ids != vec_ids
    return pa.table(
        {
            "query_id": query_ids[not_self],
            "vec_id": vec_ids[not_self],
            "score": scores[not_self].astype(np.int64),
        }
    )


def exact_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_size: int = 8192,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top k candidates by inner product, or all if fewer.

    Each component x is quantized to floor(scale * x), so scores are exact; a score that overflows 64 bits raises
    an error. Ties are broken by the smaller id, and self-matches are excluded. Rows with a null id, a null
    vector, or a null or non-finite component are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Short and empty vectors are zero-padded. The result is empty if there are
    no candidates or no queries. Other columns are ignored, regardless of their names.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def quantize(df: DataFrame) -> DataFrame:
        quantized = transform("vector", lambda x: floor(x.cast("double") * scale))
        return select_finite_vectors(df, id_column, vector_column).withColumn(
            "vector", quantized
        )

    blocks = Blocks.of(quantize(candidates), math.ceil(candidates.count() / block_size))
    return search_blocks(
        blocks, quantize(queries), partial(_search_block, k), "BIGINT", k
    )
