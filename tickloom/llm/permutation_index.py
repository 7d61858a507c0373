"""Approximate inner-product search with a permutation index (Amato and Savino, InfoScale 2008).

Each vector is represented by its nearest pivots in order (its permutation prefix) and is added, with the pivot's
position, to each of their posting lists. A query scans the posting lists of its own nearest pivots to compute the
Spearman footrule distance to every vector, then reranks candidates by exact score, starting with the closest.

Each block of vectors has its own inverted index, so a popular pivot does not cause skew. The search task builds
that index from the stored prefixes, because prefixes take a third of the space.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from tickloom.kernels import register_pickle_by_value
from tickloom.llm.arrays import start_offsets
from tickloom.llm.vectors import (
    Blocks,
    as_matrix,
    cell,
    select_finite_vectors,
    matrices,
    search_blocks,
)

register_pickle_by_value(__name__)

# Pivots with cosine similarity above this threshold are redundant, so only the first is kept.
_DUPLICATE_PIVOT_COSINE = 0.98

# Number of vectors compared against all pivots in one batch.
_ROWS_PER_BATCH = 256


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of each vector's `prefix_length` nearest pivots by angle, nearest first."""
    prefixes = np.empty((len(vectors), prefix_length), np.uint16)
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        distances = -_normalize_vectors(vectors[batch]) @ pivots.T
        nearest = np.argpartition(distances, prefix_length - 1, axis=1)[
            :, :prefix_length
        ]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        prefixes[batch] = np.take_along_axis(nearest, order, axis=1)
    return prefixes


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists over `size` rows: for each pivot, the rows whose prefix contains it and its position there."""

    size: int
    rows: list[np.ndarray]
    positions: list[np.ndarray]

    @classmethod
    def of(cls, prefixes: np.ndarray, pivot_count: int) -> InvertedIndex:
        rows, positions = np.divmod(
            np.argsort(prefixes.ravel(), kind="stable").astype(np.int32),
            prefixes.shape[1],
        )
        offsets = start_offsets(np.bincount(prefixes.ravel(), minlength=pivot_count))[
            1:
        ]
        return cls(
            len(prefixes),
            np.split(rows, offsets),
            np.split(positions.astype(np.int16), offsets),
        )

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance to `prefix`, ranking missing pivots just past the end.

        Rows with no pivots in common are at the maximum distance, and each matching posting reduces it.
        """
        length, pivots = len(prefix), prefix.tolist()
        rows, positions = (
            [postings[pivot] for pivot in pivots]
            for postings in (self.rows, self.positions)
        )
        query_positions = np.repeat(
            np.arange(length, dtype=np.int16), list(map(len, rows))
        )
        max_positions = np.maximum(np.concatenate(positions), query_positions)
        overlap = np.zeros(self.size, np.int32)
        np.add.at(
            overlap,
            np.concatenate(rows, dtype=np.intp),
            (length - max_positions).astype(np.int32),
        )
        return length * (length + 1) - 2 * overlap


@dataclass(frozen=True)
class Pivots:
    """Unit pivot vectors, the prefix length, and the expected cosine similarity at each footrule distance."""

    directions: np.ndarray
    prefix_length: int
    cosines: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, prefix_length: int) -> Pivots:
        sample = _normalize_vectors(sample)
        is_distinct = [
            not (sample[:row] @ sample[row] > _DUPLICATE_PIVOT_COSINE).any()
            for row in range(len(sample))
        ]
        directions = sample[is_distinct]
        prefix_length = min(prefix_length, len(directions))
        prefixes = nearest_pivots(directions, directions, prefix_length)
        index = InvertedIndex.of(prefixes, len(directions))
        probes = slice(64)
        # Quantile matching makes the expected cosine decrease monotonically with footrule distance.
        distances, counts = np.unique(
            [index.footrule(prefix) for prefix in prefixes[probes]], return_counts=True
        )
        cosines = np.sort(directions[probes] @ directions.T, axis=None)[::-1][
            start_offsets(counts) + counts // 2
        ]
        all_distances = np.arange(prefix_length * (prefix_length + 1) + 1)
        return cls(
            directions, prefix_length, np.interp(all_distances, distances, cosines)
        )

    def prefixes(self, vectors: pa.ListArray) -> np.ndarray:
        return nearest_pivots(
            as_matrix(vectors, self.directions.shape[1]),
            self.directions,
            self.prefix_length,
        )


def _argsort_descending(scores: np.ndarray) -> np.ndarray:
    """Return indices that sort scores in [-1, 1] descending, with ties in input order. Faster than a stable argsort."""
    size = len(scores)
    return (
        np.sort((scores * -(2.0**32)).astype(np.int64) * size + np.arange(size)) % size
    )


def _rerank(
    vectors: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    k: int,
    tolerance: float,
):
    """Return the top k rows and scores, scanning `candidates` in growing batches until stable within `tolerance`."""
    rows = candidates[:0]
    scores = np.empty(0)
    num_scored = 0
    while num_scored < len(candidates):
        batch = candidates[num_scored : max(2 * num_scored, 8 * k, 128)]
        num_previous = len(rows)
        num_scored = num_scored + len(batch)
        batch_scores = np.einsum("ij,j->i", vectors.take(batch, axis=0), query)
        rows = np.append(rows, batch)
        scores = np.append(scores, batch_scores)
        top_idx = np.lexsort((rows, -scores))[:k]
        rows, scores = rows[top_idx], scores[top_idx]
        if np.count_nonzero(top_idx >= num_previous) <= tolerance * k:
            break
    return rows, scores


def _search_block(
    pivots: Pivots, k: int, tolerance: float, found: pa.Table, asked: pa.Table
) -> pa.Table:
    prefixes = np.frombuffer(found["prefixes"][0].as_buffer(), np.uint16).reshape(
        -1, pivots.prefix_length
    )
    index = InvertedIndex.of(prefixes, len(pivots.directions))
    vectors, queries = (matrix.astype(float) for matrix in matrices(found, asked))
    ids = cell(found, "ids")
    norms = np.linalg.norm(vectors, axis=1)
    norms /= norms.max()
    hits = []
    for query_id, query, prefix in zip(
        cell(asked, "ids"), queries, pivots.prefixes(asked["vectors"][0].values)
    ):
        # Footrule distance estimates the angle. For vectors of equal norm, this is the same as ordering by footrule.
        candidates = _argsort_descending(
            pivots.cosines.take(index.footrule(prefix)) * norms
        )
        rows, scores = _rerank(
            vectors, query, candidates[ids[candidates] != query_id], k, tolerance
        )
        hits.append((np.full(len(rows), query_id), ids[rows], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)],
        names=["query_id", "vec_id", "score"],
    )


def _nonzero_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    return select_finite_vectors(df, id_column, vector_column).filter(
        "exists(vector, x -> x <> 0)"
    )


@dataclass(frozen=True)
class PermutationIndex:
    """An index over the valid vectors in a DataFrame. Persist ``blocks.rows`` to search it more than once.

    For both candidates and queries, rows are dropped if the id is null or the vector is null, empty, all zeros
    or has a null or non-finite component. Rows are deduplicated by id, keeping the minimum vector. Short vectors
    are zero-padded. An empty index returns no results. Other columns are ignored, regardless of
    their names.
    """

    pivots: Pivots
    blocks: Blocks

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        pivot_count: int = 4096,
        prefix_length: int = 128,
        block_size: int = 16384,
    ) -> PermutationIndex:
        """Build the index. Only the pivot sample, at most `pivot_count` rows, is collected to the driver."""
        if not 0 < prefix_length <= pivot_count < 2**15:
            raise ValueError("need 0 < prefix_length <= pivot_count < 32768")
        vectors = _nonzero_vectors(df, id_column, vector_column)
        sample = (
            vectors.orderBy(xxhash64(lit("pivot"), "id"), "vector")
            .limit(pivot_count)
            .toArrow()["vector"]
        )
        pivots = Pivots.fit(
            as_matrix(sample.combine_chunks()) if len(sample) else np.ones((1, 1)),
            prefix_length,
        )
        blocks = Blocks.of(vectors, math.ceil(df.count() / block_size))

        def encode_prefixes(vector_blocks: pa.Array) -> pa.Array:
            return pa.array(
                [pivots.prefixes(block.values).tobytes() for block in vector_blocks],
                pa.binary(),
            )

        indexed_blocks = blocks.rows.withColumn(
            "prefixes", arrow_udf(encode_prefixes, "BINARY")("vectors")
        )
        return cls(pivots, Blocks(indexed_blocks, blocks.count))

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        tolerance: float = 0.05,
    ) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for up to k of the largest inner products found per query.

        Scores are exact, in double precision. Ties go to the smaller id, and a query never matches its own id.
        There is no candidate limit: in each block, the reranking depth doubles until at most a `tolerance`
        fraction of the top k changes. A negative `tolerance` makes the search exact.
        """
        if k < 1:
            raise ValueError("k must be positive")
        query_vectors = _nonzero_vectors(queries, id_column, vector_column)
        return search_blocks(
            self.blocks,
            query_vectors,
            partial(_search_block, self.pivots, k, tolerance),
            "DOUBLE",
            k,
        )
