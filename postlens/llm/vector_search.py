"""Exact top-k inner product search with coarse-to-fine pruning on segment statistics.

When two vectors are split into the same segments, the length-weighted squared distance between
their segment means and standard deviations is a lower bound on their squared distance. Finer
segments tighten the bound (Hwang, Han and Ahn, 2012). Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``,
this gives an upper bound on the score. Candidates whose upper bound is below the k-th best score
are pruned; only the rest are scored.

Queries and candidates are both partitioned into blocks, and each task searches one pair of blocks,
so neither side has to fit on one machine.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    pmod,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from postlens.llm.tasks import Columns, map_cogroups
from postlens.primitives.ranking import top_k

_FINEST_SEGMENT = 2
_REFINEMENT = 4
_SEEDS_PER_RESULT = 8
# Tolerance relative to the squared norms, set well above a bound's floating-point error.
_SLACK = 1e-9


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def find_top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 2**21,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Vectors contain integers (see :func:`quantise`), with about ``block_values`` values per block.
    Ties are broken by the smaller id, and candidates with the query's own id are excluded. Rows
    with a null id, vector or component are dropped, and shorter vectors are zero-padded. Duplicate
    candidates are ranked separately. Duplicate queries are deduplicated, and different queries
    with the same id share one ranking. If a score could overflow 64 bits, the job fails rather
    than return an incorrect ranking.
    """
    query_vectors_df = _select_valid_vectors(
        queries_df, id_column, vector_column
    ).distinct()
    candidate_vectors_df = _select_valid_vectors(
        candidates_df, id_column, vector_column
    )
    (n_queries, query_dim), (n_candidates, dim) = (
        df.selectExpr("count(*)", "ifnull(max(size(vector)), 0)").first()
        for df in (query_vectors_df, candidate_vectors_df)
    )
    dim = max(dim, query_dim, 1)
    n_query_blocks = n_queries * dim // block_values + 1
    parallelism = candidates_df.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = max(
        n_candidates * dim // block_values + 1, parallelism // n_query_blocks
    )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> Columns:
        if not query_rows.num_rows or not candidate_rows.num_rows:
            return []
        queries = _VectorBlock.of(query_rows, dim)
        candidates = _VectorBlock.of(candidate_rows, dim)
        if (
            queries.squared_lengths.max()
            * candidates.squared_lengths.max()
            * (1 + _SLACK)
            >= 2.0**126
        ):
            raise OverflowError("these vectors' inner products may not fit in 64 bits")
        results = [candidates.best_for(queries, i, k) for i in range(len(queries.ids))]
        ids, scores = zip(*results)
        query_ids = np.repeat(queries.ids, list(map(len, ids)))
        return query_ids, np.concatenate(ids), np.concatenate(scores)

    query_vectors_df = query_vectors_df.withColumns(
        {
            "row": _assign_block_id(n_query_blocks),
            "column": _explode_block_ids(n_candidate_blocks),
        }
    )
    candidate_vectors_df = candidate_vectors_df.withColumns(
        {
            "row": _explode_block_ids(n_query_blocks),
            "column": _assign_block_id(n_candidate_blocks),
        }
    )
    tile_id = (col("row") * n_candidate_blocks + col("column")).alias("tile")
    query_vectors_df, candidate_vectors_df = (
        df.select("id", "vector", tile_id)
        for df in (query_vectors_df, candidate_vectors_df)
    )
    schema = "query_id long, vec_id long, score long"
    tile_results_df = map_cogroups(
        query_vectors_df, candidate_vectors_df, ("tile", "tile"), search_tile, schema
    )
    ranked_df = top_k(tile_results_df, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def compute_segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations at each resolution, coarsest first.

    They are scaled so that their Euclidean distance is a lower bound on that of the vectors.
    """
    n_vectors, dim = vectors.shape
    segment_lengths = [_FINEST_SEGMENT]
    while segment_lengths[-1] * _REFINEMENT < dim:
        segment_lengths.append(segment_lengths[-1] * _REFINEMENT)
    levels = []
    for length in reversed(segment_lengths):
        segments = np.pad(vectors, ((0, 0), (0, -dim % length))).reshape(
            n_vectors, -1, length
        )
        levels.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)
        )
    return levels


@dataclass(frozen=True)
class _VectorBlock:
    ids: np.ndarray
    vectors: np.ndarray
    squared_lengths: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, dim: int) -> _VectorBlock:
        vectors = np.zeros((rows.num_rows, dim), np.int64)
        has_value = (
            np.arange(dim) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
        )
        vectors[has_value] = pc.list_flatten(rows["vector"]).to_numpy()
        squared_lengths = np.square(vectors, dtype=float).sum(axis=1)
        return cls(
            rows["id"].to_numpy(),
            vectors,
            squared_lengths,
            compute_segment_statistics(vectors),
        )

    def best_for(
        self, queries: _VectorBlock, query_index: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of this block's top ``k`` rows for one query."""
        query = queries.vectors[query_index]
        tolerance = _SLACK * (
            self.squared_lengths + queries.squared_lengths[query_index]
        )
        remaining = np.flatnonzero(self.ids != queries.ids[query_index])
        n_seeds = _SEEDS_PER_RESULT * k
        threshold = -math.inf
        for candidate_stats, query_stats in zip(self.levels, queries.levels):
            if len(remaining) <= n_seeds:
                break
            # The statistics preserve norms, so their inner product is an upper bound on the score.
            upper_bounds = (
                candidate_stats[remaining] @ query_stats[query_index]
                + tolerance[remaining]
            )
            seed_indices = remaining[np.argpartition(upper_bounds, -n_seeds)[-n_seeds:]]
            threshold = max(
                threshold, np.partition(self.vectors[seed_indices] @ query, -k)[-k]
            )
            remaining = remaining[upper_bounds >= threshold]
        scores = self.vectors[remaining] @ query
        top_indices = np.lexsort((self.ids[remaining], -scores))[:k]
        return self.ids[remaining[top_indices]], scores[top_indices]


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return rows.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    ).filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _assign_block_id(n_blocks: int) -> Column:
    # Salt with the partition id so that heavily duplicated rows also spread across blocks.
    return pmod(xxhash64("id", "vector", spark_partition_id()), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return expr(f"explode(sequence(0L, {n_blocks - 1}L))")
