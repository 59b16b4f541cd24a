"""Exact top-k maximum inner product search using Fagin's threshold algorithm.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of query and
candidate blocks is searched within a task. Nothing is broadcast, so either side can be arbitrarily
large. Only each query's top ``k`` per block pair are shuffled for merging. Query blocks run
sequentially, so shuffle disk usage is about twice the candidate data regardless of the query count.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgauge.functions.columns import column
from callgauge.llm.arrays import element_positions, sorted_distinct
from callgauge.llm.frames import workspace
from callgauge.llm.tasks import Batches, map_batches, rebatch_by_group
from callgauge.llm.vectors import as_matrix, is_finite_vector
from callgauge.sources.scratch import checkpoint

_QUERIES_PER_BATCH = 128
_NO_SCORE = np.iinfo(np.int64).min + 1
# Prevents int64 overflow: an inner product is bounded by the larger of the two squared norms.
_MAX_SQUARED_NORM = 0.999 * 2.0**63


class SortedListIndex:
    """Index over a block of integer vectors with unique ids, presorted by each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors.T, axis=1)
        self.scores_computed = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> dict[str, np.ndarray]:
        """Return each query's top ``k`` in this block as ``query_id``, ``id`` and ``score``.

        The sorted lists are scanned to increasing depth, from the top for non-negative query
        components and from the bottom for negative ones. Each new vector is scored exactly. The
        query's inner product with the values at the current depth is an upper bound for unseen
        vectors, and a query stops once this bound is below its k-th score. Queries share one scan.
        """
        size = len(self.ids)
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros_like(scores)
        seen = np.zeros(size, bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and not seen.all():
            next_depth = min(depth + max(depth // 2, 1), size)
            scan_top = (queries[active] >= 0).any(axis=0)
            scan_bottom = (queries[active] < 0).any(axis=0)
            top = self.order[:, size - next_depth : size - depth]
            bottom = self.order[:, depth:next_depth]
            new_rows = np.concatenate(
                [top[scan_top].ravel(), bottom[scan_bottom].ravel()]
            )
            new_rows = sorted_distinct(new_rows[~seen[new_rows]])
            seen[new_rows], depth = True, next_depth

            new_scores = _inner_products(queries[active], self.vectors[new_rows])
            self.scores_computed += new_scores.size
            if skip_own:
                new_scores[query_ids[active, None] == self.ids[new_rows]] = _NO_SCORE
            scores[active], ids[active] = _merge_top_k(
                scores[active], ids[active], new_scores, self.ids[new_rows]
            )
            # Stop only when the bound is strictly lower, since a tie could win with a smaller id.
            upper_bound = self._bound(queries[active], top[:, 0], bottom[:, -1])
            active = active[upper_bound >= scores[active, -1]]
        has_score = scores > _NO_SCORE
        return {
            "query_id": query_ids[has_score.nonzero()[0]],
            "id": ids[has_score],
            "score": scores[has_score],
        }

    def _bound(
        self, queries: np.ndarray, top: np.ndarray, bottom: np.ndarray
    ) -> np.ndarray:
        """Return a rounded-up score bound for vectors between ``bottom`` and ``top`` in each list."""
        dimensions = np.arange(len(top))
        max_values = self.vectors[top, dimensions]
        min_values = self.vectors[bottom, dimensions]
        terms = queries.astype(float) * np.where(queries >= 0, max_values, min_values)
        return terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using faster float64 math when no partial sum loses precision."""
    max_magnitude = np.abs(queries).sum(axis=1, dtype=float).max() * np.abs(
        vectors
    ).max(initial=0)
    dtype = np.float64 if max_magnitude < 2**52 else np.int64
    return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``new_scores`` into each query's top k, by descending score and then ascending id."""
    n_queries, k = scores.shape
    new_rows, new_columns = np.nonzero(new_scores >= scores[:, -1:])
    rows = np.append(np.repeat(np.arange(n_queries), k), new_rows)
    scores = np.append(scores, new_scores[new_rows, new_columns])
    ids = np.append(ids, new_ids[new_columns])
    top_indices = np.lexsort([ids, -scores, rows])[
        element_positions(np.bincount(rows)) < k
    ]
    return scores[top_indices].reshape(n_queries, k), ids[top_indices].reshape(
        n_queries, k
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_size: int = 1 << 14,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``id`` and ``score``.

    Each component x is quantized to floor(``scale`` * x), and scores are exact inner products of
    the quantized vectors. Ranks start at 1, and ties go to the smaller id. A query with fewer than
    ``k`` candidates returns them all. ``skip_own`` excludes the candidate with the query's id.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is
    large enough that a score could overflow 64 bits. Shorter vectors, including empty ones, are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be positive")

    def search_blocks(batches: Batches) -> Batches:
        for batch, bounds in rebatch_by_group(batches, "meeting"):
            for start, stop in pairwise(bounds):
                block_pair = batch[start:stop]
                is_query = block_pair["asks"].to_numpy(zero_copy_only=False)
                ids = block_pair["id"].to_numpy()
                vectors = as_matrix(block_pair["vector"])
                index = SortedListIndex(ids[~is_query], vectors[~is_query])
                query_rows = np.flatnonzero(is_query)
                for offset in range(0, len(query_rows), _QUERIES_PER_BATCH):
                    batch_rows = query_rows[offset : offset + _QUERIES_PER_BATCH]
                    yield pa.record_batch(
                        index.search(ids[batch_rows], vectors[batch_rows], k, skip_own)
                    )

    def find_top_matches(block_pairs: DataFrame) -> DataFrame:
        matches = map_batches(
            block_pairs.repartition("meeting").sortWithinPartitions("meeting"),
            search_blocks,
            "query_id bigint, id bigint, score bigint",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        ranked = matches.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
        return ranked.select("query_id", "rank", "id", "score")

    with workspace(candidates.sparkSession, "top-k") as materialize:
        quantized_dfs = (
            _quantize_vectors(df, scale, id_column, vector_column)
            for df in (queries, candidates)
        )
        results = [
            materialize(find_top_matches(pairs))
            for pairs in _iter_query_blocks(
                *map(materialize, quantized_dfs), block_size
            )
        ]
        return checkpoint(reduce(DataFrame.union, results))


def _quantize_vectors(
    df: DataFrame, scale: float, id_column: str, vector_column: str
) -> DataFrame:
    scaled = F.transform(column(vector_column), lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    quantized = F.when(
        F.size("scaled") > 0, F.transform("scaled", lambda x: F.floor(x))
    )
    return (
        df.select(column(id_column).cast("bigint").alias("id"), scaled.alias("scaled"))
        .filter(F.col("id").isNotNull() & is_finite_vector(F.col("scaled")))
        .filter(squared_norm < _MAX_SQUARED_NORM)
        .groupBy("id")
        .agg(F.min(quantized.otherwise(F.array(F.lit(0)))).alias("vector"))
    )


def _iter_query_blocks(
    queries: DataFrame, candidates: DataFrame, block_size: int
) -> Iterator[DataFrame]:
    """Yield all candidates with each query block, replicated per candidate block (``meeting``)."""
    n_query_blocks, n_candidate_blocks = (
        max(math.ceil(df.count() / block_size), 1) for df in (queries, candidates)
    )
    id_hash = F.xxhash64("id")
    candidate_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_candidate_blocks - 1)))
    candidate_blocks = candidates.withColumns(
        {"meeting": F.pmod(id_hash, F.lit(n_candidate_blocks)), "asks": F.lit(False)}
    )
    for block_id in range(n_query_blocks):
        query_block = queries.filter(
            F.pmod(id_hash, F.lit(n_query_blocks)) == block_id
        ).withColumn("asks", F.lit(True))
        yield candidate_blocks.unionByName(
            query_block.withColumn("meeting", candidate_block_ids)
        )
