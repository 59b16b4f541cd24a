"""Tests for cap filters, near-duplicate grouping and exact top-k search against brute force."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from callgauge.llm import jobs, near_vectors, top_k
from callgauge.llm.cap_filters import CapFilters, choose_codebook_size
from callgauge.llm.near_vectors import CosineSimilarityConfig, near_vector_groups
from callgauge.llm.top_k import SortedListIndex, top_k_inner_products
from callgauge.llm.vectors import unit_vector
from callgauge.plans import get_reference_sql
from tests.llm.support import reference_connected_components
from tests.support import assert_matches_sql, assert_rows_equal, get_data_dir, to_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def reference_top_k(queries, candidates, k):
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates.items()
            if candidate_id != query_id
        ]
        for rank, (negated_score, candidate_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, candidate_id, -negated_score


def test_list_decoding_finds_all_filters_above_bound():
    filters = CapFilters(48, 12, cosine=0.9, miss_rate=0.5, seed=0)
    vectors = unit(np.random.default_rng(0).normal(size=(40, 48)))
    a, b, c = filters.products(vectors)
    sums = (a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]).reshape(
        40, -1
    )
    expected = sorted(zip(*np.nonzero(sums >= filters.bound)))
    assert expected and sorted(zip(*filters.decode(vectors))) == expected


@pytest.mark.parametrize("dimension, count", [(3, 10), (64, 10**5), (64, 10**7)])
def test_pairs_at_cosine_threshold_share_a_filter_at_any_scale(dimension, count):
    base, orthogonal = unit(np.random.default_rng(1).normal(size=(2, 300, dimension)))
    orthogonal = unit(
        orthogonal - base * np.sum(base * orthogonal, axis=1, keepdims=True)
    )
    filters = CapFilters(
        dimension, choose_codebook_size(count), cosine=0.93, miss_rate=1e-4, seed=0
    )
    base_hits, near_hits, far_hits = (
        set(zip(*filters.filters(vectors)))
        for vectors in (
            base,
            0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal,
            orthogonal,
        )
    )
    assert len({row for row, _ in base_hits & near_hits}) == 300
    assert len(base_hits & far_hits) <= 3
    assert len(base_hits) < 300 * 150


def test_groups_and_link_counts_when_large_buckets_are_tiled(frame, many_partitions):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(3, 16))[rng.integers(3, size=150)]
    clustered = centroids + 0.33 * rng.normal(size=(150, 16))
    vectors = np.vstack([clustered, rng.normal(size=(50, 16))])
    vectors = np.vstack([vectors, vectors[:20], 7 * vectors[190:]])
    labels = rng.integers(2, size=len(vectors))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    roots = reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )

    ids = range(len(vectors))
    df = frame(
        f"{VECTOR_SCHEMA}, label int", list(zip(ids, vectors.tolist(), labels.tolist()))
    )
    groups = near_vector_groups(
        df, CosineSimilarityConfig(miss_rate=1e-6, block_size=8), label_column="label"
    )
    assert_rows_equal(groups, zip(ids, (adjacency.sum(axis=1) - 1).tolist(), roots))


def test_dense_clusters_are_grouped_without_pairwise_comparison(
    frame, monkeypatch, no_broadcasts
):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(2, 32))
    vectors = np.repeat(centroids, [1500, 1000], axis=0) + 0.02 * rng.normal(
        size=(2500, 32)
    )
    verify, tile_row_counts = near_vectors._verify, []

    def count_and_verify(tiles, cosine):
        tile_row_counts.append(tiles.count())
        return verify(tiles, cosine)

    monkeypatch.setattr(near_vectors, "_verify", count_and_verify)
    df = frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    groups = near_vector_groups(df, CosineSimilarityConfig(block_size=8))
    assert_rows_equal(
        groups, [(n, 1499, 0) if n < 1500 else (n, 999, 1500) for n in range(2500)]
    )
    assert tile_row_counts[0] < len(vectors)


def test_core_and_non_core_links_are_counted_once(frame):
    # On an arc, the endpoints of a cluster core are at the maximum distance for a link.
    angles = np.random.default_rng(6).normal(scale=0.15, size=200)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])[np.arange(230) % 200]
    adjacency = vectors @ vectors.T >= 0.93
    roots = reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    df = frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    groups = near_vector_groups(
        df, CosineSimilarityConfig(miss_rate=1e-6, block_size=32)
    )
    assert_rows_equal(
        groups, zip(range(230), (adjacency.sum(axis=1) - 1).tolist(), roots)
    )


def test_unit_vector_handles_extreme_magnitudes(frame):
    df = frame(
        VECTOR_SCHEMA, [(0, [3 * scale, -4 * scale]) for scale in (1e-300, 1.0, 1e300)]
    )
    normalized = to_tuples(df.select(unit_vector(F.col("embedding"))))
    assert [list(vector) for (vector,) in normalized] == [
        pytest.approx([0.6, -0.8])
    ] * 3


def test_invalid_vectors_form_singleton_groups(frame):
    invalid = [
        *product([*INVALID_EMBEDDINGS, [], [0.0, -0.0]], [1]),
        ([1.0, 1.0], None),
    ] * 2
    rows = [
        (n, *row)
        for n, row in enumerate([*invalid, ([1.0, 1.0, 0.0], 1), ([1.0, 1.0], 2)])
    ]
    similar = [
        (50, [1e300, 1e300], 1),
        (51, [1e-300, 1.1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    df = frame(f"{VECTOR_SCHEMA}, label int", [*rows, *similar, similar[1]]).withColumn(
        "id", F.lit(0)
    )
    expected = [(n, 0, n) for n, *_ in rows] + [(n, 3, 50) for n in (50, 51, 51, None)]
    assert_rows_equal(near_vector_groups(df, label_column="label"), expected)
    assert to_tuples(near_vector_groups(df.limit(0))) == []


def test_search_terminates_early_on_score_bound():
    rng = np.random.default_rng(3)
    vectors, queries = (rng.integers(-999, 999, size=(n, 3)) for n in (5000, 4))
    index = SortedListIndex(np.arange(5000), vectors)
    result = index.search(np.arange(-4, 0), queries, 5, skip_own=True)
    expected = reference_top_k(
        dict(enumerate(queries, -4)), dict(enumerate(vectors)), 5
    )
    assert list(zip(*result.values())) == [
        (query, *match) for query, _, *match in expected
    ]
    assert index.scores_computed < 4 * 5000 * 0.75


def test_top_k_breaks_ties_by_lowest_id_across_blocks(frame, many_partitions):
    vectors = dict(
        enumerate(np.random.default_rng(4).integers(-1, 2, size=(150, 3)).tolist())
    )
    df = frame(VECTOR_SCHEMA, list(vectors.items()))
    result = top_k_inner_products(df, df, k=4, scale=1, block_size=40)
    assert_rows_equal(result, reference_top_k(vectors, vectors, 4))


def test_each_query_is_in_one_block_of_bounded_size(spark):
    queries, candidates = (
        spark.range(n).selectExpr("id", "array(id) vector") for n in (600, 300)
    )
    blocks = [
        to_tuples(block.select("id", "asks"))
        for block in top_k._iter_query_blocks(queries, candidates, 100)
    ]
    query_ids = [
        row_id for block in blocks for row_id, is_query in set(block) if is_query
    ]
    assert sorted(query_ids) == list(range(600))
    assert max(map(len, blocks)) < 2.5 * 300


def test_top_k_handles_edge_case_vectors(frame):
    valid = {
        1: [-0.0001, 0.5],
        2: [],
        3: [0.0, 0.0],
        4: [2e6 + 0.001],
        5: [2e6 + 0.003, 1.0],
    }
    rows = [
        *valid.items(),
        *enumerate([*INVALID_EMBEDDINGS, [1e30]], 6),
        (None, [1.0]),
        (1, [9.0]),
        (2, []),
    ]
    df = frame(VECTOR_SCHEMA, rows).withColumn("score", F.lit(0))
    quantized = {
        key: [math.floor(1024 * x) for x in vector] for key, vector in valid.items()
    }
    assert_rows_equal(
        top_k_inner_products(df, df), reference_top_k(quantized, quantized, 10)
    )
    assert to_tuples(top_k_inner_products(df, df.limit(0))) == []
    assert to_tuples(top_k_inner_products(df.limit(0), df)) == []


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_embeddings, jobs.nearest_embeddings]
)
def test_job_matches_reference_sql_with_task_retries(spark, job, vanishing_shuffles):
    assert_matches_sql(
        job(spark, get_data_dir("sf0.01")),
        get_data_dir("sf0.01"),
        get_reference_sql(job),
    )
