"""Tests for min-max hashing, connected components and near-duplicate groups against brute force."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from callgauge.llm import jobs, near_duplicates
from callgauge.llm.arrays import mix64
from callgauge.llm.components import connected_components
from callgauge.llm.frames import workspace
from callgauge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from callgauge.llm.shingles import JaccardSimilarityConfig, MinMaxHash
from callgauge.plans import get_reference_sql
from tests.llm.support import (
    TEXT_SCHEMA,
    reference_connected_components,
    generate_text,
    generate_words,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_data_dir, to_tuples

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles_of(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def assert_groups_match_reference(frame, texts, threshold_pct, hashing=MinMaxHash()):
    shingles = list(map(shingles_of, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    canonical_ids = reference_connected_components(len(texts), edges)
    similarity_config = JaccardSimilarityConfig(threshold_pct / 100, hashing=hashing)
    groups_df = near_duplicate_groups(
        frame(TEXT_SCHEMA, list(enumerate(texts))), similarity_config
    )
    expected = zip(range(len(texts)), map(len, shingles), canonical_ids)
    assert_rows_equal(
        groups_df.select("key.id", "n_shingles", "keeper.id").toDF(*"abc"), expected
    )
    return canonical_ids


def apply_random_edits(words, num_edits, seed, margin=0):
    rng, words = random.Random(seed), list(words)
    for i in range(num_edits):
        words[rng.randrange(margin, len(words) - margin)] = f"edit{seed}-{i}"
    return " ".join(words)


def test_min_and_max_hashes_estimate_jaccard_similarity():
    elements = mix64(np.arange(400 * 100, dtype=np.uint64)).reshape(400, 100)
    left_sigs, right_sigs = map(
        MinMaxHash().signatures, ([*elements[:, :80]], [*elements[:, 20:]])
    )
    for matches in np.hsplit(left_sigs == right_sigs, 2):
        assert matches.mean() == pytest.approx(0.6, abs=0.01)
    band_matches = (left_sigs == right_sigs).reshape(400, 32, 5).all(axis=2)
    assert band_matches.mean() == pytest.approx(0.6**5, abs=0.01)


def test_finds_path_and_star_components_across_partitions(spark, frame):
    nodes = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((nodes[60], leaf) for leaf in nodes[60:140]),
    ] * 2
    random.Random(2).shuffle(edges)
    roots = enumerate(reference_connected_components(150, edges))
    with workspace(spark, "components") as materialize:
        edges_df = frame("node bigint, other bigint", edges).repartition(8)
        components_df = connected_components(edges_df, materialize, links_per_task=20)
        assert_rows_equal(
            components_df, [(node, root) for node, root in roots if node != root]
        )


def test_handles_edge_case_texts_and_threshold_boundary(frame):
    words = generate_words(104, 1)
    other_words = generate_words(104, 2)
    long_doc_words = generate_words(60_000, 3)
    texts = [None, "", " \n", "", "Two words", "two\tWORDS ", "É", "é", "a\xa0b", "a b"]
    texts += [
        "so " * 5,
        "so " * 900,
        "so " * 4,
        " ".join(long_doc_words),
        apply_random_edits(long_doc_words, 50, 4),
    ]
    texts += [
        " ".join(part) for part in (words, words[:89], other_words, other_words[:88])
    ]
    canonical_ids = assert_groups_match_reference(frame, texts, 85)
    assert canonical_ids == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        10,
        12,
        13,
        13,
        15,
        15,
        17,
        18,
    ]


def test_finds_edges_between_non_representatives_in_large_buckets(
    frame, many_partitions
):
    # With one row per LSH band, documents that share the boilerplate hash to the same buckets.
    boilerplate = generate_words(400, 1)
    body_words = generate_words(700, 2)
    texts = [
        " ".join(boilerplate + body_words[start : start + 60])
        for start in range(0, 640, 25)
    ]
    texts += [apply_random_edits(boilerplate, seed % 9, seed) for seed in range(60)]
    canonical_ids = assert_groups_match_reference(
        frame, texts, 85, MinMaxHash(bands=6, rows=1)
    )
    assert set(canonical_ids[:26]) == {0} and len(set(canonical_ids)) > 5


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs whose full shingle sets are compared in each round."""
    original_confirm = near_duplicates._confirm
    pair_counts = []

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", count_and_confirm)
    return pair_counts


def test_finds_all_edges_when_most_pairs_are_just_below_threshold(frame, compared):
    variants = [
        apply_random_edits(generate_words(150, 1), 2, seed, margin=5)
        for seed in range(200)
    ]
    assert_groups_match_reference(frame, variants, 82)
    assert len(compared) > 3


def test_connects_group_without_hub_in_few_comparisons(frame, compared):
    # Two variants match only if they share an edit position, which about one pair in seven does.
    words = generate_words(150, 1)
    edit_positions = [*combinations(range(5, 145, 5), 2)] * 2
    variants = [
        " ".join(f"edit{n}" if i in positions else word for i, word in enumerate(words))
        for n, positions in enumerate(edit_positions)
    ]
    assert set(assert_groups_match_reference(frame, variants, 81)) == {0}
    assert sum(compared) < 30 * len(variants)


def test_large_groups_avoid_all_pairs_comparison(frame, compared):
    variants = [
        apply_random_edits(generate_words(150, 1), 1 + seed % 2, seed)
        for seed in range(300)
    ]
    shared_prefix_texts = [
        f"{generate_text(100, 2)} {generate_text(30, seed)}" for seed in range(3, 303)
    ]
    assert_groups_match_reference(frame, variants + shared_prefix_texts, 80)
    assert sum(compared) < 15 * 600


def test_keeps_one_row_per_group_and_preserves_columns(frame):
    text = generate_text(50, 1)
    other_text = generate_text(50, 2)
    schema = f"{TEXT_SCHEMA}, key int, keeper array<int>"
    rows = [
        (5, text, 0, [1]),
        (5, text, 0, [1]),
        (6, text, 0, None),
        (5, other_text, 1, []),
    ]
    rows += [
        (*row, 2, None) for row in ((None, "no id"), (7, "NO ID"), (8, None), (9, None))
    ]
    deduplicated_df = drop_near_duplicates(frame(schema, rows))
    assert_rows_equal(deduplicated_df, [rows[0], rows[3], rows[4], rows[6], rows[7]])


def test_empty_input_returns_no_rows(frame):
    assert to_tuples(drop_near_duplicates(frame(TEXT_SCHEMA, []))) == []


def test_job_matches_reference_sql_after_shuffle_loss(spark, vanishing_shuffles):
    job = jobs.near_duplicate_documents
    sf_dir = get_data_dir("sf0.01")
    assert_matches_sql(job(spark, sf_dir), sf_dir, get_reference_sql(job))
