"""Test helpers for generating synthetic text and reading the sample tables."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import get_data_dir

TEXT_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ba de ki lo mu na pe ri so tu vé zö".split()


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random pseudo-words. Lists from different seeds have no long n-grams in common."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed))


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(Path(get_data_dir(scale), f"{table}.parquet")).to_pylist()


def reference_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]
