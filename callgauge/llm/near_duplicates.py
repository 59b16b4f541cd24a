"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. A single pass computes the LSH bands of each text's min-max hash signature. Texts with identical
   sets collapse into one node, so exact duplicates add no further cost.
2. Nodes that match in a band share a bucket. Each is compared, using the full sets, only with its
   bucket's representative, which is linear in the bucket size.
3. If a bucket still spans several components, its nodes may have more edges. Exact prefix and
   positional filters find the cross-component pairs that can still reach the threshold, and only
   those are compared. Boilerplate can put a third of the corpus in one bucket without producing
   any candidate pairs here, since each text has too many unique shingles.

Buckets are never capped or collected into a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from callgauge.llm.arrays import list_array, unpack_list_array, lengths_to_offsets
from callgauge.llm.components import connected_components, with_components
from callgauge.llm.frames import (
    Materializer,
    skew_safe_join,
    replicate_rows,
    row_key,
    text_or_empty,
    workspace,
)
from callgauge.llm.prefix_filter import (
    find_cross_component_keys,
    top_candidate_pairs,
    select_index_prefixes,
    mean_candidates_per_prefix,
    all_candidate_pairs,
    compute_prefixes,
    filter_active_prefixes,
)
from callgauge.llm.shingles import JaccardSimilarityConfig, shingle_sets
from callgauge.llm.tasks import Batches, apply_in_slices, map_batches
from callgauge.sources.scratch import checkpoint

# Average number of candidates per prefix in the first round of hash-based sampling.
_INITIAL_ATTEMPTS = 8


def near_duplicate_groups(
    docs: DataFrame,
    likeness: JaccardSimilarityConfig = JaccardSimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``key``, ``n_shingles`` and ``keeper``, its group's canonical key.

    Keys come from ``row_key``. A group is a connected component of the similarity graph, and its
    canonical key is the minimum: the smallest id, nulls first. Every row counts as a document
    regardless of its id, and duplicate rows share a key. Null, empty and blank texts have no
    shingles and match nothing. Texts are never truncated, other columns only break ties between
    equal ids, and empty input produces empty output.
    """
    texts = docs.select(
        row_key(docs, id_column).alias("key"), text_or_empty(text_column).alias("text")
    )
    with workspace(docs.sparkSession, "near-duplicates") as materialize:
        sketches = materialize(_compute_sketches(texts, likeness))
        nodes = materialize(
            sketches.filter("size > 0")
            .groupBy("digest", "size", "buckets")
            .agg(F.min("key").alias("key"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = materialize(_bucket_members(nodes))
        candidate_nodes = nodes.select("key", "node").join(
            members.select("node").distinct(), "node"
        )
        sets = materialize(
            _compute_shingle_sets(
                skew_safe_join(texts, candidate_nodes, "key"), likeness
            )
        )

        representative_pairs = members.filter("node != other").select(
            "node", "size", "other"
        )
        sizes = nodes.select(
            F.col("node").alias("other"), F.col("size").alias("other_size")
        )
        size = F.col("size")
        other_size = F.col("other_size")
        pairs = skew_safe_join(representative_pairs.distinct(), sizes, "other").filter(
            likeness.reached(F.least(size, other_size), size, other_size)
        )
        components = connected_components(_confirm(pairs, sets, likeness), materialize)
        components = _link_unresolved_buckets(
            members, sets, components, likeness, materialize
        )

        nodes = with_components(nodes.select("digest", "key", "node"), components)
        canonical_keys = nodes.groupBy("component").agg(F.min("key").alias("keeper"))
        canonical_by_digest = skew_safe_join(nodes, canonical_keys, "component").select(
            "digest", "keeper"
        )
        groups = skew_safe_join(sketches, canonical_by_digest, "digest", "left").select(
            "key",
            F.col("size").alias("n_shingles"),
            F.coalesce("keeper", "key").alias("keeper"),
        )
        return checkpoint(groups)


def drop_near_duplicates(
    docs: DataFrame,
    likeness: JaccardSimilarityConfig = JaccardSimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one canonical row, with all its columns, per group of ``near_duplicate_groups``."""
    groups = near_duplicate_groups(docs, likeness, id_column, text_column)
    canonical_keys = groups.select(
        F.col("keeper").alias("key"), F.lit(1).alias("times")
    ).distinct()
    return replicate_rows(docs, id_column, canonical_keys)


def _compute_sketches(texts: DataFrame, likeness: JaccardSimilarityConfig) -> DataFrame:
    """Compute the ``size``, 128-bit ``digest`` and LSH ``buckets`` of each text's shingle set."""

    def sketch_texts(text_batch: pa.Array) -> pa.Array:
        sets = list(shingle_sets(text_batch, likeness.shingle_words))
        buckets = likeness.hashing.buckets(sets)
        fields = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
            "buckets": list_array(
                np.arange(len(sets) + 1) * buckets.shape[1], buckets.ravel()
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            sketches = pa.RecordBatch.from_struct_array(
                apply_in_slices(sketch_texts, batch["text"])
            )
            yield sketches.append_column("key", batch["key"])

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"size bigint, digest binary, buckets array<bigint>, key {key_type}"
    return map_batches(texts, sketch_batches, schema)


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return members of multi-node buckets, with node count ``crowd`` and representative ``other``."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    representative = F.min("node").alias("other")
    bucket_size = F.count("*").alias("crowd")
    buckets = members.groupBy("bucket").agg(representative, bucket_size)
    return skew_safe_join(members, buckets.filter("crowd > 1"), "bucket")


def _compute_shingle_sets(
    texts: DataFrame, likeness: JaccardSimilarityConfig
) -> DataFrame:
    """Deduplicate ``texts`` by ``node`` and compute the ``shingles`` of each node."""

    def build_shingle_lists(text_batch: pa.Array) -> pa.Array:
        sets = list(shingle_sets(text_batch, likeness.shingle_words))
        return list_array(
            lengths_to_offsets([*map(len, sets)]), np.concatenate(sets).view(np.int64)
        )

    def shingle_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            shingles = apply_in_slices(build_shingle_lists, batch["text"])
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    deduplicated = texts.select("node", "text").dropDuplicates(["node"])
    return map_batches(
        deduplicated, shingle_batches, "node bigint, shingles array<bigint>"
    )


def _confirm(
    pairs: DataFrame, sets: DataFrame, likeness: JaccardSimilarityConfig
) -> DataFrame:
    """Filter distinct candidate ``pairs`` (node, other) by their exact Jaccard similarity."""

    def count_shared_shingles(batches: Batches) -> Batches:
        for batch in batches:
            sides = (
                unpack_list_array(batch[name])
                for name in ("shingles", "other_shingles")
            )
            overlaps = []
            for set_pair in zip(
                *(np.split(values, offsets[1:-1]) for offsets, values in sides)
            ):
                merged = np.sort(np.concatenate(set_pair))
                overlaps.append(np.count_nonzero(merged[1:] == merged[:-1]))
            output = batch.drop_columns(["shingles", "other_shingles"])
            yield output.append_column(
                "shared", pa.array(overlaps[: len(batch)], pa.int32())
            )

    pairs = skew_safe_join(
        pairs.select("node", "other"), sets.toDF("other", "other_shingles"), "other"
    )
    pairs = skew_safe_join(pairs, sets, "node").withColumns(
        {"size": F.size("shingles"), "other_size": F.size("other_shingles")}
    )
    schema = "node bigint, other bigint, size int, other_size int, shared int"
    is_match = likeness.reached(F.col("shared"), F.col("size"), F.col("other_size"))
    return (
        map_batches(pairs, count_shared_shingles, schema)
        .filter(is_match)
        .select("node", "other")
    )


def _link_unresolved_buckets(
    members: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    likeness: JaccardSimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Merge ``components`` using all matches among nodes of buckets that span several of them."""
    large_buckets = materialize(
        with_components(
            members.filter("crowd > 2").select("bucket", "node"), components
        )
    )
    unresolved = skew_safe_join(
        large_buckets, find_cross_component_keys(large_buckets, "bucket"), "bucket"
    )
    unresolved = unresolved.select("node", "component").distinct()
    prefixes = materialize(compute_prefixes(sets.join(unresolved, "node"), likeness))
    if prefixes.isEmpty():
        return components

    # Each round merges more of a large group, and pairs within a component need no comparison.
    # Candidates are sampled by hash, a growing fraction per round, until all have been covered.
    pairs = top_candidate_pairs(prefixes, likeness)
    fraction_done = 0.0
    attempts = _INITIAL_ATTEMPTS
    sample_key = F.pmod(F.xxhash64("other"), F.lit(2**52)) / 2**52
    while True:
        components = connected_components(
            components.unionByName(_confirm(pairs, sets, likeness)), materialize
        )
        if fraction_done >= 1:
            return components
        prefixes = materialize(
            filter_active_prefixes(with_components(prefixes, components), likeness)
        )
        if not (mean_candidates := mean_candidates_per_prefix(prefixes, likeness)):
            return components
        start = fraction_done
        fraction_done = fraction_done + attempts / mean_candidates
        candidates = select_index_prefixes(prefixes, likeness).filter(
            (sample_key >= start) & (sample_key < fraction_done)
        )
        pairs = all_candidate_pairs(prefixes, candidates, likeness)
        attempts = 4 * attempts
