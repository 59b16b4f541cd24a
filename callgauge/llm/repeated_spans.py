"""Remove duplicate substrings from a corpus using suffix arrays.

A corpus-wide suffix array does not fit in one task, so suffixes are partitioned by content. A
*window* is ``min_bytes`` consecutive bytes, and its *anchor* (minimizer) is the minimum hash of its
fixed-length substrings. Identical windows have the same anchor. Adjacent windows usually share an
anchor and are grouped into a *segment*.

1. Split texts into segments and shuffle only their fingerprints. Drop segments whose anchor occurs
   only once, since they cannot contain a duplicate.
2. Deduplicate the remaining segments into *variants*, each with its bytes and occurrence count.
3. Group variants by anchor into blocks. In a block's suffix array, identical windows are adjacent
   and have a common prefix of at least ``min_bytes``.
4. Recursively process skewed anchors (too many variants for one block, e.g. boilerplate) with
   longer substrings. The final round hashes entire windows, which resolves any remaining skew
   without missing duplicates.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from callgauge.llm.arrays import (
    sliding_uint64,
    minimizer_positions,
    extend_rolling_hashes,
    lengths_to_offsets,
    parent_indices,
    run_start_indices,
)
from callgauge.llm.frames import (
    Materializer,
    skew_safe_join,
    bytes_or_empty,
    row_key,
    text_or_empty,
    with_fields,
    workspace,
)
from callgauge.llm.shared_passages import shared_passages
from callgauge.llm.suffix_array import lcp_array, suffix_array
from callgauge.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    slice_bounds,
    rebatch_by_group,
)
from callgauge.sources.scratch import checkpoint

# Anchor length for each round, as a fraction of the window size.
_ANCHOR_FRACTIONS = (0.16, 0.8, 0.98, 1.0)
# Small enough to sort a block within one core's CPU cache.
_BLOCK_BYTES = 1 << 17
_WINDOWS_PER_BATCH = 1 << 18
# Segment delimiter. It terminates every non-increasing byte run, which limits sort iterations.
_SEPARATOR = b"\x00\x01"

_SEGMENT_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "length": pa.int32(),
        "anchor": pa.int64(),
        "recurs": pa.bool_(),
        "digest": pa.binary(),
    }
)
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "kept_bytes": pa.binary(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowd_bytes: int = 1 << 17,
    min_shared_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Duplicates may occur within one text and may overlap, but
    never cross document boundaries. All occurrences are removed, including the first.

    Adds ``removed_spans``, the maximal removed ranges as ``start`` and ``stop`` byte offsets, and
    ``kept_bytes``, the remaining content. The latter is binary, as removal may split a character.

    A passage of short words may be smaller than ``min_bytes``. Setting ``min_shared_words`` adds
    ``shared_spans``: the maximal ranges, as word offsets, covered by that many consecutive words
    also found in another document, ignoring whitespace differences. These spans are only reported.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows match each other. Texts are never truncated, empty input returns no rows, and
    existing columns with the output names are overwritten. ``crowd_bytes`` is the skew threshold:
    it limits the bytes one anchor contributes to a suffix array and does not affect the result.
    """
    if not 8 <= min_bytes <= crowd_bytes <= 1 << 20:
        raise ValueError("expected 8 <= min_bytes <= crowd_bytes <= 1 MiB")
    if min_shared_words is not None and min_shared_words < 1:
        raise ValueError("expected min_shared_words >= 1")
    key = row_key(docs, id_column)
    content = bytes_or_empty(text_column)
    strings = docs.select(
        key.alias("key"), content.alias("bytes"), F.lit(1).alias("copies")
    )
    anchor_lengths = sorted(
        {max(8, round(fraction * min_bytes)) for fraction in _ANCHOR_FRACTIONS}
    )
    with workspace(docs.sparkSession, "repeated-spans") as materialize:
        repeated_spans = _find_repeated_spans(
            strings, min_bytes, anchor_lengths, crowd_bytes, materialize
        )
        spans = F.array_sort(F.collect_set(F.struct("start", "stop")))
        spans_by_doc = checkpoint(
            repeated_spans.groupBy("key").agg(spans.alias("removed_spans"))
        )
    if min_shared_words is not None:
        texts = docs.select(key.alias("key"), text_or_empty(text_column).alias("text"))
        spans_by_doc = spans_by_doc.join(
            shared_passages(texts, min_shared_words), "key", "full"
        )

    result_type = (
        "kept_bytes binary, removed_spans array<struct<start: int, stop: int>>"
    )
    remove_spans_udf = make_arrow_udf(docs.sparkSession, _remove_spans, result_type)
    docs_with_spans = skew_safe_join(docs, spans_by_doc, "key", "left", on=key)
    if min_shared_words is not None:
        docs_with_spans = docs_with_spans.withColumn(
            "shared_spans", F.coalesce("shared_spans", F.array())
        )
    return with_fields(
        docs_with_spans,
        remove_spans_udf(content, "removed_spans"),
        _REMOVAL_ARROW_TYPE.names,
    )


def _find_repeated_spans(
    strings: DataFrame,
    window_size: int,
    anchor_lengths: Sequence[int],
    crowd_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Return spans (key, start, stop) covering all repeated windows in ``strings``."""
    anchor_length, *remaining_lengths = anchor_lengths
    segments = materialize(_fingerprint_segments(strings, window_size, anchor_length))
    recurring_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum(F.col("copies") + F.col("recurs").cast("int")).alias("places"))
        .filter("places > 1")
    )
    candidates = materialize(
        skew_safe_join(segments, recurring_anchors.select("anchor"), "anchor")
    )

    variants = candidates.groupBy("anchor", "digest", "length").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("place")
    )
    is_skewed = F.lit(bool(remaining_lengths)) & (F.sum("length") > crowd_bytes)
    variants = skew_safe_join(
        variants, variants.groupBy("anchor").agg(is_skewed.alias("crowded")), "anchor"
    )
    variants_with_bytes = materialize(_with_bytes(variants, strings))

    spans = _search_segments(variants_with_bytes.filter("NOT crowded"), window_size)
    skewed = variants_with_bytes.filter("crowded").select(
        F.col("digest").alias("key"), "bytes", "copies"
    )
    if not skewed.isEmpty():
        spans = spans.unionByName(
            _find_repeated_spans(
                skewed, window_size, remaining_lengths, crowd_bytes, materialize
            )
        )
    # All windows in a segment overlap, so the repeated ones form a single contiguous span.
    variant_spans = spans.groupBy(F.col("key").alias("digest")).agg(
        F.min("start").alias("first"), F.max("stop").alias("last")
    )
    return skew_safe_join(candidates, materialize(variant_spans), "digest").selectExpr(
        "key", "start + first AS start", "start + last AS stop"
    )


def _fingerprint_segments(
    strings: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Return one row per segment, with ``recurs`` set if its anchor repeats within the segment."""

    def fingerprint_segments(batches: Batches) -> Batches:
        for batch in batches:
            segments = [
                list(_iter_segments(text.as_py(), window_size, anchor_length))
                for text in batch["bytes"]
            ]
            segment_lists = pa.array(segments, pa.list_(_SEGMENT_ARROW_TYPE))
            parent_rows = batch.select(["key", "copies"]).take(
                pc.list_parent_indices(segment_lists)
            )
            fields = dict(
                zip(_SEGMENT_ARROW_TYPE.names, segment_lists.flatten().flatten())
            )
            yield pa.record_batch(
                {"key": parent_rows["key"], "copies": parent_rows["copies"], **fields}
            )

    schema = (
        f"key {strings.schema['key'].dataType.simpleString()}, copies bigint, "
        "start int, length int, anchor bigint, recurs boolean, digest binary"
    )
    input_df = strings.withColumn("copies", F.col("copies").cast("bigint"))
    return map_batches(
        input_df.filter(F.length("bytes") >= window_size), fingerprint_segments, schema
    )


def _iter_segments(
    data: bytes, window_size: int, anchor_length: int
) -> Iterator[tuple]:
    """Yield segments as ``_SEGMENT_ARROW_TYPE`` tuples. Each window is in exactly one segment."""
    for chunk_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + window_size - 1]
        hashes = extend_rolling_hashes(sliding_uint64(chunk), 8, anchor_length)
        anchor_positions = minimizer_positions(hashes, window_size - anchor_length + 1)
        anchors = hashes.view(np.int64)[anchor_positions]
        starts = run_start_indices(anchors).tolist()
        for run_start, run_stop, anchor in zip(
            starts, [*starts[1:], len(anchor_positions)], anchors[starts].tolist()
        ):
            # Cap the segment length, since periodic text can keep the same anchor indefinitely.
            for start in range(run_start, run_stop, window_size):
                last_start = min(start + window_size, run_stop) - 1
                content = chunk[start : last_start + window_size]
                recurs = anchor_positions.item(start) != anchor_positions.item(
                    last_start
                )
                yield chunk_start + start, len(
                    content
                ), anchor, recurs, xxh3_128_digest(content)


def _with_bytes(variants: DataFrame, strings: DataFrame) -> DataFrame:
    """Read each variant's bytes from its representative occurrence, given by ``place``."""
    passthrough_cols = ["anchor", "digest", "copies", "crowded"]

    def read_segments(batches: Batches) -> Batches:
        for batch in batches:
            requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            # Deduplicate by digest, since duplicate rows request the same segments.
            _, unique_indices = np.unique(
                requests["digest"].dictionary_encode().indices, return_index=True
            )
            rows = pc.list_parent_indices(batch["wanted"]).take(unique_indices)
            requests = requests.take(unique_indices)
            texts = batch["bytes"].to_pylist()
            locations = zip(
                rows.tolist(), requests["start"].tolist(), requests["length"].tolist()
            )
            contents = [
                texts[row][start : start + length] for row, start, length in locations
            ]
            yield requests.select(passthrough_cols).append_column(
                "bytes", pa.array(contents, pa.binary())
            )

    requests_by_key = variants.groupBy("place.key").agg(
        F.collect_list(F.struct("place.start", "length", *passthrough_cols)).alias(
            "wanted"
        )
    )
    schema = (
        "anchor bigint, digest binary, copies bigint, crowded boolean, bytes binary"
    )
    strings_with_requests = skew_safe_join(strings, requests_by_key, "key").select(
        "bytes", "wanted"
    )
    return map_batches(strings_with_requests, read_segments, schema)


def _search_segments(segments: DataFrame, window_size: int) -> DataFrame:
    """Return one span per segment that has repeated windows, with its digest as ``key``."""

    def search_suffix_arrays(batches: Batches) -> Batches:
        for batch, bounds in rebatch_by_group(batches, "anchor"):
            group_bytes = np.diff(
                lengths_to_offsets(pc.binary_length(batch["bytes"]).to_numpy())[bounds]
            )
            for start, stop in slice_bounds(group_bytes, _BLOCK_BYTES):
                yield _search_block(batch[bounds[start] : bounds[stop]], window_size)

    # Deduplicate across tasks, which may have read the same segments from duplicate rows.
    deduplicated = (
        segments.drop("crowded")
        .repartition("anchor")
        .dropDuplicates(["anchor", "digest"])
    )
    sorted_segments = deduplicated.sortWithinPartitions("anchor")
    return map_batches(
        sorted_segments, search_suffix_arrays, "key binary, start int, stop int"
    )


def _search_block(block: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    data = _SEPARATOR.join([*block["bytes"].to_pylist(), b""])
    order = suffix_array(data)
    # Adjacent suffixes with the same first ``window_size`` bytes get the same group id.
    group_ids = np.cumsum(lcp_array(data, order) < window_size)

    lengths = pc.binary_length(block["bytes"]).to_numpy()
    segment_ids = parent_indices(lengths + len(_SEPARATOR))[order]
    starts = order - lengths_to_offsets(lengths + len(_SEPARATOR))[segment_ids]
    in_bounds = starts + window_size <= lengths[segment_ids]
    segment_ids = segment_ids[in_bounds]
    starts = starts[in_bounds].astype(np.int32)
    group_ids = group_ids[in_bounds]
    is_repeated = (
        np.bincount(group_ids, block["copies"].to_numpy()[segment_ids])[group_ids] > 1
    )

    min_starts = lengths.astype(np.int32)
    max_starts = np.full(len(block), -1, np.int32)
    np.minimum.at(min_starts, segment_ids[is_repeated], starts[is_repeated])
    np.maximum.at(max_starts, segment_ids[is_repeated], starts[is_repeated])
    spans = pa.record_batch(
        {"key": block["digest"], "start": min_starts, "stop": max_starts + window_size}
    )
    return spans.filter(max_starts >= 0)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text. Spans must be sorted."""
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        merged_spans, kept_chunks, position = [], [], 0
        for span in text_spans or ():
            if not merged_spans or span["start"] > position:
                kept_chunks.append(text[position : span["start"]])
                merged_spans.append(span)
            position = merged_spans[-1]["stop"] = max(position, span["stop"])
        results.append((b"".join([*kept_chunks, text[position:]]), merged_spans))
    return pa.array(results, _REMOVAL_ARROW_TYPE)
