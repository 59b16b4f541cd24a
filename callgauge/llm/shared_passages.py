"""Find passages of a minimum word count that occur in more than one text.

A *window* is ``min_words`` consecutive words, and its *anchor* (minimizer) is the minimum hash of
its n-grams of one third that length. Adjacent windows with the same anchor form a *segment*, and
identical segments are deduplicated into a *variant*. A variant found in two texts is fully shared.
Identical windows have the same anchor, so individual windows are shuffled only for anchors with
multiple variants.

Every step is an aggregation or join that Spark can parallelize, even for very frequent passages.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.llm.arrays import (
    hash_pairs,
    hash_strings,
    is_run_start,
    minimizer_positions,
    extend_rolling_hashes,
    parent_indices,
    element_positions,
)
from callgauge.llm.frames import skew_safe_join, workspace
from callgauge.llm.tasks import Batches, map_batches
from callgauge.llm.words import split_words
from callgauge.sources.scratch import checkpoint


def shared_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return ``key`` and ``shared_spans`` for each text that shares a window with another.

    Spans are the maximal ranges covered by shared windows, as ``start`` and ``stop`` word offsets.
    ``texts`` must have a ``key`` column from ``row_key`` and a non-null ``text`` column.
    """
    with workspace(texts.sparkSession, "shared-passages") as materialize:
        candidates = materialize(
            _with_recurring_anchor(materialize(_split_segments(texts, min_words)))
        )
        variants = materialize(
            candidates.groupBy("anchor", "digest", "n_windows").agg(
                (F.count_if("first_in_text") > 1).alias("shared"),
                F.min(F.struct("key", "start")).alias("place"),
            )
        )
        windows = materialize(
            _explode_windows(_with_recurring_anchor(variants), texts, min_words)
        )
        is_shared = F.max("shared") | (F.min("holder") != F.max("holder"))
        shared_windows = (
            windows.groupBy("window").agg(is_shared.alias("common")).filter("common")
        )
        # All windows in a segment overlap, so the shared ones form a single contiguous span.
        partial_matches = (
            skew_safe_join(
                windows.filter("NOT shared"), shared_windows.select("window"), "window"
            )
            .groupBy("digest")
            .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        )
        full_matches = variants.filter("shared").selectExpr(
            "digest", "0 AS first", "n_windows - 1 AS last"
        )
        matched_spans = skew_safe_join(
            candidates, full_matches.unionByName(partial_matches), "digest"
        ).selectExpr(
            "key", "start + first AS start", f"start + last + {min_words} AS stop"
        )
        spans = F.sort_array(F.collect_set(F.struct("start", "stop")))
        spans_by_doc = matched_spans.groupBy("key").agg(spans.alias("spans"))
        return checkpoint(
            spans_by_doc.select(
                "key", _merge_spans(F.col("spans")).alias("shared_spans")
            )
        )


def _with_recurring_anchor(df: DataFrame) -> DataFrame:
    recurring_anchors = df.groupBy("anchor").count().filter("count > 1")
    return skew_safe_join(df, recurring_anchors.select("anchor"), "anchor")


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word, in input order."""
    words = split_words(texts)
    return hash_strings(words.distinct)[words.codes], words.rows


def _split_segments(texts: DataFrame, min_words: int) -> DataFrame:
    """Return one row per segment. Each window is in exactly one segment."""
    anchor_words = max(1, min_words // 3)

    def fingerprint_segments(batches: Batches) -> Batches:
        for batch in batches:
            hashes, rows = _word_hashes(batch["text"])
            if len(rows) < min_words:
                continue
            starts = np.flatnonzero(
                rows[: len(rows) - min_words + 1] == rows[min_words - 1 :]
            )
            ngram_hashes = extend_rolling_hashes(hashes, 1, anchor_words)
            anchors = ngram_hashes[
                minimizer_positions(ngram_hashes, min_words - anchor_words + 1)[starts]
            ]
            run_starts = np.flatnonzero(
                is_run_start(anchors) | is_run_start(rows[starts])
            )
            # Cap the segment length, since periodic text can keep the same anchor indefinitely.
            boundaries = np.flatnonzero(
                element_positions(np.diff(run_starts, append=len(starts))) % min_words
                == 0
            )
            segment_starts = starts[boundaries]
            window_counts = np.diff(boundaries, append=len(starts))

            window_hashes = extend_rolling_hashes(ngram_hashes, anchor_words, min_words)
            segment_rows = rows[segment_starts]
            endpoint_hashes = hash_pairs(
                window_hashes[segment_starts],
                window_hashes[segment_starts + window_counts - 1],
            )
            digests = hash_pairs(endpoint_hashes, window_counts.astype(np.uint64))
            _, unique_indices = np.unique(
                hash_pairs(digests, segment_rows.astype(np.uint64)), return_index=True
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(segment_rows),
                    "start": (
                        segment_starts - np.searchsorted(rows, segment_rows)
                    ).astype(np.int32),
                    "n_windows": window_counts.astype(np.int32),
                    "anchor": anchors[boundaries].view(np.int64),
                    "digest": digests.view(np.int64),
                    "first_in_text": np.bincount(
                        unique_indices, minlength=len(boundaries)
                    )
                    > 0,
                }
            )

    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, "
        "start int, n_windows int, anchor bigint, digest bigint, first_in_text boolean"
    )
    return map_batches(texts, fingerprint_segments, schema)


def _explode_windows(
    variants: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Return one row per window of each variant, read from its representative occurrence."""
    passthrough_cols = ["digest", "shared", "holder"]

    def hash_windows(batches: Batches) -> Batches:
        for batch in batches:
            hashes, rows = _word_hashes(batch["text"])
            requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            text_starts = np.searchsorted(rows, pc.list_parent_indices(batch["wanted"]))
            window_counts = requests["n_windows"].to_numpy()
            segment_ids, offsets = parent_indices(window_counts), element_positions(
                window_counts
            )
            starts = (text_starts + requests["start"].to_numpy())[segment_ids] + offsets
            yield pa.record_batch(
                {
                    "window": extend_rolling_hashes(hashes, 1, min_words)[starts].view(
                        np.int64
                    ),
                    "offset": offsets.astype(np.int32),
                    **{
                        name: requests[name].take(segment_ids)
                        for name in passthrough_cols
                    },
                }
            )

    requests_by_key = (
        variants.withColumn("holder", F.col("place.key.content"))
        .groupBy("place.key")
        .agg(
            F.collect_list(
                F.struct("place.start", "n_windows", *passthrough_cols)
            ).alias("wanted")
        )
    )
    schema = "window bigint, offset int, digest bigint, shared boolean, holder bigint"
    return map_batches(
        skew_safe_join(texts, requests_by_key, "key").drop("key"), hash_windows, schema
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans``. Starts and stops must both be in ascending order."""

    def has_gap_before(index: Column) -> Column:
        has_gap = F.get(spans, index - 1)["stop"] < F.get(spans, index)["start"]
        return F.coalesce(has_gap, F.lit(True))

    return F.zip_with(
        F.filter(spans, lambda _, index: has_gap_before(index)),
        F.filter(spans, lambda _, index: has_gap_before(index + 1)),
        lambda first, last: first.withField("stop", last["stop"]),
    )
