"""Tests for suffix arrays and repeated span removal against brute-force references."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callgauge.llm import jobs
from callgauge.llm.repeated_spans import remove_repeated_spans
from callgauge.llm.suffix_array import lcp_array, suffix_array
from callgauge.session import session_settings
from tests.llm.support import (
    TEXT_SCHEMA,
    generate_text,
    generate_words,
    read_sample_rows,
)
from tests.support import assert_rows_equal, get_data_dir, write_stream_input, to_tuples

SMALL_ALPHABET_CHUNKS = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9]), max_size=40
)


def reference_span_removal(texts, window):
    """Yield the retained bytes and removed spans for each text."""
    contents = [(text or "").encode() for text in texts]
    ngrams_by_doc = [
        [c[i : i + window] for i in range(len(c) - window + 1)] for c in contents
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for content, ngrams in zip(contents, ngrams_by_doc):
        removal_mask = bytearray(len(content))
        for start in (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1):
            removal_mask[start : start + window] = b"\1" * window
        segments = groupby(range(len(content)), removal_mask.__getitem__)
        spans = [list(span) for is_removed, span in segments if is_removed]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield kept_bytes, [{"start": span[0], "stop": span[-1] + 1} for span in spans]


def assert_removal_matches_reference(frame, rows, window, **options):
    result = remove_repeated_spans(frame(TEXT_SCHEMA, rows), window, **options)
    expected = reference_span_removal([text for _, text in rows], window)
    assert_rows_equal(
        result.select("doc_id", "kept_bytes", "removed_spans"),
        [(doc_id, *removal) for (doc_id, _), removal in zip(rows, expected)],
    )


def reference_shared_spans(texts, window):
    """Yield the word spans that each text shares with other texts."""
    words = [tuple((text or "").encode().split()) for text in texts]
    ngrams_by_doc = [
        [w[i : i + window] for i in range(len(w) - window + 1)] for w in words
    ]
    doc_frequency = Counter(ngram for ngrams in ngrams_by_doc for ngram in set(ngrams))
    for ngrams in ngrams_by_doc:
        spans = []
        for start in (
            start for start, ngram in enumerate(ngrams) if doc_frequency[ngram] > 1
        ):
            if not spans or spans[-1]["stop"] < start:
                spans.append({"start": start})
            spans[-1]["stop"] = start + window
        yield spans


def assert_shared_spans_match_reference(frame, rows, window):
    result = remove_repeated_spans(frame(TEXT_SCHEMA, rows), min_shared_words=window)
    texts = [text for _, text in rows]
    expected = zip(
        reference_span_removal(texts, 400), reference_shared_spans(texts, window)
    )
    assert_rows_equal(
        result.select("doc_id", "kept_bytes", "removed_spans", "shared_spans"),
        [
            (doc_id, *removal, shared)
            for (doc_id, _), (removal, shared) in zip(rows, expected)
        ],
    )


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=60) | SMALL_ALPHABET_CHUNKS.map(b"".join))
def test_suffix_and_lcp_arrays_match_brute_force(data):
    order = sorted(range(len(data)), key=lambda start: data[start:])
    assert suffix_array(data).tolist() == order
    adjacent_pairs = zip([len(data), *order], order)
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]])) for a, b in adjacent_pairs
    ]
    assert lcp_array(data, suffix_array(data)).tolist() == expected_lcp


def test_removal_handles_edge_case_rows_and_min_length_boundary(frame):
    exact, short, split_text = (
        "".join(f"{n}{i:03d}" for i in range(100)) for n in "xyz"
    )
    inner_repeat = generate_text(90, 1)
    duplicate = generate_text(70, 2)
    rows = [
        *[(1, None), (2, ""), (3, "a" * 400), (4, "b" * 401), (5, "é€" * 900)],
        *[
            (6, f"<{exact}>"),
            (7, f"[{exact}]"),
            (8, f"<{short[1:]}>"),
            (9, f"[{short[1:]}]"),
        ],
        *[(10, split_text[:200]), (11, split_text[200:]), (12, split_text)],
        (13, f"{inner_repeat}|{generate_text(45_000, 3)}/{inner_repeat}"),
        *[(14, duplicate), (14, duplicate), (14, generate_text(70, 4))],
        *[(None, f"{exact}{inner_repeat}"), (None, generate_text(70, 5))],
    ]
    assert_removal_matches_reference(frame, rows, 400)


def test_skewed_anchors_are_searched_in_additional_rounds(frame):
    long = generate_text(16, 1)
    short = generate_text(9, 2)
    # Use few distinct contexts so that some extend the short passage to the minimum repeat length.
    contexts = [generate_text(3, seed) for seed in range(11)]
    passages = [
        f"{contexts[n % 7]} {short if n % 3 else long} {contexts[n % 11]}"
        for n in range(120)
    ]
    rows = [(n, f"{n} {passage} {n}") for n, passage in enumerate(passages)]
    assert_removal_matches_reference(frame, rows, 100, crowd_bytes=300)


def test_duplicate_rows_across_arrow_batches_do_not_overflow_block(spark):
    docs = spark.range(6000).selectExpr(
        "1 AS doc_id", f"'{generate_text(60, 1)}' AS text"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result = remove_repeated_spans(docs)
    assert to_tuples(result.select("kept_bytes")) == [(b"",)] * 6000


def test_removal_handles_empty_input_and_column_name_collisions(frame):
    schema = (
        f"{TEXT_SCHEMA}, key int, Kept_Bytes int, attached map<int, int>, `a.b` int"
    )
    assert to_tuples(remove_repeated_spans(frame(schema, []))) == []
    result = remove_repeated_spans(
        frame(schema, [(1, "x" + "ab" * 9, 2, 3, [(4, 5)], 6)]), 8
    )
    assert to_tuples(result.drop("text")) == [
        (1, 2, b"x", [(4, 5)], 6, [{"start": 1, "stop": 19}])
    ]


def test_rejects_window_larger_than_block(frame):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_spans(frame(TEXT_SCHEMA, []), 400, crowd_bytes=399)


def test_shared_spans_with_edge_case_rows(frame):
    passage, inner_repeat, duplicate, split_words = (
        generate_words(60, seed) for seed in range(4)
    )
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "a " * 300),
            (5, "b " * 300),
            (6, "b " * 51),
        ],
        *[
            (None, " ".join(["x", *passage, "y", *passage])),
            (None, "\t\n".join(passage)),
        ],
        (7, " ".join(inner_repeat * 3)),
        *[
            (8, " ".join(duplicate)),
            (8, " ".join(duplicate)),
            (8, " ".join(split_words)),
        ],
        *[(9, " ".join(split_words[:30])), (10, " ".join(split_words[30:]))],
    ]
    assert_shared_spans_match_reference(frame, rows, 51)
    assert_shared_spans_match_reference(frame, [], 51)


@pytest.mark.parametrize("window", [1, 14])
def test_shared_spans_with_skewed_anchors(frame, no_broadcasts, window):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(["ba", "zö"], k=rng.randrange(150))))
        for n in range(60)
    ]
    assert_shared_spans_match_reference(frame, rows, window)


def test_rejects_zero_min_shared_words(frame):
    with pytest.raises(ValueError, match="min_shared_words"):
        remove_repeated_spans(frame(TEXT_SCHEMA, []), min_shared_words=0)


def test_job_reports_shared_spans_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{c}{i}" for i in range(n)) for c, n in [("a", 51), ("b", 50)]
    )
    rows = [
        *[
            (1, f"one {over_limit} two", True, 51),
            (2, f"three {over_limit} four", True, 51),
        ],
        *[
            (3, f"one {at_limit} two", False, 0),
            (4, f"three {at_limit} four", False, 0),
        ],
        (5, None, False, 0),
    ]
    write_stream_input(
        tmp_path / "documents.parquet", TEXT_SCHEMA, [row[:2] for row in rows]
    )
    result = jobs.repeated_span_removal(spark, str(tmp_path))
    assert_rows_equal(
        result.select(
            "doc_id", "n_removed", "text", "shares_passage", "n_shared_words"
        ),
        [(doc_id, 0, text or "", *outcome) for doc_id, text, *outcome in rows],
    )


def test_job_matches_reference_with_task_retries(spark, vanishing_shuffles):
    docs = read_sample_rows("documents")
    expected = []
    shared = reference_shared_spans([d["text"] for d in docs], 51)
    for doc, (kept_bytes, spans) in zip(
        docs, reference_span_removal([d["text"] for d in docs], 400)
    ):
        size, digest = len(doc["text"].encode()), hashlib.sha256(kept_bytes).hexdigest()
        n_shared = sum(span["stop"] - span["start"] for span in next(shared))
        outcome = (
            bool(spans),
            kept_bytes.decode(errors="replace"),
            n_shared > 0,
            n_shared,
        )
        expected.append(
            (doc["doc_id"], size, size - len(kept_bytes), len(spans), digest, *outcome)
        )
    assert any(0 < removed < size for _, size, removed, *_ in expected)
    assert_rows_equal(
        jobs.repeated_span_removal(spark, get_data_dir("sf0.001")), expected
    )


def test_job_returns_cleaned_text_and_flags_documents_with_repeats(spark, tmp_path):
    passage, prefix, clean = (generate_text(70, seed) for seed in range(3))
    rows = [
        (1, f"one<{passage}>two", True, "one<>two"),
        (2, passage, True, ""),
        (3, clean, False, clean),
        (4, None, False, ""),
        # Synthetic case: é and è share their first UTF-8 byte, so the span ends mid-character.
        (5, f"({prefix}é)", True, "(\ufffd)"),
        (6, f"[{prefix}è]", True, "[\ufffd]"),
    ]
    write_stream_input(
        tmp_path / "documents.parquet", TEXT_SCHEMA, [row[:2] for row in rows]
    )
    result = jobs.repeated_span_removal(spark, str(tmp_path))
    assert_rows_equal(
        result.select("doc_id", "has_repeats", "text"),
        [(doc_id, *outcome) for doc_id, _, *outcome in rows],
    )
