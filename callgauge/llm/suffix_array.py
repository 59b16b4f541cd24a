"""Build the suffix array and longest common prefix (LCP) array for a block of bytes.

Suffixes are sorted in two stages. A suffix is *S-type* if it is smaller than the suffix starting at
the next byte, and *L-type* otherwise. Only S-type suffixes are sorted by comparison; the order of
L-type suffixes is induced from them (Itoh and Tanaka, 1999; Ko and Aluru, 2003).
"""

import numpy as np

from callgauge.llm.arrays import sliding_uint64, is_run_start, lengths_to_offsets

# The group rank, sort key and suffix index are packed into one 64-bit integer.
_FIELD_BITS = 21
MAX_BYTES = (1 << _FIELD_BITS) - 1
_SYMBOL_BITS = 10


def suffix_array(data: bytes) -> np.ndarray:
    """Return suffix offsets in lexicographic order. ``data`` must not exceed ``MAX_BYTES``."""
    if len(data) > MAX_BYTES:
        raise ValueError(f"a block holds at most {MAX_BYTES} bytes, not {len(data)}")
    if not data:
        return np.zeros(0, np.int64)
    text = np.frombuffer(data, np.uint8)
    return _induced_sort(text, _sort_s_type_suffixes(text, _is_s_type(text)))


def lcp_array(data: bytes, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array ``order``.

    If a pair of suffixes continues the match of the pair one byte earlier, both matches end at the
    same position. Bytes are therefore compared only for the remaining (irreducible) pairs.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    text = np.frombuffer(data + b"\0", np.uint8)
    predecessors = np.empty(size, np.int64)
    predecessors[order] = np.append(size, order[:-1])
    is_reducible = (np.diff(predecessors) == 1) & (
        text[: size - 1] == text[predecessors[:-1]]
    )
    irreducible = np.flatnonzero(np.append(True, ~is_reducible))
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends)[order] - order


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, whose first byte is less than the next differing byte."""
    is_new_run = is_run_start(text)
    run_bytes = text[is_new_run]
    return np.append(run_bytes[:-1] < run_bytes[1:], False)[np.cumsum(is_new_run) - 1]


def _sort_s_type_suffixes(text: np.ndarray, s_type_mask: np.ndarray) -> np.ndarray:
    """Return the offsets of the S-type suffixes in lexicographic order (stage one)."""
    starts = np.flatnonzero(s_type_mask)
    count = len(starts)
    # S-type suffixes sort after L-type ones with the same first byte. The end sentinel is 0.
    symbols = np.append(2 * text.astype(np.int64) + s_type_mask + 1, [0, 0])
    symbol_pairs = symbols[:-1] << _SYMBOL_BITS | symbols[1:]
    gaps = np.diff(starts, append=len(text))
    ranks = np.append(np.zeros(count, np.int64), -1)

    # Compare bytes up to the next S-type suffix.
    tied, depth = np.arange(count), 0
    while len(tied):
        tied = _refine_ranks(ranks, tied, symbol_pairs[starts[tied] + depth])
        depth += 2
        tied = tied[gaps[tied] >= depth]
    # Break the remaining ties by prefix doubling on the ranks of later S-type suffixes.
    tied, step = np.arange(count), 1
    while len(tied):
        tied = _refine_ranks(ranks, tied, ranks.take(tied + step, mode="clip") + 1)
        step *= 2

    sorted_suffixes = np.empty(count, np.int64)
    sorted_suffixes[ranks[:count]] = starts
    return sorted_suffixes


def _refine_ranks(
    ranks: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Break ties in ``ranks`` in place using ``keys``, and return the indices still tied.

    A rank is its group's start position in the final order. ``indices`` must cover entire groups.
    """
    packed = (ranks[indices] << _FIELD_BITS | keys) << _FIELD_BITS | indices
    packed.sort()
    indices = packed & MAX_BYTES
    old_ranks = packed >> 2 * _FIELD_BITS
    is_group_start = is_run_start(packed >> _FIELD_BITS)
    positions = np.arange(len(packed), dtype=np.int32)
    old_group_starts = np.maximum.accumulate(positions * is_run_start(old_ranks))
    ranks[indices] = old_ranks + (
        np.maximum.accumulate(positions * is_group_start) - old_group_starts
    )
    return indices[~(is_group_start & np.append(is_group_start[1:], True))]


def _induced_sort(text: np.ndarray, s_suffixes: np.ndarray) -> np.ndarray:
    """Scan first-byte buckets in ascending order, inserting each L-type predecessor (stage two)."""
    bucket_sizes = np.bincount(text, minlength=256)
    bounds = lengths_to_offsets(bucket_sizes)
    s_bounds = lengths_to_offsets(np.bincount(text[s_suffixes], minlength=256))
    order = np.empty(len(text), np.int64)
    order[np.arange(len(s_suffixes)) + (bounds - s_bounds)[1:][text[s_suffixes]]] = (
        s_suffixes
    )
    bucket_heads = bounds[:-1].copy()
    # The byte preceding each position, or -1 for the first position.
    prev_bytes = np.append(-1, text[:-1]).astype(np.int16)

    order[bucket_heads[text[-1]]] = len(text) - 1
    bucket_heads[text[-1]] += 1
    for byte in np.flatnonzero(bucket_sizes):
        # Runs of the same byte append to the current bucket during the scan.
        pending = order[bounds[byte] : bucket_heads[byte]]
        while len(pending := pending[prev_bytes[pending] == byte] - 1):
            order[bucket_heads[byte] : bucket_heads[byte] + len(pending)] = pending
            bucket_heads[byte] += len(pending)
        bucket = order[bounds[byte] : bounds[byte + 1]]
        l_suffixes = bucket[prev_bytes[bucket] > byte] - 1
        l_suffixes = l_suffixes[np.argsort(text[l_suffixes], kind="stable")]
        l_counts = np.bincount(text[l_suffixes], minlength=256)
        order[
            np.arange(len(l_suffixes))
            + (bucket_heads - lengths_to_offsets(l_counts)[:-1])[text[l_suffixes]]
        ] = l_suffixes
        bucket_heads += l_counts
    return order


def _match_lengths(
    data: bytes, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of offsets, comparing eight bytes at a time."""
    words = sliding_uint64(data + bytes(8))
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int64)
    active, depth = np.arange(len(left_starts)), 0
    while len(active):
        difference = (
            words[left_starts[active] + depth] ^ words[right_starts[active] + depth]
        )
        trailing_zeros = np.bitwise_count(~difference & (difference - np.uint64(1)))
        lengths[active] += trailing_zeros >> 3
        depth += 8
        active = active[difference == 0]
        active = active[max_lengths[active] > depth]
    return np.minimum(lengths, max_lengths)
