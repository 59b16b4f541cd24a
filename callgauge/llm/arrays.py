"""Small NumPy and Arrow helpers for ragged arrays and hashing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[is_run_start(values)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def element_positions(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return each flattened element's position within its list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a numeric Arrow list array. Assumes no nulls."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        lists.flatten().to_numpy(),
    )


def unpack_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of an Arrow string or binary array. Assumes no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from byte ``offsets`` and a ``data`` buffer."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on uint64 values with full avalanche."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = left * _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _SECOND_MULTIPLIER
    return mixed


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    offsets, data = unpack_string_array(strings)
    byte_keys = (element_positions(np.diff(offsets)) << 8 | data).view(np.uint64)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64(byte_keys ^ np.uint64(seed << 48)), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read each full 8-byte sliding window of ``data`` as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,)).copy()


def extend_rolling_hashes(
    hashes: np.ndarray, window_size: int, target_size: int
) -> np.ndarray:
    """Extend rolling hashes from ``window_size`` to ``target_size`` items by repeated doubling."""
    while window_size < target_size:
        step = min(window_size, target_size - window_size)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's leftmost minimum, comparing the upper 32 bits."""
    count = len(hashes)
    index_mask = np.uint64(0xFFFFFFFF)
    packed = np.arange(count + -count % window_size, dtype=np.uint64)
    packed[:count] |= hashes & ~index_mask
    # Each window consists of a suffix of one block and a prefix of the next.
    blocks = packed.reshape(-1, window_size)
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    minima = np.minimum(
        suffix_min[: count - window_size + 1], prefix_min[window_size - 1 : count]
    )
    return (minima & index_mask).view(np.int64)
