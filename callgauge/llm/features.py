"""Hashed binary n-gram features of full texts, used by the linear classifiers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callgauge.llm.arrays import (
    binary_array,
    hash_strings,
    is_run_start,
    list_array,
    unpack_list_array,
    lengths_to_offsets,
    parent_indices,
    mix64,
    sorted_distinct,
    unpack_string_array,
)
from callgauge.llm.words import TokenizedTexts, ngrams, split_words

FEATURE_BITS = 20
FEATURE_COUNT = 1 << FEATURE_BITS

# Yields the n-grams of a batch of texts as (hashes, row indices) pairs.
NgramExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]

_STEM_LENGTHS = (4, 5, 7)
_REPEATED_WORD_HASH = np.uint64(0x5EED5EED5EED5EED)


def _classify_byte(byte: int) -> int:
    """Return the character class of a byte. Non-ASCII bytes count as lowercase letters."""
    character = chr(byte)
    if byte >= 128 or character.islower():
        return ord("a")
    if character.isupper():
        return ord("A")
    return ord("0") if character.isdigit() else byte


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)
_IS_SYMBOL = ~np.isin(_BYTE_CLASSES, list(b"aA0"))


@dataclass(frozen=True)
class Indicators:
    """A binary CSR matrix: row ``r`` has the features ``features[offsets[r]:offsets[r + 1]]``."""

    offsets: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        extractor: NgramExtractor,
        feature_mask: np.ndarray | None = None,
    ) -> "Indicators":
        """Build the feature matrix for ``texts``, optionally restricted to ``feature_mask``."""
        entries = []
        for hashes, rows in extractor(texts):
            features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
            selected = slice(None) if feature_mask is None else feature_mask[features]
            entries.append(rows[selected] << FEATURE_BITS | features[selected])
        entries = sorted_distinct(np.concatenate(entries))
        offsets = np.searchsorted(entries, np.arange(len(texts) + 1) << FEATURE_BITS)
        return cls(offsets, (entries & (FEATURE_COUNT - 1)).astype(np.int32))

    @classmethod
    def from_arrow(cls, feature_lists: pa.Array) -> "Indicators":
        """Build the matrix from an Arrow array with one list of feature indices per row."""
        return cls(*unpack_list_array(feature_lists))

    def to_arrow(self) -> pa.Array:
        """Return an Arrow array with one list of feature indices per row."""
        return list_array(self.offsets, self.features)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each element of ``features``."""
        return parent_indices(np.diff(self.offsets))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of the feature ``weights`` for each row."""
        return np.bincount(self.rows, weights[self.features], len(self))

    def holders(self, row_mask: np.ndarray) -> np.ndarray:
        """Return each feature's document frequency among the rows selected by ``row_mask``."""
        counts = np.zeros(FEATURE_COUNT, np.int64)
        np.add.at(counts, self.features[self._spread(row_mask)], 1)
        return counts

    def subset(self, row_mask: np.ndarray, feature_mask: np.ndarray) -> "Indicators":
        """Return the rows in ``row_mask``, keeping only the features in ``feature_mask``."""
        selected = np.flatnonzero(self._spread(row_mask) & feature_mask[self.features])
        row_lengths = np.diff(np.searchsorted(selected, self.offsets))
        return Indicators(
            lengths_to_offsets(row_lengths[row_mask]), self.features[selected]
        )

    def _spread(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, np.diff(self.offsets))


def style_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unnormalized word unigrams and bigrams, and word-shape n-grams of length 1 to 3.

    A shape is a word's pattern of uppercase, lowercase, digits and symbols, such as "Aa," or
    "A!!". A word that repeats the previous one gets a dedicated shape. Shapes let learned
    formatting patterns generalize to unseen words and languages.
    """
    words = split_words(texts)
    word_hashes = hash_strings(words.distinct)[words.codes]
    shapes = np.where(
        _is_repeated_word(words),
        _REPEATED_WORD_HASH,
        _shape_hashes(words.distinct)[words.codes],
    )
    yield word_hashes, words.rows
    yield ngrams(word_hashes, words.rows, 2)
    yield shapes, words.rows
    yield ngrams(shapes, words.rows, 2)
    yield ngrams(shapes, words.rows, 3)


def vocabulary_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word unigrams, bigrams and prefixes, ignoring case and ASCII symbols.

    Prefixes approximate stems, so an unseen form of a known word still matches. A repeated prefix
    yields an extra feature, since a single match may be a harmless word with the same prefix.
    """
    offsets, content = unpack_string_array(pc.utf8_lower(texts))
    normalized = binary_array(
        offsets, np.where(_IS_SYMBOL[content], np.uint8(ord(" ")), content)
    )
    words = split_words(normalized.view(pa.large_string()))
    word_hashes = hash_strings(words.distinct)[words.codes]
    yield word_hashes, words.rows
    yield ngrams(word_hashes, words.rows, 2)
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    for length in _STEM_LENGTHS:
        stems = hash_strings(
            pc.utf8_slice_codeunits(words.distinct, 0, length), seed=length
        )
        occurrences = (
            stems[words.codes[lengths >= length]],
            words.rows[lengths >= length],
        )
        yield occurrences
        yield _repeated_ngram_features(*occurrences)


def _repeated_ngram_features(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an extra feature for each n-gram that occurs more than once in the same row."""
    entries = np.sort(rows << 32 | (hashes >> np.uint64(32)).view(np.int64))
    duplicates = entries[~is_run_start(entries)]
    return mix64((duplicates & 0xFFFFFFFF).view(np.uint64)), duplicates >> 32


def _is_repeated_word(words: TokenizedTexts) -> np.ndarray:
    return ~(is_run_start(words.codes) | is_run_start(words.rows))


def _shape_hashes(words: pa.Array) -> np.ndarray:
    offsets, content = unpack_string_array(words)
    classes = _BYTE_CLASSES[content]
    keep_mask = is_run_start(classes) | _IS_SYMBOL[content]
    keep_mask[offsets[:-1]] = True
    return hash_strings(
        binary_array(lengths_to_offsets(keep_mask)[offsets], classes[keep_mask]), seed=1
    )
