"""Vectorized word tokenization and n-gram hashing over Arrow arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callgauge.llm.arrays import hash_pairs

# A word is a run of characters other than the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words in text order: word ``i`` is ``distinct[codes[i]]``.

    ``rows[i]`` is the index of its source text. String operations run once per distinct word.
    """

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` into matches of ``WORD_PATTERN``. The texts must be non-null."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(non_empty)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
    )


def ngrams(
    hashes: np.ndarray, row_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word n-gram that does not cross a row boundary."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, n):
        ngram_hashes = hash_pairs(ngram_hashes, hashes[offset : offset + count])
    same_row = row_indices[:count] == row_indices[n - 1 :]
    return ngram_hashes[same_row], row_indices[:count][same_row]
