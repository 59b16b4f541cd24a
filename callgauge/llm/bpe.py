"""Byte-level BPE encoding and decoding with a given vocabulary of ranked tokens.

A regex splits each text into pre-tokens, which are resolved in two stages. Those already in the
vocabulary are looked up with a minimal perfect hash. The rest are split into a linked list of
bytes, and adjacent pairs are merged in rank order using a min-heap.
"""

import base64
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from callgauge.functions.columns import column
from callgauge.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    unpack_string_array,
)
from callgauge.llm.frames import text_or_empty, with_fields
from callgauge.llm.perfect_hash import PerfectHash
from callgauge.llm.tasks import make_sliced_udf
from callgauge.sources.files import FileSystem

# Matches contractions, letter/digit/symbol runs with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_BYTES = 4
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
# Per-worker merge cache limits: maximum number of entries and maximum pre-token size in bytes.
_REMEMBERED_PIECES = 1 << 19
_REMEMBERED_BYTES = 32


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its ID and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._splitter = regex.compile(pattern)
        self._whole_tokens = PerfectHash(pa.array(list(ranks), pa.large_binary()))
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._merged: dict[bytes, bytes] = {}
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = [
            id_to_token.get(rank, _REPLACEMENT_BYTES)
            for rank in range(max(id_to_token) + 2)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = filter(
            None, map(str.split, FileSystem(spark, path).read_text(path).splitlines())
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs, resolving each distinct pre-token once."""
        matches = [
            self._splitter.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        piece_lists = pa.array(matches, pa.list_(pa.large_string()))
        pieces = piece_lists.flatten().cast(pa.large_binary()).dictionary_encode()

        indices = self._whole_tokens.find(pieces.dictionary)
        miss_mask = pa.array(indices < 0)
        get_cached = self._merged.get
        misses = pieces.dictionary.filter(miss_mask).to_numpy(zero_copy_only=False)
        merged_ids = pa.array(
            [get_cached(piece) or self._merge(piece) for piece in misses],
            "large_binary",
        )

        # Pack each pre-token's IDs as bytes so that Arrow handles the concatenation.
        single_ids = binary_array(
            np.arange(len(indices) + 1) * _ID_BYTES, self._ids[indices]
        )
        piece_ids = pc.replace_with_mask(single_ids, miss_mask, merged_ids)
        offsets, data = unpack_string_array(piece_ids.take(pieces.indices))
        return list_array(
            offsets[piece_lists.offsets] // _ID_BYTES, data.view(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        offsets, data = unpack_string_array(self._tokens.take(ids))
        return binary_array(
            offsets[lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())], data
        )

    def _merge(self, piece: bytes) -> bytes:
        packed_ids = array("i", merge_bytes(piece, self._ranks)).tobytes()
        if len(piece) <= _REMEMBERED_BYTES:
            if len(self._merged) >= _REMEMBERED_PIECES:
                self._merged.clear()
            self._merged[piece] = packed_ids
        return packed_ids


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the token IDs."""
    size, get_rank = len(piece), ranks.get
    # Linked-list nodes are indexed by start offset. Removed nodes point to the end of the list.
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != stop:
            continue
        next_start[start], next_start[middle], prev_start[stop] = stop, size, start
        if start and (rank := get_rank(piece[prev_start[start] : stop])) is not None:
            heappush(heap, (rank, prev_start[start], stop))
        if (
            stop < size
            and (rank := get_rank(piece[start : next_start[stop]])) is not None
        ):
            heappush(heap, (rank, start, next_start[stop]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    decoded_column: str | None = None,
) -> DataFrame:
    """Tokenize each text into ``token_ids``, without truncation, special tokens or a shuffle.

    If ``decoded_column`` is set, also add the decoded bytes under that name. This needs half as
    many Python workers as a separate ``decode_ids`` call.

    Null and empty texts produce empty arrays. Rows are encoded independently, so duplicates are
    preserved and empty input produces empty output. A pre-token of n bytes takes O(n log n) time.
    Existing columns with the output names are replaced.
    """
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    output_schema = StructType().add("token_ids", ArrayType(IntegerType()))
    if decoded_column:
        output_schema.add(decoded_column, "binary")

    def encode(texts: pa.Array) -> pa.Array:
        fields = [broadcast_vocab.value.encode(texts)]
        if decoded_column:
            fields.append(broadcast_vocab.value.decode(fields[0]))
        return pa.StructArray.from_arrays(fields, output_schema.names)

    encode_udf = make_sliced_udf(spark, encode, output_schema.toDDL())
    return with_fields(
        docs, encode_udf(text_or_empty(text_column)), output_schema.names
    )


def decode_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    bytes_column: str = "decoded",
) -> DataFrame:
    """Decode each array of token IDs into ``bytes_column``, replacing any column of that name.

    A null array decodes to empty bytes, and a null or unknown ID decodes to U+FFFD.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = make_sliced_udf(
        docs.sparkSession, lambda ids: broadcast_vocab.value.decode(ids), "binary"
    )
    empty_ids = F.array().cast("array<int>")
    return docs.withColumn(
        bytes_column, decode_udf(F.coalesce(column(ids_column), empty_ids))
    )
