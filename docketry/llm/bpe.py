"""Byte-level BPE with a linear-time backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that the
pair is the encoding of its own bytes (Berglund and van der Merwe, 2023). The encoder therefore never replays merges: it
greedily picks the longest token compatible with the previous one, and backtracks when there is none.
"""

from array import array
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import (
    binaries,
    flatten_bytes,
    flatten_lists,
    lists,
    sliced_udf,
)
from docketry.llm.rows import pack_rows, unpack_rows, sanitize_utf8
from docketry.llm.vocabularies import ByteLevelVocabulary, load_byte_level_vocabulary

# Per-task entry limit for both the pre-token cache and the pair compatibility cache.
_MAX_CACHE_SIZE = 300_000
# The caches persist across slices, so small slices greatly reduce memory use at little runtime cost.
_SLICE_BYTES = 2**20
_NO_MERGE = 2**31


def encode_texts(
    docs: DataFrame, tokenizer_path: str, as_bytes: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column matching the ``tokenizers`` output for the full text, without adding special tokens.

    IDs are returned as an array, or as packed little-endian 32-bit integers if ``as_bytes`` is set. Special tokens
    that appear in the text map to their own IDs. Null and empty texts produce no IDs. Each row is encoded
    independently, without a shuffle, regardless of its length. An empty input produces an empty DataFrame.
    """
    codec = Codec(load_byte_level_vocabulary(tokenizer_path))
    encode_udf = sliced_udf(
        lambda texts: codec.encode(texts, as_bytes),
        _token_ids_type(as_bytes),
        _SLICE_BYTES,
    )
    return docs.withColumn("token_ids", encode_udf(F.expr(sanitize_utf8("text"))))


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` text column from ``token_ids``, which may be an array or packed bytes.

    Null and unknown IDs are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    codec = Codec(load_byte_level_vocabulary(tokenizer_path))
    return df.withColumn("decoded", sliced_udf(codec.decode, "STRING")("token_ids"))


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, as_bytes: bool = False
) -> DataFrame:
    """Apply the equivalent of :func:`encode_texts` and :func:`decode_ids` in a single Python UDF."""
    codec = Codec(load_byte_level_vocabulary(tokenizer_path))

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts, as_bytes)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = sliced_udf(
        round_trip,
        f"STRUCT<token_ids: {_token_ids_type(as_bytes)}, decoded: STRING>",
        _SLICE_BYTES,
    )
    packed_df = pack_rows(docs, coded=round_trip_udf(F.expr(sanitize_utf8("text"))))
    return unpack_rows(packed_df.select("row", "coded.*"), "token_ids", "decoded")


class Codec:
    """Encodes and decodes batches. Each distinct pre-token is encoded once and cached for later batches."""

    def __init__(self, vocabulary: ByteLevelVocabulary):
        self._vocabulary = vocabulary
        self._encoder = BacktrackingEncoder(vocabulary)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, as_bytes: bool = False) -> pa.Array:
        """Return the token IDs of each text."""
        offsets, pre_tokens = flatten_lists(self._vocabulary.pre_tokens(texts))
        dict_encoded = pre_tokens.dictionary_encode()
        cache, encode = self._remembered, self._encoder.encode
        if len(cache) > _MAX_CACHE_SIZE:
            cache.clear()
        cache |= {
            content: array("i", [id_]).tobytes()
            for content, id_ in self._vocabulary.special.items()
        }
        encodings = [
            cache.get(pre_token)
            or cache.setdefault(pre_token, array("i", encode(pre_token)).tobytes())
            for pre_token in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        byte_offsets, data = flatten_bytes(
            pa.array(encodings, pa.binary()).take(dict_encoded.indices)
        )
        return (binaries if as_bytes else lists)(
            byte_offsets[offsets] // 4, data.view(np.int32)
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of IDs to text, gathering token bytes from a single buffer via the offset table."""
        tokens = self._vocabulary.tokens
        if pa.types.is_nested(token_ids.type):
            offsets, ids = flatten_lists(token_ids)
            ids = ids.cast(pa.int64()).fill_null(-1).to_numpy()
        else:
            byte_offsets, data = flatten_bytes(token_ids)
            offsets = byte_offsets // 4
            ids = data.view(np.int32)
        token_offsets, data = flatten_bytes(
            tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        )
        raw_texts = binaries(token_offsets[offsets], data).to_pylist()
        return pa.array(
            [raw_text.decode(errors="replace") for raw_text in raw_texts], pa.string()
        )


class BacktrackingEncoder:
    """Finds the unique sequence of compatible tokens that encodes a pre-token."""

    def __init__(self, vocabulary: ByteLevelVocabulary):
        self._spellings = [
            content.decode("latin-1") for content in vocabulary.tokens.to_pylist()
        ]
        self._size = vocab_size = len(self._spellings)
        self._lengths = [len(token_str) for token_str in self._spellings]
        self._made_at = [-1] * vocab_size
        self._left_part = [-1] * vocab_size
        self._right_part = [-1] * vocab_size
        self._pair_ranks: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}

        # A merged token is reachable only if both of its parts are and no earlier merge crosses their boundary.
        reachable = set(vocabulary.byte_ids.tolist())
        for left, right, merged, rank in vocabulary.merges.tolist():
            if left not in reachable or right not in reachable:
                raise ValueError(
                    f"Merge {rank} uses a token that no earlier merge makes"
                )
            if self._stay_apart(left, right):
                reachable.add(merged)
                (
                    self._made_at[merged],
                    self._left_part[merged],
                    self._right_part[merged],
                ) = (rank, left, right)
                self._pair_ranks[left * vocab_size + right] = rank
        self._ids = {self._spellings[token]: token for token in reachable}
        self._next_shorter = [
            self._longest_prefix(token_str[:-1]) for token_str in self._spellings
        ]

    def encode(self, pre_token: bytes) -> list[int]:
        """Return the token IDs of a pre-token. Dead-end positions are never retried, which bounds backtracking."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._compatible
        vocab_size = self._size
        num_bytes = len(pre_token)
        # Matches are ordered by end position, so the last match for each start is the longest. -1 marks a dead end.
        longest_match = [0] * (num_bytes + 1)
        for last_idx, (offset, token) in self._automaton.iter(
            pre_token.decode("latin-1")
        ):
            longest_match[last_idx - offset] = token

        tokens, pos, token = [], 0, longest_match[0]
        while pos < num_bytes:
            end = pos + lengths[token]
            is_valid = longest_match[end] >= 0
            if is_valid and tokens:
                is_valid = compatible.get(tokens[-1] * vocab_size + token)
                if is_valid is None:
                    is_valid = self._judge(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                pos, token = end, longest_match[end]
                continue
            while (token := next_shorter[token]) < 0:
                longest_match[pos] = -1
                token = tokens.pop()
                pos -= lengths[token]
        return tokens

    def _judge(self, left: int, right: int) -> bool:
        """Compute and cache the compatibility of a token pair. The full table would be too large to precompute."""
        if len(self._compatible) > _MAX_CACHE_SIZE:
            self._compatible.clear()
        return self._compatible.setdefault(
            left * self._size + right, self._stay_apart(left, right)
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two adjacent tokens are compatible.

        Undo the merges at their boundary, latest first, and verify that no merge across it would have applied earlier.
        """
        rank_limit = _NO_MERGE
        while self._pair_ranks.get(left * self._size + right, _NO_MERGE) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._right_part[left]
            elif self._made_at[right] >= 0:
                # On equal rank the leftmost pair merges first, which here is the pair crossing the boundary.
                rank_limit = self._made_at[right] + 1
                right = self._left_part[right]
            else:
                return True
        return False

    def _longest_prefix(self, token_str: str) -> int:
        while token_str and token_str not in self._ids:
            token_str = token_str[:-1]
        return self._ids.get(token_str, -1)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token_str, token in self._ids.items():
            automaton.add_word(token_str, (len(token_str) - 1, token))
        automaton.make_automaton()
        return automaton


def _token_ids_type(as_bytes: bool) -> str:
    return "BINARY" if as_bytes else "ARRAY<INT>"
