"""Exact token counts using vectorized byte-pair encoding (BPE), merging a batch's distinct pre-tokens in lockstep."""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import flatten_lists, lists, lengths_to_offsets, sliced_udf
from docketry.llm.rows import sanitize_utf8
from docketry.llm.vocabularies import (
    ByteLevelVocabulary,
    SentencePieceVocabulary,
    load_vocabulary,
)

# Each vectorized step applies one merge per sequence, so the cost is quadratic in length. Longer sequences use a heap.
_MAX_VECTORIZED_SYMBOLS = 256
_SEQUENCES_PER_BATCH = 8_192
_NO_MERGE_RANK = 2**31 - 1


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's own count for the full text, excluding BOS and EOS tokens.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a byte-level ``.json``. Null and empty texts count as 0. Each
    row is counted independently, without truncation or a shuffle. Empty input produces empty output.
    """
    count_udf = sliced_udf(
        VectorizedBpeMerger(load_vocabulary(tokenizer_path)).count, "BIGINT"
    )
    return docs.withColumn("n_tokens", count_udf(F.expr(sanitize_utf8("text"))))


class VectorizedBpeMerger:
    """Applies BPE merges to ragged arrays, stored as the concatenated symbols of many sequences plus their lengths."""

    def __init__(self, vocabulary: ByteLevelVocabulary | SentencePieceVocabulary):
        self._vocabulary = vocabulary
        left, right, self._merged, ranks = vocabulary.merges.T.copy()
        self._pairs = pd.Index(_pack_pair_keys(left, right))
        self._ranks = np.append(ranks, np.int32(_NO_MERGE_RANK))

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        offsets, pre_token_indices, merged = self._merge_distinct(texts)
        return pa.array(
            np.diff(
                lengths_to_offsets(
                    merged.value_lengths().to_numpy()[pre_token_indices]
                )[offsets]
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        offsets, pre_token_indices, merged = self._merge_distinct(texts)
        id_offsets, ids = flatten_lists(merged.take(pre_token_indices))
        return lists(id_offsets[offsets], ids)

    def _merge_distinct(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return each text's pre-token offset, each pre-token's dictionary index, and each dictionary entry's tokens."""
        offsets, pre_tokens = flatten_lists(self._vocabulary.pre_tokens(texts))
        encoded = pre_tokens.dictionary_encode()
        merged = [
            self._merge(
                *self._vocabulary.symbols(
                    encoded.dictionary[start : start + _SEQUENCES_PER_BATCH]
                )
            )
            for start in range(0, max(len(encoded.dictionary), 1), _SEQUENCES_PER_BATCH)
        ]
        return offsets, encoded.indices.to_numpy(), pa.concat_arrays(merged)

    def _merge(self, offsets: np.ndarray, symbols: np.ndarray) -> pa.ListArray:
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_SYMBOLS
        finished = self._merge_in_step(
            np.flatnonzero(is_short),
            lengths[is_short],
            symbols[is_short.repeat(lengths)],
        )
        for seq_id in np.flatnonzero(~is_short):
            token_ids = self._merge_by_heap(
                symbols[offsets[seq_id] : offsets[seq_id + 1]].tolist()
            )
            finished.append(([seq_id], [len(token_ids)], np.array(token_ids, np.int32)))
        seq_ids, lengths, symbols = map(np.concatenate, zip(*finished))
        return lists(lengths_to_offsets(lengths), symbols).take(np.argsort(seq_ids))

    def _merge_in_step(
        self, seq_ids: np.ndarray, lengths: np.ndarray, symbols: np.ndarray
    ) -> list[tuple]:
        """Apply every sequence's lowest-ranked pair at once, again and again.

        Returns the numbers, lengths and symbols of the sequences in the groups in which they ran out of pairs.
        """
        finished = [(seq_ids[:0], lengths[:0], symbols[:0])]
        ranks = self._ranks[self._find(symbols, np.roll(symbols, -1))]
        positions = np.arange(len(symbols))
        while len(seq_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            # Pack the position into the low bits to break ties toward the leftmost pair.
            best_pairs = np.minimum.reduceat(
                _pack_pair_keys(ranks, positions[: len(ranks)]), offsets[:-1]
            )
            is_active = best_pairs >> 32 != _NO_MERGE_RANK
            keep_mask = is_active.repeat(lengths)
            finished.append(
                (seq_ids[~is_active], lengths[~is_active], symbols[~keep_mask])
            )

            merge_pos = best_pairs[is_active] & 0xFFFFFFFF
            merged = symbols[merge_pos] = self._merged[
                self._find(symbols[merge_pos], symbols[merge_pos + 1])
            ]
            ranks[merge_pos - 1] = self._ranks[
                self._find(symbols[merge_pos - 1], merged)
            ]
            ranks[merge_pos] = self._ranks[
                self._find(merged, symbols.take(merge_pos + 2, mode="clip"))
            ]
            keep_mask[merge_pos + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            seq_ids = seq_ids[is_active]
            lengths = lengths[is_active] - 1
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
        return finished

    def _merge_by_heap(self, symbols: list[int | None]) -> list[int]:
        """Merge one long sequence using a heap and a linked list, in the same order as the vectorized path."""
        symbols = [None, *symbols, None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_merge_rule(pos: int) -> tuple[int, int] | None:
            return self._rules.get((symbols[pos], symbols[next_pos[pos]]))

        heap = [
            rule[1] << 32 | pos
            for pos in range(len(symbols) - 1)
            if (rule := get_merge_rule(pos))
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if (rule := get_merge_rule(pos)) and rule[1] == rank:
                symbols[pos], symbols[next_pos[pos]] = rule[0], None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if rule := get_merge_rule(changed_pos):
                        heapq.heappush(heap, rule[1] << 32 | changed_pos)
        return [symbol for symbol in symbols if symbol is not None]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each pair in the merge table, or -1 if it is absent."""
        return self._pairs.get_indexer(_pack_pair_keys(left, right))

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (merged, rank)
            for left, right, merged, rank in self._vocabulary.merges.tolist()
        }


def _pack_pair_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low
