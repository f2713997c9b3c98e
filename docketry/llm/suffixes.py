"""Vectorized routines for a word-level sparse suffix array: sample suffixes, match them, and remove duplicate spans."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from docketry.llm.batches import (
    binaries,
    flatten_bytes,
    flatten_lists,
    hash_words,
    lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    iter_slices,
    hash_windows,
    find_word_bounds,
)
from docketry.llm.rows import KEY_TYPE

ANCHORS = "ARRAY<STRUCT<anchor: BIGINT, occurrences: BIGINT>>"
SUFFIX_SCHEMA = f"anchor BIGINT, key {KEY_TYPE}, start INT, end INT, lead_in INT, words BINARY, is_later BOOLEAN"
MATCH_SCHEMA = f"key {KEY_TYPE}, start INT, end INT, is_later BOOLEAN"
SPAN_REMOVAL_TYPE = """STRUCT<text: STRING, n_repeated_words: BIGINT, n_removed_words: BIGINT,
    removed_spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>>"""

_BATCH_ROWS = 16_384


@dataclass(frozen=True)
class SparseSuffixArray:
    """A suffix array sampled at minimizer positions (Grabowski and Raniszewski, 2015).

    The *anchor* of each *window* of ``min_words`` words is its n-gram of ``anchor_words`` words with the lowest hash.
    Identical windows select the same anchor, so every duplicate is detectable from a sampled suffix. Adjacent windows
    usually share an anchor, so only about 2 / (``min_words`` - ``anchor_words``) of the suffixes are sampled.
    """

    min_words: int = 50
    anchor_words: int = 16

    def anchors(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct anchor hashes and the number of positions selected for each, as ``ANCHORS``."""
        minimizers = _Anchors(self, texts)
        order = np.lexsort((minimizers.hashes, minimizers.docs))
        doc_indices = minimizers.docs[order]
        hashes = minimizers.hashes[order]
        runs = np.union1d(run_offsets(doc_indices), run_offsets(hashes))
        anchor_counts = pa.StructArray.from_arrays(
            [hashes[runs[:-1]], np.diff(runs)], ["anchor", "occurrences"]
        )
        return lists(
            np.searchsorted(doc_indices[runs[:-1]], np.arange(len(texts) + 1)),
            anchor_counts,
        )

    def suffixes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``SUFFIX_SCHEMA`` rows at each document's ``shared`` anchors, with the words of each anchor's windows.

        Skewed (``crowded``) anchors are indexed densely instead: each of their windows is a suffix, grouped by all of
        its words. Duplicates within a batch are resolved locally and emitted as rows without words. Only the first
        document's windows are forwarded for matching, so that a very common passage does not overload a single task.
        """
        for raw_batch in batches:
            batch = raw_batch.take(
                np.unique(_ranks(raw_batch["key"]), return_index=True)[1]
            )
            for batch_slice in iter_slices(batch["text"]):
                docs = batch[batch_slice]
                minimizers = _Anchors(self, docs["text"])
                is_shared, is_skewed = (
                    np.isin(minimizers.hashes, docs[name].flatten())
                    for name in ("shared", "crowded")
                )
                starts = minimizers.first_windows
                ends = (
                    minimizers.first_windows
                    + minimizers.window_counts
                    - 1
                    + self.min_words
                )
                fields = (
                    minimizers.hashes,
                    starts,
                    ends,
                    minimizers.positions - starts,
                    ends - starts,
                )
                yield from minimizers.rows(
                    docs["key"], *(field[is_shared] for field in fields)
                )
                if is_skewed.any():
                    yield from self._dense(
                        docs["key"],
                        minimizers,
                        concat_ranges(
                            starts[is_skewed], minimizers.window_counts[is_skewed]
                        ),
                    )

    def matches(self, suffixes: pa.RecordBatch) -> pa.RecordBatch:
        """Return ``MATCH_SCHEMA`` rows for spans that also occur in another document, or in an earlier one.

        The batch must contain complete suffix groups. Sorting by the words from the anchor onward shows how far
        matches between neighbors extend to the right; sorting by the words before it shows how far they extend to the
        left. Two suffixes share a window if they fall in the same run in both sort orders.
        """
        resolved = suffixes.filter(suffixes["words"].is_null()).select(
            ["key", "start", "end", "is_later"]
        )
        suffixes = suffixes.filter(suffixes["words"].is_valid())
        if not len(suffixes):
            return resolved
        offsets, data = flatten_bytes(suffixes["words"])
        left_lengths = suffixes["lead_in"].to_numpy()
        groups = suffixes["anchor"].to_numpy()
        anchor_offsets = offsets[:-1] // 4 + left_lengths
        right_lengths = offsets[1:] // 4 - anchor_offsets
        right = _SortedContexts(
            groups, data.view(np.uint32), anchor_offsets, right_lengths, 1
        )
        left = _SortedContexts(
            groups, data.view(np.uint32), anchor_offsets - 1, left_lengths, -1
        )

        doc_ranks = _ranks(suffixes["key"])
        is_match = np.zeros((2, len(suffixes), left_lengths.max() + 1), bool)
        for shift in range(is_match.shape[2]):
            eligible = np.flatnonzero(
                (left_lengths >= shift) & (right_lengths >= self.min_words - shift)
            )
            window_keys = (
                right.runs(self.min_words - shift)[eligible] << 32
                | left.runs(shift)[eligible]
            )
            is_match[:, eligible, shift] = _find_duplicate_windows(
                window_keys, doc_ranks[eligible]
            )

        is_later, rows = np.nonzero(is_match.any(axis=2))
        shift_mask = is_match[is_later, rows]
        anchor_positions = (suffixes["start"].to_numpy() + left_lengths)[rows]
        starts = anchor_positions - (
            shift_mask.shape[1] - 1 - shift_mask[:, ::-1].argmax(axis=1)
        )
        # Measure from the suffix's end, which in periodic text extends beyond the words stored in the row.
        ends = (
            (suffixes["end"].to_numpy() - right_lengths)[rows]
            - shift_mask.argmax(axis=1)
            + self.min_words
        )
        fields = [
            suffixes["key"].take(rows),
            starts.astype(np.int32),
            ends.astype(np.int32),
            is_later > 0,
        ]
        return pa.concat_batches([resolved, pa.record_batch(fields, resolved.schema)])

    def _dense(
        self, keys: pa.Array, minimizers: "_Anchors", starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        hashes = mix64(hash_windows(minimizers.words, self.min_words)[starts]).view(
            np.int64
        )
        is_duplicate, is_later = _find_duplicate_windows(
            hashes, _ranks(keys)[minimizers.doc_of(starts)]
        )
        groups, span_starts, span_ends = self._stretches(
            hashes[~is_later], starts[~is_later]
        )
        yield from minimizers.rows(
            keys,
            groups,
            span_starts,
            span_ends,
            np.zeros_like(span_starts),
            np.full_like(span_starts, self.min_words),
        )
        doc_hashes = keys.field("text").to_numpy() ^ keys.field("rest").to_numpy()
        for later_flag, resolved_starts in (
            (True, starts[is_later]),
            (False, starts[is_duplicate & ~is_later]),
        ):
            groups, span_starts, span_ends = self._stretches(
                doc_hashes[minimizers.doc_of(resolved_starts)], resolved_starts
            )
            yield from minimizers.rows(
                keys,
                groups,
                span_starts,
                span_ends,
                np.zeros_like(span_starts),
                np.zeros_like(span_starts),
                later_flag,
            )

    def _stretches(
        self, groups: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge each group's overlapping windows, as found in periodic text, and return span groups, starts and ends."""
        order = np.lexsort((starts, groups))
        groups, starts = groups[order], starts[order]
        runs = np.union1d(
            run_offsets(groups), np.flatnonzero(np.diff(starts) >= self.min_words) + 1
        )
        return (
            groups[runs[:-1]],
            starts[runs[:-1]],
            starts[runs[1:] - 1] + self.min_words,
        )


def cut_matches(texts: pa.Array, matches: pa.ListArray) -> pa.StructArray:
    """Remove the ``is_later`` matches from each text.

    Returns ``SPAN_REMOVAL_TYPE`` structs with the remaining text, word counts, and the removed spans in code points.
    """
    offsets, data = flatten_bytes(texts)
    word_starts, word_ends = find_word_bounds(offsets, data)
    word_offsets = np.searchsorted(word_starts, offsets)
    match_offsets, match_spans = flatten_lists(matches)
    start, end, is_later = (
        field.to_numpy(zero_copy_only=False) for field in match_spans.flatten()
    )
    first_word = np.repeat(word_offsets[:-1], np.diff(match_offsets))
    is_repeated = _coverage_mask(first_word + start, first_word + end, len(word_starts))
    is_removed = _coverage_mask(
        (first_word + start)[is_later], (first_word + end)[is_later], len(word_starts)
    )

    runs = np.union1d(run_offsets(is_removed), word_offsets)
    is_run_removed = is_removed[runs[:-1]]
    removed_starts = word_starts[runs[:-1][is_run_removed]]
    removed_ends = word_ends[runs[1:][is_run_removed] - 1]
    span_offsets = np.searchsorted(removed_starts, offsets)
    segment_lengths = np.diff(
        np.concatenate(
            [[0], np.column_stack([removed_starts, removed_ends]).ravel(), [len(data)]]
        )
    )
    remaining = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]

    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    text_start, *span_bounds = (
        position - np.searchsorted(continuation_offsets, position)
        for position in (
            np.repeat(offsets[:-1], np.diff(span_offsets)),
            removed_starts,
            removed_ends,
        )
    )
    fields = {
        "text": binaries(
            offsets - lengths_to_offsets(removed_ends - removed_starts)[span_offsets],
            remaining,
        ).cast(pa.string()),
        "n_repeated_words": np.diff(lengths_to_offsets(is_repeated)[word_offsets]),
        "n_removed_words": np.diff(lengths_to_offsets(is_removed)[word_offsets]),
        "removed_spans": lists(
            span_offsets,
            pa.StructArray.from_arrays(
                list(span_bounds - text_start), ["start", "end"]
            ),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class _Anchors:
    """The minimizer word positions in a batch of texts, each with the run of windows that selected it."""

    def __init__(self, suffix_array: SparseSuffixArray, texts: pa.Array):
        self._offsets, self.words = hash_words(texts)
        hashes = hash_windows(self.words, suffix_array.anchor_words)
        # Pack the position into the low bits to break ties toward the leftmost n-gram and to recover the argmin.
        minima = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        ngrams_per_window = suffix_array.min_words - suffix_array.anchor_words + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step

        window_starts = concat_ranges(
            self._offsets[:-1],
            np.maximum(np.diff(self._offsets) - suffix_array.min_words + 1, 0),
        )
        min_positions = (minima[window_starts] & np.uint64(2**32 - 1)).view(np.int64)
        runs = run_offsets(min_positions)
        self.positions = min_positions[runs[:-1]]
        self.first_windows = window_starts[runs[:-1]]
        self.window_counts = np.diff(runs)
        self.hashes, self.docs = hashes[self.positions].view(np.int64), self.doc_of(
            self.positions
        )

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, side="right") - 1

    def rows(
        self,
        keys: pa.Array,
        groups: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        left_lengths: np.ndarray,
        word_counts: np.ndarray,
        is_later: bool | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Yield spans as ``SUFFIX_SCHEMA`` batches.

        Each row holds either 32-bit hashes of its first ``word_counts`` words or, if given, the ``is_later`` flag.
        """
        for batch_start in range(0, len(starts), _BATCH_ROWS):
            batch_slice = slice(batch_start, batch_start + _BATCH_ROWS)
            doc_indices = self.doc_of(starts[batch_slice])
            lengths = word_counts[batch_slice]
            if is_later is None:
                words = binaries(
                    lengths_to_offsets(lengths),
                    self.words[concat_ranges(starts[batch_slice], lengths)].astype(
                        np.uint32
                    ),
                )
            else:
                words = pa.nulls(len(doc_indices), pa.binary())
            yield pa.record_batch(
                {
                    "anchor": groups[batch_slice],
                    "key": keys.take(doc_indices),
                    "start": (starts[batch_slice] - self._offsets[doc_indices]).astype(
                        np.int32
                    ),
                    "end": (ends[batch_slice] - self._offsets[doc_indices]).astype(
                        np.int32
                    ),
                    "lead_in": left_lengths[batch_slice].astype(np.int32),
                    "words": words,
                    "is_later": pa.repeat(
                        pa.scalar(is_later, pa.bool_()), len(doc_indices)
                    ),
                }
            )


class _SortedContexts:
    """Suffixes sorted by group and by their words in one direction, with the longest common prefix (LCP) array."""

    def __init__(
        self,
        groups: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        direction: int,
    ):
        steps = np.arange(lengths.max() + 1, dtype=np.int32)
        contexts = words.take(starts[:, None] + direction * steps, mode="clip") * (
            steps < lengths[:, None]
        )
        sort_keys = np.hstack([groups.view(np.uint32).reshape(-1, 2), contexts])
        order = np.argsort(sort_keys.view(f"S{sort_keys[0].nbytes}").ravel())
        mismatches = np.diff(sort_keys[order], axis=0) != 0
        mismatches[:, -1] = True
        self._places = np.argsort(order)
        self._common = mismatches.argmax(axis=1) - 2

    def runs(self, length: int) -> np.ndarray:
        """Return a run id per suffix, shared by suffixes in the same group whose first ``length`` words match."""
        return lengths_to_offsets(self._common < length)[self._places]


def _ranks(keys: pa.StructArray) -> np.ndarray:
    """Return the dense rank of each document key, ordered by id and then by text."""
    ids, texts = (keys.field(name).to_numpy() for name in ("id", "text"))
    order = np.lexsort((texts, ids))
    return lengths_to_offsets(
        (np.diff(ids[order]) != 0) | (np.diff(texts[order]) != 0)
    )[np.argsort(order)]


def _find_duplicate_windows(
    window_keys: np.ndarray, doc_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each window also occurs in another document, and whether it occurs in an earlier one."""
    _, group_ids = np.unique(window_keys, return_inverse=True)
    min_rank = np.full(len(doc_ranks), np.iinfo(np.int64).max)
    max_rank = np.zeros(len(doc_ranks), np.int64)
    np.minimum.at(min_rank, group_ids, doc_ranks)
    np.maximum.at(max_rank, group_ids, doc_ranks)
    return min_rank[group_ids] != max_rank[group_ids], doc_ranks != min_rank[group_ids]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )
