"""Detect and collapse periodic runs: spans in which a phrase of any length repeats consecutively.

Adjacent entries in a text's suffix array form edges weighted by their longest common prefix (LCP). As in Kruskal's
algorithm, components are merged in descending order of edge weight, and each component keeps its positions sorted. If
a merge makes two positions adjacent and their distance is at most their LCP length, they are one period apart in a
run. That period is minimal, since otherwise a third position would lie between them.

Words are compared exactly, not by hash. A text of n words takes O(n log^2 n) time regardless of how repetitive it is.
"""

from bisect import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docketry.functions.sql import with_columns_once
from docketry.llm.batches import (
    lists,
    lengths_to_offsets,
    run_offsets,
    sliced_udf,
    split_words,
)
from docketry.llm.rows import pack_rows, unpack_rows, sanitize_utf8

_RESULT_SCHEMA = "STRUCT<runs: ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed: STRING>"
_SLICE_BYTES = 2**19
_POSITIONS_PER_BLOCK = 512


def collapse_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add each text's ``runs``, sorted by ``start`` and ``period``, and the ``collapsed`` text.

    A run spans at least ``min_length`` words and at least ``min_repeats`` times its minimal ``period``, and cannot be
    extended in either direction. ``start`` and ``length`` are measured in words. Runs may overlap or nest. A word is
    removed if it falls after the first period of any run; the remaining words are joined with single spaces.

    Each row is scanned independently and in full, without a shuffle, so ids are ignored and duplicate rows get the
    same result. Null or blank text has no runs and collapses to an empty string. Empty input yields empty output.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice")
    collapse_udf = sliced_udf(
        _RunFinder(min_length, min_repeats).collapse, _RESULT_SCHEMA, _SLICE_BYTES
    )
    # Bind the text first: Spark can fail to plan the Python UDF if a caller's lambdas are inlined into its argument.
    runs_df = with_columns_once(pack_rows(docs), text=sanitize_utf8("row.text")).select(
        "row", collapse_udf("text").alias("found")
    )
    return unpack_rows(runs_df.select("row", "found.*"), "runs", "collapsed")


def most_repeated_run(runs: str) -> str:
    """Build SQL for the first of ``runs`` with the highest exact length-to-period ratio, or null if there are none."""
    return f"""aggregate({runs}, get({runs}, 0),
        (best, run) -> if(run.length * best.period > best.length * run.period, run, best))"""


@dataclass(frozen=True)
class _RunFinder:
    min_length: int
    min_repeats: int

    def collapse(self, texts: pa.Array) -> pa.StructArray:
        offsets, words = split_words(texts)
        text_starts = offsets + np.arange(len(offsets))
        starts, periods, lengths = (
            np.array(sorted(self._runs(_encode_symbols(offsets, words))), np.int64)
            .reshape(-1, 3)
            .T
        )
        text_indices = np.searchsorted(text_starts, starts, side="right") - 1
        relative_starts = starts - text_starts[text_indices]
        runs = pa.StructArray.from_arrays(
            [relative_starts, lengths, periods], ["start", "length", "period"]
        )

        cut_starts, cut_ends = (
            np.bincount(starts - text_indices + shift, minlength=len(words) + 1)
            for shift in (periods, lengths)
        )
        keep_mask = np.cumsum(cut_starts - cut_ends)[:-1] == 0
        collapsed = pc.binary_join(
            lists(lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)), " "
        )
        fields = [lists(np.searchsorted(starts, text_starts), runs), collapsed]
        return pa.StructArray.from_arrays(fields, ["runs", "collapsed"])

    def _runs(self, symbols: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, period, length)`` for each run, using only the candidate pair at the start of the run."""
        min_lcp = min(map(self._needed, range(1, max(self.min_length, 2))))
        for start, next_start, lcp in _iter_new_neighbours(
            _compute_lcp_edges(symbols, min_lcp)
        ):
            period = next_start - start
            if (
                lcp >= self._needed(period)
                and symbols[start - 1] != symbols[next_start - 1]
            ):
                yield start, period, period + lcp

    def _needed(self, period: int) -> int:
        """Return the minimum number of words that must follow the first period of a run."""
        return max(self.min_length, self.min_repeats * period) - period


def _encode_symbols(offsets: np.ndarray, words: pa.Array) -> np.ndarray:
    """Encode words as integers and append a sentinel to each text.

    Each text uses a disjoint range of integers, so all texts can be sorted together.
    """
    encoded = words.dictionary_encode()
    alphabet_offsets = np.repeat(
        np.arange(len(offsets) - 1) * (len(encoded.dictionary) + 1),
        np.diff(offsets) + 1,
    )
    return alphabet_offsets + np.insert(encoded.indices.to_numpy() + 1, offsets[1:], 0)


def _compute_prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank suffixes by prefix doubling (1, 2, 4, ... symbols) until no ties remain. Only ties are re-sorted."""
    levels = []
    ranks = np.zeros(len(symbols), np.int32)
    tied, keys = np.arange(len(symbols)), symbols
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        old_offsets = run_offsets(ranks[tied])
        new_offsets = run_offsets(keys[order])
        ranks = ranks.copy()
        ranks[tied] += np.repeat(new_offsets[:-1], np.diff(new_offsets)) - np.repeat(
            old_offsets[:-1], np.diff(old_offsets)
        )
        tied = tied[np.repeat(np.diff(new_offsets) > 1, np.diff(new_offsets))]
        keys = ranks[tied] * np.int64(len(symbols)) + ranks[tied + 2 ** len(levels)]
        levels.append(ranks)
    return levels


def _compute_lcp_edges(
    symbols: np.ndarray, min_lcp: int
) -> Iterable[tuple[int, int, int]]:
    """Return ``(left, right, lcp)`` for adjacent suffix array entries, in descending order of LCP length.

    Edges below ``min_lcp`` are dropped because they cannot produce a long enough run. So are the edges of a component
    whose suffixes are all preceded by the same symbol, because no run can start there.
    """
    levels = _compute_prefix_ranks(symbols)
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[levels[-1]] = np.arange(len(symbols))
    prefix_ranks = levels[min(min_lcp.bit_length(), len(levels)) - 1][suffix_array]
    indices = np.flatnonzero(prefix_ranks[1:] == prefix_ranks[:-1])
    left, right, lcp = (
        suffix_array[indices],
        suffix_array[indices + 1],
        np.zeros(len(indices), np.int64),
    )
    for level, ranks in reversed(list(enumerate(levels))):
        lcp += (ranks[left + lcp] == ranks[right + lcp]) * 2**level

    long_edges = np.flatnonzero(lcp >= min_lcp)
    component_ids = indices[long_edges] - np.arange(len(long_edges))
    candidate_edges = long_edges[
        np.isin(
            component_ids,
            component_ids[
                symbols[left[long_edges] - 1] != symbols[right[long_edges] - 1]
            ],
        )
    ]
    order = candidate_edges[np.argsort(-lcp[candidate_edges], kind="stable")]
    return zip(*(map(int, field[order]) for field in (left, right, lcp)))


def _iter_new_neighbours(
    edges: Iterable[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Merge components using union by size, yielding each newly adjacent pair of positions with the edge's LCP."""
    parents: dict[int, int] = {}
    components: dict[int, _SortedPositionSet] = {}

    def find_root(position: int) -> int:
        while position in parents:
            position = parents[position]
        return position

    for left, right, lcp in edges:
        sides = (
            (root, components.pop(root, None) or _SortedPositionSet(root))
            for root in (find_root(left), find_root(right))
        )
        (child_root, smaller), (root, larger) = sorted(
            sides, key=lambda side: side[1].count
        )
        parents[child_root], components[root] = root, larger
        padded_positions = [None, *smaller, None]
        for prev_position, position, next_position in zip(
            padded_positions, padded_positions[1:], padded_positions[2:]
        ):
            predecessor, successor = larger.add(position)
            if predecessor != prev_position:
                yield predecessor, position, lcp
            if successor is not None and (
                next_position is None or successor < next_position
            ):
                yield position, successor, lcp


class _SortedPositionSet:
    """A sorted set stored in blocks to limit the number of entries shifted per insertion."""

    def __init__(self, position: int):
        self.count = 1
        self._blocks = [[position]]

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(self._blocks)

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Insert a new position and return its predecessor and successor, each ``None`` if absent."""
        block_index = max(bisect(self._blocks, position, key=itemgetter(0)) - 1, 0)
        block, *next_block = self._blocks[block_index : block_index + 2]
        index = bisect(block, position)
        predecessor = block[index - 1] if index else None
        successor = next(chain(block[index : index + 1], *next_block), None)
        block.insert(index, position)
        self.count += 1
        if len(block) == 2 * _POSITIONS_PER_BLOCK:
            self._blocks[block_index : block_index + 1] = (
                block[:_POSITIONS_PER_BLOCK],
                block[_POSITIONS_PER_BLOCK:],
            )
        return predecessor, successor
