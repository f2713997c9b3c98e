"""Vectorized array helpers for Spark tasks, operating on bounded-size slices regardless of Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 * 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [len(values) > 0]])
    )


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binaries(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets``, which count elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def flatten_lists(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and concatenated elements of a list array, treating nulls as empty."""
    return (
        lengths_to_offsets(pc.list_value_length(values).fill_null(0).to_numpy()),
        values.flatten(),
    )


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string, binary or numeric list array into slices that exceed ``slice_bytes`` by at most one value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] * (
        4 if pa.types.is_nested(values.type) else 1
    )
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(starts // slice_bytes).tolist())
    )


def sliced_udf(
    step: Callable[..., pa.Array], returns: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``step`` to slices of its arguments.

    Slice boundaries come from calling :func:`iter_slices` on the first argument.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], slice_bytes):
                yield step(*(column[row_slice] for column in columns))

    return F.arrow_udf(process_batches, returns)


def map_groups(
    rows: DataFrame,
    key: str,
    step: Callable[[pa.RecordBatch], pa.RecordBatch],
    returns: str,
    order: Sequence[str] = (),
    cut_above: int | None = None,
    deal: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``step`` to batches of complete groups, sorted by the integer ``key`` and then by ``order``.

    A group with more than ``cut_above`` rows may be split into chunks, each starting with the group's first row.
    Without that option, the caller must bound the group size. Rows are hash-partitioned by ``key`` unless ``deal``
    provides a custom partitioning.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
            should_split = (
                cut_above is not None and len(batch) - last_group_start > cut_above
            )
            pending = [batch.slice(last_group_start, 1 if should_split else None)]
            if should_split or last_group_start:
                yield step(batch if should_split else batch[:last_group_start])
        yield from map(step, pending)

    return (
        (deal(rows) if deal else rows.repartition(key))
        .sortWithinPartitions(key, *order)
        .mapInArrow(process_partition, returns)
    )


def find_word_bounds(
    offsets: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace in :func:`flatten_bytes` output."""
    in_word = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
        : len(data) + 1
    ]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return the per-text offsets and the flattened array of words."""
    offsets, tokens = flatten_lists(pc.ascii_split_whitespace(texts.cast(pa.string())))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return lengths_to_offsets(is_word)[offsets], tokens.filter(is_word)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the per-text offsets and a 64-bit hash of each word."""
    offsets, tokens = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    dict_encoded = tokens.cast(pa.binary()).dictionary_encode()
    distinct_tokens = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_tokens), np.uint64, len(distinct_tokens)
    )
    return (
        lengths_to_offsets(is_word)[offsets],
        hashes[dict_encoded.indices.to_numpy()[is_word]],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values, combining overlapping halves in O(log(width)) passes."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        hashes = mix64(mix64(hashes[:-shift]) + hashes[shift:])
        current_width += shift
    return hashes
