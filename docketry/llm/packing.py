"""Pack token ids into fixed-length training rows using best-fit decreasing (Ding et al., 2024).

A packed corpus is a folder with two files per shard and a Parquet manifest of the documents:

* ``<shard>.ids.npy``: the token id matrix, which can be memory-mapped. Rows are padded with the end token.
* ``<shard>.layout.npz``: ``position_ids``, a matrix that resets to 0 at each segment and is 0 on padding, and
  ``cu_seqlens``, whose slice ``row_offsets[r]:row_offsets[r + 1]`` holds 0 followed by the segment ends of row r.
* ``manifest``: ``doc_id``, ``n_tokens``, ``shard`` and the document's ``segments``, in reading order.

The files depend only on the documents and the parameters, so task retries are idempotent.
"""

import io
import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docketry.functions.sql import to_columns
from docketry.llm.batches import (
    binaries,
    flatten_lists,
    lists,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    iter_slices,
)
from docketry.llm.rows import sanitize_utf8
from docketry.llm.sieves import split_by_bloom_filter
from docketry.llm.staging import compact_write_settings, stage_table
from docketry.llm.token_counts import VectorizedBpeMerger
from docketry.llm.vocabularies import load_byte_level_vocabulary
from docketry.operators.tasks import repartition_across_cores
from docketry.paths import ClusterPath, open_filesystem
from docketry.sinks.files import StagingArea, staging_in

MANIFEST_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, shard STRING, segments ARRAY<STRUCT<row: INT, start: INT, length: INT>>"

# Used to estimate token counts from text size. The worst case is one token per byte.
_BYTES_PER_TOKEN = 4
_DUPLICATE_BATCH_SIZE = 1024


def pack_documents(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    row_length: int = 2048,
    shard_tokens: int = 2**22,
    end_token: str = "<|endoftext|>",
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack the documents into ``folder``, which must not already hold a corpus, and return the manifest.

    ``end_token`` is appended to every document, so a null or empty text becomes just that token. Only documents longer
    than a row are split, into full rows plus a remainder, and no tokens are dropped. Every input row gets a manifest
    row, including duplicates and rows with null ids. Extra columns are ignored. Empty input produces an empty manifest.

    A seeded hash assigns documents to shards of about ``shard_tokens``, regardless of input partitioning or order.
    Each task packs one shard, longest segment first with ties broken by id. With thousands of documents, padding is
    negligible.
    """
    vocabulary = load_byte_level_vocabulary(tokenizer_path)
    tokenizer = VectorizedBpeMerger(vocabulary)
    end_id = np.min_scalar_type(len(vocabulary.tokens) - 1).type(
        vocabulary.special[end_token.encode()]
    )

    with staging_in(docs.sparkSession, folder) as staging, compact_write_settings(
        docs.sparkSession
    ):

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["text"])
            )
            encoded = [
                chunk.drop_columns("text").append_column(
                    "ids", tokenizer.encode(chunk["text"])
                )
                for chunk in chunks
            ]
            if encoded:
                yield _write_shard(
                    pa.concat_batches(encoded), staging, row_length, end_id
                )

        _partition_by_shard(docs, shard_tokens, seed).mapInArrow(
            pack_partition, MANIFEST_SCHEMA
        ).write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a packed corpus, which lists each document and its location."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def unpack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest with each document's ``token_ids``, read from the shards, as little-endian 32-bit integers."""
    uri = ClusterPath(spark, folder).uri()

    def unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem(uri)
        for batch in batches:
            for run_start, run_end in pairwise(
                run_offsets(batch["shard"].to_numpy(zero_copy_only=False))
            ):
                shard_docs = batch[run_start:run_end]
                with filesystem.open_input_file(
                    f"{shard_docs['shard'][0]}.ids.npy"
                ) as file:
                    matrix = np.load(file)
                _, segments = flatten_lists(shard_docs["segments"])
                row, start, length = (
                    field.to_numpy().astype(np.int64) for field in segments.flatten()
                )
                ids = matrix.ravel()[
                    concat_ranges(row * matrix.shape[1] + start, length)
                ].astype("<u4")
                yield shard_docs.append_column(
                    "token_ids",
                    binaries(
                        lengths_to_offsets(shard_docs["n_tokens"].to_numpy()), ids
                    ),
                )

    return read_manifest(spark, folder).mapInArrow(
        unpack_partition, f"{MANIFEST_SCHEMA}, token_ids BINARY"
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign segments, longest first, to the fullest row they fit in, and return each one's row and start offset."""
    rows = np.zeros_like(lengths)
    starts = np.zeros_like(lengths)
    open_rows, row_count = _FreeSpaceTree(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for segment, length in zip(order.tolist(), lengths[order].tolist()):
        row, free_space = open_rows.take(length) or (row_count, capacity)
        row_count = max(row_count, row + 1)
        rows[segment], starts[segment] = row, capacity - free_space
        if free_space > length:
            open_rows.put(row, free_space - length)
    return rows, starts


class _FreeSpaceTree:
    """A segment tree of rows indexed by free space. Each node stores the maximum free space of any row in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(self._leaves)]

    def put(self, row: int, free_space: int) -> None:
        self._rows[free_space].append(row)
        self._refresh(free_space)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove the best-fitting row and return it with its free space, or return None if no row has enough."""
        if self._largest[1] < needed:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < needed)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        largest = free_space if self._rows[free_space] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            node, largest = node // 2, max(largest, self._largest[node ^ 1])


def _partition_by_shard(docs: DataFrame, shard_tokens: int, seed: int) -> DataFrame:
    """Create one partition per ``shard_no``, sorted by id. Duplicate rows are numbered to spread them across shards."""
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"coalesce({sanitize_utf8('text')}, '') AS text",
    )
    hashed = texts.selectExpr("*", f"xxhash64({seed}, doc_id, text) AS draw")
    sizes = to_columns(
        "count(*) AS repeats",
        f"sum(octet_length(text) DIV {_BYTES_PER_TOKEN} + 1) AS tokens",
    )
    sizes = stage_table(hashed.groupBy("draw").agg(*sizes), "document-sizes")
    shard_count = math.ceil(
        (sizes.selectExpr("sum(tokens)").first()[0] or 1) / shard_tokens
    )

    possible_duplicates, unique = split_by_bloom_filter(
        hashed, sizes.filter("repeats > 1"), "draw"
    )
    row_counts = possible_duplicates.groupBy(*hashed.columns).count()
    batches = repartition_across_cores(
        row_counts.selectExpr(
            "*", f"explode(sequence(0, count - 1, {_DUPLICATE_BATCH_SIZE})) lot"
        ),
        "draw",
        "lot",
    )
    numbered = batches.selectExpr(
        *hashed.columns,
        f"explode(sequence(lot, least(lot + {_DUPLICATE_BATCH_SIZE}, count) - 1))",
    )
    shard_expr = f"CAST(pmod(xxhash64(draw, repeat), {shard_count}) AS INT) AS shard_no"
    sharded = (
        unique.selectExpr("*", "0L AS repeat")
        .union(numbered)
        .selectExpr(*hashed.columns, shard_expr)
    )
    return sharded.repartitionById(shard_count, "shard_no").sortWithinPartitions(
        "doc_id", "draw"
    )


def _write_shard(
    docs: pa.RecordBatch, staging: StagingArea, width: int, end_id: np.integer
) -> pa.RecordBatch:
    offsets, ids = flatten_lists(docs["ids"])
    ids = np.insert(ids.to_numpy().astype(end_id.dtype), offsets[1:], end_id)
    n_tokens = np.diff(offsets) + 1
    segment_offsets = lengths_to_offsets(-(-n_tokens // width))
    lengths = np.full(segment_offsets[-1], width)
    lengths[segment_offsets[1:] - 1] = (n_tokens - 1) % width + 1
    rows, starts = best_fit_decreasing(lengths, width)

    matrix = np.full((rows.max() + 1, width), end_id)
    position_range = np.arange(width, dtype=np.min_scalar_type(width - 1))
    positions = np.zeros(matrix.shape, position_range.dtype)
    for row, start, segment in zip(
        rows.tolist(), starts.tolist(), np.split(ids, np.cumsum(lengths)[:-1])
    ):
        matrix[row, start : start + len(segment)] = segment
        positions[row, start : start + len(segment)] = position_range[: len(segment)]
    segments_per_row = np.bincount(rows)
    ends = (starts + lengths)[np.lexsort((starts, rows))]
    cu_seqlens = np.insert(ends, lengths_to_offsets(segments_per_row)[:-1], 0).astype(
        np.int32
    )

    shard = f"{docs['shard_no'][0].as_py():06d}"
    matrix_file = io.BytesIO()
    layout_file = io.BytesIO()
    np.save(matrix_file, matrix)
    np.savez_compressed(
        layout_file,
        position_ids=positions,
        cu_seqlens=cu_seqlens,
        row_offsets=lengths_to_offsets(segments_per_row + 1),
    )
    filesystem = open_filesystem(staging.uri)
    staging.publish(filesystem, f"{shard}.ids.npy", [matrix_file.getbuffer()])
    staging.publish(filesystem, f"{shard}.layout.npz", [layout_file.getbuffer()])

    fields = [field.astype(np.int32) for field in (rows, starts, lengths)]
    segments = lists(
        segment_offsets, pa.StructArray.from_arrays(fields, ["row", "start", "length"])
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": n_tokens,
            "shard": pa.repeat(shard, len(docs)),
            "segments": segments,
        }
    )
