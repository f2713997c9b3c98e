"""Tests for best-fit sequence packing and its output files."""

import hashlib
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from docketry.llm import packing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    load_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

EOS_TOKEN_ID = 50256


@settings(max_examples=200, deadline=None, database=None)
@given(data=st.data(), capacity=st.integers(1, 40))
def test_best_fit_decreasing_matches_linear_search(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=60))
    )
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)

    rows, starts = packing.best_fit_decreasing(lengths, capacity)
    assert sorted(np.bincount(rows, lengths)) == sorted(bin_loads)
    cells = {
        (row, start + offset)
        for row, start, length in zip(rows, starts, lengths)
        for offset in range(length)
    }
    assert len(cells) == lengths.sum() and (starts + lengths).max() <= capacity


def test_round_trips_edge_cases_long_texts_and_duplicates(
    spark, byte_tokenizer, tmp_path
):
    path, tokenizer = byte_tokenizer
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 32,
        " a" * 63,
        *(" ".join(generate_words(n, n)) for n in (*range(40), 30_000)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    manifest = packing.pack_documents(
        with_conflicting_columns(make_documents(spark, rows), "shard"),
        str(tmp_path),
        path,
        32,
    ).collect()

    unpacked = packing.unpack_documents(spark, str(tmp_path)).collect()
    assert_same_rows(
        [(row.doc_id, *np.frombuffer(row.token_ids, "<u4")) for row in unpacked],
        [
            (doc_id, *tokenizer.encode(text or "").ids, EOS_TOKEN_ID)
            for doc_id, text in rows
        ],
    )
    assert all(len(row.segments) == -(-row.n_tokens // 32) for row in manifest)
    for shard in {row.shard for row in manifest}:
        _check_layout(
            tmp_path,
            shard,
            sorted(
                segment
                for row in manifest
                if row.shard == shard
                for segment in row.segments
            ),
        )


def _check_layout(output_dir, shard, segments):
    matrix = np.load(output_dir / f"{shard}.ids.npy", mmap_mode="r")
    layout = dict(np.load(output_dir / f"{shard}.layout.npz"))
    boundaries = [
        layout["cu_seqlens"][start:end]
        for start, end in pairwise(layout["row_offsets"])
    ]
    assert matrix.dtype == np.uint16 and matrix.shape == (len(boundaries), 32)
    assert segments == [
        (row, start, end - start)
        for row, ends in enumerate(boundaries)
        for start, end in pairwise(ends)
    ]
    for ids, positions, ends in zip(matrix, layout["position_ids"], boundaries):
        expected_positions = [
            offset for start, end in pairwise(ends) for offset in range(end - start)
        ]
        assert positions.tolist() == expected_positions + [0] * (32 - ends[-1])
        assert (ids[ends[-1] :] == EOS_TOKEN_ID).all()


def test_output_is_independent_of_partitioning_and_spreads_duplicates_across_shards(
    spark, byte_tokenizer, tmp_path
):
    rows = [(n // 2, " ".join(generate_words(n, n % 9))) for n in range(1000)] + [
        (None, "again and again")
    ] * 2500
    partitionings = {
        "one": make_documents(spark, rows).coalesce(1),
        "many": make_documents(spark, rows[::-1]).repartition(7),
    }
    files = []
    for name, docs in partitionings.items():
        manifest = packing.pack_documents(
            docs, str(tmp_path / name), byte_tokenizer[0], 32, shard_tokens=5000
        )
        files.append(
            {path.name: path.read_bytes() for path in (tmp_path / name).glob("*.np?")}
        )
    assert files[0] == files[1] and len(files[0]) == 2 * 4
    assert all(
        500 < count < 750
        for _, count in manifest.filter("doc_id IS NULL")
        .groupBy("shard")
        .count()
        .collect()
    )


def test_task_retry_after_shard_write_is_idempotent(
    spark, byte_tokenizer, tmp_path, monkeypatch
):
    original_write = packing._write_shard

    def write_then_fail_once(*args):
        result = original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return result

    monkeypatch.setattr(packing, "_write_shard", write_then_fail_once)
    packing.pack_documents(
        make_documents(spark, [(n, " a" * n) for n in range(50)]),
        str(tmp_path),
        byte_tokenizer[0],
        16,
    )
    unpacked = packing.unpack_documents(spark, str(tmp_path)).selectExpr(
        "doc_id", "length(token_ids) DIV 4"
    )
    assert_same_rows(unpacked, [(n, n + 1) for n in range(50)])


def test_writes_empty_corpus_and_rejects_overwrite(spark, byte_tokenizer, tmp_path):
    assert (
        packing.pack_documents(
            make_documents(spark, []), str(tmp_path), byte_tokenizer[0]
        ).collect()
        == []
    )
    assert packing.unpack_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        packing.pack_documents(
            make_documents(spark, [(1, "text")]), str(tmp_path), byte_tokenizer[0]
        )
    assert [path.name for path in tmp_path.iterdir()] == ["manifest"]


def test_packs_sample_data_losslessly_with_little_padding(
    spark, samples, byte_tokenizer
):
    packed = queries.packed_documents(spark, samples).collect()
    ids = {
        i: np.array([*byte_tokenizer[1].encode(text).ids, EOS_TOKEN_ID], "<u4")
        for i, text in load_texts(samples).items()
    }
    assert_same_rows(
        [row[:3] for row in packed],
        [(i, len(x), hashlib.sha256(x).hexdigest()) for i, x in ids.items()],
    )
    rows = {(row.shard, segment.row) for row in packed for segment in row.segments}
    assert sum(row.n_tokens for row in packed) > 0.98 * queries.CONTEXT_TOKENS * len(
        rows
    )
