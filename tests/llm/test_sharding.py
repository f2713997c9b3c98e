"""Tests for interleaved sharding: equivalence to an in-memory global sort, and shard invariants."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from docketry.llm import queries
from docketry.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    plan_of,
    spark_hash,
    text_hash,
    load_texts,
    hash_to_unit_interval,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

SOURCE_SIZES = {"hot": 1400, "warm": 500, None: 70, "rare": 9}
ROWS = [
    (1000_000 * size + n, f"text {n}", source)
    for source, size in SOURCE_SIZES.items()
    for n in range(size)
]


def _assert_balanced_and_contiguous(rows, shard_count):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(shard_count))
    counts = [len(slots_by_shard[shard]) for shard in range(shard_count)]
    assert max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def _expected_shard_assignments(rows, shard_count, seed):
    ranked_rows, shard_sizes = [], Counter()
    for source in {row[2] for row in rows}:
        source_rows = [row for row in rows if row[2] == source]
        source_rows.sort(
            key=lambda row: spark_hash("iqq", seed, row[0], text_hash(row[1]))
        )
        phase = hash_to_unit_interval(spark_hash("iq", seed, text_hash(source)))
        ranked_rows += [
            ((rank - phase) / len(source_rows), row)
            for rank, row in enumerate(source_rows, 1)
        ]
    for position, (_, row) in enumerate(sorted(ranked_rows)):
        shard = position * shard_count // len(rows)
        yield *row, shard, shard_sizes[shard]
        shard_sizes[shard] += 1


@pytest.mark.parametrize("max_broadcast_stretches", [1000, 0])
def test_shards_and_slots_match_global_sort_by_fractional_rank(
    spark, max_broadcast_stretches
):
    rows = [
        *ROWS,
        *ROWS[::3],
        *[ROWS[0]] * 400,
        *((n, None, f"tiny {n}") for n in range(30)),
    ]
    sharded_df = assign_shards(
        make_documents(spark, rows), 7, 3, 20_000, max_broadcast_stretches
    )
    assert sharded_df.collect() == list(_expected_shard_assignments(rows, 7, seed=3))


def test_texts_are_shuffled_once(spark):
    assert (
        plan_of(assign_shards(make_documents(spark, ROWS), 7))
        .replace("BroadcastExchange", "")
        .count("Exchange")
        == 1
    )


def test_preserves_rows_that_differ_only_in_an_extra_column(spark):
    docs_df = make_documents(spark, ROWS[:1]).selectExpr(
        "*", "explode(array(array('a, b'), array('a', 'b'))) AS tags"
    )
    assert_same_rows(assign_shards(docs_df, 2).drop("shard", "slot"), docs_df)


def test_each_shard_and_its_first_half_match_source_distribution(spark):
    rows = assign_shards(make_documents(spark, ROWS), 7).collect()
    _assert_balanced_and_contiguous(rows, 7)
    for subset, fraction in (
        (rows, 1 / 7),
        ([row for row in rows if row.slot < 141], 141 / len(ROWS)),
    ):
        counts = Counter((row.shard, row.source) for row in subset)
        assert all(
            abs(counts[shard, source] - fraction * size) <= 2
            for shard in range(7)
            for source, size in SOURCE_SIZES.items()
        )


def test_assignment_depends_on_seed_but_not_partitioning(spark, settings):
    docs_df = make_documents(spark, ROWS)
    baseline = assign_shards(docs_df, 7).collect()
    reseeded = assign_shards(docs_df, 7, seed=1).collect()
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(assign_shards(docs_df.repartition(3), 7), baseline)
    assert len(set(baseline) & set(reseeded)) < 20


def test_edge_case_long_and_heavily_duplicated_rows_each_get_a_slot(spark):
    rows = [
        *((i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "x" * 10**6, "a"),
        *[(5, "a", "")] * 10_500,
    ]
    sharded_rows = assign_shards(
        with_conflicting_columns(
            make_documents(spark, rows), "Shard", "slot", "rank", "copy"
        ),
        4,
    ).collect()
    _assert_balanced_and_contiguous(sharded_rows, 4)
    assert_same_rows(
        [(row.doc_id, row.text, row.source, row.rank) for row in sharded_rows],
        [(*r, "clash") for r in rows],
    )


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    _assert_balanced_and_contiguous(
        assign_shards(make_documents(spark, ROWS[:3]), 24).collect(), 24
    )
    assert (
        write_shards(make_documents(spark, []), str(tmp_path / "shards"), 24).collect()
        == []
    )


def _read_shard_slots(output_dir, shard):
    files = sorted((output_dir / f"shard={shard}").glob("*.parquet"))
    return [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]


def test_large_shard_is_split_into_files_in_slot_order(spark, tmp_path):
    write_shards(
        make_documents(spark, ROWS[:1000]),
        str(tmp_path / "shards"),
        2,
        block_bytes=20_000,
    )
    assert len(list(tmp_path.glob("shards/shard=1/*.parquet"))) == 4
    assert _read_shard_slots(tmp_path / "shards", 1) == list(range(500))


def test_sample_shard_files_contain_all_texts_in_slot_order(spark, samples, tmp_path):
    rows = queries.document_shards(spark, samples, str(tmp_path / "shards")).collect()
    _assert_balanced_and_contiguous(rows, 24)
    expected = [
        (i, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for i, text in load_texts(samples).items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for shard in range(24):
        assert _read_shard_slots(tmp_path / "shards", shard) == list(
            range(sum(row.shard == shard for row in rows))
        )
