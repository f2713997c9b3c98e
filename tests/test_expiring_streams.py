"""Test that streams evict expired state and still match the batch result when more data arrives."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from docketry.plans.extraction.dispatch import run_dispatch
from docketry.plans.extraction.unified import unified_listing
from docketry.sources.landing import Landing
from docketry.streaming.daily_snapshots import (
    COURTS,
    DailySnapshots,
    stream_daily_snapshots,
)
from docketry.streaming.dashboard import CellReadings, GridRows
from docketry.streaming.paged_feeds import PagedRows
from tests.support.by_hand import MORNING, NOON, dashboard_row, tjmg_page
from tests.support.compare import assert_same_rows
from tests.support.streams import deliver_and_process, read_state_store

ENTITIES = [(court, code, "E") for court in COURTS for code in "12"]
NEXT_MONTH = NOON + timedelta(days=30)


def make_cell(doc_id, text, landed_at):
    return doc_id, 0, 1, 2, text, landed_at


def make_claim_cells(doc_id, batch_no, row_no, claim_no, amount="1,00"):
    return dashboard_row(
        doc_id, batch_no, row_no, [*"abc", claim_no, "", *"de", amount, *"fg"]
    )


def select_snapshot_lines(job):
    return job.result().select("court", "line_no", "doc_id", "claim_no")


def forbid_batch_path(patch, job_type):
    patch.setattr(job_type, "without_state", None)


def test_readings_are_deduplicated_after_state_eviction(
    spark, landed, tmp_path, monkeypatch
):
    def make_job():
        return CellReadings(Landing(spark, landed()), str(tmp_path), horizon_hours=1)

    with monkeypatch.context() as patch:
        forbid_batch_path(patch, CellReadings)
        deliver_and_process(
            make_job(),
            grid_cells=[
                make_cell(1, "a", NOON),
                make_cell(1, "a", NOON),
                make_cell(1, None, NOON),
            ],
        )
        deliver_and_process(
            make_job(),
            grid_cells=[
                make_cell(1, text, NOON + timedelta(minutes=59))
                for text in ("a", "", "b")
            ],
        )
        assert_same_rows(read_state_store(make_job()).select("key.doc_id"), [(1,)] * 3)
        deliver_and_process(make_job(), grid_cells=[make_cell(2, "a", NEXT_MONTH)])
    assert_same_rows(read_state_store(make_job()).select("key.doc_id"), [(2,)])

    evicted_cells = [make_cell(1, "a", NEXT_MONTH), make_cell(1, "b", NOON)]
    late_cells = [make_cell(1, "c", NOON), make_cell(3, "d", MORNING)]
    readings_df = deliver_and_process(
        make_job(),
        grid_cells=[*evicted_cells, *late_cells, make_cell(2, "a", NEXT_MONTH)],
    ).result()
    expected = [(1, ""), (1, "a"), (1, "b"), (1, "c"), (2, "a"), (3, "d")]
    assert_same_rows(readings_df.select("doc_id", "cell_text"), expected)


def test_retry_after_partial_write_does_not_duplicate_readings(spark, landed, tmp_path):
    class FailingCellReadings(CellReadings):
        def absorb(self, rows, runs):
            super().absorb(rows.filter("cell_text = 'a'"), runs)
            raise RuntimeError("stopped")

    landing = Landing(spark, landed())
    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver_and_process(
            FailingCellReadings(landing, str(tmp_path)),
            grid_cells=[make_cell(1, "a", NOON), make_cell(1, "b", NOON)],
        )
    assert_same_rows(
        deliver_and_process(CellReadings(landing, str(tmp_path))).result(),
        [(1, 1, 2, "a"), (1, 1, 2, "b")],
    )


def test_grid_row_merge_is_stateless_and_writes_only_changed_rows(
    spark, landed, tmp_path
):
    def process_cells(cells):
        return deliver_and_process(GridRows(landing, str(tmp_path)), grid_cells=cells)

    landing = Landing(spark, landed(listing_runs=[(1, "tjam", "1", NOON)]))
    split_cells = make_claim_cells(1, 1, 2, "in two parts")
    unchanged_cells = make_claim_cells(1, 1, 5, "steady")
    job = process_cells(
        split_cells[:5]
        + make_claim_cells(1, 1, 3, "seen later")
        + make_claim_cells(1, 1, 4, "spoilt")
        + unchanged_cells
    )
    assert_same_rows(job.result().select("row_no"), [(3,), (4,), (5,)])

    earlier_batch = make_claim_cells(1, 0, 3, "seen first") + make_claim_cells(
        1, 0, 4, "spoilt", amount="?"
    )
    overlapping_cells = make_claim_cells(1, 2, 5, "other")
    job = process_cells(
        split_cells[5:]
        + earlier_batch
        + unchanged_cells[:3]
        + overlapping_cells
        + make_claim_cells(1, 2, 6, "new")
    )
    expected = [
        (2, 1, "in two parts"),
        (3, 0, "seen first"),
        (5, 1, "steady"),
        (6, 2, "new"),
    ]
    assert_same_rows(
        job.result().select("row_no", "batch_no", "numero_precatorio"), expected
    )
    assert_same_rows(job.quarantine().select("row_no"), [(4,)])

    process_cells(split_cells + earlier_batch + unchanged_cells + overlapping_cells)
    _, second_load_df, third_load_df = (
        spark.read.parquet(str(load_path))
        for load_path in sorted(tmp_path.glob("table/*/rows"))
    )
    assert_same_rows(second_load_df.select("row_no"), [(2,), (3,), (4,), (6,)])
    assert third_load_df.isEmpty() and not (tmp_path / "checkpoint/state").exists()


def test_pages_are_deduplicated_after_state_eviction(
    spark, landed, tmp_path, monkeypatch
):
    landing = Landing(
        spark,
        landed(listing_runs=[(doc_id, "tjmg", "1", NOON) for doc_id in (1, 2, 3)]),
    )

    def make_job():
        return PagedRows(landing, str(tmp_path), horizon_hours=1)

    def make_page(doc_id, seq, landed_at=NOON):
        return *tjmg_page(doc_id, seq, "e")[:-1], landed_at

    with monkeypatch.context() as patch:
        forbid_batch_path(patch, PagedRows)
        deliver_and_process(make_job(), payloads=[make_page(1, 1), make_page(1, 1)])
        deliver_and_process(
            make_job(),
            payloads=[make_page(1, 1), make_page(1, 2), make_page(2, 1, NEXT_MONTH)],
        )
    assert_same_rows(read_state_store(make_job()).select("key.*"), [(2, 1)])

    result_df = deliver_and_process(
        make_job(),
        payloads=[
            make_page(1, 2),
            make_page(1, 3),
            make_page(3, 1, MORNING),
            make_page(2, 1, NEXT_MONTH),
        ],
    ).result()
    assert_same_rows(
        result_df.select("doc_id", "seq"), [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1)]
    )


def test_daily_snapshots_match_batch_listing(spark, data_dir):
    streamed_df = stream_daily_snapshots(spark, data_dir)
    ready_runs_df = run_dispatch(spark, data_dir).filter(
        f"run_status = 'READY' AND court IN {COURTS}"
    )
    assert_same_rows(
        streamed_df,
        unified_listing(spark, data_dir)
        .join(ready_runs_df, "doc_id", "semi")
        .select(streamed_df.columns),
    )


def test_unmatched_rows_are_buffered_across_state_partitions_until_run_arrives(
    spark, landed, tmp_path, monkeypatch
):
    forbid_batch_path(monkeypatch, DailySnapshots)
    job = DailySnapshots(Landing(spark, landed(entities=ENTITIES)), str(tmp_path))
    cells = [
        cell
        for row_no in range(1, 101)
        for cell in make_claim_cells(1, 0, row_no, f"c{row_no}")
    ]
    deliver_and_process(
        job,
        grid_cells=cells,
        listing_runs=[(2, "tjmg", "1", MORNING), (3, "tjam", "9", NOON)],
    )
    assert job.result().isEmpty()
    assert_same_rows(
        job.held_back(), [(1, None, "RUN_NOT_LISTED"), (3, "tjam", "UNKNOWN_ENTITY")]
    )
    partition_sizes = [
        count
        for _, count in read_state_store(job, joinSide="left")
        .groupBy("partition_id")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == len(cells) and max(partition_sizes) < len(cells) / 2

    deliver_and_process(
        job,
        listing_runs=[(1, "tjam", "1", MORNING)],
        payloads=[tjmg_page(2, 1, "e")] * 2,
    )
    assert_same_rows(
        select_snapshot_lines(job),
        [("tjmg", 1, 2, "n"), *(("tjam", n, 1, f"c{n}") for n in range(1, 101))],
    )
    assert_same_rows(job.held_back(), [(3, "tjam", "UNKNOWN_ENTITY")])


def test_initial_backfill_bypasses_state_store(spark, landed, tmp_path):
    job = DailySnapshots(Landing(spark, landed(entities=ENTITIES)), str(tmp_path))
    recent_cells = [
        (*cell[:-1], NEXT_MONTH) for cell in make_claim_cells(3, 0, 1, "recent")
    ]
    deliver_and_process(
        job,
        listing_runs=[
            (1, "tjam", "1", NOON),
            (2, "tjmg", "1", NOON),
            (3, "tjam", "1", NEXT_MONTH),
        ],
        grid_cells=make_claim_cells(1, 0, 1, "past")
        + recent_cells
        + make_claim_cells(4, 0, 1, "unlisted"),
        payloads=[tjmg_page(2, 1, "e")] * 2,
    )
    assert_same_rows(
        read_state_store(job, joinSide="left", batchId="0").select("value.doc_id"),
        [(3,)] * len(recent_cells),
    )
    expected = [("tjam", 1, 1, "past"), ("tjmg", 1, 2, "n"), ("tjam", 1, 3, "recent")]
    assert_same_rows(select_snapshot_lines(job), expected)

    deliver_and_process(
        job,
        listing_runs=[(4, "tjam", "2", NOON)],
        grid_cells=make_claim_cells(3, 0, 2, "late"),
    )
    assert_same_rows(
        select_snapshot_lines(job),
        [*expected, ("tjam", 1, 4, "unlisted"), ("tjam", 2, 3, "late")],
    )
