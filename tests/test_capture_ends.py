"""Tests for dashboard capture status transitions between OPEN, STALLED and ENDED."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from docketry.plans.audits import captures
from docketry.sinks.tables import ReplaceByKeyTable
from docketry.sources.landing import Landing
from docketry.streaming.capture_ends import CaptureEnds
from tests.support.by_hand import NOON
from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.streams import deliver_and_process, read_state_store


def timestamp_at(seconds):
    return NOON + timedelta(seconds=seconds)


def make_cell(doc_id, batch_no, row_no, seconds):
    return doc_id, batch_no, row_no, 2, "text", timestamp_at(seconds)


def get_capture_statuses(job):
    return dict(
        job.result().filter("is_current").select("doc_id", "capture_status").collect()
    )


def test_status_periods_match_expected_rows_and_reference_query(spark, landed):
    runs = [
        (doc_id, "tjam", "1", timestamp_at(start))
        for doc_id, start in ((1, 0), (2, 0), (3, 0), (4, 5000))
    ]
    reopened_cells = [
        make_cell(1, *batch)
        for batch in (
            (0, 20, -9),
            (1, 20, 300),
            (1, 30, 1000),
            (3, 30, 1400),
            (2, 30, 1700),
        )
    ]
    other_cells = [
        make_cell(2, 0, 5, 300),
        make_cell(2, 1, 6, 1700),
        make_cell(9, 0, 1, 2000),
    ]
    data_dir = landed(listing_runs=runs, grid_cells=reopened_cells + other_cells)
    expected = [
        *(
            (1, 0, "OPEN", 20),
            (1, 300, "ENDED", 20),
            (1, 1000, "OPEN", 30),
            (1, 1300, "STALLED", 30),
        ),
        *((1, 1400, "OPEN", 30), (1, 1700, "ENDED", 30)),
        *(
            (2, 0, "OPEN", None),
            (2, 600, "STALLED", 5),
            (2, 1700, "OPEN", 6),
            (2, 2000, "STALLED", 6),
        ),
        *((3, 0, "OPEN", None), (3, 300, "STALLED", None), (4, 5000, "OPEN", None)),
    ]
    landing = Landing(spark, data_dir)
    periods = captures.status_periods(
        landing.table("grid_cells"), landing.runs(), timestamp_at(2000)
    ).collect()
    assert_same_rows(
        [row[:4] for row in periods],
        [(doc_id, timestamp_at(start), *rest) for doc_id, start, *rest in expected],
    )
    assert_same_rows(periods, run_reference_query(data_dir, "stream_capture_end")[1])


def test_timers_mark_idle_captures_stalled_with_microsecond_precision_across_restarts(
    spark, landed, tmp_path, monkeypatch
):
    runs = [(doc_id, "tjam", "1", NOON) for doc_id in (1, 2, 3)]

    def make_job(*extra_runs):
        return CaptureEnds(
            Landing(spark, landed(listing_runs=[*runs, *extra_runs])), str(tmp_path)
        )

    deliver_and_process(
        make_job(),
        grid_cells=[
            make_cell(1, 0, 20, 10.0005),
            make_cell(3, 0, 7, 1),
            make_cell(3, 1, 7, 2),
        ],
    )
    assert get_capture_statuses(make_job()) == {1: "OPEN", 2: "OPEN", 3: "ENDED"}
    deliver_and_process(make_job(), grid_cells=[make_cell(4, 1, 9, 310.0004)])
    assert get_capture_statuses(make_job()) == {1: "OPEN", 2: "STALLED", 3: "ENDED"}
    assert_same_rows(read_state_store(make_job()).select("key.doc_id"), [(1,), (4,)])

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ReplaceByKeyTable, "compact", None)
        deliver_and_process(make_job(), grid_cells=[make_cell(4, 0, 9, 310.0005)])
    resumed_job = deliver_and_process(make_job((4, "tjam", "2", NOON)))
    assert get_capture_statuses(resumed_job) == {
        1: "STALLED",
        2: "STALLED",
        3: "ENDED",
        4: "ENDED",
    }
    expected_periods = [
        (1, NOON, "OPEN", None, False),
        (1, timestamp_at(310.0005), "STALLED", 20, True),
    ]
    assert_same_rows(resumed_job.result().filter("doc_id = 1"), expected_periods)
