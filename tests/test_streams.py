"""Each streaming job produces the same table regardless of batch boundaries, input order, replays or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from docketry.courts import tjam, tjmg
from docketry.sinks.tables import AppendTable
from docketry.sources.landing import Landing
from docketry.streaming import capture_ends, dashboard, paged_feeds, snapshots
from tests.support import awkward
from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.feeds import landing_hours, paged_rows, run_completeness
from tests.support.tables import write_table


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (paged_feeds.stream_paged_rows, paged_rows),
        (paged_feeds.stream_run_completeness, run_completeness),
        (paged_feeds.stream_landing_windows, landing_hours),
    ],
)
def test_paged_feed_backfill_matches_reference(spark, data_dir, query, expected):
    assert_same_rows(query(spark, data_dir), expected(data_dir))


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (dashboard.CellReadings, "stream_grid_cells_once"),
        (dashboard.GridRows, "stream_grid_rows"),
        (dashboard.ScrollSessions, "stream_scroll_sessions"),
        (capture_ends.CaptureEnds, "stream_capture_end"),
        (snapshots.CurrentSnapshots, "stream_current_snapshots"),
        (paged_feeds.PagedRows, paged_rows),
        (paged_feeds.RunCompleteness, run_completeness),
        (paged_feeds.LandingHours, landing_hours),
    ],
)
def test_out_of_order_input_with_replayed_batch_matches_reference(
    spark, landed, tmp_path, job_type, expected
):
    tables = awkward.generate_tables(2)
    data_dir = landed(**tables)
    rows = tables[job_type.source]
    random.Random(1).shuffle(rows)
    landing = Landing(spark, data_dir)

    write_table(tmp_path / "inbox/first.parquet", job_type.source, rows[::2])
    job_type(landing, str(tmp_path)).catch_up()
    # Simulate a crash right after the first batch was written by deleting its commit log entry and any later batch.
    for checkpoint_file in [
        *(tmp_path / "checkpoint/commits").iterdir(),
        *tmp_path.glob("checkpoint/offsets/*1*"),
    ]:
        checkpoint_file.unlink()
    write_table(tmp_path / "inbox/second.parquet", job_type.source, rows[1::2])
    job = job_type(landing, str(tmp_path))
    job.catch_up()

    assert_same_rows(
        job.result(),
        (
            expected(data_dir)
            if callable(expected)
            else run_reference_query(data_dir, expected)[1]
        ),
    )
    if layout := {
        dashboard.GridRows: tjam.LAYOUT,
        paged_feeds.PagedRows: tjmg.LAYOUT,
    }.get(job_type):
        assert_same_rows(job.quarantine(), layout.rejects(layout.read(landing)))


def test_interrupted_backfill_resumes_without_duplicates(
    spark, landed, tmp_path, monkeypatch
):
    def fail(_table):
        raise RuntimeError("stopped")

    data_dir = landed(saved_rows=awkward.generate_tables(3)["saved_rows"])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "compact", fail)
        snapshots.stream_current_snapshots(spark, data_dir, str(tmp_path))
    resumed_df = snapshots.stream_current_snapshots(spark, data_dir, str(tmp_path))
    assert_same_rows(
        resumed_df, run_reference_query(data_dir, "stream_current_snapshots")[1]
    )


def test_state_store_is_off_heap_and_session_config_is_restored(
    spark, landed, tmp_path
):
    conf_before = spark.conf.getAll
    dashboard.CellReadings(
        Landing(spark, landed(**awkward.generate_tables(2))), str(tmp_path)
    ).backfill(1)
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.getAll == conf_before
