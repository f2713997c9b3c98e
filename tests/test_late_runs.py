"""Test that data arriving before its run appears in ``listing_runs`` is buffered rather than dropped."""

from datetime import timedelta
from pathlib import Path

import pytest

from docketry.courts import tjam, tjmg
from docketry.sinks.tables import ReplaceByKeyTable
from docketry.sources.landing import Landing
from docketry.streaming.dashboard import GridRows
from docketry.streaming.paged_feeds import LandingHours, PagedRows, RunCompleteness
from tests.support import awkward
from tests.support.by_hand import MORNING, NOON, tjmg_page
from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.feeds import landing_hours, paged_rows, run_completeness
from tests.support.streams import deliver_and_process
from tests.support.tables import write_table


def write_listing_runs(data_dir, runs):
    write_table(Path(data_dir, "listing_runs.parquet"), "listing_runs", runs)


def grid_rows(data_dir):
    return run_reference_query(data_dir, "stream_grid_rows")[1]


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (GridRows, grid_rows),
        (PagedRows, paged_rows),
        (RunCompleteness, run_completeness),
        (LandingHours, landing_hours),
    ],
)
def test_stream_with_late_arriving_runs_matches_batch_result(
    spark, landed, tmp_path, job_type, expected
):
    tables = awkward.generate_tables(2)
    runs = tables["listing_runs"]
    rows = tables[job_type.source]
    late_doc_ids = set(sorted({row[0] for row in rows} & {run[0] for run in runs})[::2])
    data_dir = landed(
        **tables | {"listing_runs": [run for run in runs if run[0] not in late_doc_ids]}
    )
    landing = Landing(spark, data_dir, max_broadcast_bytes=0)

    job = deliver_and_process(
        job_type(landing, str(tmp_path)), **{job_type.source: rows}
    )
    initial_expected = expected(data_dir)
    assert_same_rows(job.result(), initial_expected)
    assert late_doc_ids & {run.doc_id for run in job.waiting_runs().collect()}

    write_listing_runs(data_dir, runs)
    job = deliver_and_process(job_type(landing, str(tmp_path)))
    assert sorted(map(repr, expected(data_dir))) != sorted(map(repr, initial_expected))
    assert_same_rows(job.result(), expected(data_dir))
    assert not late_doc_ids & {run.doc_id for run in job.waiting_runs().collect()}
    if layout := {GridRows: tjam.LAYOUT, PagedRows: tjmg.LAYOUT}.get(job_type):
        assert_same_rows(job.quarantine(), layout.rejects(layout.read(landing)))


def test_pages_are_excluded_when_late_run_belongs_to_another_court(
    spark, landed, tmp_path
):
    data_dir = landed(listing_runs=[(1, "tjms", "1", NOON)])
    pages = [tjmg_page(doc_id, 1, "e") for doc_id in (1, 2, 3, 4)]
    job = deliver_and_process(
        PagedRows(Landing(spark, data_dir), str(tmp_path)), payloads=pages
    )
    assert_same_rows(job.written().select("doc_id"), [(2,), (3,), (4,)])

    write_listing_runs(
        data_dir,
        [(1, "tjms", "1", NOON), (2, "tjms", "2", NOON), (3, "tjmg", "1", NOON)],
    )
    assert_same_rows(job.result().select("doc_id"), [(3,)])
    assert_same_rows(job.waiting_runs(), [(4,)])


def test_hourly_stats_are_updated_for_late_run_after_failed_write(
    spark, landed, tmp_path, monkeypatch
):
    def make_job():
        return LandingHours(Landing(spark, data_dir), str(tmp_path))

    def failing_write(*_):
        raise RuntimeError("stopped")

    data_dir = landed(listing_runs=[(1, "tjmg", "1", NOON)])
    next_hour = NOON + timedelta(hours=1)
    deliver_and_process(
        make_job(),
        payloads=[
            (1, 1, 0, "<r/>", NOON),
            *[(2, 1, 0, "<r", NOON)] * 2,
            (1, 2, 50, None, next_hour),
        ],
    )
    write_listing_runs(data_dir, [(1, "tjmg", "1", NOON), (2, "tjmg", "2", MORNING)])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(ReplaceByKeyTable, "write", failing_write)
        deliver_and_process(make_job())

    assert_same_rows(
        deliver_and_process(make_job()).result(),
        [("tjmg", NOON, 2, 6, 1, 1), ("tjmg", next_hour, 1, 0, 1, 1)],
    )
    deliver_and_process(make_job())
    _, update_path = sorted(tmp_path.glob("table/*/rows"))
    assert_same_rows(
        spark.read.parquet(str(update_path)).select("hour_start"), [(NOON,)]
    )
