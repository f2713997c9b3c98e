"""Completeness checks for multi-part listings, which replace a snapshot only after every part has landed."""

import math

import pytest

from docketry.plans.audits.endings import run_endings
from docketry.plans.snapshots.published import (
    daily_snapshot_publish,
    published_snapshots,
)
from docketry.sources.landing import Landing
from tests.support import plain
from tests.support.by_hand import NOON, dashboard_row, tjms_page, tjsp_document
from tests.support.compare import assert_same_rows
from tests.support.tables import read_landed_rows


def scrolled(cells):
    last_row_by_batch = {
        batch_no: max(c.row_no for c in batch_cells)
        for batch_no, batch_cells in plain.group_by_key(
            cells, lambda c: c.batch_no
        ).items()
    }
    reached_end = any(
        last_row_by_batch.get(batch_no + 1) == row_no
        for batch_no, row_no in last_row_by_batch.items()
    )
    return {c.row_no for c in cells}, (
        max(last_row_by_batch.values()) if reached_end else None
    )


def counted(responses):
    page_counts = [
        math.ceil(r.total / 50)
        for r in responses
        if r.seq == 0 and r.total is not None and r.total >= 0
    ]
    valid_pages = {
        r.start_row // 50 + 1
        for r in responses
        if r.verdict == "OK" and r.start_row % 50 == 0
    }
    return valid_pages, max(page_counts, default=None)


def marked(responses):
    last_page_candidates = [
        r.seq - 1 for r in responses if r.verdict == "ENVELOPE_MISSING"
    ]
    return {r.seq for r in responses if r.verdict == "OK"}, min(
        last_page_candidates, default=None
    )


def expected_run_endings(data_dir):
    cells_by_doc = plain.group_by_key(
        read_landed_rows(data_dir, "grid_cells"), lambda c: c.doc_id
    )
    responses_by_doc = plain.group_by_key(plain.responses(data_dir), lambda r: r.doc_id)
    readers = {
        "tjam": (scrolled, cells_by_doc),
        "tjmg": (counted, responses_by_doc),
        "tjms": (marked, responses_by_doc),
    }
    for run in read_landed_rows(data_dir, "listing_runs"):
        if run.court in readers:
            read_parts, rows_by_doc = readers[run.court]
            parts, expected_count = read_parts(rows_by_doc.get(run.doc_id, []))
            landed_count = sum(
                part > 0 and (expected_count is None or part <= expected_count)
                for part in parts
            )
            status = {None: "NO_END", landed_count: "WHOLE"}.get(
                expected_count, "PARTS_MISSING"
            )
            yield run.doc_id, run.court, expected_count, landed_count, status


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**24])
def test_run_endings_match_reference_implementation(
    spark, data_dir, max_broadcast_bytes
):
    expected = list(expected_run_endings(data_dir))
    assert len({row[-1] for row in expected}) > 1
    assert_same_rows(
        run_endings(Landing(spark, data_dir, max_broadcast_bytes=max_broadcast_bytes)),
        expected,
    )


def test_listing_is_published_only_when_complete(spark, landed, tmp_path):
    def publish(**tables):
        runs = [
            (doc_id, court, "1", NOON)
            for doc_id, court in enumerate(("tjam", "tjms", "tjsp"), 1)
        ]
        entities = [(court, code, "E") for _, court, code, _ in runs]
        data_dir = landed(
            entities=entities,
            listing_runs=runs,
            pdf_cells=tjsp_document(3, "case"),
            **tables
        )
        report = daily_snapshot_publish(spark, data_dir, str(tmp_path), whole_only=True)
        return report.select("doc_id", "outcome", "rows_written")

    def make_grid_cells(batch_no):
        return dashboard_row(1, batch_no, 1, [*"abcd", "", *"ef", "1,00", *"gh"])

    pages = [tjms_page(2, 1, "x"), tjms_page(2, 3)]
    incomplete_report = publish(grid_cells=make_grid_cells(0), payloads=pages)
    assert_same_rows(
        incomplete_report,
        [(1, "INCOMPLETE", 0), (2, "INCOMPLETE", 0), (3, "PUBLISHED", 1)],
    )
    assert_same_rows(
        published_snapshots(spark, str(tmp_path)).read().select("court"), [("tjsp",)]
    )

    complete_report = publish(
        grid_cells=make_grid_cells(0) + make_grid_cells(1),
        payloads=[*pages, tjms_page(2, 2, "y")],
    )
    assert_same_rows(
        complete_report, [(1, "PUBLISHED", 1), (2, "PUBLISHED", 2), (3, "UNCHANGED", 0)]
    )
