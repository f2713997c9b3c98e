"""Check the cross-court jobs against expected results computed in Python from each court's parsed rows."""

import re
from collections import defaultdict
from functools import cache
from itertools import pairwise
from types import SimpleNamespace

import pytest

from docketry.courts import LAYOUTS
from docketry.plans.audits.reports import (
    printed_order_gaps,
    row_quarantine,
    shrunken_runs,
    strict_run_verdicts,
)
from docketry.plans.extraction.all_courts import all_courts_extraction
from docketry.plans.extraction.dispatch import run_dispatch
from docketry.plans.extraction.unified import unified_listing
from docketry.plans.snapshots.store import snapshot_store_refresh
from docketry.sources.landing import Landing
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import read_landed_rows

CLAIM_AND_AMOUNT_EXTRACTORS = {
    "tjac": lambda row: (
        row.precatorio,
        plain.parse_amount((row.valor or "").replace("R$", "")),
    ),
    "tjal": lambda row: (row.numero_precatorio, plain.number(row.valor_atualizado)),
    "tjam": lambda row: (row.numero_precatorio, row.valor_requisitorio),
    "tjap": lambda row: (
        row.processo_precatorio,
        plain.parse_amount((row.valor_requisitado or "").replace("R$", "")),
    ),
    "tjmg": lambda row: (row.numero_precatorio, row.valor_face),
    "tjms": lambda row: (row.numero_processo, row.valor_atual),
    "tjsp": lambda row: (row.processo_depre, row.saldo),
}


def position(row):
    fields = row.asDict()
    return (
        fields.get("page_no", fields.get("seq", 0)),
        fields.get("table_no", 0),
        row.row_no,
    )


@cache
def _runs(spark, data_dir):
    parsed_rows = [
        row
        for layout in LAYOUTS.values()
        for row in layout.read(Landing(spark, data_dir)).collect()
    ]
    parsed_rows.sort(key=lambda row: [index or 0 for index in position(row)])
    by_run = plain.group_by_key(
        parsed_rows, lambda row: (row.doc_id, row.reason is None)
    )
    return [
        SimpleNamespace(
            **run.asDict(),
            rows=by_run[run.doc_id, True],
            rejects=by_run[run.doc_id, False],
        )
        for run in run_dispatch(spark, data_dir).collect()
    ]


@pytest.fixture
def runs(spark, data_dir):
    """Return every run with its status, and its valid ``rows`` and ``rejects`` in source order."""
    return _runs(spark, data_dir)


def test_unified_listing(spark, data_dir, runs):
    expected = []
    for run in runs:
        for line_no, row in enumerate(run.rows, 1):
            claim_no, amount = CLAIM_AND_AMOUNT_EXTRACTORS[run.court](row)
            snapshot_key = run.court, run.entity_code, run.snapshot_date
            status = row.asDict().get("situacao")
            expected.append(
                (
                    run.doc_id,
                    line_no,
                    *snapshot_key,
                    claim_no,
                    row.natureza,
                    status,
                    amount,
                )
            )
    assert_same_rows(unified_listing(spark, data_dir), expected)


def test_all_courts_extraction(spark, data_dir, runs):
    expected = []
    for run in (run for run in runs if run.run_status == "READY"):
        non_latin1_count = sum(max("".join(map(str, row))) > "\xff" for row in run.rows)
        file_info = (
            run.doc_id,
            run.court,
            run.entity_code,
            run.snapshot_date,
            run.file_name,
        )
        expected.append(
            (*file_info, len(run.rows) - non_latin1_count, non_latin1_count)
        )
    assert_same_rows(all_courts_extraction(spark, data_dir), expected)


def test_snapshot_store_refresh(spark, data_dir, runs):
    existing = plain.group_by_key(
        read_landed_rows(data_dir, "saved_rows"),
        lambda r: (r.court, r.entity_code, r.snapshot_date),
    )
    store = {
        key: ("KEPT", None, len(rows), sum(row.amount or 0 for row in rows))
        for key, rows in existing.items()
    }
    for run in (run for run in runs if run.run_status == "READY" and run.rows):
        key = run.court, run.entity_code, run.snapshot_date
        total = sum(
            CLAIM_AND_AMOUNT_EXTRACTORS[run.court](row)[1] or 0 for row in run.rows
        )
        store[key] = (
            "REPLACED" if key in existing else "NEW",
            run.doc_id,
            len(run.rows),
            total,
        )
    assert_same_rows(
        snapshot_store_refresh(spark, data_dir),
        [key + summary for key, summary in store.items()],
    )


def test_row_quarantine(spark, data_dir, runs):
    expected = [
        (run.doc_id, *position(row), run.court, row.reason)
        for run in runs
        for row in run.rejects
        if row.row_no is not None
    ]
    assert_same_rows(row_quarantine(spark, data_dir), expected)


def test_strict_run_verdicts(spark, data_dir, runs):
    expected = []
    for run in (run for run in runs if run.court in ("tjac", "tjmg", "tjms", "tjsp")):
        errors = [
            row
            for row in run.rejects
            if row.row_no is not None or row.reason == "ENVELOPE_MALFORMED"
        ]
        first_error = (
            (errors[0].reason, *position(errors[0])) if errors else (None,) * 4
        )
        expected.append((run.doc_id, run.court, not errors, len(errors), *first_error))
    assert_same_rows(strict_run_verdicts(spark, data_dir), expected)


def test_printed_order_gaps(spark, data_dir, runs):
    numbers_by_series = defaultdict(lambda: {0})
    for run in runs:
        for row in run.rows:
            ordinal = (
                row[
                    {"tjmg": "ordem_aberto", "tjsp": "numero_ordem"}.get(
                        run.court, "ordem"
                    )
                ]
                or ""
            ).strip(" ")
            year = (
                int(ordinal[-4:])
                if run.court == "tjsp" and re.fullmatch("[0-9]+/[0-9]{4}", ordinal)
                else 0
            )
            if number_match := re.match("[0-9]+", ordinal):
                numbers_by_series[run.doc_id, year].add(int(number_match[0]))
    expected = [
        (*series, lower + 1, upper - 1, upper - lower - 1, max(numbers))
        for series, numbers in numbers_by_series.items()
        for lower, upper in pairwise(sorted(numbers))
        if upper - lower > 1
    ]
    assert_same_rows(printed_order_gaps(spark, data_dir), expected)


def test_shrunken_runs(spark, data_dir, runs):
    ready_runs = [run for run in runs if run.run_status == "READY"]
    row_counts = defaultdict(lambda: defaultdict(int))
    for row in read_landed_rows(data_dir, "saved_rows"):
        row_counts[row.court, row.entity_code][row.snapshot_date] += 1
    for run in (run for run in ready_runs if run.rows):
        row_counts[run.court, run.entity_code][run.snapshot_date] = len(run.rows)
    expected = []
    for run in ready_runs:
        prior_counts = [
            entry
            for entry in row_counts[run.court, run.entity_code].items()
            if entry[0] < run.snapshot_date
        ]
        if prior_counts and len(run.rows) < max(prior_counts)[1] / 2:
            expected.append(
                (
                    run.doc_id,
                    run.court,
                    run.entity_code,
                    run.snapshot_date,
                    len(run.rows),
                    *max(prior_counts),
                )
            )
    assert_same_rows(shrunken_runs(spark, data_dir), expected)


def test_dropped_rejected_and_valid_row_counts_reconcile_with_input(data_dir, runs):
    document_rows = {
        (c.doc_id, c.page_no, c.table_no, c.row_no)
        for c in read_landed_rows(data_dir, "pdf_cells")
    }
    grid_rows = {(c.doc_id, c.row_no) for c in read_landed_rows(data_dir, "grid_cells")}
    documents, grids = (
        plain.group_by_key(sorted(rows), lambda row: row[0])
        for rows in (document_rows, grid_rows)
    )
    for run in runs:
        if run.court == "tjac":
            rows = documents[run.doc_id]
            dropped_count = sum(row[:3] == rows[0][:3] for row in rows[:2])
            assert dropped_count + len(run.rejects) + len(run.rows) == len(rows)
        elif run.court == "tjam":
            assert len(run.rejects) + len(run.rows) == len(grids[run.doc_id])
