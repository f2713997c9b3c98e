"""Check jobs on small inline datasets against hand-computed rows and types. All names and tax IDs are fictitious."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from docketry.jobs import JOBS
from tests.support.by_hand import MORNING, NOON, dashboard_row, html_rows
from tests.support.compare import assert_same_rows
from tests.support.tables import pdf_table_cells

AMOUNT, TOTAL = "decimal(18,2)", "decimal(28,2)"


@pytest.fixture
def check(spark, landed):
    """Return a helper that runs a job on the given tables and asserts its output column types and rows."""

    def assert_job_output(job, tables, expected_types, *expected_rows):
        result_df = JOBS[job](spark, landed(**tables))
        assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
        assert_same_rows(result_df, expected_rows)

    return assert_job_output


# Column 2 is empty, column 6 is exactly half empty and column 9 is sparse.
# Row 4 is a continuation row and row 6 has an invalid amount.
SAO_PAULO_TABLES = {
    "listing_runs": [(1, "tjsp", "1", NOON)],
    "pdf_cells": pdf_table_cells(
        1,
        [
            ["Lista", *[""] * 9],
            ["Processo DEPRE", " natureza", *[""] * 8],
            [
                "*a\n1",
                "x \xa0y",
                "",
                "p",
                "1/2020",
                "d",
                "Sim",
                "1.000,50",
                "2,00",
                "note",
            ],
            ["b", "x", "", "p", "2/2020", "d", "Sim", "", "3,00", ""],
            ["spill", None, None, None, *[""] * 6],
            ["c", "x", "", "p", "s/n", "d", "", "0,00", "5,00", ""],
            ["d", "x", "", "p", "3/2020", "d", "", "1,00", "n/d", ""],
            ["Total do Ano", *[""] * 7, "10,00", ""],
            ["TOTAL GERAL", *[""] * 7, "11,00", ""],
        ],
    )
    + pdf_table_cells(1, [["processo depre", "x"]], page_no=51)
    + pdf_table_cells(1, [["Processo DEPRE", "x"], ["a", "b"]], page_no=52) * 2,
}
SAO_PAULO_RESULTS = {
    "tjsp_listing_export": (
        f"bigint int int int {'string ' * 6} {AMOUNT} {AMOUNT}",
        (1, 1, 0, 2, "a1", "x y", "p", "1/2020", "d", "Sim", Decimal("1000.50"), 2),
        (1, 1, 0, 3, "b", "x", "p", "2/2020", "d", "Sim", 0, 3),
        (1, 1, 0, 5, "c", "x", "p", "s/n", "d", None, 0, 5),
    ),
    "rejected_tables": (
        "bigint int int string int bigint bigint",
        (1, 51, 0, "HEADER_NOT_FOUND", None, 1, 2),
        (1, 52, 0, "WIDTH_MISMATCH", 2, 2, 2),
    ),
    "sparse_column_profile": (
        "bigint int int int bigint bigint string int",
        *(
            (1, 1, 0, column, 4, 0, "KEPT", new_index)
            for column, new_index in {0: 0, 1: 1, 3: 2, 4: 3, 5: 4, 8: 7}.items()
        ),
        (1, 1, 0, 2, 4, 4, "EMPTY", None),
        (1, 1, 0, 6, 4, 2, "KEPT", 5),
        (1, 1, 0, 7, 4, 1, "KEPT", 6),
        (1, 1, 0, 9, 4, 3, "SPARSE", None),
        (1, 52, 0, 0, 1, 0, "KEPT", 0),
        (1, 52, 0, 1, 1, 0, "KEPT", 1),
    ),
    "page_range_yield": (
        f"bigint int int string bigint bigint bigint {TOTAL}",
        (1, 1, 50, "1-50", 1, 1, 3, 10),
        (1, 51, 52, "51-52", 2, 2, 0, 0),
    ),
    "footer_total_check": (
        f"bigint {TOTAL} bigint {TOTAL} {TOTAL} string",
        (1, 11, 3, 10, 1, "MISMATCH"),
    ),
    "payment_progress": (
        f"string int bigint bigint bigint {TOTAL} {TOTAL} double",
        ("1", 2020, 1, 2, 1, Decimal("1000.50"), 5, 1000.5 / 1005.5),
        ("1", 0, 1, 1, 0, 0, 5, 0.0),
    ),
    "header_variants": (
        "string string bigint bigint timestamp_ntz timestamp_ntz",
        ("tjsp", "PROCESSO DEPRE|NATUREZA", 1, 1, NOON, NOON),
        ("tjsp", "PROCESSO DEPRE|X", 1, 1, NOON, NOON),
    ),
}


@pytest.mark.parametrize("job", SAO_PAULO_RESULTS)
def test_pdf_jobs_on_irregular_document(check, job):
    check(job, SAO_PAULO_TABLES, *SAO_PAULO_RESULTS[job])


# The two snapshot dates are 73 days (0.2 years) apart.
FIRST = date(2024, 1, 1)
SECOND = date(2024, 3, 14)
STATE, TOWN = ("tjsp", "1"), ("tjmg", "2")
SNAPSHOT_TABLES = {
    "entities": [(*STATE, "ESTADO")],
    "saved_rows": [
        (*STATE, FIRST, 1, "a-1", " comum", None, None, "Ativo", 10),
        (*STATE, FIRST, 2, "b2", "COMUM", None, None, "suspenso", 20),
        (*STATE, FIRST, 3, "c3", None, None, False, "ativo", 30),
        (*STATE, FIRST, 4, "c3", None, None, None, "pago", 5),
        (*STATE, FIRST, 5, None, None, None, None, None, 1),
        (*STATE, SECOND, 1, "a-1", "Comum ", None, True, "Ativo", 12),
        (*STATE, SECOND, 2, "b2", "COMUM", None, None, "suspenso", 20),
        (*STATE, SECOND, 4, "d–4", None, None, None, None, None),
        (*TOWN, FIRST, 7, "1.", "x", None, None, None, 100),
    ],
}
SNAPSHOT_RESULTS = {
    "snapshot_changes": (
        f"string string date string date string {AMOUNT} {AMOUNT} string string",
        (*STATE, SECOND, "a-1", FIRST, "CHANGED", 10, 12, "Ativo", "Ativo"),
        (*STATE, SECOND, "c3", FIRST, "REMOVED", 30, None, "ativo", None),
        (*STATE, SECOND, "d–4", FIRST, "ADDED", None, None, None, None),
    ),
    "debt_flow": (
        f"string string date date {TOTAL} bigint {TOTAL} bigint {TOTAL} {TOTAL} {TOTAL}",
        (*STATE, SECOND, FIRST, 66, 1, 0, 2, 36, 2, 32),
    ),
    "status_transitions": (
        "string string string bigint double double",
        ("tjsp", "ATIVO", "ATIVO", 1, 0.5, 73),
        ("tjsp", "ATIVO", "(gone)", 1, 0.5, 73),
        ("tjsp", "SUSPENSO", "SUSPENSO", 1, 1, 73),
    ),
    "out_of_turn_exits": (
        f"string string date string date bigint {AMOUNT} bigint",
        (*STATE, FIRST, "c3", SECOND, 3, 30, 1),
    ),
    "claim_history": (
        f"string string string date date int {AMOUNT} string",
        (*STATE, "a-1", FIRST, SECOND, 1, 10, "Ativo"),
        (*STATE, "a-1", SECOND, None, 2, 12, "Ativo"),
        (*STATE, "b2", FIRST, None, 1, 20, "suspenso"),
        (*STATE, "c3", FIRST, SECOND, 1, 30, "ativo"),
        (*STATE, "d–4", SECOND, None, 1, None, None),
        (*TOWN, "1.", FIRST, None, 1, 100, None),
    ),
    "largest_claims": (
        f"string int string string date bigint bigint string {AMOUNT}",
        ("tjsp", 1, "1", "ESTADO", SECOND, 2, 2, "b2", 20),
        ("tjsp", 2, "1", "ESTADO", SECOND, 1, 1, "a-1", 12),
        ("tjmg", 1, "2", None, FIRST, 7, 1, "1.", 100),
    ),
    "queue_wait_estimate": (
        f"string string bigint string {TOTAL} double double",
        (*STATE, 1, "a-1", 12, 175, 12 / 175),
        (*STATE, 2, "b2", 32, 175, 32 / 175),
        (*STATE, 4, "d–4", 32, 175, 32 / 175),
        (*TOWN, 7, "1.", 100, None, None),
    ),
    "debt_rollup": (
        f"string string string string bigint bigint {TOTAL} {TOTAL}",
        ("NATURE", *STATE, "COMUM", 2, 0, 32, 12),
        ("NATURE", *STATE, "UNKNOWN", 1, 1, 0, 0),
        ("NATURE", *TOWN, "X", 1, 0, 100, 0),
        ("ENTITY", *STATE, None, 3, 1, 32, 12),
        ("ENTITY", *TOWN, None, 1, 0, 100, 0),
        ("COURT", "tjsp", None, None, 3, 1, 32, 12),
        ("COURT", "tjmg", None, None, 1, 0, 100, 0),
        ("TOTAL", None, None, None, 4, 1, 132, 12),
    ),
    "month_end_debt": (
        f"string date bigint bigint bigint {TOTAL} int",
        ("tjsp", date(2024, 1, 31), 1, 0, 5, 66, 30),
        ("tjsp", date(2024, 2, 29), 1, 1, 5, 66, 59),
        ("tjsp", date(2024, 3, 31), 1, 0, 3, 32, 17),
        ("tjmg", date(2024, 1, 31), 1, 0, 1, 100, 30),
        ("tjmg", date(2024, 2, 29), 1, 1, 1, 100, 59),
        ("tjmg", date(2024, 3, 31), 1, 1, 1, 100, 90),
    ),
    "duplicate_claims": (
        f"string bigint bigint {TOTAL} {AMOUNT} string string",
        ("1", 2, 2, 112, 100, *TOWN),
    ),
    "latin1_violations": (
        "string string date bigint string int int int",
        (*STATE, SECOND, 4, "claim_no", 1, 2, 8211),
    ),
}


@pytest.mark.parametrize("job", SNAPSHOT_RESULTS)
def test_snapshot_jobs_on_consecutive_snapshots(check, job):
    check(job, SNAPSHOT_TABLES, *SNAPSHOT_RESULTS[job])


def _make_creditors_html(*rows):
    cells = ([*row[:4], "", "", row[4], "", "-", "", "", "", row[5]] for row in rows)
    return f"<tbody class='tabela-creadores'>{html_rows(*cells)}</tbody>"


PERSON, COMPANY = "00000000001", "00000000000102"
CREDITOR_TABLES = {
    "processes": [
        (1, 2, "a", "A"),
        (2, 1, "b", "B"),
        (3, 3, "a", "C"),
        (4, 1, "", "D"),
    ],
    "creditor_html": [
        (
            1,
            _make_creditors_html(
                ("Ana", "000.000.000-01", "i", "R$ 1.000,00", "100,00", "900,00"),
                ("Banco", "00.000.000/0001-02", "I", "600,00", "", "500,00"),
                ("Zé", "***", "I", "400,00", "", "400,00"),
                ("Ana S", PERSON, "II", "US$ 5,00", "", "5,00"),
            ),
        ),
        (2, _make_creditors_html(("ana", PERSON, "", "2.000,00", "", "2.000,00"))),
    ],
}
CREDITOR_RESULTS = {
    "creditor_class_totals": (
        f"bigint string bigint bigint bigint {TOTAL} {TOTAL} {TOTAL} {TOTAL}",
        (1, "I", 3, 0, 1, 2000, 100, 0, 1800),
        (1, "II", 1, 1, 0, 0, 0, 0, 0),
        (2, "", 1, 0, 0, 2000, 0, 0, 2000),
    ),
    "creditor_exposure": (
        f"string string string bigint bigint {TOTAL} bigint",
        (PERSON, "PERSON", "ANA", 3, 2, 3000, 2),
        (COMPANY, "COMPANY", "BANCO", 1, 1, 600, 1),
    ),
    "creditor_majorities": (
        f"bigint string int string {TOTAL} double",
        (1, "I", 1, PERSON, 1000, 0.5),
        (1, "I", 2, COMPANY, 600, 0.8),
        (2, "", 1, PERSON, 2000, 1),
    ),
    "process_links": (
        "string bigint int bigint bigint boolean",
        ("b", 2, 1, 1, 1, True),
        ("a", 1, 2, 2, 2, False),
    ),
}


@pytest.mark.parametrize("job", CREDITOR_RESULTS)
def test_creditor_jobs_on_two_creditor_lists(check, job):
    check(job, CREDITOR_TABLES, *CREDITOR_RESULTS[job])


def test_tjal_export_filters_rows_on_raw_text(check):
    other_cells = ["n", *"abcde", " R$ 1.234,56", "f\ng ", None]
    rows = [
        [first_cell, *other_cells] for first_cell in ("N°", "", None, " ", "Nº", "N°\n")
    ] + [["1", None, *other_cells[1:]], other_cells]
    cleaned_cells = ("n", *"abcde", "1234.56", "fg", None)
    check(
        "tjal_listing_export",
        {
            "listing_runs": [(1, "tjal", "1", NOON)],
            "pdf_cells": pdf_table_cells(1, rows),
        },
        f"bigint int int int {'string ' * 10}",
        *(
            (1, 1, 0, row_no, first_cell, *cleaned_cells)
            for row_no, first_cell in {2: None, 3: "", 4: "Nº", 5: "N°"}.items()
        ),
    )


def test_tjam_export_rejects_rows_with_invalid_amount_or_date(check):
    def make_cells(day, amount, priority=""):
        return [
            " 1",
            "são ",
            "2020",
            "0000001–02.2020.8.04.0001",
            day,
            " 9h",
            "n",
            amount,
            "s",
            priority,
        ]

    grid_cells = [
        *dashboard_row(1, 0, 1, make_cells("DATA", "VALOR")),
        *dashboard_row(1, 0, 2, make_cells("2/13/2020", "R$ 1.234,56")),
        *dashboard_row(1, 1, 2, make_cells("2/13/2020", "R$ 9,00")),
        *dashboard_row(1, 1, 3, make_cells("13/2/2020", "1,00")),
        *dashboard_row(1, 1, 4, make_cells(" ", "2", " ")),
        *dashboard_row(1, 1, 5, make_cells("", None)),
    ]
    leading_values = ("1", "SÃO", "2020", "0000001-02.2020.8.04.0001")
    check(
        "tjam_listing_export",
        {"listing_runs": [(1, "tjam", "1", NOON)], "grid_cells": grid_cells},
        f"bigint int string string string string date string string {AMOUNT} string string",
        (
            1,
            2,
            *leading_values,
            date(2020, 2, 13),
            " 9h",
            "N",
            Decimal("1234.56"),
            "S",
            None,
        ),
        (1, 4, *leading_values, None, " 9h", "N", 2, "S", ""),
    )


def test_amount_parsing_rules_differ_on_edge_cases(check):
    raw_amounts = ["R$ 1.234,565", "*2,00", "", " ", None]
    check(
        "money_rule_comparison",
        {
            "pdf_cells": pdf_table_cells(
                1, [[*"abcdefg", raw_amount] for raw_amount in raw_amounts]
            )
        },
        f"string string {f'{AMOUNT} ' * 4}",
        (
            "R$ 1.234,565",
            "1234.565",
            Decimal("1234.57"),
            Decimal("1234.57"),
            None,
            None,
        ),
        ("*2,00", "*2.00", None, None, None, 2),
        ("", "", None, None, 0, 0),
        (" ", "", None, None, 0, None),
    )


def test_case_number_extraction_handles_newlines_and_en_dashes(check):
    valid = "0000000-01.0000.0.00.0000"
    invalid = "0000000-02.0000.0.00.0000"
    tables = {
        "pdf_cells": pdf_table_cells(
            1, [[f"x{valid[:9]}\n{valid[9:]} {invalid}", valid]]
        ),
        "grid_cells": dashboard_row(2, 0, 1, [valid.replace("-", "–")]),
    }
    expected_types = "string int boolean bigint boolean"
    check(
        "case_number_index",
        tables,
        expected_types,
        (valid, 0, True, 2, True),
        (invalid, 0, False, 1, False),
    )


def test_entities_are_stale_after_thirty_days(check):
    run_time_by_entity = {
        "1": NOON,
        "2": datetime(2024, 12, 3),
        "3": datetime(2024, 12, 2, 23),
        "1 ": MORNING,
    }
    tables = {
        "courts": [("tjac", "Acre", True), ("tjba", "Bahia", False)],
        "entities": [("tjac", code, "E") for code in "1234"],
        "listing_runs": [
            (doc_id, "tjac", *run)
            for doc_id, run in enumerate(run_time_by_entity.items())
        ],
    }
    check(
        "registry_coverage",
        tables,
        f"string string boolean {'bigint ' * 5} timestamp_ntz",
        ("tjac", "Acre", True, 4, 4, 1, 1, 1, NOON),
        ("tjba", "Bahia", False, 0, 0, 0, 0, 0, None),
    )


def test_grid_row_gaps_reports_missing_row_ranges(check):
    cells = [
        cell for row_no in (2, 3, 3, 7) for cell in dashboard_row(1, 0, row_no, [None])
    ]
    check(
        "grid_row_gaps",
        {"grid_cells": cells},
        "bigint int int int int",
        (1, 1, 1, 1, 7),
        (1, 4, 6, 3, 7),
    )


def test_documents_are_compared_with_previous_run(check):
    tables = {
        "listing_runs": [
            (3, "tjac", "1", MORNING),
            (1, "tjac", "1", NOON),
            (2, "tjac", "1", NOON),
        ],
        "pdf_cells": pdf_table_cells(3, [["a", None]])
        + pdf_table_cells(1, [["a", None]]) * 2
        + pdf_table_cells(2, [["a", "", "new"]]),
    }
    expected_types = "bigint bigint bigint bigint boolean"
    check(
        "unchanged_documents",
        tables,
        expected_types,
        (3, None, 2, None, False),
        (1, 3, 2, 0, True),
        (2, 1, 3, 2, False),
    )
