"""Tests for the daily cross-court jobs: byte-exact file output, invalid runs and late-arriving data."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from docketry.courts import LAYOUTS
from docketry.plans.extraction.all_courts import (
    all_courts_extraction,
    finished_runs_table,
)
from docketry.plans.extraction.daily_files import ParsedCourt, run_quarantine_table
from docketry.plans.extraction.exports import tjmg_listing_export
from docketry.plans.extraction.fail_fast import fail_fast_extraction
from docketry.plans.extraction.single_entity import single_entity_extraction
from docketry.plans.snapshots.store import SnapshotStore, snapshot_store_refresh
from docketry.streaming.paged_feeds import stream_paged_rows
from tests.support.by_hand import (
    MORNING,
    NOON,
    dashboard_row,
    tjac_document,
    tjmg_page,
    tjms_page,
    tjsp_document,
)
from tests.support.compare import assert_same_rows
from tests.support.files import read_output_files
from tests.support.tables import pdf_table_cells, write_table

DAY = date(2025, 1, 2)
ENTITIES = [(court, code, "E") for court in LAYOUTS for code in "123456"]
FAIL_FAST_COURTS = ("tjac", "tjmg", "tjms", "tjsp")

MORNING_FILES = {
    "tjac": "ORDEM,TIPO,TRIBUNAL,ANO,APRESENTAÇÃO,NATUREZA,PRECATÓRIO,VALOR,DATA ATUALIZAÇÃO\né,a,b,c,d,e,f,g,h\n",
    "tjal": "N°,Nº PRECATÓRIO,RECEBIMENTO,HORÁRIO DE RECEBIMENTO,NATUREZA,ORÇ.,Nº PROC. NA ORIGEM,VALOR ATUALIZADO,"
    "ATUALIZADO ATÉ,TIPO\né,a,b,c,d,e,f,1234.5,g,h\n",
    "tjam": "ORDEM,ENTE,EXERCÍCIO,Nº DO PRECATÓRIO,DATA DE APRESENTAÇÃO DO OFÍCIO,HORA DE APRESENTAÇÃO DO OFÍCIO,"
    "NATUREZA,VALOR REQUISITÓRIO,SITUAÇÃO,SUPERFREFERÊNCIA\né,A,b,c,2020-02-13,d,E,1234.50,F,\n",
    "tjap": "ORDEM,DF REF ORDEM,PROCESSO PRECATÓRIO,NATUREZA,PRIORIDADE,VALOR REQUISITADO,ANO VENCIMENTO,"
    'DT ÚLTIMO PAGAMENTO,SITUAÇÃO PAGAMENTO\né,,,,,"1,5",,,\n',
    "tjmg": "ORDEM ABERTO,ORDEM CRONOLÓGICA,ENTE,NÚMERO PRECATÓRIO,VENCIMENTO,NATUREZA,NÚMERO SEI,CREDOR,PROTOCOLO,"
    "SITUAÇÃO,NÚMERO PROCESSO EXECUÇÃO,VALOR FACE\na,g,é,n,7,8,9,10,14,17,15,1234.56\n",
    "tjms": "ORDEM,EXECUÇÃO,NÚMERO DO PROCESSO,COMARCA,ANO LANÇAMENTO,NATUREZA,DATA CADASTRO,TIPO DE CLASSIFICAÇÃO,"
    "VALOR ORIGINAL,VALOR ATUAL,SITUAÇÃO\né,a,b,c,d,e,f,g,0.00,1234.56,s\n",
    "tjsp": "PROCESSO DEPRE,NATUREZA,PROTOCOLO,NÚMERO ORDEM,DATA DE ENSEJO DA ORDEM,CONDIÇÃO DE SUPERPREFERÊNCIA,"
    "VALOR PAGO,SALDO\né,a,b,c,d,e,0.50,1234.56\n",
}
EXPECTED_ERRORS = [
    (11, 1, 0, 2, "tjac", "WIDTH_MISMATCH"),
    (12, 1, 0, 0, "tjmg", "AMOUNT_UNPARSEABLE"),
    (13, 2, 0, None, "tjms", "ENVELOPE_MALFORMED"),
    (14, 1, 0, 1, "tjsp", "AMOUNT_UNPARSEABLE"),
]


def expected_files(*courts):
    return {
        f"{court}/1/E_2025-01-02.csv": MORNING_FILES[court].encode("latin-1")
        for court in courts
    }


@pytest.fixture
def faulty_noon(landed):
    """Create a valid morning run for every court, plus a noon run with an injected error for each fail-fast court."""
    return landed(
        entities=ENTITIES,
        listing_runs=[
            (doc_id, court, "1", MORNING)
            for doc_id, court in enumerate(["tjac", *MORNING_FILES])
        ]
        + [
            (doc_id, court, "1", NOON)
            for doc_id, court in enumerate([*FAIL_FAST_COURTS, "tjxx"], 11)
        ],
        pdf_cells=[
            *tjac_document(0, "earlier"),
            *tjac_document(1, "é"),
            *pdf_table_cells(
                2,
                [
                    [order, *"abcdef", "R$ 1.234,5", *"gh"]
                    for order in ("é", "\N{EN DASH}")
                ],
            ),
            *tjsp_document(7, "é"),
            *tjac_document(11, "short", width=8),
            *tjsp_document(14, "bad", balance="n/d"),
        ],
        grid_cells=dashboard_row(
            3, 0, 2, [*"éabc", "2/13/2020", *"de", "R$ 1.234,5", "f", ""]
        ),
        csv_exports=[(4, "UTF-8", ";", "header\né;;;;;1,5;;;".encode())],
        payloads=[
            *(tjmg_page(5, 1, "é"), tjms_page(6, 1, "é")),
            *(
                tjmg_page(12, 1, "bad", amount="1,00"),
                tjms_page(13, 1, "sound"),
                (13, 2, 300, "<r><cut", NOON),
            ),
        ],
    )


def test_fail_fast_keeps_last_valid_file_per_court(spark, faulty_noon, tmp_path):
    written = [
        (doc_id, court, "WRITTEN", None, 1, court == "tjal")
        for doc_id, court in enumerate(MORNING_FILES, 1)
    ]
    failed = [
        (doc_id, court, "FAILED", reason, None, None)
        for doc_id, *_, court, reason in EXPECTED_ERRORS
    ]
    outcomes = [(0, "tjac", "REPLACED", None, None, None), *written, *failed]
    assert_same_rows(
        fail_fast_extraction(spark, faulty_noon, str(tmp_path)),
        [(*row[:2], "1", DAY, "E_2025-01-02.csv", *row[2:]) for row in outcomes],
    )
    assert read_output_files(tmp_path) == expected_files(*MORNING_FILES)
    strict_failures = [(*error[:-1], "STRICT_FAILURE") for error in EXPECTED_ERRORS]
    other_errors = [
        (2, 1, 0, 1, "tjal", "NON_LATIN1"),
        (15, None, None, None, "tjxx", "NOT_IMPLEMENTED"),
    ]
    assert_same_rows(
        run_quarantine_table(spark, str(tmp_path)).read(),
        EXPECTED_ERRORS + strict_failures + other_errors,
    )


def test_fail_fast_filters_by_court_and_entity(spark, faulty_noon, tmp_path):
    outcomes_df = fail_fast_extraction(spark, faulty_noon, str(tmp_path), "tjsp", "1")
    assert_same_rows(
        outcomes_df.select("doc_id", "outcome"), [(7, "WRITTEN"), (14, "FAILED")]
    )
    assert fail_fast_extraction(spark, faulty_noon, str(tmp_path), "tjxx").isEmpty()
    assert read_output_files(tmp_path) == expected_files("tjsp")


def test_strict_mode_writes_no_daily_file_when_latest_run_is_invalid(
    spark, faulty_noon, tmp_path
):
    assert single_entity_extraction(
        spark, faulty_noon, "tjms", "1", str(tmp_path), strict=True
    ).isEmpty()
    counts_df = all_courts_extraction(
        spark, faulty_noon, str(tmp_path), strict=True
    ).select("court", "rows_written")
    assert_same_rows(
        counts_df, [(court, court not in FAIL_FAST_COURTS) for court in LAYOUTS]
    )
    assert read_output_files(tmp_path) == expected_files("tjal", "tjam", "tjap")


def test_processes_late_pages_and_skips_unchanged_runs(spark, landed, tmp_path):
    tables = {
        "entities": ENTITIES,
        "listing_runs": [(doc_id, "tjms", str(doc_id), NOON) for doc_id in (1, 2, 3)],
        "saved_rows": [("tjms", "3", DAY, 1, "inherited", None, None, None, None, 7)],
    }
    initial_pages = [
        tjms_page(1, 1, "a"),
        tjms_page(2, 1, "b"),
        tjms_page(3, 2, "after the end"),
    ]
    initial_dir, updated_dir = (
        landed(payloads=initial_pages + late_pages, **tables)
        for late_pages in ([], [tjms_page(1, 2, "c"), tjms_page(3, 1)])
    )
    all_courts_extraction(spark, initial_dir, str(tmp_path))
    snapshot_store_refresh(spark, initial_dir, str(tmp_path))
    unchanged_file = tmp_path / "tjms/2/E_2025-01-02.csv"
    unchanged_file.write_bytes(
        b"not written again".ljust(unchanged_file.stat().st_size)
    )

    counts_df = all_courts_extraction(spark, updated_dir, str(tmp_path)).select(
        "doc_id", "rows_written"
    )
    assert_same_rows(counts_df, [(1, 2), (2, 1), (3, 0)])
    assert sorted(
        content.count(b"\n") for content in read_output_files(tmp_path).values()
    ) == [0, 1, 3]
    expected = [
        ("1", "NEW", 2, Decimal("2469.12")),
        ("2", "NEW", 1, Decimal("1234.56")),
        ("3", "KEPT", 1, 7),
    ]
    for _ in range(2):
        store_df = snapshot_store_refresh(spark, updated_dir, str(tmp_path))
        assert_same_rows(
            store_df.select("entity_code", "origin", "row_count", "total_amount"),
            expected,
        )
    assert len(list(tmp_path.glob("_snapshot_store/*"))) == 3

    SnapshotStore(spark, str(tmp_path / "_snapshot_store")).compact(max_loads=1)
    store_df = snapshot_store_refresh(spark, updated_dir, str(tmp_path))
    assert_same_rows(
        store_df.select("entity_code", "origin", "row_count", "total_amount"), expected
    )
    assert all("-whole-" in path for path in store_df.inputFiles())


def test_rewrites_output_when_entity_is_renamed_or_file_is_missing_or_modified(
    spark, landed, tmp_path
):
    tables = {
        "listing_runs": [
            (doc_id, "tjac", str(doc_id), NOON) for doc_id in (1, 2, 3, 4)
        ],
        "pdf_cells": [
            cell for doc_id in (1, 2, 3, 4) for cell in tjac_document(doc_id, "é")
        ],
    }
    all_courts_extraction(spark, landed(entities=ENTITIES, **tables), str(tmp_path))
    missing_file, modified_file, intact_file = (
        tmp_path / f"tjac/{code}/E_2025-01-02.csv" for code in "234"
    )
    missing_file.unlink()
    modified_file.write_bytes(b"cut")
    original_mtime = intact_file.stat().st_mtime_ns

    renamed_entities = [
        ("tjac", code, "NEW" if code == "1" else "E") for code in "1234"
    ]
    report = all_courts_extraction(
        spark, landed(entities=renamed_entities, **tables), str(tmp_path)
    ).collect()
    contents = [
        (tmp_path / row.court / row.entity_code / row.file_name).read_text("latin-1")
        for row in report
    ]
    assert (
        contents == [MORNING_FILES["tjac"]] * 4
        and intact_file.stat().st_mtime_ns == original_mtime
    )


@pytest.mark.parametrize("job", [all_courts_extraction, snapshot_store_refresh])
def test_skips_already_processed_input_files(spark, landed, tmp_path, job):
    runs = [(1, "tjac", "1", NOON), (2, "tjms", "1", NOON)]
    data_dir = landed(
        entities=ENTITIES, listing_runs=runs, pdf_cells=tjac_document(1, "a")
    )
    initial_rows = job(spark, data_dir, str(tmp_path)).collect()
    # Corrupt the file but preserve its size and mtime, so it looks unchanged.
    processed_file = Path(data_dir, "pdf_cells.parquet")
    file_stat = processed_file.stat()
    processed_file.write_bytes(bytes(file_stat.st_size))
    os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert_same_rows(job(spark, data_dir, str(tmp_path)), initial_rows)

    write_table(Path(data_dir, "payloads.parquet"), "payloads", [tjms_page(2, 1, "a")])
    assert [
        row.doc_id
        for row in job(spark, data_dir, str(tmp_path)).collect()
        if row not in initial_rows
    ] == [2]


def test_retry_after_partial_court_failure_skips_completed_groups(
    spark, landed, tmp_path, monkeypatch
):
    runs = [(doc_id, "tjac", str(doc_id), NOON) for doc_id in range(1, 7)]
    cells = [cell for doc_id, *_ in runs for cell in tjac_document(doc_id, "a")]
    data_dir = landed(entities=ENTITIES, listing_runs=runs, pdf_cells=cells)
    group_sizes = []
    original_save = ParsedCourt.save

    def fail_on_second_save(court, ready_df, *args):
        group_sizes.append(ready_df.count())
        if len(group_sizes) == 2:
            raise RuntimeError("stopped")
        return original_save(court, ready_df, *args)

    monkeypatch.setattr(ParsedCourt, "save", fail_on_second_save)
    with pytest.raises(RuntimeError, match="stopped"):
        all_courts_extraction(spark, data_dir, str(tmp_path), runs_per_group=3)
    assert (
        0
        < finished_runs_table(spark, str(tmp_path)).read().count()
        == group_sizes[0]
        < 6
    )
    assert (
        all_courts_extraction(spark, data_dir, str(tmp_path))
        .filter("rows_written = 1")
        .count()
        == 6
    )
    assert group_sizes[2:] == [6 - group_sizes[0]]


@pytest.mark.parametrize("job", [tjmg_listing_export, stream_paged_rows])
def test_extracts_full_element_text_at_any_nesting_depth(spark, landed, job):
    pages = [
        tjmg_page(1, depth, f"A{'<span>' * depth}B{'</span>' * depth}<span/>C")
        for depth in (1, 9, 200)
    ]
    result_df = job(
        spark, landed(listing_runs=[(1, "tjmg", "1", NOON)], payloads=pages)
    )
    assert_same_rows(result_df.select("ente", "numero_precatorio"), [("ABC", "n")] * 3)
