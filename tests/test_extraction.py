"""Test the output files of the court extraction jobs and their behaviour on reruns and failures."""

from dataclasses import replace
from datetime import datetime

import pytest

from docketry.courts import LAYOUTS
from docketry.plans.extraction.all_courts import all_courts_extraction
from docketry.plans.extraction.daily_files import run_quarantine_table
from docketry.plans.extraction.exports import tjac_listing_export, tjap_listing_export
from docketry.plans.extraction.single_entity import single_entity_extraction
from tests.support.compare import assert_same_rows
from tests.support.files import read_output_files
from tests.support.tables import pdf_table_cells

MORNING = datetime(2025, 1, 2, 9)
NOON = datetime(2025, 1, 2, 12)
NEXT_DAY = datetime(2025, 1, 3)
ENTITIES = [("tjac", "1", "ESTADO"), ("tjac", "2", "ESTADO"), ("tjap", "1", "ESTADO")]
TJAC_HEADER = (
    "ORDEM,TIPO,TRIBUNAL,ANO,APRESENTAÇÃO,NATUREZA,PRECATÓRIO,VALOR,DATA ATUALIZAÇÃO\n"
)
DOWNLOADED_CSV = "cabeçalho\r\n1;;é;;;1.234,56;;;\r\n".encode("utf-8-sig")


def document(doc_id, *first_cells, short_row=False):
    rows = [[cell, *[None] * 8] for cell in ("title", "header", *first_cells)]
    return pdf_table_cells(doc_id, rows + [["short"]] * short_row)


def make_tjac_csv(*first_cells):
    return (TJAC_HEADER + "".join(f"{cell},,,,,,,,\n" for cell in first_cells)).encode(
        "latin-1"
    )


def test_export_writes_latest_run_per_day_and_quarantines_rejects(
    spark, landed, tmp_path
):
    data_dir = landed(
        entities=ENTITIES,
        listing_runs=[
            (3, "tjac", "1", MORNING),
            (1, "tjac", "1", NOON),
            (2, "tjac", "1", NOON),
        ]
        + [(4, "tjac", "2", NOON), (5, "tjac", "1 ", NOON)],
        pdf_cells=document(1, "tie")
        + document(2, "é", "\N{EN DASH}", " z ", short_row=True)
        + document(3, "early")
        + document(5, "unregistered"),
    )
    result_df = tjac_listing_export(spark, data_dir, str(tmp_path))
    assert {row.ordem for row in result_df.collect()} == {
        "tie",
        "é",
        "\N{EN DASH}",
        " z ",
        "early",
        "unregistered",
    }
    assert read_output_files(tmp_path) == {
        "tjac/1/ESTADO_2025-01-02.csv": make_tjac_csv("é", " z "),
        "tjac/2/ESTADO_2025-01-02.csv": make_tjac_csv(),
    }
    assert_same_rows(
        run_quarantine_table(spark, str(tmp_path)).read(),
        [
            (2, 1, 0, 3, "tjac", "NON_LATIN1"),
            (2, 1, 0, 5, "tjac", "WIDTH_MISMATCH"),
            (5, None, None, None, "tjac", "UNKNOWN_ENTITY"),
        ],
    )


def test_rerun_overwrites_only_its_own_file_and_quarantine_entries(
    spark, landed, tmp_path
):
    runs = [(1, "tjac", "1", MORNING), (2, "tjac", "1", NEXT_DAY)]
    cells = document(1, "a", "b", short_row=True) + document(2, "c", short_row=True)
    tjac_listing_export(
        spark,
        landed(entities=ENTITIES, listing_runs=runs, pdf_cells=cells),
        str(tmp_path),
    )
    rerun_dir = landed(
        entities=ENTITIES, listing_runs=runs[:1], pdf_cells=document(1, "mended")
    )
    tjac_listing_export(spark, rerun_dir, str(tmp_path))
    assert read_output_files(tmp_path) == {
        "tjac/1/ESTADO_2025-01-02.csv": make_tjac_csv("mended"),
        "tjac/1/ESTADO_2025-01-03.csv": make_tjac_csv("c"),
    }
    assert_same_rows(
        run_quarantine_table(spark, str(tmp_path)).read().select("doc_id"), [(2,)]
    )


def test_strict_mode_writes_no_file_for_run_with_invalid_rows(spark, landed, tmp_path):
    data_dir = landed(
        entities=ENTITIES,
        listing_runs=[
            (1, "tjac", "1", MORNING),
            (2, "tjac", "1", NOON),
            (3, "tjac", "2", NOON),
        ],
        pdf_cells=document(1, "sound")
        + document(2, "a", short_row=True)
        + document(3, "b"),
    )
    tjac_listing_export(spark, data_dir, str(tmp_path), strict=True)
    assert read_output_files(tmp_path) == {
        "tjac/2/ESTADO_2025-01-02.csv": make_tjac_csv("b")
    }
    failed_runs_df = (
        run_quarantine_table(spark, str(tmp_path))
        .read()
        .filter("reason = 'STRICT_FAILURE'")
    )
    assert_same_rows(failed_runs_df.select("doc_id"), [(2,)])


@pytest.fixture
def two_courts(landed):
    return landed(
        entities=ENTITIES,
        listing_runs=[
            (1, "tjac", "1", NOON),
            (2, "tjap", "1", NOON),
            (3, "tjxx", "1", NOON),
            (4, "tjac", "2", NOON),
        ],
        pdf_cells=document(1, "a", "\N{EN DASH}"),
        csv_exports=[(2, "UTF-8", ";", DOWNLOADED_CSV)],
    )


def test_raw_download_is_preserved_alongside_daily_file(spark, two_courts, tmp_path):
    tjap_listing_export(spark, two_courts, str(tmp_path))
    assert (tmp_path / "tjap/_downloads/2.csv").read_bytes() == DOWNLOADED_CSV
    assert read_output_files(tmp_path)["tjap/1/ESTADO_2025-01-02.csv"].endswith(
        b'PAGAMENTO\n1,,\xe9,,,"1.234,56",,,\n'
    )


def test_restart_skips_completed_courts_and_matches_uninterrupted_job(
    spark, two_courts, tmp_path, monkeypatch
):
    def failing_parse(_files):
        raise RuntimeError("stopped")

    baseline_dir = tmp_path / "unbroken"
    resumed_dir = tmp_path / "resumed"
    expected_df = all_courts_extraction(spark, two_courts, str(baseline_dir))
    assert_same_rows(
        expected_df.select("doc_id", "rows_written", "rows_withheld"),
        [(1, 1, 1), (2, 1, 0), (4, 0, 0)],
    )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(LAYOUTS, "tjap", replace(LAYOUTS["tjap"], parse=failing_parse))
        all_courts_extraction(spark, two_courts, str(resumed_dir))
    assert {path.split("/")[0] for path in read_output_files(resumed_dir)} == {"tjac"}

    for completed_court in ("tjac", "tjap"):
        monkeypatch.setitem(
            LAYOUTS,
            completed_court,
            replace(LAYOUTS[completed_court], parse=failing_parse),
        )
        assert_same_rows(
            all_courts_extraction(spark, two_courts, str(resumed_dir)), expected_df
        )
        assert read_output_files(resumed_dir) == read_output_files(baseline_dir)
    reasons_df = (
        run_quarantine_table(spark, str(resumed_dir)).read().select("doc_id", "reason")
    )
    assert_same_rows(reasons_df, [(1, "NON_LATIN1"), (3, "NOT_IMPLEMENTED")])


def test_single_entity_extraction_writes_only_requested_entity(
    spark, two_courts, tmp_path
):
    result_df = single_entity_extraction(spark, two_courts, "tjac", "1", str(tmp_path))
    assert_same_rows(
        result_df.select("file_name", "record_no", "ordem"),
        [("ESTADO_2025-01-02.csv", 1, "a")],
    )
    assert list(read_output_files(tmp_path)) == ["tjac/1/ESTADO_2025-01-02.csv"]


@pytest.mark.parametrize(
    ("court", "refusal"),
    [
        ("tjzz", "UNKNOWN_COURT"),
        ("tjxx", "NOT_IMPLEMENTED"),
        ("tjsp", "UNKNOWN_ENTITY"),
    ],
)
def test_invalid_court_or_entity_is_logged_and_returns_no_rows(
    spark, two_courts, caplog, court, refusal
):
    result_df = single_entity_extraction(spark, two_courts, court, "1")
    assert result_df.isEmpty() and result_df.columns == [
        "file_name",
        "record_no",
        *LAYOUTS["tjsp"].headings,
    ]
    assert refusal in caplog.text
