"""Loads into the snapshot store, claim register and archive are idempotent and independent of batching and order."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from docketry.plans.debts.totals import claim_aging
from docketry.plans.snapshots.archive import load_snapshots, snapshot_csv_export
from docketry.plans.snapshots.register import ClaimRegister, claim_register_upsert
from docketry.plans.snapshots.store import SnapshotStore
from docketry.sinks.tables import quarantine_table
from docketry.sources.landing import Landing
from tests.support import awkward
from tests.support.compare import assert_same_rows
from tests.support.files import read_output_files
from tests.support.tables import pdf_table_cells

DAY = date(2025, 1, 2)
DAY_BEFORE = date(2025, 1, 1)


def saved_row(day, line_no, claim_no):
    return "tjap", "1", day, line_no, claim_no, None, None, None, None, Decimal("1.5")


@pytest.mark.parametrize("hours", [(9, 12, 12), (12, 9)])
def test_latest_run_replaces_entire_snapshot_regardless_of_load_order(
    spark, landed, tmp_path, hours
):
    initial_rows = [
        saved_row(DAY, 1, "stale"),
        saved_row(DAY, 2, "stale"),
        saved_row(DAY_BEFORE, 1, "kept"),
    ]
    store = SnapshotStore(spark, str(tmp_path))
    for hour in hours:
        data_dir = landed(
            entities=[("tjap", "1", "ESTADO")],
            listing_runs=[(100 - hour, "tjap", "1", datetime(2025, 1, 2, hour))],
            csv_exports=[
                (100 - hour, "UTF-8", ",", f"header\n,,at {hour},,,,,,".encode())
            ],
            saved_rows=initial_rows,
        )
        store.start_from(Landing(spark, data_dir).table("saved_rows"))
        store.load(Landing(spark, data_dir))
    assert_same_rows(
        store.rows().select("snapshot_date", "claim_no"),
        [(DAY, "at 12"), (DAY_BEFORE, "kept")],
    )


def test_load_populates_filing_date_and_priority_for_reports(spark, landed, tmp_path):
    started_at = datetime(2025, 1, 2)
    courts = ["tjac", "tjsp", "tjap"]
    tjac_row = [
        "1º",
        "Preferência\nIdade",
        "",
        "",
        "18/02/2011\n11:10",
        "Alimentar",
        "a",
        "R$ 1,00",
        "",
    ]
    tjsp_row = ["b", "Comum", "x", "1/2017", "26/11/2015", "Não", "0,00", "2,00"]
    data_dir = landed(
        entities=[(court, "1", "ESTADO") for court in courts],
        listing_runs=[
            (doc_id, court, "1", started_at) for doc_id, court in enumerate(courts)
        ],
        pdf_cells=pdf_table_cells(0, [["title"], ["header"], tjac_row])
        + pdf_table_cells(1, [["Processo DEPRE"], tjsp_row]),
        csv_exports=[(2, "UTF-8", ",", b"header\n1,soon,c,,Idade,,,,")],
    )
    store = SnapshotStore(spark, str(tmp_path))
    store.load(Landing(spark, data_dir))
    expected = [
        ("a", date(2011, 2, 18), True),
        ("b", date(2015, 11, 26), False),
        ("c", None, True),
    ]
    assert_same_rows(store.rows().select("claim_no", "filed_on", "preferred"), expected)
    assert {row.age_band for row in claim_aging(store.rows()).collect()} == {
        "OVER_10Y",
        "3Y_TO_10Y",
        "UNKNOWN",
    }


def test_register_merge_is_idempotent_and_independent_of_batching_and_order(
    spark, landed, tmp_path, caplog
):
    data_dir = landed(saved_rows=awkward.generate_tables(1)["saved_rows"])
    saved_df = Landing(spark, data_dir).table("saved_rows")
    for predicate in (
        "snapshot_date > '2024-01-31'",
        "court = 'tjsp'",
        "court = 'tjsp'",
        "true",
    ):
        ClaimRegister(spark, str(tmp_path), max_loads=2).merge(
            saved_df.filter(predicate)
        )
    assert_same_rows(
        ClaimRegister(spark, str(tmp_path)).claims(),
        claim_register_upsert(spark, data_dir, loads=1),
    )
    assert (
        f"{saved_df.filter('claim_no IS NULL').count()} rows have no claim number"
        in caplog.text
    )


def test_export_quarantines_non_latin1_rows_and_preserves_other_dates(
    spark, landed, tmp_path
):
    initial_dir = landed(
        saved_rows=[saved_row(DAY_BEFORE, 1, "a"), saved_row(DAY, 1, "b")]
    )
    snapshot_csv_export(spark, initial_dir, str(tmp_path))
    rerun_dir = landed(
        saved_rows=[saved_row(DAY, 7, 'é,"'), saved_row(DAY, 8, "\N{EN DASH}")]
    )
    snapshot_csv_export(spark, rerun_dir, str(tmp_path))
    header = b"line_no,claim_no,nature,filed_on,claim_status,amount\n"
    assert read_output_files(tmp_path) == {
        "tjap/1/2025-01-01.csv": header + b"1,a,,,,1.50\n",
        "tjap/1/2025-01-02.csv": header + b'7,"\xe9,""",,,,1.50\n',
    }
    quarantine = quarantine_table(
        spark, str(tmp_path), ["court", "entity_code", "snapshot_date"]
    )
    assert_same_rows(quarantine.read(), [("tjap", "1", DAY, 8, "NON_LATIN1")])


def test_malformed_records_are_quarantined_on_reload(spark, tmp_path):
    path = "tjap/007/2025-01-02.csv"
    (tmp_path / path).parent.mkdir(parents=True)
    # This file is synthetic and deliberately corrupted.
    (tmp_path / path).write_bytes(b"line_no,amount\r\n1,2.50\r\n2\r\nthree,1\r\n4,")
    (tmp_path / "notes.txt").write_text("not a snapshot")
    loaded_df = load_snapshots(spark, str(tmp_path), ["line_no", "amount"])
    assert_same_rows(
        loaded_df,
        [("tjap", "007", DAY, 1, Decimal("2.5")), ("tjap", "007", DAY, 4, None)],
    )
    assert_same_rows(
        quarantine_table(spark, str(tmp_path), ["path"]).read(),
        [
            (path, 2, "WIDTH_MISMATCH"),
            (path, 3, "TYPE_MISMATCH"),
            ("notes.txt", None, "FILE_UNREADABLE"),
        ],
    )
