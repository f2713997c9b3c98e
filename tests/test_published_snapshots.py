"""Tests for publishing to and querying the partitioned snapshot table."""

import re
from datetime import date
from decimal import Decimal

import pytest

from docketry.plans.snapshots.published import (
    period_changes,
    published_snapshots,
    snapshot_as_of,
)
from docketry.sources.landing import SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.files import read_output_files

SCHEMA = "court STRING, entity_code STRING, snapshot_date DATE, line_no BIGINT, claim_no STRING"
MARCH, JUNE, JULY, AUGUST = (date(2024, month, 1) for month in (3, 6, 7, 8))
ROWS = [
    ("tjsp", code, day, line_no, f"{code} {day} {line_no}")
    for code, days in (("1", (MARCH, JUNE, AUGUST)), ("2", (MARCH,)), ("3", (AUGUST,)))
    for day in days
    for line_no in (1, 2, 3)
]


def get_snapshot_rows(code, day):
    return [row for row in ROWS if row[1:3] == (code, day)]


def corrupt_files_except(folder, *intact_partitions):
    """Corrupt every file outside the given (entity code, date) partitions, so that reading one fails."""
    for path in read_output_files(folder):
        if not any(
            f"entity_key={code}/snapshot_date={day}" in path
            for code, day in intact_partitions
        ):
            (folder / path).write_bytes(b"not Parquet")


def test_period_changes_reports_added_removed_and_changed_claims(spark, tmp_path):
    def make_rows(code, day, *claims):
        return [
            ("tjsp", code, day, n, claim_no, *[None] * 4, Decimal(amount))
            for n, (claim_no, amount) in enumerate(claims)
        ]

    saved_rows = make_rows(
        "1", MARCH, ("paid", 1), ("same", 2), ("same", 3), ("revalued", 4), (None, 5)
    )
    saved_rows += make_rows("1", JUNE, ("same", 9), ("fleeting", 9)) + make_rows(
        "1", JULY, ("same", 2), ("revalued", 6), ("new", 7)
    )
    saved_rows += make_rows("emptied", MARCH, ("last", 8)) + make_rows(
        "recent", JULY, ("first", 9)
    )
    rows_df, empty_snapshots_df = (
        spark.createDataFrame(x, SCHEMAS["saved_rows"])
        for x in (saved_rows, make_rows("emptied", JULY, ("", 0)))
    )
    published_snapshots(spark, str(tmp_path)).publish(
        rows_df, snapshots=empty_snapshots_df
    )

    changes_df = period_changes(
        spark, "nowhere", str(tmp_path), "2024-03-01", "2024-08-01", read_only=True
    )
    expected = [
        ("paid", "REMOVED", 1, None),
        ("last", "REMOVED", 8, None),
        ("revalued", "CHANGED", 4, 6),
    ]
    assert_same_rows(
        changes_df.select(changes_df.columns[2:6]),
        [*expected, ("new", "ADDED", None, 7)],
    )


def test_read_only_query_uses_existing_table(spark, landed, tmp_path):
    saved_rows = [(*row, *[None] * 5) for row in ROWS]
    snapshot_as_of(spark, landed(saved_rows=saved_rows), str(tmp_path))
    snapshot_df = snapshot_as_of(
        spark, "nowhere", str(tmp_path), "2024-03-01", "tjsp", "1", read_only=True
    )
    assert_same_rows(snapshot_df, saved_rows[:3])
