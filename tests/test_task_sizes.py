"""Snapshot comparisons scale the number of tasks, rather than the size of each task, as the table grows."""

import re
from datetime import date
from decimal import Decimal

import pytest

from docketry.plans.debts import reports
from tests.support.compare import assert_same_rows, run_reference_query

SAVED_ROWS = [
    (
        "tjsp",
        code,
        date(2024, month, 1),
        5000 * n,
        claim,
        None,
        None,
        n == 3,
        f"s{n % month}",
        Decimal(n) or None,
    )
    for code in "12"
    for month in (1, 2, 3)
    for n, claim in enumerate(
        [None, "twice", *(f"c{k * month}" for k in range(6)), "twice", None]
    )
]


@pytest.mark.parametrize(
    ("name", "tasks"),
    [
        ("debt_flow", 12),
        ("queue_wait_estimate", 12),
        ("out_of_turn_exits", 6),
        ("snapshot_changes", 12),
        ("status_transitions", 12),
    ],
)
def test_shuffle_partition_count_scales_with_row_count(
    spark, landed, monkeypatch, name, tasks
):
    monkeypatch.setattr("docketry.operators.tasks.ROWS_PER_TASK", 5)
    data_dir = landed(saved_rows=SAVED_ROWS)
    report = getattr(reports, name)(spark, data_dir)
    plan = report._jdf.queryExecution().executedPlan().toString()
    claim_partition_counts = re.findall(
        r"hashpartitioning\([^)]*claim_no[^)]*, (\d+)\)", plan
    )
    assert set(claim_partition_counts) <= {str(tasks)} and re.search(
        rf"hashpartitioning\([^)]*block#\w+, {tasks}\)", plan
    )
    columns, expected = run_reference_query(data_dir, name)
    assert expected
    assert_same_rows(report.select(columns), expected)
