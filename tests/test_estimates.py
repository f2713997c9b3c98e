"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from docketry.plans.audits.reports import frequent_cell_values
from docketry.plans.debts.estimates import PERCENTILES
from docketry.plans.debts.reports import approx_amount_quantiles, approx_distinct_claims
from tests.support import plain
from tests.support.compare import run_reference_query
from tests.support.tables import read_landed_rows


def test_distinct_claims(spark, data_dir):
    groups = defaultdict(list)
    for row in read_landed_rows(data_dir, "saved_rows"):
        month = row.snapshot_date.replace(day=1)
        levels = (
            ("MONTH", row.court, month),
            ("COURT", row.court, None),
            ("TOTAL", None, None),
        )
        for level in levels if row.claim_no is not None else ():
            groups[level].append(row.claim_no)
    estimates = approx_distinct_claims(spark, data_dir).collect()
    assert {row[:3]: row.row_count for row in estimates} == {
        level: len(claims) for level, claims in groups.items()
    }
    for row in estimates:
        exact_count = len(set(groups[row[:3]]))
        assert abs(row.distinct_claims - exact_count) <= 0.03 * exact_count


def test_amount_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for court, *_, preferred, _status, amount in run_reference_query(
        data_dir, "latest_rows"
    )[1]:
        if amount is not None:
            groups[court, bool(preferred)].append(amount)
    quantiles = approx_amount_quantiles(spark, data_dir).collect()
    expected_keys = [
        (*group, percentile) for group in groups for percentile in PERCENTILES
    ]
    assert sorted(row[:3] for row in quantiles) == sorted(expected_keys)
    for row in quantiles:
        amounts = sorted(groups[row[:2]])
        min_rank = bisect_left(amounts, row.amount) + 1
        max_rank = bisect_right(amounts, row.amount)
        tolerance = 0.001 * len(amounts) + 1
        assert row.row_count == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(amounts) * row.percent_point / 100
            <= max_rank + tolerance
        )


def test_frequent_cell_values(spark, data_dir):
    runs = plain.runs(data_dir)
    groups = defaultdict(Counter)
    for cell in read_landed_rows(data_dir, "pdf_cells"):
        if cell.doc_id in runs and cell.cell_text is not None:
            groups[runs[cell.doc_id].court, cell.col_no][cell.cell_text] += 1
    sizes = {group: values.total() for group, values in groups.items()}
    estimates = frequent_cell_values(spark, data_dir).collect()
    frequent_values = {
        (*group, text)
        for group in groups
        for text, n in groups[group].items()
        if n >= sizes[group] / 100
    }
    assert frequent_values <= {row[:3] for row in estimates}
    for row in estimates:
        exact_count = groups[row[:2]][row.cell_text]
        size = sizes[row[:2]]
        assert (
            row.group_cells == size
            and exact_count >= 0.008 * size
            and abs(row.estimated_count - exact_count) <= 0.001 * size
        )
