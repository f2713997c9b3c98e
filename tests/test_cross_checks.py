"""Check that every query expressible in SQL returns the same rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from docketry.plans.audits import reports as audits
from docketry.plans.creditors import reports as creditors
from docketry.plans.debts import reports as debts
from docketry.plans.extraction import dispatch, exports, single_entity
from docketry.plans.snapshots import archive, published, register
from docketry.streaming import capture_ends, dashboard, snapshots
from tests.support.compare import assert_same_rows, run_reference_query

QUERIES = [
    exports.tjac_listing_export,
    exports.tjal_listing_export,
    exports.tjam_listing_export,
    exports.tjsp_listing_export,
    dispatch.run_dispatch,
    single_entity.single_entity_extraction,
    archive.latin1_violations,
    archive.snapshot_csv_export,
    archive.snapshot_folder_reload,
    register.claim_register_upsert,
    audits.case_number_index,
    audits.money_rule_comparison,
    audits.grid_row_gaps,
    audits.registry_coverage,
    audits.header_variants,
    audits.unchanged_documents,
    audits.footer_total_check,
    audits.page_range_yield,
    audits.rejected_tables,
    audits.sparse_column_profile,
    debts.claim_history,
    debts.debt_flow,
    debts.out_of_turn_exits,
    debts.snapshot_changes,
    debts.status_transitions,
    debts.payment_progress,
    debts.audit_sample,
    debts.current_queue,
    debts.largest_claims,
    debts.queue_wait_estimate,
    debts.claim_aging,
    debts.debt_rollup,
    debts.duplicate_claims,
    debts.month_end_debt,
    creditors.creditor_class_totals,
    creditors.creditor_exposure,
    creditors.creditor_majorities,
    creditors.similar_creditor_names,
    creditors.process_links,
    dashboard.stream_grid_cells_once,
    dashboard.stream_grid_rows,
    dashboard.stream_scroll_sessions,
    snapshots.stream_current_snapshots,
    capture_ends.stream_capture_end,
    audits.capture_end_check,
    published.snapshot_as_of,
    published.period_changes,
]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Map each selected query to a future of its columns and rows. Small jobs mostly wait, so they run concurrently."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.columns, result_df.collect()

    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.path == request.path
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in QUERIES
            if query in selected_queries
        }


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_duckdb_reference(data_dir, results, query):
    expected_columns, expected_rows = run_reference_query(data_dir, query.__name__)
    columns, rows = results[query].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
