"""Audit the cleaning of tjsp page tables, and reconcile the result with the printed totals.

``tables`` is the output of :func:`docketry.courts.tjsp.cleaned_tables`.
"""

from pyspark.sql import DataFrame

from docketry.courts import tjsp
from docketry.functions import money
from docketry.functions.sql import with_columns_once, to_columns, case_when
from docketry.operators.grids import TABLE_KEY, cell_at

PAGES_PER_RANGE = 50


def rejected_tables(tables: DataFrame) -> DataFrame:
    """Return the page tables that are rejected entirely, with the reason and their dimensions before cleaning."""
    return tables.filter("reason IS NOT NULL").selectExpr(
        *TABLE_KEY,
        "reason",
        "if(has_header, size(kept), NULL) AS kept_columns",
        "CAST(size(rows) AS BIGINT) AS raw_rows",
        "CAST(size(col_nos) AS BIGINT) AS raw_columns",
    )


def sparse_column_profile(tables: DataFrame) -> DataFrame:
    """Profile each column of the page tables with a header: its null count, whether it is kept, and its new position."""
    verdict = case_when(
        {"EMPTY": "null_counts[i] = row_count", "KEPT": "array_contains(kept, i)"},
        "SPARSE",
    )
    return (
        tables.filter("has_header")
        .selectExpr(
            *TABLE_KEY,
            "col_nos",
            "null_counts",
            "kept",
            "CAST(size(body) AS BIGINT) AS row_count",
        )
        .selectExpr("*", "posexplode(col_nos) AS (i, col_no)")
        .selectExpr(
            *TABLE_KEY,
            "col_no",
            "row_count",
            "CAST(null_counts[i] AS BIGINT) AS null_count",
            f"{verdict} AS verdict",
            "CAST(nullif(array_position(kept, i), 0) - 1 AS INT) AS new_col_no",
        )
    )


def page_range_yield(
    tables: DataFrame, pages_per_range: int = PAGES_PER_RANGE
) -> DataFrame:
    """Aggregate pages, tables, clean rows and balance per page range, to reveal ranges that produce no rows."""
    tables = with_columns_once(
        tables.filter("page_no >= 1"), balances=tjsp.valid_row_balances()
    )
    range_stats = (
        tables.selectExpr(
            "*", f"page_no - (page_no - 1) % {pages_per_range:d} AS first_page"
        )
        .groupBy("doc_id", "first_page")
        .agg(
            *to_columns(
                "max(page_no) AS top_page",
                "CAST(size(collect_set(page_no)) AS BIGINT) AS page_count",
                "count(*) AS table_count",
                "sum(size(balances)) AS row_count",
                f"{money.total(money.sum_amounts('balances'))} AS total_saldo",
            )
        )
    )
    last_page = f"first_page + least({pages_per_range - 1}, max(top_page) OVER (PARTITION BY doc_id) - first_page)"
    return range_stats.selectExpr("*", f"{last_page} AS last_page").selectExpr(
        "doc_id",
        "first_page",
        "last_page",
        "concat(first_page, '-', last_page) AS page_range",
        "page_count",
        "table_count",
        "row_count",
        "total_saldo",
    )


def footer_total_check(tables: DataFrame) -> DataFrame:
    """Reconcile the balances exported from each document with its printed grand totals."""
    footer_rows = (
        f"filter(rows, r -> startswith({cell_at('r', 0)}, '{tjsp.GRAND_TOTAL_LABEL}'))"
    )
    last_cell = "try_element_at(filter(r.texts, text -> text <> ''), -1)"
    stated_amounts = (
        f"array_compact(transform({footer_rows}, r -> {money.parse_amount(last_cell)}))"
    )
    stated_total = f"sum(if(size(stated) > 0, {money.sum_amounts('stated')}, NULL))"
    verdict = case_when(
        {"NO_TOTAL": "difference IS NULL", "MATCH": "difference = 0"}, "MISMATCH"
    )
    return (
        with_columns_once(
            tables, balances=tjsp.valid_row_balances(), stated=stated_amounts
        )
        .groupBy("doc_id")
        .agg(
            *to_columns(
                f"CAST({stated_total} AS {money.TOTAL_TYPE}) AS stated_saldo",
                "sum(size(balances)) AS exported_rows",
                f"{money.total(money.sum_amounts('balances'))} AS exported_saldo",
            )
        )
        .selectExpr(
            "*",
            f"CAST(stated_saldo - exported_saldo AS {money.TOTAL_TYPE}) AS difference",
        )
        .selectExpr("*", f"{verdict} AS verdict")
    )
