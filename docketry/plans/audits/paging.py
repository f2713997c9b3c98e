"""Pagination audits: validate the responses of paginated sites, and check that each run fetched all of its pages.

``responses`` is the output of :func:`docketry.operators.responses.summarize_responses`, including duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.courts import PAGED_TABLE_IDS, tjmg, tjms
from docketry.functions import html, references
from docketry.functions.sql import with_columns_once, to_columns, case_when
from docketry.operators.joins import lookup
from docketry.operators.ordering import ROWS_PER_BLOCK
from docketry.operators.responses import (
    OK,
    RESPONSE_KEY,
    distinct_pages,
    open_responses,
)
from docketry.workspace import checkpoint


def stated_totals(responses: DataFrame) -> DataFrame:
    """Return the record count reported by each run's search response as ``stated_total``."""
    return (
        responses.filter("seq = 0")
        .groupBy("doc_id")
        .agg(F.expr("max(total_records) AS stated_total"))
    )


def planned_pages(totals: DataFrame, page_size: int) -> DataFrame:
    """Return one row per ``start_row`` offset that a run must request, up to and including its ``stated_total``."""
    # Explode in two steps to avoid building one array with an element for every page.
    block_span = page_size * ROWS_PER_BLOCK
    return (
        totals.filter("stated_total >= 0")
        .selectExpr(
            "*", f"explode(sequence(0L, stated_total, {block_span}L)) AS first_row"
        )
        .selectExpr(
            "* EXCEPT (first_row)",
            f"explode(sequence(first_row, least(first_row + {block_span - 1}, stated_total), {page_size}L)) AS start_row",
        )
    )


def envelope_audit(responses: DataFrame) -> DataFrame:
    """Return each distinct landed response with its verdict, number of copies and reported record total."""
    return (
        responses.groupBy(
            *RESPONSE_KEY, "court", "verdict", "fragment_chars", "total_records"
        )
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(
            *RESPONSE_KEY,
            "court",
            "copies",
            "verdict",
            f"CAST(if(verdict = '{OK}', fragment_chars, NULL) AS BIGINT) AS fragment_chars",
            "total_records",
        )
    )


def extract_page_fragments(payloads: DataFrame) -> DataFrame:
    """Return the key and ``html`` fragment (empty if absent) of each distinct page. ``payloads`` must have ``court``."""
    update_id = case_when(
        {table_id: f"court = '{court}'" for court, table_id in PAGED_TABLE_IDS.items()}
    )
    return open_responses(distinct_pages(payloads), update_id).selectExpr(
        *RESPONSE_KEY, "fragment AS html"
    )


def markup_cells(payloads: DataFrame) -> DataFrame:
    """Return the text of every table cell in the output of :func:`extract_page_fragments`, with no layout applied."""
    rows = extract_page_fragments(payloads).selectExpr(
        *RESPONSE_KEY,
        f"posexplode({html.elements(references.normalize_references('html'), 'tr')}) AS (row_no, tr)",
    )
    return (
        with_columns_once(
            rows,
            marked=html.matches_selector(
                "tr", html.has_attribute(tjmg.ROW_INDEX_ATTRIBUTE)
            ),
        )
        .selectExpr(
            *RESPONSE_KEY,
            "row_no",
            "marked",
            f"posexplode({html.contents('tr', 'td')}) AS (col_no, td)",
        )
        .selectExpr(
            *RESPONSE_KEY,
            "row_no",
            "col_no",
            "marked",
            f"{html.extract_stripped_text('td')} AS cell_text",
        )
    )


def page_plan_coverage(responses: DataFrame) -> DataFrame:
    """Return the status of each page expected from a tjmg run's stated total. MISSING and UNUSABLE need refetching."""
    landed_pages = (
        responses.filter("seq > 0")
        .groupBy("doc_id", F.expr("CAST(start_row AS BIGINT) AS start_row"))
        .agg(
            F.expr(
                f"if(bool_or(verdict = '{OK}'), 'LANDED', 'UNUSABLE') AS page_status"
            )
        )
    )
    page_size = tjmg.PAGE_SIZE
    return (
        planned_pages(stated_totals(responses), page_size)
        .join(landed_pages, ["doc_id", "start_row"], "left")
        .selectExpr(
            "doc_id",
            "start_row",
            f"start_row DIV {page_size} + 1 AS page_no",
            f"(stated_total + {page_size - 1}) DIV {page_size} AS page_count",
            f"CAST(least({page_size}, stated_total - start_row) AS INT) AS expected_rows",
            "coalesce(page_status, 'MISSING') AS page_status",
        )
    )


def reconcile_totals(
    parsed_rows: DataFrame, responses: DataFrame, runs: DataFrame
) -> DataFrame:
    """Reconcile each tjmg run's exported and rejected row counts with the total reported by the site."""
    row_counts = parsed_rows.groupBy("doc_id").agg(
        *to_columns(
            "count(row_no) AS found_rows", "count_if(reason IS NULL) AS exported_rows"
        )
    )
    verdict = case_when(
        {
            "COMPLETE": "missing_rows = 0",
            "SHORT": "missing_rows > 0",
            "EXCESS": "missing_rows < 0",
        },
        "NO_TOTAL",
    )
    return (
        runs.join(stated_totals(responses), "doc_id", "left")
        .join(row_counts, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "stated_total",
            "coalesce(exported_rows, 0) AS exported_rows",
            "coalesce(found_rows - exported_rows, 0) AS rejected_rows",
            "stated_total - coalesce(found_rows, 0) AS missing_rows",
        )
        .selectExpr("*", f"{verdict} AS verdict")
    )


def feed_end_check(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Check whether each tjms run reached its end marker without gaps, and if not, return the offset to resume from."""
    pages = checkpoint(
        responses.filter("seq > 0").select(*RESPONSE_KEY, "verdict").distinct()
    )
    page_counts = (
        lookup(pages, tjms.find_end_markers(pages), ["doc_id"], "left")
        .groupBy("doc_id", "end_seq")
        .agg(
            *to_columns(
                f"count_if(verdict = '{OK}' AND (seq > end_seq) IS NOT TRUE) AS good_pages",
                "count_if(seq > end_seq) AS pages_after_end",
            )
        )
    )
    # The first missing or non-OK page is either page 1 or directly follows an OK page.
    valid_pages = pages.filter(f"verdict = '{OK}'")
    resume_points = (
        runs.selectExpr("doc_id", "1L AS seq")
        .union(valid_pages.selectExpr("doc_id", "seq + 1L AS seq"))
        .join(valid_pages, list(RESPONSE_KEY), "left_anti")
        .groupBy("doc_id")
        .agg(F.expr("min(seq) AS resume_seq"))
    )
    verdict = case_when(
        {"STOPPED": "end_seq IS NULL", "COMPLETE": "resume_seq = end_seq"}, "HOLES"
    )
    return resume_points.join(page_counts, "doc_id", "left").selectExpr(
        "doc_id",
        "end_seq",
        "coalesce(good_pages, 0) AS good_pages",
        "coalesce(pages_after_end, 0) AS pages_after_end",
        f"{verdict} AS verdict",
        f"(nullif(resume_seq, end_seq) - 1) * {tjms.PAGE_SIZE} AS resume_start_row",
    )
