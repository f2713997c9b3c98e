"""Detect layout drift in court documents, and content changes between consecutive documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.courts import tjac, tjal, tjsp
from docketry.functions import text
from docketry.functions.sql import to_columns, case_when
from docketry.operators.grids import ROW_KEY, TABLE_KEY, collect_table_cells
from docketry.operators.joins import lookup

# Courts whose header rows are identified by the text of their first cell.
HEADER_ANCHORS = {"tjal": tjal.HEADER_ANCHOR, "tjsp": tjsp.HEADER_ANCHOR}


def header_rows(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the position of every header row. For tjac, this is the second row of a document's first table."""
    court_expr = case_when(
        {court: f"cell_text = '{anchor}'" for court, anchor in HEADER_ANCHORS.items()}
    )
    anchor_cells = cells.filter(
        f"col_no = 0 AND cell_text IN {tuple(HEADER_ANCHORS.values())}"
    )
    by_anchor = lookup(
        anchor_cells.selectExpr(*ROW_KEY, f"{court_expr} AS court"),
        runs,
        ["doc_id", "court"],
        "left_semi",
    )
    # Partial aggregation reduces each task's cells to one row per page table; only tjac tables are kept afterwards.
    second_row = (
        f"get(sort_array(collect_set(row_no)), {tjac.LEADING_ROWS - 1}) AS row_no"
    )
    tables = cells.groupBy(*TABLE_KEY).agg(F.expr(second_row))
    by_position = (
        lookup(tables, runs.filter("court = 'tjac'"), ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(F.expr("min(struct(page_no, table_no, row_no)) AS header"))
    )
    return by_anchor.select(*ROW_KEY).union(by_position.select("doc_id", "header.*"))


def header_variants(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each court's distinct header texts, with their counts and when they were first and last seen.

    Columns are mapped by position, so a new header variant signals that their order may have changed.
    """
    normalized_texts = (
        f"transform(texts, cell -> {text.upper_trim(text.collapse_whitespace('cell'))})"
    )
    document_headers = (
        lookup(cells, header_rows(cells, runs), ROW_KEY, "left_semi")
        .groupBy(*ROW_KEY)
        .agg(
            F.expr(
                "sort_array(collect_set(struct(col_no, cell_text))).cell_text AS texts"
            )
        )
        .selectExpr(
            "doc_id",
            f"array_join(filter({normalized_texts}, word -> word <> ''), '|') AS header_text",
        )
        .groupBy("doc_id", "header_text")
        .agg(F.expr("count(*) AS header_rows"))
    )
    return (
        lookup(document_headers, runs, ["doc_id"], "left")
        .groupBy("court", "header_text")
        .agg(
            *to_columns(
                "sum(header_rows) AS header_rows",
                "count(*) AS doc_count",
                "min(started_at) AS first_seen",
                "max(started_at) AS last_seen",
            )
        )
    )


def unchanged_documents(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each document's changed cells against its entity's previous document, so unchanged ones can be skipped.

    Every row in ``cells`` must belong to a run in ``runs``.
    """
    entity_window = "OVER (PARTITION BY court, entity_code ORDER BY started_at, doc_id)"
    documents = runs.join(cells.select("doc_id").distinct(), "doc_id").selectExpr(
        "doc_id",
        f"lag(doc_id) {entity_window} AS previous_doc_id",
        f"lead(doc_id) {entity_window} AS next_doc_id",
    )
    # Each table is compared twice: as the new side for its own document, and as the old side for the next document.
    table_pairs = (
        lookup(collect_table_cells(cells), documents, ["doc_id"], "left")
        .selectExpr(
            "stack(2, doc_id, previous_doc_id, true, next_doc_id, doc_id, false) AS (doc_id, previous_doc_id, is_new)",
            "page_no",
            "table_no",
            "cells",
        )
        .filter("doc_id IS NOT NULL")
        .groupBy(*TABLE_KEY, "previous_doc_id")
        .agg(
            *to_columns(
                "flatten(collect_list(cells) FILTER (WHERE is_new)) AS new",
                "flatten(collect_list(cells) FILTER (WHERE NOT is_new)) AS old",
            )
        )
    )
    diff_flags = f"map_values(map_zip_with({_cells_by_position('old')}, {_cells_by_position('new')}, (at, a, b) -> NOT a <=> b))"
    changed_count = f"""CASE
        WHEN previous_doc_id IS NULL THEN NULL
        WHEN old = new THEN 0
        ELSE size(array_remove({diff_flags}, false))
    END"""
    return (
        table_pairs.groupBy("doc_id", "previous_doc_id")
        .agg(
            *to_columns(
                "sum(size(new)) AS cell_count", f"sum({changed_count}) AS changed_cells"
            )
        )
        .selectExpr("*", "changed_cells <=> 0 AS unchanged")
    )


def _cells_by_position(cells: str) -> str:
    return f"map_from_arrays(transform({cells}, c -> shiftleft(CAST(c.row_no AS BIGINT), 32) + c.col_no), {cells})"
