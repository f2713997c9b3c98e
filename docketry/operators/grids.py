"""Clean tables extracted from document pages.

The input has one row per cell: ``doc_id, page_no, table_no, row_no, col_no, cell_text``. The unit of work is the page
table, whose size is bounded by the page size, so a document of any length is distributed across the cluster.
One shuffle groups the cells by table; header detection, filtering and column pruning then run on arrays without
further shuffles.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import with_columns_once, let, literal

TABLE_KEY = ("doc_id", "page_no", "table_no")
ROW_KEY = (*TABLE_KEY, "row_no")


def collect_table_cells(cells: DataFrame) -> DataFrame:
    """Return one row per page table with its distinct ``cells`` in reading order, keeping table-level columns."""
    table_columns = cells.drop("row_no", "col_no", "cell_text").columns
    return cells.groupBy(*table_columns).agg(
        F.expr("sort_array(collect_set(struct(row_no, col_no, cell_text))) AS cells")
    )


def gather_tables(cells: DataFrame) -> DataFrame:
    """Apply :func:`collect_table_cells` and add ``is_first``, which flags the first table of each document.

    The flag requires a second scan of the key columns only, which Spark optimizes away if the column is unused.
    """
    tables = collect_table_cells(cells)
    first_tables = (
        tables.groupBy("doc_id")
        .agg(F.expr("min(struct(page_no, table_no)) AS place"))
        .selectExpr("doc_id", "place.*", "true AS is_first")
    )
    return tables.join(first_tables, list(TABLE_KEY), "left").withColumn(
        "is_first", F.expr("is_first IS NOT NULL")
    )


def page_tables(gathered: DataFrame) -> DataFrame:
    """Group the collected cells of each table into rows.

    ``col_nos`` lists every column number in the table. ``rows`` is an ordered array with one struct per row, holding
    its ``row_no`` and the ``col_nos`` and ``texts`` of its cells.
    """
    row_starts = "filter(sequence(1, size(cells)), i -> NOT cells[i - 1].row_no <=> get(cells, i - 2).row_no)"
    row_cells = """transform(row_starts, (start, i) ->
        slice(cells, start, coalesce(get(row_starts, i + 1), size(cells) + 1) - start))"""
    rows = f"""transform({row_cells}, r ->
        named_struct('row_no', r[0].row_no, 'col_nos', r.col_no, 'texts', r.cell_text))"""
    tables = with_columns_once(gathered, row_starts=row_starts)
    return with_columns_once(
        tables, col_nos="sort_array(array_distinct(cells.col_no))", rows=rows
    ).drop("cells", "row_starts")


def cell_at(row: str, col_no: str | int) -> str:
    """Build a SQL expression for the text in column ``col_no`` of a ``rows`` element; null if the cell is missing."""
    return f"get({row}.texts, CAST(array_position({row}.col_nos, {col_no}) AS INT) - 1)"


def extract_table_bodies(
    tables: DataFrame,
    header_label: str,
    footer_prefixes: Sequence[str],
    max_nulls: int,
    clean: Callable[[str], str],
) -> DataFrame:
    """Add ``has_header`` and ``body``, the data rows below the first row whose column 0 equals ``header_label``.

    Each body row is a struct of ``row_no`` and ``texts``, with one cleaned text for each of the table's ``col_nos``.
    Rows with more than ``max_nulls`` null or missing cells are dropped as overflow lines, and so are rows whose
    column 0 starts with one of ``footer_prefixes``. Empty cells are converted to null only after this filtering.
    """
    header_position = f"array_position(transform(rows, r -> {cell_at('r', 0)}), {literal(header_label)})"
    below_header = "slice(rows, header_place + 1, if(header_place > 0, size(rows), 0))"
    padded_texts = f"if(size(r.texts) = size(col_nos), r.texts, transform(col_nos, c -> {cell_at('r', 'c')}))"
    is_footer = (
        " OR ".join(
            f"startswith(first_cell, {literal(prefix)})" for prefix in footer_prefixes
        )
        or "false"
    )
    is_data_row = f"""size(col_nos) - size(array_compact(r.texts)) <= {max_nulls}
        AND {let("first_cell", clean(cell_at("r", 0)), is_footer)} IS NOT TRUE"""
    texts = f"transform(transform({padded_texts}, text -> {clean('text')}), text -> if(text = '', NULL, text))"
    body = f"transform(filter({below_header}, r -> {is_data_row}), r -> named_struct('row_no', r.row_no, 'texts', {texts}))"
    with_header_position = with_columns_once(
        tables, header_place=f"CAST({header_position} AS INT)"
    )
    return with_columns_once(
        with_header_position, has_header="header_place > 0", body=body
    ).drop("header_place")


def prune_columns(tables: DataFrame, max_null_fraction: float) -> DataFrame:
    """Add ``null_counts``, one for each of ``col_nos``, and ``kept``, the indexes of the columns to retain.

    A column is retained if it has a non-null value and at most ``max_null_fraction`` of its body cells are null.
    """
    null_counts = (
        "transform(col_nos, (c, i) -> size(filter(body, r -> r.texts[i] IS NULL)))"
    )
    is_kept = f"null_counts[i] < size(body) AND null_counts[i] <= size(body) * {max_null_fraction}"
    return with_columns_once(
        with_columns_once(tables, null_counts=null_counts),
        kept=f"filter(sequence(0, size(col_nos) - 1), i -> {is_kept})",
    )
