"""Data profiling of raw cell text: amounts, case numbers and frequent values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import identifiers, money, text
from docketry.functions.sql import alias_exprs, to_columns

# Column positions that usually contain amounts.
DOCUMENT_AMOUNT_COLUMN = 7
DASHBOARD_AMOUNT_COLUMN = 9

MIN_SHARE = 0.01

_CASE_NUMBER_LENGTH = 25


def money_rule_comparison(pdf_cells: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """Parse every distinct amount string with each court's rule, to see where the rules disagree before reusing one."""
    pdf_amounts = pdf_cells.filter(f"col_no = {DOCUMENT_AMOUNT_COLUMN}").select(
        "cell_text"
    )
    grid_amounts = grid_cells.filter(f"col_no = {DASHBOARD_AMOUNT_COLUMN}").select(
        "cell_text"
    )
    parse_exprs = {
        "raw_text": "cell_text",
        "tjal_text": money.normalize_amount_text("cell_text"),
        "tjam_amount": money.parse_currency_amount("cell_text"),
        "tjmg_amount": money.parse_prefixed_amount("cell_text"),
        "tjms_amount": money.parse_empty_as_zero(text.trim("cell_text")),
        "tjsp_amount": money.parse_empty_as_zero(text.drop_marks("cell_text")),
    }
    return (
        pdf_amounts.union(grid_amounts)
        .filter("cell_text IS NOT NULL")
        .distinct()
        .selectExpr(*alias_exprs(parse_exprs))
    )


def case_number_index(pdf_cells: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """Return every case number found in landed cells, with its year, check digit validity and number of runs."""
    pdf_texts = pdf_cells.select("doc_id", "cell_text")
    grid_texts = grid_cells.select("doc_id", "cell_text")
    single_line_text = text.delete("cell_text", "\n")
    return (
        pdf_texts.union(grid_texts)
        .filter(f"octet_length(cell_text) >= {_CASE_NUMBER_LENGTH}")
        .selectExpr(
            "doc_id",
            f"explode({identifiers.extract_case_numbers(single_line_text)}) AS printed",
        )
        .groupBy(F.expr(f"replace(printed, '{identifiers.EN_DASH}', '-') AS case_no"))
        .agg(
            *to_columns(
                "count(DISTINCT doc_id) AS doc_count",
                f"bool_or(contains(printed, '{identifiers.EN_DASH}')) AS seen_with_en_dash",
            )
        )
        .selectExpr(
            "case_no",
            f"{identifiers.extract_case_year('case_no')} AS case_year",
            f"{identifiers.has_valid_check_digits('case_no')} AS check_ok",
            "doc_count",
            "seen_with_en_dash",
        )
    )


def frequent_cell_values(
    pdf_cells: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return values that make up at least ``min_share`` of a ``court``'s column, such as codes, headers and placeholders.

    Uses a single pass with a fixed-size frequent-items sketch per court and column, so high cardinality does not
    increase memory use. The estimation error is below a tenth of ``min_share``; the threshold is lowered by that much
    to avoid false negatives.
    """
    threshold = 0.9 * min_share
    sketch = f"approx_top_k(cell_text, {round(2 / min_share)}, {round(30 / min_share)})"
    return (
        pdf_cells.filter("cell_text IS NOT NULL")
        .groupBy("court", "col_no")
        .agg(*to_columns("count(*) AS group_cells", f"{sketch} AS frequent"))
        .selectExpr(
            "court",
            "col_no",
            "inline(frequent) AS (cell_text, estimated_count)",
            "group_cells",
        )
        .filter(f"estimated_count >= group_cells * {threshold}D")
    )
