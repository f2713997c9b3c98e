"""Parser for São Paulo: a long PDF of borderless page tables with titles, footers and spurious empty columns."""

from pyspark.sql import DataFrame

from docketry.courts.layout import RawRowAudit, CommonColumns, Layout
from docketry.functions import dates, identifiers, money, text
from docketry.functions.sql import alias_exprs, case_when, literal
from docketry.operators.grids import (
    ROW_KEY,
    TABLE_KEY,
    page_tables,
    prune_columns,
    extract_table_bodies,
)
from docketry.reasons import Reason

# Maps each column name to its header in the daily file.
COLUMN_HEADERS = {
    "processo_depre": "PROCESSO DEPRE",
    "natureza": "NATUREZA",
    "protocolo": "PROTOCOLO",
    "numero_ordem": "NÚMERO ORDEM",
    "data_ensejo": "DATA DE ENSEJO DA ORDEM",
    "superpreferencia": "CONDIÇÃO DE SUPERPREFERÊNCIA",
    "valor_pago": "VALOR PAGO",
    "saldo": "SALDO",
}
AMOUNT_COLUMNS = ("valor_pago", "saldo")

# Prefixes that identify the header row and the two footer types.
HEADER_ANCHOR = "Processo DEPRE"
YEAR_TOTAL_LABEL = "Total do Ano"
GRAND_TOTAL_LABEL = "TOTAL GERAL"

# Null thresholds above which a row or column is not treated as data.
MAX_NULLS_PER_ROW = 2
MAX_NULL_SHARE_PER_COLUMN = 0.5

# An order number such as 17/2019 ends in its budget year. Any other format gives 0.
_ORDER_NUMBER_PATTERN = literal(r"^[0-9]+/[0-9]{4}\z")
BUDGET_YEAR = f"coalesce(CAST(right(regexp_substr(trim(numero_ordem), {_ORDER_NUMBER_PATTERN}), 4) AS INT), 0)"


def cleaned_tables(gathered: DataFrame) -> DataFrame:
    """Return one row per page table with its body, retained column indices and, if it is rejected, a ``reason``."""
    bodies = extract_table_bodies(
        page_tables(gathered),
        HEADER_ANCHOR,
        (YEAR_TOTAL_LABEL, GRAND_TOTAL_LABEL),
        MAX_NULLS_PER_ROW,
        clean=text.drop_marks,
    )
    reason = case_when(
        {
            Reason.HEADER_NOT_FOUND: "NOT has_header",
            Reason.WIDTH_MISMATCH: f"size(kept) <> {len(COLUMN_HEADERS)}",
        }
    )
    return prune_columns(bodies, MAX_NULL_SHARE_PER_COLUMN).selectExpr(
        "*", f"{reason} AS reason"
    )


def parse(gathered: DataFrame) -> DataFrame:
    """Map each valid table's eight retained columns to the schema and parse the amounts, treating blanks as zero."""
    return _parse_rows(cleaned_tables(gathered))


def _parse_rows(tables: DataFrame) -> DataFrame:
    rows = tables.selectExpr(
        *TABLE_KEY,
        "kept",
        "reason AS table_reason",
        "explode_outer(if(reason IS NULL, body, NULL)) AS r",
    )
    row_reason = case_when(
        {Reason.AMOUNT_UNPARSEABLE: "valor_pago IS NULL OR saldo IS NULL"}
    )
    return rows.selectExpr(
        *TABLE_KEY, "r.row_no", *alias_exprs(_build_field_exprs("r")), "table_reason"
    ).selectExpr(
        *ROW_KEY, *COLUMN_HEADERS, f"coalesce(table_reason, {row_reason}) AS reason"
    )


def valid_row_balances() -> str:
    """Build an expression over :func:`cleaned_tables` for the balances of the rows that :func:`parse` accepts."""
    fields = _build_field_exprs("r")
    balances = f"transform(filter(body, r -> {fields['valor_pago']} IS NOT NULL), r -> {fields['saldo']})"
    return f"if(reason IS NULL, array_compact({balances}), array())"


def _build_field_exprs(row: str) -> dict[str, str]:
    cells = {
        name: f"get({row}.texts, get(kept, {index}))"
        for index, name in enumerate(COLUMN_HEADERS)
    }
    return cells | {
        name: money.parse_null_as_zero(cells[name]) for name in AMOUNT_COLUMNS
    }


LAYOUT = Layout(
    court="tjsp",
    source="pdf_cells",
    parse=parse,
    census=RawRowAudit(
        cleaned_tables,
        _parse_rows,
        "size(rows)",
        dropped_rows="if(reason IS NULL, size(array_except(rows.row_no, body.row_no)), 0)",
        rejected_table_rows="if(reason IS NULL, 0, size(rows))",
    ),
    key=ROW_KEY,
    headings=COLUMN_HEADERS,
    common=CommonColumns(
        claim_no="processo_depre",
        amount="saldo",
        filed_on=dates.parse_day_first_prefix("data_ensejo"),
        printed_no=identifiers.extract_leading_number("numero_ordem"),
        series=BUDGET_YEAR,
        preferred="nullif(trim(superpreferencia), '') ILIKE 'sim%'",
    ),
    fails_fast=True,
)
