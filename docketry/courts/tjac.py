"""Parser for Acre: a PDF of ruled nine-column tables. Only the first table has a title and a header."""

from pyspark.sql import DataFrame

from docketry.courts.layout import RawRowAudit, CommonColumns, Layout
from docketry.functions import dates, money, text
from docketry.functions.sql import alias_exprs, map_names_to_elements, case_when
from docketry.operators.grids import ROW_KEY, TABLE_KEY, page_tables
from docketry.reasons import Reason

# Maps each column name to its header in the daily file.
COLUMN_HEADERS = {
    "ordem": "ORDEM",
    "tipo": "TIPO",
    "tribunal": "TRIBUNAL",
    "ano": "ANO",
    "apresentacao": "APRESENTAÇÃO",
    "natureza": "NATUREZA",
    "precatorio": "PRECATÓRIO",
    "valor": "VALOR",
    "data_atualizacao": "DATA ATUALIZAÇÃO",
}
LEADING_ROWS = 2


def parse(gathered: DataFrame) -> DataFrame:
    """Parse the tables into string columns, replacing line feeds in cells with spaces.

    Each document's title and header are dropped, and rows with the wrong column count are rejected.
    """
    return _extract_rows(page_tables(gathered))


def _extract_rows(tables: DataFrame) -> DataFrame:
    rows = tables.selectExpr(
        *TABLE_KEY,
        f"inline(slice(rows, if(is_first, {LEADING_ROWS}, 0) + 1, size(rows)))",
    )
    fields = {
        name: text.line_feeds_to_spaces(cell)
        for name, cell in map_names_to_elements("texts", COLUMN_HEADERS).items()
    }
    reason = case_when({Reason.WIDTH_MISMATCH: f"size(texts) <> {len(COLUMN_HEADERS)}"})
    return rows.selectExpr(*ROW_KEY, *alias_exprs(fields), f"{reason} AS reason")


LAYOUT = Layout(
    court="tjac",
    source="pdf_cells",
    parse=parse,
    census=RawRowAudit(
        page_tables,
        _extract_rows,
        "size(rows)",
        dropped_rows=f"if(is_first, least(size(rows), {LEADING_ROWS}), 0)",
    ),
    key=ROW_KEY,
    headings=COLUMN_HEADERS,
    common=CommonColumns(
        claim_no="precatorio",
        amount=money.parse_currency_amount("valor"),
        filed_on=dates.parse_day_first_prefix("apresentacao"),
        preferred="tipo ILIKE 'prefer%'",
    ),
    fails_fast=True,
)
