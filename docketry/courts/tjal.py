"""Parser for Alagoas: a PDF of ten-column tables with headers, name banners and totals mixed in with the data rows."""

from pyspark.sql import DataFrame

from docketry.courts.layout import RawRowAudit, CommonColumns, Layout
from docketry.functions import dates, money, text
from docketry.functions.sql import alias_exprs, map_names_to_elements
from docketry.operators.grids import ROW_KEY, TABLE_KEY, page_tables

# Maps each column name to its header in the daily file.
# The first header uses a degree sign (U+00B0); the others use an ordinal indicator (U+00BA).
COLUMN_HEADERS = {
    "ordem": "N°",
    "numero_precatorio": "Nº PRECATÓRIO",
    "recebimento": "RECEBIMENTO",
    "horario_recebimento": "HORÁRIO DE RECEBIMENTO",
    "natureza": "NATUREZA",
    "orcamento": "ORÇ.",
    "processo_origem": "Nº PROC. NA ORIGEM",
    "valor_atualizado": "VALOR ATUALIZADO",
    "atualizado_ate": "ATUALIZADO ATÉ",
    "tipo": "TIPO",
}
HEADER_ANCHOR = COLUMN_HEADERS["ordem"]


def parse(gathered: DataFrame) -> DataFrame:
    """Select data rows by their raw text and join multiline cells. Non-data rows are dropped, not marked as rejects."""
    return _extract_rows(page_tables(gathered))


def _is_data_row(texts: str) -> str:
    return f"""(size({texts}) = {len(COLUMN_HEADERS)}
        AND (get({texts}, 0) IN ('', '{HEADER_ANCHOR}')) IS NOT TRUE
        AND get({texts}, 1) IS NOT NULL)"""


def _extract_rows(tables: DataFrame) -> DataFrame:
    rows = tables.selectExpr(*TABLE_KEY, "inline(rows)").filter(_is_data_row("texts"))
    fields = {
        name: text.join_lines(cell)
        for name, cell in map_names_to_elements("texts", COLUMN_HEADERS).items()
    }
    fields["valor_atualizado"] = money.normalize_amount_text(fields["valor_atualizado"])
    return rows.selectExpr(
        *ROW_KEY, *alias_exprs(fields), "CAST(NULL AS STRING) AS reason"
    )


LAYOUT = Layout(
    court="tjal",
    source="pdf_cells",
    parse=parse,
    census=RawRowAudit(
        page_tables,
        _extract_rows,
        "size(rows)",
        dropped_rows=f"size(filter(rows, r -> NOT {_is_data_row('r.texts')}))",
    ),
    key=ROW_KEY,
    headings=COLUMN_HEADERS,
    common=CommonColumns(
        claim_no="numero_precatorio",
        amount=money.parse_decimal("valor_atualizado"),
        filed_on=dates.parse_day_first_prefix("recebimento"),
        preferred="tipo ILIKE 'priorit%'",
    ),
)
