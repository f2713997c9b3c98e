"""Parser for Minas Gerais: a paginated site that reports a total count and returns 50 indexed rows per page."""

from pyspark.sql import DataFrame

from docketry.courts.layout import RawRowAudit, CommonColumns, Layout
from docketry.functions import dates, html, identifiers, money
from docketry.functions.sql import alias_exprs, with_columns_once, case_when, literal
from docketry.operators.responses import (
    OUTER_ROWS,
    RESPONSE_KEY,
    open_responses,
    explode_page_rows,
)
from docketry.reasons import Reason

# Maps each column name to its header in the daily file.
COLUMN_HEADERS = {
    "ordem_aberto": "ORDEM ABERTO",
    "ordem_cronologica": "ORDEM CRONOLÓGICA",
    "ente": "ENTE",
    "numero_precatorio": "NÚMERO PRECATÓRIO",
    "vencimento": "VENCIMENTO",
    "natureza": "NATUREZA",
    "numero_sei": "NÚMERO SEI",
    "credor": "CREDOR",
    "protocolo": "PROTOCOLO",
    "situacao": "SITUAÇÃO",
    "numero_processo_execucao": "NÚMERO PROCESSO EXECUÇÃO",
    "valor_face": "VALOR FACE",
}

# The site's result table id, the attribute that marks a data row, and the page size.
TABLE_ID = "resultado"
ROW_INDEX_ATTRIBUTE = "data-ri"
PAGE_SIZE = 50

# Columns looked up by element id, which is "<table id>:<row number>:" followed by this suffix.
ID_SUFFIXES = {
    "ente": "j_idt52",
    "numero_precatorio": "nprecatorio",
    "ordem_cronologica": "j_idt54:ordemGeral2",
    "ordem_aberto": "j_idt54:ordemAtual2",
}

# Columns looked up by index into the row's grid cells.
CELL_POSITIONS = {
    "vencimento": 7,
    "natureza": 8,
    "numero_sei": 9,
    "credor": 10,
    "valor_face": 11,
    "protocolo": 14,
    "numero_processo_execucao": 15,
    "situacao": 17,
}

_ANY_ID_PATTERN = r"""[^"']*+"""
_IS_DATA_ROW = html.matches_selector("tr", html.has_attribute(ROW_INDEX_ATTRIBUTE))


def parse(pages: DataFrame) -> DataFrame:
    """Parse each page into typed rows that include the page's ``landed_at``. Supports batch and streaming input.

    A row is rejected if an element id expected for its row number is missing, or if its amount cell cannot be parsed.
    """
    return _parse_rows(_extract_fragments(pages))


def _extract_fragments(pages: DataFrame) -> DataFrame:
    return open_responses(pages, literal(TABLE_ID)).drop("body")


def _parse_rows(opened: DataFrame) -> DataFrame:
    flat_rows = html.contents("fragment", "tr", html.has_attribute(ROW_INDEX_ATTRIBUTE))
    elements = with_columns_once(
        explode_page_rows(
            opened,
            f"if({html.has_table('fragment')}, filter({OUTER_ROWS}, tr -> {_IS_DATA_ROW}), {flat_rows})",
        ),
        ids=html.attribute_values("tr", "id", _ANY_ID_PATTERN),
        identified=html.select_inner_html(
            "tr", html.attribute_matches("id", _ANY_ID_PATTERN)
        ),
        cells=html.select_inner_html("tr", html.attribute_matches("role", "gridcell")),
    )
    html_fields = {
        name: f"get(cells, {position})" for name, position in CELL_POSITIONS.items()
    } | {
        name: f"get(identified, CAST(array_position(ids, concat('{TABLE_ID}:', row_no, ':{suffix}')) AS INT) - 1)"
        for name, suffix in ID_SUFFIXES.items()
    }
    fields = {name: html.extract_stripped_text(name) for name in COLUMN_HEADERS}
    fields["valor_face"] = money.parse_prefixed_amount(fields["valor_face"])
    row_reason = case_when(
        {
            Reason.ELEMENT_MISSING: "lacks_element",
            Reason.AMOUNT_UNPARSEABLE: "has_amount AND valor_face IS NULL",
        }
    )
    passthrough_cols = (*RESPONSE_KEY, "row_no", "landed_at")
    return (
        elements.selectExpr(*passthrough_cols, "page_reason", *alias_exprs(html_fields))
        .selectExpr(
            *passthrough_cols,
            "page_reason",
            f"{' OR '.join(f'{name} IS NULL' for name in ID_SUFFIXES)} AS lacks_element",
            "valor_face IS NOT NULL AS has_amount",
            *alias_exprs(fields),
        )
        .selectExpr(
            *passthrough_cols,
            *COLUMN_HEADERS,
            f"coalesce(page_reason, {row_reason}) AS reason",
        )
    )


LAYOUT = Layout(
    court="tjmg",
    source="payloads",
    parse=parse,
    census=RawRowAudit(
        _extract_fragments,
        _parse_rows,
        f"size({OUTER_ROWS})",
        dropped_rows=f"size(filter({OUTER_ROWS}, tr -> NOT {_IS_DATA_ROW}))",
    ),
    key=(*RESPONSE_KEY, "row_no"),
    headings=COLUMN_HEADERS,
    common=CommonColumns(
        claim_no="numero_precatorio",
        amount="valor_face",
        filed_on=dates.parse_day_first_prefix("protocolo"),
        printed_no=identifiers.extract_leading_number("ordem_aberto"),
        claim_status="situacao",
    ),
    fails_fast=True,
)
