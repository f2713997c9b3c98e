"""Parser for Mato Grosso do Sul: a paginated site with no total count.

The first page without a result table marks the end of the list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.courts.layout import RawRowAudit, CommonColumns, Layout
from docketry.functions import dates, html, money
from docketry.functions.sql import (
    alias_exprs,
    with_columns_once,
    map_names_to_elements,
    case_when,
    literal,
)
from docketry.operators.joins import lookup
from docketry.operators.responses import (
    OUTER_ROWS,
    RESPONSE_KEY,
    open_responses,
    explode_page_rows,
)
from docketry.operators.tasks import repartition_across_cores
from docketry.reasons import Reason
from docketry.workspace import materialize

# Maps each column name to its header in the daily file. Rows on the site have an extra trailing button cell.
COLUMN_HEADERS = {
    "ordem": "ORDEM",
    "execucao": "EXECUÇÃO",
    "numero_processo": "NÚMERO DO PROCESSO",
    "comarca": "COMARCA",
    "ano_lancamento": "ANO LANÇAMENTO",
    "natureza": "NATUREZA",
    "data_cadastro": "DATA CADASTRO",
    "tipo_classificacao": "TIPO DE CLASSIFICAÇÃO",
    "valor_original": "VALOR ORIGINAL",
    "valor_atual": "VALOR ATUAL",
    "situacao": "SITUAÇÃO",
}
AMOUNT_COLUMNS = ("valor_original", "valor_atual")

# The site's result table id and page size.
TABLE_ID = "formPesquisa:listaResultadoPesquisa"
PAGE_SIZE = 300


def find_end_markers(pages: DataFrame) -> DataFrame:
    """Return each run's ``end_seq``: its first well-formed page without a result table.

    ``pages`` must already have the ``verdict`` column from :func:`extract_fragments`.
    """
    markers = pages.filter(f"verdict = '{Reason.ENVELOPE_MISSING}'")
    return markers.groupBy("doc_id").agg(F.expr("min(seq) AS end_seq"))


def extract_fragments(pages: DataFrame) -> DataFrame:
    """Replace each page's ``body`` with its HTML ``fragment`` and parse status (``verdict``)."""
    return open_responses(pages, literal(TABLE_ID)).drop("body")


def parse(pages: DataFrame) -> DataFrame:
    """Parse the pages before each run's end marker into typed rows."""
    return _parse_rows_before_end(_extract_fragments_with_end_seq(pages))


def _extract_fragments_with_end_seq(pages: DataFrame) -> DataFrame:
    """Extract each page's fragment once, and set ``end_seq`` on pages at or after the end marker.

    Only the key columns are joined to the markers.
    """
    fragments = materialize(extract_fragments(pages), "tjms-pages")
    trailing_keys = lookup(
        fragments.select(*RESPONSE_KEY), find_end_markers(fragments), ["doc_id"]
    ).filter("seq >= end_seq")
    # The join shuffles the pages anyway. Repartition explicitly, as sizing by bytes would give too few parsing tasks.
    return repartition_across_cores(fragments, *RESPONSE_KEY).join(
        trailing_keys, list(RESPONSE_KEY), "left"
    )


def _parse_rows_before_end(opened: DataFrame) -> DataFrame:
    return parse_rows(opened.filter("end_seq IS NULL"))


def parse_rows(opened: DataFrame) -> DataFrame:
    """Parse each page's fragment independently. Blank amounts become zero, and nested tables are flattened to text."""
    nested_rows, flat_rows = (
        f"transform({select('fragment', 'tr')}, tr -> {select('tr', 'td')})"
        for select in (html.outer_elements, html.contents)
    )
    rows = explode_page_rows(
        opened,
        f"filter(if({html.has_table('fragment')}, {nested_rows}, {flat_rows}), tds -> size(tds) > 0)",
    )
    fields = map_names_to_elements("texts", COLUMN_HEADERS)
    fields |= {name: money.parse_empty_as_zero(fields[name]) for name in AMOUNT_COLUMNS}
    row_reason = case_when(
        {
            Reason.WIDTH_MISMATCH: f"width <> {len(COLUMN_HEADERS) + 1}",
            Reason.AMOUNT_UNPARSEABLE: "valor_original IS NULL OR valor_atual IS NULL",
        }
    )
    return (
        with_columns_once(
            rows, texts=f"transform(tr, td -> {html.extract_stripped_text('td')})"
        )
        .selectExpr(
            *RESPONSE_KEY,
            "row_no",
            "page_reason",
            "size(texts) AS width",
            *alias_exprs(fields),
        )
        .selectExpr(
            *RESPONSE_KEY,
            "row_no",
            *COLUMN_HEADERS,
            f"coalesce(page_reason, {row_reason}) AS reason",
        )
    )


LAYOUT = Layout(
    court="tjms",
    source="payloads",
    parse=parse,
    census=RawRowAudit(
        _extract_fragments_with_end_seq,
        _parse_rows_before_end,
        f"size({OUTER_ROWS})",
        dropped_rows=f"size(filter({OUTER_ROWS}, tr -> end_seq IS NOT NULL OR size({html.contents('tr', 'td')}) = 0))",
    ),
    key=(*RESPONSE_KEY, "row_no"),
    headings=COLUMN_HEADERS,
    common=CommonColumns(
        claim_no="numero_processo",
        amount="valor_atual",
        filed_on=dates.parse_day_first_prefix("data_cadastro"),
        claim_status="situacao",
        preferred="nullif(tipo_classificacao, '') NOT ILIKE 'ordem cronol%'",
    ),
    fails_fast=True,
)
