"""Parser for Amazonas: a dashboard grid, scraped in overlapping batches while scrolling."""

from pyspark.sql import DataFrame

from docketry.courts.layout import RawRowAudit, CommonColumns, Layout
from docketry.functions import dates, identifiers, money, text
from docketry.functions.sql import alias_exprs, to_columns, case_when
from docketry.reasons import Reason

# Maps each column name to its header in the daily file. Downstream consumers depend on the typo in the last header.
COLUMN_HEADERS = {
    "ordem": "ORDEM",
    "ente": "ENTE",
    "exercicio": "EXERCÍCIO",
    "numero_precatorio": "Nº DO PRECATÓRIO",
    "data_apresentacao": "DATA DE APRESENTAÇÃO DO OFÍCIO",
    "hora_apresentacao": "HORA DE APRESENTAÇÃO DO OFÍCIO",
    "natureza": "NATUREZA",
    "valor_requisitorio": "VALOR REQUISITÓRIO",
    "situacao": "SITUAÇÃO",
    "superpreferencia": "SUPERFREFERÊNCIA",
}
FIRST_DATA_COLUMN = 2
GRID_ROW_KEY = ("doc_id", "row_no")


def first_sightings(cells: DataFrame) -> DataFrame:
    """Pivot cells into one row of raw text per grid row, deduplicating by the lowest ``batch_no`` that contains it.

    Missing cells become empty strings. The aggregation state has a fixed size per row and is unaffected by input order
    or duplicates, so it works for both batch and streaming.
    """
    earliest_cell_aggs = [
        f"min(if(col_no = {col_no}, struct(batch_no, cell_text), NULL)) AS {name}"
        for col_no, name in enumerate(COLUMN_HEADERS, FIRST_DATA_COLUMN)
    ]
    fields = {
        name: f"coalesce(if({name}.batch_no = batch_no, {name}.cell_text, NULL), '')"
        for name in COLUMN_HEADERS
    }
    return (
        cells.groupBy(*GRID_ROW_KEY)
        .agg(*to_columns("min(batch_no) AS batch_no", *earliest_cell_aggs))
        .selectExpr(*GRID_ROW_KEY, "batch_no", *alias_exprs(fields))
    )


def parse(cells: DataFrame) -> DataFrame:
    """Parse grid cells into typed rows. Rejects rows with an invalid date or amount, which includes the header row."""
    return typed_rows(first_sightings(cells))


def typed_rows(sightings: DataFrame, *kept: str) -> DataFrame:
    """Cast and validate the output of :func:`first_sightings`, passing the ``kept`` columns through unchanged."""
    fields = {
        "ordem": text.trim("ordem"),
        "ente": text.upper_trim("ente"),
        "exercicio": text.trim("exercicio"),
        "numero_precatorio": identifiers.hyphenate_case_numbers(
            text.trim("numero_precatorio")
        ),
        "data_apresentacao": dates.parse_month_first(text.trim("data_apresentacao")),
        "hora_apresentacao": "hora_apresentacao",
        "natureza": text.upper_trim("natureza"),
        "valor_requisitorio": money.parse_currency_amount("valor_requisitorio"),
        "situacao": text.upper_trim("situacao"),
        "superpreferencia": text.upper_trim("nullif(superpreferencia, '')"),
    }
    reason = case_when(
        {
            Reason.AMOUNT_UNPARSEABLE: "valor_requisitorio IS NULL",
            Reason.DATE_UNPARSEABLE: "has_date AND data_apresentacao IS NULL",
        }
    )
    has_date = f"{text.trim('data_apresentacao')} <> '' AS has_date"
    typed_df = sightings.selectExpr(
        *GRID_ROW_KEY, "batch_no", *kept, has_date, *alias_exprs(fields)
    )
    return typed_df.selectExpr("* EXCEPT (has_date)", f"{reason} AS reason")


LAYOUT = Layout(
    court="tjam",
    source="grid_cells",
    parse=parse,
    census=RawRowAudit(first_sightings, typed_rows, input_rows="1"),
    key=GRID_ROW_KEY,
    headings=COLUMN_HEADERS,
    common=CommonColumns(
        claim_no="numero_precatorio",
        amount="valor_requisitorio",
        filed_on="data_apresentacao",
        claim_status="situacao",
        preferred="(superpreferencia <> '') IS TRUE",
    ),
)
