"""Parser for Amapá: a CSV export from the court's site, in varying encodings, delimited by commas or semicolons."""

from pyspark.sql import DataFrame

from docketry.courts.layout import RawRowAudit, CommonColumns, Layout
from docketry.functions import csv_text, dates, money
from docketry.functions.sql import (
    alias_exprs,
    with_columns_once,
    map_names_to_elements,
    case_when,
)
from docketry.reasons import Reason

# Maps each column name to its header in the daily file.
COLUMN_HEADERS = {
    "ordem": "ORDEM",
    "ref_ordem": "DF REF ORDEM",
    "processo_precatorio": "PROCESSO PRECATÓRIO",
    "natureza": "NATUREZA",
    "prioridade": "PRIORIDADE",
    "valor_requisitado": "VALOR REQUISITADO",
    "ano_vencimento": "ANO VENCIMENTO",
    "ultimo_pagamento": "DT ÚLTIMO PAGAMENTO",
    "situacao": "SITUAÇÃO PAGAMENTO",
}


def parse(files: DataFrame) -> DataFrame:
    """Parse each file into string columns, skipping the header and rejecting records without exactly nine fields."""
    return _parse_records(_split_into_records(files))


def _split_into_records(files: DataFrame) -> DataFrame:
    content = (
        f"if(sep IN (',', ';'), {csv_text.decode('file_bytes', 'file_encoding')}, NULL)"
    )
    return with_columns_once(files, content=content).selectExpr(
        "doc_id",
        "sep",
        "content IS NULL AS unreadable",
        f"{csv_text.split_records('content')} AS records",
    )


def _parse_records(files: DataFrame) -> DataFrame:
    exploded = files.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (row_no, record)"
    )
    records = exploded.filter("unreadable OR row_no > 0")
    reason = case_when(
        {
            Reason.FILE_UNREADABLE: "unreadable",
            Reason.WIDTH_MISMATCH: f"size(fields) <> {len(COLUMN_HEADERS)}",
        }
    )
    return with_columns_once(
        records, fields=csv_text.fields("record", "sep")
    ).selectExpr(
        "doc_id",
        "row_no",
        *alias_exprs(map_names_to_elements("fields", COLUMN_HEADERS)),
        f"{reason} AS reason",
    )


LAYOUT = Layout(
    court="tjap",
    source="csv_exports",
    parse=parse,
    census=RawRowAudit(
        _split_into_records,
        _parse_records,
        "if(unreadable, 0, size(records))",
        dropped_rows="if(size(records) > 0, 1, 0)",
    ),
    key=("doc_id", "row_no"),
    headings=COLUMN_HEADERS,
    common=CommonColumns(
        claim_no="processo_precatorio",
        amount=money.parse_currency_amount("valor_requisitado"),
        filed_on=dates.parse_day_first_prefix("ref_ordem"),
        claim_status="situacao",
        preferred="prioridade IS NOT NULL",
    ),
    original="file_bytes",
)
