"""Helpers for reading and writing landing tables without Spark."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from docketry.courts import LAYOUTS
from docketry.sources.landing import SCHEMAS

COURTS = [(court, f"Court {court}", True) for court in LAYOUTS] + [
    ("tjxx", "Court without a layout", False)
]

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL": pa.decimal128(18, 2),
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the landing table ``table_name``."""
    schema = pa.schema(
        (column, _ARROW_TYPES[sql_type])
        for column, sql_type in re.findall(r"(\w+) ([A-Z_]+)", SCHEMAS[table_name])
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all landing tables. Omitted tables are empty, except ``courts``, which defaults to ``COURTS``."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet",
            table_name,
            ({"courts": COURTS} | tables).get(table_name, []),
        )
    return str(data_dir)


def read_landed_rows(data_dir: str, table_name: str) -> list[SimpleNamespace]:
    """Read all rows of a landing table."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def pdf_table_cells(
    doc_id: int, rows: list[list], page_no: int = 1, table_no: int = 0
) -> list[tuple]:
    """Build the ``pdf_cells`` rows for one table on a PDF page."""
    return [
        (doc_id, page_no, table_no, r, c, text)
        for r, row in enumerate(rows)
        for c, text in enumerate(row)
    ]
