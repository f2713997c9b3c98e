"""Builders for small synthetic landing data per court, for tests with hand-computed expected results."""

from datetime import datetime

from tests.support.tables import pdf_table_cells

MORNING = datetime(2025, 1, 2, 9)
NOON = datetime(2025, 1, 2, 12)


def html_rows(*rows: list) -> str:
    """Render lists of cell values as HTML table rows."""
    return "".join(
        f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>" for row in rows
    )


def payload_row(
    doc_id: int, seq: int, start_row: int, update_id: str, fragment: str
) -> tuple:
    """Build a ``payloads`` row that wraps the HTML fragment in an XML envelope."""
    body = f'<r><changes><update id="{update_id}"><![CDATA[{fragment}]]></update></changes></r>'
    return doc_id, seq, start_row, body, NOON


def tjmg_page(doc_id: int, seq: int, ente: str, amount: str = "R$ 1.234,56") -> tuple:
    """Build a TJMG page payload with one data row."""
    row_no = 50 * (seq - 1)
    text_by_suffix = {
        "j_idt52": ente,
        "nprecatorio": "n",
        "j_idt54:ordemGeral2": "g",
        "j_idt54:ordemAtual2": "a",
    }
    cells = [
        f'<span id="resultado:{row_no}:{suffix}">{text}</span>'
        for suffix, text in text_by_suffix.items()
    ]
    cells += [amount if position == 11 else position for position in range(4, 18)]
    row_html = "".join(f'<td role="gridcell">{cell}</td>' for cell in cells)
    return payload_row(
        doc_id, seq, row_no, "resultado", f'<tr data-ri="{row_no}">{row_html}</tr>'
    )


def tjms_page(doc_id: int, seq: int, *orders: str, amount: str = "1.234,56") -> tuple:
    """Build a TJMS page payload with one row per value in ``orders``. An empty page marks the end of the listing."""
    rows_html = html_rows(
        *([order, *"abcdefg", "", amount, "s", "button"] for order in orders)
    )
    return payload_row(
        doc_id, seq, 300 * (seq - 1), "formPesquisa:listaResultadoPesquisa", rows_html
    )


def tjac_document(doc_id: int, order: str, width: int = 9) -> list[tuple]:
    """Build the ``pdf_cells`` rows of a TJAC document with one data row."""
    return pdf_table_cells(
        doc_id, [["title"], ["header"], [order, *"abcdefgh"][:width]]
    )


def tjsp_document(doc_id: int, case_no: str, balance: str = "1.234,56") -> list[tuple]:
    """Build the ``pdf_cells`` rows of a TJSP document with one data row."""
    return pdf_table_cells(
        doc_id, [["Processo DEPRE"], [case_no, *"abcde", "0,50", balance]]
    )


def dashboard_row(doc_id: int, batch_no: int, row_no: int, cells: list) -> list[tuple]:
    """Build the ``grid_cells`` rows for one dashboard row captured in one batch."""
    return [
        (doc_id, batch_no, row_no, col_no, text, NOON)
        for col_no, text in enumerate(cells, 2)
    ]
