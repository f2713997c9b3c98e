"""Generate small landing tables filled with edge-case rows.

All data is synthetic, including the names, the tax ids and the deliberately corrupted text and markup.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

from docketry.courts import LAYOUTS, PAGED_TABLE_IDS, tjmg
from tests.support.tables import COURTS

NBSP = "\xa0"
EM_SPACE = "\N{EM SPACE}"
EN_DASH = "\N{EN DASH}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
CASE_NO = "4271735-27.2019.8.85.0004"

TYPICAL_TEXTS = ["Alimentar", "Comum", "São João", "12/2019", CASE_NO]
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        NBSP,
        "*",
        "\n",
        "a\nb",
        "a \n b*",
        f"{EM_SPACE}padded\t",
        "straße",
        'say "x", y',
        "semi;colon",
    ],
    *[
        "back\\slash",
        "cr\rlf\r\n",
        "\N{GRINNING FACE} e" + ACUTE,
        f"a {EN_DASH} b",
        " 7/2020 ",
        "7/20201",
        "x" * 3000,
    ],
    *[
        CASE_NO.replace("-", EN_DASH) * 2,
        "9" + CASE_NO.replace("27.", "28.\n"),
        "a < b & c",
        "Total do Ano",
    ],
]
TYPICAL_AMOUNTS = ["1.234,56", "0,00", "10", "2.500.000,00"]
EDGE_CASE_AMOUNTS = [
    *[
        None,
        "",
        " ",
        "-",
        "abc",
        "1e3",
        "NaN",
        "1,2,3",
        ",5",
        "5,",
        "+7,005",
        "-0,005",
        "1_0",
        "12\n",
        "1\n2,50*",
    ],
    *[
        "R$ 1,00",
        f"R${NBSP}1,00",
        "R$ 1,00 R$ 2,00",
        "US$ 3,00",
        "9" * 16 + ",99",
        "9" * 16 + ",995",
        "0" * 50 + "1",
    ],
    "\N{ARABIC-INDIC DIGIT ONE}",
]
EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "13/1/2024",
    "2/30/2024",
    "2/29/2024",
    " 01/05/2024 ",
    "1/5/24",
    "1/5/0000",
    "001/5/2024",
]
ENTITY_NAMES = ["ESTADO", "MUNICÍPIO D'OESTE (ADM.)", "../A/B: 100%", "LONGO " * 60]
ENTITY_CODES = ["1", "007", "Município de A", "Município de A/B+C"]
CREDITOR_NAMES = [
    "Ana Conceição Lima",
    "ANA CONCEICAO LIMA",
    "Ana Conceicão Lina",
    "Banco Exemplo S/A",
    "Weiß & Filhos Ltda.",
]
CREDITOR_NAMES += [
    "",
    "...",
    "12345678901",
    "Zé",
    *(f"Firma Inventada {letter * 3} Ltda." for letter in "ABCDEF"),
]
CLASSES = ["Classe I", "classe i", "", "Classe III"]
TAX_IDS = [
    "123.456.789-01",
    "12345678901",
    "012.345.678-90",
    "12.345.678/0001-90",
    "***.456.789-**",
    "",
    "123",
]

# Values on both sides of the page range and block boundaries.
PAGE_NUMBERS = [0, 1, 2, 3, 50, 51, 127, 128, 129, 300]
LINE_NUMBERS = [-3, 0, 1, 2, 3, 5, 8, 16383, 16384, 16385, 40000, 10**12]

# Ten minutes before a daylight saving time gap in the test session's time zone.
START = datetime(2018, 11, 3, 23, 50)
HOUR_OFFSETS = [0, 1, 2, 800]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every landing table, keyed by table name."""
    return _TableBuilder(seed).build()


class _TableBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, values: list, max_count: int, min_count: int = 0) -> list:
        return sorted(
            self.random.sample(values, self.random.randint(min_count, max_count))
        )

    def text(self, odd: float = 0.15) -> str | None:
        return self.pick(EDGE_CASE_TEXTS if self.chance(odd) else TYPICAL_TEXTS)

    def amount(self, prefix: str = "", odd: float = 0.25) -> str | None:
        return (
            self.pick(EDGE_CASE_AMOUNTS)
            if self.chance(odd)
            else prefix + self.pick(TYPICAL_AMOUNTS)
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def build(self) -> dict[str, list[tuple]]:
        courts = [*LAYOUTS] * 10 + ["tjxx", "TJSP", "tjzz", "tjnew"]
        runs = [
            (
                doc_id,
                court,
                self.pick([*ENTITY_CODES, "1", "1", "1 "]),
                START + timedelta(hours=self.pick(HOUR_OFFSETS)),
            )
            for doc_id, court in enumerate(courts, 1)
        ]
        # Each raw table also gets rows from another court's run and orphan rows with no run; one run per court is empty.
        ids_by_court = {
            court: [run[0] for run in runs if run[1] == court][1:] for court in LAYOUTS
        }
        unmatched_ids = [len(courts), 999]
        pdf_cells = [
            cell
            for court, doc_ids in (
                ("tjac", ids_by_court["tjac"]),
                ("tjal", ids_by_court["tjal"]),
                ("tjsp", ids_by_court["tjsp"] + unmatched_ids),
            )
            for doc_id in doc_ids
            for cell in self.document(court, doc_id)
        ]
        runs.append((500, *runs[ids_by_court["tjsp"][0] - 1][1:]))
        pdf_cells += [
            (500, *cell[1:]) for cell in pdf_cells if cell[0] == ids_by_court["tjsp"][0]
        ]
        payloads = [
            row
            for doc_id in ids_by_court["tjmg"] + unmatched_ids
            for row in self.responses("tjmg", doc_id)
        ]
        payloads += [
            row
            for doc_id in ids_by_court["tjms"]
            for row in self.responses("tjms", doc_id)
        ]
        return {
            "courts": [
                *COURTS,
                ("tjnew", "Court whose layout is still to be written", True),
            ],
            "entities": [
                (court, code, self.pick(ENTITY_NAMES))
                for court in (*LAYOUTS, "tjnew")
                for code in ENTITY_CODES
            ],
            "listing_runs": runs,
            "pdf_cells": self.with_repeats(pdf_cells),
            "grid_cells": self.with_repeats(
                [
                    cell
                    for n in ids_by_court["tjam"] + unmatched_ids
                    for cell in self.capture(n)
                ]
            ),
            "payloads": self.with_repeats(payloads),
            "csv_exports": [
                self.download(doc_id) for doc_id in ids_by_court["tjap"] + unmatched_ids
            ],
            "index_pages": [
                (doc_id, "https://court.example/", self.index_page())
                for doc_id in ids_by_court["tjac"] + unmatched_ids
            ],
            "processes": self.with_repeats(
                [self.process(process_id) for process_id in range(30)]
            ),
            "process_docs": self.with_repeats(
                [row for n in range(0, 36, 4) for row in self.document_links(n)]
            ),
            "creditor_html": [
                (process_id, self.creditor_page()) for process_id in range(2, 32)
            ],
            "saved_rows": self.saved_rows(),
        }

    def document(self, court: str, doc_id: int) -> list[tuple]:
        cells = []
        for page_no in self.some(PAGE_NUMBERS, 5, 1):
            for table_no in self.some([0, 1, 3], 2, 1):
                rows = getattr(self, f"{court}_table")()
                first_row, row_step, col_step = self.pick(
                    [(0, 1, 1), (0, 1, 1), (3, 2, 2)]
                )
                cells += [
                    (
                        doc_id,
                        page_no,
                        table_no,
                        first_row + r * row_step,
                        c * col_step,
                        text,
                    )
                    for r, row in enumerate(rows)
                    for c, text in enumerate(row)
                    if not self.chance(0.01)
                ]
        return cells

    def tjac_table(self) -> list[list]:
        rows = [
            [*(self.text() for _ in range(7)), self.amount("R$ "), self.text(), "x"]
            for _ in range(5)
        ]
        return [
            row[: self.pick([9, 9, 9, 9, 8, 10])]
            for row in rows[: self.pick([1, 2, 3, 5])]
        ]

    def tjal_table(self) -> list[list]:
        first_col_values = ["1", "2", "3", "", None, " ", "N°", "Nº", "N°\n"]
        rows = [
            [
                self.pick(first_col_values),
                *(self.text(0.3) for _ in range(6)),
                self.amount("R$ "),
                *"ab",
            ]
            for _ in range(4)
        ]
        return [row[: self.pick([10, 10, 10, 9])] for row in rows]

    def tjsp_table(self) -> list[list]:
        anchor = self.pick(
            ["Processo DEPRE"] * 8 + ["Processo DEPRE ", "Processo\nDEPRE"]
        )
        header = [anchor, "Nat.\n ureza", *"ABCDE", ""]
        row_count = self.pick([0, 2, 4, 4])
        body = [
            [*(self.text() for _ in range(6)), self.amount(), self.amount()]
            for _ in range(row_count)
        ]
        extra_rows = [
            header,
            ["spill", None, None, None, "", "", "", ""],
            [None, None, "", "", "x", "x", "", ""],
            ["Total  do\n Ano 2019", *[""] * 5, "0,00", "1,00"],
            ["TOTAL GERAL", *[""] * 5, "0,00", self.amount()],
            ["total geral", *["x"] * 5, "0,00", "1,00"],
        ]
        rows = [
            ["title", *[""] * 7],
            header,
            *body,
            *self.random.sample(extra_rows, self.pick([0, 0, 1, 2])),
        ]
        insert_at = self.random.randint(1, 8)
        fill_rate = self.pick([None, None, 0.0, 0.5])
        if fill_rate is None:
            return rows
        return [
            [
                *row[:insert_at],
                "x" if self.chance(fill_rate) else self.pick(["", None]),
                *row[insert_at:],
            ]
            for row in rows
        ]

    def capture(self, doc_id: int) -> list[tuple]:
        cells = []
        for batch_no in range(4):
            landed_at = START + timedelta(
                seconds=self.pick([0, 299, 300, 600, 600.000001, 901, 90000])
            )
            for row_no in self.some([0, 1, 2, 3, 4, 7, 16383, 16384, 50000], 6):
                texts = [self.text(0.3) for _ in range(12)]
                texts[5] = (
                    self.pick(EDGE_CASE_DATES) if self.chance(0.4) else "4/22/2017"
                )
                texts[8] = self.amount("R$ ")
                cells += [
                    (
                        doc_id,
                        batch_no,
                        row_no,
                        col_no,
                        text,
                        landed_at + timedelta(minutes=20 * self.chance(0.01)),
                    )
                    for col_no, text in enumerate(
                        texts[: self.pick([1, 6, 11, 11, 11, 11, 12])], 1
                    )
                ]
        return cells

    def markup(self, text: str | None) -> str:
        escaped = escape(text or "", {'"': "&quot;", "'": "&#39;", NBSP: "&nbsp;"})
        wrappers = [
            "<b> {} </b> <i>z</i>",
            "<span><span title='a>b'>{}</span>&amp;lt;</span>",
            "\n {}<br/>",
        ]
        return self.pick(wrappers).format(escaped) if self.chance(0.1) else escaped

    def tjmg_row(self, row_no: int) -> str:
        cells = [self.markup(self.text()) for _ in range(18)]
        cells[10], cells[11] = self.markup(self.pick(CREDITOR_NAMES)), self.markup(
            self.amount("R$ ")
        )
        for col_no, suffix in enumerate(tjmg.ID_SUFFIXES.values(), 1):
            element_id = f"resultado:{row_no + self.chance(0.02)}:{suffix}"
            decoy = (
                f'<i data-id="{element_id}" title=" id=\'{element_id}\'">decoy</i>'
                if self.chance(0.1)
                else ""
            )
            cells[col_no] = (
                f"{decoy}<span class='v' id='{element_id}'>{cells[col_no]}</span>"
            )
        row_cells = cells[: self.pick([18] * 6 + [9, 12])]
        return f"<tr role='row' data-ri=\"{row_no}\">{''.join(f'<td role="gridcell">{c}</td>' for c in row_cells)}</tr>"

    def tjms_row(self, _row_no: int) -> str:
        cells = [
            *(self.text() for _ in range(8)),
            self.amount(),
            self.amount(),
            self.text(),
            "Ver",
            "extra",
        ]
        cells[4], cells[6] = self.pick(["2015", "2016", ""]), self.pick(
            ["3/2/2014", "31/12/2015", "1/1/0001", "soon"]
        )
        return f"<tr>{''.join(f'<td>{self.markup(c)}</td>' for c in cells[: self.pick([12] * 6 + [1, 11, 13])])}</tr>\n"

    def responses(self, court: str, doc_id: int) -> list[tuple]:
        total_records = self.pick(
            ["0", "3", "50", "70", "70", "120", "-1", '"3"', "3.0", "null"]
        )
        args = self.pick(
            [f'{{"totalRecords": {total_records}}}'] * 8
            + ["{}", "[1]", '{"totalRecords":3} x', ""]
        )
        extensions = '<extension ln="other" type="args">{"totalRecords":9}</extension>'
        extensions += (
            f"<extension type='args' ln='primefaces'>{escape(args)}</extension>"
        )
        bodies = {0: (0, self.envelope(extensions))} if self.chance(0.9) else {}
        for seq in sorted(
            {
                *range(1, self.pick([1, 3, 4, 4])),
                *self.some([1, 2, 3, 4, 5, 128, 129], 3),
            }
        ):
            start_row = (seq - 1) * 50 if self.chance(0.9) else self.pick([0, 25])
            rows = [
                getattr(self, f"{court}_row")(start_row + i)
                for i in range(self.pick([0, 1, 3, 3]))
            ]
            non_data_row = self.pick(
                ["", "<tr><th>head</th></tr>", "<tr data-rid='1'><td>note</td></tr>"]
            )
            rows.insert(len(rows) // 2, non_data_row)
            html = "".join(rows) or self.pick(["", " \n"])
            content = self.pick([f"<![CDATA[{html}]]>", escape(html)])
            update_template = f'<update id="{PAGED_TABLE_IDS[court]}">{{}}</update>'
            footer_update = f'<update id="{PAGED_TABLE_IDS[court]}_foot">x</update>'
            second_update = self.pick(
                ["", update_template.format("&lt;tr>&lt;td>second&lt;/td>&lt;/tr>")]
            )
            bodies[seq] = start_row, self.envelope(
                footer_update
                + (update_template.format(content) + second_update) * self.chance(0.92)
            )
        return [
            (
                doc_id,
                seq,
                start_row,
                body,
                START + timedelta(minutes=self.pick([0, 10, 30, 31, 69, 70, 5000])),
            )
            for seq, (start_row, body) in bodies.items()
        ]

    def envelope(self, changes: str) -> str | None:
        body = f'<?xml version="1.0"?>\n<partial-response><changes>{changes}</changes></partial-response>'
        invalid_bodies = [
            None,
            "",
            body[:-5],
            body + "junk",
            body + "<more/>",
            "<html><hr></html>",
            "<error>gone</error>",
        ]
        return self.pick(invalid_bodies) if self.chance(0.12) else body

    def download(self, doc_id: int) -> tuple:
        encoding = self.pick(["ISO-8859-1", "UTF-8"])
        separator = self.pick(",;")
        line_end = self.pick(["\n", "\r\n"])
        lines = []
        for _ in range(self.pick([0, 1, 8, 8, 8])):
            fields = [
                *(self.text(0.3) for _ in range(5)),
                self.amount("R$ "),
                *(self.text(0.3) for _ in range(4)),
            ]
            line = io.StringIO()
            writer = csv.writer(
                line,
                delimiter=separator,
                quoting=self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            )
            writer.writerow(fields[: self.pick([9, 9, 9, 9, 1, 8, 10])])
            lines += [line.getvalue().removesuffix("\r\n"), *[""] * self.chance(0.2)]
        text = "\N{BYTE ORDER MARK}" * (
            encoding == "UTF-8" and self.chance(0.5)
        ) + self.pick(["", line_end])
        content = (text + line_end.join(lines) + self.pick(["", line_end])).encode(
            encoding, "replace"
        )
        valid_row = doc_id, encoding, separator, content
        invalid_rows = [
            (*valid_row[:3], None),
            (doc_id, "UTF-16", *valid_row[2:]),
            (*valid_row[:2], "|", content),
        ]
        return self.pick([valid_row] * 12 + invalid_rows)

    def index_page(self) -> str | None:
        links = [
            "<a href='/x?a=1&amp;b=2'>x</a>",
            '<a class="c" href="/y">y</a>',
            '<a href="">e</a>',
            "",
        ]
        links += ["<a data-href='/no'>n</a>", "<abbr href='/no'>n</abbr>"]
        labels = [f"<strong>{self.markup(code)}</strong>" for code in ENTITY_CODES] + [
            "",
            "<strong></strong>",
        ]
        rows = "".join(
            f"<tr><td>{self.pick(labels)}{self.pick(labels)}</td>\n<td>{self.pick(links)}{self.pick(links)}</td></tr>"
            for _ in range(6)
        )
        return (
            f"<a href='/home'>1</a><table><tr><th>h</th></tr>{rows}</table>"
            if self.chance(0.9)
            else None
        )

    def process(self, process_id: int) -> tuple:
        href = self.pick(
            [f"case/{process_id}"] * 6 + ["case/shared", "case/shared", "", None]
        )
        titles = [*CREDITOR_NAMES, None, f" A.\n{NBSP}B/C ", "Longa " * 60]
        return process_id, self.pick([0, 1, 1, 2, 3]), href, self.pick(titles)

    def document_links(self, process_id: int) -> list[tuple]:
        names = [
            "Edital n.º 1/2024",
            "EDITAL Nº 1-2024",
            "Ata",
            "",
            None,
            "Anexo " * 60,
        ]
        hrefs = [f"https://files.example/{process_id}-{n}.pdf" for n in range(6)] + [
            "",
            None,
        ]
        return [
            (process_id, doc_no, self.pick(names), self.pick(hrefs))
            for doc_no in range(self.pick([1, 6]))
        ]

    def creditor_page(self) -> str | None:
        def build_row() -> str:
            tax_id = (
                self.pick(TAX_IDS)
                if self.chance(0.15)
                else self.pick(["", f"{self.random.randrange(400):011d}"])
            )
            cells = [
                self.pick(CREDITOR_NAMES),
                tax_id,
                self.pick(CLASSES),
                self.amount("R$ "),
            ]
            cells += [self.pick(["-", "", self.amount(odd=0.1)]) for _ in range(10)]
            row_cells = cells[: self.pick([13] * 12 + [0, 1, 3, 4, 14])]
            return f"<tr>{''.join(f'<td>{self.markup(cell)}</td>' for cell in row_cells)}</tr>"

        css_classes = ['"tabela-creadores"'] * 4 + [
            "'x tabela-creadores y'",
            '"tabela-creadores-old"',
        ]
        bodies = [
            f"<tbody class={self.pick(css_classes)}>{''.join(build_row() for _ in range(self.pick([0, 2, 5])))}</tbody>"
            for _ in range(2)
        ]
        return (
            f"<table>{build_row()}{''.join(bodies)}</table>"
            if self.chance(0.9)
            else None
        )

    def saved_rows(self) -> list[tuple]:
        days = [
            date(2022, 12, 31),
            date(2023, 1, 31),
            date(2024, 1, 31),
            date(2024, 2, 1),
            date(2024, 2, 29),
        ]
        claims = [
            None,
            "",
            "no digits",
            "1",
            " 1",
            f"1{EN_DASH}",
            *(f"{n}-00.2020" for n in range(8)),
        ]
        amounts = [
            None,
            "0",
            "-5.5",
            "100",
            "100",
            "100",
            "1999900",
            "2000000",
            "4500000.01",
            "9999999999999999.99",
        ]
        statuses = [
            None,
            "",
            "Aguardando",
            "Aguardando",
            f"{NBSP}suspenso ",
            "Pago, em parte",
            "straße",
        ]
        return [
            (
                court,
                code,
                day,
                line_no,
                self.pick(claims),
                self.text(0.4),
                self.pick(
                    [
                        None,
                        *(
                            day - timedelta(age_days)
                            for age_days in (
                                -1,
                                0,
                                10,
                                364,
                                365,
                                1094,
                                1095,
                                3649,
                                3650,
                            )
                        ),
                    ]
                ),
                self.pick([None, False, False, True]),
                self.pick(statuses),
                (amount := self.pick(amounts)) and Decimal(amount),
            )
            for court in ("tjsp", "tjac", "_other")
            for code in [*ENTITY_CODES, "", "..", "é" * 200]
            for day in self.some(days, 5)
            for line_no in self.some(LINE_NUMBERS, len(LINE_NUMBERS), 1)
        ]
