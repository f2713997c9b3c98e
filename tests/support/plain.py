"""Standard-library reference implementations of the HTML, XML and CSV parsing rules, used to verify the Spark jobs."""

import csv
import io
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Context, Decimal
from html.parser import HTMLParser
from itertools import count
from types import SimpleNamespace
from xml.etree import ElementTree

from tests.support.tables import read_landed_rows

UPDATE_IDS = {"tjmg": "resultado", "tjms": "formPesquisa:listaResultadoPesquisa"}


def group_by_key[T](
    rows: Iterable[T], key: Callable[[T], object]
) -> dict[object, list[T]]:
    """Group rows by key. Missing keys default to an empty list."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def number(text: str | None) -> Decimal | None:
    """Parse a decimal string and round it to two places. Return None if it is invalid or out of range."""
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    rounded = Decimal(text).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=len(text) + 3)
    )
    return rounded if abs(rounded) < 10**16 else None


def parse_amount(text: str) -> Decimal | None:
    """Parse a Brazilian-formatted amount such as 1.234,56. Return None if it is invalid."""
    return number(text.translate({ord("."): None, ord(","): "."}).strip())


def normalize_name(name: str | None) -> str:
    """Uppercase a name and strip accents, punctuation and whitespace."""
    return re.sub("[^A-Z0-9]", "", unicodedata.normalize("NFD", (name or "").upper()))


@dataclass
class Element:
    """A node of an HTML tree."""

    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def nodes(self) -> Iterator["Element | str"]:
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.nodes()

    def select(self, tag: str | None = None, **attributes: str) -> list["Element"]:
        descendants = (node for node in self.nodes() if isinstance(node, Element))
        return [
            node
            for node in descendants
            if tag in (None, node.tag) and attributes.items() <= node.attributes.items()
        ]

    def text(self, tidy: Callable[[str], str] = str.strip) -> str:
        return "".join(tidy(node) for node in self.nodes() if isinstance(node, str))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("document", {})]

    def handle_starttag(self, tag, attrs):
        self.open[-1].children.append(element := Element(tag, dict(attrs)))
        if tag not in ("br", "hr", "img", "input", "link", "meta", "track"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        children = self.open[-1].children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )

    def handle_comment(self, data):
        self.open[-1].children.append("")


def parse_html(html: str | None) -> Element:
    """Parse HTML into a tree and return its root."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def _walk_with_ancestors(
    element: Element, tag: str | None, counter: Iterator[int], ancestors: tuple = ()
) -> Iterator[tuple]:
    for child in element.children:
        if isinstance(child, Element):
            matched_index = (next(counter),) if tag in (None, child.tag) else ()
            if matched_index:
                yield (
                    *matched_index,
                    ancestors[-1] if ancestors else None,
                    len(ancestors),
                ), child
            yield from _walk_with_ancestors(
                child, tag, counter, ancestors + matched_index
            )


def elements(html: str | None) -> Iterator[tuple]:
    """Yield the index, parent index, depth, tag, id, class, href and direct text of each element."""
    for position, element in _walk_with_ancestors(parse_html(html), None, count()):
        own_text = "".join(
            child.strip() for child in element.children if isinstance(child, str)
        )
        yield *position, element.tag, *map(
            element.attributes.get, ("id", "class", "href")
        ), own_text


def table_rows(html: str | None) -> Iterator[tuple]:
    """Yield each table row's index, parent index, depth, cell count (excluding nested rows) and all cell texts."""
    for position, tr in _walk_with_ancestors(parse_html(html), "tr", count()):
        yield *position, _count_own_cells(tr), tuple(
            td.text() for td in tr.select("td")
        )


def _count_own_cells(element: Element) -> int:
    children = (
        child
        for child in element.children
        if isinstance(child, Element) and child.tag != "tr"
    )
    return sum((child.tag == "td") + _count_own_cells(child) for child in children)


def runs(data_dir: str, *courts: str) -> dict[int, SimpleNamespace]:
    """Return the runs of the given courts (all courts by default), keyed by ``doc_id``."""
    return {
        run.doc_id: run
        for run in read_landed_rows(data_dir, "listing_runs")
        if run.court in courts or not courts
    }


def responses(data_dir: str, *courts: str) -> list[SimpleNamespace]:
    """Return deduplicated, sorted responses with ``run``, ``copies``, ``verdict``, ``fragment`` and ``total`` added."""
    runs_by_id, results = runs(data_dir, *courts), []
    for (doc_id, _), copies in sorted(
        group_by_key(
            read_landed_rows(data_dir, "payloads"), lambda p: (p.doc_id, p.seq)
        ).items()
    ):
        if doc_id not in runs_by_id:
            continue
        response = SimpleNamespace(
            **vars(copies[0]),
            run=runs_by_id[doc_id],
            copies=len(copies),
            fragment="",
            total=None,
        )
        results.append(response)
        try:
            root = ElementTree.fromstring(response.body or "")
        except ElementTree.ParseError:
            response.verdict = "ENVELOPE_MALFORMED"
            continue
        response.fragment = root.findtext(
            f"changes/update[@id='{UPDATE_IDS.get(response.run.court)}']", ""
        )
        response.total = _parse_total(
            root.findtext("changes/extension[@ln='primefaces'][@type='args']", "")
        )
        response.verdict = (
            "SEARCH"
            if response.seq < 1
            else "OK" if response.fragment else "ENVELOPE_MISSING"
        )
    return results


def _parse_total(text: str) -> int | None:
    try:
        total = json.loads(text).get("totalRecords", 0)
    except (ValueError, AttributeError):
        return None
    return total if type(total) is int else None


def tjmg_rows(data_dir: str) -> list[SimpleNamespace]:
    """Return ``key``, ``fields`` and ``reason`` for each TJMG row and invalid page."""
    parsed_rows = []
    for page in responses(data_dir, "tjmg"):
        if page.seq > 0 and page.verdict != "OK":
            parsed_rows.append(_parsed((page.doc_id, page.seq, None), (), page.verdict))
        data_rows = [
            tr
            for tr in parse_html(page.fragment).select("tr")
            if "data-ri" in tr.attributes and page.seq > 0
        ]
        for row_no, tr in enumerate(data_rows, page.start_row):
            suffixes = (
                "j_idt54:ordemAtual2",
                "j_idt54:ordemGeral2",
                "j_idt52",
                "nprecatorio",
            )
            named_fields = [
                matches[0].text()
                for suffix in suffixes
                if (matches := tr.select(id=f"resultado:{row_no}:{suffix}"))
            ]
            cells = dict(enumerate(cell.text() for cell in tr.select(role="gridcell")))
            amount = parse_amount(
                cells.get(11, "").partition("R$ ")[2].partition("R$ ")[0]
            )
            reason = (
                "ELEMENT_MISSING"
                if len(named_fields) < 4
                else "AMOUNT_UNPARSEABLE" * (11 in cells and amount is None)
            )
            fields = (*named_fields, *map(cells.get, (7, 8, 9, 10, 14, 17, 15)), amount)
            parsed_rows.append(_parsed((page.doc_id, page.seq, row_no), fields, reason))
    return parsed_rows


def tjms_rows(data_dir: str) -> list[SimpleNamespace]:
    """Return ``key``, ``fields`` and ``reason`` for each TJMS row and malformed page before its run's end marker."""
    parsed_rows, ended_doc_ids = [], set()
    for page in responses(data_dir, "tjms"):
        if page.verdict == "ENVELOPE_MISSING":
            ended_doc_ids.add(page.doc_id)
        if page.seq < 1 or page.doc_id in ended_doc_ids:
            continue
        if page.verdict != "OK":
            parsed_rows.append(_parsed((page.doc_id, page.seq, None), (), page.verdict))
        rows = filter(
            None,
            (
                [td.text() for td in tr.select("td")]
                for tr in parse_html(page.fragment).select("tr")
            ),
        )
        for row_no, cells in enumerate(rows, page.start_row):
            amounts = [parse_amount(cell or "0") for cell in cells[8:10]]
            reason = (
                "WIDTH_MISMATCH"
                if len(cells) != 12
                else "AMOUNT_UNPARSEABLE" * (None in amounts)
            )
            parsed_rows.append(
                _parsed(
                    (page.doc_id, page.seq, row_no),
                    (*cells[:8], *amounts, *cells[10:11]),
                    reason,
                )
            )
    return parsed_rows


def parse_csv_records(file: SimpleNamespace) -> list[list[str]] | None:
    """Parse a downloaded CSV file into records, including the header. Return None if it is unreadable."""
    codec = {"ISO-8859-1": "latin-1", "UTF-8": "utf-8-sig"}.get(file.file_encoding)
    if file.file_bytes is None or not codec or file.sep not in (",", ";"):
        return None
    return list(
        filter(
            None,
            csv.reader(
                io.StringIO(file.file_bytes.decode(codec), ""), delimiter=file.sep
            ),
        )
    )


def tjap_rows(data_dir: str) -> list[SimpleNamespace]:
    """Return ``key``, ``fields`` and ``reason`` for each TJAP record and unreadable file."""
    parsed_rows = []
    runs_by_id = runs(data_dir, "tjap")
    for file in read_landed_rows(data_dir, "csv_exports"):
        if file.doc_id not in runs_by_id:
            continue
        if (records := parse_csv_records(file)) is None:
            parsed_rows.append(_parsed((file.doc_id, None), (), "FILE_UNREADABLE"))
            continue
        for row_no, fields in enumerate(records[1:], 1):
            reason = "WIDTH_MISMATCH" * (len(fields) != 9)
            parsed_rows.append(
                _parsed(
                    (file.doc_id, row_no), [value or None for value in fields], reason
                )
            )
    return parsed_rows


def clean(parsed_rows: list[SimpleNamespace]) -> list[tuple]:
    """Drop rejected rows and flatten the rest into tuples matching the query output."""
    return [(*row.key, *row.fields) for row in parsed_rows if not row.reason]


def filter_to_latest_runs(data_dir: str, rows: list[tuple]) -> list[tuple]:
    """Keep the rows from each entity's latest non-empty run. The first column must be ``doc_id``."""
    runs_by_id = runs(data_dir)
    sorted_doc_ids = sorted(
        {row[0] for row in rows},
        key=lambda doc_id: (runs_by_id[doc_id].started_at, doc_id),
    )
    latest_doc_ids = set(
        {runs_by_id[doc_id].entity_code: doc_id for doc_id in sorted_doc_ids}.values()
    )
    return [row for row in rows if row[0] in latest_doc_ids]


def _parsed(key: tuple, fields: Iterable, reason: str) -> SimpleNamespace:
    return SimpleNamespace(key=key, fields=tuple(fields), reason=reason or None)
