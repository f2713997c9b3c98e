"""Test process and document link extraction from crawled pages against the standard library's HTML parser."""

from docketry.plans.creditors.crawls import crawl_changes, documents_to_fetch
from docketry.plans.creditors.harvest import harvested_table, process_page_harvest
from docketry.sources.landing import Landing
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import read_landed_rows


def _select_descendants(elements, tag, *classes):
    descendants = (node for element in elements for node in element.select(tag))
    return [
        node
        for node in descendants
        if set(classes) <= set((node.attributes.get("class") or "").split())
    ]


def _parse_latest_pages(data_dir, table, key):
    fetches = sorted(
        read_landed_rows(data_dir, table), key=lambda fetch: fetch.fetch_id
    )
    return {
        getattr(fetch, key): plain.parse_html(fetch.html)
        for fetch in fetches
        if fetch.html is not None
    }


def _expected_harvest(data_dir):
    pages = _parse_latest_pages(data_dir, "process_pages", "href")
    for page_no, listing in _parse_latest_pages(
        data_dir, "process_list_pages", "page_no"
    ).items():
        rows = _select_descendants(
            _select_descendants(listing.select(id="DataTables_Table_0"), "tbody"), "tr"
        )
        for link_no, link in enumerate(
            _select_descendants(rows, "a", "text-left", "btn-processo")
        ):
            href = link.attributes.get("href")
            page = pages.get(href or None, plain.parse_html(""))
            title = next(
                (
                    heading.text(str)
                    for heading in _select_descendants([page], "h3", "title-custom")
                ),
                None,
            )
            links = _select_descendants(
                _select_descendants(page.select(id="tabs-ta1"), "p"), "a"
            )
            documents = [
                (doc_no, a.text(str), a.attributes.get("href"))
                for doc_no, a in enumerate(links)
            ]
            for doc_no, *document in documents or [(-1, None, None)]:
                yield page_no, link_no, doc_no, href, title, *document


def test_harvest_matches_reference_on_sample_data(spark, data_dir):
    assert_same_rows(
        process_page_harvest(spark, data_dir).drop("process_id"),
        _expected_harvest(data_dir),
    )


def test_harvest_overwrites_all_tables_and_reports_incomplete_entries(
    spark, landed, tmp_path
):
    links = "".join(
        f"<a class='btn-processo text-left' {href}>x</a>"
        for href in ('href="a&amp;b"', "", "href='c'")
    )
    listing_html = f"<table id='DataTables_Table_0'><tbody><tr><td>{links}</td></tr></tbody></table>"
    tab_html = f"<div id='tabs-ta1'>{'<div>' * 300}<p><a href='1'> A </a></p>{'</div>' * 300}<p><a>B</a></p></div>"
    data_dir = landed(
        process_list_pages=[
            (1, 0, "earlier"),
            (2, 0, listing_html),
            (2, 0, listing_html),
            (3, 0, None),
        ],
        process_pages=[(4, "a&b", f"{tab_html}<p><a href='outside'>C</a></p>")],
    )
    for _ in range(2):
        assert process_page_harvest(spark, data_dir, str(tmp_path)).count() == 4
    expected = {
        "processes": [(0, 0, "a&b", None), (1, 0, None, None), (2, 0, "c", None)],
        "process_docs": [(0, 0, " A ", "1"), (0, 1, "B", None)],
    }
    for name, rows in expected.items():
        assert (
            harvested_table(spark, str(tmp_path), name).dtypes
            == Landing(spark, data_dir).table(name).dtypes
        )
        assert_same_rows(harvested_table(spark, str(tmp_path), name), rows)
    incomplete_df = harvested_table(spark, str(tmp_path), "incomplete_entries").select(
        "process_id", "reason"
    )
    assert_same_rows(incomplete_df, enumerate(["NO_TITLE", "NO_LINK", "NO_PAGE"]))


def _latest_document_links(documents):
    def normalize_name(name):
        return (
            " ".join((name or "").split())
            .replace(".", "")
            .replace("/", "-")
            .strip()
            .upper()
        )

    return {
        (href, normalize_name(name)): link
        for href, name, link in documents
        if href and link
    }


def test_crawl_changes_match_reference_on_sample_data(spark, data_dir):
    hrefs = {
        process.process_id: process.href
        for process in read_landed_rows(data_dir, "processes")
    }
    documents = sorted(
        read_landed_rows(data_dir, "process_docs"),
        key=lambda row: (row.process_id, row.doc_no),
    )
    harvest = list(_expected_harvest(data_dir))
    old_links = _latest_document_links(
        (hrefs.get(row.process_id), row.doc_name, row.href) for row in documents
    )
    new_links = _latest_document_links(
        (href, name, link) for *_, href, _title, name, link in harvest
    )
    parsed_hrefs = {
        href for *_, href, title, _name, _link in harvest if title is not None
    }
    changes = {
        key: "WITHDRAWN" if key[0] in parsed_hrefs else "UNCHECKED" for key in old_links
    }
    changes |= {
        key: (
            "ADDED"
            if key not in old_links
            else "UNCHANGED" if old_links[key] == new_links[key] else "RELINKED"
        )
        for key in new_links
    }
    expected = [
        (*key, change, old_links.get(key), new_links.get(key))
        for key, change in changes.items()
    ]
    assert_same_rows(crawl_changes(spark, data_dir), expected)


def test_crawl_changes_classifies_links_and_lists_documents_to_fetch(
    spark, landed, tmp_path
):
    entries = "".join(
        f"<a class='btn-processo text-left' href='{href}'>x</a>" for href in "ppq"
    )
    links = "".join(
        f"<a href='{link}'>{name}</a>"
        for link, name in ("1a", "0b", "7B", "8d", ("", "c"))
    )
    page_html = f"<h3 class='title-custom'></h3><div id='tabs-ta1'><p>{links}</p></div>"
    data_dir = landed(
        processes=[
            (1, 1, "p", "old title"),
            (2, 1, "p", None),
            (3, 1, "q", None),
            (4, 1, "", None),
        ],
        process_docs=[
            (1, 9, "a", "0"),
            (2, 0, " A. ", "1"),
            (1, 1, "b", "2"),
            (1, 2, "c", "3"),
            (3, 0, None, "4"),
        ],
        process_list_pages=[
            (
                1,
                1,
                f"<table id='DataTables_Table_0'><tbody><tr>{entries}</tr></tbody></table>",
            )
        ],
        process_pages=[(2, "p", page_html), (3, "q", "")],
    )
    to_fetch = [("p", "B", "RELINKED", "2", "7"), ("p", "D", "ADDED", None, "8")]
    to_skip = [
        ("p", "A", "UNCHANGED", "1", "1"),
        ("p", "C", "WITHDRAWN", "3", None),
        ("q", "", "UNCHECKED", "4", None),
    ]
    assert_same_rows(crawl_changes(spark, data_dir, str(tmp_path)), to_fetch + to_skip)
    assert_same_rows(documents_to_fetch(spark, str(tmp_path)), to_fetch)
    crawl_changes(spark, landed(), str(tmp_path))
    assert documents_to_fetch(spark, str(tmp_path)).isEmpty()
