"""Test the XML, HTML and CSV queries against the standard library's parsers."""

from itertools import count

import pytest

from docketry.courts import LAYOUTS
from docketry.plans.audits import reports as audits
from docketry.plans.creditors.reports import creditor_claim_matches
from docketry.plans.debts.reports import value_uplift
from docketry.plans.extraction import exports, links
from docketry.sources.landing import Landing
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import read_landed_rows


@pytest.mark.parametrize(
    ("court", "export", "stated"),
    [
        ("tjap", exports.tjap_listing_export, plain.tjap_rows),
        ("tjmg", exports.tjmg_listing_export, plain.tjmg_rows),
        ("tjms", exports.tjms_listing_export, plain.tjms_rows),
    ],
)
def test_valid_and_rejected_rows_match_reference(
    spark, data_dir, court, export, stated
):
    expected = stated(data_dir)
    layout = LAYOUTS[court]
    assert_same_rows(export(spark, data_dir), plain.clean(expected))
    rejected_df = (
        layout.read(Landing(spark, data_dir))
        .filter("reason IS NOT NULL")
        .select(*layout.key, "reason")
    )
    assert_same_rows(
        rejected_df, [(*row.key, row.reason) for row in expected if row.reason]
    )


def test_envelope_audit(spark, data_dir):
    expected = [
        (
            r.doc_id,
            r.seq,
            r.run.court,
            r.copies,
            r.verdict,
            len(r.fragment) if r.verdict == "OK" else None,
            r.total,
        )
        for r in plain.responses(data_dir, "tjmg", "tjms")
    ]
    assert_same_rows(audits.envelope_audit(spark, data_dir), expected)


def test_markup_cells(spark, data_dir):
    expected = [
        (page.doc_id, page.seq, row_no, col_no, "data-ri" in tr.attributes, td.text())
        for page in plain.responses(data_dir, "tjmg", "tjms")
        if page.seq > 0
        for row_no, tr in enumerate(plain.parse_html(page.fragment).select("tr"))
        for col_no, td in enumerate(tr.select("td"))
    ]
    assert_same_rows(audits.markup_cells(spark, data_dir), expected)


def test_page_plan_coverage(spark, data_dir):
    responses = plain.responses(data_dir, "tjmg")
    pages = plain.group_by_key(
        (r for r in responses if r.seq > 0), lambda r: (r.doc_id, r.start_row)
    )
    expected = []
    for search in (r for r in responses if r.seq == 0 and r.total is not None):
        for page_no, start_row in enumerate(range(0, search.total + 1, 50), 1):
            page_statuses = [page.verdict for page in pages[search.doc_id, start_row]]
            status = (
                "LANDED"
                if "OK" in page_statuses
                else "UNUSABLE" if page_statuses else "MISSING"
            )
            page_count = -(-search.total // 50)
            row_count = min(50, search.total - start_row)
            expected.append(
                (search.doc_id, start_row, page_no, page_count, row_count, status)
            )
    assert_same_rows(audits.page_plan_coverage(spark, data_dir), expected)


def test_reconcile_totals(spark, data_dir):
    totals = {
        r.doc_id: r.total for r in plain.responses(data_dir, "tjmg") if r.seq == 0
    }
    rows_by_doc = plain.group_by_key(
        (row for row in plain.tjmg_rows(data_dir) if row.fields), lambda row: row.key[0]
    )
    expected = []
    for doc_id in plain.runs(data_dir, "tjmg"):
        total = totals.get(doc_id)
        rejected_count = sum(bool(row.reason) for row in rows_by_doc[doc_id])
        missing_count = None if total is None else total - len(rows_by_doc[doc_id])
        status = (
            "NO_TOTAL"
            if missing_count is None
            else (
                "SHORT"
                if missing_count > 0
                else "EXCESS" if missing_count else "COMPLETE"
            )
        )
        expected.append(
            (
                doc_id,
                total,
                len(rows_by_doc[doc_id]) - rejected_count,
                rejected_count,
                missing_count,
                status,
            )
        )
    assert_same_rows(audits.reconcile_totals(spark, data_dir), expected)


def test_feed_end_check(spark, data_dir):
    pages = plain.group_by_key(
        (r for r in plain.responses(data_dir, "tjms") if r.seq > 0), lambda r: r.doc_id
    )
    expected = []
    for doc_id in plain.runs(data_dir, "tjms"):
        valid_seqs = {page.seq for page in pages[doc_id] if page.verdict == "OK"}
        end_seq = min(
            (page.seq for page in pages[doc_id] if page.verdict == "ENVELOPE_MISSING"),
            default=None,
        )
        seqs_after_end = {
            page.seq for page in pages[doc_id] if end_seq and page.seq > end_seq
        }
        first_missing_seq = next(seq for seq in count(1) if seq not in valid_seqs)
        status = (
            "COMPLETE"
            if first_missing_seq == end_seq
            else "HOLES" if end_seq else "STOPPED"
        )
        resume_offset = (
            None if first_missing_seq == end_seq else 300 * (first_missing_seq - 1)
        )
        expected.append(
            (
                doc_id,
                end_seq,
                len(valid_seqs - seqs_after_end),
                len(seqs_after_end),
                status,
                resume_offset,
            )
        )
    assert_same_rows(audits.feed_end_check(spark, data_dir), expected)


def test_value_uplift(spark, data_dir):
    rows = plain.filter_to_latest_runs(data_dir, plain.clean(plain.tjms_rows(data_dir)))
    expected = []
    for group_key, group_rows in plain.group_by_key(rows, lambda row: row[7:9]).items():
        positive_amounts = [row[11:13] for row in group_rows if min(row[11:13]) > 0]
        original_total = sum(pair[0] for pair in positive_amounts)
        current_total = sum(pair[1] for pair in positive_amounts)
        ratio = float(current_total / original_total) if positive_amounts else None
        expected.append(
            (
                *group_key,
                len(group_rows),
                len(positive_amounts),
                original_total,
                current_total,
                ratio,
            )
        )
    assert_same_rows(value_uplift(spark, data_dir), expected)


def _expected_index_rows(data_dir):
    return {
        page.doc_id: [
            (
                row_no,
                next((strong.text(tidy=str) for strong in tr.select("strong")), None),
                [a.attributes.get("href") for a in tr.select("a")],
            )
            for row_no, tr in enumerate(plain.parse_html(page.html).select("tr"))
        ]
        for page in read_landed_rows(data_dir, "index_pages")
    }


def test_pdf_link_lookup(spark, data_dir):
    pages = _expected_index_rows(data_dir)
    expected = []
    for doc_id, run in plain.runs(data_dir, "tjac").items():
        matches = [
            (hrefs[0], row_no)
            for row_no, label, hrefs in pages.get(doc_id, [])
            if label is not None
            and run.entity_code in label
            and hrefs
            and hrefs[0] is not None
        ]
        expected.append(
            (
                doc_id,
                run.entity_code,
                *(matches[0] if matches else (None, None)),
                len(matches),
            )
        )
    assert_same_rows(links.pdf_link_lookup(spark, data_dir), expected)


def test_index_page_links(spark, data_dir):
    expected = [
        (doc_id, link_no, *link)
        for doc_id, rows in _expected_index_rows(data_dir).items()
        for link_no, link in enumerate(
            (row_no, href, label)
            for row_no, label, hrefs in rows
            for href in hrefs
            if href
        )
    ]
    assert_same_rows(links.index_page_links(spark, data_dir), expected)
