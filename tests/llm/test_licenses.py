"""Tests for license scanning, checked against a brute-force comparison of every block with every template."""

import random
import re
from itertools import pairwise

import pytest

from docketry.llm import cross_checks, queries
from docketry.llm.license_texts import TEMPLATES, LabeledText
from docketry.llm.licenses import (
    MIN_CONTAINMENT_PERCENT,
    find_matching_blocks,
    scan_licenses,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    plan_of,
    generate_words,
    query_duckdb,
    load_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def _tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _expected_matches(rows, templates=TEMPLATES, min_percent=MIN_CONTAINMENT_PERCENT):
    stride = max(len(_tokenize(template.text)) for template in templates)
    template_bigrams = [
        set(pairwise(_tokenize(template.text))) for template in templates
    ]
    for doc_id, text in rows:
        words = _tokenize(text)
        for start in range(0, len(words), stride):
            block = words[start : start + 2 * stride + 1]
            block_bigrams = set(pairwise(block))
            for index, bigrams in enumerate(template_bigrams):
                if 100 * (overlap := len(bigrams & block_bigrams)) >= min_percent * len(
                    bigrams
                ):
                    yield doc_id, start, start + len(block), index, templates[
                        index
                    ].label, overlap / len(bigrams)


@pytest.mark.parametrize("min_percent", [1, 50, 85, 100])
def test_candidate_filters_have_no_false_negatives(spark, min_percent):
    rng = random.Random(min_percent)

    def make_skewed_text(length):
        return " ".join(rng.choices("abcdefg", [9, 6, 4, 2, 1, 1, 1], k=length))

    templates = [
        LabeledText(f"kind-{length % 3}", make_skewed_text(length))
        for length in (2, 3, 4, 4, 6, 9, 12, 15)
    ]
    rows = [(doc_id, make_skewed_text(rng.randrange(90))) for doc_id in range(150)]
    expected = list(_expected_matches(rows, templates, min_percent))
    result = find_matching_blocks(make_documents(spark, rows), templates, min_percent)
    assert len(expected) > 100
    assert_same_rows(result, expected)
    assert not re.search("NestedLoop|Cartesian|Exchange hash", plan_of(result))


def test_detects_edited_notice_in_comments_at_any_offset(spark):
    notice = """# PERMISSION is hereby granted, free of charge, to anybody obtaining
        # a copy of this software and associated documentation files (the
        # 'Software'), to deal in the Software without restriction"""
    rows = [
        (
            offset,
            " ".join([*generate_words(offset, offset), notice, *generate_words(0, 80)]),
        )
        for offset in [*range(70), 200_000]
    ]
    scanned = scan_licenses(make_documents(spark, rows))
    assert {
        (tuple(row.labels), round(28 * row.score)) for row in scanned.collect()
    } == {(("mit",), 25)}
    assert scanned.filter(
        "notices[0].start <= doc_id AND doc_id + 28 <= notices[0].end"
    ).count() == len(rows)


def test_distinguishes_versions_and_ignores_isolated_keywords(spark):
    labels_by_text = {
        "Under the GNU General Public License, version 2.": "gpl,gpl-2.0",
        "GNU LESSER GENERAL PUBLIC LICENSE": "gpl,lgpl",
        "Licensed under CC BY-NC 4.0. (All\nrights\treserved)": "cc-by,cc-by-nc,reserved",
        "Released under the BSD License, not at MIT.": "",
        "The general public has no license, and all of its rights are reserved; écc by": "",
    }
    scanned = scan_licenses(make_documents(spark, list(enumerate(labels_by_text))))
    assert_same_rows(
        scanned.selectExpr("doc_id", "array_join(labels, ',')"),
        enumerate(labels_by_text.values()),
    )


def test_handles_edge_cases_duplicates_and_column_conflicts(spark):
    unlicensed = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "all rights"),
        (11, "reserved cc"),
        (None, "by"),
    ]
    licensed = [
        (doc_id, "CC-BY cc_by, all rights reserved") for doc_id in (10, 20, 20, None)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, unlicensed + licensed).coalesce(1),
        "row_no",
        "reading",
        "label",
        "tokens",
        "score",
    )
    actual = [
        (*row[:2], tuple(map(tuple, row.mentions)), row.score)
        for row in scan_licenses(docs).collect()
    ]
    mentions = ((0, "cc-by"), (2, "cc-by"), (4, "reserved"))
    expected = [(doc_id, len(_tokenize(text)), (), 0) for doc_id, text in unlicensed]
    assert_same_rows(
        actual, expected + [(doc_id, 7, mentions, 1) for doc_id, _ in licensed]
    )
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_malformed_bytes_are_part_of_a_word(spark):
    # Synthetic text with deliberately invalid UTF-8.
    docs = spark.sql(
        "SELECT 1 AS doc_id, concat(CAST(X'FF' AS STRING), 'cc by cc by') AS text"
    )
    assert_same_rows(
        scan_licenses(docs).selectExpr("n_words", "inline(mentions)"), [(4, 2, "cc-by")]
    )


@pytest.mark.parametrize(
    "options",
    [
        {"templates": []},
        {"templates": [LabeledText("x", "one")]},
        {"phrases": [LabeledText("x", "--")]},
        {"min_percent": 0},
    ],
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        scan_licenses(make_documents(spark, []), **options)


def test_sample_data_matches_reference_sql_and_brute_force(spark, samples):
    matches = list(_expected_matches(load_texts(samples).items()))
    expected = []
    for sql_row in query_duckdb(samples, cross_checks.LICENSE_PHRASES_SQL):
        doc_matches = [match for match in matches if match[0] == sql_row[0]]
        labels = {
            *filter(None, sql_row[-1].split(",")),
            *(match[4] for match in doc_matches),
        }
        expected.append(
            (
                *sql_row,
                ",".join(sorted(labels)),
                max((match[5] for match in doc_matches), default=0),
            )
        )
    assert {"mit", "apache-2.0", "cc-by-nc", "gpl-3.0"} <= {
        match[4] for match in matches
    }
    assert_same_rows(queries.document_licenses(spark, samples), expected)
