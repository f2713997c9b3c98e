"""Tests for periodic run detection, checked against a brute-force search over all periods and positions."""

import hashlib
import random
from fractions import Fraction
from itertools import groupby, product

import pytest

from docketry.llm.periodic_runs import collapse_runs
from docketry.llm.queries import summarize_periodic_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents,
    plan_of,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def expected_runs(text, min_length=6, min_repeats=4):
    """Return the runs as ``(start, length, period)`` tuples, along with the collapsed text."""
    words = WORD_PATTERN.findall(text or "")
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_equal, group in groupby(map(str.__eq__, words, words[period:])):
            count = len(list(group))
            if is_equal and count + period >= max(min_length, min_repeats * period):
                periods.setdefault((start, count + period), period)
            start += count
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return tuple(runs), " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def expected_report_row(doc_id, text):
    """Return the expected ``summarize_periodic_runs`` row for a document."""
    runs, collapsed = expected_runs(text)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        hashlib.sha256(part.encode()).hexdigest()
        for part in (serialized_runs, collapsed)
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def _collect_runs(df):
    return [
        (row.doc_id, tuple(map(tuple, row.runs)), row.collapsed) for row in df.collect()
    ]


def _random_nested_repeats(rng, depth):
    if not depth:
        return [rng.choice("abc")]
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in _random_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(1, 6 * len(unit))]


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (20, 3)])
def test_short_texts_and_nested_runs_match_brute_force(spark, limits):
    texts = [" ".join(words) for words in product("ab", repeat=10)]
    texts += [
        " ".join(_random_nested_repeats(random.Random(seed), 1 + seed % 4))
        for seed in range(200)
    ]
    result = collapse_runs(make_documents(spark, list(enumerate(texts))), *limits)
    assert_same_rows(
        _collect_runs(result),
        [(doc_id, *expected_runs(text, *limits)) for doc_id, text in enumerate(texts)],
    )


def test_collapses_repeated_phrase(spark):
    (row,) = collapse_runs(
        make_documents(spark, [(1, "So:  buy now\nbuy now buy now buy now buy Now.")])
    ).collect()
    assert (list(map(tuple, row.runs)), row.collapsed) == (
        [(1, 9, 2)],
        "So: buy now Now.",
    )


def test_handles_edge_cases_duplicates_and_column_conflicts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "😀 " * 7), (20, "a a a"), (20, "a a a")] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows).coalesce(1), "RUNS", "found", "collapsed"
    )
    result = collapse_runs(docs)
    assert_same_rows(
        _collect_runs(result), [(doc_id, *expected_runs(text)) for doc_id, text in rows]
    )
    assert result.first().found == "clash" and "Exchange" not in plan_of(result)
    assert collapse_runs(make_documents(spark, [])).collect() == []


def test_treats_malformed_bytes_as_replacement_characters(spark):
    # Synthetic text with deliberately invalid UTF-8.
    docs = spark.sql(
        "SELECT 1 AS doc_id, repeat(CAST(X'FF20FE20' AS STRING), 3) AS text"
    )
    assert _collect_runs(collapse_runs(docs)) == [(1, ((0, 6, 1),), "\ufffd")]


def test_selects_single_column_when_text_comes_from_nested_lambdas(spark):
    text_expr = "transform(array(id + 6), n -> array_join(transform(sequence(1, n), i -> n), ' '))[0] AS text"
    assert collapse_runs(spark.range(1).selectExpr(text_expr)).select(
        "collapsed"
    ).collect() == [("6",)]


def test_handles_very_long_texts_and_periods(spark):
    phrase = " ".join(generate_words(0, 30_000))
    rows = [(1, "x " * 60_000 + "y " + "x " * 50_000), (2, f"{phrase} " * 4 + "end")]
    expected = [
        (1, ((0, 60_000, 1), (60_001, 50_000, 1)), "x y x"),
        (2, ((0, 120_000, 30_000),), f"{phrase} end"),
    ]
    assert_same_rows(
        _collect_runs(collapse_runs(make_documents(spark, rows))), expected
    )


def test_report_breaks_exponent_ties_by_earliest_run(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a b " * 6 + "c " * 6,
                "a b c " * 4 + "a - " + "d e " * 4 + "d",
            ]
        )
    )
    report = summarize_periodic_runs(
        with_conflicting_columns(make_documents(spark, rows), "best")
    )
    assert_same_rows(report, [expected_report_row(*row) for row in rows])
    assert_same_rows(
        report.filter("n_runs = 2").select("start", "exponent_milli"),
        [(0, 6000), (14, 4500)],
    )


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(ValueError, match="twice"):
        collapse_runs(make_documents(spark, []), min_repeats=1)
