"""Tests for sparse suffix array passage deduplication against a brute-force sliding-window reference."""

import random

import pytest

from docketry.llm import queries
from docketry.llm.repeated_passages import remove_repeated_passages
from docketry.llm.suffixes import SparseSuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    load_texts,
    with_conflicting_columns,
    expected_passage_dedup,
)
from tests.support.compare import assert_same_rows


def _collect_results(deduped_df):
    rows = deduped_df.collect()
    assert all(row.has_repeats == (row.n_repeated_words > 0) for row in rows)
    return [
        (
            r.doc_id,
            r.text,
            r.n_repeated_words,
            r.n_removed_words,
            tuple(map(tuple, r.removed_spans)),
        )
        for r in rows
    ]


def test_matches_hand_computed_example(spark):
    rows = [(1, "a b c d e"), (2, "é 😀 b\tc  d x b c"), (3, "q r s q r s")]
    assert_same_rows(
        _collect_results(
            remove_repeated_passages(
                make_documents(spark, rows), SparseSuffixArray(3, 2)
            )
        ),
        [
            (1, "a b c d e", 3, 0, ()),
            (2, "é 😀  x b c", 3, 3, ((4, 10),)),
            (3, "q r s q r s", 0, 0, ()),
        ],
    )


@pytest.mark.parametrize("max_group", [10_000, 150, 2])
def test_dense_overlapping_repeats_are_exact_above_and_below_group_size_limit(
    spark, settings, max_group
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rows = [
        (seed, " ".join(generate_words(seed, 5 + seed % 50, 2 + seed % 2)))
        for seed in range(120)
    ]
    rows += [(1000 + n, "ta " * n) for n in range(1, 60)]
    random.Random(0).shuffle(rows)
    deduped_df = remove_repeated_passages(
        make_documents(spark, rows), SparseSuffixArray(10, 3), max_group
    )
    assert_same_rows(_collect_results(deduped_df), expected_passage_dedup(rows, 10))


def test_default_minimum_passage_length_is_fifty_words(spark):
    rows = [
        (
            2 * seed + copy_no,
            " ".join(
                generate_words(1000 + 2 * seed + copy_no, seed)
                + generate_words(seed, 49 + seed % 2)
                + [f"end{copy_no}"]
            ),
        )
        for seed in range(60)
        for copy_no in range(2)
    ]
    results = _collect_results(remove_repeated_passages(make_documents(spark, rows)))
    assert_same_rows(results, expected_passage_dedup(rows, 50))
    assert sum(n_removed for _, _, _, n_removed, _ in results) == 30 * 50


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_doc_words = generate_words(1, 60_000)
    passage = " ".join(generate_words(2, 55))
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        " ".join(long_doc_words[-50:]),
        passage,
        f"é {passage}\n",
        " ".join(generate_words(3, 70)),
    ]
    rows = [
        *enumerate(texts),
        (None, f"{passage} no id"),
        (len(texts) - 1, texts[-1]),
        (len(texts) - 2, texts[-2]),
    ]
    rows += [(None, f"{passage} no id")] * 1500
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "matches", "cut", "shared", "has_repeats"
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert set(docs_df.columns) < set(deduped_df.columns)
    assert_same_rows(_collect_results(deduped_df), expected_passage_dedup(rows, 50))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_sample_data_matches_reference(spark, samples):
    expected = expected_passage_dedup(list(load_texts(samples).items()), 50)
    assert_same_rows(
        _collect_results(queries.documents_without_repeats(spark, samples)), expected
    )
