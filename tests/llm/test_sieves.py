"""Tests for the Bloom filter that prefilters rows before a shuffle, and for the row keys that identify rows."""

import pytest

from docketry.llm.rows import build_row_key
from docketry.llm.sieves import split_by_bloom_filter
from tests.llm.support import plan_of


@pytest.mark.parametrize(
    ("every", "max_bitmaps", "most_let_in"),
    [(10, 100, 0.01), (10, 1, 0.3), (2, 1, 1), (10**6, 100, 0)],
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, every, max_bitmaps, most_let_in
):
    df = spark.range(1, 100_001)
    keys_df = df.filter(f"id % {every} = 0")
    candidate_ids, rejected_ids = (
        set(split_df.toArrow()["id"].to_pylist())
        for split_df in split_by_bloom_filter(df, keys_df, "id", max_bitmaps)
    )
    assert (
        candidate_ids | rejected_ids == set(range(1, 100_001))
        and not candidate_ids & rejected_ids
    )
    assert all(row_id % every for row_id in rejected_ids)
    assert sum(row_id % every > 0 for row_id in candidate_ids) <= most_let_in * 100_000


def test_only_keys_are_shuffled(spark):
    for plan in map(
        plan_of, split_by_bloom_filter(spark.range(1000), spark.range(10_000), "id")
    ):
        assert (
            plan.count("Exchange hashpartitioning")
            == plan.count("hashpartitioning(bitmap_no")
            == 1
        )


@pytest.mark.parametrize(
    "values",
    [
        "array('a, b'), array('a', 'b'), array('a', NULL), array(NULL, 'a'), array('a', 'null'), array(), array('')",
        "array(array(1), array(2)), array(array(1, 2)), array(array(1, 2), array()), NULL",
        "map('a', 'b, c -> d'), map('a', 'b', 'c', 'd'), map('a', NULL), map('a', 'null')",
        "struct('a, b', 'c'), struct('a', 'b, c'), struct('a', NULL), struct(NULL, 'a'), struct(NULL, NULL), NULL",
        "TIMESTAMP '2019-02-17 01:30:00Z', TIMESTAMP '2019-02-17 02:30:00Z'",
    ],
)
def test_distinct_rows_with_same_string_representation_have_different_keys(
    spark, values
):
    docs_df = spark.sql(
        f"SELECT 1 AS doc_id, 'text' AS text, explode(array({values}, {values})) AS `a.b`"
    )
    keys = docs_df.select(build_row_key(docs_df)).collect()
    assert 2 * len(set(keys)) == len(keys)
