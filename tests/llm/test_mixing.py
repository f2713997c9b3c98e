"""Tests for source mixing: target sizes, epochs and weighted sampling."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docketry.llm import queries
from docketry.llm.mixing import (
    apply_mix,
    mix_documents,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents,
    plan_of,
    spark_hash,
    text_hash,
    load_texts,
    hash_to_unit_interval,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

ROUND_ROBIN_WEIGHTS = round_robin_weights([1, 2, 3])


def _expected_targets(sizes):
    """Allocate the total size by weight, capping sources at three epochs and redistributing the excess."""
    weights = {
        name: 1 + i % 3
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [
                name for name, share in shares.items() if share > 3 * sizes[name]
            ]
        ):
            return capped | shares
        for name in over_cap:
            capped[name] = 3 * sizes[name]
            del weights[name]


def _assert_valid_plan(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    for name, target in _expected_targets(sizes).items():
        rows = by_source[name]
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3 for row in rows
        )
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1


def _expected_mixture(rows, seed):
    """Yield each source's full epochs, then its rows in exponential-key order while they reduce the gap to target."""

    def count_words(row):
        return len(WORD_PATTERN.findall(row[1]))

    def sampling_key(row):
        quality = (len(re.sub("[#*$%&|<>!]", "", row[1])) / len(row[1])) ** 4
        return (
            -math.log(
                hash_to_unit_interval(
                    spark_hash("iqq", seed, row[0], text_hash(row[1]))
                )
            )
            / quality
        )

    by_source = {
        name: [row for row in rows if row[2] == name]
        for name in {row[2] for row in rows}
    }
    sizes = {
        name: sum(map(count_words, source_rows))
        for name, source_rows in by_source.items()
    }
    for name, target in _expected_targets(sizes).items():
        epochs, remainder = divmod(target, sizes[name])
        yield from by_source[name] * int(epochs)
        for row in sorted(by_source[name], key=sampling_key):
            if abs(remainder - count_words(row)) >= abs(remainder):
                break
            remainder -= count_words(row)
            yield row


def test_sampled_documents_match_reference_implementation(spark):
    counts = {"Z": 700, "a": 9, "b": 160, "c": 301, None: 220}
    rows = [
        (1000 * k + n, "#* " * (n % 4) + "word " * (1 + n % 11), s)
        for s, k in counts.items()
        for n in range(k)
    ]
    rows += rows[::7]
    assert_same_rows(
        mix_documents(make_documents(spark, rows), ROUND_ROBIN_WEIGHTS, seed=11),
        _expected_mixture(rows, seed=11),
    )


def test_keeps_rows_that_differ_only_in_an_extra_column(spark):
    docs = make_documents(spark, [(1, "w", "a")]).selectExpr(
        "*", "explode(array(array('a, b'), array('a', 'b'))) AS tags"
    )
    assert_same_rows(apply_mix(docs, plan_mix(docs, ROUND_ROBIN_WEIGHTS)), docs)


def test_epoch_caps_cascade_and_plan_is_independent_of_partitioning(spark, settings):
    counts = {"Z": 900, "a": 30, "b": 55, "ｚ": 2, "😀": 300, None: 80}
    docs = make_documents(
        spark,
        [
            (10_000 * k + n, "w " * (1 + n % 9), s)
            for s, k in counts.items()
            for n in range(k)
        ],
    )
    plan = plan_mix(docs, ROUND_ROBIN_WEIGHTS).collect()
    _assert_valid_plan(plan)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(plan_mix(docs.repartition(3), ROUND_ROBIN_WEIGHTS), plan)


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id < 39000, 'a', 'b') AS source"
    )
    quality = F.expr("array(1D, 3D, 0D, NULL, double('nan'))[doc_id % 5]")
    plan = (
        plan_mix(docs, weights_by_name({"a": 0.2}), total_share=0.02, quality=quality)
        .filter("copies > 0")
        .collect()
    )
    sample_counts = Counter((row.source, row.doc_id % 5) for row in plan)
    assert set(sample_counts) == {("a", 0), ("a", 1)} and sample_counts.total() == 800
    assert 2.4 < sample_counts["a", 1] / sample_counts["a", 0] < 3.6


def test_handles_edge_cases_long_texts_and_duplicates(spark):
    rows = [(i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, "void"),
        (None, "w " * 100_000, None),
        *[(7, "same " * 700, "copies")] * 200,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "size", "copies", "quality", "draw", "weight"
    )
    plan = plan_mix(docs, ROUND_ROBIN_WEIGHTS)
    plan_rows = plan.collect()
    _assert_valid_plan(plan_rows)
    assert_same_rows(
        [(r.doc_id, r.size) for r in plan_rows],
        [(i, len(WORD_PATTERN.findall(t or ""))) for i, t, _ in rows],
    )

    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id", "source"),
        [(r.doc_id, r.source) for r in plan_rows for _ in range(r.copies)],
    )


@pytest.mark.parametrize("max_broadcast_sources", [100, 2])
def test_mix_matches_plan_when_cutoff_falls_among_duplicates(
    spark, max_broadcast_sources
):
    rows = [(i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + n, "w#" * (n % 4) + " w" * (n % 9), ("a", None)[n % 2])
        for n in range(300)
    ]
    rows += [(None, None, "void"), *[(7, "same " * 7, "copies")] * 200]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "before", "after", "draw", "stratum", "col"
    )
    plan_rows = plan_mix(docs, ROUND_ROBIN_WEIGHTS, seed=5).collect()
    assert len({row.copies for row in plan_rows if row.source == "copies"}) == 2

    mixed = mix_documents(
        docs, ROUND_ROBIN_WEIGHTS, seed=5, max_broadcast_sources=max_broadcast_sources
    )
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id", "source"),
        [(r.doc_id, r.source) for r in plan_rows for _ in range(r.copies)],
    )


def test_mixing_does_not_shuffle_text(spark, samples):
    docs = queries.read_table(spark, samples, "documents")
    mixed = mix_documents(docs, ROUND_ROBIN_WEIGHTS)
    assert "Exchange" not in plan_of(mixed).replace("BroadcastExchange", "")
    assert_same_rows(
        mixed, apply_mix(docs, plan_mix(docs, ROUND_ROBIN_WEIGHTS)).collect()
    )


def test_empty_tables(spark):
    docs = make_documents(spark, [])
    assert (
        apply_mix(docs, plan_mix(docs, ROUND_ROBIN_WEIGHTS)).collect()
        == mix_documents(docs, ROUND_ROBIN_WEIGHTS).collect()
        == []
    )


def test_sample_data_produces_valid_plan(spark, samples):
    plan = queries.source_mix(spark, samples).collect()
    _assert_valid_plan(plan)
    assert {row.doc_id: row.size for row in plan} == {
        i: len(WORD_PATTERN.findall(t)) for i, t in load_texts(samples).items()
    }
