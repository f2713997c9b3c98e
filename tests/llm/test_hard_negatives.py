"""Tests for hard negative mining, checked against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from docketry.llm import hard_negatives
from docketry.llm.box_trees import RTree
from docketry.llm.hard_negatives import mine_hard_negatives
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows


def _expected_triples(anchors, rows, max_positives=5, max_negatives=10, steps=256):
    def quantized_dot(left, right):
        return sum(
            math.floor(steps * x) * math.floor(steps * y) for x, y in zip(left, right)
        )

    for anchor_id, anchor, anchor_label in anchors:
        ranked = sorted(
            (-quantized_dot(anchor, vector), vec_id, label)
            for vec_id, vector, label in rows
        )
        positives = [
            (vec_id, -sort_key)
            for sort_key, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -sort_key)
            for sort_key, vec_id, label in ranked
            if label != anchor_label
        ]
        for positive_id, pos_score in positives[:max_positives]:
            hardest = [
                neg
                for neg in negatives
                if 30 * pos_score <= 100 * neg[1] <= 90 * pos_score
            ][:max_negatives]
            yield from (
                (anchor_id, positive_id, rank, i, pos_score, neg_score)
                for rank, (i, neg_score) in enumerate(hardest, 1)
            )


def _vectors(spark, rows):
    float_rows = [
        (i, vector and [None if x is None else float(x) for x in vector], label)
        for i, vector, label in rows
    ]
    return spark.createDataFrame(
        float_rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
    )


def test_matches_brute_force_across_partitions_with_skew_and_ties(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 4))
    labels = np.maximum(rng.integers(-4, 5, 900), 0)
    points[300:600], points[0] = points[7], 0
    rows = list(zip(rng.permutation(900).tolist(), points.tolist(), labels.tolist()))
    result = mine_hard_negatives(
        _vectors(spark, rows[::4]),
        _vectors(spark, rows),
        3,
        4,
        steps=2,
        slab_values=2000,
    )
    assert_same_rows(result, _expected_triples(rows[::4], rows, 3, 4, steps=2))


def test_prunes_partitions_and_lower_bounds_halve_second_pass(spark, monkeypatch):
    rng = np.random.default_rng(2)
    angles = np.linspace(0, 2 * math.pi, 30, endpoint=False)
    labels = np.arange(3000) % 30
    points = np.column_stack([np.cos(angles), np.sin(angles)])[labels] + rng.normal(
        0, 0.02, (3000, 2)
    )
    rows = list(zip(range(3000), points.tolist(), labels.tolist()))
    pass_counts = []
    original_search = hard_negatives._SlabIndex._searched

    def search_spy(index, visits, search):
        result = original_search(index, visits, search)
        if not search.same_label:
            pass_counts.append((visits.count(), result.count()))
        return result

    def measure_passes():
        pass_counts.clear()
        result = mine_hard_negatives(
            _vectors(spark, rows[:30]), _vectors(spark, rows), 2, 3, slab_values=500
        )
        assert_same_rows(result, _expected_triples(rows[:30], rows, 2, 3))
        return np.array(pass_counts)

    monkeypatch.setattr(hard_negatives._SlabIndex, "_searched", search_spy)
    first_pass, second_pass = measure_passes()
    monkeypatch.setattr(
        hard_negatives, "_with_floors", lambda anchors, cutoffs: anchors
    )
    _, second_pass_without_bounds = measure_passes()
    assert first_pass[0] + second_pass[0] < 30 * 60 / 4
    assert (second_pass < second_pass_without_bounds / 2).all()


def test_bounding_box_includes_zero_padding_of_shorter_vectors(spark):
    rows = [(1, [1, 1], 0), (2, [50, 50], 0), (3, [60], 1), (4, [60, 900], 1)]
    result = mine_hard_negatives(
        _vectors(spark, rows[:1]), _vectors(spark, rows[1:]), steps=1
    )
    assert_same_rows(result, [(1, 2, 1, 3, 100, 60)])


def test_bounding_box_outside_int64_range_is_not_pruned():
    int64_max = np.array([2**63 - 1])
    for sign in (1, -1):
        tree = RTree(np.array([[sign * 1e30]]))
        result = tree.search(
            np.ones((1, 1)),
            -int64_max,
            int64_max,
            1,
            lambda probe_ids, rows: np.ones((1, 1), bool),
        )
        assert list(zip(*result)) == [(0, 0, sign * int64_max[0])]


def test_score_window_bounds_are_inclusive(spark):
    rows = [
        (1, [1], 0),
        (2, [100], 0),
        *((score, [score], 1) for score in (29, 30, 90, 91)),
    ]
    result = mine_hard_negatives(
        _vectors(spark, rows[:1]), _vectors(spark, rows), steps=1
    )
    assert_same_rows(result, [(1, 2, 1, 90, 100, 90), (1, 2, 2, 30, 100, 30)])


def test_handles_edge_cases_duplicates_and_column_conflicts(spark):
    valid = [
        *[(1, [1, 1], 0), (2, [1, 0.9], 0), (3, [0.5, 0.5], 1)] * 2,
        (4, [], 0),
        (5, [0, 0], 1),
        (6, [-1, -1], 0),
    ]
    valid += [
        (7, [-0.5, -0.5], 1),
        (8, [0.7] * 50_000, 2),
        (9, [0.001] * 50_000, 2),
        (10, [0.8], -1),
    ]
    invalid = [
        (None, [1, 1], 0),
        (11, None, 0),
        (12, [1, None], 0),
        (13, [math.nan], 0),
        (14, [-math.inf], 1),
    ]
    vectors = with_conflicting_columns(
        _vectors(spark, [*valid, *invalid, (15, [0.6, 0.6], None)]),
        "slab",
        "score",
        "row_no",
    )
    assert_same_rows(
        mine_hard_negatives(vectors, vectors), _expected_triples(valid, valid)
    )


def test_empty_tables(spark):
    non_empty_df = _vectors(spark, [(1, [1], 0)])
    empty_df = _vectors(spark, [])
    assert (
        mine_hard_negatives(non_empty_df, empty_df).collect()
        == mine_hard_negatives(empty_df, non_empty_df).collect()
        == []
    )


def test_large_scores_are_exact_and_overflow_raises_only_if_returned(spark):
    int32_max = 2**31 - 1
    rows = [
        (1, [int32_max, 1], 0),
        (2, [int32_max, 3], 0),
        (3, [int32_max // 2, 1], 1),
        (4, [int32_max // 2, 2], 1),
    ]
    rows += [(5, [3e38, 0], 1), (6, [-3e38, 0], 0), (7, [1e38, 0], 2)]
    result = mine_hard_negatives(
        _vectors(spark, rows[:1]), _vectors(spark, rows), steps=1
    )
    assert (
        sorted(result.collect())
        == list(_expected_triples(rows[:1], rows, steps=1))
        != []
    )
    with pytest.raises(SparkRuntimeException, match="64 bits"):
        mine_hard_negatives(
            _vectors(spark, rows[2:3]), _vectors(spark, rows), steps=1
        ).collect()


@pytest.mark.parametrize("window", [(-(10**12), 10**12), (2000, 6000)])
def test_rtree_prunes_most_pairs_and_matches_brute_force(window):
    points = np.random.default_rng(1).normal(scale=100, size=(20_000, 3)).round()
    probes = points[:40]
    tree = RTree(points, leaf_size=16, fanout=4)
    min_scores, max_scores = (np.full(len(probes), bound) for bound in window)
    result = tree.search(
        probes,
        min_scores,
        max_scores,
        5,
        lambda probe_ids, rows: (probe_ids[:, None] + rows) % 3 > 0,
    )
    expected = []
    for probe_id, scores in enumerate((probes @ points.T).tolist()):
        in_window = [
            (-score, row)
            for row, score in enumerate(scores)
            if window[0] <= score <= window[1]
        ]
        expected += [
            (probe_id, row, -sort_key)
            for sort_key, row in sorted(in_window)
            if (probe_id + row) % 3
        ][:5]
    assert list(zip(*result)) == expected
    assert tree.pairs_scored < len(probes) * len(points) / 4
