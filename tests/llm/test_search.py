"""Tests for top-k inner product search against brute-force pairwise scoring."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from docketry.llm import cross_checks, queries, search
from docketry.llm.partial_sums import TopKScanner, fit_rotation
from docketry.llm.search import top_inner_products
from tests.llm.support import query_duckdb, with_conflicting_columns
from tests.support.compare import assert_same_rows


def _expected_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), i)
            for i, vector in candidate_rows
            if i != query_id
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return results


def _vectors(spark, rows, element_type="BIGINT"):
    return spark.createDataFrame(
        rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    )


@pytest.mark.parametrize("kind", ["BIGINT", "DOUBLE"])
def test_pruning_across_many_blocks_returns_exact_results(spark, kind):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(700, 12))
        * np.geomspace(20, 1, 12)
        * rng.lognormal(size=(700, 1))
    )
    matrix[100:330], matrix[0] = matrix[99], 0
    rows = list(
        enumerate(
            (matrix.astype(int) if kind == "BIGINT" else matrix.round() / 4).tolist()
        )
    )
    top_k_df = top_inner_products(
        _vectors(spark, rows[::5], kind),
        _vectors(spark, rows, kind),
        7,
        1200,
        sample_rows=30,
    )
    assert_same_rows(top_k_df, _expected_top_k(rows[::5], rows, 7))


def test_handles_edge_case_and_duplicate_rows(spark):
    valid_rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, []),
        (3, [-1, -1, 5]),
        (4, [2**30 + 1]),
        (5, [2**30 + 3]),
        (6, [1, 2]),
    ]
    vectors_df = _vectors(
        spark,
        [
            *valid_rows,
            (None, [9, 9]),
            (7, None),
            (8, [1, None]),
            large_norm_row := (9, [0, 2**60 + 1]),
        ],
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "length", "block", "score", "row_no"
    )
    assert_same_rows(
        top_inner_products(vectors_df.limit(10), vectors_df, 20),
        _expected_top_k(valid_rows, [*valid_rows, large_norm_row], 20),
    )


def test_queries_terminate_early_as_candidate_norms_decrease(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 4)) * rng.lognormal(5, 1, (2000, 1))
    rows = list(enumerate(points.astype(int).tolist()))
    scan_counts = []
    original_search_wave = search._search_wave

    def spy_search_wave(active_queries_df, groups, blocks, wave, *args):
        scan_counts.append(active_queries_df.count() * len(wave))
        return original_search_wave(active_queries_df, groups, blocks, wave, *args)

    monkeypatch.setattr(search, "_search_wave", spy_search_wave)
    top_k_df = top_inner_products(
        _vectors(spark, rows[:50]), _vectors(spark, rows), 3, block_values=300
    )
    assert_same_rows(top_k_df, _expected_top_k(rows[:50], rows, 3))
    assert sum(scan_counts) < 50 * 80 / 8


@pytest.mark.parametrize(("spread", "most_arithmetic"), [(1, 0.9), (100, 0.35)])
def test_partial_sums_reduce_multiplications_even_with_equal_norms(
    spread, most_arithmetic
):
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.random((64, 64))).Q
    ids = range(8000)
    points = rng.normal(size=(len(ids), 64)) * np.geomspace(spread, 1, 64) @ axes
    points = np.floor(64 * points / np.linalg.norm(points, axis=1, keepdims=True))
    table = pa.table(
        {
            "row_no": ids,
            "vec_id": ids,
            "embedding": list(points),
            "floor": [-math.inf] * len(ids),
        }
    )
    scanner = TopKScanner(fit_rotation(table[:1000]), 10, are_whole=True)
    top_k = scanner.best(table[:200], table)

    scores = points[:200] @ points.T
    np.fill_diagonal(scores, -math.inf)
    assert (
        top_k["vec_id"].to_pylist()
        == np.argsort(-scores, kind="stable")[:, :10].ravel().tolist()
    )
    assert top_k["score"].to_pylist() == (-np.sort(-scores)[:, :10]).ravel().tolist()
    assert scanner.multiplications < most_arithmetic * scores.size * 64


def test_high_dimensional_vectors_are_fully_scored_without_growing_rotation_matrix(
    spark,
):
    rng = np.random.default_rng(3)
    rows = [
        (i, rng.integers(-9, 9, 50_000 if i < 2 else 8).tolist()) for i in range(300)
    ]
    queries_df = _vectors(spark, rows[:5])
    candidates_df = _vectors(spark, rows)
    tracemalloc.start()
    top_k_df = top_inner_products(queries_df, candidates_df, 300)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert_same_rows(top_k_df, _expected_top_k(rows[:5], rows, 300))
    assert peak_bytes < 10 * 2**20


def test_handles_doubles_whose_squares_overflow_or_underflow(spark):
    query_rows = [(1, [1e200, 0.0]), (2, [0.0, 1e-200])]
    rows = [(3, [1e-200, 1.0]), (4, [2e-200, 0.0]), (5, [0.0, 1e200])]
    top_k_df = top_inner_products(
        _vectors(spark, query_rows, "DOUBLE"),
        _vectors(spark, rows, "DOUBLE"),
        1,
        block_values=10,
    )
    assert_same_rows(top_k_df, _expected_top_k(query_rows, rows, 1))


def test_duplicate_self_matches_do_not_count_toward_top_k(spark):
    rows = [(vec_id, [3, 4]) for vec_id in [1] * 50 + [2] * 2 + list(range(3, 50))]
    query_rows = [(1, [3, 4]), (2, [3, 4]), (60, [1, 0])]
    assert_same_rows(
        top_inner_products(_vectors(spark, query_rows), _vectors(spark, rows), 4),
        _expected_top_k(query_rows, rows, 4),
    )


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single_row_df = _vectors(spark, [(1, [1])])
    empty_df = _vectors(spark, [])
    assert all(
        top_inner_products(*inputs, 3).collect() == []
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    )


def _query_nearest_embeddings(spark, data_dir, embeddings):
    table = {
        "vec_id": list(embeddings),
        "embedding": pa.array(embeddings.values(), pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(table), data_dir / "embeddings.parquet")
    return queries.nearest_embeddings(spark, str(data_dir)).collect()


def test_floors_components_and_excludes_non_finite_vectors(spark, tmp_path):
    embeddings = {
        0: [0.5, -0.001],
        1: [1.0, 1.0],
        2: [math.nan, 0],
        3: [-math.inf, 0],
        4: [None, 0],
        20: None,
    }
    assert _query_nearest_embeddings(spark, tmp_path, embeddings) == [
        (0, 1, 1, 32 * 64 - 64)
    ]


def test_large_norm_vectors_are_included_and_raise_only_if_a_top_k_score_overflows(
    spark, tmp_path
):
    embeddings = {
        0: [1, 0],
        1: [0.5, 0],
        2: [4e7, 0],
        20: [0, 4e7],
        21: [0, 0, 2.0**127],
    }
    quantized = [(i, [int(64 * x) for x in vector]) for i, vector in embeddings.items()]
    assert sorted(
        _query_nearest_embeddings(spark, tmp_path, embeddings)
    ) == _expected_top_k([quantized[0], quantized[3]], quantized, 20)
    assert (
        len(
            _query_nearest_embeddings(
                spark,
                tmp_path,
                {0: [1], 21: [-3e38]} | dict.fromkeys(range(101, 141, 2), [1]),
            )
        )
        == 20
    )
    with pytest.raises(SparkRuntimeException, match="64 bits"):
        _query_nearest_embeddings(spark, tmp_path, {0: [1], 1: [3e38]})


def test_sample_data_matches_brute_force_sql(spark, samples):
    assert_same_rows(
        queries.nearest_embeddings(spark, samples),
        query_duckdb(samples, cross_checks.NEAREST_EMBEDDINGS_SQL),
    )
