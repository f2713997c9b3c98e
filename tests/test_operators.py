"""Test the operators against brute-force implementations, using inputs that exercise edge cases."""

import random
import re
from itertools import accumulate, combinations, count

import pytest

from docketry.operators.graphs import connected_components, shortest_paths
from docketry.operators.ordering import add_running_totals
from docketry.operators.similarity import find_similar_words
from tests.support import brute_force, plain
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("block", ["n DIV 7", None])
def test_running_totals_across_block_boundaries(spark, settings, block):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (group, n, n % 5 - 1)
        for group, size in (("hot", 300), ("cold", 4))
        for n in range(-10, size * 3, 3)
    ]
    df = spark.createDataFrame(rows, "g STRING, n INT, v INT").repartition(3)
    expected = [
        (*row, row_number, running_total, sum(group_row[2] for group_row in group_rows))
        for group_rows in plain.group_by_key(rows, lambda row: row[0]).values()
        for row, row_number, running_total in zip(
            group_rows, count(1), accumulate(group_row[2] for group_row in group_rows)
        )
    ]
    totals_df = add_running_totals(df, ["g"], ["n"], {"place": "1", "s": "v"}, block)
    assert_same_rows(totals_df.select("g", "n", "v", "place", "s", "s_total"), expected)


def assert_size_estimates_stay_small(df, capsys):
    """Assert that the plan's size estimates stay small; growth per iteration stalls the optimiser on graphs needing many iterations."""
    df.explain("cost")
    assert not re.search(r"E\+\d{3}", capsys.readouterr().out)


def test_connected_components_on_chain_star_and_random_graphs(spark, capsys):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a INT, b INT"))
    assert_size_estimates_stay_small(components_df, capsys)
    groups = plain.group_by_key(
        components_df.collect(), lambda row: row.component
    ).values()
    assert {
        frozenset(row.node for row in group) for group in groups
    } == brute_force.components(edges)


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(n, n + 1) for n in range(40)], id="chain"),
        pytest.param(
            [(n, (n * k + 1) % 61) for n in range(61) for k in (1, 2, 5, 11)],
            id="dense",
        ),
        pytest.param([(1, 1), (2, 3), (3, 2), (2, 3)], id="loops"),
        pytest.param([], id="empty"),
    ],
)
def test_shortest_paths(spark, capsys, edges):
    paths_df = shortest_paths(spark.createDataFrame(edges, "source INT, target INT"))
    assert_size_estimates_stay_small(paths_df, capsys)
    assert_same_rows(paths_df, brute_force.shortest_paths(edges))


@pytest.mark.parametrize(
    ("max_edits", "max_bucket_words"), [(2, 1), (2, 64), (1, 2), (3, 8)]
)
def test_finds_all_similar_pairs_when_buckets_are_split(
    spark, max_edits, max_bucket_words
):
    rng = random.Random(max_edits)
    stems = {"".join(rng.choices("ABC", k=rng.randint(0, 9))) for _ in range(90)}
    words = sorted({stem + suffix for stem in stems for suffix in ("", "COMERCIOLTDA")})
    expected = [
        (a, b, distance)
        for a, b in combinations(words, 2)
        if (distance := brute_force.edit_distance(a, b)) <= max_edits
    ]
    words_df = spark.createDataFrame([(word,) for word in words], "word STRING")
    assert_same_rows(
        find_similar_words(words_df, max_edits, max_bucket_words), expected
    )


def test_similarity_search_scales_to_long_common_prefix_and_suffix(spark):
    common_text = "LOREMIPSUM" * 100
    stems = [f"{n * 7919:07d}" for n in range(100)]
    words_df = spark.createDataFrame(
        [(common_text + stem + common_text,) for stem in stems], "word STRING"
    )
    expected = [
        (a, b, distance)
        for a, b in combinations(stems, 2)
        if (distance := brute_force.edit_distance(a, b)) <= 2
    ]
    pairs_df = find_similar_words(words_df, 2).selectExpr(
        "substr(word_a, 1001, 7)", "substr(word_b, 1001, 7)", "edit_distance"
    )
    assert expected
    assert_same_rows(pairs_df, expected)
