"""Exact top-k inner product search with norm and partial-sum pruning (Teflioudi et al., 2015; Li et al., 2017).

Candidates are range-partitioned into blocks by descending norm, and the blocks are searched in rounds (waves) of
increasing size. Each query tracks its k-th best score across rounds and is pruned once no remaining candidate has a
large enough norm to reach it. Within a round, each task scores a bounded group of queries against one block; see
:mod:`docketry.llm.partial_sums`.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from docketry.functions.sql import with_columns_once
from docketry.llm.partial_sums import (
    MIN_ENERGY,
    MAX_ROTATED_DIMS,
    EPSILON,
    TopKScanner,
    fit_rotation,
)
from docketry.llm.rows import bounded_sample, deterministic_uniform
from docketry.llm.staging import stage_table
from docketry.llm.vectors import SCORE_LIMIT, check_overflow, quantize, is_finite
from docketry.workspace import IterationTable

_ROUND_GROWTH_FACTOR = 4


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_values: int = 2**20,
    sample_rows: int = 2048,
    steps: int | None = None,
) -> DataFrame:
    """Return up to ``k`` top candidates for each query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact integers if both inputs
    are integral or ``steps`` is given, and doubles otherwise. Ties are broken by the smaller id, and candidates with
    the same id as the query are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors may have any magnitude
    and dimension: shorter ones are treated as zero-padded, and the job fails only if a returned score overflows 64
    bits. Duplicate candidates are ranked separately, and duplicate queries each get their own results. Empty input
    yields empty output.

    Args:
        block_values: approximate number of vector components a task holds from each input.
        sample_rows: number of candidates used to fit the rotation. Like ``block_values``, it does not affect results.
        steps: if given, each component x is first quantized to ``floor(steps * x)``.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    has_integer_scores = is_integral or steps is not None
    embedding_expr = (
        quantize("raw", steps)
        if steps
        else f"CAST(raw AS ARRAY<{'BIGINT' if is_integral else 'DOUBLE'}>)"
    )
    queries = _add_row_ids(_prepare_vectors(queries, embedding_expr))
    candidates = _add_row_ids(
        _limit_duplicate_vectors(_prepare_vectors(candidates, embedding_expr), k)
    )

    truncated_df = candidates.selectExpr(
        "vec_id", "row_no", f"slice(embedding, 1, {MAX_ROTATED_DIMS}) AS embedding"
    )
    rotation = fit_rotation(
        bounded_sample(
            truncated_df, sample_rows, deterministic_uniform("vec_id", "row_no")
        ).toArrow()
    )
    scanner = TopKScanner(rotation, k, has_integer_scores)

    def estimate_num_partitions(vectors: DataFrame) -> int:
        # Add a fixed per-row overhead to the rotated components, which also bounds the row count per partition.
        (total_size,) = vectors.selectExpr(
            f"sum(greatest(size(embedding), {len(rotation)}) + 8)"
        ).first()
        return math.ceil((total_size or 0) / block_values)

    num_blocks = max(estimate_num_partitions(candidates), 1)
    partitioned_df = candidates.repartitionByRange(
        num_blocks, F.desc("length"), "vec_id", "row_no"
    )
    blocks = stage_table(
        partitioned_df.withColumn("block", F.spark_partition_id()), "vector-blocks"
    )

    match_schema = f"row_no BIGINT, query_id BIGINT, vec_id BIGINT, score {'BIGINT' if has_integer_scores else 'DOUBLE'}"
    rank_expr = (
        "row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id) AS rank"
    )
    top_k_df = queries.sparkSession.createDataFrame(
        [], f"{match_schema}, rank INT"
    ).limit(0)
    top_k_table = IterationTable("best-matches")
    wave = range(1)
    while wave and (
        max_norm := blocks.filter(f"block >= {wave.start}")
        .agg(F.max("length"))
        .first()[0]
    ):
        active_queries = _prune_queries(
            queries, top_k_df.filter(f"rank = {k}"), max_norm
        )
        if not (num_groups := estimate_num_partitions(active_queries)):
            break
        new_matches = _search_wave(
            active_queries, num_groups, blocks, wave, scanner, match_schema
        )
        top_k_df = top_k_table.replace(
            top_k_df.drop("rank")
            .union(new_matches)
            .selectExpr("*", rank_expr)
            .filter(f"rank <= {k}")
        )
        wave = range(
            wave.stop, min(wave.stop + _ROUND_GROWTH_FACTOR * len(wave), num_blocks)
        )
    score_limit = SCORE_LIMIT if has_integer_scores else "double('infinity')"
    return top_k_df.selectExpr(
        "query_id", "rank", "vec_id", f"{check_overflow('score', score_limit)} AS score"
    )


def _prepare_vectors(vectors: DataFrame, embedding_expr: str) -> DataFrame:
    """Convert the embeddings, drop invalid rows and add each vector's L2 norm as ``length``."""
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "embedding AS raw"
    ).filter("vec_id IS NOT NULL")
    norm_expr = f"sqrt(aggregate(embedding, {MIN_ENERGY}D, (total, x) -> total + CAST(x AS DOUBLE) * x)) AS length"
    valid_df = with_columns_once(typed_df, embedding=embedding_expr).filter(
        is_finite("CAST(embedding AS ARRAY<DOUBLE>)")
    )
    return valid_df.selectExpr("vec_id", "embedding", norm_expr)


def _add_row_ids(vectors: DataFrame) -> DataFrame:
    """Add a ``row_no`` id. The ids only need to be unique, and staging the table makes them stable."""
    return stage_table(
        vectors.selectExpr("*", "monotonically_increasing_id() AS row_no"), "vectors"
    )


def _limit_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector, and at most k copies of each row.

    Identical vectors tie for every query, so only the k smallest ids can rank, plus one in case the query's own id is
    excluded. Spark applies both limits within each task before the shuffle, so duplicates never pile up in one task.
    """
    duplicate_rank = (
        "row_number() OVER (PARTITION BY embedding, vec_id ORDER BY length) AS repeat"
    )
    id_rank = "dense_rank() OVER (PARTITION BY embedding ORDER BY vec_id) AS place"
    ranked_df = (
        candidates.selectExpr("*", duplicate_rank)
        .filter(f"repeat <= {k}")
        .selectExpr("*", id_rank)
    )
    return ranked_df.filter(f"place <= {k + 1}").drop("repeat", "place")


def _prune_queries(
    queries: DataFrame, kth_best: DataFrame, max_norm: float
) -> DataFrame:
    """Keep queries whose ``floor``, the current k-th best score, is reachable by a candidate of norm ``max_norm``."""
    thresholds_df = queries.join(
        kth_best.select("row_no", "score"), "row_no", "left"
    ).selectExpr(
        "* EXCEPT (score)",
        "coalesce(CAST(score AS DOUBLE), double('-infinity')) AS floor",
    )
    return thresholds_df.filter(
        F.col("length") * (max_norm * (1 + EPSILON)) >= F.col("floor")
    )


def _search_wave(
    queries: DataFrame,
    groups: int,
    blocks: DataFrame,
    wave: range,
    scanner: TopKScanner,
    found: str,
) -> DataFrame:
    replicated_queries = queries.selectExpr(
        "*",
        f"pmod(hash(row_no), {groups}) AS group_no",
        f"explode(sequence({wave[0]}, {wave[-1]})) AS block",
    )
    replicated_candidates = blocks.filter(
        f"block BETWEEN {wave[0]} AND {wave[-1]}"
    ).selectExpr(
        "vec_id",
        "embedding",
        "block",
        f"explode(sequence(0, {groups - 1})) AS group_no",
    )
    cogrouped = replicated_queries.groupBy("group_no", "block").cogroup(
        replicated_candidates.groupBy("group_no", "block")
    )
    return cogrouped.applyInArrow(lambda left, right: scanner.best(left, right), found)
