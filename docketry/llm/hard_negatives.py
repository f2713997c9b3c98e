"""Hard negative mining for retrieval: triplets of an anchor, a positive, and a negative that scores nearly as high.

Spark performs the first level of sort-tile-recursive (STR) packing: it range-partitions the rows by label and first
coordinate into *slabs* of bounded size, so a frequent label or vector spans many slabs. Each task builds an R-tree over
one slab and queries it with a bounded group of anchors. Positives are searched for only in slabs that contain the
anchor's label, and negatives only in slabs that contain a different label.

The slabs' bounding boxes form the top level of the tree: an anchor is not sent to a slab that lies outside its score
windows. Slabs are searched in rounds of increasing size, and after each round the windows' lower bounds are raised to
the k-th best score so far.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import with_columns_once, to_columns
from docketry.llm.batches import flatten_lists
from docketry.llm.box_trees import RTree
from docketry.llm.staging import stage_table
from docketry.llm.vectors import (
    EXACT_DOUBLE_LIMIT,
    SCORE_LIMIT,
    bucket_by_dimension,
    check_overflow,
    quantize,
    is_finite,
    to_padded_matrix,
)
from docketry.operators.joins import lookup

# Add a fixed per-row overhead so that the number of rows in a slab is bounded too.
_ROW_SIZE_EXPR = "size(embedding) + 8"
_MATCH_COLUMNS = ("anchor_no", "window_no", "vec_id", "score")

# Each round multiplies the number of slabs searched by this factor.
_ROUND_GROWTH_FACTOR = 8

# Whether a slab's bounding box can contain a score in any of an anchor's windows. Bounds too large to be exact as
# doubles never prune a slab.
_CAN_MATCH_EXPR = f"""aggregate(
    transform(embedding, (x, axis) -> array(x * coalesce(get(lows, axis), 0), x * coalesce(get(highs, axis), 0))),
    struct(0D AS low, 0D AS high, 0D AS size),
    (sums, ends) -> struct(sums.low + array_min(ends) AS low, sums.high + array_max(ends) AS high,
        sums.size + abs(ends[0]) + abs(ends[1]) AS size),
    sums -> NOT sums.size < {EXACT_DOUBLE_LIMIT}D
        OR exists(windows, own -> sums.low <= own.highest AND sums.high >= own.lowest))"""


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    min_percent: int = 30,
    max_percent: int = 90,
    steps: int = 256,
    slab_values: int = 2**20,
) -> DataFrame:
    """Mine triplets by exact search as ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both inputs need ``vec_id``, ``embedding`` and ``label``; extra columns are ignored. A row's score is its inner
    product with the anchor after quantizing each component x to ``floor(steps * x)``. Rows are ranked by descending
    score, with ties broken by the smaller id. An anchor's positives are the top ``positives`` rows with the same label
    and a different id. Each is paired with the top ``negatives`` rows with other labels that score from ``min_percent``
    to ``max_percent`` of the positive's score: hard enough to learn from, but not so close as to be mislabelled
    positives. A positive that scores below 0 gets no negatives.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors are
    treated as zero-padded. Duplicate rows are ranked separately, and duplicate anchors each get their own triplets.
    Empty inputs return no rows. The job fails only if an output score overflows 64 bits.

    ``slab_values`` is the approximate number of values a task holds from each input. It does not affect the result.
    """
    if min(positives, negatives) < 1 or not 0 <= min_percent < max_percent <= 100:
        raise ValueError(
            "Ask for at least one positive and negative, and for a rising range within 0 to 100 percent"
        )
    anchors = _prepare_vectors(anchors, steps).withColumnRenamed("row_no", "anchor_no")
    index = _SlabIndex(_prepare_vectors(rows, steps), slab_values)

    unbounded_window_expr = (
        f"array(struct({-SCORE_LIMIT} AS lowest, {SCORE_LIMIT} AS highest)) AS windows"
    )
    positive_queries = lookup(anchors, index.of_labels(), ["label"]).selectExpr(
        "*", unbounded_window_expr
    )
    pairs = index.best(
        positive_queries, _WindowSearch(positives, same_label=True)
    ).filter("score >= 0")
    pairs = pairs.selectExpr(
        "anchor_no",
        "rank - 1L AS window_no",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    pairs = stage_table(pairs, "positives")

    decimal_score = "CAST(positive_score AS DECIMAL(19))"
    window_expr = f"""struct(window_no, ({min_percent} * {decimal_score} + 99) DIV 100 AS lowest,
        if(positive_score = {SCORE_LIMIT}, positive_score, {max_percent} * {decimal_score} DIV 100) AS highest)"""
    windows = pairs.groupBy("anchor_no").agg(
        F.expr(f"sort_array(collect_list({window_expr})) AS windows")
    )
    negative_queries = anchors.selectExpr(
        "*", "0 AS first_slab", f"{index.count - 1} AS last_slab"
    )
    return (
        index.best(
            negative_queries.join(windows, "anchor_no"),
            _WindowSearch(negatives, same_label=False),
        )
        .join(pairs, ["anchor_no", "window_no"])
        .join(anchors.selectExpr("anchor_no", "vec_id AS anchor_id"), "anchor_no")
        .selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            f"{check_overflow('positive_score')} AS positive_score",
            "score AS negative_score",
        )
    )


def _prepare_vectors(vectors: DataFrame, steps: int) -> DataFrame:
    """Quantize vectors, drop invalid rows and add ``row_no``, which need only be unique and is stable once staged."""
    typed = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        "CAST(label AS STRING) AS label",
        "embedding AS raw",
    )
    quantized = with_columns_once(
        typed.filter("vec_id IS NOT NULL AND label IS NOT NULL"),
        embedding=quantize("raw", steps),
    )
    valid = quantized.filter(is_finite("embedding"))
    return stage_table(
        valid.selectExpr("* EXCEPT (raw)", "monotonically_increasing_id() AS row_no"),
        "labelled-vectors",
    )


@dataclass(frozen=True)
class _WindowSearch:
    """A top-``k`` search in each of an anchor's score ``windows``, over rows with the same or a different label."""

    k: int
    same_label: bool

    def in_slab(self, anchors: pa.Table, slab: pa.Table) -> pa.Table:
        matches = [np.zeros((len(_MATCH_COLUMNS), 0), np.int64)]
        for anchor_bucket, anchor_width in bucket_by_dimension(anchors):
            for rows, row_width in bucket_by_dimension(slab.sort_by("vec_id")):
                matches.append(
                    self._in_tree(anchor_bucket, rows, min(anchor_width, row_width))
                )
        return pa.table(list(np.hstack(matches)), _MATCH_COLUMNS)

    def _in_tree(self, anchors: pa.Table, rows: pa.Table, width: int) -> np.ndarray:
        labels = rows["label"].unique()
        anchor_ids, row_ids = (table["vec_id"].to_numpy() for table in (anchors, rows))
        anchor_labels, row_labels = (
            pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
            for table in (anchors, rows)
        )

        def is_eligible(anchor_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
            labels_match = anchor_labels[anchor_idx, None] == row_labels[row_idx]
            return (
                labels_match & (anchor_ids[anchor_idx, None] != row_ids[row_idx])
                if self.same_label
                else ~labels_match
            )

        tree, (lower, upper) = RTree(to_padded_matrix(rows, width)), _get_window_bounds(
            anchors
        )
        flat_idx, row_idx, scores = tree.search(
            to_padded_matrix(anchors, width), lower, upper, self.k, is_eligible
        )
        anchor_idx, window_idx = np.divmod(flat_idx, lower.shape[1])
        return np.stack(
            [
                anchors["anchor_no"].to_numpy()[anchor_idx],
                window_idx,
                row_ids[row_idx],
                scores,
            ]
        )


def _get_window_bounds(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of lower and upper score bounds, one row per anchor, padded with empty windows."""
    offsets, windows = flatten_lists(anchors["windows"].combine_chunks())
    has_window = np.arange(np.diff(offsets).max()) < np.diff(offsets)[:, None]
    lower = np.full(has_window.shape, SCORE_LIMIT)
    upper = np.full(has_window.shape, -SCORE_LIMIT)
    lower[has_window], upper[has_window] = (
        windows.field(bound).to_numpy() for bound in ("lowest", "highest")
    )
    return lower, upper


class _SlabIndex:
    """Rows range-partitioned into at most ``count`` slabs and staged in shared storage with their bounding boxes."""

    def __init__(self, rows: DataFrame, slab_values: int):
        self._slab_values = slab_values
        self.count = math.ceil(
            (rows.agg(F.sum(F.expr(_ROW_SIZE_EXPR))).first()[0] or 1) / slab_values
        )
        partitioned = rows.repartitionByRange(
            self.count, *to_columns("label", "get(embedding, 0)", "row_no")
        )
        self._rows = stage_table(
            partitioned.selectExpr("* EXCEPT (row_no)", "spark_partition_id() AS slab"),
            "slabs",
        )
        self._boxes = stage_table(_boxes(self._rows), "slab-boxes")

    def of_labels(self) -> DataFrame:
        return self._rows.groupBy("label").agg(
            *to_columns("min(slab) AS first_slab", "max(slab) AS last_slab")
        )

    def best(self, anchors: DataFrame, search: _WindowSearch) -> DataFrame:
        """Search each anchor's ``first_slab`` to ``last_slab`` and return the top k per window with their ``rank``."""
        stride = 1
        while stride * _ROUND_GROWTH_FACTOR < self.count:
            stride *= _ROUND_GROWTH_FACTOR
        top_k = _select_top_k(
            self._searched(self._visits(anchors, search, stride), search), search.k
        )
        while stride > 1:
            top_k = stage_table(top_k, "best-so-far")
            is_unsearched = f"(slab - first_slab) % {stride} > 0"
            stride //= _ROUND_GROWTH_FACTOR
            probes = self._visits(
                _with_floors(anchors, top_k.filter(f"rank = {search.k}")),
                search,
                stride,
            )
            top_k = _select_top_k(
                self._searched(probes.filter(is_unsearched), search).union(
                    top_k.select(*_MATCH_COLUMNS)
                ),
                search.k,
            )
        return top_k

    def _visits(
        self, anchors: DataFrame, search: _WindowSearch, stride: int
    ) -> DataFrame:
        """Pair each anchor with every ``stride``-th slab in its range, pruning slabs that cannot contain a match."""
        probes = anchors.selectExpr(
            "*", f"explode(sequence(first_slab, last_slab, {stride})) AS slab"
        )
        label_filter = "true" if search.same_label else "NOT only_label <=> label"
        return (
            lookup(probes, self._boxes, ["slab"])
            .filter(f"{label_filter} AND {_CAN_MATCH_EXPR}")
            .select(probes.columns)
        )

    def _searched(self, probes: DataFrame, search: _WindowSearch) -> DataFrame:
        group_counts = probes.groupBy("slab").agg(
            F.expr(f"ceil(sum({_ROW_SIZE_EXPR}) / {self._slab_values}) AS groups")
        )
        group_counts = stage_table(group_counts, "anchor-groups")
        salted_probes = lookup(probes, group_counts, ["slab"]).selectExpr(
            "*", "pmod(xxhash64(anchor_no), groups) AS group_no"
        )
        replicated_rows = lookup(self._rows, group_counts, ["slab"]).selectExpr(
            "*", "explode(sequence(0L, groups - 1)) AS group_no"
        )
        return (
            salted_probes.groupBy("slab", "group_no")
            .cogroup(replicated_rows.drop("groups").groupBy("slab", "group_no"))
            .applyInArrow(
                lambda left, right: search.in_slab(left, right),
                ", ".join(f"{c} BIGINT" for c in _MATCH_COLUMNS),
            )
        )


def _boxes(rows: DataFrame) -> DataFrame:
    """Compute each slab's per-axis ``lows`` and ``highs``, and its ``only_label`` (null if it has several labels)."""
    # Append a zero so that every row has a first axis. If some rows lack an axis, its bounds must include their zero
    # padding.
    coordinates = rows.selectExpr(
        "slab", "posexplode(array_append(embedding, 0D)) AS (axis, x)"
    )
    per_axis = coordinates.groupBy("slab", "axis").agg(
        *to_columns("min(x) AS low", "max(x) AS high", "count(*) AS holders")
    )
    boxes = per_axis.groupBy("slab").agg(
        F.expr("sort_array(collect_list(struct(axis, low, high, holders))) AS sides")
    )
    labels = rows.select("slab", "label").distinct().groupBy("slab")
    return boxes.join(
        labels.agg(F.expr("if(count(*) = 1, min(label), NULL) AS only_label")), "slab"
    ).selectExpr(
        "slab",
        "only_label",
        "transform(sides, side -> if(side.holders < sides[0].holders, least(side.low, 0), side.low)) AS lows",
        "transform(sides, side -> if(side.holders < sides[0].holders, greatest(side.high, 0), side.high)) AS highs",
    )


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY anchor_no, window_no ORDER BY score DESC, vec_id) AS rank"
    return found.selectExpr("*", rank_expr).filter(f"rank <= {k}")


def _with_floors(anchors: DataFrame, kth_matches: DataFrame) -> DataFrame:
    """Raise each full window's lower bound to its k-th best score, inclusive because a smaller id can win the tie."""
    lower_bounds = kth_matches.groupBy("anchor_no").agg(
        F.expr("map_from_entries(collect_list((window_no, score))) floors")
    )
    window_expr = "struct(greatest(own.lowest, try_element_at(floors, number)) AS lowest, own.highest AS highest)"
    return anchors.join(lower_bounds, "anchor_no", "left").selectExpr(
        "* EXCEPT (windows, floors)",
        f"transform(windows, (own, number) -> {window_expr}) AS windows",
    )
