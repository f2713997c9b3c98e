"""Deduplicate passages across documents using a distributed sparse suffix array.

The array is partitioned by anchor, the hash of a suffix's leading words. Anchors are counted first, so only suffixes
whose anchor occurs in at least two documents are built and sorted, and the remaining documents are not shuffled.
See :mod:`docketry.llm.suffixes`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import to_columns
from docketry.llm.batches import map_groups, sliced_udf
from docketry.llm.rows import pack_rows, build_row_key, unpack_rows, sanitize_utf8
from docketry.llm.sieves import split_by_bloom_filter
from docketry.llm.staging import stage_table
from docketry.llm.suffixes import (
    ANCHORS,
    SPAN_REMOVAL_TYPE,
    MATCH_SCHEMA,
    SUFFIX_SCHEMA,
    SparseSuffixArray,
    cut_matches,
)
from docketry.operators.joins import lookup

_TEXT_EXPR = sanitize_utf8("row.text")
_NO_REMOVAL_EXPRS = (
    "0L AS n_repeated_words",
    "0L AS n_removed_words",
    "array() AS removed_spans",
)


def remove_repeated_passages(
    docs: DataFrame,
    suffix_array: SparseSuffixArray = SparseSuffixArray(),
    max_group_size: int = 1024,
) -> DataFrame:
    """Remove from each ``text`` any passage of at least ``suffix_array.min_words`` words found in an earlier document.

    Words are split on ASCII whitespace and compared by hash without normalization; whitespace differences are ignored.
    Documents are ordered by id, nulls last, with ties broken by text hash. The earliest document keeps the passage,
    and passages repeated only within one document are kept. Every input row is returned, with these added columns:

    * ``n_repeated_words`` and ``has_repeats``: the number of words in passages shared with any other document, and
      whether there are any;
    * ``n_removed_words`` and ``removed_spans``: spans are end-exclusive code point offsets into the original text.

    Null, empty and short texts are unchanged, and long texts are searched in full. Rows with the same id and text are
    treated as one document: they get the same result and do not match each other. Empty input yields empty output.

    To handle skew, suffixes of an anchor that occurs more than ``max_group_size`` times are grouped by full window
    instead, so they can be spread across any number of tasks. This does not affect the result.
    """
    if not 0 < suffix_array.anchor_words <= suffix_array.min_words:
        raise ValueError("An anchor must have at least one word and fit into a passage")
    keyed_df = pack_rows(docs, key=build_row_key(docs.select("doc_id", "text")))
    shared_anchors = stage_table(
        _find_shared_anchors(keyed_df, suffix_array, max_group_size), "shared-anchors"
    )
    candidates_df, _ = split_by_bloom_filter(keyed_df, shared_anchors, "key")
    suffixes = lookup(candidates_df, shared_anchors, ["key"]).select(
        "key", F.expr(_TEXT_EXPR), "shared", "crowded"
    )
    suffixes = suffixes.toDF("key", "text", "shared", "crowded").mapInArrow(
        suffix_array.suffixes, SUFFIX_SCHEMA
    )
    matches = map_groups(
        suffixes,
        "anchor",
        suffix_array.matches,
        MATCH_SCHEMA,
        order=["key"],
        cut_above=max_group_size,
    )
    matches = matches.groupBy("key").agg(
        F.expr("collect_set(struct(start, end, is_later)) AS matches")
    )

    matches = stage_table(matches, "repeated-passages")
    candidates_df, unmatched_df = split_by_bloom_filter(keyed_df, matches, "key")
    removal_col = sliced_udf(cut_matches, SPAN_REMOVAL_TYPE)(
        F.expr(f"if(matches IS NULL, '', {_TEXT_EXPR})"), "matches"
    )
    result_df = (
        lookup(candidates_df, matches, ["key"], "left")
        .withColumn("cut", removal_col)
        .selectExpr(
            "row",
            "if(cut.n_removed_words = 0, row.text, cut.text) AS text",
            "matches IS NOT NULL AS has_repeats",
            "cut.* EXCEPT (text)",
        )
        .unionByName(
            unmatched_df.selectExpr(
                "row", "row.text", "false AS has_repeats", *_NO_REMOVAL_EXPRS
            )
        )
    )
    return unpack_rows(result_df, *result_df.columns[1:])


def _find_shared_anchors(
    keyed_df: DataFrame, suffix_array: SparseSuffixArray, max_group_size: int
) -> DataFrame:
    """Collect each document's anchors that also occur in another document.

    Hot anchors, with more than ``max_group_size`` occurrences, go in ``crowded`` and the rest in ``shared``.
    """
    anchors_udf = sliced_udf(suffix_array.anchors, ANCHORS)
    anchors_by_doc = stage_table(
        keyed_df.select("key", anchors_udf(F.expr(_TEXT_EXPR)).alias("all")), "anchors"
    )
    anchors = anchors_by_doc.selectExpr("key", "inline(all)")
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            *to_columns(
                "count(*) AS documents",
                f"sum(occurrences) > {max_group_size} AS is_crowded",
            )
        )
        .filter("documents > 1")
    )
    return (
        lookup(anchors, shared_anchors, ["anchor"])
        .groupBy("key")
        .agg(
            F.expr("collect_set(anchor) FILTER (WHERE NOT is_crowded) AS shared"),
            F.expr("collect_set(anchor) FILTER (WHERE is_crowded) AS crowded"),
        )
    )
