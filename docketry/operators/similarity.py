"""Exact similarity self-join of words on edit distance.

If a word is split into k + 1 segments, any word within k edits of it contains one of those segments unchanged and at
nearly the same position (Li, Deng, Wang and Feng, 2011). Words are indexed in one bucket per segment and probed by
words of equal or greater length. A common segment, such as a company suffix, would produce a quadratic number of
pairs in its bucket. Oversized buckets are neither joined directly nor truncated: the shared segment is removed from
their words, and the remainders are split recursively by the same rule until every bucket is small.
"""

from functools import reduce

from pyspark.sql import DataFrame

from docketry.functions.sql import to_columns
from docketry.operators.joins import lookup
from docketry.workspace import materialize

MAX_BUCKET_WORDS = 64


def find_similar_words(
    words: DataFrame, max_edits: int, max_bucket_words: int = MAX_BUCKET_WORDS
) -> DataFrame:
    """Return all pairs of distinct ``word`` values within ``max_edits``: ``word_a < word_b`` and ``edit_distance``."""
    # An entry is a word in one bucket, on either the index side (``is_filed``) or the probe side. ``rest`` is the word
    # without the segments that define the bucket, and ``filed_length`` is the length of the bucket's indexed remainders.
    surplus_expr = f"explode(sequence(-1, least({max_edits}, length(word)))) AS surplus"
    to_split = words.selectExpr("word", surplus_expr).selectExpr(
        "word",
        "surplus < 0 AS is_filed",
        "xxhash64(length(word) - greatest(surplus, 0)) AS bucket",
        "length(word) - greatest(surplus, 0) AS filed_length",
        "word AS rest",
    )
    small_bucket_dfs = []
    while True:
        entries = _split_into_segments(to_split, max_edits)
        # Spark greatly underestimates the number of entries from the input words, so neither side may be broadcast.
        buckets = _candidate_buckets(entries, max_edits, max_bucket_words).hint("merge")
        entries = materialize(
            lookup(entries.drop("head", "tail"), buckets, ["bucket"]), "word-buckets"
        )
        small_bucket_dfs.append(entries.filter("NOT is_crowded"))
        oversized_df = entries.filter("is_crowded")
        if oversized_df.isEmpty():
            return _verify_candidate_pairs(
                reduce(DataFrame.union, small_bucket_dfs), max_edits
            )
        to_split = oversized_df.distinct()


def _split_into_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    num_segments = max_edits + 1
    # Some unchanged segment i has at most i edits before it and at most max_edits - i after it, which bounds its shift.
    length_diff = "length(rest) - filed_length"
    shifts = f"sequence(greatest(-i, {length_diff} - ({max_edits} - i)), least(i, {length_diff} + ({max_edits} - i)))"
    return (
        entries.selectExpr("*", f"explode(sequence(0, {max_edits})) AS i")
        .selectExpr("*", f"explode(if(is_filed, array(0), {shifts})) AS shift")
        .selectExpr(
            "*",
            f"CAST(filed_length * i DIV {num_segments} AS INT) + shift AS start",
            f"CAST(filed_length * (i + 1) DIV {num_segments} - filed_length * i DIV {num_segments} AS INT) AS span",
        )
        .selectExpr(
            "word",
            "is_filed",
            "xxhash64(bucket, i, substr(rest, start + 1, span)) AS bucket",
            f"if(i > 0, left(rest, CAST(filed_length DIV {num_segments} AS INT)), NULL) AS head",
            f"if(i > 0 AND i < {max_edits}, right(rest, CAST(ceil(filed_length / {num_segments}) AS INT)), NULL) AS tail",
            "filed_length - span AS filed_length",
            "concat(left(rest, start), substr(rest, start + span + 1)) AS rest",
        )
    )


def _candidate_buckets(
    entries: DataFrame, max_edits: int, max_bucket_words: int
) -> DataFrame:
    """Return the buckets that may contain a pair found in no other bucket, flagging oversized ones as ``is_crowded``.

    Words with the same first segment (``head``) or last segment (``tail``) are already paired in that segment's bucket.
    Pruning the other buckets that contain only such words prevents long shared substrings from multiplying entries.
    """
    has_distinct_values = " AND ".join(
        f"(min({value}) = max({value})) IS NOT TRUE"
        for value in (
            f"if({name} IS NULL, NULL, xxhash64({name}))"
            for name in ("word", "head", "tail")
        )
    )
    # Once the remainders are at most max_edits long, all words indexed in a bucket match each other anyway.
    is_oversized = (
        f"count_if(is_filed AND filed_length > {max_edits}) > {max_bucket_words}"
    )
    return (
        entries.groupBy("bucket")
        .agg(
            *to_columns(
                f"bool_or(is_filed) AND {has_distinct_values} AS is_needed",
                f"{is_oversized} AS is_crowded",
            )
        )
        .filter("is_needed")
        .drop("is_needed")
    )


def _verify_candidate_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    indexed_words = (
        entries.filter("is_filed").selectExpr("bucket", "word AS found").hint("merge")
    )
    return (
        lookup(
            entries.filter("NOT is_filed").select("bucket", "word"),
            indexed_words,
            ["bucket"],
        )
        .filter("length(found) < length(word) OR found < word")
        .selectExpr(
            "least(word, found) AS word_a",
            "greatest(word, found) AS word_b",
            f"levenshtein(word, found, {max_edits}) AS edit_distance",
        )
        .filter("edit_distance > 0")
        .distinct()
    )
