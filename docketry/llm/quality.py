"""Quality filtering with an interpretable decision list over text statistics, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import alias_exprs, case_when, let
from docketry.llm.decision_lists import Rule, learn_rules
from docketry.llm.rows import (
    WORD_PATTERN,
    bounded_sample,
    pack_rows,
    deterministic_uniform,
    unpack_rows,
    sanitize_utf8,
    words,
)
from docketry.workspace import materialize

SYMBOL_PATTERN = "'[#*$%&|<>]+'"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Fixed rules, evaluated before any learned rule.
BASE_RULES = {
    "too short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}

# Features available to learned rules in addition to ``n_words``. Integer values keep the rules exact and readable.
RATE_EXPRS = {
    "symbols_per_1000_words": "1000 * n_symbols DIV greatest(n_words, 1)",
    "repeated_per_1000_words": "1000 * n_repeat_words DIV greatest(n_words, 1)",
    "distinct_per_1000_words": "1000 * n_distinct_words DIV greatest(n_words, 1)",
    "duplicates_per_1000_lines": "1000 * n_dup_lines DIV greatest(n_lines, 1)",
    "capitals_per_1000_chars": "1000 * n_capitals DIV greatest(word_chars, 1)",
    "chars_per_10_words": "10 * word_chars DIV greatest(n_words, 1)",
    "words_per_line": "n_words DIV greatest(n_lines, 1)",
}
FEATURE_COLUMNS = (*RATE_EXPRS, "n_words")


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, seed: int = 0
) -> list[Rule]:
    """Learn rejection rules from documents that pass the base rules, with ``quality = 0`` as the positive class.

    Rules are fitted on a seeded sample of at most ``max_labels`` labels, a third of which are held out for pruning.
    Labels with a null field or no matching document are ignored. Duplicate labels count once, and conflicting labels
    each count. Returns no rules if there are too few labels.
    """
    valid_labels = labels.filter(
        "doc_id IS NOT NULL AND quality IS NOT NULL"
    ).selectExpr("doc_id", "quality = 0 AS positive")
    sampled_labels = bounded_sample(
        valid_labels.distinct(),
        max_labels,
        deterministic_uniform(str(seed), "doc_id", "positive"),
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = _add_text_statistics(labelled_docs).filter(
        f"NOT ({' OR '.join(BASE_RULES.values())})"
    )
    holdout_expr = (
        f"{deterministic_uniform(str(seed + 1), 'doc_id')} < 1 / 3 AS held_out"
    )
    examples = examples.selectExpr(
        "doc_id", "positive", holdout_expr, *FEATURE_COLUMNS
    ).distinct()
    return learn_rules(materialize(examples, "quality-examples"), FEATURE_COLUMNS)


def build_rejection_expr(rules: Sequence[Rule]) -> str:
    """Build a ``CASE`` expression that returns the first matching base or learned rule, or null if none match."""
    return case_when(BASE_RULES | {str(rule): str(rule) for rule in rules})


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` and ``RATE_EXPRS`` statistics, ``base_failed``, ``rejected_by`` and ``kept``.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by repeated trigrams. ``rejected_by`` is the first matching rule.

    Each row is evaluated independently and in full, without a shuffle, so duplicate rows get the same result. Null
    text is treated as empty: its counts are 0 and it is rejected as too short. Empty input yields empty output.
    """
    evaluated_df = _add_text_statistics(pack_rows(docs, text="text")).selectExpr(
        "*",
        f"{' OR '.join(BASE_RULES.values())} AS base_failed",
        f"{build_rejection_expr(rules)} AS rejected_by",
        "rejected_by IS NULL AS kept",
    )
    return unpack_rows(
        evaluated_df, *COUNT_COLUMNS, *RATE_EXPRS, "base_failed", "rejected_by", "kept"
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with their original columns."""
    return unpack_rows(
        _add_text_statistics(pack_rows(docs, text="text")).filter(
            f"{build_rejection_expr(rules)} IS NULL"
        )
    )


def _add_text_statistics(df: DataFrame) -> DataFrame:
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"octet_length(body) - octet_length(regexp_replace(body, {SYMBOL_PATTERN}, ''))",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words"),
        "n_distinct_words": "size(array_distinct(words))",
        "n_lines": "size(lines)",
        "n_capitals": r"length(array_join(regexp_extract_all(body, '\\p{Lu}+', 0), ''))",
    }
    struct_expr = f"struct({', '.join(f'CAST({expr} AS BIGINT) AS {name}' for name, expr in count_exprs.items())})"
    lines_expr = rf"filter(split(body, '\n'), line -> line RLIKE {WORD_PATTERN})"
    body_expr = f"coalesce({sanitize_utf8('text')}, '')"
    stats_expr = let(
        "body",
        body_expr,
        let("words", words("body"), let("lines", lines_expr, struct_expr)),
    )
    # Use a generator so that Catalyst does not duplicate the statistics expressions into downstream filters.
    return df.selectExpr("*", f"inline(array({stats_expr}))").selectExpr(
        "*", *alias_exprs(RATE_EXPRS)
    )


def _count_repeated_words(words_expr: str) -> str:
    """Build SQL that counts the words covered by repeated trigrams, in O(n log n) time.

    Repeats are found by sorting the trigrams' 64-bit hashes, which is much faster than sorting (hash, position) pairs.
    The trigrams are then scanned alongside the ``unique`` ones, which retain their order, to sum the words covered by
    the rest. ``overlap`` is the number of words in the current trigram already covered by earlier repeats.
    """
    trigram_hashes = f"transform(slice({words_expr}, 3, size({words_expr})), (third, i) -> xxhash64({words_expr}[i], {words_expr}[i + 1], third))"
    repeated_hashes = let(
        "sorted",
        "sort_array(windows)",
        "filter(sorted, (own, i) -> own = get(sorted, i - 1))",
    )
    coverage_expr = """aggregate(windows, struct(0 AS passed, 0 AS overlap, 0 AS covered), (walk, own) ->
        if(own = get(unique, walk.passed),
            struct(walk.passed + 1 AS passed, if(walk.overlap = 2, 1, 0) AS overlap, walk.covered AS covered),
            struct(walk.passed AS passed, 2 AS overlap, walk.covered + 3 - walk.overlap AS covered))).covered"""
    count_expr = let("unique", "array_except(windows, repeated)", coverage_expr)
    return let(
        "windows",
        trigram_hashes,
        let("repeated", repeated_hashes, f"if(size(repeated) = 0, 0, {count_expr})"),
    )
