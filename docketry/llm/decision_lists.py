"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994).

Spark aggregates the examples into histograms, whose size is independent of the row count, and the driver selects
splits from them.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import to_columns

# The 99th percentile of the chi-squared distribution with one degree of freedom.
_CHI2_CRITICAL_VALUE = 6.635


@dataclass(frozen=True)
class Coverage:
    """Counts of covered positive and negative examples in the training and holdout sets."""

    positives: int = 0
    negatives: int = 0
    held_positives: int = 0
    held_negatives: int = 0

    @property
    def held_margin(self) -> int:
        """The number of holdout positives minus the number of holdout negatives."""
        return self.held_positives - self.held_negatives

    def __add__(self, other: "Coverage") -> "Coverage":
        return Coverage(
            *(
                left + right
                for left, right in zip(vars(self).values(), vars(other).values())
            )
        )


class Threshold(NamedTuple):
    """A predicate that compares one feature with a constant."""

    feature: str
    operator: str
    value: int


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds and its coverage of the examples not matched by earlier rules."""

    thresholds: tuple[Threshold, ...]
    coverage: Coverage = Coverage()

    def __str__(self) -> str:
        """Render the rule as a Spark SQL predicate."""
        return (
            " AND ".join(" ".join(map(str, threshold)) for threshold in self.thresholds)
            or "true"
        )


def learn_rules(examples: DataFrame, features: Sequence[str]) -> list[Rule]:
    """Learn an ordered list of rules that predict ``positive`` from non-negative integer ``features``.

    Each rule is grown one threshold at a time on the training examples (those not ``held_out``), then pruned to the
    prefix that performs best on the holdout set. The examples it covers are removed before the next rule is learned.
    Learning stops at the first rule that fails to both exceed 50% precision and significantly beat chance on the
    holdout set, so noisy labels yield no rules. There is no other limit on the number of rules or their length.
    """
    rules = []
    while True:
        baseline, *prefixes = _grow_rule(examples, features)
        best_rule = max(
            prefixes, key=lambda rule: rule.coverage.held_margin, default=None
        )
        if best_rule is None or not _is_significant(
            best_rule.coverage, baseline.coverage
        ):
            return rules
        rules.append(best_rule)
        examples = examples.filter(f"NOT ({best_rule})")


def _grow_rule(examples: DataFrame, features: Sequence[str]) -> Iterator[Rule]:
    """Yield the empty rule, then each greedy extension by the threshold with the highest information gain.

    Stops early once so few holdout positives remain that any further threshold would be pruned.
    """
    histograms, best_margin = _compute_histograms(examples, features), 0
    rule = Rule((), sum(histograms.get(features[0], {}).values(), Coverage()))
    yield rule
    while True:
        splits = [
            split
            for feature, bins in histograms.items()
            for split in _iter_candidate_thresholds(feature, bins)
        ]
        gains = [_foil_gain(rule.coverage, coverage) for _, coverage in splits]
        if max(gains, default=0) <= 0:
            return
        threshold, coverage = splits[gains.index(max(gains))]
        rule = Rule((*rule.thresholds, threshold), coverage)
        yield rule
        best_margin = max(best_margin, coverage.held_margin)
        if not coverage.negatives or coverage.held_positives <= best_margin:
            return
        histograms = _compute_histograms(examples.filter(str(rule)), features)


def _compute_histograms(
    examples: DataFrame, features: Sequence[str]
) -> dict[str, dict[int, Coverage]]:
    """Count examples by feature and value, with values rounded down to two significant digits and sorted ascending."""
    bin_width_expr = (
        "CAST(pow(10, greatest(length(CAST(value AS STRING)) - 2, 0)) AS BIGINT)"
    )
    count_exprs = [
        f"count_if({held} held_out AND {sign} positive)"
        for held in ("NOT", "")
        for sign in ("", "NOT")
    ]
    counts = (
        examples.selectExpr(
            "positive",
            "held_out",
            f"posexplode(array({', '.join(features)})) AS (feature, value)",
        )
        .groupBy("feature", F.expr(f"value - value % {bin_width_expr}"))
        .agg(*to_columns(*count_exprs))
    )
    return {
        features[feature_index]: {
            value: Coverage(*bin_counts) for _, value, *bin_counts in bins
        }
        for feature_index, bins in groupby(
            sorted(counts.collect()), lambda row: row.feature
        )
    }


def _iter_candidate_thresholds(
    feature: str, bins: dict[int, Coverage]
) -> Iterator[tuple[Threshold, Coverage]]:
    """Yield ``>=`` and ``<`` thresholds, with their coverage, midway between each pair of adjacent training values."""
    values = list(bins)
    coverage_below = list(accumulate(bins.values(), initial=Coverage()))
    coverage_above = list(accumulate(reversed(bins.values()), initial=Coverage()))[::-1]
    training_values = [
        value
        for value, coverage in bins.items()
        if coverage.positives or coverage.negatives
    ]
    for lower, upper in zip(training_values, training_values[1:]):
        midpoint = (lower + upper + 1) // 2
        midpoint -= midpoint % 10 ** max(len(str(midpoint)) - 2, 0)
        split_value = midpoint if midpoint > lower else upper
        split_index = sum(value < split_value for value in values)
        yield Threshold(feature, ">=", split_value), coverage_above[split_index]
        yield Threshold(feature, "<", split_value), coverage_below[split_index]


def _foil_gain(before: Coverage, after: Coverage) -> float:
    """Compute Quinlan's FOIL gain: the total bits saved on the positive examples that remain covered."""
    if not after.positives:
        return 0.0
    precision_before, precision_after = (
        cov.positives / (cov.positives + cov.negatives) for cov in (before, after)
    )
    return after.positives * math.log2(precision_after / precision_before)


def _is_significant(coverage: Coverage, baseline: Coverage) -> bool:
    """Check that a rule exceeds 50% holdout precision and passes a likelihood-ratio test against the baseline."""
    observed = (coverage.held_positives, coverage.held_negatives)
    totals = (baseline.held_positives, baseline.held_negatives)
    log_likelihood_ratio = sum(
        count * math.log(count * sum(totals) / (total * sum(observed)))
        for count, total in zip(observed, totals)
        if count
    )
    return (
        coverage.held_positives > coverage.held_negatives
        and 2 * log_likelihood_ratio >= _CHI2_CRITICAL_VALUE
    )
