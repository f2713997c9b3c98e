"""Change detection for claims across snapshots of a list.

A claim is keyed by its entity and exact claim number. Duplicates within a snapshot are resolved to the first line.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import money, text
from docketry.functions.sql import to_columns, case_when
from docketry.operators.snapshots import (
    CLAIM_KEY,
    ENTITY,
    SNAPSHOT_KEY,
    get_claim_transitions,
    rows_with_neighbour_dates,
    add_snapshot_running_totals,
)
from docketry.operators.tasks import estimate_partition_count
from docketry.workspace import materialize

SUSPENDED = "SUSPENSO"
NO_STATUS = "(none)"
REMOVED_STATUS = "(gone)"


def snapshot_changes(snapshot_rows: DataFrame) -> DataFrame:
    """Return the claims ADDED, REMOVED or CHANGED (in amount or status) between consecutive snapshots."""
    key = (
        *ENTITY,
        "later_date AS snapshot_date",
        "claim_no",
        "earlier_date AS previous_date",
    )
    return _classify_changes(_numbered_claim_transitions(snapshot_rows), *key)


def net_changes(snapshot_pairs: DataFrame, since: date) -> DataFrame:
    """Return the claims ADDED, REMOVED or CHANGED between two snapshots per entity: one up to ``since``, one after it.

    The rows are scanned once and shuffled once by claim, so a very long list does not cause skew. The claim number
    comes first in the grouping key, because sorting is only fast when the leading column has high cardinality.
    """
    line = F.struct("line_no", "amount", "claim_status")
    is_old = F.col("snapshot_date") <= since
    old_new_aggs = F.min(F.when(is_old, line)).alias("old"), F.min(
        F.when(~is_old, line)
    ).alias("new")
    return _classify_changes(
        snapshot_pairs.filter("claim_no IS NOT NULL")
        .groupBy("claim_no", *ENTITY)
        .agg(*old_new_aggs),
        *CLAIM_KEY,
    )


def debt_flow(snapshot_rows: DataFrame) -> DataFrame:
    """Reconcile each entity's debt between snapshots: opening + added - removed + revalued = closing, to the cent.

    For the totals to balance, duplicate lines are included here, and lines without a claim number count as one claim.
    """
    return (
        get_claim_transitions(snapshot_rows)
        .groupBy(
            *ENTITY,
            *to_columns("later_date AS snapshot_date", "earlier_date AS previous_date"),
        )
        .agg(
            *to_columns(
                f"{money.total('old_total')} AS opening_amount",
                "count_if(old_total IS NULL) AS added_claims",
                f"{money.total('if(old_total IS NULL, new_total, NULL)')} AS added_amount",
                "count_if(new_total IS NULL) AS removed_claims",
                f"{money.total('if(new_total IS NULL, old_total, NULL)')} AS removed_amount",
                f"{money.total('new_total - old_total')} AS revalued_amount",
                f"{money.total('new_total')} AS closing_amount",
            )
        )
    )


def status_transitions(snapshot_rows: DataFrame) -> DataFrame:
    """Compute each status transition's frequency and mean days per court, including unchanged and removed claims."""
    transitions = (
        _numbered_claim_transitions(snapshot_rows)
        .filter("old IS NOT NULL")
        .selectExpr(
            "court",
            f"{text.normalize_category('old.claim_status', NO_STATUS)} AS from_status",
            f"if(new IS NULL, '{REMOVED_STATUS}', {text.normalize_category('new.claim_status', NO_STATUS)}) AS to_status",
            "datediff(later_date, earlier_date) AS days",
        )
    )
    return (
        transitions.groupBy("court", "from_status", "to_status")
        .agg(*to_columns("count(*) AS move_count", "sum(days) AS days"))
        .selectExpr(
            "* EXCEPT (days)",
            "move_count / sum(move_count) OVER (PARTITION BY court, from_status) AS move_share",
            "days / move_count AS mean_days",
        )
    )


def out_of_turn_exits(snapshot_rows: DataFrame) -> DataFrame:
    """Find non-priority claims that left a queue while non-suspended claims ahead of them were still waiting."""
    claims = (
        _numbered_claim_transitions(snapshot_rows)
        .filter("old IS NOT NULL")
        .selectExpr(
            *CLAIM_KEY,
            "earlier_date AS snapshot_date",
            "later_date AS next_date",
            "old.*",
            "new IS NULL AS gone",
        )
    )
    claims = materialize(claims, "claim-exits")
    is_still_waiting = (
        f"NOT gone AND NOT {text.upper_trim('claim_status')} <=> '{SUSPENDED}'"
    )
    return (
        add_snapshot_running_totals(
            claims,
            {"passed_claims": f"CAST({is_still_waiting} AS INT)"},
            tasks=estimate_partition_count(claims),
        )
        .filter("gone AND preferred IS NOT TRUE AND passed_claims > 0")
        .selectExpr(
            *SNAPSHOT_KEY, "claim_no", "next_date", "line_no", "amount", "passed_claims"
        )
    )


def claim_history(snapshot_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per claim and span of consecutive snapshots with the same amount and status.

    ``valid_to`` is exclusive, and null while the period is open.
    """
    # After aggregation a claim has one row per snapshot, so window partitions are bounded by the number of dates.
    claim_window = f"OVER (PARTITION BY {', '.join(CLAIM_KEY)} ORDER BY snapshot_date)"
    tracked_cols = "amount, claim_status"
    continues_period = f"lag(struct(next_date, {tracked_cols})) {claim_window} <=> struct(snapshot_date, {tracked_cols})"
    return (
        rows_with_neighbour_dates(snapshot_rows)
        .filter("claim_no IS NOT NULL")
        .groupBy(*CLAIM_KEY, "snapshot_date", "next_date")
        .agg(F.expr(f"min_by(struct({tracked_cols}), line_no) AS line"))
        .selectExpr(*CLAIM_KEY, "snapshot_date", "next_date", "line.*")
        .selectExpr("*", f"NOT {continues_period} AS starts_period")
        .selectExpr(
            "*", f"CAST(count_if(starts_period) {claim_window} AS INT) AS version_no"
        )
        .groupBy(*CLAIM_KEY, "version_no", "amount", "claim_status")
        .agg(
            *to_columns(
                "min(snapshot_date) AS valid_from",
                "max_by(next_date, snapshot_date) AS valid_to",
            )
        )
        .selectExpr(
            *CLAIM_KEY, "valid_from", "valid_to", "version_no", "amount", "claim_status"
        )
    )


def _classify_changes(transitions: DataFrame, *key: str) -> DataFrame:
    change_type = case_when(
        {
            "ADDED": "old IS NULL",
            "REMOVED": "new IS NULL",
            "CHANGED": "NOT (old.amount <=> new.amount AND old.claim_status <=> new.claim_status)",
        }
    )
    return transitions.selectExpr(
        *key,
        f"{change_type} AS change_type",
        "old.amount AS old_amount",
        "new.amount AS new_amount",
        "old.claim_status AS old_status",
        "new.claim_status AS new_status",
    ).filter("change_type IS NOT NULL")


def _numbered_claim_transitions(snapshot_rows: DataFrame) -> DataFrame:
    return get_claim_transitions(snapshot_rows).filter("claim_no IS NOT NULL")
