"""Reports on each claim's position in its debtor's latest list. Null amounts are treated as zero throughout."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.money import TOTAL_TYPE
from docketry.operators.ordering import add_running_totals
from docketry.operators.snapshots import (
    PARTITION_BY_ENTITY,
    ENTITY,
    SNAPSHOT_KEY,
    get_claim_transitions,
    only_latest,
    add_snapshot_running_totals,
)
from docketry.operators.tasks import estimate_partition_count

LARGEST_PER_COURT = 20
SAMPLING_INTERVAL = Decimal("2000000.00")

_AMOUNT_OR_ZERO = "coalesce(amount, 0)"


def current_queue(snapshot_rows: DataFrame, entities: DataFrame) -> DataFrame:
    """Return every currently queued claim with its position and the total amount ahead of it."""
    queues = add_snapshot_running_totals(
        snapshot_rows,
        sums={"queue_position": "1", "owed": _AMOUNT_OR_ZERO},
        per_block=lambda blocks: only_latest(blocks).join(
            entities, list(ENTITY), "left"
        ),
    )
    return queues.selectExpr(
        *ENTITY,
        "line_no",
        "entity_name",
        "snapshot_date",
        "claim_no",
        "amount",
        "queue_position",
        f"CAST(owed - {_AMOUNT_OR_ZERO} AS {TOTAL_TYPE}) AS amount_ahead",
        f"CAST(owed_total AS {TOTAL_TYPE}) AS queue_total",
    )


def largest_claims(
    snapshot_rows: DataFrame, entities: DataFrame, top_n: int = LARGEST_PER_COURT
) -> DataFrame:
    """Return the ``top_n`` largest currently queued claims per court, with their debtor and queue position."""
    # Spark applies the rank limit in each task before the shuffle, so no single task receives all of a court's rows.
    rank = "row_number() OVER (PARTITION BY court ORDER BY amount DESC, entity_code, line_no)"
    return (
        current_queue(snapshot_rows, entities)
        .filter("amount IS NOT NULL")
        .selectExpr(
            "court",
            f"{rank} AS amount_rank",
            "entity_code",
            "entity_name",
            "snapshot_date",
            "line_no",
            "queue_position",
            "claim_no",
            "amount",
        )
        .filter(f"amount_rank <= {top_n:d}")
    )


def queue_wait_estimate(snapshot_rows: DataFrame) -> DataFrame:
    """Estimate the years until each queued claim is paid, based on its debtor's historical outflow rate.

    The estimate is null if the debtor has only one snapshot or no positive outflow.
    """
    outflows = (
        get_claim_transitions(snapshot_rows)
        .filter("claim_no IS NOT NULL AND new_total IS NULL")
        .groupBy(*ENTITY)
        .agg(F.expr("CAST(sum(old_total) AS DOUBLE) AS outflow"))
        .filter("outflow > 0")
    )

    def add_yearly_outflow(blocks: DataFrame) -> DataFrame:
        with_elapsed_days = blocks.selectExpr(
            "*",
            f"datediff(snapshot_date, min(snapshot_date) OVER ({PARTITION_BY_ENTITY})) AS days",
        )
        with_outflow = only_latest(with_elapsed_days).join(
            outflows, list(ENTITY), "left"
        )
        return with_outflow.selectExpr(
            "* EXCEPT (outflow, days)",
            "try_divide(outflow * 365, days) AS yearly_outflow",
        )

    return add_snapshot_running_totals(
        snapshot_rows,
        {"owed": _AMOUNT_OR_ZERO},
        add_yearly_outflow,
        estimate_partition_count(snapshot_rows),
    ).selectExpr(
        *ENTITY,
        "line_no",
        "claim_no",
        f"CAST(owed AS {TOTAL_TYPE}) AS amount_through",
        "yearly_outflow",
        "CAST(owed AS DOUBLE) / yearly_outflow AS wait_years",
    )


def audit_sample(
    snapshot_rows: DataFrame, interval: Decimal = SAMPLING_INTERVAL
) -> DataFrame:
    """Draw a deterministic monetary-unit sample of the current claims for manual review.

    Each court's positive amounts form a running total ordered by entity and line, and a claim gets one hit for each
    multiple of ``interval`` within its range. Claims of at least ``interval`` are therefore always selected, and
    smaller ones in proportion to their amount.
    """
    if interval <= 0:
        raise ValueError("The sampling interval must be positive")
    entity_totals = only_latest(
        snapshot_rows.groupBy(*SNAPSHOT_KEY).agg(
            F.expr("sum(greatest(amount, 0)) AS owed")
        )
    )
    entity_offsets = add_running_totals(
        entity_totals, ["court"], ["entity_code"], {"through": "owed"}
    ).selectExpr(*SNAPSHOT_KEY, "through - owed AS earlier_entities")
    previous_total = "running_amount - amount"
    return (
        add_snapshot_running_totals(
            snapshot_rows.filter("amount > 0"),
            {"owed": "amount"},
            lambda blocks: blocks.join(entity_offsets, list(SNAPSHOT_KEY)),
        )
        .selectExpr(
            *ENTITY,
            "line_no",
            "claim_no",
            "amount",
            f"CAST(earlier_entities + owed AS {TOTAL_TYPE}) AS running_amount",
        )
        .selectExpr(
            "*",
            f"{_count_whole_intervals('running_amount', interval)} - {_count_whole_intervals(previous_total, interval)} AS hits",
        )
        .filter("hits > 0")
    )


def _count_whole_intervals(amount: str, interval: Decimal) -> str:
    """Build SQL for ``floor(amount / interval)``. Rounding the quotient and correcting it is much faster than DIV."""
    rounded_quotient = f"round(({amount}) / {interval:f})"
    return f"CAST({rounded_quotient} - if({rounded_quotient} * {interval:f} > {amount}, 1, 0) AS BIGINT)"
