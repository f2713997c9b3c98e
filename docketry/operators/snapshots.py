"""Operators on dated snapshots of an entity's list: ``court, entity_code, snapshot_date, line_no, claim_no, ...``.

The data is skewed: one entity, or even one snapshot, may hold a large share of all rows. Windows partitioned by entity
therefore only run on small summaries with one row per snapshot or block of lines, and are joined back per block.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from docketry.functions.money import TOTAL_TYPE
from docketry.functions.sql import to_columns
from docketry.operators.ordering import BLOCK, row_block, add_running_totals
from docketry.operators.tasks import estimate_partition_count

ENTITY = ("court", "entity_code")
SNAPSHOT_KEY = (*ENTITY, "snapshot_date")
CLAIM_KEY = (*ENTITY, "claim_no")
SNAPSHOT_PAIR_KEY = (*ENTITY, "earlier_date", "later_date")

PARTITION_BY_ENTITY = f"PARTITION BY {', '.join(ENTITY)}"
LINE_BLOCK = row_block("line_no")


def only_latest(summary: DataFrame) -> DataFrame:
    """Filter to each entity's latest snapshot. ``summary`` must have only a few rows per snapshot."""
    flagged = summary.selectExpr(
        "*",
        f"snapshot_date = max(snapshot_date) OVER ({PARTITION_BY_ENTITY}) AS is_latest",
    )
    return flagged.filter("is_latest").drop("is_latest")


def latest_rows(df: DataFrame) -> DataFrame:
    """Return the rows of each entity's latest snapshot."""
    return _join_per_block(df, only_latest, "left_semi")


def exclude_snapshots(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the rows that do not belong to any of the given ``snapshots``."""
    return _join_per_block(
        df,
        lambda blocks: blocks.join(snapshots, list(SNAPSHOT_KEY), "left_anti"),
        "left_semi",
    )


def rows_with_neighbour_dates(df: DataFrame) -> DataFrame:
    """Add the entity's ``previous_date`` and ``next_date`` to every row, keeping partition sizes bounded."""
    return _partition_with_neighbour_dates(df, estimate_partition_count(df)).drop(BLOCK)


def add_snapshot_running_totals(
    df: DataFrame,
    sums: Mapping[str, str],
    per_block: Callable[[DataFrame], DataFrame] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add running totals per snapshot in line order; see :func:`docketry.operators.ordering.add_running_totals`."""
    return add_running_totals(
        df, SNAPSHOT_KEY, ["line_no"], sums, LINE_BLOCK, per_block, tasks
    )


def add_neighbour_dates(summary: DataFrame) -> DataFrame:
    """Add the entity's ``previous_date`` and ``next_date``. ``summary`` must have only a few rows per snapshot."""
    frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return summary.selectExpr(
        "*",
        f"max(snapshot_date) OVER ({PARTITION_BY_ENTITY} ORDER BY snapshot_date {frame}) AS previous_date",
        f"min(snapshot_date) OVER ({PARTITION_BY_ENTITY} ORDER BY snapshot_date DESC {frame}) AS next_date",
    )


def get_claim_transitions(df: DataFrame) -> DataFrame:
    """Return one row per claim number and pair of consecutive snapshots, where at least one contains the claim.

    ``old`` and ``new`` are structs of the claim's first line in the earlier and the later snapshot; ``old_total`` and
    ``new_total`` sum all its lines in that snapshot. All four are null where the claim is absent. Lines without a claim
    number are grouped into one row with a null ``claim_no``.

    Lines are pre-aggregated per block, so a claim number with many lines does not cause skew. Both aggregations scale
    their partition count with the table, keeping partition sizes bounded.
    """
    num_partitions = estimate_partition_count(df)
    line_struct = "struct(line_no, amount, claim_status, preferred)"
    return (
        _partition_with_neighbour_dates(df, num_partitions)
        .groupBy("claim_no", *SNAPSHOT_KEY, BLOCK, "previous_date", "next_date")
        .agg(
            *to_columns(
                f"min({line_struct}) AS line", "sum(coalesce(amount, 0)) AS total"
            )
        )
        .selectExpr(
            "*",
            "stack(2, true, snapshot_date, next_date, false, previous_date, snapshot_date)"
            " AS (is_old, earlier_date, later_date)",
        )
        .filter("earlier_date IS NOT NULL AND later_date IS NOT NULL")
        .repartition(num_partitions, "claim_no", *SNAPSHOT_PAIR_KEY)
        .groupBy("claim_no", *SNAPSHOT_PAIR_KEY)
        .agg(
            *to_columns(
                "min(line) FILTER (WHERE is_old) AS old",
                "min(line) FILTER (WHERE NOT is_old) AS new",
                f"CAST(sum(total) FILTER (WHERE is_old) AS {TOTAL_TYPE}) AS old_total",
                f"CAST(sum(total) FILTER (WHERE NOT is_old) AS {TOTAL_TYPE}) AS new_total",
            )
        )
        .select(*SNAPSHOT_PAIR_KEY, "claim_no", "old", "new", "old_total", "new_total")
    )


def _partition_with_neighbour_dates(df: DataFrame, tasks: int) -> DataFrame:
    """Add the block and the adjacent snapshot dates, and repartition by block. The join reuses that shuffle."""
    with_block = df.selectExpr("*", f"{LINE_BLOCK} AS {BLOCK}")
    join_key = [*SNAPSHOT_KEY, BLOCK]
    dates = add_neighbour_dates(with_block.select(*join_key).distinct()).repartition(
        tasks, *join_key
    )
    return with_block.repartition(tasks, *join_key).join(
        dates.hint("shuffle_hash"), join_key, "left"
    )


def _join_per_block(
    df: DataFrame, per_block: Callable[[DataFrame], DataFrame], how: str
) -> DataFrame:
    with_block = df.selectExpr("*", f"{LINE_BLOCK} AS {BLOCK}")
    blocks = with_block.selectExpr(*SNAPSHOT_KEY, BLOCK).distinct()
    return with_block.join(per_block(blocks), [*SNAPSHOT_KEY, BLOCK], how).drop(BLOCK)
