"""Row numbers and running sums over groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import to_columns
from docketry.workspace import checkpoint

BLOCK = "block"
ROWS_PER_BLOCK = 16_384
PAGES_PER_BLOCK = 128


def row_block(row_no: str) -> str:
    """Build a SQL expression that buckets rows into blocks of bounded size by row or line number."""
    return f"{row_no} DIV {ROWS_PER_BLOCK}"


def page_block(page_no: str) -> str:
    """Build a SQL expression that buckets rows into blocks of bounded size by page number."""
    return f"{page_no} DIV {PAGES_PER_BLOCK}"


def add_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    block: str | None = None,
    per_block: Callable[[DataFrame], DataFrame] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running sums within each group without shuffling a whole group to one task.

    Each group is split into blocks of consecutive rows. The much smaller table of block totals provides each block's
    offset, which is added to a window sum within the block. ``df`` is read twice, so materialize it if it is expensive.

    Args:
        df: the input; its ``group`` columns must not be null.
        group: the columns to partition the sums by; empty for a single sequence over all rows.
        order: expressions that sort the rows of a group in ascending order, without ties.
        sums: a mapping from output name to the expression to sum, which must not be null; ``"1"`` numbers the rows.
            Adds ``<name>``, the sum up to and including the row, and ``<name>_total``, the sum over its group.
        block: an expression that is non-decreasing along ``order``, such as :func:`row_block`. If omitted, blocks are
            sampled ranges of ``order``, which handle any distribution but cost an extra shuffle and a checkpoint.
        per_block: a transformation applied to the block totals. Groups it drops are removed from the result and
            columns it adds propagate to every row, which avoids a second join of all rows on a possibly skewed key.
        num_partitions: the number of partitions to distribute the blocks over; chosen by Spark if omitted.
    """
    blocked = (
        df.withColumn(BLOCK, F.expr(block))
        if block
        else _assign_range_blocks(df, [*group, *order])
    )
    block_key = [*group, BLOCK]
    group_window = f"PARTITION BY {', '.join(group)}" if group else ""
    preceding_blocks_window = f"{group_window} ORDER BY {BLOCK} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_window = f"PARTITION BY {', '.join(block_key)} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"

    totals = blocked.groupBy(*block_key).agg(
        *to_columns(*(f"sum({value}) AS {name}" for name, value in sums.items()))
    )
    if per_block:
        totals = per_block(totals)
    offsets = totals.selectExpr(
        f"* EXCEPT ({', '.join(sums)})",
        *(
            f"coalesce(sum({name}) OVER ({preceding_blocks_window}), 0) AS {name}_offset"
            for name in sums
        ),
        *(f"sum({name}) OVER ({group_window}) AS {name}_total" for name in sums),
    )
    if num_partitions:
        blocked, offsets = (
            side.repartition(num_partitions, *block_key) for side in (blocked, offsets)
        )
    # The window already requires a shuffle by block, so the join reuses that shuffle instead of broadcasting.
    return blocked.join(offsets.hint("shuffle_hash"), block_key).selectExpr(
        f"* EXCEPT ({BLOCK}, {', '.join(f'{name}_offset' for name in sums)})",
        *(
            f"{name}_offset + sum({value}) OVER ({running_window}) AS {name}"
            for name, value in sums.items()
        ),
    )


def find_sequence_gaps(
    df: DataFrame, group: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the ranges (``gap_from`` to ``gap_to``) missing from each group's sequence between 1 and ``last_seen``.

    Gaps are detected per block; each block only needs the highest number from the preceding blocks.
    ``df`` is read twice.
    """
    group_window = f"PARTITION BY {', '.join(group)}"
    blocks = df.filter(f"{sequence_column} >= 1").groupBy(
        *group, F.expr(f"{row_block(sequence_column)} AS {BLOCK}")
    )
    block_bounds = blocks.agg(F.expr(f"max({sequence_column}) AS highest")).selectExpr(
        *group,
        BLOCK,
        f"lag(highest, 1, 0) OVER ({group_window} ORDER BY {BLOCK}) AS seen_before",
        f"max(highest) OVER ({group_window}) AS last_seen",
    )
    candidate_gaps = """transform(seen, (n, i) ->
        named_struct('gap_from', coalesce(get(seen, i - 1), seen_before) + 1, 'gap_to', n - 1))"""
    return (
        blocks.agg(F.expr(f"sort_array(collect_set({sequence_column})) AS seen"))
        .join(block_bounds, [*group, BLOCK], "left")
        .selectExpr(*group, f"inline({candidate_gaps})", "last_seen")
        .filter("gap_from <= gap_to")
    )


def _assign_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure that both reads see the same blocks.
    return checkpoint(
        df.repartitionByRange(*to_columns(*order)).withColumn(
            BLOCK, F.spark_partition_id()
        )
    )
