"""Combine the debt lists of all courts into one typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docketry.courts import parse_and_union_courts
from docketry.courts.layout import Layout
from docketry.operators.joins import lookup
from docketry.operators.ordering import BLOCK, add_running_totals
from docketry.plans.extraction.dispatch import SNAPSHOT_DATE
from docketry.sources.landing import Landing

LISTING_COLUMNS = ("claim_no", "nature", "claim_status", "amount")


def unified_rows(landing: Landing, columns: Sequence[str]) -> DataFrame:
    """Return the selected common columns of every valid row, with run metadata and a ``line_no`` in source order."""
    rows = parse_and_union_courts(
        landing,
        lambda layout, parsed: to_common_schema(layout, layout.clean(parsed), columns),
    )
    return add_line_numbers(rows, landing.runs(), columns)


def to_common_schema(
    layout: Layout, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Project a court's rows onto the common schema: position, block and the selected common columns."""
    return rows.selectExpr(
        *layout.position, f"{layout.block} AS {BLOCK}", *layout.common.select(*columns)
    )


def add_line_numbers(
    rows: DataFrame, runs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add run metadata and a per-run ``line_no`` to the output of :func:`to_common_schema`, which is scanned twice."""
    numbered = add_running_totals(
        rows,
        group=["doc_id"],
        order=["page_no", "table_no", "row_no"],
        sums={"line_no": "1"},
        block=BLOCK,
        per_block=lambda blocks: lookup(blocks, runs, ["doc_id"], "left"),
    )
    return numbered.selectExpr(
        "doc_id",
        "line_no",
        "court",
        "entity_code",
        SNAPSHOT_DATE,
        *columns,
        "started_at",
    )


def unified_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per claim listed by any run of any court: case number, nature, status and amount owed.

    For courts that store amounts as text, the amount is null if the text is not numeric.
    """
    return unified_rows(Landing(spark, data_dir), LISTING_COLUMNS).drop("started_at")
