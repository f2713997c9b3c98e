"""Report the rows rejected by the court jobs, and whether each run would pass in strict mode."""

from pyspark.sql import DataFrame

from docketry.courts import LAYOUTS, parse_and_union_courts
from docketry.courts.layout import Layout
from docketry.functions.sql import to_columns
from docketry.sources.landing import Landing


def rejected_rows(landing: Landing) -> DataFrame:
    """Return the position, court and reason of every rejected row, excluding page-, table- and file-level rejects."""
    return parse_and_union_courts(landing, Layout.rejects).filter("row_no IS NOT NULL")


def strict_run_verdicts(landing: Landing) -> DataFrame:
    """Report whether each run of a fail-fast court passes in strict mode, and if not, where it first fails."""
    layouts = [layout for layout in LAYOUTS.values() if layout.fails_fast]
    fault_summary = (
        parse_and_union_courts(landing, Layout.faults, layouts)
        .groupBy("doc_id")
        .agg(
            *to_columns(
                "count(*) AS fault_count",
                "min(struct(page_no, table_no, row_no, reason)) AS fault",
            )
        )
    )
    return (
        landing.runs(*(layout.court for layout in layouts))
        .join(fault_summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "court",
            "fault_count IS NULL AS passes",
            "coalesce(fault_count, 0) AS fault_count",
            "fault.reason",
            "fault.page_no",
            "fault.table_no",
            "fault.row_no",
        )
    )
