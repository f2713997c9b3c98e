"""Coverage checks: entities without a recent run, and rows missing from a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import to_columns
from docketry.operators.ordering import find_sequence_gaps
from docketry.operators.snapshots import PARTITION_BY_ENTITY, SNAPSHOT_KEY

STALE_AFTER_DAYS = 30
MIN_RETAINED_SHARE = 0.5

_MISSING_ROWS = "gap_to - gap_from + 1 AS missing_rows"


def registry_coverage(
    courts: DataFrame,
    entities: DataFrame,
    runs: DataFrame,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Count each court's entities and runs, and the entities never fetched or not fetched within ``stale_after_days``.

    Staleness is measured from the latest run overall rather than the current date, so the report is reproducible.
    """
    run_stats = runs.groupBy("court", "entity_code").agg(
        *to_columns("count(*) AS runs", "max(started_at) AS last_run_at")
    )
    metrics = {
        "entity_count": "count(registered)",
        "run_count": "sum(runs)",
        "unknown_entity_runs": "sum(runs) FILTER (WHERE registered IS NULL)",
        "never_run": "count_if(runs IS NULL)",
        "stale": f"count_if(registered AND datediff(latest_day, CAST(last_run_at AS DATE)) > {stale_after_days:d})",
    }
    court_stats = (
        entities.selectExpr("court", "entity_code", "true AS registered")
        .join(run_stats, ["court", "entity_code"], "full")
        .withColumn(
            "latest_day", runs.selectExpr("CAST(max(started_at) AS DATE)").scalar()
        )
        .groupBy("court")
        .agg(
            *to_columns(
                "max(last_run_at) AS last_run_at",
                *(f"{expr} AS {name}" for name, expr in metrics.items()),
            )
        )
    )
    return courts.join(court_stats, "court", "left").selectExpr(
        "court",
        "court_name",
        "implemented",
        *(f"coalesce({name}, 0) AS {name}" for name in metrics),
        "last_run_at",
    )


def grid_row_gaps(grid_cells: DataFrame) -> DataFrame:
    """Return the ranges of row numbers, up to each dashboard capture's last row, that appear in no scroll batch."""
    return find_sequence_gaps(grid_cells, ["doc_id"], "row_no").selectExpr(
        "doc_id", "gap_from", "gap_to", _MISSING_ROWS, "last_seen AS last_row"
    )


def printed_order_gaps(claims: DataFrame) -> DataFrame:
    """Return the ranges of printed order numbers that are missing from a run's clean rows.

    ``claims`` has ``doc_id``, ``printed_no`` and the court's numbering ``series``. This detects missing pages and
    skipped tables for courts that report no total to reconcile against.
    """
    return find_sequence_gaps(claims, ["doc_id", "series"], "printed_no").selectExpr(
        "doc_id",
        "series",
        "gap_from",
        "gap_to",
        _MISSING_ROWS,
        "last_seen AS last_printed_no",
    )


def shrunken_runs(
    claims: DataFrame,
    ready_runs: DataFrame,
    snapshots: DataFrame,
    min_share: float = MIN_RETAINED_SHARE,
) -> DataFrame:
    """Return the ``ready_runs`` whose row count is below ``min_share`` of their entity's previous list.

    Queues shrink slowly, so such a run was most likely truncated; loading it would make the missing claims look paid.
    The baseline is the latest earlier date with rows, taken from a run or else from the saved ``snapshots``.
    """
    row_count = F.expr("count(*) AS row_count")
    run_counts = ready_runs.join(
        claims.groupBy("doc_id").agg(row_count), "doc_id", "left"
    ).selectExpr("doc_id", *SNAPSHOT_KEY, "coalesce(row_count, 0) AS row_count")
    prior_days = f"OVER ({PARTITION_BY_ENTITY} ORDER BY snapshot_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    previous_expr = f"max(if(row_count > 0, struct(snapshot_date, doc_id, row_count), NULL)) {prior_days}"
    return (
        run_counts.unionByName(
            snapshots.groupBy(*SNAPSHOT_KEY).agg(row_count), allowMissingColumns=True
        )
        .selectExpr("*", f"{previous_expr} AS previous")
        .filter(f"doc_id IS NOT NULL AND row_count < previous.row_count * {min_share}D")
        .selectExpr(
            "* EXCEPT (previous)",
            "previous.snapshot_date AS previous_date",
            "previous.row_count AS previous_row_count",
        )
    )
