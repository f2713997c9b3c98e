"""Status history of dashboard captures: whether each has finished scrolling, is in progress or has stalled.

A batch's last row is its highest landed row number. A capture is ENDED while two consecutive batches have the same last
row, because scrolling returned no new rows. Otherwise it is STALLED once nothing has landed for five minutes, and OPEN
until then. A late-arriving cell can end a capture, resume a stalled one, or reopen an ended one.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import epoch_micros
from docketry.functions.sql import to_columns
from docketry.operators.joins import lookup

STALL_TIMEOUT = "5 minutes"


def summarize_batch_progress(cells: DataFrame) -> DataFrame:
    """Return the maximum ``row_no`` per batch and landing time.

    The result can be used in place of ``cells``, including as input to this function.
    """
    return cells.groupBy("doc_id", "batch_no", "landed_at").agg(
        F.max("row_no").alias("row_no")
    )


def get_latest_landing_time(cells: DataFrame) -> datetime | None:
    """Return the cutoff for evaluating captures. Inactivity after it may just be data that has not landed yet."""
    return cells.agg(F.max("landed_at")).first()[0]


def status_periods(
    cells: DataFrame, runs: DataFrame, until: datetime | None
) -> DataFrame:
    """Return one row per run and period of constant ``capture_status``, from the run's start up to ``until``.

    ``status_from`` is the period's start time, ``last_row`` the highest row landed by then, and ``is_current`` flags
    each run's last period. Runs without cells are included. Cells that landed before the run started are treated as
    landing at its start time.
    """
    deadline = f"instant + INTERVAL {STALL_TIMEOUT}"
    deadline_passed = (
        f"{deadline} <= TIMESTAMP_NTZ '{until.isoformat()}'" if until else "false"
    )
    status_changed = f"""previous IS NULL OR (pairs > 0) <> (pairs - new_pairs > 0)
        OR (pairs = 0 AND instant > previous + INTERVAL {STALL_TIMEOUT})"""
    is_stalled = f"pairs = 0 AND coalesce({deadline} < following, {deadline_passed})"
    periods = f"""stack(2, {status_changed}, instant, if(pairs > 0, 'ENDED', 'OPEN'), {is_stalled}, {deadline}, 'STALLED')
        AS (begins, status_from, capture_status)"""
    return (
        _add_running_state(_build_capture_events(cells, runs))
        .selectExpr("doc_id", "last_row", periods)
        .filter("begins")
        .selectExpr(
            "doc_id",
            "status_from",
            "capture_status",
            "last_row",
            "lead(status_from) OVER (PARTITION BY doc_id ORDER BY status_from) IS NULL AS is_current",
        )
    )


def _build_capture_events(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's start and landing events.

    ``top_row`` is the highest row landed in the event. ``new_pairs`` is the change in the number of consecutive batch
    pairs that have the same last row.
    """
    pair_window = "OVER (PARTITION BY doc_id, pair ORDER BY landed_at)"
    pair_sides = "stack(2, batch_no + 0L, row_no, NULL, batch_no - 1L, NULL, row_no) AS (pair, earlier, later)"
    landing_events = (
        cells.selectExpr("doc_id", "landed_at", pair_sides)
        .groupBy("doc_id", "pair", "landed_at")
        .agg(*to_columns("max(earlier) AS earlier", "max(later) AS later"))
        .selectExpr(
            "*",
            f"if(max(earlier) {pair_window} = max(later) {pair_window}, 1, 0) AS is_equal",
        )
        .selectExpr(
            "doc_id",
            "landed_at",
            "earlier AS top_row",
            f"is_equal - lag(is_equal, 1, 0) {pair_window} new_pairs",
        )
    )
    start_events = runs.selectExpr("doc_id", "started_at", "0 AS new_pairs")
    return (
        lookup(landing_events, runs.select("doc_id", "started_at"), ["doc_id"])
        .unionByName(start_events, allowMissingColumns=True)
        .groupBy("doc_id", F.expr("greatest(landed_at, started_at) AS instant"))
        .agg(*to_columns("max(top_row) AS top_row", "sum(new_pairs) AS new_pairs"))
    )


def _add_running_state(events: DataFrame) -> DataFrame:
    """Add the cumulative ``pairs`` and ``last_row``, and the ``previous`` and ``following`` event timestamps.

    One window covers a single minute of a run and the other has one row per minute, so both partition sizes are bounded
    by time rather than by data volume.
    """
    bucketed = events.selectExpr(
        "*", f"{epoch_micros('instant')} DIV 60000000 AS minute"
    )
    by_minute = "PARTITION BY doc_id ORDER BY minute"
    prior_minutes = (
        f"OVER ({by_minute} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    minute_summary = (
        bucketed.groupBy("doc_id", "minute")
        .agg(
            *to_columns(
                "sum(new_pairs) pairs",
                "max(top_row) top_row",
                "min(instant) opening",
                "max(instant) closing",
            )
        )
        .selectExpr(
            "doc_id",
            "minute",
            f"coalesce(sum(pairs) {prior_minutes}, 0) AS pairs_before",
            f"max(top_row) {prior_minutes} AS row_before",
            f"lag(closing) OVER ({by_minute}) AS instant_before",
            f"lead(opening) OVER ({by_minute}) AS instant_after",
        )
    )
    within_minute = "OVER (PARTITION BY doc_id, minute ORDER BY instant)"
    return bucketed.join(minute_summary, ["doc_id", "minute"], "left").selectExpr(
        "doc_id",
        "instant",
        "new_pairs",
        f"pairs_before + sum(new_pairs) {within_minute} AS pairs",
        f"greatest(row_before, max(top_row) {within_minute}) AS last_row",
        f"coalesce(lag(instant) {within_minute}, instant_before) AS previous",
        f"coalesce(lead(instant) {within_minute}, instant_after) AS following",
    )
