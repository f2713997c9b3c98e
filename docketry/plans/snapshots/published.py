"""Publish snapshots to a partitioned table and run point-in-time queries against it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry.courts import RAW_TABLES
from docketry.functions import money
from docketry.functions.sql import to_columns, case_when
from docketry.operators.snapshots import SNAPSHOT_KEY
from docketry.plans.audits.endings import WHOLE, run_endings
from docketry.plans.debts.changes import net_changes
from docketry.plans.extraction.dispatch import ready_runs
from docketry.plans.extraction.unified import unified_rows
from docketry.plans.snapshots.store import CLAIM_COLUMNS
from docketry.sinks.snapshots import SnapshotTable
from docketry.sources.fingerprints import add_fingerprints
from docketry.sources.landing import SCHEMAS, Landing
from docketry.workspace import materialize, new_folder_path

PUBLISHED = "PUBLISHED"

_OUTCOME = case_when(
    {
        "NOTHING_LANDED": "fingerprint = 0",
        "OUTDATED": "(started_at, doc_id) < (origin.started_at, origin.doc_id)",
        "UNCHANGED": "doc_id = origin.doc_id AND fingerprint = origin.fingerprint",
    },
    otherwise=PUBLISHED,
)
_SHOULD_PUBLISH = f"outcome = '{PUBLISHED}'"


def published_snapshots(spark: SparkSession, save_folder: str) -> SnapshotTable:
    """Return the snapshot table under ``save_folder``, which uses the ``saved_rows`` schema."""
    return SnapshotTable(
        spark, f"{save_folder}/_tables/snapshots", SCHEMAS["saved_rows"]
    )


def daily_snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    save_folder: str | None = None,
    whole_only: bool = False,
) -> DataFrame:
    """Extract the READY runs of all courts into the snapshot table, overwriting only the partitions that change.

    Returns every READY run with its ``outcome``, plus ``rows_written`` and ``amount_written`` read back from the table:

    - PUBLISHED: the run overwrote its entity's entire snapshot for that date, even if it has fewer valid rows or none.
    - UNCHANGED: the snapshot came from this run and no new data has landed since. The run is not parsed again.
    - OUTDATED: the snapshot came from a later run on the same date (e.g. from another data folder) and is retained.
    - NOTHING_LANDED: the run's raw data has not landed yet or has been removed, so nothing is overwritten.
    - INCOMPLETE: with ``whole_only``, a dashboard or paginated run is deferred until ``run_endings`` reports it as
      complete, so that claims missing from a truncated list are not mistaken for paid claims.

    Each snapshot records its source run, so a deleted or overwritten snapshot is restored on the next publish.
    Expire all of a run's raw data at once: after a partial deletion, the run is republished with the remaining data.
    """
    landing = Landing(spark, data_dir)
    save_folder = save_folder or new_folder_path(spark, "published")
    table = published_snapshots(spark, save_folder)
    seen_files_path = f"{save_folder}/_tables/snapshots_files_seen"
    runs = add_fingerprints(
        ready_runs(landing.runs(), landing), landing, RAW_TABLES, seen_files_path
    )
    runs = materialize(runs.drop("file_name", "path"), "ready-runs")
    run_outcomes = runs.join(
        table.origins(runs), list(SNAPSHOT_KEY), "left"
    ).selectExpr(*runs.columns, f"{_OUTCOME} AS outcome")
    run_outcomes = materialize(run_outcomes, "run-outcomes")
    if whole_only:
        run_outcomes = materialize(
            _hold_back_incomplete_runs(run_outcomes, landing), "run-outcomes"
        )

    runs_to_publish = run_outcomes.filter(_SHOULD_PUBLISH).selectExpr(
        "*", "struct(started_at, doc_id, fingerprint) AS origin"
    )
    if not runs_to_publish.isEmpty():
        table.publish(
            unified_rows(landing.only(runs_to_publish), CLAIM_COLUMNS),
            snapshots=runs_to_publish,
        )
    write_stats = (
        table.rows_of(runs_to_publish)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*to_columns("count(*) AS lines", f"{money.total('amount')} AS owed"))
    )
    return run_outcomes.join(
        materialize(write_stats, "written-snapshots"), list(SNAPSHOT_KEY), "left"
    ).selectExpr(
        *SNAPSHOT_KEY,
        "doc_id",
        "outcome",
        "coalesce(lines, 0) AS rows_written",
        "coalesce(owed, 0) AS amount_written",
    )


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    save_folder: str | None = None,
    day: str = "2024-09-30",
    court: str | None = None,
    entity_code: str | None = None,
    read_only: bool = False,
) -> DataFrame:
    """Publish all saved snapshots and return the debt lists as of ``day``, optionally filtered by court or entity.

    A snapshot stays in effect until the entity's next one, with no expiry. Each snapshot in ``saved_rows`` overwrites
    only the table's snapshot for the same entity and date. ``read_only`` queries the table without publishing.
    """
    as_of_date = date.fromisoformat(day)
    return _open_seeded_snapshot_table(spark, data_dir, save_folder, read_only).as_of(
        as_of_date, court, entity_code
    )


def period_changes(
    spark: SparkSession,
    data_dir: str,
    save_folder: str | None = None,
    since: str = "2024-06-30",
    day: str = "2024-12-31",
    court: str | None = None,
    entity_code: str | None = None,
    read_only: bool = False,
) -> DataFrame:
    """Return the claims ADDED, REMOVED or CHANGED between the snapshots as of ``since`` and as of ``day``.

    At most two snapshots per entity are read regardless of history length, so a claim both added and removed in
    between is not reported. Entities with no snapshot as of ``since`` have no baseline, and rows without a claim number
    cannot be matched; both are excluded. See ``snapshot_as_of`` for the other parameters.
    """
    start_date = date.fromisoformat(since)
    end_date = date.fromisoformat(day)
    table = _open_seeded_snapshot_table(spark, data_dir, save_folder, read_only)
    return net_changes(
        table.at_both_ends(start_date, end_date, court, entity_code), start_date
    )


def _hold_back_incomplete_runs(run_outcomes: DataFrame, landing: Landing) -> DataFrame:
    completeness = run_endings(
        landing.only(run_outcomes.filter(_SHOULD_PUBLISH))
    ).select("doc_id", "verdict")
    outcome_expr = f"if(verdict <> '{WHOLE}', 'INCOMPLETE', outcome) AS outcome"
    return run_outcomes.join(completeness, "doc_id", "left").selectExpr(
        "* EXCEPT (outcome, verdict)", outcome_expr
    )


def _open_seeded_snapshot_table(
    spark: SparkSession, data_dir: str, save_folder: str | None, read_only: bool
) -> SnapshotTable:
    table = published_snapshots(
        spark, save_folder or new_folder_path(spark, "published")
    )
    if not read_only:
        table.publish(Landing(spark, data_dir).table("saved_rows"))
    return table
