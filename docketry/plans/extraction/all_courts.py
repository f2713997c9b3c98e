"""Daily incremental extraction for all courts. Reruns process only unfinished or changed runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.courts import LAYOUTS, RAW_TABLES
from docketry.plans.extraction.daily_files import (
    ParsedCourt,
    build_registry_quarantine_entries,
    run_quarantine_table,
)
from docketry.plans.extraction.dispatch import ready_runs
from docketry.session import run_concurrently
from docketry.sinks.tables import UpsertTable
from docketry.sources.fingerprints import add_fingerprints
from docketry.sources.landing import Landing
from docketry.sources.save_folder import list_files
from docketry.workspace import materialize, new_folder_path


def finished_runs_table(spark: SparkSession, save_folder: str) -> UpsertTable:
    """Return the state table of runs whose output file and quarantine entries are fully written.

    Columns are ``doc_id, fingerprint, rows_written, rows_withheld``. The fingerprint covers the run's landed data
    and the path and size of its output file.
    """
    return UpsertTable(spark, f"{save_folder}/_finished_runs", ["doc_id"])


def all_courts_extraction(
    spark: SparkSession,
    data_dir: str,
    save_folder: str | None = None,
    strict: bool = False,
    redo: bool = False,
    runs_per_group: int = 100_000,
) -> DataFrame:
    """Write the daily file for every READY run and return the written and withheld row counts per file.

    Courts are extracted concurrently, so a failure in one does not block the others. Each court commits its progress
    in batches of about ``runs_per_group`` runs. A rerun with the same ``save_folder`` extracts only runs that are
    unfinished, are new or have received more data, and runs whose file is missing, has changed size or needs a new
    name. Raw data for other runs is not read. ``redo`` forces a full refresh, for example after a layout change.
    With ``strict``, a run with a validation error writes nothing and reports zero rows.
    """
    save_folder = save_folder or new_folder_path(spark, "daily-files")
    landing = Landing(spark, data_dir)
    quarantine = run_quarantine_table(spark, save_folder)
    state_table = finished_runs_table(spark, save_folder)
    ready = add_fingerprints(
        ready_runs(landing.runs(), landing),
        landing,
        RAW_TABLES,
        f"{save_folder}/_files_seen",
    )
    ready = pending = materialize(
        ready.withColumn("fingerprint", F.xxhash64("fingerprint", F.lit(strict))),
        "ready",
    )
    if state_table.exists() and not redo:
        pending = materialize(
            _get_pending_runs(
                ready, state_table.read(), list_files(spark, save_folder)
            ),
            "pending",
        )
    pending, court_batches = _batch_runs(pending, runs_per_group)
    sources = {
        batch_id: LAYOUTS[court].source
        for court, batch_ids in court_batches.items()
        for batch_id in batch_ids
    }
    landing_by_batch = landing.only(pending).in_parts(pending, sources)

    def extract_court(court: str) -> None:
        for batch_id in court_batches[court]:
            runs = pending.filter(F.col("part") == batch_id)
            parsed = ParsedCourt(landing_by_batch[batch_id], LAYOUTS[court])
            files = parsed.save(runs, save_folder, strict)
            runs_with_size = runs.join(files.select("doc_id", "size"), "doc_id", "left")
            finished_runs = runs_with_size.selectExpr(
                "doc_id", f"{_fingerprint_with_file('size')} AS fingerprint"
            )
            state_table.write(
                finished_runs.join(
                    parsed.count_saved(files, save_folder), "doc_id", "left"
                )
            )

    run_concurrently(
        spark,
        lambda: quarantine.write(
            build_registry_quarantine_entries(landing.runs(), landing)
        ),
        *(partial(extract_court, court) for court in court_batches),
    )
    quarantine.compact()
    state_table.compact()

    zero_counts = ready.selectExpr(
        "doc_id", "0L AS rows_written", "0L AS rows_withheld"
    )
    return ready.join(
        state_table.read() if state_table.exists() else zero_counts, "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "court",
        "entity_code",
        "snapshot_date",
        "file_name",
        "coalesce(rows_written, 0) AS rows_written",
        "coalesce(rows_withheld, 0) AS rows_withheld",
    )


def _fingerprint_with_file(size: str) -> str:
    return f"xxhash64(fingerprint, path, {size})"


def _get_pending_runs(
    ready: DataFrame, finished: DataFrame, files: DataFrame
) -> DataFrame:
    """Return runs with no stored fingerprint matching either the current file or a strict-mode failure (no file)."""
    stored_fingerprints = finished.selectExpr("doc_id", "fingerprint AS recorded")
    joined = ready.join(files, "path", "left").join(
        stored_fingerprints, "doc_id", "left"
    )
    is_finished = f"recorded IN ({_fingerprint_with_file('size')}, {_fingerprint_with_file('NULL')})"
    return joined.filter(f"({is_finished}) IS NOT TRUE").select(ready.columns)


def _batch_runs(
    runs: DataFrame, runs_per_group: int
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Hash runs into batches, dropping courts that have no layout.

    Returns the runs with their batch ID in the ``part`` column, and the batch IDs for each court.
    """
    runs = runs.filter(F.col("court").isin(*LAYOUTS))
    batch_counts = {
        court: -(-count // runs_per_group)
        for court, count in runs.groupBy("court").count().collect()
    }
    num_batches = F.coalesce(
        *(
            F.when(F.col("court") == court, count)
            for court, count in batch_counts.items()
        ),
        F.lit(1),
    )
    court_batches = {
        court: [f"{court}-{i}" for i in range(count)]
        for court, count in batch_counts.items()
    }
    return (
        runs.withColumn(
            "part", F.concat_ws("-", "court", F.pmod(F.hash("doc_id"), num_batches))
        ),
        court_batches,
    )
