"""Strict extraction that keeps an older debt list rather than writing an incomplete one."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.courts import LAYOUTS
from docketry.functions.sql import case_when
from docketry.plans.extraction.daily_files import (
    ParsedCourt,
    build_registry_quarantine_entries,
    run_quarantine_table,
)
from docketry.plans.extraction.dispatch import get_allowed_runs, ready_runs
from docketry.session import run_concurrently
from docketry.sources.landing import Landing
from docketry.workspace import materialize, new_folder_path

_FAILURES_SCHEMA = "doc_id BIGINT, reason STRING"
_COUNTS_SCHEMA = "doc_id BIGINT, rows_written BIGINT, rows_withheld BIGINT"


def fail_fast_extraction(
    spark: SparkSession,
    data_dir: str,
    save_folder: str | None = None,
    court: str | None = None,
    entity_code: str | None = None,
) -> DataFrame:
    """Write each entity's daily file from that day's latest error-free run, and return each run's outcome.

    The outcome is FAILED (with the ``reason`` for the first error), REPLACED (by a later valid run) or WRITTEN (with
    the file's row counts). A failed run never creates, modifies or deletes a file, and does not block other runs.
    The quarantine table records runs that fail registry validation, withheld rows and the position of every error.

    ``court`` and ``entity_code`` restrict the job, and the data it reads, to matching runs.
    """
    save_folder = save_folder or new_folder_path(spark, "daily-files")
    landing = Landing(spark, data_dir)
    for column, value in (("court", court), ("entity_code", entity_code)):
        landing = (
            landing
            if value is None
            else landing.only(landing.runs().filter(F.col(column) == value))
        )
    runs = landing.runs()

    sources = {
        code: layout.source for code, layout in LAYOUTS.items() if court in (None, code)
    }
    landing_by_court = landing.in_parts(runs.selectExpr("*", "court AS part"), sources)
    parsed_courts = run_concurrently(
        spark,
        *(
            partial(ParsedCourt, landing_by_court[code], LAYOUTS[code])
            for code in sources
        ),
    )
    failed = _union_court_results(
        spark,
        [parsed.failed_runs().select("doc_id", "reason") for parsed in parsed_courts],
        _FAILURES_SCHEMA,
    )
    runs_to_write = materialize(
        ready_runs(runs.join(failed, "doc_id", "left_anti"), landing), "writers"
    )

    def save_court(code: str, parsed: ParsedCourt) -> DataFrame:
        files = parsed.save(
            runs_to_write.filter(F.col("court") == code), save_folder, strict=True
        )
        return parsed.count_saved(files, save_folder)

    counts = _union_court_results(
        spark,
        run_concurrently(
            spark, *(partial(save_court, *pair) for pair in zip(sources, parsed_courts))
        ),
        _COUNTS_SCHEMA,
    )
    quarantine = run_quarantine_table(spark, save_folder)
    quarantine.write(build_registry_quarantine_entries(runs, landing))
    quarantine.compact()

    written = runs_to_write.select("doc_id").join(counts, "doc_id", "left").fillna(0)
    outcome_expr = case_when(
        {"FAILED": "reason IS NOT NULL", "REPLACED": "rows_written IS NULL"}, "WRITTEN"
    )
    return (
        get_allowed_runs(runs, landing)
        .join(failed, "doc_id", "left")
        .join(written, "doc_id", "left")
        .selectExpr(
            *("doc_id", "court", "entity_code", "snapshot_date", "file_name"),
            *(f"{outcome_expr} AS outcome", "reason", "rows_written", "rows_withheld"),
        )
    )


def _union_court_results(
    spark: SparkSession, of_courts: list[DataFrame], schema: str
) -> DataFrame:
    return materialize(
        reduce(DataFrame.union, of_courts or [spark.createDataFrame([], schema)]),
        "run-outcomes",
    )
