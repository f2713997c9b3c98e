"""Streaming jobs over the responses of the paged court sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.courts import tjmg
from docketry.functions import envelopes
from docketry.functions.dates import epoch_micros
from docketry.functions.sql import with_columns_once, to_columns
from docketry.operators.joins import lookup, filter_by_ids
from docketry.operators.responses import (
    OK,
    RESPONSE_KEY,
    summarize_court_responses,
    distinct_pages,
)
from docketry.sinks.tables import AppendTable
from docketry.sources.landing import Landing
from docketry.streaming.expiring import HORIZON_HOURS, ExpiringJob
from docketry.streaming.job import SingleCourtJob, RecomputingJob

LATE_THRESHOLD = "30 minutes"


class PagedRows(SingleCourtJob, ExpiringJob):
    """Append typed Minas Gerais rows as their pages land. Duplicate pages are ignored."""

    source = "payloads"
    court = "tjmg"

    def __init__(
        self,
        landing: Landing,
        folder: str | None = None,
        inbox: str | None = None,
        horizon_hours: int = HORIZON_HOURS,
    ):
        super().__init__(landing, folder, inbox, horizon_hours)
        self._table = AppendTable(self.spark, f"{self.folder}/table")

    def through_state(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate pages within the watermark and parse them as the batch export does. State holds no bodies."""
        pages = self.of_court(stream_df, self.court).filter("seq > 0")
        return tjmg.parse(pages.dropDuplicatesWithinWatermark(list(RESPONSE_KEY)))

    def without_state(self, runs: DataFrame) -> DataFrame:
        """Parse the pages of the given runs that are not in the table yet."""
        runs = runs.join(self.runs_of_others(self.court), "doc_id", "left_anti")
        pages = filter_by_ids(self.arrived(self.source), runs, "doc_id")
        if self._table.exists():
            parsed_keys = (
                filter_by_ids(self.written(), runs, "doc_id")
                .select(*RESPONSE_KEY)
                .distinct()
            )
            pages = pages.join(parsed_keys, list(RESPONSE_KEY), "left_anti")
        return tjmg.parse(distinct_pages(pages))

    def absorb(self, rows: DataFrame, runs: DataFrame) -> None:
        """Append the rows in a single load, so that each page is written atomically."""
        self._table.write(rows)
        self._table.compact()

    def written(self) -> DataFrame:
        """Return all parsed rows appended so far."""
        return self._table.read()

    def result(self) -> DataFrame:
        """Return the valid rows with their page's landing time."""
        return super().result().filter("reason IS NULL").drop("reason")

    def quarantine(self) -> DataFrame:
        """Return the position and reason of each invalid page and rejected row."""
        return tjmg.LAYOUT.rejects(super().result())


class RunCompleteness(SingleCourtJob, RecomputingJob):
    """Track whether and when each Minas Gerais run has all its planned pages. Pages may arrive before the total."""

    source = "payloads"
    court = "tjmg"

    def facts(self, batch_df: DataFrame) -> DataFrame:
        """Return the response metadata without the bodies."""
        summaries = summarize_court_responses(batch_df, self.court, tjmg.TABLE_ID)
        facts = summaries.selectExpr(
            *RESPONSE_KEY, "start_row", "landed_at", "verdict", "total_records"
        )
        return lookup(facts, self.runs_of_others(self.court), ["doc_id"], "left_anti")

    def written(self) -> DataFrame:
        """Return the current status of every run."""
        return self._table.read()

    def conclude(self, facts: DataFrame) -> DataFrame:
        """Count the planned offsets that have a valid page."""
        search_filter = "FILTER (WHERE seq = 0 AND total_records >= 0)"
        searches = facts.groupBy("doc_id").agg(
            *to_columns(
                f"max(total_records) {search_filter} AS total",
                f"max(landed_at) {search_filter} AS searched_at",
            )
        )
        valid_pages = (
            facts.filter(f"verdict = '{OK}' AND start_row % {tjmg.PAGE_SIZE} = 0")
            .groupBy("doc_id", "start_row")
            .agg(F.expr("min(landed_at) AS landed_at"))
        )
        page_counts = (
            lookup(valid_pages, searches, ["doc_id"])
            .filter("start_row BETWEEN 0 AND total")
            .groupBy("doc_id")
            .agg(*to_columns("count(*) AS pages", "max(landed_at) AS last_page_at"))
        )
        planned_pages = f"total DIV {tjmg.PAGE_SIZE} + 1"
        return searches.join(page_counts, "doc_id", "left").selectExpr(
            "doc_id",
            f"coalesce({planned_pages}, 0) AS planned_pages",
            "coalesce(pages, 0) AS landed_pages",
            f"(pages = {planned_pages}) IS TRUE AS is_complete",
            f"if(pages = {planned_pages}, greatest(searched_at, last_page_at), NULL) AS completed_at",
        )


class LandingHours(RecomputingJob):
    """Aggregate response count, body size, and malformed and late counts per court and clock hour.

    Responses of an unlisted run have no court yet. They are grouped by the run's ``doc_id`` instead, and their hours
    are recomputed once the run is listed. The stream is stateless, regardless of how many responses have landed.
    """

    source = "payloads"
    unit = "hour_id"

    def catch_up(self) -> None:
        """Process new responses, then recompute the hours with responses whose runs have since been listed."""
        super().catch_up()
        if self._table.exists():
            stale_hours = lookup(
                self._waiting(),
                self.landing.runs().select("doc_id"),
                ["doc_id"],
                "left_semi",
            )
            if not stale_hours.isEmpty():
                self.revise(stale_hours)

    def facts(self, batch_df: DataFrame) -> DataFrame:
        """Compute per-response metrics map-side, so that bodies are never shuffled or stored."""
        metrics = with_columns_once(
            batch_df, envelope=envelopes.parse("body")
        ).selectExpr(
            *RESPONSE_KEY,
            "landed_at",
            "coalesce(length(body), 0) AS body_chars",
            f"{envelopes.is_malformed('envelope')} AS malformed",
        )
        by_hour = metrics.withColumn(
            "hour_start", F.window("landed_at", "1 hour").start
        )
        return by_hour.selectExpr("*", f"{epoch_micros('hour_start')} AS {self.unit}")

    def conclude(self, facts: DataFrame) -> DataFrame:
        """Deduplicate responses and aggregate them by hour and court, using ``doc_id`` for unlisted runs."""
        return (
            lookup(
                facts.dropDuplicates(list(RESPONSE_KEY)),
                self.landing.runs(),
                ["doc_id"],
                "left",
            )
            .groupBy(
                self.unit,
                "court",
                "hour_start",
                F.expr("if(court IS NULL, doc_id, NULL) AS doc_id"),
            )
            .agg(
                *to_columns(
                    "count(*) AS response_count",
                    "sum(body_chars) AS body_chars",
                    "count_if(malformed) AS broken_count",
                    f"count_if(landed_at > started_at + INTERVAL {LATE_THRESHOLD}) AS late_count",
                )
            )
        )

    def result(self) -> DataFrame:
        """Return the hourly statistics for every court, as of the last :meth:`catch_up`."""
        return super().result().filter("court IS NOT NULL").drop(self.unit, "doc_id")

    def waiting_runs(self) -> DataFrame:
        """Return the ``doc_id`` of each run whose responses are not counted yet because it was not listed."""
        return self._waiting().select("doc_id").distinct()

    def _waiting(self) -> DataFrame:
        return super().result().filter("court IS NULL")


def stream_paged_rows(
    spark: SparkSession,
    data_dir: str,
    save_folder: str | None = None,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Stream all landed responses into a table of typed Minas Gerais rows.

    Deduplication state is kept for ``horizon_hours``. Later arrivals are deduplicated against the table.
    """
    return PagedRows(
        Landing(spark, data_dir), save_folder, horizon_hours=horizon_hours
    ).backfill()


def stream_run_completeness(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Stream all landed responses into a table that tracks the completeness of each Minas Gerais run."""
    return RunCompleteness(Landing(spark, data_dir), save_folder).backfill()


def stream_landing_windows(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Stream all landed responses into hourly monitoring statistics for the paged feeds."""
    return LandingHours(Landing(spark, data_dir), save_folder).backfill()
