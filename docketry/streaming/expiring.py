"""Streaming jobs that evict state by watermark without dropping late data.

The *horizon* is the watermark delay. A run is *active* while its event times span no more than the horizon and trail
the latest event time seen before the micro-batch by less than the horizon. A stateful operator cannot have dropped or
evicted any row of an active run, so its output for that run is exact. Any other run is permanently *expired*
(``is_old``). When more data arrives for an expired run, the operator's output for it is ignored and a batch query
recomputes it from the inbox instead.

State is therefore bounded by the data that lands within the horizon. The horizon trades memory for batch work and does
not affect results.
"""

from abc import abstractmethod
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from docketry.functions.dates import epoch_micros
from docketry.functions.sql import to_columns
from docketry.operators.joins import lookup
from docketry.sinks.tables import UpsertTable
from docketry.sources.landing import SCHEMAS, Landing
from docketry.streaming.job import ARRIVAL_ORDER_COLUMNS, StreamJob
from docketry.workspace import IterationTable

HORIZON_HOURS = 72
EVENT_TIME = "event_time"


class ExpiringJob(StreamJob):
    """Base class for watermarked jobs over rows that belong to runs. Inbox files are re-read and must not be deleted.

    Attributes:
        skips_backlog: whether rows already beyond the horizon at query start bypass the state store, which marks their
            runs as expired. A new stream has no watermark yet and would otherwise store its full history only to
            evict it.
    """

    skips_backlog: ClassVar[bool] = False

    def __init__(
        self,
        landing: Landing,
        folder: str | None = None,
        inbox: str | None = None,
        horizon_hours: int = HORIZON_HOURS,
    ):
        super().__init__(landing, folder, inbox)
        self.horizon_hours = horizon_hours
        self._horizon_micros = horizon_hours * 3600 * 10**6
        self._ages = UpsertTable(self.spark, f"{self.folder}/run_ages", ["doc_id"])
        self._batch = IterationTable("stream-batch")

    @abstractmethod
    def through_state(self, *streams: DataFrame) -> DataFrame:
        """Build the stateful query. Each stream has an ``EVENT_TIME`` column whose watermark delay is the horizon."""

    @abstractmethod
    def without_state(self, runs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`through_state` would still emit for these runs if its state never expired."""

    @abstractmethod
    def absorb(self, rows: DataFrame, runs: DataFrame) -> None:
        """Write the rows from the stateful and batch paths. ``runs`` has every run in the batch, with ``is_old``."""

    def arrived(self, source: str) -> DataFrame:
        """Read all files in a source's inbox as a batch DataFrame."""
        reader = self.spark.read.schema(SCHEMAS[source]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.inboxes()[source])

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer. Each row's run ID and event time also bypass the state, so late rows are detected."""
        timestamped = [
            df.selectExpr(
                "*",
                f"timestamp_micros({epoch_micros(ARRIVAL_ORDER_COLUMNS[source])}) AS {EVENT_TIME}",
            )
            for source, df in zip(self.inboxes(), streams)
        ]
        arrival_markers = (
            df.selectExpr("doc_id", f"unix_micros({EVENT_TIME}) AS seen_at")
            for df in timestamped
        )
        watermarked = [
            df.withWatermark(EVENT_TIME, f"{self.horizon_hours} hours")
            for df in timestamped
        ]
        backlog_until = self._backlog_until() if self.skips_backlog else 0
        if backlog_until:
            watermarked = [
                df.filter(f"unix_micros({EVENT_TIME}) > {backlog_until}")
                for df in watermarked
            ]
        stateful_output = self.through_state(*watermarked)
        combined = stateful_output.drop(EVENT_TIME).unionByName(
            reduce(DataFrame.union, arrival_markers), allowMissingColumns=True
        )
        return combined.writeStream.foreachBatch(
            partial(self._take, backlog_until=backlog_until)
        )

    def _backlog_until(self) -> int:
        """Return the backlog cutoff in microseconds: the stored watermark, or else the latest time minus the horizon."""
        if self._ages.exists():
            bounds = [self._ages.read().selectExpr("released_until AS bound")]
        else:
            arrival_times = (
                self.arrived(source).select(ARRIVAL_ORDER_COLUMNS[source]).toDF("time")
                for source in self.inboxes()
            )
            bounds = [
                df.selectExpr(
                    f"{epoch_micros('time')} - {self._horizon_micros} AS bound"
                )
                for df in arrival_times
            ]
        return (
            reduce(DataFrame.union, bounds)
            .selectExpr("greatest(max(bound), 0)")
            .first()[0]
        )

    def _take(self, batch_df: DataFrame, batch_id: int, backlog_until: int) -> None:
        batch_df = self._batch.replace(batch_df, self.spark)
        if batch_df.isEmpty() and batch_id > 0:
            return
        runs = self._ages.write(
            self._aged(batch_df.filter("seen_at IS NOT NULL"), batch_id, backlog_until)
        )
        active_runs, expired_runs = (
            runs.filter(condition).select("doc_id")
            for condition in ("NOT is_old", "is_old")
        )
        rows = lookup(
            batch_df.filter("seen_at IS NULL").drop("seen_at"),
            active_runs,
            ["doc_id"],
            "left_semi",
        )
        if not expired_runs.isEmpty():
            rows = rows.unionByName(
                self.without_state(expired_runs), allowMissingColumns=True
            )
        self.absorb(rows, runs.select("doc_id", "is_old"))
        self._ages.compact()

    def _aged(
        self, arrival_markers: DataFrame, batch_id: int, backlog_until: int
    ) -> DataFrame:
        """Return the micro-batch's runs with their event-time range in microseconds and whether they have expired.

        A micro-batch retried after a failure expires all its runs, since some of their rows may already be written.
        Like the watermark, ``released_until`` never decreases, even if the job restarts with a longer horizon.
        """
        time_ranges = arrival_markers.groupBy("doc_id").agg(
            *to_columns("min(seen_at) first_at", "max(seen_at) last_at", "false is_old")
        )
        horizon = self._horizon_micros
        is_retry, released_until = False, backlog_until
        if self._ages.exists():
            stored_ages = self._ages.read()
            is_retry, released_until = stored_ages.selectExpr(
                f"(max(batch_id) >= {batch_id}) IS TRUE",
                f"greatest(max(released_until), {backlog_until})",
            ).first()
            time_ranges = time_ranges.union(
                stored_ages.join(time_ranges, "doc_id", "left_semi").select(
                    *time_ranges.columns
                )
            )
        exceeds_horizon = f"min(first_at) <= {released_until} OR max(last_at) - min(first_at) > {horizon}"
        return time_ranges.groupBy("doc_id").agg(
            *to_columns(
                "min(first_at) AS first_at",
                "max(last_at) AS last_at",
                f"bool_or(is_old) OR {is_retry} OR {exceeds_horizon} AS is_old",
                f"greatest(max(last_at) - {horizon}, {released_until}) AS released_until",
                f"{batch_id}L AS batch_id",
            )
        )
