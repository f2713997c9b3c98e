"""Streaming job that detects when a dashboard capture ends or stalls."""

from collections.abc import Iterable, Iterator
from datetime import datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from docketry.functions.dates import epoch_micros
from docketry.operators.joins import filter_by_ids
from docketry.paths import ClusterPath
from docketry.plans.audits import captures
from docketry.sinks.tables import AppendTable, ReplaceByKeyTable
from docketry.sources.landing import SCHEMAS, Landing
from docketry.streaming.job import StreamJob


class CaptureEnds(StreamJob):
    """Tracks each capture's OPEN, STALLED and ENDED periods; see :mod:`docketry.plans.audits.captures`.

    A run is evaluated when it is listed, whenever its cells arrive (in any order), and when it becomes inactive. Only
    inactivity detection needs state: one event-time timer per active run, driven by arrivals across all runs.
    Evaluation reads the run's progress from a table, so it scales across tasks. Cells may arrive before their run.
    """

    source = "grid_cells"

    def __init__(
        self, landing: Landing, folder: str | None = None, inbox: str | None = None
    ):
        super().__init__(landing, folder, inbox)
        self._announced = f"{self.folder}/announced"
        self._sightings = AppendTable(self.spark, f"{self.folder}/sightings")
        self._table = ReplaceByKeyTable(self.spark, f"{self.folder}/table", ["doc_id"])

    def catch_up(self) -> None:
        """Register newly listed runs before catching up, so that even runs with no cells get a timer."""
        ClusterPath(self.spark, self._announced).make_folder()
        known_runs_df = self.spark.read.schema(SCHEMAS["listing_runs"]).parquet(
            self._announced
        )
        new_runs_df = self.landing.runs("tjam").join(
            known_runs_df, "doc_id", "left_anti"
        )
        if not new_runs_df.isEmpty():
            new_runs_df.write.parquet(self._announced, mode="append")
        super().catch_up()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer over the cells plus a ``doc_id``-only row for each run that starts or becomes inactive."""
        run_starts_df = self.stream_of("listing_runs", self._announced)
        due_runs_df = run_starts_df.select("doc_id").union(
            detect_inactive_runs(stream_df, run_starts_df)
        )
        events_df = stream_df.drop("col_no", "cell_text").unionByName(
            due_runs_df, allowMissingColumns=True
        )
        return events_df.writeStream.foreachBatch(self._judge)

    def result(self) -> DataFrame:
        """Return each run's status periods, based on the cells received so far."""
        return self._table.read()

    def _judge(self, events_df: DataFrame, _batch_id: int) -> None:
        due_runs_df = self._sightings.write(
            captures.summarize_batch_progress(events_df)
        ).select("doc_id")
        if due_runs_df.isEmpty() and self._table.exists():
            return
        progress_df = self._sightings.read().where("batch_no IS NOT NULL")
        runs_df = self.landing.runs("tjam")
        if as_of := captures.get_latest_landing_time(progress_df):
            due_runs_df = due_runs_df.union(
                _get_runs_due_at_boundary(
                    progress_df.select("doc_id", "landed_at").union(
                        runs_df["doc_id", "started_at"]
                    ),
                    as_of,
                )
            )
        runs_df = runs_df.join(due_runs_df.distinct(), "doc_id", "left_semi")
        self._table.write(
            captures.status_periods(
                filter_by_ids(progress_df, due_runs_df, "doc_id"), runs_df, as_of
            )
        )
        self._sightings.compact()
        self._table.compact()


def detect_inactive_runs(cells: DataFrame, run_starts_df: DataFrame) -> DataFrame:
    """Emit a run's ``doc_id`` once event time in ``cells`` is ``STALL_TIMEOUT`` past the run's last activity.

    The watermark delay equals the timeout, so the watermark reaches a run's last activity when the run times out, and
    any events dropped as late have already timed out. The state is one timestamp per active run.
    """
    arrivals_df = cells.selectExpr("doc_id", f"{epoch_micros('landed_at')} AS micros")
    latest_arrivals_df = arrivals_df.mapInArrow(
        _preaggregate_latest_per_run, arrivals_df.schema
    )
    activity_df = latest_arrivals_df.selectExpr(
        "*", "timestamp_micros(micros) heard_at"
    ).withWatermark("heard_at", captures.STALL_TIMEOUT)
    # Runs are listed ahead of their cells, so union the start events after withWatermark to avoid advancing it.
    start_events_df = run_starts_df.selectExpr(
        "doc_id", f"{epoch_micros('started_at')} AS micros", "timestamp_micros(micros)"
    )
    events_by_run = activity_df.union(start_events_df).groupBy("doc_id")
    return events_by_run.applyInPandasWithState(
        _update_inactivity_timer,
        "doc_id BIGINT",
        "heard_ms BIGINT",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def stream_capture_end(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Stream all landed scroll batches and return the periods in which each capture was open, stalled or ended."""
    return CaptureEnds(Landing(spark, data_dir), save_folder).backfill()


def _preaggregate_latest_per_run(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate to reduce rows from large runs, since Spark does no partial aggregation before a stateful UDF."""
    for batch in batches:
        latest_per_run = (
            pa.table(batch).group_by("doc_id").aggregate([("micros", "max")])
        )
        yield from latest_per_run.select(["doc_id", "micros_max"]).rename_columns(
            batch.schema.names
        ).to_batches()


def _update_inactivity_timer(
    key: tuple[int], signs: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    last_activity_ms = max(
        [
            *(state.getOption or ()),
            *(int(batch["micros"].max()) // 1000 for batch in signs if len(batch)),
        ]
    )
    if last_activity_ms >= state.getCurrentWatermarkMs():
        state.update((last_activity_ms,))
        state.setTimeoutTimestamp(max(last_activity_ms, 1))
    else:
        state.remove()
        yield pd.DataFrame({"doc_id": key})


def _get_runs_due_at_boundary(signs: DataFrame, as_of: datetime) -> DataFrame:
    """Return runs that time out within the millisecond of ``as_of``, as timers fire only after it has elapsed."""
    cutoff_template = f"TIMESTAMP_NTZ '{{}}' - INTERVAL {captures.STALL_TIMEOUT}"
    lower_bound, upper_bound = (
        cutoff_template.format(as_of.isoformat(timespec=unit))
        for unit in ("milliseconds", "microseconds")
    )
    return signs.where(f"landed_at BETWEEN {lower_bound} AND {upper_bound}").select(
        "doc_id"
    )
