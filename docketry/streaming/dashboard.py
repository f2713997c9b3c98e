"""Streaming jobs over the scroll batches of the Amazonas dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docketry.courts import tjam
from docketry.functions.sql import alias_exprs, map_names_to_elements, to_columns
from docketry.operators.joins import lookup, filter_by_ids
from docketry.paths import ClusterPath
from docketry.sinks.tables import UpsertTable
from docketry.sources.landing import Landing
from docketry.streaming.expiring import EVENT_TIME, HORIZON_HOURS, ExpiringJob
from docketry.streaming.job import SingleCourtJob, RecomputingJob
from docketry.workspace import IterationTable

SESSION_GAP = "5 minutes"

_READING_COLUMNS = (
    "doc_id",
    "row_no",
    "col_no",
    "coalesce(cell_text, '') AS cell_text",
)


class CellReadings(ExpiringJob):
    """Deduplicate cell readings by position and text across overlapping scroll batches. Null text counts as empty."""

    source = "grid_cells"

    def through_state(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate readings within the watermark. The state stores a hash instead of the full text."""
        hashed = stream_df.selectExpr(*_READING_COLUMNS, EVENT_TIME).withColumn(
            "reading", F.xxhash64("cell_text")
        )
        return hashed.dropDuplicatesWithinWatermark(
            ["doc_id", "row_no", "col_no", "reading"]
        ).drop("reading")

    def without_state(self, runs: DataFrame) -> DataFrame:
        """Return the readings of the given runs that are not in the table yet."""
        arrived, written = (
            filter_by_ids(df, runs, "doc_id")
            for df in (self.arrived(self.source), self.result())
        )
        return (
            arrived.selectExpr(*_READING_COLUMNS)
            .distinct()
            .join(written, written.columns, "left_anti")
        )

    def absorb(self, rows: DataFrame, runs: DataFrame) -> None:
        """Append the rows to the Parquet table ``table``."""
        rows.write.parquet(f"{self.folder}/table", mode="append")

    def result(self) -> DataFrame:
        """Return all readings appended so far."""
        ClusterPath(self.spark, f"{self.folder}/table").make_folder()
        reader = self.spark.read.schema(
            "doc_id BIGINT, row_no INT, col_no INT, cell_text STRING"
        )
        return reader.parquet(f"{self.folder}/table")


class GridRows(SingleCourtJob):
    """Maintain the typed debt list. A late row with a lower ``batch_no`` replaces the stored one, valid or not.

    The stream is stateless. Each stored row keeps the raw texts it was parsed from, so new cells are merged directly
    into the table, however late they arrive. The merge is idempotent, and unchanged rows, such as those in the overlap
    of two scroll batches, are not rewritten.
    """

    source = "grid_cells"
    court = "tjam"

    def __init__(
        self, landing: Landing, folder: str | None = None, inbox: str | None = None
    ):
        super().__init__(landing, folder, inbox)
        self._table = UpsertTable(self.spark, f"{self.folder}/table", tjam.GRID_ROW_KEY)
        self._sightings = IterationTable("grid-sightings")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Upsert each micro-batch's new and changed rows into ``table``."""
        return self.of_court(stream_df, self.court).writeStream.foreachBatch(
            self._merge
        )

    def written(self) -> DataFrame:
        """Return the current parsed version of every grid row."""
        return self._table.read().drop("texts")

    def result(self) -> DataFrame:
        """Return the valid rows with their source ``batch_no``."""
        return super().result().filter("reason IS NULL").drop("reason")

    def quarantine(self) -> DataFrame:
        """Return the position and reason of each currently rejected row."""
        return tjam.LAYOUT.rejects(super().result())

    def _merge(self, cells: DataFrame, _batch_id: int) -> None:
        key_cols = tjam.GRID_ROW_KEY
        texts_expr = f"array({', '.join(tjam.COLUMN_HEADERS)}) AS texts"
        updates = tjam.first_sightings(cells).selectExpr(
            *key_cols, "batch_no", texts_expr
        )
        if self._table.exists():
            updates = self._news(self._sightings.replace(updates, self.spark))
        wide_df = updates.sortWithinPartitions(*key_cols).selectExpr(
            "*", *alias_exprs(map_names_to_elements("texts", tjam.COLUMN_HEADERS))
        )
        self._table.write(tjam.typed_rows(wide_df, "texts"))
        self._table.compact()

    def _news(self, updates: DataFrame) -> DataFrame:
        """Return the updates that are new, have a lower ``batch_no`` than the stored row, or fill its empty cells."""
        key_cols = list(tjam.GRID_ROW_KEY)
        stored = filter_by_ids(self._table.read(), updates, "doc_id").selectExpr(
            *key_cols, "struct(batch_no, texts) AS old"
        )
        merged_texts = (
            "zip_with(old.texts, texts, (known, shown) -> if(known = '', shown, known))"
        )
        return (
            updates.join(stored, key_cols, "left")
            .selectExpr(
                *key_cols,
                "batch_no",
                "old",
                f"if(batch_no = old.batch_no, {merged_texts}, texts) AS texts",
            )
            .filter(
                "old IS NULL OR batch_no < old.batch_no OR (batch_no = old.batch_no AND texts <> old.texts)"
            )
            .drop("old")
        )


class ScrollSessions(RecomputingJob):
    """Sessionize the scroll activity of each run. A late cell may merge two sessions."""

    source = "grid_cells"

    def facts(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate the time and row range of each scroll batch per time slot.

        Slots are tumbling windows as long as the session gap, so a slot never spans two sessions.
        """
        return batch_df.groupBy(
            "doc_id", F.window("landed_at", SESSION_GAP).start.alias("slot"), "batch_no"
        ).agg(
            *to_columns(
                "min(landed_at) AS first_at",
                "max(landed_at) AS last_at",
                "min(row_no) AS first_row",
                "max(row_no) AS last_row",
            )
        )

    def conclude(self, facts: DataFrame) -> DataFrame:
        """Merge slots into sessions. The window has one row per slot, so it is bounded by time, not data volume."""
        over_clause = "OVER (PARTITION BY doc_id ORDER BY slot)"
        sessions = (
            facts.groupBy("doc_id", "slot")
            .agg(*to_columns("min(first_at) AS first_at", "max(last_at) AS last_at"))
            .selectExpr(
                "*",
                f"first_at > lag(last_at) {over_clause} + INTERVAL {SESSION_GAP} AS after_gap",
            )
            .selectExpr(
                "doc_id", "slot", f"count_if(after_gap) {over_clause} AS session_no"
            )
        )
        return (
            lookup(facts, sessions, ["doc_id", "slot"], "left")
            .groupBy("doc_id", "session_no")
            .agg(
                *to_columns(
                    "min(first_at) AS session_start",
                    "max(last_at) AS session_end",
                    "count(DISTINCT batch_no) AS batch_count",
                    "min(first_row) AS first_row",
                    "max(last_row) AS last_row",
                )
            )
            .drop("session_no")
        )


def stream_grid_cells_once(
    spark: SparkSession,
    data_dir: str,
    save_folder: str | None = None,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Stream all landed scroll batches into a table of distinct cell readings.

    Deduplication state is kept for ``horizon_hours``. Later arrivals are deduplicated against the table.
    """
    return CellReadings(
        Landing(spark, data_dir), save_folder, horizon_hours=horizon_hours
    ).backfill()


def stream_grid_rows(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Stream all landed scroll batches into the typed Amazonas debt list."""
    return GridRows(Landing(spark, data_dir), save_folder).backfill()


def stream_scroll_sessions(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Stream all landed scroll batches into sessions, which show where scrolling stalled or batches landed late."""
    return ScrollSessions(Landing(spark, data_dir), save_folder).backfill()
