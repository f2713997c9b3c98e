"""Base classes for streaming jobs: input folders (inboxes), checkpointing and historical backfill."""

import time
import uuid
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docketry.operators.joins import lookup, filter_by_ids
from docketry.paths import ClusterPath
from docketry.session import SHUFFLE_PARTITIONS, get_parallelism, with_settings
from docketry.sinks.tables import AppendTable, ReplaceByKeyTable, UpsertTable
from docketry.sources.landing import SCHEMAS, Landing
from docketry.workspace import new_folder_path

MAX_BATCH_ATTEMPTS = 3
BATCH_BYTES_PER_CORE = 256 * 2**20

# The column that defines each table's arrival order. A backfill hashes it to split the table into chunks.
ARRIVAL_ORDER_COLUMNS = {
    "grid_cells": "landed_at",
    "payloads": "landed_at",
    "listing_runs": "started_at",
    "saved_rows": "line_no",
}

# Defaults that the session can override: keep state off-heap, and don't let an idle source stall the watermark.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
}

# On a mounted disk this manager performs the same rename as the default one, through a much cheaper Hadoop code path.
MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files under ``inbox`` into a table. All state is stored in ``folder``.

    Attributes:
        source: the landing table that defines the schema of the input files.
    """

    source: ClassVar[str]

    def __init__(
        self, landing: Landing, folder: str | None = None, inbox: str | None = None
    ):
        self.landing = landing
        self.spark = landing.spark
        self.folder = folder or new_folder_path(self.spark, "stream")
        self.inbox = inbox or f"{self.folder}/inbox"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query and sink, given one streaming DataFrame for each of its :meth:`inboxes`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def inboxes(self) -> dict[str, str]:
        """Map each source table to its input folder."""
        return {self.source: self.inbox}

    def stream_of(self, source: str, folder: str) -> DataFrame:
        """Read a source table's files under ``folder`` as a stream."""
        ClusterPath(self.spark, folder).make_folder()
        return (
            self.spark.readStream.schema(SCHEMAS[source])
            .option("recursiveFileLookup", True)
            .option(
                "maxBytesPerTrigger",
                BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism,
            )
            .option("maxFileAge", "36500d")
            .parquet(folder)
        )

    def catch_up(self) -> None:
        """Resume from the checkpoint and process all available input."""
        streams = [
            self.stream_of(source, folder) for source, folder in self.inboxes().items()
        ]
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # Each partition commits a state store per micro-batch, so on a single machine more than one per core is costly.
        num_partitions = min(
            int(self.spark.conf.get(SHUFFLE_PARTITIONS)), get_parallelism(self.spark)
        )
        is_mounted = ClusterPath(self.spark, self.folder).uri().startswith("file:")
        defaults = STATE_SETTINGS | (MOUNTED_DISK_SETTINGS if is_mounted else {})
        state_settings = {
            name: self.spark.conf.get(name, None) or value
            for name, value in defaults.items()
        }
        with with_settings(
            self.spark, state_settings | {SHUFFLE_PARTITIONS: num_partitions}
        ):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    def watch(self, poll_interval_seconds: float | None) -> None:
        """Catch up again and again, or once if there is no pause.

        Each time the query starts afresh from its checkpoint, because a query that is left running never sees the
        runs added to ``listing_runs`` after its start.
        """
        self.catch_up()
        while poll_interval_seconds is not None:
            time.sleep(poll_interval_seconds)
            self.catch_up()

    def backfill(self, num_chunks: int = MAX_BATCH_ATTEMPTS) -> DataFrame:
        """Replay the full landing table through the stream, stopping after each chunk, and return the result.

        An interrupted backfill can be resumed with the same ``num_chunks``; no chunk is delivered twice.
        """
        inboxes = self.inboxes()
        staging_dir = f"{self.folder}/outbox/{uuid.uuid4().hex}"
        pending_by_source = {
            source: self._pack(source, num_chunks, f"{staging_dir}/{source}")
            for source in inboxes
        }
        if any(
            len(pending_chunks) < num_chunks
            for pending_chunks in pending_by_source.values()
        ):
            self.catch_up()
        for chunk_id in sorted(set().union(*pending_by_source.values())):
            for source, pending_chunks in pending_by_source.items():
                if chunk_id in pending_chunks:
                    ClusterPath(
                        self.spark, f"{staging_dir}/{source}/backfill={chunk_id}"
                    ).move_into(inboxes[source])
            self.catch_up()
        return self.result()

    def of_court(self, stream_df: DataFrame, court: str) -> DataFrame:
        """Filter to rows whose run is listed under ``court`` or is not listed yet."""
        return self.landing.join_runs(
            self.source, stream_df, self.runs_of_others(court), exclude=True
        )

    def runs_of_others(self, court: str) -> DataFrame:
        """Return the ``doc_id`` of every run listed under another court."""
        return self.landing.runs().filter(F.col("court") != court).select("doc_id")

    def _pack(self, source: str, num_chunks: int, staging_dir: str) -> list[int]:
        """Stage the backfill chunks that are missing from the source's inbox and return their IDs."""
        inbox = ClusterPath(self.spark, self.inboxes()[source])
        inbox.make_folder()
        pending_chunks = [
            chunk_id
            for chunk_id in range(num_chunks)
            if not inbox.glob(f"backfill={chunk_id}")
        ]
        df = self.landing.table(source).withColumn(
            "backfill", F.pmod(F.hash(ARRIVAL_ORDER_COLUMNS[source]), num_chunks)
        )
        df.filter(F.col("backfill").isin(pending_chunks)).write.parquet(
            staging_dir, partitionBy="backfill"
        )
        for chunk_id in pending_chunks:
            # An empty chunk still needs a file; otherwise no micro-batch would run to create the table.
            if not ClusterPath(self.spark, staging_dir).glob(f"backfill={chunk_id}"):
                df.limit(0).write.parquet(f"{staging_dir}/backfill={chunk_id}")
        return pending_chunks


class SingleCourtJob(StreamJob):
    """Base class for jobs over one court's runs, whose data may arrive before the run is in ``listing_runs``.

    Data for an unlisted run is processed as if it belonged to the court, and its output is filtered out on read until
    the run is listed under that court. Nothing is buffered in streaming state or read twice, however late the run is.
    """

    court: ClassVar[str]

    @abstractmethod
    def written(self) -> DataFrame:
        """Return the output table, including ``doc_id``, without filtering by court."""

    def result(self) -> DataFrame:
        """Return the rows of the runs currently listed under the court."""
        return lookup(
            self.written(),
            self.landing.runs(self.court).select("doc_id"),
            ["doc_id"],
            "left_semi",
        )

    def waiting_runs(self) -> DataFrame:
        """Return the ``doc_id`` of each run that has rows in the table but is not listed yet."""
        return (
            self.written()
            .select("doc_id")
            .distinct()
            .join(self.landing.runs(), "doc_id", "left_anti")
        )


class UpsertingJob(StreamJob):
    """Base class for jobs that keep an aggregate in Spark's state store and upsert each micro-batch's changed keys.

    Writes are idempotent: a micro-batch retried after a failure writes the same rows for the same keys.

    Attributes:
        key: the primary key columns of the table.
        version: the ordering columns that prevent an older row from overwriting a newer one.
    """

    key: ClassVar[tuple[str, ...]]
    version: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self, landing: Landing, folder: str | None = None, inbox: str | None = None
    ):
        super().__init__(landing, folder, inbox)
        self._table = UpsertTable(
            self.spark, f"{self.folder}/table", self.key, self.version
        )

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation to upsert into the table."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Upsert the changed rows into ``table``."""
        return (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def result(self) -> DataFrame:
        """Return the current row for each key."""
        return self._table.read()

    def _upsert(self, updates: DataFrame, _batch_id: int) -> None:
        self._table.write(updates)
        self._table.compact()


class RecomputingJob(StreamJob):
    """Base class for jobs whose result per group (such as a run) depends on too much data for one state entry.

    Each micro-batch is reduced to a few narrow fact rows, which are appended to a table. The affected groups are then
    recomputed from their facts, across as many tasks as needed, and their previous rows are replaced.

    Attributes:
        unit: the numeric grouping key column, present in both the facts and the output table.
    """

    unit: ClassVar[str] = "doc_id"

    def __init__(
        self, landing: Landing, folder: str | None = None, inbox: str | None = None
    ):
        super().__init__(landing, folder, inbox)
        self._facts = AppendTable(self.spark, f"{self.folder}/facts")
        self._table = ReplaceByKeyTable(self.spark, f"{self.folder}/table", [self.unit])

    @abstractmethod
    def facts(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the fact rows to persist, keyed by ``unit``."""

    @abstractmethod
    def conclude(self, facts: DataFrame) -> DataFrame:
        """Compute the output rows from ``facts``. Must tolerate duplicates, since a micro-batch can be retried."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Update ``table`` after every micro-batch."""
        return stream_df.writeStream.foreachBatch(self._take)

    def result(self) -> DataFrame:
        """Return the current rows of every group."""
        return self._table.read()

    def revise(self, affected_keys: DataFrame) -> None:
        """Recompute the groups in ``affected_keys`` from all their facts."""
        self._table.write(
            self.conclude(filter_by_ids(self._facts.read(), affected_keys, self.unit))
        )
        self._table.compact()

    def _take(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.revise(self._facts.write(self.facts(batch_df)))
        self._facts.compact()
