"""Helpers for sending test input to a streaming job and inspecting its state store."""

import uuid
from pathlib import Path

from pyspark.sql import DataFrame

from docketry.streaming.job import StreamJob
from tests.support.tables import write_table


def deliver_and_process(job: StreamJob, **tables: list[tuple]) -> StreamJob:
    """Write one Parquet file to each given source's input directory, then process all available data."""
    for source, rows in tables.items():
        write_table(
            Path(job.inboxes()[source], f"{uuid.uuid4().hex}.parquet"), source, rows
        )
    job.catch_up()
    return job


def read_state_store(job: StreamJob, **options: str) -> DataFrame:
    """Return the ``key``, ``value`` and ``partition_id`` of each entry currently in the job's state store."""
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    session = job.spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
    return (
        session.read.format("statestore")
        .options(**options)
        .load(f"{job.folder}/checkpoint")
    )
