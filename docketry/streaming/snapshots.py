"""Streaming job over the rows of dated snapshots."""

from pyspark.sql import DataFrame, SparkSession

from docketry.functions import money
from docketry.functions.sql import to_columns
from docketry.operators.snapshots import ENTITY, SNAPSHOT_KEY
from docketry.sources.landing import Landing
from docketry.streaming.job import UpsertingJob


class CurrentSnapshots(UpsertingJob):
    """Maintain each entity's metrics from its latest snapshot. An older snapshot that arrives late has no effect."""

    source = "saved_rows"
    key = ENTITY
    version = ("snapshot_date",)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Compute three metrics per snapshot. Partial aggregation before the shuffle avoids skew from large lists."""
        return stream_df.groupBy(*SNAPSHOT_KEY).agg(
            *to_columns(
                "count(*) AS row_count",
                f"{money.total('amount')} AS total_amount",
                "min_by(claim_no, line_no) AS front_claim_no",
            )
        )


def stream_current_snapshots(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Stream all saved rows into a table of each entity's latest debt metrics."""
    return CurrentSnapshots(Landing(spark, data_dir), save_folder).backfill()
