"""The claim register: one row for every claim ever listed, with its first and latest state."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.sql import to_columns
from docketry.operators.joins import salted_join
from docketry.operators.snapshots import (
    CLAIM_KEY,
    ENTITY,
    SNAPSHOT_KEY,
    exclude_snapshots,
)
from docketry.sinks.tables import LOAD_NO, MAX_COMMITS, CommitLog
from docketry.sources.landing import Landing
from docketry.workspace import new_folder_path

log = logging.getLogger(__name__)


class ClaimRegister:
    """A merge-on-read table of claims that accepts incremental loads in any order.

    Each load appends one entry per claim it contains, and reads aggregate a claim's entries into one row, so the cost
    of a load depends on its own size rather than the register's. The merged snapshot keys are committed atomically
    with the entries, so no snapshot is counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str, max_loads: int = MAX_COMMITS):
        self._loads = CommitLog(spark, folder)
        self._max_loads = max_loads

    def merge(self, saved_rows: DataFrame) -> None:
        """Upsert the claims from complete snapshots, skipping snapshots that have already been merged."""
        if len(self._loads):
            saved_rows = exclude_snapshots(saved_rows, self.snapshots())
        claim_updates = (
            saved_rows.filter("claim_no IS NOT NULL")
            .groupBy(*CLAIM_KEY)
            .agg(
                *to_columns(
                    "min(struct(snapshot_date, line_no, amount)) AS earliest",
                    "max_by(struct(snapshot_date, line_no, amount, claim_status), struct(snapshot_date, -line_no))"
                    " AS latest",
                    "CAST(size(collect_set(snapshot_date)) AS BIGINT) AS times_seen",
                )
            )
        )
        merged_snapshots = saved_rows.groupBy(*SNAPSHOT_KEY).agg(
            F.expr("count_if(claim_no IS NULL) AS unnumbered_rows")
        )
        self._loads.add({"claims": claim_updates, "snapshots": merged_snapshots})
        if len(self._loads) > self._max_loads:
            self._loads.restate(
                {"claims": self._folded(), "snapshots": self.snapshots()}
            )

    def snapshots(self) -> DataFrame:
        """Return the merged snapshots, each with its count of ``unnumbered_rows`` skipped for a null claim number."""
        return self._loads.read("snapshots").drop(LOAD_NO)

    def claims(self) -> DataFrame:
        """Return one row per claim. ``still_listed`` is true if the claim is in its entity's latest snapshot."""
        latest_dates = (
            self.snapshots()
            .groupBy(*ENTITY)
            .agg(F.expr("max(snapshot_date) AS latest_date"))
        )
        return salted_join(
            self._folded(), latest_dates, ENTITY, ["claim_no"], "left"
        ).selectExpr(
            *CLAIM_KEY,
            "earliest.snapshot_date AS first_seen",
            "latest.snapshot_date AS last_seen",
            "times_seen",
            "earliest.amount AS first_amount",
            "latest.amount AS last_amount",
            "latest.claim_status AS last_status",
            "latest.line_no AS last_line_no",
            "latest.snapshot_date = latest_date AS still_listed",
        )

    def _folded(self) -> DataFrame:
        return (
            self._loads.read("claims")
            .groupBy(*CLAIM_KEY)
            .agg(
                *to_columns(
                    "min(earliest) AS earliest",
                    "max(latest) AS latest",
                    "sum(times_seen) AS times_seen",
                )
            )
        )


def claim_register_upsert(
    spark: SparkSession, data_dir: str, save_folder: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert all of ``saved_rows`` into the claim register and return the register.

    Snapshot dates are split into ``loads`` batches that commit separately, so an interruption loses at most one batch.
    """
    saved_rows = Landing(spark, data_dir).table("saved_rows")
    register = ClaimRegister(
        spark, f"{save_folder or new_folder_path(spark, 'snapshots')}/_claim_register"
    )
    for batch_index in range(loads):
        register.merge(
            saved_rows.filter(
                f"pmod(unix_date(snapshot_date), {loads:d}) = {batch_index}"
            )
        )
    if (
        unnumbered_count := register.snapshots()
        .agg(F.sum("unnumbered_rows"))
        .first()[0]
    ):
        log.warning(
            "%d rows have no claim number and are not in the register", unnumbered_count
        )
    return register.claims()
