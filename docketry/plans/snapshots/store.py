"""The snapshot store: each entity's debt list as of every date it was fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.courts import RAW_TABLES
from docketry.functions import money
from docketry.functions.sql import to_columns
from docketry.operators.joins import lookup
from docketry.operators.snapshots import SNAPSHOT_KEY
from docketry.plans.extraction.dispatch import ready_runs
from docketry.plans.extraction.unified import unified_rows
from docketry.sinks.tables import LOAD_NO, MAX_COMMITS, CommitLog
from docketry.sources.fingerprints import add_fingerprints
from docketry.sources.landing import Landing
from docketry.workspace import materialize, new_folder_path

CLAIM_COLUMNS = (
    "claim_no",
    "nature",
    "filed_on",
    "preferred",
    "claim_status",
    "amount",
)

# The version from the latest run takes precedence. Seed rows have null run fields, and nulls sort first.
_VERSION = f"struct(started_at, doc_id, {LOAD_NO}) AS version"


class SnapshotStore:
    """A versioned store in which each snapshot is replaced in full. Loads are atomic and order-independent."""

    def __init__(self, spark: SparkSession, folder: str):
        self._loads = CommitLog(spark, folder)
        self._files_seen = f"{folder}_files_seen"

    def start_from(self, saved_rows: DataFrame) -> None:
        """Seed an empty store with existing snapshots whose source runs are unknown. No-op if it is not empty."""
        null_run_columns = (
            "CAST(NULL AS BIGINT) AS doc_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS started_at",
        )
        if not len(self._loads):
            empty_runs = saved_rows.sparkSession.range(0).selectExpr(
                "id AS doc_id", "id AS fingerprint"
            )
            self._loads.add(
                {
                    "rows": saved_rows.selectExpr("*", *null_run_columns),
                    "runs": empty_runs,
                }
            )

    def load(self, landing: Landing) -> None:
        """Load the READY runs that are new or have changed since their last load. An empty run replaces nothing."""
        runs = add_fingerprints(
            ready_runs(landing.runs(), landing), landing, RAW_TABLES, self._files_seen
        )
        if len(self._loads):
            runs = runs.join(
                self._loaded_runs(), ["doc_id", "fingerprint"], "left_anti"
            )
        runs = materialize(runs.drop("file_name", "path"), "new-runs")
        if not runs.isEmpty():
            rows = unified_rows(landing.only(runs), CLAIM_COLUMNS)
            self._loads.add(
                {"rows": rows, "runs": runs.select("doc_id", "fingerprint")}
            )

    def compact(self, max_loads: int = MAX_COMMITS) -> None:
        """Compact the loads into one if there are more than ``max_loads``, sorting for file skipping by entity.

        Rows superseded by a reload of the same run are dropped. Versions from other runs are retained, since an older
        version becomes current again if the newer run is reloaded with no rows.
        """
        if len(self._loads) > max_loads:
            sort_columns = (*SNAPSHOT_KEY, "line_no")
            rows = (
                self._versions()
                .drop("version", LOAD_NO)
                .repartitionByRange(*sort_columns)
                .sortWithinPartitions(*sort_columns)
            )
            self._loads.restate({"rows": rows, "runs": self._loaded_runs()})

    def rows(self) -> DataFrame:
        """Return the latest version of every snapshot's rows, with the ``doc_id`` of the source run."""
        versions = self._versions()
        latest_versions = versions.groupBy(*SNAPSHOT_KEY).agg(
            F.expr("max(version) AS version")
        )
        return lookup(
            versions, latest_versions, [*SNAPSHOT_KEY, "version"], "left_semi"
        ).drop("version", "started_at", LOAD_NO)

    def summary(self) -> DataFrame:
        """Return each snapshot's row count, total amount and origin: KEPT from the seed, REPLACED by a run, or NEW."""
        return (
            self._versions()
            .groupBy(*SNAPSHOT_KEY, "version")
            .agg(
                *to_columns(
                    "count(*) AS row_count", f"{money.total('amount')} AS total_amount"
                )
            )
            .groupBy(*SNAPSHOT_KEY)
            .agg(
                *to_columns(
                    "max_by(struct(version.doc_id, row_count, total_amount), version) AS current",
                    "bool_or(version.doc_id IS NULL) AS inherited",
                )
            )
            .selectExpr(
                *SNAPSHOT_KEY,
                "CASE WHEN current.doc_id IS NULL THEN 'KEPT' WHEN inherited THEN 'REPLACED' ELSE 'NEW' END AS origin",
                "current.*",
            )
        )

    def _loaded_runs(self) -> DataFrame:
        return (
            self._loads.read("runs")
            .groupBy("doc_id")
            .agg(F.max_by("fingerprint", LOAD_NO).alias("fingerprint"))
        )

    def _versions(self) -> DataFrame:
        """Return all stored rows except those superseded by a reload of the same run, even an empty reload."""
        run_loads = self._loads.read("runs").selectExpr(
            "*", f"max({LOAD_NO}) OVER (PARTITION BY doc_id) AS latest"
        )
        superseded_loads = run_loads.filter(f"{LOAD_NO} < latest").select(
            "doc_id", LOAD_NO
        )
        return lookup(
            self._loads.read("rows"), superseded_loads, ["doc_id", LOAD_NO], "left_anti"
        ).selectExpr("*", _VERSION)


def snapshot_store_refresh(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Seed the store from ``saved_rows`` if empty, load the landed runs, and return a summary of its snapshots.

    An entity's latest run on a given date replaces its entire snapshot for that date and leaves the others unchanged.
    """
    landing = Landing(spark, data_dir)
    store = SnapshotStore(
        spark, f"{save_folder or new_folder_path(spark, 'snapshots')}/_snapshot_store"
    )
    store.start_from(landing.table("saved_rows"))
    store.load(landing)
    store.compact()
    return store.summary()
