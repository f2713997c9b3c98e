"""Pack many snapshots into each file, for publications where per-snapshot folder overhead would dominate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.sql import to_columns
from docketry.operators.joins import lookup
from docketry.operators.snapshots import SNAPSHOT_KEY
from docketry.sinks.tables import LOAD_NO, CommitLog

# Small row groups and pages let readers use min/max key statistics to skip to a single snapshot.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.row.count.limit": 2000,
}


class SnapshotPackStore:
    """Stores each publication as one commit: ``rows`` sorted by snapshot, and an ``index`` of each snapshot's files.

    Reads use the latest commit containing a snapshot, so replacing a snapshot never rewrites existing files.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._loads = CommitLog(spark, folder)
        self._stored = f"{schema}, {LOAD_NO} BIGINT"

    def exist(self) -> bool:
        """Return whether the store has any commits."""
        return len(self._loads) > 0

    def add(self, entries_df: DataFrame) -> None:
        """Atomically replace the snapshots in ``entries_df``. Large snapshots are split across tasks."""
        with self._loads.new_load(is_whole=False) as commit:
            versioned_df = entries_df.hint("rebalance", *SNAPSHOT_KEY).withColumn(
                LOAD_NO, F.expr(f"{commit.number}L")
            )
            writer = versioned_df.sortWithinPartitions(
                *SNAPSHOT_KEY, "line_no"
            ).write.options(**_PARQUET_WRITE_OPTIONS)
            writer.parquet(f"{commit.path}/rows")
            aggregations = to_columns(
                "any_value(origin, true) AS origin",
                "collect_set(_metadata.file_name) AS files",
            )
            index_df = (
                self._read([f"{commit.path}/rows"])
                .groupBy(*SNAPSHOT_KEY, LOAD_NO)
                .agg(*aggregations)
            )
            index_df.write.parquet(f"{commit.path}/index")

    def index(self) -> DataFrame:
        """Return one row per snapshot, with the ``origin``, ``load_no`` and ``files`` of its latest version."""
        latest_version = F.expr(
            f"max_by(struct(origin, {LOAD_NO}, files), {LOAD_NO}) AS current"
        )
        return (
            self._loads.read("index")
            .groupBy(*SNAPSHOT_KEY)
            .agg(latest_version)
            .select(*SNAPSHOT_KEY, "current.*")
        )

    def entries(self, index_df: DataFrame) -> DataFrame:
        """Return the entries for the given :meth:`index` rows, reading only the commits that contain them.

        With a shuffle hash join, each task holds only its partition of the snapshot keys and entries need no sort.
        """
        commit_paths = self._loads.folders()
        stored_df = self._read(
            [
                f"{commit_paths[number]}/rows"
                for (number,) in index_df.select(LOAD_NO).distinct().collect()
            ]
        )
        return lookup(
            stored_df,
            index_df.select(*SNAPSHOT_KEY, LOAD_NO).hint("shuffle_hash"),
            [*SNAPSHOT_KEY, LOAD_NO],
            "left_semi",
        )

    def files_of(self, court: str, entity_code: str) -> dict[date, list[str]]:
        """Map each of an entity's snapshot dates to the paths of the files containing that snapshot."""
        index_rows = (
            self.index()
            .filter((F.col("court") == court) & (F.col("entity_code") == entity_code))
            .collect()
        )
        commit_paths = self._loads.folders()
        return {
            row.snapshot_date: [
                f"{commit_paths[row[LOAD_NO]]}/rows/{name}" for name in row.files
            ]
            for row in index_rows
        }

    def snapshot(
        self, court: str, entity_code: str, snapshot_date: date, paths: list[str]
    ) -> DataFrame:
        """Read one snapshot from the ``paths`` returned by :meth:`files_of`, skipping unrelated Parquet pages."""
        entity_filter = (F.col("court") == court) & (
            F.col("entity_code") == entity_code
        )
        return self._read(paths).filter(
            entity_filter & (F.col("snapshot_date") == snapshot_date)
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], self._stored).limit(0)
        return self._spark.read.schema(self._stored).parquet(*paths)
