"""Merge-on-read Parquet tables that support updates by key without rewriting existing data.

Each update is a *commit*: a new subdirectory of plain Parquet that becomes visible once its marker file exists. Readers
use the latest commit for each key. Write cost is therefore proportional to the change, failed jobs expose no partial
data, and nothing is ever deleted. Concurrent writers are safe only if they write disjoint keys.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.operators.joins import lookup
from docketry.paths import ClusterPath

LOAD_NO = "load_no"
MAX_COMMITS = 64

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_PATH_PATTERN = re.compile(
    rf"(?P<path>.*/(?P<number>\d+)-(?P<kind>change|whole)-\w+)/{_COMMIT_MARKER}"
)


class Commit(NamedTuple):
    """A single update. A full commit (``is_whole``) supersedes all earlier commits."""

    number: int
    is_whole: bool
    path: str


class CommitLog:
    """A directory of numbered commits, each of which atomically publishes one or more named tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._schemas: dict[str, StructType] = {}

    def __len__(self) -> int:
        return len(self._current())

    def add(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write an incremental commit and return its tables, read back from storage."""
        return self._commit(tables, is_whole=False)

    def restate(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write a full commit. Readers then ignore all earlier commits, so those can be expired."""
        return self._commit(tables, is_whole=True)

    def read(self, table_name: str) -> DataFrame:
        """Read a table's rows from all active commits, including their ``load_no``."""
        paths = [f"{folder}/{table_name}" for folder in self._current_folders()]
        reader = self._spark.read
        return (
            reader.schema(self._schemas[table_name])
            if table_name in self._schemas
            else reader
        ).parquet(*paths)

    @contextmanager
    def new_load(self, is_whole: bool) -> Iterator[Commit]:
        """Yield a pending commit to write into, and finalize it if the block exits without an error."""
        number = max((commit.number + 1 for commit in self._current()), default=0)
        path = f"{self._folder}/{number:010d}-{'whole' if is_whole else 'change'}-{uuid.uuid4().hex}"
        yield Commit(number, is_whole, path)
        ClusterPath(self._spark, f"{path}/{_COMMIT_MARKER}").touch()

    def folders(self) -> dict[int, str]:
        """Map each active commit's number to its directory. Assumes the table has one writer at a time."""
        return {commit.number: commit.path for commit in self._current()}

    def latest_folder(self) -> str:
        """Return the directory of the latest commit."""
        return self._current_folders()[-1]

    def _commit(
        self, tables: Mapping[str, DataFrame], is_whole: bool
    ) -> dict[str, DataFrame]:
        written_tables = {}
        with self.new_load(is_whole) as commit:
            for name, df in tables.items():
                versioned_df = df.withColumn(LOAD_NO, F.expr(f"{commit.number}L"))
                versioned_df.write.parquet(f"{commit.path}/{name}")
                self._schemas[name] = versioned_df.schema
                written_tables[name] = self._spark.read.schema(df.schema).parquet(
                    f"{commit.path}/{name}"
                )
        return written_tables

    def _current_folders(self) -> list[str]:
        if not (commits := self._current()):
            raise FileNotFoundError(f"Nothing has been written to {self._folder} yet")
        return [commit.path for commit in commits]

    def _current(self) -> list[Commit]:
        matches = map(
            _COMMIT_PATH_PATTERN.fullmatch,
            ClusterPath(self._spark, self._folder).glob(f"*/{_COMMIT_MARKER}"),
        )
        commits = sorted(
            Commit(int(match["number"]), match["kind"] == "whole", match["path"])
            for match in matches
            if match
        )
        last_full_index = max(
            (index for index, commit in enumerate(commits) if commit.is_whole),
            default=0,
        )
        return commits[last_full_index:]


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._loads = CommitLog(spark, folder)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return len(self._loads) > 0

    def write(self, df: DataFrame) -> DataFrame:
        """Append the rows in a single commit and return them, read back from storage."""
        return self._loads.add({"rows": df})["rows"]

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._all_loads().drop(LOAD_NO)

    def compact(self, max_loads: int = MAX_COMMITS) -> None:
        """Compact the commits into one if there are more than ``max_loads``. Unsafe with concurrent writers."""
        if len(self._loads) > max_loads:
            self._loads.restate({"rows": self._restated()})

    def _all_loads(self) -> DataFrame:
        return self._loads.read("rows")

    def _restated(self) -> DataFrame:
        return self.read()


class UpsertTable(AppendTable):
    """A table with one row per key, where writes are upserts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        version: Sequence[str] = (),
    ):
        """If ``version`` columns are given, a row never replaces one with a higher version."""
        super().__init__(spark, folder)
        self._key = key
        self._version = version

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        history_df = self._all_loads()
        value_columns = [
            name for name in history_df.columns if name not in (*self._key, LOAD_NO)
        ]
        latest_expr = f"max_by(struct({', '.join(value_columns)}), struct({', '.join([*self._version, LOAD_NO])})) AS latest"
        return (
            history_df.groupBy(*self._key)
            .agg(F.expr(latest_expr))
            .selectExpr(*self._key, "latest.*")
        )


class ReplaceByKeyTable(AppendTable):
    """A table with any number of rows per key, where a write replaces all rows for the keys it contains."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        super().__init__(spark, folder)
        self._key = key

    def write(self, df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Replace the rows for each key in ``df``, and write tombstones to clear those found only in ``keys``."""
        changes_df = df.selectExpr("*", "true AS is_row")
        if keys is not None:
            changes_df = changes_df.unionByName(
                keys.selectExpr(*self._key, "false AS is_row"), allowMissingColumns=True
            )
        return (
            super().write(changes_df.hint("rebalance")).filter("is_row").drop("is_row")
        )

    def read(self) -> DataFrame:
        """Return the rows from each key's latest commit."""
        history_df = self._all_loads()
        latest_commits_df = history_df.groupBy(*self._key).agg(
            F.expr(f"max({LOAD_NO}) AS {LOAD_NO}")
        )
        return lookup(
            history_df.filter("is_row"),
            latest_commits_df,
            [*self._key, LOAD_NO],
            "left_semi",
        ).drop(LOAD_NO, "is_row")

    def _restated(self) -> DataFrame:
        return self.read().selectExpr("*", "true AS is_row")


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Atomically overwrite a fully recomputed table and return it, read back from storage."""
    return CommitLog(df.sparkSession, folder).restate({"rows": df})["rows"]


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows last written to ``folder`` by :func:`replace_table`."""
    return AppendTable(spark, folder).read()


def quarantine_table(
    spark: SparkSession, save_folder: str, key: Sequence[str]
) -> ReplaceByKeyTable:
    """Return the table for a job's quarantined records. Reprocessing a key replaces its entries."""
    return ReplaceByKeyTable(spark, f"{save_folder}/_quarantine/by_{key[-1]}", key)
