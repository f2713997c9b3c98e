"""Schemas and a reader for the landing tables."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.operators.grids import gather_tables
from docketry.operators.joins import build_id_filter, lookup, salted_join
from docketry.operators.responses import distinct_pages
from docketry.paths import ClusterPath
from docketry.session import run_concurrently
from docketry.workspace import materialize

SCHEMAS = {
    "courts": "court STRING, court_name STRING, implemented BOOLEAN",
    "entities": "court STRING, entity_code STRING, entity_name STRING",
    "listing_runs": "doc_id BIGINT, court STRING, entity_code STRING, started_at TIMESTAMP_NTZ",
    "pdf_cells": "doc_id BIGINT, page_no INT, table_no INT, row_no INT, col_no INT, cell_text STRING",
    "grid_cells": "doc_id BIGINT, batch_no INT, row_no INT, col_no INT, cell_text STRING, landed_at TIMESTAMP_NTZ",
    "payloads": "doc_id BIGINT, seq INT, start_row INT, body STRING, landed_at TIMESTAMP_NTZ",
    "csv_exports": "doc_id BIGINT, file_encoding STRING, sep STRING, file_bytes BINARY",
    "index_pages": "doc_id BIGINT, url STRING, html STRING",
    "processes": "process_id BIGINT, page_no INT, href STRING, title STRING",
    "process_docs": "process_id BIGINT, doc_no INT, doc_name STRING, href STRING",
    "creditor_html": "process_id BIGINT, html STRING",
    "process_list_pages": "fetch_id BIGINT, page_no INT, html STRING",
    "process_pages": "fetch_id BIGINT, href STRING, html STRING",
    "saved_rows": (
        "court STRING, entity_code STRING, snapshot_date DATE, line_no BIGINT, claim_no STRING, nature STRING, "
        "filed_on DATE, preferred BOOLEAN, claim_status STRING, amount DECIMAL(18,2)"
    ),
}

# Key columns of each raw table's parsing unit: the smallest group of rows that can be parsed independently.
_PARSING_UNIT_KEYS = {
    "pdf_cells": ("doc_id", "page_no", "table_no"),
    "grid_cells": ("doc_id", "row_no"),
    "payloads": ("doc_id", "seq"),
    "csv_exports": ("doc_id",),
    "index_pages": ("doc_id",),
    "creditor_html": ("process_id",),
    "process_list_pages": ("fetch_id",),
    "process_pages": ("fetch_id",),
}

# Functions that reduce tables shared by several courts to one row per parsing unit.
_UNIT_BUILDERS = {"pdf_cells": gather_tables, "payloads": distinct_pages}

# Materializing a table and reading it back costs roughly this many scans.
_MIN_SCANS_TO_MATERIALIZE = 3

# Spark's minimum input split size.
_SMALLEST_SPLIT_BYTES = 4 * 2**20

# Compressed size on disk; markup expands by 10x or more when decompressed.
MARKUP_BYTES_PER_TASK = 4 * 2**20


@dataclass(frozen=True)
class Landing:
    """Reader for a landing folder, where each table is a Parquet file or directory named ``<table>.parquet``.

    Runs are broadcast only if there are few enough to list in a ``scan_filter``, or if ``listing_runs`` is at most
    ``max_broadcast_bytes`` on disk. ``elsewhere`` overrides the folder for individual tables.
    """

    spark: SparkSession
    folder: str
    chosen_runs: DataFrame | None = None
    scan_filter: str | None = None
    gathered: Mapping[str, DataFrame] = field(default_factory=dict)
    max_broadcast_bytes: int = 16 * 2**20
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read a landing table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def files(self, name: str) -> DataFrame:
        """Return one row per file in the table. Selecting ``_metadata`` does not open the files."""
        return (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._path(name))
        )

    def for_parsing(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Return a raw table, or its subset ``df``, partitioned so that parsing uses every core.

        Markup compresses so well that a table taking seconds to parse can fit in a single split. Small tables are
        therefore repartitioned by parsing unit, which also replaces the shuffle needed to group those units. Large
        tables already have enough splits and are not repartitioned.
        """
        df = self.table(name) if df is None else df
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = self._size(name) < num_cores * _SMALLEST_SPLIT_BYTES
        return df.repartition(num_cores, *_PARSING_UNIT_KEYS[name]) if is_small else df

    def by_page(self, name: str) -> DataFrame:
        """Repartition a markup table by page for deduplication and parsing, scaling the partition count with its size.

        By default, Spark sorts all the markup twice to deduplicate it: once per input split, and again in partitions
        that grow with the table. Repartitioning first needs only one sort, in partitions small enough not to spill.
        """
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(self._size(name) / MARKUP_BYTES_PER_TASK),
        )
        return self.table(name).repartition(num_partitions, *_PARSING_UNIT_KEYS[name])

    def runs(self, *courts: str) -> DataFrame:
        """Return the runs for the given courts, or for all courts if none are given."""
        runs_df = (
            self.table("listing_runs") if self.chosen_runs is None else self.chosen_runs
        )
        return runs_df.filter(F.col("court").isin(*courts)) if courts else runs_df

    def landed_by(self, name: str, *courts: str, with_court: bool = False) -> DataFrame:
        """Return a raw table's rows for runs of the given courts (default: all), partitioned for parsing."""
        return self._of_runs(
            name, self.runs(*courts).select("doc_id", *["court"] * with_court)
        )

    def units(self, name: str, court: str) -> DataFrame:
        """Return a court's parser input from a raw table: page tables, deduplicated pages, or otherwise raw rows."""
        return (
            self.gathered[name]
            if name in self.gathered
            else _build_parsing_units(name, self.landed_by(name, court))
        )

    def join_runs(
        self, name: str, df: DataFrame, runs_df: DataFrame, exclude: bool = False
    ) -> DataFrame:
        """Filter raw batch or streaming rows to the runs in ``runs_df``, and add the run columns.

        With ``exclude``, return the unmatched rows instead.

        A single run can be very large, so non-broadcast joins must handle skew on the run key. Batch rows are
        shuffled once by parsing unit, which the parser reuses, and only the unit keys are joined to the runs. Stateful
        streams have no adaptive query execution to split a hot key, so streaming joins are salted.
        """
        unit_key = _PARSING_UNIT_KEYS[name]
        match_join_type = "inner" if len(runs_df.columns) > 1 else "left_semi"
        join_type = "left_anti" if exclude else match_join_type
        if self._can_broadcast_runs():
            return df.join(F.broadcast(runs_df), "doc_id", join_type)
        if len(unit_key) == 1:
            return df.join(runs_df, "doc_id", join_type)
        if df.isStreaming:
            return salted_join(df, runs_df, ["doc_id"], unit_key[1:], join_type)
        units_df = lookup(
            df.select(*unit_key).distinct(), runs_df, ["doc_id"], match_join_type
        )
        return df.join(units_df.hint("merge"), list(unit_key), join_type)

    def only(self, runs_df: DataFrame) -> "Landing":
        """Return a copy restricted to ``runs_df``. If there are few runs, their IDs are pushed down to scans."""
        selected_runs_df = runs_df.select(
            "doc_id", "court", "entity_code", "started_at"
        )
        return replace(
            self,
            chosen_runs=selected_runs_df,
            scan_filter=build_id_filter(runs_df, "doc_id"),
            gathered={},
        )

    def in_parts(
        self, runs_df: DataFrame, table_by_part: Mapping[str, str]
    ) -> dict[str, "Landing"]:
        """Return a restricted copy for each ``part`` of ``runs_df``; ``table_by_part`` gives each part's raw table.

        A table shared by several parts is read once, and its :meth:`units` are materialized, partitioned by part.
        Rescanning is cheaper only when few parts share the table and broadcast runs let each filter during the scan.
        """

        def materialize_units(name: str) -> DataFrame:
            table_runs_df = runs_df.filter(
                F.col("part").isin(
                    [part for part in table_by_part if table_by_part[part] == name]
                )
            )
            units_df = _build_parsing_units(
                name, self._of_runs(name, table_runs_df.select("doc_id", "part"))
            )
            return materialize(units_df, f"{name}-by-part", partition_by="part")

        max_scans = _MIN_SCANS_TO_MATERIALIZE if self._can_broadcast_runs() else 1
        shared_tables = [
            name
            for name, num_scans in Counter(table_by_part.values()).items()
            if num_scans > max_scans
        ]
        units_by_table = dict(
            zip(
                shared_tables,
                run_concurrently(
                    self.spark,
                    *(partial(materialize_units, name) for name in shared_tables),
                ),
            )
        )

        def filter_by_part(part: str, df: DataFrame) -> DataFrame:
            return df.filter(F.col("part") == part).drop("part")

        return {
            part: replace(
                self,
                chosen_runs=filter_by_part(part, runs_df),
                gathered=(
                    {name: filter_by_part(part, units_by_table[name])}
                    if name in units_by_table
                    else {}
                ),
            )
            for part, name in table_by_part.items()
        }

    def _of_runs(self, name: str, runs_df: DataFrame) -> DataFrame:
        df = self.join_runs(
            name, self.table(name).filter(self.scan_filter or "true"), runs_df
        )
        return self.for_parsing(name, df) if self._can_broadcast_runs() else df

    def _can_broadcast_runs(self) -> bool:
        return (
            self.scan_filter is not None
            or self._size("listing_runs") <= self.max_broadcast_bytes
        )

    def _size(self, name: str) -> int:
        return ClusterPath(self.spark, self._path(name)).size()

    def _path(self, name: str) -> str:
        return f"{self.elsewhere.get(name, self.folder)}/{name}.parquet"


def _build_parsing_units(name: str, df: DataFrame) -> DataFrame:
    return _UNIT_BUILDERS[name](df) if name in _UNIT_BUILDERS else df
