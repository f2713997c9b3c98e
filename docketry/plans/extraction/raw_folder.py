"""Ingest a fetcher's folder of raw files into the landing tables that the other jobs read."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.courts import LAYOUTS, parse_and_union_courts
from docketry.courts.layout import Layout
from docketry.functions.sql import alias_exprs
from docketry.paths import ClusterPath
from docketry.plans.extraction.links import extract_page_links
from docketry.reasons import Reason
from docketry.session import run_concurrently
from docketry.sinks.tables import read_table, replace_table
from docketry.sources.landing import Landing
from docketry.sources.raw_files import (
    FILE_KEY,
    FILE_KINDS,
    MAX_FILE_BYTES,
    scan_raw_files,
)
from docketry.workspace import materialize, new_folder_path

_FILE_METADATA_SCHEMA = "doc_id BIGINT, seq INT, start_row INT, byte_count BIGINT, content_sha256 STRING, path STRING"


def load_raw_files(
    spark: SparkSession,
    raw_folder: str,
    save_folder: str,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Append new files to the save folder's ``payloads``, ``index_pages`` and ``csv_exports`` tables.

    Each key is loaded once. A second file with the same key, or a loaded file whose size has changed, is rejected as
    KEY_TAKEN (see :func:`read_rejected_files`). Contents are written directly to the target table, and files older
    than the oldest new file are never opened. Load state is derived from the tables themselves, so the next load
    completes an interrupted one.
    """
    files = scan_raw_files(spark, raw_folder, max_file_bytes)
    loaded_files = read_loaded_files(spark, save_folder).selectExpr(
        *FILE_KEY, "struct(path, byte_count) AS loaded"
    )
    first_file_expr = f"min(struct(path, byte_count)) OVER (PARTITION BY {', '.join(FILE_KEY)}, nvl2(reason, path, NULL))"
    key_conflict_expr = f"if(struct(path, byte_count) = coalesce(loaded, {first_file_expr}), NULL, '{Reason.KEY_TAKEN}')"
    listing = files.drop("content").join(loaded_files, list(FILE_KEY), "left")
    listing = listing.selectExpr(
        "path",
        "byte_count",
        "modified_at",
        "loaded",
        f"coalesce(reason, {key_conflict_expr}) AS reason",
    )
    listing = materialize(
        listing.selectExpr("*", "loaded IS NULL AND reason IS NULL AS is_new"),
        "raw-files",
    )

    (min_modified_micros,) = (
        listing.filter("is_new").selectExpr("min(unix_micros(modified_at))").first()
    )
    is_recent = F.col("modified_at") >= F.timestamp_micros(
        F.lit(min_modified_micros).cast("bigint")
    )
    skipped_paths = materialize(
        listing.filter(is_recent).filter("NOT is_new").select("path"),
        "raw-files-passed-over",
    )
    new_files = (
        files.filter(is_recent)
        .filter(f"byte_count <= {max_file_bytes}")
        .join(skipped_paths, "path", "left_anti")
    )

    def append_new_files(kind_name: str) -> None:
        kind = FILE_KINDS[kind_name]
        columns = (
            *kind.keys,
            *alias_exprs(kind.columns),
            "path",
            "byte_count",
            "sha2(content, 256) AS content_sha256",
        )
        rows = new_files.filter(F.col("name").endswith(kind.suffix)).selectExpr(
            *columns
        )
        rows.write.parquet(f"{save_folder}/{kind.table}.parquet", mode="append")

    rejected_files = listing.filter("reason IS NOT NULL").select(
        "path", "byte_count", "reason"
    )
    append_tasks = [
        partial(append_new_files, kind_name)
        for kind_name in FILE_KINDS
        if min_modified_micros is not None
    ]
    run_concurrently(
        spark,
        lambda: replace_table(rejected_files, _rejected_files_folder(save_folder)),
        *append_tasks,
    )


def read_loaded_files(spark: SparkSession, save_folder: str) -> DataFrame:
    """Return the kind, keys, size, checksum and path of every loaded file, without reading its contents."""

    def read_metadata(kind_name: str) -> DataFrame:
        table_path = f"{save_folder}/{FILE_KINDS[kind_name].table}.parquet"
        ClusterPath(spark, table_path).make_folder()
        return (
            spark.read.schema(_FILE_METADATA_SCHEMA)
            .parquet(table_path)
            .fillna(0)
            .select(F.lit(kind_name).alias("file_kind"), "*")
        )

    return reduce(DataFrame.union, map(read_metadata, FILE_KINDS))


def read_rejected_files(spark: SparkSession, save_folder: str) -> DataFrame:
    """Return ``path``, ``byte_count`` and ``reason`` for the files rejected by the latest load."""
    return read_table(spark, _rejected_files_folder(save_folder))


def raw_folder_ingest(
    spark: SparkSession, data_dir: str, raw_folder: str, save_folder: str | None = None
) -> DataFrame:
    """Ingest a folder of saved responses, index pages and downloads, and return the row count for each file.

    The three landing tables are written to the save folder; only ``listing_runs`` comes from the data folder. The row
    count is the number of clean debt rows, or of links for an index page. It is zero if the file is malformed, has no
    matching run or follows an end marker. Reruns add only new files. Files with an invalid path are reported without
    failing the job.
    """
    save_folder = save_folder or new_folder_path(spark, "landed")
    load_raw_files(spark, raw_folder, save_folder)
    kind_by_table = {kind.table: kind_name for kind_name, kind in FILE_KINDS.items()}
    landing = replace(
        Landing(spark, data_dir), elsewhere=dict.fromkeys(kind_by_table, save_folder)
    )

    def count_rows_per_file(layout: Layout, parsed: DataFrame) -> DataFrame:
        rows = layout.clean(parsed).selectExpr(
            f"'{kind_by_table[layout.source]}' AS file_kind", *layout.position
        )
        return rows.groupBy(
            "file_kind", "doc_id", F.col("page_no").alias("seq")
        ).count()

    debt_row_counts = parse_and_union_courts(
        landing,
        count_rows_per_file,
        [layout for layout in LAYOUTS.values() if layout.source in kind_by_table],
    )
    links_by_file = extract_page_links(landing.for_parsing("index_pages")).groupBy(
        F.lit("INDEX"), "doc_id", F.lit(0).alias("seq")
    )
    return (
        read_loaded_files(spark, save_folder)
        .join(debt_row_counts.union(links_by_file.count()), list(FILE_KEY), "left")
        .selectExpr("* EXCEPT (path, count)", "coalesce(count, 0) AS row_count")
    )


def _rejected_files_folder(save_folder: str) -> str:
    return f"{save_folder}/_quarantine/raw_files"
