"""Detect which runs have new data, reading each landed file only once."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import to_columns
from docketry.operators.joins import filter_by_ids
from docketry.sinks.tables import AppendTable
from docketry.sources.landing import Landing

# Excluded from fingerprints: these columns are determined by the row key and account for nearly all the bytes.
_PAYLOAD_COLUMNS = ("cell_text", "body", "file_bytes")

# A rewritten file gets a new ID. Spark evaluates filters on these expressions before opening a file.
_FILE_METADATA_EXPRS = (
    "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file_id",
    "unix_micros(_metadata.file_modification_time) AS modified_at",
)


def add_fingerprints(
    runs_df: DataFrame, landing: Landing, source_tables: Iterable[str], folder: str
) -> DataFrame:
    """Add a ``fingerprint`` of each run's data in the raw ``source_tables``, or 0 if it has none.

    Row counts and key checksums are stored in ``folder`` per run and file, so only new files are read. They are
    summed over the files that currently exist, so moving rows between files does not change a fingerprint.
    """
    source_tables, stats_table = sorted(set(source_tables)), AppendTable(
        landing.spark, folder
    )
    files_df = reduce(
        DataFrame.union,
        (
            landing.files(name).selectExpr(*_FILE_METADATA_EXPRS)
            for name in source_tables
        ),
    )
    new_files_df = (
        files_df.join(
            stats_table.read().filter("doc_id IS NULL"), "file_id", "left_anti"
        )
        if stats_table.exists()
        else files_df
    )
    (min_modified_at,) = new_files_df.agg(F.min("modified_at")).first()
    if min_modified_at is not None or not stats_table.exists():
        checksums_df = reduce(
            DataFrame.union,
            (_compute_key_checksums(landing.table(name)) for name in source_tables),
        )
        new_rows_df = (
            filter_by_ids(
                checksums_df.filter(F.col("modified_at") >= min_modified_at),
                new_files_df,
                "file_id",
            )
            if stats_table.exists()
            else checksums_df
        )
        new_stats_df = new_rows_df.groupBy("file_id", "doc_id").agg(
            *to_columns("count(*) AS row_count", "sum(checksum) AS checksum")
        )
        # A row with a null doc_id marks each file as processed, including empty files.
        stats_table.write(
            new_stats_df.unionByName(
                new_files_df.select("file_id"), allowMissingColumns=True
            )
        )
        stats_table.compact()
    current_stats_df = (
        stats_table.read().join(files_df, "file_id", "left_semi").distinct()
    )
    fingerprints_df = current_stats_df.groupBy("doc_id").agg(
        F.expr("xxhash64(sum(row_count), sum(checksum)) AS fingerprint")
    )
    return runs_df.join(fingerprints_df, "doc_id", "left").fillna({"fingerprint": 0})


def _compute_key_checksums(df: DataFrame) -> DataFrame:
    key_columns = (name for name in df.columns if name not in _PAYLOAD_COLUMNS)
    return df.selectExpr(
        *_FILE_METADATA_EXPRS, "doc_id", f"hash({', '.join(key_columns)}) AS checksum"
    )
