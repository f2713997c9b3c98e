"""Read a folder of CSV files, numbering records in order and splitting large files across tasks.

In multiline mode, Spark's CSV reader assigns each file to a single task, and it does not number records. Whether a
newline ends a record depends only on the number of preceding quotes. Large files are therefore scanned in parallel by
byte range first, and a cumulative quote count then determines the record boundaries in each range.
"""

from collections.abc import Iterator

import numpy as np
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from docketry.functions import csv_text
from docketry.functions.sql import (
    alias_exprs,
    with_columns_once,
    map_names_to_elements,
    case_when,
    literal,
)
from docketry.operators.tasks import repartition_across_cores, map_partitions
from docketry.paths import ClusterPath, open_filesystem
from docketry.reasons import Reason
from docketry.workspace import checkpoint

RANGE_BYTES = 8 * 2**20

# Number of bytes needed before a line feed to detect an empty line.
_LOOKBACK_BYTES = 2


def list_files(spark: SparkSession, save_folder: str) -> DataFrame:
    """Recursively list each file's ``path`` and ``size``, skipping files and folders starting with ``_`` or ``.``.

    The first two directory levels are courts and entities; the directories at each level are listed in parallel.
    """
    uri = ClusterPath(spark, save_folder).uri()
    schema = "path STRING, size BIGINT"
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "CAST(NULL AS BIGINT) AS size"
    )
    courts_df = map_partitions(
        root_df, lambda rows: _expand_folders(rows, uri), [], schema
    )
    entities_df = map_partitions(
        repartition_across_cores(courts_df, "path"),
        lambda rows: _expand_folders(rows, uri),
        [],
        schema,
    )
    return checkpoint(
        map_partitions(
            repartition_across_cores(entities_df, "path"),
            lambda rows: _expand_folders(rows, uri, recursive=True),
            [],
            schema,
        )
    )


def read_records(
    files_df: DataFrame,
    save_folder: str,
    encoding: str = csv_text.LATIN1,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return one row per data record of the files in ``files_df`` (``path``, ``size`` and any pass-through columns).

    ``record`` is the record's raw text and ``record_no`` is its 1-based position after the header. Empty lines are
    skipped.
    """
    uri = ClusterPath(files_df.sparkSession, save_folder).uri()
    columns = files_df.columns
    small_files_df = files_df.filter(f"size <= {range_bytes}")
    large_files_df = files_df.filter(f"size > {range_bytes}")
    ranges_df = small_files_df.selectExpr(
        "*", "0L AS start", "size AS stop", "0L AS records_before"
    )
    if not large_files_df.isEmpty():
        ranges_df = ranges_df.unionByName(
            _align_ranges_to_records(large_files_df, uri, range_bytes)
        )
    contents_df = map_partitions(
        repartition_across_cores(ranges_df, "path", "start"),
        lambda rows: _read(rows, uri),
        [*columns, "records_before"],
        "content BINARY",
    )
    records_expr = csv_text.split_records(csv_text.decode("content", literal(encoding)))
    return (
        contents_df.selectExpr(
            *columns, "records_before", f"posexplode({records_expr}) AS (i, record)"
        )
        .selectExpr(*columns, "records_before + i AS record_no", "record")
        .filter("record_no > 0")
    )


def parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``record`` into typed columns, adding a ``reason`` that is set if the record does not match the schema."""
    raw_exprs = map_names_to_elements("fields", schema.names)
    cast_exprs = {
        field.name: f"try_cast({raw_exprs[field.name]} AS {field.dataType.simpleString()})"
        for field in schema
    }
    cast_failures = [
        f"({raw_exprs[field.name]} IS NOT NULL AND {cast_exprs[field.name]} IS NULL)"
        for field in schema
        if not isinstance(field.dataType, StringType)
    ]
    reason_expr = case_when(
        {
            Reason.WIDTH_MISMATCH: f"size(fields) <> {len(schema)}",
            Reason.TYPE_MISMATCH: " OR ".join(cast_failures) or "false",
        }
    )
    return with_columns_once(records_df, fields=csv_text.fields("record")).selectExpr(
        "* EXCEPT (record, fields)",
        *alias_exprs(cast_exprs),
        f"{reason_expr} AS reason",
    )


def _align_ranges_to_records(
    files_df: DataFrame, uri: str, range_bytes: int
) -> DataFrame:
    columns = files_df.columns
    ranges_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {range_bytes}L)) AS start"
    ).selectExpr("*", f"least(start + {range_bytes}, size) AS stop")
    range_stats_df = map_partitions(
        repartition_across_cores(ranges_df, "path", "start"),
        lambda rows: map(_scan_record_boundaries, _read(rows, uri, _LOOKBACK_BYTES)),
        [*columns, "start", "stop"],
        "quotes BIGINT, record_ends ARRAY<STRUCT<count: BIGINT, last: BIGINT>>",
    )
    preceding_window = "OVER (PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        range_stats_df.selectExpr(
            "*",
            f"record_ends[CAST(coalesce(sum(quotes) {preceding_window}, 0) % 2 AS INT)] AS ends",
        )
        .selectExpr(
            *columns,
            f"coalesce(max(ends.last) {preceding_window}, 0) AS start",
            "if(stop = size, stop, ends.last) AS stop",
            f"coalesce(sum(ends.count) {preceding_window}, 0) AS records_before",
        )
        .filter("stop > start")
    )


def _scan_record_boundaries(file_range: dict) -> dict:
    """Count the quotes in a byte range and find its record ends for both initial states: outside and inside quotes."""
    padding = b"\n" * max(_LOOKBACK_BYTES - file_range["start"], 0)
    buffer = np.frombuffer(padding + file_range.pop("content"), np.uint8)
    content = buffer[_LOOKBACK_BYTES:]
    quote_offsets = np.flatnonzero(content == ord('"'))
    newline_offsets = np.flatnonzero(content == ord("\n"))
    second_last_bytes = buffer[newline_offsets]
    last_bytes = buffer[newline_offsets + 1]
    newline_offsets = newline_offsets[
        np.where(last_bytes == ord("\r"), second_last_bytes, last_bytes) != ord("\n")
    ]
    quotes_before = np.searchsorted(quote_offsets, newline_offsets)
    record_ends = []
    for starts_in_quotes in (0, 1):
        end_offsets = (
            newline_offsets[quotes_before % 2 == starts_in_quotes]
            + file_range["start"]
            + 1
        )
        record_ends.append(
            {
                "count": len(end_offsets),
                "last": int(end_offsets[-1]) if len(end_offsets) else None,
            }
        )
    return file_range | {"quotes": len(quote_offsets), "record_ends": record_ends}


def _read(ranges: Iterator[dict], uri: str, lookback_bytes: int = 0) -> Iterator[dict]:
    fs = open_filesystem(uri)
    for file_range in ranges:
        start = max(file_range["start"] - lookback_bytes, 0)
        with fs.open_input_file(file_range["path"]) as file:
            yield file_range | {
                "content": file.read_at(file_range["stop"] - start, start)
            }


def _expand_folders(
    entries: Iterator[dict], uri: str, recursive: bool = False
) -> Iterator[dict]:
    """Replace each directory entry (identified by a null size) with its contents."""
    fs = open_filesystem(uri)
    for entry in entries:
        if entry["size"] is not None:
            yield entry
            continue
        for file_info in fs.get_file_info(
            FileSelector(entry["path"], recursive=recursive)
        ):
            is_hidden = any(
                name.startswith(("_", ".")) for name in file_info.path.split("/")
            )
            if not is_hidden and (file_info.is_file or not recursive):
                yield {
                    "path": file_info.path,
                    "size": file_info.size if file_info.is_file else None,
                }
