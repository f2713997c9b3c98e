"""Read raw files saved by a fetcher, extracting each file's keys from its path.

    responses/<doc_id>/<seq>_<start_row>.xml                  a response from a paginated site, in UTF-8
    index/<doc_id>.html                                       an index page, in UTF-8
    csv/encoding=<file_encoding>/sep=<sep>/<doc_id>.csv       a download; both values are URL-encoded

Spark ignores empty files and paths with a component starting with ``_`` or ``.``. Fetchers should therefore write to
such a hidden name and rename the file once it is complete.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from docketry.functions.sql import alias_exprs, case_when, literal
from docketry.paths import ClusterPath
from docketry.reasons import Reason

FILE_KEY = ("file_kind", "doc_id", "seq")
MAX_FILE_BYTES = 2**30

_NUMBER_PATTERN = "(-?[0-9]+)"


class FileKind(NamedTuple):
    """Maps paths matching ``pattern`` to a landing ``table``: capture groups give ``keys``, ``columns`` the rest."""

    table: str
    suffix: str
    pattern: str
    keys: tuple[str, ...]
    columns: dict[str, str]


FILE_KINDS = {
    "RESPONSE": FileKind(
        "payloads",
        ".xml",
        f"responses/{_NUMBER_PATTERN}/{_NUMBER_PATTERN}_{_NUMBER_PATTERN}",
        ("doc_id", "seq", "start_row"),
        {
            "body": "CAST(content AS STRING)",
            "landed_at": "CAST(modified_at AS TIMESTAMP_NTZ)",
        },
    ),
    "INDEX": FileKind(
        "index_pages",
        ".html",
        f"index/{_NUMBER_PATTERN}",
        ("doc_id",),
        {"url": "uri", "html": "CAST(content AS STRING)"},
    ),
    "CSV": FileKind(
        "csv_exports",
        ".csv",
        f"csv/encoding=([^/]*)/sep=([^/]*)/{_NUMBER_PATTERN}",
        ("file_encoding", "sep", "doc_id"),
        {"file_bytes": "content"},
    ),
}

# SQL templates that parse each key from its path segment, returning null on failure.
_COLUMN_PARSERS = {
    "doc_id": "try_cast({} AS BIGINT)",
    "seq": "try_cast({} AS INT)",
    "start_row": "try_cast({} AS INT)",
    "file_encoding": "try_url_decode({})",
    "sep": "try_url_decode({})",
}


def scan_raw_files(
    spark: SparkSession, folder: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Return each file's relative ``path``, ``name``, ``byte_count``, ``modified_at``, kind, keys and ``content``.

    Keys that do not apply to a file kind default to 0. ``reason`` is set for files that cannot be loaded. The folder
    is listed once, and a file is opened only if ``content`` is used and no filter on name, size or time prunes it.
    """
    patterns = {
        name: literal(rf"^{kind.pattern}\{kind.suffix}\z")
        for name, kind in FILE_KINDS.items()
    }

    def extract_key(key: str) -> str:
        cases = (
            f"WHEN '{name}' THEN regexp_extract(path, {patterns[name]}, {kind.keys.index(key) + 1})"
            for name, kind in FILE_KINDS.items()
            if key in kind.keys
        )
        return f"CASE file_kind {' '.join(cases)} ELSE '0' END"

    root_depth = sum(map(bool, ClusterPath(spark, folder).uri().split("/")))
    segments_expr = (
        f"slice(array_remove(split(path, '/'), ''), {root_depth + 1}, length(path))"
    )
    file_kind_expr = case_when(
        {name: f"path RLIKE {pattern}" for name, pattern in patterns.items()}
    )
    reason_expr = case_when(
        {
            Reason.PATH_MISFIT: " OR ".join(
                f"{name} IS NULL" for name in ("file_kind", *_COLUMN_PARSERS)
            ),
            Reason.FILE_TOO_LARGE: f"byte_count > {max_file_bytes}",
        }
    )
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return (
        files_df.selectExpr(
            f"array_join({segments_expr}, '/') AS path",
            "_metadata.file_path AS uri",
            "_metadata.file_name AS name",
            "_metadata.file_size AS byte_count",
            "_metadata.file_modification_time AS modified_at",
            "content",
        )
        .selectExpr("*", f"{file_kind_expr} AS file_kind")
        .selectExpr(
            "*",
            *alias_exprs(
                {
                    key: template.format(extract_key(key))
                    for key, template in _COLUMN_PARSERS.items()
                }
            ),
        )
        .selectExpr("*", f"{reason_expr} AS reason")
    )
