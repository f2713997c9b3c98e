"""Write many files with explicit names, which Spark's built-in writers do not support.

Each file consists of bounded-size blocks. Blocks are sorted, encoded and spooled to the output folder in parallel;
only the final streaming concatenation processes a whole file. Completed files are atomically renamed into place, so
readers never see a partial file and tasks are idempotent.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.csv_text import LATIN1
from docketry.operators.ordering import BLOCK
from docketry.operators.tasks import repartition_across_cores, map_partitions
from docketry.paths import ClusterPath, open_filesystem
from docketry.workspace import checkpoint

StreamWrapper = Callable[[Iterable[bytes]], Iterable[bytes]]


@dataclass(frozen=True)
class StagingArea:
    """A hidden directory for one job's temporary files, inside the output folder at ``uri``."""

    uri: str
    name: str

    def new_file(self) -> str:
        """Return a temporary path that is unique across tasks and attempts."""
        return f"{self.name}/{uuid.uuid4().hex}"

    def publish(self, fs: FileSystem, path: str, chunks: Iterable[bytes]) -> int:
        """Write ``chunks`` to ``path``, atomically replacing any existing file, and return the size in bytes."""
        temp_path = self.new_file()
        with fs.open_output_stream(temp_path) as out:
            size = sum(out.write(chunk) for chunk in chunks)
        if parent := posixpath.dirname(path):
            fs.create_dir(parent)
        fs.move(temp_path, path)
        return size


@contextmanager
def staging_in(spark: SparkSession, save_folder: str) -> Iterator[StagingArea]:
    """Create a staging directory and delete it on exit."""
    output_path = ClusterPath(spark, save_folder)
    output_path.make_folder()
    staging = StagingArea(output_path.uri(), f"_staging-{uuid.uuid4().hex}")
    fs = open_filesystem(staging.uri)
    fs.create_dir(staging.name)
    try:
        yield staging
    finally:
        fs.delete_dir(staging.name)


def write_csv_files(
    records_df: DataFrame,
    files_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    header_columns: Iterable[str],
    save_folder: str,
    encoding: str = LATIN1,
) -> DataFrame:
    """Write one CSV file per row of ``files_df``: a header, then that key's records sorted by ``order``.

    ``records_df`` must have the ``key`` and ``order`` columns, a ``record`` string representable in ``encoding``, and
    a ``block`` number that is non-decreasing in ``order``. See :func:`write_files` for the other arguments.
    """
    header = f"{','.join(header_columns)}\n".encode(encoding)
    blocks_df = encode_blocks(records_df, key, order, encoding)
    return write_files(
        blocks_df,
        files_df,
        key,
        save_folder,
        wrap=lambda chunks: chain([header], chunks),
    )


def encode_blocks(
    records_df: DataFrame, key: Sequence[str], order: Sequence[str], encoding: str
) -> DataFrame:
    """Encode each block's sorted records as newline-delimited bytes in a ``content`` column."""
    lines_expr = f"sort_array(collect_list(struct({', '.join(order)}, record))).record"
    return records_df.groupBy(*key, BLOCK).agg(
        F.expr(
            f"encode(concat(array_join({lines_expr}, '\\n'), '\\n'), '{encoding}') AS content"
        )
    )


def write_files(
    blocks_df: DataFrame,
    files_df: DataFrame,
    key: Sequence[str],
    save_folder: str,
    wrap: StreamWrapper = iter,
) -> DataFrame:
    """Write one file per row of ``files_df`` and return those rows with their ``size``. Other files are untouched.

    Args:
        blocks_df: the ``key`` columns, a ``block`` number and binary ``content``. Keys without a file are ignored.
        files_df: the ``key`` columns and a ``path`` relative to ``save_folder``; extra columns are passed through.
        key: the columns that identify a file.
        save_folder: the output folder, which must be writable by every executor.
        wrap: transforms a file's (possibly empty) stream of block contents into the bytes to write.
    """
    file_columns = files_df.columns
    with staging_in(files_df.sparkSession, save_folder) as staging:
        spooled_df = map_partitions(
            blocks_df,
            lambda rows: _spool_blocks(rows, staging),
            [*key, BLOCK],
            "spool STRING, start BIGINT, length BIGINT",
        )
        sorted_df = repartition_across_cores(
            files_df.join(spooled_df, list(key), "left"), "path"
        ).sortWithinPartitions("path", BLOCK)
        return checkpoint(
            map_partitions(
                sorted_df,
                lambda rows: _assemble_files(rows, staging, wrap),
                file_columns,
                "size BIGINT",
            )
        )


def make_folders(folders_df: DataFrame, save_folder: str) -> None:
    """Create a directory for each ``path``, relative to ``save_folder``."""
    output_path = ClusterPath(folders_df.sparkSession, save_folder)
    output_path.make_folder()
    uri = output_path.uri()

    def create_dirs(rows: Iterator[dict]) -> Iterator[dict]:
        fs = open_filesystem(uri)
        for row in rows:
            fs.create_dir(row["path"])
            yield row

    map_partitions(
        repartition_across_cores(folders_df, "path"), create_dirs, [], "path STRING"
    ).write.format("noop").mode("append").save()


def _spool_blocks(blocks: Iterator[dict], staging: StagingArea) -> Iterator[dict]:
    spool_path = staging.new_file()
    with open_filesystem(staging.uri).open_output_stream(spool_path) as out:
        for block in blocks:
            start = out.tell()
            length = out.write(block.pop("content"))
            yield block | {"spool": spool_path, "start": start, "length": length}


def _assemble_files(
    blocks: Iterator[dict], staging: StagingArea, wrap: StreamWrapper
) -> Iterator[dict]:
    fs = open_filesystem(staging.uri)

    def read_block(block: dict) -> bytes:
        with fs.open_input_file(block["spool"]) as spool_file:
            return spool_file.read_at(block["length"], block["start"])

    for path, file_blocks in groupby(blocks, itemgetter("path")):
        first_block = next(file_blocks)
        chunks = (
            read_block(block)
            for block in chain([first_block], file_blocks)
            if block["length"]
        )
        yield first_block | {"size": staging.publish(fs, path, wrap(chunks))}
