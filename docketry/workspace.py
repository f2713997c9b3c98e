"""Storage for intermediate results in the cluster's shared folder, so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docketry.session import is_local, with_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_SETTING = "docketry.scratchName"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A single-machine session without one gets a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="docketry-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    parents = filter(
        None, (get_shared_folder(spark), spark.conf.get(_SCRATCH_SETTING, None))
    )
    return "/".join([*parents, f"{prefix}-{uuid.uuid4().hex}"])


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a new scratch folder, and delete that folder on exit.

    Results that depend on those tables must be written elsewhere before the block exits.
    """
    name = f"scratch-{uuid.uuid4().hex}"
    scratch_folder = f"{get_shared_folder(spark)}/{name}"
    try:
        with with_settings(spark, {_SCRATCH_SETTING: name}):
            yield
    finally:
        _remove_folder(spark, scratch_folder)


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, giving downstream queries column pruning and size statistics."""
    return _write_and_read_back(
        df.sparkSession, df, new_folder_path(df.sparkSession, prefix), partition_by
    )


class IterationTable:
    """An intermediate table that is recomputed on every loop iteration. Only the latest version is retained."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._own_folder: str | None = None

    def replace(self, df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
        """Materialize ``df``, which may depend on the previous version, and then delete that version.

        If ``df`` comes from a stream, pass the session to read it back in: the stream's own session has adaptive query
        execution disabled.
        """
        spark = spark or df.sparkSession
        previous_folder, self._own_folder = self._own_folder, new_folder_path(
            spark, self._purpose
        )
        materialized_df = _write_and_read_back(spark, df, self._own_folder)
        if previous_folder:
            _remove_folder(spark, previous_folder)
        return materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, with less overhead than :func:`materialize`.

    Do not use in loops: a checkpoint inherits its plan's size estimate, which every join multiplies. After about twenty
    iterations the optimiser hangs on a number with billions of digits.
    """
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def _write_and_read_back(
    spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def _remove_folder(spark: SparkSession, temp_folder: str) -> None:
    """Recursively delete a folder. Only for randomly named paths that this module generated earlier in the same run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(temp_folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
