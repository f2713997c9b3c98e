"""Stage an operator's intermediate tables so that its peak disk usage is that of its largest step."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from docketry.session import with_settings
from docketry.workspace import materialize

# By default, shuffle files stay on disk until garbage collection triggers their cleanup.
_STAGING_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def compact_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables zstd compression and deletes shuffle files after each write."""
    return with_settings(spark, _STAGING_WRITE_CONF)


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in shared storage, where it survives executor loss."""
    with compact_write_settings(df.sparkSession):
        return materialize(df, label)
