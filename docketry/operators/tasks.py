"""Helpers for running I/O in Spark tasks, where each row describes a work item such as a file or a request."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.session import get_parallelism

ROWS_PER_TASK = 750_000

_BATCH_BYTES = 2**20
_BATCH_ROWS = 10_000
_CONVERSION_BATCH_ROWS = 64


def repartition_across_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` across all cores, regardless of data size."""
    return df.repartition(get_parallelism(df.sparkSession), *key)


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partitions needed to sort or group narrow rows with bounded memory per task. Triggers a count.

    Adaptive query execution only coalesces the session's shuffle partitions, based on their compressed size, so relying
    on it alone lets partitions grow with the table.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / ROWS_PER_TASK),
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    keep_columns: Sequence[str],
    added_schema: str,
) -> DataFrame:
    """Call ``func`` once per partition with an iterator over its rows, and return the rows it yields.

    The result has the input columns in ``keep_columns`` and the new ones in the DDL string ``added_schema``. Output is
    sent to the JVM in Arrow batches of bounded size. Spark may retry a task, so ``func`` must be idempotent.
    """
    fields = [
        *(df.schema[name] for name in keep_columns),
        *StructType.fromDDL(added_schema),
    ]
    schema = StructType(fields).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(_rows(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row.values() if isinstance(value, (bytes, str))
            )
            if buffer_size >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CONVERSION_BATCH_ROWS):
            yield from batch.slice(start, _CONVERSION_BATCH_ROWS).to_pylist()
