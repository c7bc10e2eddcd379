"""Helpers for running Python in Spark tasks and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from playtrail.workspace import materialize_as_parquet, distribute_package

# Each batch has several off-heap copies: in the JVM, in transit and in the Python worker.
BATCH_BYTES = 4 * 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_SLICE = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    The result survives executor loss, so upstream shuffle files are cleaned up immediately. A
    multi-step job then only needs disk space for its largest shuffle, not for all of them combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def apply_arrow_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply ``func`` row by row to ``columns``, transferring the data in Arrow batches."""
    _prepare_session(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(arrays[0]), _ROWS_PER_SLICE):
            values = (
                array.slice(start, _ROWS_PER_SLICE).to_pylist() for array in arrays
            )
            results.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(results)

    return apply(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields lists of columns in ``schema`` order."""
    _prepare_session(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
            # Workers are reused, so Arrow would otherwise hold its peak memory across later tasks.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``chunk_bytes`` of ``text``, plus one document."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.unique(
            (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True
        )[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def _prepare_session(spark: SparkSession) -> None:
    """Distribute the package to executors and cap the Arrow batch size unless it is already set."""
    distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
