"""Event stream sources and the base class shared by the streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtrail.events import LOG_SCHEMA
from playtrail.sources.files import join_path
from playtrail.sources.parquet import LOG_TABLE, resolve_data_path
from playtrail.sources.tables import SnapshotTable
from playtrail.workspace import new_scratch_path

REPLAY_BATCHES = 3


def read_event_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files arriving in ``path`` as a stream with the log schema."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*StructType.fromDDL(LOG_SCHEMA).names)


def replay_log(
    spark: SparkSession, path: str, staging_path: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream a stored log in about ``n_batches`` micro-batches to backfill a live table.

    Files are read in place unless there are fewer files than batches. In that case the log is first
    range-partitioned by arrival time into a copy at ``staging_path``, which is reused on restart.
    """
    log_df = spark.read.parquet(path)
    if len(log_df.inputFiles()) < n_batches:
        staging_table = SnapshotTable(spark, staging_path)
        if not staging_table.exists():
            n_files = n_batches * spark.sparkContext.defaultParallelism
            staging_table.replace(
                log_df.repartitionByRange(n_files, "stored_ms", "event_id")
            )
        log_df = staging_table.read()
        path = staging_table.location()
    return read_event_stream(
        spark, path, math.ceil(len(log_df.inputFiles()) / n_batches)
    )


class LiveTable(ABC):
    """Base class for tables that are incrementally updated from a stream of log rows.

    ``folder`` holds both the table and the streaming checkpoint. Restarting with the same folder
    resumes from that checkpoint, and reprocessing a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter and project the stream before its micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table.

        Every action on the batch rereads its source, so checkpoint it if it is used repeatedly.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the job. ``trigger`` takes Spark's options, such as ``processingTime="1 hour"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.option(
                "checkpointLocation", join_path(self.folder, "progress")
            )
            .foreachBatch(self.apply)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the table."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    @classmethod
    def from_history(
        cls, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> DataFrame:
        """Backfill the table by replaying the log in ``data_dir``."""
        job = cls(spark, folder or new_scratch_path(spark, "live"))
        staging_path = join_path(job.folder, "replay")
        return job.catch_up(
            replay_log(
                spark, resolve_data_path(spark, data_dir, LOG_TABLE), staging_path
            )
        )
